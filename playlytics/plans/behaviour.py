"""What players do with their games: games that share players, who still plays, and how long reviewers have played."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.numbers import digits_to_long, is_digit_id
from playlytics.operators import cleaning
from playlytics.operators.copresence import pairs_in_common
from playlytics.operators.ranking import top_k_per_group
from playlytics.plans.inputs import Inputs
from playlytics.session import ensure_checkpoint_dir, table_path, write_table


def also_played_games_table(items: DataFrame, games: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` games that share most players with each catalog game, given how many players both have.

    A player counts once per game, with playtime above 0. The score is the cosine of the two games' player
    sets, to six decimals; ties go to the smaller id. Games that share no player with another give no rows.
    """
    known = games.select(F.col("id").alias("item_id")).distinct()
    plays = items.where("playtime_forever > 0").select("user_id", "item_id").distinct().join(known, "item_id", "left_semi").checkpoint()
    players = plays.groupBy("item_id").agg(F.count(F.lit(1)).alias("players"))
    pairs = pairs_in_common(plays, "user_id", "item_id")
    for side in ("a", "b"):
        pairs = pairs.join(players.select(F.col("item_id").alias(side), F.col("players").alias(f"players_{side}")), side)
    score = F.round(F.col("n_common") / F.sqrt(F.col("players_a").cast("double") * F.col("players_b")), 6)
    scored = pairs.select("a", "b", "n_common", score.alias("score"))
    both = scored.select(F.col("a").alias("id"), F.col("b").alias("other_id"), "n_common", "score").unionByName(
        scored.select(F.col("b").alias("id"), F.col("a").alias("other_id"), "n_common", "score"))
    return top_k_per_group(both, ["id"], k, [F.desc("score"), F.asc("other_id")]).select("id", "rank", "other_id", "n_common", "score")


def game_activity_table(libraries: DataFrame) -> DataFrame:
    """Per game: players who list it, who ever started it and who played it in the last two weeks, and for how long.

    A player counts once per game, with the largest of each playtime; a missing playtime is 0. The active share
    is of the players who started, and null without any.
    """
    listed = cleaning.flatten_libraries(libraries).where(is_digit_id(F.col("item_id")))
    largest = lambda name: F.max(F.coalesce(name, F.lit(0)))
    players = listed.groupBy(digits_to_long(F.col("item_id")).alias("item_id"), "user_id").agg(
        largest("playtime_forever").alias("ever"), largest("playtime_2weeks").alias("recent"))
    return players.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_owners"), F.count_if((F.col("ever") > 0) | (F.col("recent") > 0)).alias("n_started"),
        F.count_if(F.col("recent") > 0).alias("n_active"), F.sum("recent").alias("recent_playtime"),
    ).withColumn("active_share", F.try_divide(F.col("n_active").cast("double"), "n_started"))


def reviewer_playtime_table(typed: DataFrame, items: DataFrame, libraries: DataFrame) -> DataFrame:
    """Per reviewed game: its reviews by whether the reviewer has a library, owns the game and has played it, and the
    median playtime of owners who recommend it and who do not.

    Reviews with equal playtimes are counted before the medians, so a hot game costs a row per distinct playtime.
    """
    owned = items.groupBy("user_id", "item_id").agg(F.max("playtime_forever").alias("playtime"))
    known = libraries.select("user_id", F.lit(True).alias("known")).distinct()
    reviewed = typed.select("user_id", "item_id", "recommend").join(owned, ["user_id", "item_id"], "left").join(known, "user_id", "left")
    counted = reviewed.groupBy("item_id", "recommend", "known", "playtime").agg(F.count(F.lit(1)).alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    median = lambda recommends: F.percentile(F.when(F.col("recommend") == recommends, F.col("playtime")), 0.5, F.col("n"))
    unowned = F.col("playtime").isNull()
    return counted.groupBy("item_id").agg(
        F.sum("n").alias("n_reviews"), total(F.col("known").isNull()).alias("n_no_library"), total(F.col("known") & unowned).alias("n_not_owned"),
        total(F.col("playtime") <= 0).alias("n_unplayed"), total(F.col("playtime") > 0).alias("n_played"),
        median(True).alias("median_recommended"), median(False).alias("median_not_recommended"))


def game_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_activity_table(Inputs(spark, data_dir).raw.user_libraries)


def reviewer_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return reviewer_playtime_table(inp.typed_reviews, inp.items, inp.raw.user_libraries)


def also_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of games that share players."""
    ensure_checkpoint_dir(spark)
    inp = Inputs(spark, data_dir)
    return spark.read.parquet(write_table(also_played_games_table(inp.items, inp.games), table_path(spark, data_dir, "also_played_games")))


ALSO_PLAYED_GAMES_SQL = f"""
WITH plays AS (SELECT DISTINCT user_id, item_id FROM ({cleaning.CLEAN_ITEMS_SQL})
               WHERE playtime_forever > 0 AND item_id IN (SELECT id FROM ({cleaning.CLEAN_GAMES_SQL}))),
players AS (SELECT item_id, COUNT(*) AS n FROM plays GROUP BY 1),
pairs AS (SELECT x.item_id AS id, y.item_id AS other_id, COUNT(*) AS n_common
          FROM plays x JOIN plays y ON x.user_id = y.user_id AND x.item_id <> y.item_id GROUP BY 1, 2),
scored AS (SELECT p.id, p.other_id, p.n_common, round(p.n_common / sqrt(CAST(a.n AS DOUBLE) * b.n), 6) AS score
           FROM pairs p JOIN players a ON a.item_id = p.id JOIN players b ON b.item_id = p.other_id)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY score DESC, other_id) AS INT) AS rank, other_id, n_common, score
FROM scored QUALIFY rank <= 5
"""

GAME_ACTIVITY_SQL = """
WITH players AS (SELECT TRY_CAST(it.item_id AS BIGINT) AS item_id, user_id, MAX(COALESCE(it.playtime_forever, 0)) AS ever,
                        MAX(COALESCE(it.playtime_2weeks, 0)) AS recent
                 FROM (SELECT user_id, UNNEST(items) AS it FROM user_libraries)
                 WHERE regexp_full_match(it.item_id, '[0-9]+') AND TRY_CAST(it.item_id AS BIGINT) IS NOT NULL GROUP BY 1, 2)
SELECT item_id, COUNT(*) AS n_owners, COUNT(*) FILTER (ever > 0 OR recent > 0) AS n_started, COUNT(*) FILTER (recent > 0) AS n_active,
       CAST(SUM(recent) AS BIGINT) AS recent_playtime,
       COUNT(*) FILTER (recent > 0) / NULLIF(COUNT(*) FILTER (ever > 0 OR recent > 0), 0) AS active_share
FROM players GROUP BY 1
"""

REVIEWER_PLAYTIME_SQL = f"""
WITH reviews AS ({cleaning.CLEAN_REVIEWS_SQL}),
owned AS (SELECT user_id, item_id, MAX(playtime_forever) AS playtime FROM ({cleaning.CLEAN_ITEMS_SQL}) GROUP BY 1, 2),
found AS (SELECT r.item_id, r.recommend, o.playtime, r.user_id IN (SELECT user_id FROM user_libraries) AS known
          FROM reviews r LEFT JOIN owned o ON o.user_id = r.user_id AND o.item_id = r.item_id)
SELECT item_id, COUNT(*) AS n_reviews, COUNT(*) FILTER (NOT known) AS n_no_library,
       COUNT(*) FILTER (known AND playtime IS NULL) AS n_not_owned, COUNT(*) FILTER (playtime <= 0) AS n_unplayed,
       COUNT(*) FILTER (playtime > 0) AS n_played, quantile_cont(playtime, 0.5) FILTER (recommend) AS median_recommended,
       quantile_cont(playtime, 0.5) FILTER (NOT recommend) AS median_not_recommended
FROM found GROUP BY 1
"""
