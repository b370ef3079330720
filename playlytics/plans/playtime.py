"""Genre and player questions over the playtime table.

Answers which release year leads a genre, which player leads it, and the
genre dashboards built on the same player × game pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import cleaning
from playlytics.operators import genres as G
from playlytics.operators.ranking import argmax_by_group, group_max_rows, top_k
from playlytics.plans.inputs import Inputs
from playlytics.session import table_path, write_table


def peak_year_for_genre_table(items: DataFrame, games: DataFrame, genre: str = "Adventure") -> DataFrame:
    """Release year whose games of ``genre`` hold the most playtime (earlier year on a tie)."""
    pairs = G.join_catalog(G.playtime_per_game(items), G.games_matching(games, genre))
    by_year = pairs.groupBy("release_year").agg(F.sum("playtime").alias("playtime"))
    return top_k(by_year, 1, [F.desc("playtime"), F.asc("release_year")]).select(
        F.col("release_year").cast("int"), F.col("playtime").cast("bigint"))


def _player_years(items: DataFrame, games: DataFrame, genre: str) -> DataFrame:
    pairs = G.join_catalog(G.playtime_per_player_game(items), G.games_matching(games, genre))
    return pairs.groupBy("user_id", "release_year").agg(F.sum("playtime").alias("playtime"))


def top_player_for_genre_table(items: DataFrame, games: DataFrame, genre: str = "Sports",
                               winner: str = "total") -> DataFrame:
    """Playtime per release year of the genre's top player, newest year first.

    ``winner='total'`` picks the player with the most playtime over all years;
    ``winner='earliest_year'`` picks the leader of the earliest release year.
    Ties go to the smallest player id. Years summing to 0 are left out.
    """
    per_year = _player_years(items, games, genre)
    if winner == "total":
        candidates = per_year.groupBy("user_id").agg(F.sum("playtime").alias("total"))
    elif winner == "earliest_year":
        first_year = per_year.agg(F.min("release_year")).scalar()
        candidates = per_year.where(F.col("release_year") == first_year).select(
            "user_id", F.col("playtime").alias("total"))
    else:
        raise ValueError(f"unknown winner rule: {winner}")
    best = candidates.agg(F.min(F.struct((-F.col("total")).alias("neg"), F.col("user_id").alias("u"))).alias("b"))
    winner_id = best.select(F.col("b.u")).scalar()
    return (
        per_year.where(F.col("user_id") == winner_id)
        .where(F.col("playtime") > 0)
        .select("user_id", F.col("release_year").cast("int"), F.col("playtime").cast("bigint"))
        .orderBy(F.desc("release_year"))
    )


def peak_year_all_genres_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """For every genre, the release year with the most playtime and that playtime."""
    pairs = G.join_catalog(G.playtime_per_game(items), G.games_by_genre(games))
    by = pairs.groupBy("genre", "release_year").agg(F.sum("playtime").alias("playtime"))
    best = by.groupBy("genre").agg(
        F.min(F.struct((-F.col("playtime")).alias("neg"), F.col("release_year").alias("y"))).alias("b"))
    return best.select("genre", F.col("b.y").cast("int").alias("release_year"),
                       (-F.col("b.neg")).cast("bigint").alias("playtime"))


def top_player_all_genres_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """For every genre, its top player's playtime per release year (years above 0)."""
    pairs = G.player_genres(items, G.games_by_genre(games))
    per_year = pairs.groupBy("genre", "user_id", "release_year").agg(F.sum("playtime").alias("playtime"))
    totals = per_year.groupBy("genre", "user_id").agg(F.sum("playtime").alias("total"))
    winners = argmax_by_group(totals, ["genre"], "total", "user_id").select("genre", "user_id")
    return (
        per_year.join(winners, ["genre", "user_id"], "inner")
        .where(F.col("playtime") > 0)
        .select("genre", "user_id", F.col("release_year").cast("int"), F.col("playtime").cast("bigint"))
    )


def top_players_per_release_year_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Every genre and release year's leading players by total playtime, all ties kept.

    Where nobody has played, everyone who owns such a game leads with 0.
    """
    pairs = G.player_genres(items, G.games_by_genre(games))
    per_player = pairs.groupBy("genre", "release_year", "user_id").agg(F.sum("playtime").cast("bigint").alias("playtime"))
    return group_max_rows(per_player, ["genre", "release_year"], "playtime").select(
        "genre", F.col("release_year").cast("int"), "user_id", "playtime")


def genre_year_playtime_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Genre × release year: total playtime, distinct players and distinct games."""
    pairs = G.join_catalog(G.playtime_per_player_game(items), G.games_by_genre(games))
    return pairs.groupBy("genre", "release_year").agg(
        F.sum("playtime").cast("bigint").alias("playtime"),
        F.count_distinct("user_id").alias("n_players"),
        F.count_distinct("item_id").alias("n_games"),
    ).select("genre", F.col("release_year").cast("int"), "playtime", "n_players", "n_games")


def user_genre_playtime_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Player × genre: total playtime and distinct games (release dates not needed).

    Catalog rows that repeat an id and genre are counted before the join. Each game then meets a player's
    genre once, and no task has to keep all players' games to tell repeats apart.
    """
    listed = G.games_by_genre(games, dated=False).groupBy("_gid", "genre").agg(F.count(F.lit(1)).alias("times"))
    pairs = G.player_genres(items, listed)
    return pairs.groupBy("user_id", "genre").agg(
        F.sum(F.col("playtime") * F.col("times")).cast("bigint").alias("playtime"),
        F.count(F.lit(1)).alias("n_games"),
    )


def most_played_games_table(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` games with the most total playtime, with players and a display name."""
    per_game = items.groupBy("item_id").agg(
        F.sum("playtime_forever").cast("bigint").alias("playtime"),
        F.count_distinct("user_id").alias("n_players"),
        F.min("item_name").alias("item_name"),
    )
    return top_k(per_game, k, [F.desc("playtime"), F.asc("item_id")]).select(
        "rank", "item_id", "playtime", "n_players", "item_name")


def most_owned_items_table(items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` game names listed most often in libraries, unplayed copies included."""
    counts = items.groupBy("item_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return top_k(counts, k, [F.desc("n_rows"), F.asc("item_name")]).select("rank", "item_name", "n_rows")


def orphan_library_items_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Owned game ids that no catalog row holds, with players and playtime."""
    per_game = items.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("n_players"),
        F.sum("playtime_forever").cast("bigint").alias("playtime"),
    )
    known = games.select(F.col("id").alias("item_id")).distinct()
    return per_game.join(known, "item_id", "left_anti")


# Jobs over an input folder.

def peak_year_for_genre(spark: SparkSession, data_dir: str, genre: str = "Adventure") -> DataFrame:
    inp = Inputs(spark, data_dir)
    return peak_year_for_genre_table(inp.items, inp.games, genre)


def top_player_for_genre(spark: SparkSession, data_dir: str, genre: str = "Sports") -> DataFrame:
    inp = Inputs(spark, data_dir)
    return top_player_for_genre_table(inp.items, inp.games, genre, winner="total")


def top_player_for_genre_earliest_year(spark: SparkSession, data_dir: str, genre: str = "Sports") -> DataFrame:
    inp = Inputs(spark, data_dir)
    return top_player_for_genre_table(inp.items, inp.games, genre, winner="earliest_year")


def peak_year_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return peak_year_all_genres_table(inp.items, inp.games)


def top_player_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return top_player_all_genres_table(inp.items, inp.games)


def top_players_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return top_players_per_release_year_table(inp.items, inp.games)


def genre_year_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the genre × release-year table, in a folder per genre.

    Folders are named by a copy of the genre, since an empty text cannot name one.
    """
    inp = Inputs(spark, data_dir)
    table = genre_year_playtime_table(inp.items, inp.games)
    path = write_table(table.withColumn("genre_folder", F.col("genre")), table_path(spark, data_dir, "genre_year_playtime"), ["genre_folder"])
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


def user_genre_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the player × genre profile table."""
    inp = Inputs(spark, data_dir)
    path = write_table(user_genre_playtime_table(inp.items, inp.games), table_path(spark, data_dir, "user_genre_playtime"))
    return spark.read.parquet(path)


def most_played_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_played_games_table(Inputs(spark, data_dir).items)


def most_owned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_owned_items_table(Inputs(spark, data_dir).items)


def orphan_library_items(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return orphan_library_items_table(inp.items, inp.games)


# DuckDB SQL stating what the jobs above return with their default parameters.

def _genre_match_sql(pattern: str) -> str:
    return f"COALESCE(len(list_filter(g.genres, lambda x: regexp_matches(x, '(?i){pattern}'))) > 0, false)"


_BASE = f"WITH items AS ({cleaning.CLEAN_ITEMS_SQL}), games AS ({cleaning.CLEAN_GAMES_SQL})"

PEAK_YEAR_FOR_GENRE_SQL = f"""{_BASE}
SELECT CAST(year(g.release_date) AS INT) AS release_year, CAST(SUM(i.playtime_forever) AS BIGINT) AS playtime
FROM items i JOIN games g ON i.item_id = g.id
WHERE g.release_date IS NOT NULL AND {_genre_match_sql('Adventure')}
GROUP BY 1 ORDER BY playtime DESC, release_year LIMIT 1
"""

_GENRE_PAIRS = f"""{_BASE},
pairs AS (SELECT i.user_id, i.item_id, CAST(year(g.release_date) AS INT) AS release_year, i.playtime_forever AS pt
          FROM items i JOIN games g ON i.item_id = g.id
          WHERE g.release_date IS NOT NULL AND {_genre_match_sql('Sports')})"""

TOP_PLAYER_FOR_GENRE_SQL = f"""{_GENRE_PAIRS},
winner AS (SELECT user_id FROM pairs GROUP BY user_id ORDER BY SUM(pt) DESC, user_id LIMIT 1)
SELECT p.user_id, p.release_year, CAST(SUM(p.pt) AS BIGINT) AS playtime
FROM pairs p JOIN winner USING (user_id) GROUP BY 1, 2 HAVING SUM(p.pt) > 0
"""

TOP_PLAYER_FOR_GENRE_EARLIEST_YEAR_SQL = f"""{_GENRE_PAIRS},
winner AS (SELECT user_id FROM pairs WHERE release_year = (SELECT MIN(release_year) FROM pairs)
           GROUP BY user_id ORDER BY SUM(pt) DESC, user_id LIMIT 1)
SELECT p.user_id, p.release_year, CAST(SUM(p.pt) AS BIGINT) AS playtime
FROM pairs p JOIN winner USING (user_id) GROUP BY 1, 2 HAVING SUM(p.pt) > 0
"""

_ALL_GENRE_PAIRS = f"""{_BASE},
gg AS (SELECT g.id, g.release_date, UNNEST(list_distinct(g.genres)) AS genre FROM games g),
pairs AS (SELECT gg.genre, i.user_id, i.item_id, CAST(year(gg.release_date) AS INT) AS release_year,
                 i.playtime_forever AS pt
          FROM items i JOIN gg ON i.item_id = gg.id)"""

PEAK_YEAR_ALL_GENRES_SQL = f"""{_ALL_GENRE_PAIRS},
by_year AS (SELECT genre, release_year, SUM(pt) AS s FROM pairs WHERE release_year IS NOT NULL GROUP BY 1, 2)
SELECT genre, release_year, CAST(s AS BIGINT) AS playtime FROM by_year
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY s DESC, release_year) = 1
"""

TOP_PLAYER_ALL_GENRES_SQL = f"""{_ALL_GENRE_PAIRS},
dated AS (SELECT * FROM pairs WHERE release_year IS NOT NULL),
winners AS (SELECT genre, user_id FROM dated GROUP BY 1, 2
            QUALIFY row_number() OVER (PARTITION BY genre ORDER BY SUM(pt) DESC, user_id) = 1)
SELECT d.genre, d.user_id, d.release_year, CAST(SUM(d.pt) AS BIGINT) AS playtime
FROM dated d JOIN winners USING (genre, user_id) GROUP BY 1, 2, 3 HAVING SUM(d.pt) > 0
"""

TOP_PLAYERS_PER_RELEASE_YEAR_SQL = f"""{_ALL_GENRE_PAIRS},
per_player AS (SELECT genre, release_year, user_id, CAST(SUM(pt) AS BIGINT) AS playtime
               FROM pairs WHERE release_year IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM per_player QUALIFY playtime = MAX(playtime) OVER (PARTITION BY genre, release_year)
"""

GENRE_YEAR_PLAYTIME_SQL = f"""{_ALL_GENRE_PAIRS}
SELECT genre, release_year, CAST(SUM(pt) AS BIGINT) AS playtime,
       COUNT(DISTINCT user_id) AS n_players, COUNT(DISTINCT item_id) AS n_games
FROM pairs WHERE release_year IS NOT NULL GROUP BY 1, 2
"""

USER_GENRE_PLAYTIME_SQL = f"""{_ALL_GENRE_PAIRS}
SELECT user_id, genre, CAST(SUM(pt) AS BIGINT) AS playtime, COUNT(DISTINCT item_id) AS n_games
FROM pairs GROUP BY 1, 2
"""

MOST_PLAYED_GAMES_SQL = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY SUM(playtime_forever) DESC, item_id) AS INT) AS rank, item_id,
       CAST(SUM(playtime_forever) AS BIGINT) AS playtime, COUNT(DISTINCT user_id) AS n_players,
       MIN(item_name) AS item_name
FROM items GROUP BY item_id ORDER BY rank LIMIT 20
"""

MOST_OWNED_ITEMS_SQL = f"""{_BASE}
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, item_name) AS INT) AS rank, item_name, COUNT(*) AS n_rows
FROM items GROUP BY item_name ORDER BY rank LIMIT 20
"""

ORPHAN_LIBRARY_ITEMS_SQL = f"""{_BASE}
SELECT item_id, COUNT(DISTINCT user_id) AS n_players, CAST(SUM(playtime_forever) AS BIGINT) AS playtime
FROM items WHERE item_id NOT IN (SELECT id FROM games) GROUP BY item_id
"""


def players_per_release_year_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Per release year over all catalog games: distinct players, distinct games and total playtime.

    Each library entry meets every catalog row of its game (a repeated id counts
    again in the playtime); rows without a release date are left out.
    """
    dated = games.where(F.col("release_date").isNotNull()).select(
        F.col("id").alias("_gid"), F.year("release_date").alias("release_year"))
    pairs = G.join_catalog(G.playtime_per_player_game(items), dated)
    return pairs.groupBy("release_year").agg(
        F.count_distinct("user_id").alias("n_players"),
        F.count_distinct("item_id").alias("n_games"),
        F.sum("playtime").cast("bigint").alias("playtime"),
    ).select(F.col("release_year").cast("int"), "n_players", "n_games", "playtime")


def players_per_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return players_per_release_year_table(inp.items, inp.games)


PLAYERS_PER_RELEASE_YEAR_SQL = f"""{_BASE}
SELECT CAST(year(g.release_date) AS INT) AS release_year, COUNT(DISTINCT i.user_id) AS n_players,
       COUNT(DISTINCT i.item_id) AS n_games, CAST(SUM(i.playtime_forever) AS BIGINT) AS playtime
FROM items i JOIN games g ON i.item_id = g.id WHERE g.release_date IS NOT NULL GROUP BY 1
"""
