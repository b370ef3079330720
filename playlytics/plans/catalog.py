"""Catalog questions: lookups, prices, genre counts and id conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.numbers import price_number
from playlytics.functions.text import feature_text
from playlytics.operators import cleaning
from playlytics.plans.inputs import Inputs
from playlytics.sources.files import list_text

GAME_COLUMNS = ["id", "title", "genres", "tags", "release_date", "price", "developer"]


def canonical_games(games: DataFrame) -> DataFrame:
    """One row per distinct id: the smallest title (nulls last), then the smallest feature text.

    A ``min`` over a struct aggregates partially on every task, so a heavily
    repeated id never gathers its rows in one place.
    """
    key = F.struct(
        F.col("title").isNull().alias("title_null"),
        F.col("title").alias("title_key"),
        feature_text(F.col("tags"), F.col("genres")).alias("text_key"),
        F.struct(*[F.col(c) for c in GAME_COLUMNS]).alias("row"),
    )
    best = games.groupBy("id").agg(F.min(key).alias("_b"))
    return best.select(*[F.col(f"_b.row.{c}").alias(c) for c in GAME_COLUMNS])


def game_lookup_table(games: DataFrame, game_id: int = 777770) -> DataFrame:
    """The fixed representative row of ``game_id`` (none when unknown)."""
    rows = canonical_games(games.where(F.col("id") == F.lit(game_id)))
    return rows.select("id", "title", "genres", "tags", "release_date", "price")


def game_prices_table(games: DataFrame) -> DataFrame:
    """Every game row with its price text and its number (0 for free or unreadable)."""
    return games.select("id", F.col("price").alias("price_text"), price_number(F.col("price")).alias("price"))


def complete_games(games: DataFrame) -> DataFrame:
    """Game rows with no null in any column."""
    return games.dropna(how="any")


def genre_frequency_table(games: DataFrame, min_count: int = 1000) -> DataFrame:
    """Genres listed at least ``min_count`` times over complete game rows."""
    genre = F.explode(F.col("genres")).alias("genre")
    counts = complete_games(games).select(genre).where(F.col("genre").isNotNull()).groupBy("genre").agg(F.count(F.lit(1)).alias("n_games"))
    return counts.where(F.col("n_games") >= min_count)


def plain_genre_text_table(exported: DataFrame) -> DataFrame:
    """Exported games with their list-shaped genre text (``['Action', 'Indie']``) as ``Action, Indie``."""
    return exported.select("id", "title", list_text(F.col("genres")).alias("genres"))


def genre_frequency_from_text_table(games: DataFrame) -> DataFrame:
    """Genre counts from the comma-joined text form of the lists.

    Lists are joined with ``', '``, split at every comma and trimmed, so an
    element holding a comma counts as its pieces.
    """
    text = F.array_join(F.col("genres"), ", ")
    pieces = games.where(F.col("genres").isNotNull()).select(F.explode(F.split(text, ",")).alias("piece"))
    pieces = pieces.select(F.btrim(F.col("piece"), F.lit(" ")).alias("genre")).where(F.col("genre") != "")
    return pieces.groupBy("genre").agg(F.count(F.lit(1)).alias("n_games"))


def catalog_id_conflicts_table(games: DataFrame) -> DataFrame:
    """Ids held by two or more game rows, with their distinct titles and rows."""
    row = F.struct(*[F.col(c) for c in GAME_COLUMNS])
    per_row = games.groupBy("id", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("id").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct(F.col("_row.title")).alias("n_titles"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
    return per_id.where(F.col("n_rows") >= 2).select(
        "id", F.col("n_rows").cast("bigint"), "n_titles", "n_distinct_rows")


# Jobs over an input folder.

def game_lookup(spark: SparkSession, data_dir: str, id: int = 777770) -> DataFrame:
    return game_lookup_table(Inputs(spark, data_dir).games, id)


def game_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_prices_table(Inputs(spark, data_dir).games)


def genre_frequency(spark: SparkSession, data_dir: str, min_count: int = 1000) -> DataFrame:
    return genre_frequency_table(Inputs(spark, data_dir).games, min_count)


def genre_frequency_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_frequency_from_text_table(Inputs(spark, data_dir).games)


def catalog_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_id_conflicts_table(Inputs(spark, data_dir).games)


# DuckDB SQL stating what the jobs above return with their default parameters.

_GAMES = f"WITH games AS ({cleaning.CLEAN_GAMES_SQL})"
# Plain decimal numeral after trimming spaces, else 0.
PRICE_NUMBER_SQL = ("COALESCE(CASE WHEN regexp_full_match(trim(price), '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                    "THEN TRY_CAST(trim(price) AS DOUBLE) END, 0.0)")

GAME_LOOKUP_SQL = f"""{_GAMES}
SELECT id, title, genres, tags, release_date, price FROM games WHERE id = 777770
ORDER BY title NULLS LAST,
         concat(COALESCE(array_to_string(tags, ' '), ''), ' ', COALESCE(array_to_string(genres, ' '), ''))
LIMIT 1
"""

GAME_PRICES_SQL = f"""{_GAMES}
SELECT id, price AS price_text, {PRICE_NUMBER_SQL} AS price FROM games
"""

COMPLETE_GAMES_SQL = """id IS NOT NULL AND title IS NOT NULL AND genres IS NOT NULL AND tags IS NOT NULL
  AND release_date IS NOT NULL AND price IS NOT NULL AND developer IS NOT NULL"""

GENRE_FREQUENCY_SQL = f"""{_GAMES}
SELECT genre, COUNT(*) AS n_games FROM (SELECT UNNEST(genres) AS genre FROM games WHERE {COMPLETE_GAMES_SQL})
WHERE genre IS NOT NULL GROUP BY genre HAVING COUNT(*) >= 1000
"""

GENRE_FREQUENCY_FROM_TEXT_SQL = f"""{_GAMES}
SELECT genre, COUNT(*) AS n_games
FROM (SELECT trim(UNNEST(string_split(array_to_string(genres, ', '), ','))) AS genre
      FROM games WHERE genres IS NOT NULL)
WHERE genre <> '' GROUP BY genre
"""

CATALOG_ID_CONFLICTS_SQL = f"""{_GAMES}
SELECT id, COUNT(*) AS n_rows, COUNT(DISTINCT title) AS n_titles,
       COUNT(DISTINCT (id, title, genres, tags, release_date, price, developer)) AS n_distinct_rows
FROM games GROUP BY id HAVING COUNT(*) >= 2
"""
