"""Stored tables: the cleaned games, items and reviews tables, review facts and exports.

Every job writes its table (and the rows it set aside) under the session's
output root and returns the table read back, so what a caller sees is what
was stored. Every job has its own folder, and every run writes a new version
there: a stopped run leaves no version that counts, and no run touches files
that an earlier result still reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlytics.operators import cleaning
from playlytics.plans.inputs import Inputs
from playlytics.session import latest_version, new_version, table_path, write_table, written_versions
from playlytics.sources import files

REVIEW_FACTS_COLUMNS = ["posted", "title", "sentiment_analysis", "recommend", "release_date", "posted_year"]
# Lineage kept in the stored review facts: the dump line a row came from (null for batch rows).
FACTS_LINEAGE = ["src_file", "src_line_no"]


def _store(spark: SparkSession, data_dir: str, name: str, clean: DataFrame,
           quarantine: DataFrame | None = None) -> DataFrame:
    path = write_table(clean, table_path(spark, data_dir, name))
    if quarantine is not None:
        write_table(quarantine, table_path(spark, data_dir, f"{name}_quarantine"))
    return spark.read.parquet(path).select(*clean.columns)


def clean_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed games table (bad ids quarantined) and return it."""
    games, bad = cleaning.clean_games(Inputs(spark, data_dir).raw.game_catalog)
    return _store(spark, data_dir, "games", games, bad)


def games_from_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Write the typed games table of a catalog dump in JSON lines (bad ids quarantined) and return it."""
    games, bad = cleaning.clean_games(files.read_json_lines(spark, path))
    return _store(spark, path, "games_from_json_lines", games, bad)


def unify_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one complete row per game of the catalog, libraries and reviews (records without an id quarantined)."""
    inp = Inputs(spark, data_dir)
    games, bad = cleaning.unified_catalog(inp.raw.game_catalog, inp.raw.user_libraries, inp.typed_reviews)
    return _store(spark, data_dir, "unified_games", games, bad)


def clean_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the playtime table (bad item ids quarantined) and return it."""
    items, bad = cleaning.clean_items(Inputs(spark, data_dir).raw.user_libraries)
    return _store(spark, data_dir, "items", items, bad)


def clean_items_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the playtime table restricted to numeric player ids and return it."""
    items = cleaning.numeric_player_ids(Inputs(spark, data_dir).items)
    return _store(spark, data_dir, "items_numeric_ids", items)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled review table (bad item ids quarantined) and return it."""
    inp = Inputs(spark, data_dir)
    reviews, bad = cleaning.clean_reviews(inp.raw_reviews, inp.raw.sentiment_lexicon)
    return _store(spark, data_dir, "reviews", reviews, bad)


def review_facts_with_lineage(facts: DataFrame, src_file=None, src_line_no=None) -> DataFrame:
    return facts.select(
        *REVIEW_FACTS_COLUMNS,
        (src_file if src_file is not None else F.lit(None).cast(T.StringType())).alias("src_file"),
        (src_line_no if src_line_no is not None else F.lit(None).cast(T.LongType())).alias("src_line_no"),
    )


def build_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review × catalog table partitioned by posted year and return it."""
    path = write_table(review_facts_with_lineage(Inputs(spark, data_dir).facts),
                       table_path(spark, data_dir, "review_facts"), ["posted_year"])
    return read_review_facts(spark, path)


FACTS_SCHEMA = T.StructType([
    T.StructField("posted", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("sentiment_analysis", T.IntegerType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("release_date", T.DateType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("src_line_no", T.LongType()),
    T.StructField("posted_year", T.IntegerType()),
])


def read_review_facts(spark: SparkSession, path: str) -> DataFrame:
    return review_facts_columns(spark.read.schema(FACTS_SCHEMA).parquet(path))


def review_facts_columns(facts: DataFrame) -> DataFrame:
    """The review facts without the lineage they are stored with."""
    return facts.select(*REVIEW_FACTS_COLUMNS[:-1], F.col("posted_year").cast("int"))


def refreshed_years_path(spark: SparkSession, data_dir: str, built: str) -> str:
    """Folder of the years that refreshes have rewritten since the review facts were ``built``."""
    return table_path(spark, data_dir, f"review_facts_refreshed/{built.rsplit('/', 1)[-1]}")


def stored_review_facts(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The stored review facts with their lineage, if they were ever built.

    A refresh stores whole posted years. Each replaces the same year of earlier refreshes and of the built
    table, whose other years are read from the files they always had.
    """
    built = latest_version(spark, table_path(spark, data_dir, "review_facts"))
    if not built:
        return None
    facts = spark.read.schema(FACTS_SCHEMA).parquet(built)
    for refresh in written_versions(spark, refreshed_years_path(spark, data_dir, built)):
        newer = spark.read.schema(FACTS_SCHEMA).parquet(refresh)
        for (year,) in newer.select("posted_year").distinct().collect():
            facts = facts.where(~F.col("posted_year").eqNullSafe(F.lit(year)))
        facts = facts.unionByName(newer)
    return facts


def prepare_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build games, items, reviews and review facts with their quarantines.

    Returns one row per table with the number of rows written, counted from
    the stored files. Running again after a stop writes new versions of all
    tables and never appends to a partial one.
    """
    inp = Inputs(spark, data_dir)
    games, games_bad = cleaning.clean_games(inp.raw.game_catalog)
    items, items_bad = cleaning.clean_items(inp.raw.user_libraries)
    reviews, reviews_bad = cleaning.clean_reviews(inp.raw_reviews, inp.raw.sentiment_lexicon)
    counts = []
    for name, clean, bad in (("games", games, games_bad), ("items", items, items_bad),
                             ("reviews", reviews, reviews_bad)):
        stored = _store(spark, data_dir, f"prepared/{name}", clean, bad)
        counts.append((name, stored))
    stored_games = counts[0][1]
    stored_reviews = counts[2][1]
    facts_path = write_table(review_facts_with_lineage(cleaning.review_facts(stored_reviews, stored_games)),
                             table_path(spark, data_dir, "prepared/review_facts"), ["posted_year"])
    counts.append(("review_facts", read_review_facts(spark, facts_path)))
    rows = [(name, df.count()) for name, df in counts]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def export_reviews_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table as CSV with a header and return it read back."""
    reviews = Inputs(spark, data_dir).reviews
    path = new_version(table_path(spark, data_dir, "export/reviews_csv"))
    files.write_csv(reviews, path)
    return files.read_csv(spark, path, reviews.schema)


def load_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export games, reviews and review facts as CSV, load them with the types found in their text and report these.

    One row per table and column: its type, the table's rows and the column's values. The loaded tables are stored.
    Reviews are scored once, into a stored table that both review exports read.
    """
    inp = Inputs(spark, data_dir)
    reviews = _store(spark, data_dir, "csv_source/reviews", inp.reviews)
    found = []
    for name, table in (("games", inp.games), ("reviews", reviews), ("review_facts", cleaning.review_facts(reviews, inp.games))):
        path = new_version(table_path(spark, data_dir, f"csv/{name}"))
        files.write_csv(table, path)
        loaded, profile = files.read_csv_finding_types(spark, path)
        write_table(loaded, table_path(spark, data_dir, f"from_csv/{name}"))
        found += [(name, *column) for column in profile]
    return spark.createDataFrame(found, "table_name string, column_name string, data_type string, n_rows long, n_values long")


def export_games_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the game table as CSV, list columns as JSON text, and return it read back."""
    games = Inputs(spark, data_dir).games
    lists = ["genres", "tags"]
    path = new_version(table_path(spark, data_dir, "export/games_csv"))
    files.write_csv(games, path)
    text_schema = T.StructType([T.StructField(c, T.StringType() if c in lists else games.schema[c].dataType)
                                for c in games.columns])
    back = files.read_csv(spark, path, text_schema)
    list_type = T.ArrayType(T.StringType())
    return back.select(*[F.from_json(F.col(c), list_type).alias(c) if c in lists else F.col(c)
                         for c in games.columns])


# DuckDB SQL stating what the stored tables hold.

CLEAN_GAMES_SQL = cleaning.CLEAN_GAMES_SQL
CLEAN_ITEMS_SQL = cleaning.CLEAN_ITEMS_SQL
CLEAN_ITEMS_NUMERIC_IDS_SQL = cleaning.CLEAN_ITEMS_NUMERIC_IDS_SQL
CLEAN_REVIEWS_SQL = cleaning.CLEAN_REVIEWS_SQL
UNIFY_CATALOG_SQL = cleaning.UNIFIED_CATALOG_SQL
BUILD_REVIEW_FACTS_SQL = cleaning.REVIEW_FACTS_SQL
# CSV keeps every value except that an empty string may come back as null.
EXPORT_REVIEWS_CSV_SQL = f"""
SELECT NULLIF(user_id, '') AS user_id, NULLIF(user_url, '') AS user_url, item_id, posted, recommend,
       NULLIF(review, '') AS review, sentiment_analysis
FROM ({cleaning.CLEAN_REVIEWS_SQL})
"""
EXPORT_GAMES_CSV_SQL = f"""
SELECT id, NULLIF(title, '') AS title, genres, tags, release_date, NULLIF(price, '') AS price,
       NULLIF(developer, '') AS developer
FROM ({cleaning.CLEAN_GAMES_SQL})
"""
PREPARE_TABLES_SQL = f"""
SELECT 'games' AS table_name, (SELECT COUNT(*) FROM ({cleaning.CLEAN_GAMES_SQL})) AS rows
UNION ALL SELECT 'items', (SELECT COUNT(*) FROM ({cleaning.CLEAN_ITEMS_SQL}))
UNION ALL SELECT 'reviews', (SELECT COUNT(*) FROM ({cleaning.CLEAN_REVIEWS_SQL}))
UNION ALL SELECT 'review_facts', (SELECT COUNT(*) FROM ({cleaning.REVIEW_FACTS_SQL}))
"""
