"""Raw input tables, read with declared schemas.

Every raw table is one Parquet dataset named after the table inside an input
folder. Declaring the schema keeps types stable and lets the scan prune columns
and push filters without inferring anything from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LIBRARY_ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("playtime_forever", T.LongType()),
    T.StructField("playtime_2weeks", T.LongType()),
])

REVIEW_ITEM = T.StructType([
    T.StructField("funny", T.StringType()),
    T.StructField("posted", T.StringType()),
    T.StructField("last_edited", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("helpful", T.StringType()),
    T.StructField("recommend", T.BooleanType()),
    T.StructField("review", T.StringType()),
])

GAME_CATALOG = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("specs", T.ArrayType(T.StringType())),
    T.StructField("release_date", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("developer", T.StringType()),
    T.StructField("reviews_url", T.StringType()),
    T.StructField("early_access", T.BooleanType()),
])

USER_LIBRARIES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("items_count", T.LongType()),
    T.StructField("steam_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("items", T.ArrayType(LIBRARY_ITEM)),
])

USER_REVIEWS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("user_url", T.StringType()),
    T.StructField("reviews", T.ArrayType(REVIEW_ITEM)),
])

LITERAL_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SENTIMENT_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DecimalType(4, 3)),
    T.StructField("subjectivity", T.DecimalType(4, 3)),
])

RAW_SCHEMAS: dict[str, T.StructType] = {
    "game_catalog": GAME_CATALOG,
    "user_libraries": USER_LIBRARIES,
    "user_reviews": USER_REVIEWS,
    "literal_lines": LITERAL_LINES,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}


def raw_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_path(data_dir, name))


class RawTables:
    """Lazy accessors for the five raw tables of one input folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)
