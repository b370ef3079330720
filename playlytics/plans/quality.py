"""Data-quality reports: profiles, null counts, repeated players, count mismatches, date failures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.dates import POSTED_BAD, posted_date, posted_status
from playlytics.functions.numbers import digits_to_long, is_digit_id
from playlytics.operators import cleaning
from playlytics.operators.cleaning import flatten_reviews
from playlytics.operators.ranking import top_k_per_group
from playlytics.plans.inputs import Inputs
from playlytics.sources.raw import RAW_SCHEMAS


def table_profile_table(df: DataFrame) -> DataFrame:
    """Per top-level column: its type, its non-null count and the table's row count.

    All counts come from one aggregate over the table, turned into rows.
    """
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(c) for c in cols])
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = wide.unpivot(["_rows"], cols, "column_name", "non_null")
    return long.select(
        "column_name",
        F.element_at(types, F.col("column_name")).alias("data_type"),
        F.col("non_null").cast("bigint"),
        F.col("_rows").cast("bigint").alias("rows"),
    )


def null_counts_table(df: DataFrame) -> DataFrame:
    """Per top-level column: the number of rows where it is null."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "n_null").select("column_name", F.col("n_null").cast("bigint"))


def _repeated_users(df: DataFrame, table_name: str) -> DataFrame:
    """Players in two or more rows; whole rows are compared only for those players.

    Counting rows per player shuffles one small row per player and task; the
    wide rows (with their lists) are shuffled only for the repeated players.
    """
    repeated = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("user_id")
    row = F.struct(*[F.col(c) for c in df.columns])
    candidates = df.join(repeated, "user_id", "left_semi")
    per_row = candidates.groupBy("user_id", row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_user = per_row.groupBy("user_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    return per_user.where(F.col("n_rows") >= 2).select(
        F.lit(table_name).alias("table_name"), "user_id", "n_rows", "n_distinct_rows")


def duplicate_user_records_table(libraries: DataFrame, reviews: DataFrame) -> DataFrame:
    """Players found in two or more rows of the raw library or review table."""
    return _repeated_users(libraries, "user_libraries").unionByName(_repeated_users(reviews, "user_reviews"))


def items_count_mismatch_table(libraries: DataFrame) -> DataFrame:
    """Distinct library rows whose stated count is null or differs from the list length.

    The per-row test runs before the de-duplication, so only mismatching rows
    are shuffled.
    """
    n_entries = F.coalesce(F.size(F.col("items")), F.lit(0)).cast("bigint")
    bad = libraries.where(F.col("items_count").isNull() | (F.col("items_count") != F.coalesce(F.size("items"), F.lit(0))))
    return bad.distinct().select("user_id", "steam_id", "items_count", n_entries.alias("n_entries"))


def posted_date_failures_table(reviews: DataFrame) -> DataFrame:
    """Posted texts that give no date, their review count and whether cleaning drops them."""
    flat = flatten_reviews(reviews).select("posted")
    failed = flat.where(posted_date(F.col("posted")).isNull())
    return failed.groupBy("posted").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.first(posted_status(F.col("posted")) == F.lit(POSTED_BAD)).alias("dropped"),
    )


# Jobs over an input folder.

CLEAN_TABLES = ("games", "items", "reviews")


def _table(inp: Inputs, name: str) -> DataFrame:
    if name in RAW_SCHEMAS:
        return getattr(inp.raw, name)
    if name in CLEAN_TABLES:
        return getattr(inp, name)
    raise ValueError(f"unknown table: {name}")


def table_profile(spark: SparkSession, data_dir: str, table: str = "user_reviews") -> DataFrame:
    if table not in RAW_SCHEMAS:
        raise ValueError(f"unknown raw table: {table}")
    return table_profile_table(_table(Inputs(spark, data_dir), table))


def null_counts(spark: SparkSession, data_dir: str, table: str = "game_catalog") -> DataFrame:
    return null_counts_table(_table(Inputs(spark, data_dir), table))


def duplicate_user_records(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return duplicate_user_records_table(inp.raw.user_libraries, inp.raw.user_reviews)


def items_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return items_count_mismatch_table(Inputs(spark, data_dir).raw.user_libraries)


def posted_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return posted_date_failures_table(Inputs(spark, data_dir).raw.user_reviews)


# DuckDB SQL stating what the jobs above return with their default parameters.

NULL_COUNTS_SQL = """
SELECT column_name, CAST(n_null AS BIGINT) AS n_null FROM (
  SELECT COUNT(*) FILTER (WHERE id IS NULL) AS id, COUNT(*) FILTER (WHERE title IS NULL) AS title,
         COUNT(*) FILTER (WHERE app_name IS NULL) AS app_name, COUNT(*) FILTER (WHERE genres IS NULL) AS genres,
         COUNT(*) FILTER (WHERE tags IS NULL) AS tags, COUNT(*) FILTER (WHERE specs IS NULL) AS specs,
         COUNT(*) FILTER (WHERE release_date IS NULL) AS release_date,
         COUNT(*) FILTER (WHERE price IS NULL) AS price, COUNT(*) FILTER (WHERE publisher IS NULL) AS publisher,
         COUNT(*) FILTER (WHERE developer IS NULL) AS developer,
         COUNT(*) FILTER (WHERE reviews_url IS NULL) AS reviews_url,
         COUNT(*) FILTER (WHERE early_access IS NULL) AS early_access
  FROM game_catalog) UNPIVOT (n_null FOR column_name IN (*))
"""

ITEMS_COUNT_MISMATCH_SQL = """
SELECT user_id, steam_id, items_count, CAST(COALESCE(len(items), 0) AS BIGINT) AS n_entries
FROM (SELECT DISTINCT * FROM user_libraries)
WHERE items_count IS NULL OR items_count <> COALESCE(len(items), 0)
"""

DUPLICATE_USER_RECORDS_SQL = """
SELECT 'user_libraries' AS table_name, user_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (user_id, items_count, steam_id, user_url, items)) AS n_distinct_rows
FROM user_libraries GROUP BY user_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'user_reviews' AS table_name, user_id, COUNT(*) AS n_rows,
       COUNT(DISTINCT (user_id, user_url, reviews)) AS n_distinct_rows
FROM user_reviews GROUP BY user_id HAVING COUNT(*) >= 2
"""

POSTED_DATE_FAILURES_SQL = f"""
SELECT posted, COUNT(*) AS n_reviews, bool_and(no_year_date IS NULL) AS dropped
FROM ({cleaning.REVIEW_DATES_SQL}) WHERE posted_date IS NULL GROUP BY posted
"""


# Review ratings: the helpful and funny texts as counts.
HELPFUL_PATTERN = r"^\s*([0-9][0-9,]*) of ([0-9][0-9,]*) (?:people|person) \([0-9]+%\) found this review helpful\s*$"
FUNNY_PATTERN = r"^\s*([0-9][0-9,]*) (?:people|person) found this review funny\s*$"
NO_RATINGS = "No ratings yet"


def _count_of(text, pattern: str, group: int):
    digits = F.regexp_replace(F.regexp_extract(text, pattern, group), ",", "")
    return F.when(text.rlike(pattern), digits.try_cast("bigint"))


def review_helpfulness_table(reviews: DataFrame) -> DataFrame:
    """Per reviewed game: how many readers rated its reviews, found them helpful, or funny.

    ``helpful`` reads ``<h> of <n> people (<p>%) found this review helpful`` (``No ratings
    yet`` is 0 of 0) and ``funny`` reads ``<f> people found this review funny`` (empty is 0);
    other texts count as unknown and are left out of the sums. Review elements whose item id
    (spaces ignored) is a number count; one row per such id.
    """
    flat = flatten_reviews(reviews)
    item = F.trim(F.col("item_id"))
    helpful = F.col("helpful")
    funny = F.col("funny")
    rows = flat.where(is_digit_id(item)).select(
        digits_to_long(item).alias("item_id"),
        F.when(helpful == F.lit(NO_RATINGS), F.lit(0).cast("bigint")).otherwise(
            _count_of(helpful, HELPFUL_PATTERN, 1)).alias("h"),
        F.when(helpful == F.lit(NO_RATINGS), F.lit(0).cast("bigint")).otherwise(
            _count_of(helpful, HELPFUL_PATTERN, 2)).alias("r"),
        F.when(funny == F.lit(""), F.lit(0).cast("bigint")).otherwise(_count_of(funny, FUNNY_PATTERN, 1)).alias("f"),
    )
    out = rows.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("r").cast("bigint").alias("n_rated"),
        F.sum("h").cast("bigint").alias("n_helpful"),
        F.sum("f").cast("bigint").alias("n_funny"),
    )
    share = F.when(F.col("n_rated") > 0, F.col("n_helpful") / F.col("n_rated"))
    return out.select("item_id", "n_reviews", "n_rated", "n_helpful", share.alias("helpful_share"), "n_funny")


def review_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_helpfulness_table(Inputs(spark, data_dir).raw_reviews)


_HELPFUL_SQL_PATTERN = HELPFUL_PATTERN.replace("'", "''")
_FUNNY_SQL_PATTERN = FUNNY_PATTERN.replace("'", "''")

REVIEW_HELPFULNESS_SQL = f"""
WITH e AS (SELECT r.item_id AS raw_id, r.helpful, r.funny
           FROM (SELECT UNNEST(reviews) AS r FROM user_reviews)),
rows AS (
  SELECT TRY_CAST(trim(raw_id) AS BIGINT) AS item_id,
    CASE WHEN helpful = 'No ratings yet' THEN 0 WHEN regexp_matches(helpful, '{_HELPFUL_SQL_PATTERN}')
         THEN TRY_CAST(replace(regexp_extract(helpful, '{_HELPFUL_SQL_PATTERN}', 1), ',', '') AS BIGINT) END AS h,
    CASE WHEN helpful = 'No ratings yet' THEN 0 WHEN regexp_matches(helpful, '{_HELPFUL_SQL_PATTERN}')
         THEN TRY_CAST(replace(regexp_extract(helpful, '{_HELPFUL_SQL_PATTERN}', 2), ',', '') AS BIGINT) END AS r,
    CASE WHEN funny = '' THEN 0 WHEN regexp_matches(funny, '{_FUNNY_SQL_PATTERN}')
         THEN TRY_CAST(replace(regexp_extract(funny, '{_FUNNY_SQL_PATTERN}', 1), ',', '') AS BIGINT) END AS f
  FROM e
  WHERE regexp_full_match(trim(raw_id), '[0-9]+') AND TRY_CAST(trim(raw_id) AS BIGINT) IS NOT NULL)
SELECT item_id, COUNT(*) AS n_reviews, CAST(SUM(r) AS BIGINT) AS n_rated, CAST(SUM(h) AS BIGINT) AS n_helpful,
       CASE WHEN SUM(r) > 0 THEN SUM(h) / SUM(r) END AS helpful_share, CAST(SUM(f) AS BIGINT) AS n_funny
FROM rows GROUP BY item_id
"""


# Standard deviations on each side of a 95 % confidence interval.
CONFIDENCE = 1.96


def top_helpful_reviews_table(reviews: DataFrame, k: int = 3) -> DataFrame:
    """Per reviewed game, the ``k`` reviews readers found most helpful.

    Only reviews rated by at least one reader count. Order: the lower end of the
    95 % confidence interval of the helpful share (Wilson's, to nine decimals)
    descending, so 990 of 1,000 comes before 1 of 1; then more ratings, then
    user_id and review text ascending (null text first). Review elements whose item id (spaces ignored) is
    a number count, as in ``review_helpfulness_table``.
    """
    flat = flatten_reviews(reviews)
    item = F.trim(F.col("item_id"))
    helpful = F.col("helpful")
    rows = flat.where(is_digit_id(item)).select(
        digits_to_long(item).alias("item_id"), "user_id", "review",
        _count_of(helpful, HELPFUL_PATTERN, 1).alias("n_helpful"),
        _count_of(helpful, HELPFUL_PATTERN, 2).alias("n_rated"),
    ).where(F.col("n_rated") > 0)
    rows = rows.withColumn("helpful_share", F.col("n_helpful") / F.col("n_rated"))
    share, n, z2 = F.col("helpful_share"), F.col("n_rated"), F.lit(CONFIDENCE ** 2)
    low = (share + z2 / (2 * n) - CONFIDENCE * F.sqrt((share * (1 - share) + z2 / (4 * n)) / n)) / (1 + z2 / n)
    order = [F.desc(F.round(low, 9)), F.desc("n_rated"), F.asc("user_id"), F.asc_nulls_first("review")]
    ranked = top_k_per_group(rows, ["item_id"], k, order)
    return ranked.select("item_id", "rank", "user_id", "n_helpful", "n_rated", "helpful_share", "review")


def top_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_helpful_reviews_table(Inputs(spark, data_dir).raw_reviews)


TOP_HELPFUL_REVIEWS_SQL = f"""
WITH e AS (SELECT user_id, r.item_id AS raw_id, r.helpful, r.review
           FROM (SELECT user_id, UNNEST(reviews) AS r FROM user_reviews)),
rows AS (
  SELECT TRY_CAST(trim(raw_id) AS BIGINT) AS item_id, user_id, review,
    CASE WHEN regexp_matches(helpful, '{_HELPFUL_SQL_PATTERN}')
         THEN TRY_CAST(replace(regexp_extract(helpful, '{_HELPFUL_SQL_PATTERN}', 1), ',', '') AS BIGINT) END AS n_helpful,
    CASE WHEN regexp_matches(helpful, '{_HELPFUL_SQL_PATTERN}')
         THEN TRY_CAST(replace(regexp_extract(helpful, '{_HELPFUL_SQL_PATTERN}', 2), ',', '') AS BIGINT) END AS n_rated
  FROM e
  WHERE regexp_full_match(trim(raw_id), '[0-9]+') AND TRY_CAST(trim(raw_id) AS BIGINT) IS NOT NULL),
rated AS (SELECT *, n_helpful / n_rated AS helpful_share FROM rows WHERE n_rated > 0),
bounded AS (SELECT *, round((helpful_share + {CONFIDENCE ** 2} / (2 * n_rated) - {CONFIDENCE}::DOUBLE * sqrt(
  (helpful_share * (1 - helpful_share) + {CONFIDENCE ** 2} / (4 * n_rated)) / n_rated)) / (1 + {CONFIDENCE ** 2} / n_rated), 9) AS low
  FROM rated)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY low DESC, n_rated DESC, user_id,
                                        review NULLS FIRST) AS INT) AS rank,
       user_id, n_helpful, n_rated, helpful_share, review
FROM bounded QUALIFY rank <= 3
"""
