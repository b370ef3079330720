"""Dump-line ingestion: decode, quarantine, upsert libraries and refresh review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import cleaning
from playlytics.plans.inputs import Inputs
from playlytics.plans.tables import (
    FACTS_LINEAGE, REVIEW_FACTS_COLUMNS, build_review_facts, refreshed_years_path, review_facts_columns,
    review_facts_with_lineage, stored_review_facts,
)
from playlytics.session import ensure_checkpoint_dir, latest_version, table_path, write_table
from playlytics.sources import literal


def decoded_lines(inp: Inputs) -> DataFrame:
    """Distinct dump lines, each with its record as JSON or the reason it is bad."""
    return literal.decode_lines(literal.distinct_lines(inp.raw.literal_lines))


def decoded_lines_stored(inp: Inputs) -> DataFrame:
    """The decoded lines, checkpointed so decoding runs once for several outputs."""
    ensure_checkpoint_dir(inp.spark)
    return decoded_lines(inp).checkpoint()


def _write_ingest(spark: SparkSession, data_dir: str, name: str, records: DataFrame,
                  decoded: DataFrame) -> DataFrame:
    path = write_table(records, table_path(spark, data_dir, name))
    write_table(literal.bad_lines(decoded), table_path(spark, data_dir, f"{name}_quarantine"))
    return spark.read.parquet(path).select(*records.columns)


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode dumped review lines into typed records; bad lines go to quarantine."""
    decoded = decoded_lines_stored(Inputs(spark, data_dir))
    return _write_ingest(spark, data_dir, "review_lines", literal.review_records(decoded), decoded)


def ingest_library_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode dumped library lines into typed records; bad lines go to quarantine."""
    decoded = decoded_lines_stored(Inputs(spark, data_dir))
    return _write_ingest(spark, data_dir, "library_lines", literal.library_records(decoded), decoded)


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every distinct dump line that decodes to no record."""
    bad = literal.bad_lines(decoded_lines(Inputs(spark, data_dir)))
    path = write_table(bad, table_path(spark, data_dir, "lines_quarantine"))
    return spark.read.parquet(path).select("file", "line_no", "source", "fetched_at", "line")


def latest_library_per_user(records: DataFrame) -> DataFrame:
    """Each player's newest dumped library: latest fetched_at, then greater file, then line_no.

    ``max`` over a struct led by the ordering keys aggregates partially on
    every task, so a player dumped many times never gathers in one place.
    """
    newest = F.max(F.struct("fetched_at", "file", "line_no", "items")).alias("_m")
    return records.groupBy("user_id").agg(newest).select(
        "user_id", "_m.fetched_at", "_m.file", "_m.line_no", "_m.items")


def upsert_items(items: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace the rows of every dumped player with their newest dump, cleaned as the items table.

    Both parts are distinct and hold disjoint players, so their union needs
    no further de-duplication (and no shuffle of the whole table).
    """
    dumped = latest.select("user_id")
    kept = items.join(dumped, "user_id", "left_anti")
    fresh, _ = cleaning.clean_items(latest.select("user_id", "items"))
    return kept.unionByName(fresh)


def upsert_libraries_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest dumped library of each player into the stored items table.

    The first run starts from the cleaned libraries, later ones from the newest
    merged version. Each run writes a new version as a whole, so a stopped run
    changes nothing and merging the same dump again gives the same table. Bad
    lines and entries without a numeric game id go to quarantine.
    """
    inp = Inputs(spark, data_dir)
    path = table_path(spark, data_dir, "merged_items")
    stored = latest_version(spark, path)
    if stored:
        items = spark.read.parquet(stored).select(*cleaning.ITEMS_COLUMNS)
    else:
        items, bad = cleaning.clean_items(inp.raw.user_libraries)
        write_table(bad, table_path(spark, data_dir, "merged_items_quarantine"))
    decoded = decoded_lines_stored(inp)
    latest = latest_library_per_user(literal.library_records(decoded))
    write_table(literal.bad_lines(decoded), table_path(spark, data_dir, "merged_items_lines_quarantine"))
    write_table(cleaning.clean_items(latest.select("user_id", "items"))[1], table_path(spark, data_dir, "merged_items_quarantine"))
    return spark.read.parquet(write_table(upsert_items(items, latest), path)).select(*cleaning.ITEMS_COLUMNS)


def reviews_from_lines(records: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten and clean decoded review records as the review table is cleaned, keeping their line."""
    reviews, bad = cleaning.clean_reviews(records, lexicon, keep=["file", "line_no"])
    return reviews, bad


def refresh_review_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add dumped reviews to the stored review facts, rewriting only touched posted years.

    The years that receive rows are written as a new version beside the built table, which is built first if
    it never was; all other years keep their files. A run that stops before its years are stored changes
    nothing. A log names the dump lines already applied, which later runs skip before decoding. It grows after
    the years are stored, and rows carry the line they came from, so a run after a stop between the two
    replaces what the stopped one had added.
    """
    inp = Inputs(spark, data_dir)
    ensure_checkpoint_dir(spark)
    if not latest_version(spark, table_path(spark, data_dir, "review_facts")):
        build_review_facts(spark, data_dir)
    stored = stored_review_facts(spark, data_dir)
    years = refreshed_years_path(spark, data_dir, latest_version(spark, table_path(spark, data_dir, "review_facts")))
    log, lines = f"{years}/lines", literal.distinct_lines(inp.raw.literal_lines)
    if applied := latest_version(spark, log):
        lines = lines.join(spark.read.parquet(applied), ["file", "line_no"], "left_anti")
    decoded = literal.decode_lines(lines).checkpoint()
    handled = decoded.select("file", "line_no")
    if handled.isEmpty():
        return review_facts_columns(stored)
    reviews, _ = reviews_from_lines(literal.review_records(decoded), inp.raw.sentiment_lexicon)
    fresh_facts = cleaning.review_facts(reviews, inp.games, keep=["file", "line_no"])
    fresh_facts = review_facts_with_lineage(fresh_facts, F.col("file"), F.col("line_no")).checkpoint()
    touched = fresh_facts.select("posted_year").distinct()
    old_rows = stored.join(touched, stored["posted_year"].eqNullSafe(touched["posted_year"]), "left_semi").join(
        handled, (F.col("src_file") == handled["file"]) & (F.col("src_line_no") == handled["line_no"]), "left_anti")
    if not touched.isEmpty():
        write_table(old_rows.select(*REVIEW_FACTS_COLUMNS, *FACTS_LINEAGE).unionByName(fresh_facts), years, ["posted_year"])
    write_table(handled.unionByName(spark.read.parquet(applied)) if applied else handled, log)
    return review_facts_columns(stored_review_facts(spark, data_dir))


def library_growth_by_fetch_day_table(decoded: DataFrame) -> DataFrame:
    """Per day the dump lines were fetched (session time zone): lines read, bad lines, players, games listed.

    Counts are over distinct dump lines of the library source; players and
    listed games come from the lines that decode.
    """
    lib = decoded.where(F.col("source") == literal.LIBRARY_SOURCE)
    records = literal.library_records(lib)
    good = records.groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count_distinct("user_id").alias("n_players"),
        F.sum(F.size("items")).cast("bigint").alias("n_entries"),
    )
    lines = lib.groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("n_bad_lines"),
    )
    return lines.join(good, "fetch_day", "left").select(
        "fetch_day", "n_lines", "n_bad_lines",
        F.coalesce(F.col("n_players"), F.lit(0)).cast("bigint").alias("n_players"),
        F.coalesce(F.col("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
    )


def library_growth_by_fetch_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl progress of the library dumps per fetch day."""
    return library_growth_by_fetch_day_table(decoded_lines(Inputs(spark, data_dir)))
