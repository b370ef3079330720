"""Streaming ingestion of dump lines with exactly-once output.

Dump lines are read as a file stream and handled per micro-batch with
``foreachBatch``. Exactly-once output rests on two rules:

* Spark's state store holds the (file, line_no) key of every line seen, so a
  line copied into a later file slice, or delivered twice, reaches one batch
  only. A batch looks up just the keys of its own lines, however long the
  history is, and a batch replayed after a crash starts from the same state;
* every micro-batch writes only into folders named after its batch id,
  replacing them, so a replayed batch rewrites the same files instead of
  adding to them.

State and progress live in a checkpoint folder under the job's output folder,
so a restarted query resumes after the last committed batch. Late lines
(fetched before lines already seen) are handled like any other: nothing is
dropped by event time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.text import SENTIMENT_LABELS, sentiment_label
from playlytics.operators import cleaning
from playlytics.plans.ingest import latest_library_per_user
from playlytics.session import table_path
from playlytics.sources import literal
from playlytics.sources.raw import LITERAL_LINES, raw_path, read_raw

REVIEW_COLUMNS = ["file", "line_no", "user_id", "item_id", "posted", "recommend", "review", "sentiment_analysis"]
REVIEW_SCHEMA = ("file string, line_no bigint, user_id string, item_id bigint, posted date, recommend boolean, "
                 "review string, sentiment_analysis int")
TOTALS_SCHEMA = "posted_year int, sentiment string, n_reviews bigint"
LIBRARY_SCHEMA = ("user_id string, fetched_at timestamp, file string, line_no bigint, items "
                  + literal.LIBRARY_RECORD["items"].dataType.simpleString())

# Keys of seen lines are kept outside the JVM heap, in files that only hold changes.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Most input that one micro-batch takes; a larger single file is taken whole.
BATCH_BYTES = 16 * 2**30


def _file_status(spark: SparkSession, path: str):
    """Status of ``path`` in the session's file system, or None where nothing is."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath) if fs.exists(jpath) else None


def line_stream(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Distinct dump lines of ``data_dir`` as a stream, each (file, line_no) once over all batches.

    The table may be a folder of files, each picked up as it appears, or a
    single file, which is watched through its folder with a name filter.
    """
    path = raw_path(data_dir, "literal_lines")
    reader = spark.readStream.schema(LITERAL_LINES).option("maxBytesPerTrigger", batch_bytes)
    status = _file_status(spark, path)
    if status is None or status.isDirectory():
        return literal.distinct_lines(reader.parquet(path))
    folder, name = path.rsplit("/", 1)
    return literal.distinct_lines(reader.option("pathGlobFilter", name).parquet(folder))


class BatchFolders:
    """Per-batch output folders under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | None = None) -> str:
        base = f"{self.root}/{name}"
        return base if batch_id is None else f"{base}/batch={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def read(self, name: str, schema: str, batch_id: int | None = None) -> DataFrame:
        """Rows of one batch, or of all with their ``batch``; none where nothing was written."""
        path = self.path(name, batch_id)
        if batch_id is None:
            schema = f"{schema}, batch bigint"
        if _file_status(self.spark, path) is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)


def clean_review_lines(decoded: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Review rows of decoded lines, cleaned like the review table, with their line."""
    reviews, bad = cleaning.clean_reviews(literal.review_records(decoded), lexicon, keep=["file", "line_no"])
    return reviews.select(*REVIEW_COLUMNS), bad


def _ingest_reviews(folders: BatchFolders, lexicon: DataFrame, lines: DataFrame, batch_id: int) -> DataFrame:
    """Decode and clean a batch's new lines, writing its reviews and quarantines."""
    decoded = literal.decode_lines(lines).persist()
    try:
        reviews, bad_ids = clean_review_lines(decoded, lexicon)
        folders.write(reviews, "reviews", batch_id)
        folders.write(literal.bad_lines(decoded), "quarantine", batch_id)
        folders.write(bad_ids, "quarantine_items", batch_id)
    finally:
        decoded.unpersist()
    return folders.spark.read.parquet(folders.path("reviews", batch_id))


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Handle everything that has arrived, then stop."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE_CONF)
    conf.set(STATE_STORE_CONF, STATE_STORE)
    try:
        query = (
            stream.writeStream.foreachBatch(handler)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        conf.set(STATE_STORE_CONF, before)
    query.awaitTermination()


def stream_review_ingest(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Decode, clean, label and append dumped review lines as they arrive."""
    folders = BatchFolders(spark, table_path(spark, data_dir, "stream/review_ingest"))
    lexicon = read_raw(spark, data_dir, "sentiment_lexicon")

    def handle(lines: DataFrame, batch_id: int) -> None:
        _ingest_reviews(folders, lexicon, lines, batch_id)

    _run(line_stream(spark, data_dir, batch_bytes), handle, folders.path("_checkpoint"))
    return folders.read("reviews", REVIEW_SCHEMA).drop("batch")


def stream_sentiment_by_posted_year(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running review counts per posted year and sentiment label over dumped reviews.

    Each batch adds the counts of its own new rows to the totals that the
    batch before it stored, and stores the sums as its own. A replayed batch
    starts from the same totals again.
    """
    folders = BatchFolders(spark, table_path(spark, data_dir, "stream/sentiment_by_posted_year"))
    lexicon = read_raw(spark, data_dir, "sentiment_lexicon")

    def handle(lines: DataFrame, batch_id: int) -> None:
        reviews = _ingest_reviews(folders, lexicon, lines, batch_id)
        counted = reviews.where(F.col("posted").isNotNull() & F.col("recommend").isNotNull()).where(
            F.col("sentiment_analysis").isin(*SENTIMENT_LABELS))
        fresh = counted.select(F.year("posted").alias("posted_year"),
                               sentiment_label(F.col("sentiment_analysis")).alias("sentiment"),
                               F.lit(1).cast("bigint").alias("n_reviews"))
        before = folders.read("totals", TOTALS_SCHEMA, batch_id - 1)
        totals = fresh.unionByName(before).groupBy("posted_year", "sentiment").agg(
            F.sum("n_reviews").alias("n_reviews"))
        folders.write(totals, "totals", batch_id)

    _run(line_stream(spark, data_dir, batch_bytes), handle, folders.path("_checkpoint"))
    totals = folders.read("totals", TOTALS_SCHEMA)
    return totals.where(F.col("batch") == totals.agg(F.max("batch")).scalar()).drop("batch")


def stream_library_upsert(spark: SparkSession, data_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Keep each player's newest dumped library as dump lines stream in.

    Each batch stores only its own newest record per player. The table is
    read as the newest record per player over all batches, ordered by
    fetched_at, then file, then line_no, so a late line never replaces a newer
    record whatever order lines arrive in, and no batch rewrites other
    players' records.
    """
    folders = BatchFolders(spark, table_path(spark, data_dir, "stream/library_upsert"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        decoded = literal.decode_lines(lines).persist()
        try:
            folders.write(literal.bad_lines(decoded), "quarantine", batch_id)
            fresh = latest_library_per_user(literal.library_records(decoded))
            folders.write(fresh, "libraries", batch_id)
        finally:
            decoded.unpersist()

    _run(line_stream(spark, data_dir, batch_bytes), handle, folders.path("_checkpoint"))
    latest = latest_library_per_user(folders.read("libraries", LIBRARY_SCHEMA).drop("batch"))
    items, _ = cleaning.clean_items(latest.select("user_id", "items"))
    when = latest.select("user_id", "fetched_at")
    return items.join(when, "user_id").select(*cleaning.ITEMS_COLUMNS, "fetched_at")
