"""Streaming jobs equal their batch counterparts and survive a replayed batch."""

import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playlytics.functions.text import sentiment_label
from playlytics.plans import ingest
from playlytics.streaming import lines


@pytest.fixture()
def fresh_output(spark):
    previous = spark.conf.get("spark.playlytics.output.dir")
    spark.conf.set("spark.playlytics.output.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield spark.conf.get("spark.playlytics.output.dir")
    spark.conf.set("spark.playlytics.output.dir", previous)


def _batch_reviews(spark, data_dir):
    decoded = ingest.decoded_lines(ingest.Inputs(spark, data_dir))
    lexicon = ingest.Inputs(spark, data_dir).raw.sentiment_lexicon
    return lines.clean_review_lines(decoded, lexicon)[0]


def _forget_last_commit(root: str) -> None:
    """Make the query replay its last batch, as after a crash before the commit."""
    commits = sorted(glob.glob(f"{root}/_checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_review_stream_equals_batch_and_replays_once(spark, odd, fresh_output):
    expected = Counter(tuple(r) for r in _batch_reviews(spark, odd).collect())
    first = Counter(tuple(r) for r in lines.stream_review_ingest(spark, odd).collect())
    assert first == expected
    again = Counter(tuple(r) for r in lines.stream_review_ingest(spark, odd).collect())
    assert again == expected
    root = glob.glob(f"{fresh_output}/*/stream/review_ingest")[0]
    _forget_last_commit(root)
    replayed = Counter(tuple(r) for r in lines.stream_review_ingest(spark, odd).collect())
    assert replayed == expected


def test_sentiment_stream_counts(spark, odd, fresh_output):
    rows = _batch_reviews(spark, odd).where(F.col("posted").isNotNull() & F.col("recommend").isNotNull())
    expected = {(r[0], r[1]): r[2] for r in rows.groupBy(
        F.year("posted"), sentiment_label(F.col("sentiment_analysis"))).count().collect()}
    got = {(r.posted_year, r.sentiment): r.n_reviews for r in lines.stream_sentiment_by_posted_year(spark, odd).collect()}
    assert got == expected
    root = glob.glob(f"{fresh_output}/*/stream/sentiment_by_posted_year")[0]
    _forget_last_commit(root)
    replayed = {(r.posted_year, r.sentiment): r.n_reviews
                for r in lines.stream_sentiment_by_posted_year(spark, odd).collect()}
    assert replayed == expected


@pytest.fixture()
def sliced(spark, odd):
    """The odd tables with their dump lines in four files, a third of the lines copied into a second one."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(f"{odd}/sentiment_lexicon.parquet", f"{folder}/sentiment_lexicon.parquet")
    dumped = spark.read.parquet(f"{odd}/literal_lines.parquet")
    for part in range(4):
        here = (F.col("line_no") % 4 == part) | ((F.col("line_no") % 3 == 0) & (F.col("line_no") % 4 == (part + 1) % 4))
        dumped.where(here).coalesce(1).write.mode("append").parquet(f"{folder}/literal_lines.parquet")
    return folder


@pytest.mark.parametrize("name", ["stream_review_ingest", "stream_sentiment_by_posted_year", "stream_library_upsert"])
def test_stopped_stream_goes_on_without_loss_or_repeats(spark, odd, sliced, fresh_output, monkeypatch, name):
    stream = getattr(lines, name)
    expected = Counter(tuple(r) for r in stream(spark, odd).collect())
    write, written = lines.BatchFolders.write, []

    def stop_in_third_batch(self, df, table, batch_id):
        written.append((table, batch_id))
        write(self, df, table, batch_id)
        if batch_id == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(lines.BatchFolders, "write", stop_in_third_batch)
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream(spark, sliced, batch_bytes=1)
    assert {batch_id for _, batch_id in written} == {0, 1, 2}
    assert Counter(tuple(r) for r in stream(spark, sliced, batch_bytes=1).collect()) == expected


def test_stream_without_lines_gives_an_empty_table(spark, odd, fresh_output):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.symlink(f"{odd}/sentiment_lexicon.parquet", f"{folder}/sentiment_lexicon.parquet")
    os.mkdir(f"{folder}/literal_lines.parquet")
    assert lines.stream_review_ingest(spark, folder).collect() == []
    assert lines.stream_sentiment_by_posted_year(spark, folder).collect() == []
    assert lines.stream_library_upsert(spark, folder).collect() == []
