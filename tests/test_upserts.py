"""Library upserts and review-fact refreshes: brute-force comparison and reruns."""

import pytest
from playlytics.plans import ingest, reviews, tables


def test_sentiment_map_equals_counts(spark, sf001):
    counts = {r.sentiment: r.n_reviews for r in reviews.sentiment_by_year(spark, sf001).collect()}
    (row,) = reviews.sentiment_by_year_map(spark, sf001).collect()
    assert dict(row.counts) == counts
    (empty,) = reviews.sentiment_by_year_map(spark, sf001, year=1900).collect()
    assert dict(empty.counts) == {}


def test_results_stay_readable_and_inputs_apart(spark, odd, sf001, tmp_path):
    items = tables.clean_items(spark, odd)
    count = items.count()
    tables.prepare_tables(spark, odd)
    tables.clean_items(spark, odd)
    assert items.count() == count
    # Another input folder of the same name, with fewer rows.
    other = str(tmp_path / "odd")
    spark.read.parquet(f"{odd}/user_libraries.parquet").limit(5).write.parquet(f"{other}/user_libraries.parquet")
    spark.read.parquet(f"{odd}/literal_lines.parquet").limit(0).write.parquet(f"{other}/literal_lines.parquet")
    merged = ingest.upsert_libraries_from_lines(spark, other)
    assert merged.count() == tables.clean_items(spark, other).count() < count
