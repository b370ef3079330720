"""Decoding of Python-literal dump lines: pure unit tests and table laws."""

import pytest

from playlytics.plans import ingest

# Made-up dump lines for the tests.
GOOD_REVIEW = ("{'user_id': 'abc', 'user_url': 'http://x.example/abc', 'reviews': "
               "[{'funny': '', 'posted': 'Posted May 20.', 'item_id': '10', 'recommend': True, "
               "'review': 'nice\\xa0game'}]}")
GOOD_LIBRARY = ("{'user_id': '7656', 'items_count': 1, 'steam_id': '7656', 'user_url': None, "
                "'items': [{'item_id': '10', 'item_name': 'X', 'playtime_forever': 5, 'playtime_2weeks': None}]}")


def test_good_plus_bad_equals_distinct_lines(spark, odd):
    lines = spark.read.parquet(f"{odd}/literal_lines.parquet")
    distinct = lines.dropDuplicates(["file", "line_no"])
    reviews = ingest.ingest_review_lines(spark, odd)
    libraries = ingest.ingest_library_lines(spark, odd)
    bad = ingest.quarantine_bad_lines(spark, odd)
    assert reviews.count() + libraries.count() + bad.count() == distinct.count()
    good_keys = reviews.select("file", "line_no").unionByName(libraries.select("file", "line_no"))
    assert good_keys.join(bad, ["file", "line_no"], "left_semi").count() == 0
    assert bad.join(lines, ["file", "line_no", "source", "fetched_at", "line"], "left_anti").count() == 0
