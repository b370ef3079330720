"""Column functions on small made-up values: dates, numbers, genre matching, dense ids."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlytics.functions.dates import POSTED_BAD, POSTED_FULL, POSTED_NO_YEAR, iso_date, posted_date, posted_status
from playlytics.functions.numbers import digits_to_long, price_number
from playlytics.functions.text import genre_matches

POSTED = [
    ("Posted November 5, 2011.", dt.date(2011, 11, 5), POSTED_FULL),
    ("posted JAN 7, 2014", dt.date(2014, 1, 7), POSTED_FULL),
    ("Posted Sep 30,2013.", dt.date(2013, 9, 30), POSTED_FULL),
    ("Posted May 20.", None, POSTED_NO_YEAR),
    ("Posted February 29.", None, POSTED_NO_YEAR),
    ("Posted February 30.", None, POSTED_BAD),
    ("Posted February 29, 2013.", None, POSTED_BAD),
    ("Posted Smarch 3, 2012.", None, POSTED_BAD),
    ("Posted sometime.", None, POSTED_BAD),
    ("", None, POSTED_BAD),
    (None, None, POSTED_BAD),
]


def test_posted_dates(spark):
    df = spark.createDataFrame([(i, p[0]) for i, p in enumerate(POSTED)], "i int, posted string")
    got = {r.i: (r.d, r.s) for r in df.select("i", posted_date(F.col("posted")).alias("d"),
                                              posted_status(F.col("posted")).alias("s")).collect()}
    for i, (_, date, status) in enumerate(POSTED):
        assert got[i] == (date, status), POSTED[i][0]


@pytest.mark.parametrize("text,expected", [
    ("2017-01-05", dt.date(2017, 1, 5)), ("2017-1-5", dt.date(2017, 1, 5)), ("2017-02-30", None),
    ("Soon..", None), ("2017", None), ("Jan 2018", None), ("Nov 10, 2015", None), (None, None),
])
def test_iso_dates(spark, text, expected):
    (row,) = spark.createDataFrame([(text,)], "t string").select(iso_date(F.col("t"))).collect()
    assert row[0] == expected


def test_numbers(spark):
    rows = [("4.99", 4.99), (" 10 ", 10.0), (".5", 0.5), ("Free To Play", 0.0), ("Starting at $449.00", 0.0),
            ("1d", 0.0), (None, 0.0), ("1.2.3", 0.0)]
    df = spark.createDataFrame(rows, "t string, e double")
    assert all(r.p == r.e for r in df.select("e", price_number(F.col("t")).alias("p")).collect())
    ids = spark.createDataFrame([("12",), ("0012",), ("12a0",), ("",), ("99999999999999999999",), (None,)], "t string")
    assert [r[0] for r in ids.select(digits_to_long(F.col("t"))).collect()] == [12, 12, None, None, None, None]


def test_genre_matching(spark):
    df = spark.createDataFrame([(["Sports", "Action"],), (["Indie"],), (None,), (["SPORT"],), ([None],)],
                               "g array<string>")
    got = [r[0] for r in df.select(genre_matches(F.col("g"), "sport")).collect()]
    assert got == [True, False, False, True, False]
