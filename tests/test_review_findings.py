"""Bursts of critical reviews and words set beside their reviews, on rows made up for the tests."""

from datetime import date

import pytest

from playlytics.plans import reviews

TYPED = "user_id string, user_url string, item_id long, posted date, recommend boolean, review string"


def critical(game, month, number, recommend=False):
    return [(f"{game}-{month}-{n}", None, game, date(2014 + month // 12, month % 12 + 1, 5), recommend, "x") for n in range(number)]


def test_bursts_stand_out_of_their_own_series(spark):
    rows = [
        *critical(1, 0, 1), *critical(1, 30, 4), *critical(1, 31, 1, None),  # one loud month in 32, most of them silent
        *critical(2, 0, 50),  # a single month has nothing to stand out of
        *critical(3, 0, 1), *critical(3, 9, 1, True),  # one review is no burst
        *[row for month, n in enumerate([2, 2, 4, 4, 7]) for row in critical(4, month, n)],  # 7 equals the fence
        *[row for month, n in enumerate([2, 2, 4, 4, 8]) for row in critical(5, month, n)],
        ("nobody", None, 1, None, False, None),
    ]
    found = reviews.review_bursts_table(spark.createDataFrame(rows * 2, TYPED))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, date(2016, 7, 1), 4, 4, 0.0), (5, date(2014, 5, 1), 8, 8, 7.0)]
    assert reviews.review_bursts_table(spark.createDataFrame([], TYPED)).collect() == []


def test_words_count_once_per_review(spark):
    texts = [("Good GOOD game", True), ("good", False), ("'' 12", True), (None, True), ("bad Straße", False), ("unsaid", None)]
    rows = [(str(n), None, 1, None, recommend, text) for n, (text, recommend) in enumerate(texts)]
    lexicon = spark.createDataFrame([("good", 0.7), ("never", -0.1)], "word string, polarity double")
    found = reviews.sentiment_word_evidence_table(spark.createDataFrame(rows * 3, TYPED), lexicon).collect()
    assert {r.word: (r.n_reviews, r.n_recommended, r.polarity) for r in found} == {
        "good": (2, 1, 0.7), "game": (1, 1, None), "bad": (1, 0, None), "straße": (1, 0, None)}
    assert {r.word: r.lift for r in found} == pytest.approx({"good": -0.1, "game": 0.4, "bad": -0.6, "straße": -0.6})
    assert reviews.sentiment_word_evidence_table(spark.createDataFrame([], TYPED), lexicon).collect() == []
