"""The lexicon scoring rule on small made-up texts with hand-computed codes."""

import pytest
from pyspark.sql import functions as F

from playlytics.functions.sentiment import with_sentiment

# A made-up word list for the tests.
LEXICON = [("good", "0.700"), ("bad", "-0.700"), ("fun", "0.300"), ("boring", "-0.200"), ("great", "0.800")]

CASES = [
    ("good game", 0.7, 2),
    ("bad game", -0.7, 0),
    ("not good", -0.35, 0),
    ("very good", 0.91, 2),
    ("very great", 1.0, 2),
    ("not very good", -0.455, 0),
    ("don't like it, boring", -0.2, 1),
    ("isn't bad", 0.35, 2),
    ("BORING", -0.2, 1),
    ("fun boring", 0.05, 1),
    ("good bad", 0.0, 1),
    ("", 0.0, 1),
    (None, 0.0, 1),
    ("très good 小屋 good", 0.7, 2),
    ("never boring", 0.1, 1),
]


@pytest.fixture(scope="module")
def scored(spark):
    lexicon = spark.createDataFrame(LEXICON, "word string, polarity string").select(
        "word", F.col("polarity").cast("decimal(4,3)").alias("polarity"),
        F.lit(0.5).cast("decimal(4,3)").alias("subjectivity"))
    texts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, review string")
    return {r.i: r for r in with_sentiment(texts, lexicon, polarity_col="polarity").collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_rule(scored, index):
    text, polarity, code = CASES[index]
    row = scored[index]
    assert row.polarity == pytest.approx(polarity, abs=1e-9), text
    assert row.sentiment_analysis == code, text
