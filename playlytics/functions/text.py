"""Text helpers: genre matching, feature text and sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment codes and their labels.
SENTIMENT_LABELS = {0: "Negative", 1: "Neutral", 2: "Positive"}


def genre_matches(genres: Column, pattern: str, regex: bool = True) -> Column:
    """Some element of ``genres`` contains ``pattern``, ignoring case.

    The pattern is an unanchored regular expression (``sport`` matches
    ``Sports``); case folding follows Unicode. A null list never matches.
    """

    def test(g: Column) -> Column:
        if regex:
            return g.rlike("(?iu)" + pattern)
        return F.contains(F.lower(g), F.lower(F.lit(pattern)))

    return F.coalesce(F.exists(genres, test), F.lit(False))


def feature_text(tags: Column, genres: Column) -> Column:
    """Tags joined by spaces, a space, then genres joined by spaces; null lists are empty."""
    return F.concat(
        F.coalesce(F.array_join(tags, " "), F.lit("")),
        F.lit(" "),
        F.coalesce(F.array_join(genres, " "), F.lit("")),
    )


def sentiment_label(code: Column) -> Column:
    """Label of a sentiment code: 0 Negative, 1 Neutral, 2 Positive; null otherwise."""
    pairs = []
    for key, label in SENTIMENT_LABELS.items():
        pairs += [F.lit(key), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), code.cast("int"))
