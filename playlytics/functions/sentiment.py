"""Lexicon sentiment scoring as native column expressions.

Rule, applied to each review text:

1. Tokens are maximal runs of letters (any script) and apostrophes in the
   lower-cased text.
2. A token that is a lexicon word scores its polarity. After ``very``,
   ``really`` or ``extremely`` the score is multiplied by 1.3 and clipped to
   [-1, 1]. When the token before it, or before that intensifier, is ``not``,
   ``no``, ``never`` or ends in ``n't``, the score is multiplied by -0.5.
3. Polarity is the mean score over scored tokens, 0 with none.
4. The code compares the exact decimal sum S with the count n: 0 when
   S < -0.2·n, 2 when S > 0.2·n, otherwise 1 (so ±0.2 exactly is neutral).

The lexicon is a small word table folded into one map and inlined as a scalar
subquery, so scoring is a per-row expression: no explode, no shuffle and no
join back to reviews, however skewed the texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[\p{L}']+"
# Words that strengthen the next lexicon word.
INTENSIFIERS = ["very", "really", "extremely"]
# Words that flip the next lexicon word (also any token ending in n't).
NEGATIONS = ["not", "no", "never"]
INTENSIFY_FACTOR = "1.3"
NEGATE_FACTOR = "-0.5"
NEUTRAL_BOUND = "0.2"

SCORE_TYPE = "decimal(12,6)"
SUM_TYPE = "decimal(30,6)"


def lexicon_map(lexicon: DataFrame) -> Column:
    """The lexicon as one ``word -> polarity`` map, evaluated once per query."""
    return lexicon.agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("word"), F.col("polarity").cast(SCORE_TYPE))))
    ).scalar()


def _is_negation(token: Column) -> Column:
    return F.coalesce(token.isin(*NEGATIONS) | token.endswith(F.lit("n't")), F.lit(False))


def _is_intensifier(token: Column) -> Column:
    return F.coalesce(token.isin(*INTENSIFIERS), F.lit(False))


def tokens(review: Column) -> Column:
    """Maximal runs of letters (any script) and apostrophes in the lower-cased text."""
    return F.regexp_extract_all(F.lower(review), F.lit(TOKEN_PATTERN), 0)


def token_scores(tokens: Column, lexicon: Column) -> Column:
    """Array of decimal scores of the scored tokens.

    Each token is paired with the one or two tokens before it by zipping the
    token array with copies shifted right, so the lambda only reads its own
    element: the cost stays linear in the token count even when the optimizer
    inlines the tokenizer into this expression.
    """
    none = F.lit(None).cast("string")
    prev1 = F.concat(F.array(none), tokens)
    prev2 = F.concat(F.array(none, none), tokens)

    def pair(token: Column, before: Column) -> Column:
        return F.struct(token.alias("t"), before.alias("p1"))

    def score(cur: Column, before2: Column) -> Column:
        token, before1 = cur["t"], cur["p1"]
        polarity = F.try_element_at(lexicon, token)
        intensified = _is_intensifier(before1)
        negated = _is_negation(before1) | (intensified & _is_negation(before2))
        boosted = F.least(F.greatest(polarity * F.lit(INTENSIFY_FACTOR).cast("decimal(2,1)"), F.lit(-1)), F.lit(1))
        value = F.when(intensified, boosted).otherwise(polarity).cast(SCORE_TYPE)
        value = F.when(negated, value * F.lit(NEGATE_FACTOR).cast("decimal(2,1)")).otherwise(value)
        return F.when(token.isNotNull(), value.cast(SCORE_TYPE))

    scored = F.zip_with(F.zip_with(tokens, prev1, pair), prev2, score)
    return F.filter(scored, lambda x: x.isNotNull())


def score_sum(scores: Column) -> Column:
    return F.aggregate(scores, F.lit(0).cast(SUM_TYPE), lambda acc, x: (acc + x).cast(SUM_TYPE))


def with_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "review",
                   polarity_col: str | None = None, code_col: str = "sentiment_analysis") -> DataFrame:
    """Add the sentiment code (and optionally the mean polarity) of ``text_col``."""
    # The map is attached as a column first: a subquery may not sit inside a lambda.
    out = df.withColumn("_lex", lexicon_map(lexicon))
    out = out.withColumn("_toks", tokens(F.col(text_col)))
    out = out.withColumn("_scores", token_scores(F.col("_toks"), F.col("_lex"))).drop("_lex", "_toks")
    out = out.withColumn("_sum", score_sum(F.col("_scores"))).withColumn("_n", F.size(F.col("_scores")))
    bound = F.lit(NEUTRAL_BOUND).cast("decimal(2,1)") * F.col("_n")
    code = (
        F.when(F.col(text_col).isNull() | (F.col("_n") <= 0), F.lit(1))
        .when(F.col("_sum") < -bound, F.lit(0))
        .when(F.col("_sum") > bound, F.lit(2))
        .otherwise(F.lit(1))
        .cast("int")
    )
    if polarity_col:
        out = out.withColumn(
            polarity_col,
            F.when(F.col("_n") > 0, F.col("_sum").cast("double") / F.col("_n")).otherwise(F.lit(0.0)),
        )
    return out.withColumn(code_col, code).drop("_scores", "_sum", "_n")
