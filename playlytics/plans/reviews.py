"""Review questions: yearly recommendation rankings, sentiment counts and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.functions.dates import year_range
from playlytics.functions.scripts import main_script
from playlytics.functions.sentiment import tokens, with_sentiment
from playlytics.functions.text import SENTIMENT_LABELS, sentiment_label
from playlytics.operators import cleaning
from playlytics.operators.cleaning import clean_reviews
from playlytics.operators.ranking import top_k, top_k_per_group
from playlytics.plans.inputs import Inputs
from playlytics.session import ensure_checkpoint_dir


# Each yearly title question is a recommend flag plus a sentiment condition.
# The flag is a plain column and filters rows early; the sentiment condition is
# counted inside the aggregate instead of filtered, because a filter on the
# scored column would be pushed below the catalog join and score every review
# there a second time.
RECOMMENDED = (True, lambda code: code >= 1)
NOT_RECOMMENDED = (False, lambda code: code == 0)


def _titles_top3(facts: DataFrame, rule, year: int) -> DataFrame:
    flag, sentiment_ok = rule
    rows = facts.where(year_range(F.col("posted"), year)).where(F.col("recommend") == F.lit(flag)).where(
        F.col("title").isNotNull())
    counts = rows.groupBy("title").agg(F.count_if(sentiment_ok(F.col("sentiment_analysis"))).alias("n_reviews"))
    counts = counts.where(F.col("n_reviews") > 0)
    return top_k(counts, 3, [F.desc("n_reviews"), F.asc("title")]).select("rank", "title", "n_reviews")


def _titles_top3_all_years(facts: DataFrame, rule) -> DataFrame:
    flag, sentiment_ok = rule
    rows = facts.where(F.col("posted_year").isNotNull()).where(F.col("recommend") == F.lit(flag)).where(
        F.col("title").isNotNull())
    counts = rows.groupBy("posted_year", "title").agg(
        F.count_if(sentiment_ok(F.col("sentiment_analysis"))).alias("n_reviews"))
    counts = counts.where(F.col("n_reviews") > 0)
    ranked = top_k_per_group(counts, ["posted_year"], 3, [F.desc("n_reviews"), F.asc("title")])
    return ranked.select(F.col("posted_year").cast("int"), "rank", "title", "n_reviews")


def most_recommended_table(facts: DataFrame, year: int = 2012) -> DataFrame:
    """Top 3 titles by recommending, non-negative reviews posted in ``year``."""
    return _titles_top3(facts, RECOMMENDED, year)


def least_recommended_table(facts: DataFrame, year: int = 2011) -> DataFrame:
    """Top 3 titles by not-recommending, negative reviews posted in ``year``."""
    return _titles_top3(facts, NOT_RECOMMENDED, year)


def most_recommended_all_years_table(facts: DataFrame) -> DataFrame:
    return _titles_top3_all_years(facts, RECOMMENDED)


def least_recommended_all_years_table(facts: DataFrame) -> DataFrame:
    return _titles_top3_all_years(facts, NOT_RECOMMENDED)


def _labelled(facts: DataFrame) -> DataFrame:
    """Rows with a recommend flag and their sentiment label.

    Scoring always yields code 0, 1 or 2, so every row has a label and no
    filter on the scored column is needed (one would be pushed below the join
    and score every review twice).
    """
    return facts.where(F.col("recommend").isNotNull()).withColumn(
        "sentiment", sentiment_label(F.col("sentiment_analysis")))


def sentiment_by_year_table(facts: DataFrame, year: int = 2013, year_of: str = "release") -> DataFrame:
    """Reviews per sentiment label for a release year (or posted year); absent labels omitted."""
    date_col = {"release": "release_date", "posted": "posted"}[year_of]
    rows = _labelled(facts.where(year_range(F.col(date_col), year)))
    return rows.groupBy("sentiment").agg(F.count(F.lit(1)).alias("n_reviews"))


def sentiment_by_year_map_table(facts: DataFrame, year: int = 2013) -> DataFrame:
    """The release-year sentiment counts as one label → count map (empty when none)."""
    counts = sentiment_by_year_table(facts, year)
    return counts.agg(
        F.map_from_entries(F.collect_list(F.struct("sentiment", "n_reviews"))).alias("counts"))


def sentiment_by_release_year_all_table(facts: DataFrame) -> DataFrame:
    rows = _labelled(facts.where(F.col("release_date").isNotNull()))
    return rows.groupBy(F.year("release_date").alias("release_year"), "sentiment").agg(
        F.count(F.lit(1)).alias("n_reviews"))


def has_negative_reviews_table(typed: DataFrame, lexicon: DataFrame, year: int = 2011) -> DataFrame:
    """One row: whether any review posted in ``year`` is not recommending and negative.

    The year and flag filters run on typed rows, so only those reviews are scored.
    """
    flag, sentiment_ok = NOT_RECOMMENDED
    rows = typed.where(year_range(F.col("posted"), year)).where(F.col("recommend") == F.lit(flag))
    scored = with_sentiment(rows, lexicon)
    found = F.max(sentiment_ok(F.col("sentiment_analysis")))
    return scored.agg(F.coalesce(found, F.lit(False)).alias("found"))


def game_review_summary_table(reviews: DataFrame) -> DataFrame:
    """Per reviewed game: counts by recommendation and sentiment, first and last dates."""
    code = F.col("sentiment_analysis")
    return reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("recommend") == F.lit(True)).alias("n_recommended"),
        F.count_if(code == 0).alias("n_negative"),
        F.count_if(code == 1).alias("n_neutral"),
        F.count_if(code == 2).alias("n_positive"),
        F.min("posted").alias("first_posted"),
        F.max("posted").alias("last_posted"),
    )


def review_language_mix_table(typed: DataFrame) -> DataFrame:
    """Per reviewed game: reviews in each writing script and their share of all its reviews; ``NONE`` without letters."""
    counts = typed.groupBy("item_id", main_script(F.col("review")).alias("script")).agg(F.count(F.lit(1)).alias("n_reviews"))
    # A game has at most one row per script here, so the window holds few rows.
    return counts.withColumn("share", F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy("item_id")))


def review_bursts_table(typed: DataFrame, least: int = 2) -> DataFrame:
    """Months in which a game drew unusually many not-recommending reviews.

    A game's series runs from its first to its last month with a review, months without a not-recommending one
    counting 0. A month stands out when its number is at least ``least`` and lies more than 1.5 interquartile ranges
    above the upper quartile of the series. Equal reviews count once; they are told apart by a digest of
    their text, so no text is shuffled. What is gathered per game is one entry per calendar month.
    """
    rows = typed.where(F.col("posted").isNotNull()).withColumn("review", F.sha2("review", 256)).distinct()
    months = rows.groupBy("item_id", F.trunc("posted", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("recommend") == F.lit(False)).alias("n"))
    series = months.groupBy("item_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "month", "n_reviews"))).alias("seen"),
        (F.months_between(F.max("month"), F.min("month")).cast("int") + 1).alias("length"))
    silent = F.col("length") - F.size("seen")

    def quartile(share: float) -> Column:
        at = (F.col("length") - 1) * F.lit(share)
        lower, upper = (F.when(place < silent, 0).otherwise(F.get("seen.n", (place - silent).cast("int")))
                        for place in (F.floor(at), F.ceil(at)))
        return lower + (upper - lower) * (at - F.floor(at))

    fenced = series.withColumn("q1", quartile(0.25)).withColumn("q3", quartile(0.75)).select(
        "item_id", "seen", (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("fence"))
    return fenced.select("item_id", "fence", F.inline("seen")).where((F.col("n") > F.col("fence")) & (F.col("n") >= least)).select(
        "item_id", "month", "n_reviews", F.col("n").alias("n_not_recommended"), "fence")


def sentiment_word_evidence_table(typed: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word used in any review: reviews using it, how many of them recommend, and its lexicon polarity if it has one.

    ``lift`` is the share of recommending reviews among those using the word, minus that share among all reviews.
    Equal reviews count once, a word once per review. Every review also counts for the null word, so that
    one pass over the texts gives the overall share too.
    """
    ensure_checkpoint_dir(typed.sparkSession)
    rows = typed.where(F.col("recommend").isNotNull()).distinct()
    words = F.filter(F.array_distinct(tokens(F.col("review"))), lambda word: word.rlike(r"\p{L}"))
    every = F.array(F.lit(None).cast("string"))
    used = rows.select("recommend", F.explode(F.concat(F.coalesce(words, F.array().cast("array<string>")), every)).alias("word"))
    counts = used.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if("recommend").alias("n_recommended")).checkpoint()
    share = F.col("n_recommended") / F.col("n_reviews")
    overall = counts.where("word is null").select(share).scalar()
    return counts.where("word is not null").join(lexicon.select("word", "polarity"), "word", "left").select(
        "word", "n_reviews", "n_recommended", (share - overall).alias("lift"), "polarity")


def review_volume_by_month_table(reviews: DataFrame) -> DataFrame:
    rows = reviews.where(F.col("posted").isNotNull())
    return rows.groupBy(F.trunc("posted", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("recommend") == F.lit(True)).alias("n_recommended"),
        F.count_if(F.col("sentiment_analysis") == 0).alias("n_negative"),
    )


def latest_reviews_table(typed: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most recently posted reviews; only those ``k`` are scored."""
    rows = typed.where(F.col("posted").isNotNull())
    order = [F.desc("posted"), F.asc("user_id"), F.asc("item_id"), F.asc_nulls_first("review")]
    return with_sentiment(top_k(rows, k, order), lexicon).select(
        "rank", "user_id", "item_id", "posted", "recommend", "review", "sentiment_analysis")


def recommend_share_table(reviews: DataFrame) -> DataFrame:
    """Share of reviews that recommend and that do not, also as a one-decimal percent."""
    counts = reviews.where(F.col("recommend").isNotNull()).groupBy("recommend").agg(
        F.count(F.lit(1)).alias("n_reviews"))
    share = F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy())
    return counts.select(
        "recommend",
        F.when(F.col("recommend"), F.lit("Recommended")).otherwise(F.lit("Not recommended")).alias("label"),
        "n_reviews",
        share.alias("share"),
    ).withColumn("percent", F.round(F.col("share") * 100, 1))


def _code_counts(reviews: DataFrame) -> DataFrame:
    code = F.col("sentiment_analysis")
    return reviews.agg(*[F.count_if(code == c).alias(f"n{c}") for c in SENTIMENT_LABELS])


def sentiment_histogram_table(reviews: DataFrame) -> DataFrame:
    """Exactly three rows: reviews per sentiment code with its label, zeros shown."""
    parts = ", ".join(f"{c}, '{label}', n{c}" for c, label in SENTIMENT_LABELS.items())
    return _code_counts(reviews).selectExpr(
        f"stack({len(SENTIMENT_LABELS)}, {parts}) as (sentiment_analysis, label, n_reviews)")


def sentiment_label_counts_table(reviews: DataFrame) -> DataFrame:
    return sentiment_histogram_table(reviews).select("sentiment_analysis", "n_reviews")


def orphan_reviews_table(reviews: DataFrame, games: DataFrame) -> DataFrame:
    """Reviewed game ids that no catalog row holds."""
    per_game = reviews.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_if(F.col("recommend") == F.lit(False)).alias("n_not_recommended"),
    )
    known = games.select(F.col("id").alias("item_id")).distinct()
    return per_game.join(known, "item_id", "left_anti")


# Jobs over an input folder.

def most_recommended(spark: SparkSession, data_dir: str, year: int = 2012) -> DataFrame:
    return most_recommended_table(Inputs(spark, data_dir).facts, year)


def least_recommended(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    return least_recommended_table(Inputs(spark, data_dir).facts, year)


def most_recommended_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_recommended_all_years_table(Inputs(spark, data_dir).facts)


def least_recommended_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return least_recommended_all_years_table(Inputs(spark, data_dir).facts)


def sentiment_by_year(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    return sentiment_by_year_table(Inputs(spark, data_dir).facts, year, "release")


def sentiment_by_posted_year(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    return sentiment_by_year_table(Inputs(spark, data_dir).facts, year, "posted")


def sentiment_by_year_map(spark: SparkSession, data_dir: str, year: int = 2013) -> DataFrame:
    return sentiment_by_year_map_table(Inputs(spark, data_dir).facts, year)


def sentiment_by_release_year_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_by_release_year_all_table(Inputs(spark, data_dir).facts)


def has_negative_reviews(spark: SparkSession, data_dir: str, year: int = 2011) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return has_negative_reviews_table(inp.typed_reviews, inp.raw.sentiment_lexicon, year)


def game_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_review_summary_table(Inputs(spark, data_dir).reviews)


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_language_mix_table(Inputs(spark, data_dir).typed_reviews)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_bursts_table(Inputs(spark, data_dir).typed_reviews)


def sentiment_word_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return sentiment_word_evidence_table(inp.typed_reviews, inp.raw.sentiment_lexicon)


def review_volume_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_volume_by_month_table(Inputs(spark, data_dir).reviews)


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return latest_reviews_table(inp.typed_reviews, inp.raw.sentiment_lexicon)


def recommend_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend_share_table(Inputs(spark, data_dir).reviews)


def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_histogram_table(Inputs(spark, data_dir).reviews)


def sentiment_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment_label_counts_table(Inputs(spark, data_dir).reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return orphan_reviews_table(inp.reviews, inp.games)


def review_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean review with its mean lexicon polarity and three-way code."""
    inp = Inputs(spark, data_dir)
    scored = clean_reviews(inp.raw_reviews, inp.raw.sentiment_lexicon, polarity=True)[0]
    return scored.select("user_id", "item_id", "posted", "review", "polarity", "sentiment_analysis")


# DuckDB SQL stating what the jobs above return with their default parameters.

_FACTS = f"WITH facts AS ({cleaning.REVIEW_FACTS_SQL})"
_REVIEWS = f"WITH reviews AS ({cleaning.CLEAN_REVIEWS_SQL})"
_LABEL = "CASE sentiment_analysis WHEN 0 THEN 'Negative' WHEN 1 THEN 'Neutral' WHEN 2 THEN 'Positive' END"


def _top_titles_sql(condition: str, year: int) -> str:
    return f"""{_FACTS}
SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, title) AS INT) AS rank, title, COUNT(*) AS n_reviews
FROM facts WHERE year(posted) = {year} AND {condition} AND title IS NOT NULL
GROUP BY title ORDER BY rank LIMIT 3
"""


def _top_titles_all_years_sql(condition: str) -> str:
    return f"""{_FACTS}
SELECT posted_year, CAST(row_number() OVER (PARTITION BY posted_year ORDER BY COUNT(*) DESC, title) AS INT) AS rank,
       title, COUNT(*) AS n_reviews
FROM facts WHERE posted_year IS NOT NULL AND {condition} AND title IS NOT NULL
GROUP BY posted_year, title QUALIFY rank <= 3
"""


_RECOMMENDED = "recommend = true AND sentiment_analysis >= 1"
_NOT_RECOMMENDED = "recommend = false AND sentiment_analysis = 0"

MOST_RECOMMENDED_SQL = _top_titles_sql(_RECOMMENDED, 2012)
LEAST_RECOMMENDED_SQL = _top_titles_sql(_NOT_RECOMMENDED, 2011)
MOST_RECOMMENDED_ALL_YEARS_SQL = _top_titles_all_years_sql(_RECOMMENDED)
LEAST_RECOMMENDED_ALL_YEARS_SQL = _top_titles_all_years_sql(_NOT_RECOMMENDED)

SENTIMENT_BY_YEAR_SQL = f"""{_FACTS}
SELECT {_LABEL} AS sentiment, COUNT(*) AS n_reviews FROM facts
WHERE year(release_date) = 2013 AND recommend IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY 1
"""

SENTIMENT_BY_POSTED_YEAR_SQL = f"""{_FACTS}
SELECT {_LABEL} AS sentiment, COUNT(*) AS n_reviews FROM facts
WHERE year(posted) = 2013 AND recommend IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY 1
"""

SENTIMENT_BY_RELEASE_YEAR_ALL_SQL = f"""{_FACTS}
SELECT CAST(year(release_date) AS INT) AS release_year, {_LABEL} AS sentiment, COUNT(*) AS n_reviews FROM facts
WHERE release_date IS NOT NULL AND recommend IS NOT NULL AND sentiment_analysis IN (0, 1, 2) GROUP BY 1, 2
"""

HAS_NEGATIVE_REVIEWS_SQL = f"""{_REVIEWS}
SELECT COALESCE(bool_or(year(posted) = 2011 AND recommend = false AND sentiment_analysis = 0), false) AS found
FROM reviews
"""

GAME_REVIEW_SUMMARY_SQL = f"""{_REVIEWS}
SELECT item_id, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE recommend) AS n_recommended,
       COUNT(*) FILTER (WHERE sentiment_analysis = 0) AS n_negative,
       COUNT(*) FILTER (WHERE sentiment_analysis = 1) AS n_neutral,
       COUNT(*) FILTER (WHERE sentiment_analysis = 2) AS n_positive,
       MIN(posted) AS first_posted, MAX(posted) AS last_posted
FROM reviews GROUP BY item_id
"""

REVIEW_BURSTS_SQL = f"""
WITH months AS (
  SELECT item_id, CAST(date_trunc('month', posted) AS DATE) AS month, COUNT(*) AS n_reviews,
         COUNT(*) FILTER (WHERE recommend = false) AS n_not_recommended
  FROM (SELECT DISTINCT * FROM ({cleaning.CLEAN_REVIEWS_SQL})) WHERE posted IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT item_id, UNNEST(generate_series(first, last, INTERVAL 1 MONTH)) AS month
          FROM (SELECT item_id, MIN(month) AS first, MAX(month) AS last FROM months GROUP BY item_id)),
series AS (SELECT item_id, COALESCE(n_not_recommended, 0) AS n FROM spans LEFT JOIN months USING (item_id, month)),
quartiles AS (SELECT item_id, quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.75) AS q3 FROM series GROUP BY item_id)
SELECT item_id, month, n_reviews, n_not_recommended, q3 + 1.5 * (q3 - q1) AS fence
FROM months JOIN quartiles USING (item_id)
WHERE n_not_recommended > q3 + 1.5 * (q3 - q1) AND n_not_recommended >= 2
"""

SENTIMENT_WORD_EVIDENCE_SQL = f"""
WITH reviews AS (SELECT row_number() OVER () AS rid, recommend, review
                 FROM (SELECT DISTINCT * FROM ({cleaning.CLEAN_REVIEWS_SQL})) WHERE recommend IS NOT NULL),
used AS (SELECT DISTINCT rid, recommend, word
         FROM (SELECT rid, recommend, UNNEST(regexp_extract_all(lower(review), '[\\p{{L}}'']+')) AS word FROM reviews)
         WHERE regexp_matches(word, '\\p{{L}}')),
counts AS (SELECT word, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE recommend) AS n_recommended FROM used GROUP BY word)
SELECT word, n_reviews, n_recommended,
       n_recommended / n_reviews - (SELECT AVG(CAST(recommend AS INT)) FROM reviews) AS lift, polarity
FROM counts LEFT JOIN sentiment_lexicon USING (word)
"""

REVIEW_VOLUME_BY_MONTH_SQL = f"""{_REVIEWS}
SELECT CAST(date_trunc('month', posted) AS DATE) AS month, COUNT(*) AS n_reviews,
       COUNT(*) FILTER (WHERE recommend) AS n_recommended, COUNT(*) FILTER (WHERE sentiment_analysis = 0) AS n_negative
FROM reviews WHERE posted IS NOT NULL GROUP BY 1
"""

LATEST_REVIEWS_SQL = f"""{_REVIEWS}
SELECT CAST(row_number() OVER (ORDER BY posted DESC, user_id, item_id, review NULLS FIRST) AS INT) AS rank,
       user_id, item_id, posted, recommend, review, sentiment_analysis
FROM reviews WHERE posted IS NOT NULL ORDER BY rank LIMIT 20
"""

RECOMMEND_SHARE_SQL = f"""{_REVIEWS}
SELECT recommend, CASE WHEN recommend THEN 'Recommended' ELSE 'Not recommended' END AS label,
       COUNT(*) AS n_reviews, COUNT(*) / SUM(COUNT(*)) OVER () AS share,
       round(100 * COUNT(*) / SUM(COUNT(*)) OVER (), 1) AS percent
FROM reviews WHERE recommend IS NOT NULL GROUP BY recommend
"""

SENTIMENT_HISTOGRAM_SQL = f"""{_REVIEWS}
SELECT c.code AS sentiment_analysis, c.label, COUNT(r.sentiment_analysis) AS n_reviews
FROM (VALUES (0, 'Negative'), (1, 'Neutral'), (2, 'Positive')) c(code, label)
LEFT JOIN reviews r ON r.sentiment_analysis = c.code GROUP BY 1, 2
"""

SENTIMENT_LABEL_COUNTS_SQL = f"""{_REVIEWS}
SELECT c.code AS sentiment_analysis, COUNT(r.sentiment_analysis) AS n_reviews
FROM (VALUES (0), (1), (2)) c(code) LEFT JOIN reviews r ON r.sentiment_analysis = c.code GROUP BY 1
"""

ORPHAN_REVIEWS_SQL = f"""{_REVIEWS}
SELECT item_id, COUNT(*) AS n_reviews, COUNT(*) FILTER (WHERE recommend = false) AS n_not_recommended
FROM reviews WHERE item_id NOT IN (SELECT id FROM ({cleaning.CLEAN_GAMES_SQL})) GROUP BY item_id
"""

REVIEW_SENTIMENT_SCORES_SQL = f"""
SELECT user_id, item_id, posted, review, polarity, CAST(sentiment_analysis AS INT) AS sentiment_analysis
FROM ({cleaning.REVIEW_SCORES_SQL})
"""
