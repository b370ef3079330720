"""Cleaning: raw nested records into the typed games, items and reviews tables.

Each cleaner returns ``(clean, quarantine)``. Quarantined rows keep their raw
values and a ``reason`` so nothing is silently lost. Step order follows the
table rules: non-null thresholds are counted before columns are dropped, and
library entries are de-duplicated before rows with nulls are removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.functions.dates import MONTH_NUMBERS, POSTED_BAD, iso_date, posted_date, posted_status
from playlytics.functions.numbers import SMALL_INTEGER, digits_to_long, is_digit_id
from playlytics.functions.sentiment import with_sentiment

GAMES_COLUMNS = ["id", "title", "genres", "tags", "release_date", "price", "developer"]
ITEMS_COLUMNS = ["user_id", "item_id", "item_name", "playtime_forever"]
REVIEWS_COLUMNS = ["user_id", "user_url", "item_id", "posted", "recommend", "review", "sentiment_analysis"]

GAMES_MIN_VALUES = 5
REVIEWS_MIN_VALUES = 2

# Tasks that players' rows are dealt to. Spark writes rows for up to 200 tasks straight to files, without gathering them;
# small tables are slower with more.
PLAYER_TASKS = 96


def non_null_count(cols: list[str]) -> Column:
    """Number of non-null values among ``cols``; empty strings and lists count."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])


def clean_games(catalog: DataFrame, min_values: int = GAMES_MIN_VALUES) -> tuple[DataFrame, DataFrame]:
    """Typed game table from raw catalog records.

    Keeps rows with at least ``min_values`` non-null values among all raw
    columns; repeated rows and ids stay. A null id becomes 0; an id that is not
    digits goes to quarantine. Titles are lower-cased, release dates parsed
    from year-month-day text.
    """
    kept = catalog.where(non_null_count(catalog.columns) >= min_values)
    id_ok = F.col("id").isNull() | is_digit_id(F.col("id"))
    games = kept.where(id_ok).select(
        F.coalesce(digits_to_long(F.col("id")), F.lit(0).cast("bigint")).alias("id"),
        F.lower(F.col("title")).alias("title"),
        F.col("genres"),
        F.col("tags"),
        iso_date(F.col("release_date")).alias("release_date"),
        F.col("price"),
        F.col("developer"),
    )
    quarantine = kept.where(~id_ok).withColumn("reason", F.lit("id is not a number"))
    return games, quarantine


def flatten_libraries(libraries: DataFrame) -> DataFrame:
    """One row per library entry with its player's id; empty lists give none."""
    return libraries.select("user_id", F.inline("items"))


def unified_catalog(catalog: DataFrame, libraries: DataFrame, reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per game known from any catalog record, library entry or review, and the catalog records without an id.

    A record without an id takes the one in its reviews address. Where records of a game differ, the smallest value
    of each column counts, nulls first within lists; null, blank text and empty lists are no values. A title comes
    from the title, else the app_name, else the name in libraries. ``source`` is the first of catalog, library and
    review that knows the game. ``reviews`` are typed rows.
    """
    kept = catalog.where(non_null_count(catalog.columns) >= GAMES_MIN_VALUES)
    address_id = F.regexp_extract("reviews_url", "/app/([0-9]+)", 1)
    game_id = digits_to_long(F.when(F.col("id").isNull(), address_id).otherwise(F.col("id")))
    quarantine = kept.where(game_id.isNull()).withColumn("reason", F.lit("no readable id"))

    def text(col: Column) -> Column:
        return F.when(col.rlike(r"[^ ]"), col)

    def name(col: Column) -> Column:
        return text(F.trim(F.lower(col)))

    def filled(col: Column) -> Column:
        return F.when(F.size(col) > 0, col)

    records = kept.where(game_id.isNotNull()).select(
        game_id.alias("id"), F.lit(0).alias("_source"), name(F.col("title")).alias("title"), name(F.col("app_name")).alias("app_name"),
        filled(F.col("genres")).alias("genres"), filled(F.col("tags")).alias("tags"), iso_date(F.col("release_date")).alias("release_date"),
        text(F.col("price")).alias("price"), text(F.col("developer")).alias("developer"))
    # Library entries and reviews shrink to their distinct games and names before they meet the catalog.
    listed = flatten_libraries(libraries).dropna(subset=ITEMS_COLUMNS).select(
        digits_to_long(F.col("item_id")).alias("id"), F.lit(1).alias("_source"), name(F.col("item_name")).alias("item_name"))
    reviewed = reviews.select(F.col("item_id").alias("id"), F.lit(2).alias("_source"))
    known = records.unionByName(listed.where("id is not null").distinct(), allowMissingColumns=True).unionByName(
        reviewed.distinct(), allowMissingColumns=True)
    best = known.groupBy("id").agg(*[F.min(c).alias(c) for c in known.columns if c != "id"])
    source = F.element_at(F.array(F.lit("catalog"), F.lit("library"), F.lit("review")), F.col("_source") + 1)
    return best.select("id", source.alias("source"), F.coalesce("title", "app_name", "item_name").alias("title"),
                       *[c for c in GAMES_COLUMNS if c not in ("id", "title")]), quarantine


def clean_items(libraries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed playtime table: one distinct row per owned game.

    Entries whose item_id is not digits go to quarantine. Rows equal in all
    four columns count once; rows with any null are dropped. Player ids stay
    text exactly as given.

    Hardly any entry repeats, so entries are dealt out before they are compared: no task keeps those of a
    whole file. All rows of a player's game stay together for later sums.
    """
    flat = flatten_libraries(libraries)
    ok = is_digit_id(F.col("item_id"))
    items = (
        flat.where(ok)
        .select("user_id", digits_to_long(F.col("item_id")).alias("item_id"), "item_name", "playtime_forever")
        .repartition(PLAYER_TASKS, "user_id", "item_id")
        .distinct()
        .dropna(subset=ITEMS_COLUMNS)
    )
    quarantine = flat.where(~ok).withColumn("reason", F.lit("item_id is not a number"))
    return items, quarantine


def numeric_player_ids(items: DataFrame) -> DataFrame:
    """Rows of a clean items table whose player id is a plain integer of up to 18 digits.

    The id becomes that exact BIGINT (never through floating point); rows that
    become equal are counted once.
    """
    return (
        items.where(F.col("user_id").rlike(SMALL_INTEGER))
        .withColumn("user_id", F.col("user_id").cast("decimal(18,0)").cast("bigint"))
        .distinct()
    )


def flatten_reviews(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per review element with its player's id and profile address.

    Columns named in ``keep`` (such as the dump line a record came from) are
    carried along after the element fields.
    """
    keep = keep or []
    return reviews.select("user_id", "user_url", F.inline("reviews"), *keep)


def typed_reviews(reviews: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed review rows before sentiment scoring, and the rows set aside.

    Drops elements with fewer than two non-null values (element fields plus
    user_id and user_url). Ids are digits with surrounding spaces ignored;
    others go to quarantine. Posted dates with a year are parsed; dates
    without a year stay as null; unreadable or impossible dates drop the row.
    """
    keep = keep or []
    flat = flatten_reviews(reviews, keep)
    counted = [c for c in flat.columns if c not in keep]
    flat = flat.where(non_null_count(counted) >= REVIEWS_MIN_VALUES)
    trimmed_id = F.trim(F.col("item_id"))
    ok = is_digit_id(trimmed_id)
    typed = (
        flat.where(ok)
        .where(posted_status(F.col("posted")) != F.lit(POSTED_BAD))
        .select(
            "user_id",
            "user_url",
            digits_to_long(trimmed_id).alias("item_id"),
            posted_date(F.col("posted")).alias("posted"),
            "recommend",
            "review",
            *keep,
        )
    )
    quarantine = flat.where(~ok).withColumn("reason", F.lit("item_id is not a number"))
    return typed, quarantine


def clean_reviews(reviews: DataFrame, lexicon: DataFrame, polarity: bool = False,
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed review table with a sentiment code per review (see ``typed_reviews``).

    With ``polarity=True`` the mean lexicon polarity is kept as ``polarity``.
    """
    keep = keep or []
    typed, quarantine = typed_reviews(reviews, keep)
    extra = ["polarity"] if polarity else []
    cleaned = with_sentiment(typed, lexicon, polarity_col="polarity" if polarity else None)
    return cleaned.select(*keep, *REVIEWS_COLUMNS, *extra), quarantine


def review_facts(reviews: DataFrame, games: DataFrame, keep: list[str] | None = None,
                 lexicon: DataFrame | None = None) -> DataFrame:
    """Review × catalog rows: every matching pair of review and game row.

    A repeated catalog id repeats its reviews; reviews of unknown games
    vanish. The join side is chosen by adaptive execution from measured sizes.
    Given a ``lexicon``, ``reviews`` are unscored typed rows and sentiment is
    scored after the join, so filters on either side (a release year, a
    posted year) cut the rows before the costly text scoring.
    """
    keep = keep or []
    g = games.select(F.col("id").alias("_gid"), "title", "release_date")
    scored_cols = ["review"] if lexicon is not None else ["sentiment_analysis"]
    joined = reviews.select("item_id", "posted", "recommend", *scored_cols, *keep).join(
        g, F.col("item_id") == F.col("_gid"), "inner")
    if lexicon is not None:
        joined = with_sentiment(joined, lexicon)
    return (
        joined
        .select(
            "posted",
            "title",
            "sentiment_analysis",
            "recommend",
            "release_date",
            F.year("posted").alias("posted_year"),
            *keep,
        )
    )


# DuckDB SQL stating what the cleaners return, over the raw tables as views.
# The query checks compose these as common table expressions.

CLEAN_ITEMS_SQL = """
SELECT DISTINCT user_id, TRY_CAST(it.item_id AS BIGINT) AS item_id, it.item_name AS item_name,
       it.playtime_forever AS playtime_forever
FROM (SELECT user_id, UNNEST(items) AS it FROM user_libraries)
WHERE regexp_full_match(it.item_id, '[0-9]+') AND TRY_CAST(it.item_id AS BIGINT) IS NOT NULL
  AND user_id IS NOT NULL AND it.item_name IS NOT NULL AND it.playtime_forever IS NOT NULL
"""

CLEAN_ITEMS_NUMERIC_IDS_SQL = f"""
SELECT DISTINCT CAST(user_id AS BIGINT) AS user_id, item_id, item_name, playtime_forever
FROM ({CLEAN_ITEMS_SQL})
WHERE regexp_full_match(user_id, '[0-9]{{1,18}}')
"""

CLEAN_GAMES_SQL = """
SELECT COALESCE(TRY_CAST(id AS BIGINT), 0) AS id, lower(title) AS title, genres, tags,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_date,
       price, developer
FROM game_catalog
WHERE (CAST(id IS NOT NULL AS INT) + CAST(title IS NOT NULL AS INT) + CAST(app_name IS NOT NULL AS INT)
       + CAST(genres IS NOT NULL AS INT) + CAST(tags IS NOT NULL AS INT) + CAST(specs IS NOT NULL AS INT)
       + CAST(release_date IS NOT NULL AS INT) + CAST(price IS NOT NULL AS INT)
       + CAST(publisher IS NOT NULL AS INT) + CAST(developer IS NOT NULL AS INT)
       + CAST(reviews_url IS NOT NULL AS INT) + CAST(early_access IS NOT NULL AS INT)) >= 5
  AND (id IS NULL OR (regexp_full_match(id, '[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL))
"""

def _unified_list(name: str) -> str:
    """The smallest list of a column: element by element, nulls first."""
    return (f"arg_min({name}, list_transform({name}, lambda x: CASE WHEN x IS NULL THEN '' ELSE 'x' || x END)) "
            f"FILTER (WHERE len({name}) > 0) AS {name}")


def _month_case(expr: str) -> str:
    whens = " ".join(f"WHEN '{name}' THEN {number}" for name, number in MONTH_NUMBERS.items())
    return f"(CASE lower({expr}) {whens} END)"


_WITH_YEAR = r"^\s*(?i:posted)\s+([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\.?\s*$"
_WITHOUT_YEAR = r"^\s*(?i:posted)\s+([A-Za-z]+)\s+(\d{1,2})\.?\s*$"

# Review elements with their parsed date and date status (full, no_year, bad).
REVIEW_DATES_SQL = f"""
SELECT *,
  CASE WHEN regexp_matches(posted, '{_WITH_YEAR}') THEN TRY_CAST(printf('%04d-%02d-%02d',
       CAST(regexp_extract(posted, '{_WITH_YEAR}', 3) AS INT),
       {_month_case(f"regexp_extract(posted, '{_WITH_YEAR}', 1)")},
       CAST(regexp_extract(posted, '{_WITH_YEAR}', 2) AS INT)) AS DATE) END AS posted_date,
  CASE WHEN regexp_matches(posted, '{_WITHOUT_YEAR}') THEN TRY_CAST(printf('2000-%02d-%02d',
       {_month_case(f"regexp_extract(posted, '{_WITHOUT_YEAR}', 1)")},
       CAST(regexp_extract(posted, '{_WITHOUT_YEAR}', 2) AS INT)) AS DATE) END AS no_year_date
FROM (SELECT user_id, user_url, r.funny, r.posted, r.last_edited, r.item_id, r.helpful, r.recommend, r.review
      FROM (SELECT user_id, user_url, UNNEST(reviews) AS r FROM user_reviews))
"""

# Typed review rows before sentiment, with a row number to score them by.
REVIEWS_UNSCORED_SQL = f"""
SELECT row_number() OVER () AS rid, user_id, user_url, TRY_CAST(trim(item_id) AS BIGINT) AS item_id,
       posted_date AS posted, recommend, review
FROM ({REVIEW_DATES_SQL})
WHERE (CAST(user_id IS NOT NULL AS INT) + CAST(user_url IS NOT NULL AS INT) + CAST(funny IS NOT NULL AS INT)
       + CAST(posted IS NOT NULL AS INT) + CAST(last_edited IS NOT NULL AS INT) + CAST(item_id IS NOT NULL AS INT)
       + CAST(helpful IS NOT NULL AS INT) + CAST(recommend IS NOT NULL AS INT) + CAST(review IS NOT NULL AS INT)) >= 2
  AND regexp_full_match(trim(item_id), '[0-9]+') AND TRY_CAST(trim(item_id) AS BIGINT) IS NOT NULL
  AND (posted_date IS NOT NULL OR no_year_date IS NOT NULL)
"""

# Lexicon scores per review: every token with its two predecessors, joined to the word list.
REVIEW_SCORES_SQL = f"""
WITH base AS ({REVIEWS_UNSCORED_SQL}),
toks AS (SELECT rid, regexp_extract_all(lower(review), '[\\p{{L}}'']+') AS t FROM base),
pos AS (SELECT rid, t, generate_subscripts(t, 1) AS i FROM toks),
tok AS (SELECT rid, t[i] AS w, CASE WHEN i > 1 THEN t[i - 1] END AS p1, CASE WHEN i > 2 THEN t[i - 2] END AS p2
        FROM pos),
scored AS (
  SELECT rid,
    CAST(CASE WHEN (p1 IN ('not', 'no', 'never') OR suffix(p1, 'n''t'))
                   OR (p1 IN ('very', 'really', 'extremely') AND (p2 IN ('not', 'no', 'never') OR suffix(p2, 'n''t')))
              THEN CAST(CASE WHEN p1 IN ('very', 'really', 'extremely')
                             THEN LEAST(GREATEST(l.polarity * 1.3, -1), 1) ELSE l.polarity END AS DECIMAL(12, 6)) * -0.5
              ELSE CAST(CASE WHEN p1 IN ('very', 'really', 'extremely')
                             THEN LEAST(GREATEST(l.polarity * 1.3, -1), 1) ELSE l.polarity END AS DECIMAL(12, 6))
         END AS DECIMAL(12, 6)) AS s
  FROM tok JOIN sentiment_lexicon l ON l.word = tok.w),
agg AS (SELECT rid, SUM(s) AS total, COUNT(*) AS n FROM scored GROUP BY rid)
SELECT base.*, COALESCE(agg.total, 0) AS total, COALESCE(agg.n, 0) AS n,
       CASE WHEN COALESCE(agg.n, 0) = 0 THEN 0.0 ELSE CAST(agg.total AS DOUBLE) / agg.n END AS polarity,
       CASE WHEN review IS NULL OR COALESCE(agg.n, 0) = 0 THEN 1
            WHEN agg.total < -0.2 * agg.n THEN 0
            WHEN agg.total > 0.2 * agg.n THEN 2 ELSE 1 END AS sentiment_analysis
FROM base LEFT JOIN agg USING (rid)
"""

CLEAN_REVIEWS_SQL = f"""
SELECT user_id, user_url, item_id, posted, recommend, review, CAST(sentiment_analysis AS INT) AS sentiment_analysis
FROM ({REVIEW_SCORES_SQL})
"""

UNIFIED_CATALOG_SQL = f"""
WITH records AS (
  SELECT TRY_CAST(CASE WHEN id IS NULL THEN regexp_extract(reviews_url, '/app/([0-9]+)', 1)
                       WHEN regexp_full_match(id, '[0-9]+') THEN id END AS BIGINT) AS gid, *
  FROM game_catalog
  WHERE len(list_filter([id IS NULL, title IS NULL, app_name IS NULL, genres IS NULL, tags IS NULL, specs IS NULL,
                         release_date IS NULL, price IS NULL, publisher IS NULL, developer IS NULL,
                         reviews_url IS NULL, early_access IS NULL], lambda missing: NOT missing)) >= 5),
catalog AS (
  SELECT gid AS id, MIN(NULLIF(trim(lower(title)), '')) AS title, MIN(NULLIF(trim(lower(app_name)), '')) AS app_name,
         {_unified_list("genres")}, {_unified_list("tags")},
         MIN(CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END) AS release_date,
         MIN(price) FILTER (WHERE trim(price) <> '') AS price,
         MIN(developer) FILTER (WHERE trim(developer) <> '') AS developer
  FROM records WHERE gid IS NOT NULL GROUP BY gid),
library AS (SELECT item_id AS id, MIN(NULLIF(trim(lower(item_name)), '')) AS item_name FROM ({CLEAN_ITEMS_SQL}) GROUP BY item_id),
reviewed AS (SELECT DISTINCT item_id AS id FROM ({REVIEWS_UNSCORED_SQL}))
SELECT id, CASE WHEN id IN (SELECT id FROM catalog) THEN 'catalog' WHEN id IN (SELECT id FROM library) THEN 'library'
                ELSE 'review' END AS source,
       COALESCE(title, app_name, item_name) AS title, genres, tags, release_date, price, developer
FROM (SELECT id FROM catalog UNION SELECT id FROM library UNION SELECT id FROM reviewed)
LEFT JOIN catalog USING (id) LEFT JOIN library USING (id)
"""

REVIEW_FACTS_SQL = f"""
SELECT r.posted, g.title, r.sentiment_analysis, r.recommend, g.release_date,
       CAST(year(r.posted) AS INT) AS posted_year
FROM ({CLEAN_REVIEWS_SQL}) r JOIN ({CLEAN_GAMES_SQL}) g ON r.item_id = g.id
"""
