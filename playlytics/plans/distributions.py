"""Distribution tables: histograms, density curves, box summaries and outliers.

Each table is what a chart of price or playtime would draw, computed on the
cluster. Values are first reduced to (value, count) pairs, which aggregate
partially on every task, so the final steps see one row per distinct value
instead of one per record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.functions.numbers import price_number
from playlytics.operators import cleaning
from playlytics.operators.genres import games_by_genre, join_catalog
from playlytics.operators.quantiles import exact_quantiles
from playlytics.operators.ranking import top_k
from playlytics.plans.catalog import COMPLETE_GAMES_SQL, PRICE_NUMBER_SQL, complete_games
from playlytics.plans.inputs import Inputs
from playlytics.session import ensure_checkpoint_dir

N_BINS = 30
N_POINTS = 200
WHISKER = 1.5
# Relative rank error of the approximate quantiles (1 / accuracy).
APPROX_ACCURACY = 10000


def log_price_values(games: DataFrame) -> DataFrame:
    """x = ln(1 + price) per complete game row; free and unreadable prices are 0."""
    return complete_games(games).select(F.log1p(price_number(F.col("price"))).alias("x"))


def log_playtime_values(items: DataFrame) -> DataFrame:
    """x = ln(1 + playtime) per owned game that was played."""
    return items.where(F.col("playtime_forever") > 0).select(
        F.log1p(F.col("playtime_forever").cast("double")).alias("x"))


def value_counts(values: DataFrame) -> DataFrame:
    """(x, cnt): each distinct value with its number of rows."""
    return values.groupBy("x").agg(F.count(F.lit(1)).alias("cnt"))


def histogram(values: DataFrame, n_bins: int = N_BINS) -> DataFrame:
    """Equal-width bins between the smallest and largest value, empty bins included.

    Edges are widened by 0.5 each way when all values are equal; the largest
    value falls in the last bin. No values give no rows.
    """
    spark = values.sparkSession
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    stats = stats.where(F.col("lo").isNotNull()).select(
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).select("lo", ((F.col("hi") - F.col("lo")) / n_bins).alias("w"))
    lo = stats.select("lo").scalar()
    w = stats.select("w").scalar()
    index = F.least(F.floor((F.col("x") - lo) / w), F.lit(n_bins - 1)).cast("int")
    counts = values.select(index.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    bins = bins.where(lo.isNotNull())
    out = bins.join(counts, "bin", "left")
    return out.select(
        "bin",
        (lo + F.col("bin") * w).alias("lo_edge"),
        (lo + (F.col("bin") + 1) * w).alias("hi_edge"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def density_curve(values: DataFrame, n_points: int = N_POINTS) -> DataFrame:
    """Gaussian kernel density on an even grid between the smallest and largest value.

    Bandwidth is s·n^(-1/5) with s the sample standard deviation. Each distinct
    value adds its weighted kernel to all grid points as one array; the arrays
    are summed per point with a partial aggregate, so no task holds more than
    the grid. No rows when n < 2 or s = 0.
    """
    stats = values.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("s"),
        F.min("x").alias("lo"), F.max("x").alias("hi"),
    ).where((F.col("n") >= 2) & (F.col("s") > 0))
    stats = stats.select("n", "lo", "hi", (F.col("s") * F.pow(F.col("n"), -0.2)).alias("h"))
    n, lo, hi, h = (stats.select(c).scalar() for c in ("n", "lo", "hi", "h"))
    grid_step = (hi - lo) / (n_points - 1)
    counted = value_counts(values).withColumn("_lo", lo).withColumn("_h", h).withColumn("_step", grid_step)
    inv_sqrt_2pi = 1.0 / math.sqrt(2.0 * math.pi)

    def kernel(k: Column) -> Column:
        u = (F.col("_lo") + k * F.col("_step") - F.col("x")) / F.col("_h")
        return F.col("cnt") * F.exp(-0.5 * u * u) * F.lit(inv_sqrt_2pi)

    contrib = counted.where(F.col("_h").isNotNull()).select(
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(n_points - 1)), kernel)).alias("point", "v"))
    sums = contrib.groupBy("point").agg(F.sum("v").alias("total"))
    return sums.select(
        F.col("point").cast("int"),
        (lo + F.col("point") * grid_step).alias("x"),
        (F.col("total") / (n * h)).alias("density"),
    )


def _box(counted: DataFrame, q: DataFrame, q1: Column, q3: Column) -> DataFrame:
    """The summary row of ``q`` (n, q1, median, q3) with the extreme values inside the whiskers."""
    iqr = q3 - q1
    lower = counted.where(F.col("x") >= q1 - WHISKER * iqr).agg(F.min("x")).scalar()
    upper = counted.where(F.col("x") <= q3 + WHISKER * iqr).agg(F.max("x")).scalar()
    return q.select("n", "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"), lower.alias("lower_whisker"), upper.alias("upper_whisker"))


def box_summary(values: DataFrame) -> DataFrame:
    """Quartiles, IQR and whiskers (the extreme values inside 1.5 IQR of the quartiles); no values give no row.

    Quartiles interpolate linearly at position p·(n − 1). They are found by counting value ranges, over a
    stored table of distinct values, so no task holds all of them.
    """
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counted = value_counts(values.where("x is not null")).checkpoint()
    n, quartiles = exact_quantiles(counted, [0.25, 0.5, 0.75])
    q = spark.createDataFrame([(n, *quartiles)] if n else [], "n long, q1 double, median double, q3 double")
    return _box(counted, q, F.lit(quartiles[0]), F.lit(quartiles[2])) if n else _box(counted, q, F.lit(0.0), F.lit(0.0))


def approx_box_summary_of(values: DataFrame) -> DataFrame:
    """The box summary with quartiles from a quantile sketch of bounded memory."""
    q = values.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("x", F.array(*map(F.lit, (0.25, 0.5, 0.75))), APPROX_ACCURACY).alias("q")).where("n > 0").select(
        "n", *[F.col("q")[place].alias(name) for place, name in enumerate(("q1", "median", "q3"))])
    return _box(value_counts(values), q, q.select("q1").scalar(), q.select("q3").scalar())


def playtime_outliers_table(items: DataFrame) -> DataFrame:
    """Played library rows whose log playtime lies beyond 1.5 IQR of the quartiles."""
    ensure_checkpoint_dir(items.sparkSession)
    n, quartiles = exact_quantiles(value_counts(log_playtime_values(items)).checkpoint(), [0.25, 0.75])
    q1, q3 = quartiles if n else (0.0, 0.0)
    x = F.log1p(F.col("playtime_forever").cast("double"))
    rows = items.where(F.col("playtime_forever") > 0).withColumn("x", x)
    return rows.where((F.col("x") < q1 - WHISKER * (q3 - q1)) | (F.col("x") > q3 + WHISKER * (q3 - q1))).select(
        "user_id", "item_id", "item_name", "playtime_forever", "x")


def approx_most_owned_items_table(items: DataFrame, k: int = 20, tracked: int = 10000) -> DataFrame:
    """The ``k`` most listed game names from a frequent-items sketch.

    Each task builds a sketch holding at most ``tracked`` names and the sketches
    merge into one, so memory stays fixed however many rows there are; the
    count error is about 3.5 / ``tracked`` of all rows.
    """
    top = items.agg(F.expr(f"approx_top_k(item_name, {int(k)}, {int(tracked)})").alias("top"))
    rows = top.select(F.inline("top")).select(F.col("item").alias("item_name"), F.col("count").alias("n_rows"))
    return top_k(rows, k, [F.desc("n_rows"), F.asc("item_name")]).select(
        "rank", "item_name", F.col("n_rows").cast("bigint"))


# A sketch keeps up to 2**SKETCH_BITS hashes per genre: exact up to that many players, within about 1% beyond.
SKETCH_BITS = 14


def approx_players_per_genre_table(items: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct players per genre from one theta sketch per genre, of fixed size however many players own its games."""
    pairs = join_catalog(items.select("user_id", "item_id"), games_by_genre(games, dated=False)).select("genre", "user_id")
    return pairs.groupBy("genre").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_id", SKETCH_BITS)).cast("bigint").alias("n_players"))


# Jobs over an input folder.

def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(log_price_values(Inputs(spark, data_dir).games))


def playtime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(log_playtime_values(Inputs(spark, data_dir).items))


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_curve(log_price_values(Inputs(spark, data_dir).games))


def playtime_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_curve(log_playtime_values(Inputs(spark, data_dir).items))


def playtime_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_summary(log_playtime_values(Inputs(spark, data_dir).items))


def approx_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_box_summary_of(log_playtime_values(Inputs(spark, data_dir).items))


def playtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return playtime_outliers_table(Inputs(spark, data_dir).items)


def approx_most_owned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_most_owned_items_table(Inputs(spark, data_dir).items)


def approx_players_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return approx_players_per_genre_table(inp.items, inp.games)


# DuckDB SQL stating what the jobs above return.

_ITEMS = f"WITH items AS ({cleaning.CLEAN_ITEMS_SQL})"
_PLAYTIME_X = f"{_ITEMS}, xs AS (SELECT ln(1 + playtime_forever) AS x FROM items WHERE playtime_forever > 0)"
_PRICE_X = f"""WITH games AS ({cleaning.CLEAN_GAMES_SQL}),
xs AS (SELECT ln(1 + {PRICE_NUMBER_SQL}) AS x FROM games WHERE {COMPLETE_GAMES_SQL})"""


def _histogram_sql(values: str) -> str:
    return f"""{values},
st AS (SELECT CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
              CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi FROM xs HAVING COUNT(*) > 0),
w AS (SELECT lo, (hi - lo) / 30 AS w FROM st),
b AS (SELECT CAST(LEAST(floor((x - w.lo) / w.w), 29) AS INT) AS bin FROM xs, w)
SELECT CAST(r.bin AS INT) AS bin, w.lo + r.bin * w.w AS lo_edge, w.lo + (r.bin + 1) * w.w AS hi_edge,
       (SELECT COUNT(*) FROM b WHERE b.bin = r.bin) AS n
FROM range(30) r(bin), w
"""


PRICE_HISTOGRAM_SQL = _histogram_sql(_PRICE_X)
PLAYTIME_HISTOGRAM_SQL = _histogram_sql(_PLAYTIME_X)

PLAYTIME_BOX_SUMMARY_SQL = f"""{_PLAYTIME_X},
q AS (SELECT COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM xs HAVING COUNT(*) > 0)
SELECT n, q1, median, q3, q3 - q1 AS iqr,
       (SELECT MIN(x) FROM xs WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT MAX(x) FROM xs WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker
FROM q
"""

PLAYTIME_OUTLIERS_SQL = f"""{_PLAYTIME_X},
q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM xs)
SELECT user_id, item_id, item_name, playtime_forever, ln(1 + playtime_forever) AS x
FROM items, q
WHERE playtime_forever > 0
  AND (ln(1 + playtime_forever) < q1 - 1.5 * (q3 - q1) OR ln(1 + playtime_forever) > q3 + 1.5 * (q3 - q1))
"""


def _density_sql(values: str) -> str:
    return f"""{values},
st AS (SELECT COUNT(*) AS n, stddev_samp(x) * pow(COUNT(*), -0.2) AS h, MIN(x) AS lo, MAX(x) AS hi
       FROM xs HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0),
grid AS (SELECT CAST(k AS INT) AS point, lo + k * (hi - lo) / 199 AS gx FROM range(200) r(k), st)
SELECT grid.point, grid.gx AS x,
       SUM(exp(-0.5 * ((grid.gx - xs.x) / st.h) * ((grid.gx - xs.x) / st.h))) / sqrt(2 * pi()) / (st.n * st.h) AS density
FROM grid, xs, st GROUP BY grid.point, grid.gx, st.n, st.h
"""


PRICE_DENSITY_SQL = _density_sql(_PRICE_X)
PLAYTIME_DENSITY_SQL = _density_sql(_PLAYTIME_X)
