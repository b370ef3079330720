"""Segments of players who spend their playtime on the same genres."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import genres as G
from playlytics.plans.inputs import Inputs
from playlytics.plans.playtime import user_genre_playtime_table
from playlytics.session import ensure_checkpoint_dir, table_path, write_table

# Segments are settled once no more than this share of players is nearer to another segment's centre.
UNSETTLED = 0.005


def genre_profiles(spent: DataFrame, genres: list[str | None]) -> DataFrame:
    """Each player's share of playtime per genre, in the order of ``genres``; players without playtime are left out."""
    played = spent.where("playtime > 0")
    share = lambda genre: F.coalesce(F.sum(F.when(F.col("genre").eqNullSafe(F.lit(genre)), F.col("playtime"))), F.lit(0)) / F.sum("playtime")
    return played.groupBy("user_id").agg(F.array(*map(share, genres)).alias("profile"))


def _distance(profile: Column, centre: list[float]) -> Column:
    squares = F.zip_with(profile, F.array(*map(F.lit, centre)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _nearest(centres: list[list[float]]) -> Column:
    """Distance and number of the nearest centre; the smaller number on a tie."""
    return F.array_min(F.array(*[F.struct(_distance(F.col("profile"), centre).alias("distance"), F.lit(n).alias("segment"))
                                 for n, centre in enumerate(centres)]))


def segment_centres(profiles: DataFrame, k: int) -> tuple[list[list[float]], list[list[float]]]:
    """Points whose nearest players form the segments, and the mean profile of each segment.

    Players with equal profiles count as one weighted row. K-means gives the first points; they then move to the means
    of their players until nearly all players stay, and a segment without players starts again at the player farthest
    from all points. With no more than ``k`` distinct profiles each is a segment. Only means reach the driver.
    """
    people = profiles.groupBy("profile").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    few = [list(r.profile) for r in people.select("profile").limit(k + 1).collect()]
    if len(few) <= k:
        return sorted(few), sorted(few)
    model = KMeans(k=k, seed=1, maxIter=50, weightCol="n").fit(people.select("n", array_to_vector("profile").alias("features")))
    points = [centre.tolist() for centre in model.clusterCenters()]
    total = people.agg(F.sum("n")).first()[0]
    while True:
        placed = people.withColumn("near", _nearest(points))
        sums = [F.sum(F.col("n") * F.get("profile", F.lit(g))) / F.sum("n") for g in range(len(points[0]))]
        means = [list(r.mean) for r in placed.groupBy("near.segment").agg(F.array(*sums).alias("mean")).orderBy("segment").collect()]
        if len(means) < k:
            far = placed.orderBy(F.desc("near.distance"), "profile").limit(k - len(means)).collect()
            points = means + [list(r.profile) for r in far]
            continue
        moved = placed.where(F.col("near.segment") != _nearest(means)["segment"]).agg(F.sum("n")).first()[0] or 0
        if moved <= UNSETTLED * total:
            return points, means
        points = means


def player_segments(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Group all players by the genres they play, and store each segment's mean share per genre.

    One row per player with playtime: their segment and their profile's distance to its centre.
    """
    ensure_checkpoint_dir(spark)
    inp = Inputs(spark, data_dir)
    names = G.games_by_genre(inp.games, dated=False).select("genre").distinct().orderBy("genre")
    genres = [r.genre for r in names.collect()]
    profiles = genre_profiles(user_genre_playtime_table(inp.items, inp.games), genres).checkpoint()
    points, means = segment_centres(profiles, k)
    centres = [(n, genre, share) for n, mean in enumerate(means) for genre, share in zip(genres, mean)]
    write_table(spark.createDataFrame(centres, "segment int, genre string, share double"),
                table_path(spark, data_dir, "player_segment_centres"))
    if not points:
        return spark.createDataFrame([], "user_id string, segment int, distance double")
    segment = _nearest(points)["segment"]
    to_centre = F.get(F.array(*[_distance(F.col("profile"), mean) for mean in means]), F.col("segment"))
    return profiles.select("user_id", "profile", segment.alias("segment")).select("user_id", "segment", to_centre.alias("distance"))
