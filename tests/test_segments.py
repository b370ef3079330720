"""Player segments against their definition: means of their own players, nearly all of whom are nearest to them."""

import numpy as np

from playlytics.plans import segments
from playlytics.plans.inputs import Inputs
from playlytics.plans.playtime import user_genre_playtime_table
from playlytics.session import latest_version, table_path


def test_players_are_nearest_to_the_mean_of_their_segment(spark, sf001):
    found = {r.user_id: r for r in segments.player_segments(spark, sf001).collect()}
    inp = Inputs(spark, sf001)
    spent = user_genre_playtime_table(inp.items, inp.games).where("playtime > 0").toPandas()
    shares = spent.pivot(index="user_id", columns="genre", values="playtime").fillna(0).astype(float)
    shares = shares.div(shares.sum(axis=1), axis=0)
    assert set(found) == set(shares.index)
    own = np.array([found[user].segment for user in shares.index])
    assert sorted(set(own)) == list(range(8))
    centres = np.array([shares.to_numpy()[own == n].mean(axis=0) for n in range(8)])
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centres, axis=2)
    mine = distances[np.arange(len(own)), own]
    assert np.allclose(mine, [found[user].distance for user in shares.index])
    assert (distances.min(axis=1) < mine - 1e-9).mean() <= 0.01
    stored = spark.read.parquet(latest_version(spark, table_path(spark, sf001, "player_segment_centres")))
    assert stored.select("segment").distinct().count() == 8


def test_few_profiles_are_their_own_segments(spark):
    # Made-up playtimes: the second player plays like the first, for longer.
    spent = spark.createDataFrame([("a", "x", 1), ("a", None, 2), ("b", "x", 10), ("b", None, 20), ("c", "x", 5), ("d", "x", 0)],
                                  "user_id string, genre string, playtime long")
    profiles = segments.genre_profiles(spent, [None, "x"])
    assert {r.user_id: r.profile for r in profiles.collect()} == {"a": [2 / 3, 1 / 3], "b": [2 / 3, 1 / 3], "c": [0.0, 1.0]}
    points, means = segments.segment_centres(profiles, 8)
    assert points == means == [[0.0, 1.0], [2 / 3, 1 / 3]]
    assert segments.segment_centres(profiles.limit(0), 8) == ([], [])
