"""Players' rows are dealt to many tasks before anything is compared or summed; all rows are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from playlytics.operators import cleaning
from playlytics.operators import genres as G
from playlytics.plans import playtime
from playlytics.sources.raw import GAME_CATALOG, USER_LIBRARIES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    libraries = [(f"p{n % 900}", 2, None, None, [("10", "a", n % 900, 0), ("20", "b", 1, 0)]) for n in range(1000)]
    catalog = [(str(n), "t", "t", ["Action", "Indie"], None, None, "2015-01-01", "1", None, "d", None, False) for n in (10, 20)]
    return (cleaning.clean_items(spark.createDataFrame(libraries, USER_LIBRARIES))[0],
            cleaning.clean_games(spark.createDataFrame(catalog, GAME_CATALOG))[0])


def test_entries_are_summed_per_game_after_one_shuffle(tables):
    sums = G.playtime_per_player_game(tables[0])
    after, *before = plan(sums).split("Exchange ")
    assert "Aggregate" in after and len(before) == 1 and "Aggregate" not in before[0]
    assert sums.count() == 1800
    assert sums.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 60


@pytest.mark.parametrize("ask", [playtime.top_player_all_genres_table, playtime.top_players_per_release_year_table, playtime.user_genre_playtime_table])
def test_genres_are_summed_per_player_after_the_shuffle(tables, ask):
    found = ask(*tables)
    assert re.search(r"Exchange hashpartitioning\(user_id#\d+, genre#\d+, \d+\), REPARTITION_BY_NUM", plan(found))
    assert {(r.genre, r.user_id, r.playtime) for r in found.collect()} >= {("Action", "p899", 900), ("Indie", "p899", 900)}
