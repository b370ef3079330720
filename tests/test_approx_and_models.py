"""Approximate queries within their bounds, exact neighbours, and the learned models."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.plans import distributions, playtime, quality, similarity, tables


def test_approx_box_summary_rank_bounds(spark, sf001):
    xs = sorted(r.x for r in distributions.log_playtime_values(tables.clean_items(spark, sf001)).collect())
    n = len(xs)
    (row,) = distributions.approx_box_summary(spark, sf001).collect()
    assert row.n == n
    for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        ranks = [i for i, x in enumerate(xs) if x == q]
        assert ranks, "quantile must be an observed value"
        target = p * (n - 1)
        assert min(abs(i - target) for i in ranks) <= 0.01 * n
    assert row.lower_whisker == min(x for x in xs if x >= row.q1 - 1.5 * row.iqr)
    assert row.upper_whisker == max(x for x in xs if x <= row.q3 + 1.5 * row.iqr)


def test_approx_most_owned_items_bounds(spark, sf001):
    items = tables.clean_items(spark, sf001)
    n = items.count()
    exact = {r.item_name: r["count"] for r in items.groupBy("item_name").count().collect()}
    twentieth = sorted(exact.values(), reverse=True)[19]
    got = distributions.approx_most_owned_items(spark, sf001).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    names = {r.item_name for r in got}
    for r in got:
        assert abs(r.n_rows - exact[r.item_name]) <= 0.001 * n
        assert exact[r.item_name] >= twentieth - 0.002 * n
    for name, c in exact.items():
        if c > twentieth + 0.002 * n:
            assert name in names


def test_approx_players_per_genre_bounds(spark, sf001):
    exact = {r.genre: r.n for r in playtime.user_genre_playtime(spark, sf001).groupBy("genre").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    got = {r.genre: r.n_players for r in distributions.approx_players_per_genre(spark, sf001).collect()}
    assert set(got) == set(exact)
    for genre, true in exact.items():
        if true < 1000:
            assert got[genre] == true
        else:
            assert abs(got[genre] - true) <= 0.05 * true


def test_similar_items_all_equals_single_queries(spark, sf001):
    table = similarity.similar_items_all(spark, sf001)
    rows = {}
    for r in table.collect():
        rows.setdefault(r.id, []).append((r.rank, r.similar_id, r.score))
    ids = sorted(rows)[:: max(1, len(rows) // 8)]
    for item in ids:
        single = [(r.rank, r.id, r.score) for r in similarity.similar_items(spark, sf001, item).collect()]
        assert sorted(rows[item]) == single
    scores = {(r.id, r.similar_id): r.score for r in table.collect()}
    for (a, b), s in scores.items():
        if (b, a) in scores:
            assert scores[(b, a)] == pytest.approx(s, abs=1e-6)


def test_tfidf_vectors_are_unit_length(spark, sf001):
    norms = similarity.tfidf_item_vectors(spark, sf001).groupBy("id").agg(F.sum(F.col("weight") ** 2).alias("n2"))
    assert all(abs(r.n2 - 1) < 1e-9 for r in norms.collect())


def test_approx_neighbours_are_real_similarities(spark, sf001):
    approx = similarity.approx_similar_items_all(spark, sf001).collect()
    vectors = similarity.tfidf_item_vectors(spark, sf001).collect()
    vec = {}
    for r in vectors:
        vec.setdefault(r.id, {})[r.term] = r.weight
    for r in approx[:200]:
        dot = sum(w * vec[r.similar_id].get(t, 0.0) for t, w in vec[r.id].items())
        assert r.score == pytest.approx(dot, abs=1e-5)
    games = {r.id for r in similarity.Model(similarity.Inputs(spark, sf001).games).doc_ids.collect()}
    found = {}
    for r in approx:
        found.setdefault(r.id, set()).add(r.similar_id)
    assert set(found) == games and len(games) > 5
    assert all(len(partners) == 5 and game not in partners for game, partners in found.items())


def test_table_profile_counts(spark, odd):
    df = spark.read.parquet(f"{odd}/user_libraries.parquet")
    total = df.count()
    got = {r.column_name: r for r in quality.table_profile(spark, odd, "user_libraries").collect()}
    assert set(got) == set(df.columns)
    for c in df.columns:
        assert got[c].rows == total
        assert got[c].non_null == df.where(F.col(c).isNotNull()).count()
    assert got["items"].data_type.startswith("array<struct<")


def test_unknown_item_gives_no_rows(spark, sf001):
    assert similarity.similar_items(spark, sf001, -5).count() == 0
    assert similarity.similar_items_positional(spark, sf001, -5).count() == 0
