"""Vector and URL operators on small made-up tables."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.llm import components, near_vectors, permutation_index, url_rules


def vectors(spark, count=600):
    random = np.random.default_rng(1)
    rows = random.normal(size=(count, 16))
    rows[200:400] = rows[0] + random.normal(size=(200, 16)) * 0.15  # one large group around a vector
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    return spark.createDataFrame([(k, v) for k, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>"), rows


def test_near_duplicate_vectors_lose_no_link(spark):
    table, rows = vectors(spark)
    found = {r.vec_id: r for r in near_vectors.near_duplicate_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    component = np.arange(len(rows))
    for _ in range(50):
        component = np.minimum(component, np.where(links, component[None, :], len(rows)).min(1))
    assert links.any() and [(found[k].n_links, found[k].component_id) for k in range(len(rows))] == list(zip(links.sum(1), component))
    assert all(found[k].kept and found[k].n_links == 0 for k in range(len(rows), len(rows) + 5))


def test_nearest_vectors_recall(spark):
    table, rows = vectors(spark)
    found = permutation_index.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).toPandas()
    hits = 0
    for query, group in found.groupby("query_id"):
        scores = rows @ rows[query]
        scores[query] = -np.inf
        assert np.allclose(group.sort_values("rank")["score"], scores[group.sort_values("rank")["vec_id"]])
        hits += len(set(np.argsort(-scores)[:10]) & set(group["vec_id"]))
    assert hits >= 0.9 * 10 * 30 and len(found) == 300


def test_connected_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7), (1, 0)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x", "http://a.example.com/en/1", "https://b.net/es/", "http://b.com/x#y", "http://b.com", None, "text",
            "http://casino.b.org/win"]
    labelled = spark.createDataFrame([(f"http://{h}.b.org/win/{k}", h == "casino") for k in range(20) for h in ("casino", "news")], "url string, blocked boolean")
    mined = url_rules.mine_rules(labelled)
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    found = [(r.rule, r.verdict) for r in url_rules.judge_urls(pages, mined).orderBy("page_id").collect()]
    assert mined == [[["host:casino"]]]
    assert found == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("net/es/", "block"), ("com/", "allow"),
                     (None, "allow"), (None, "allow"), (None, "allow"), (None, "block")]
    assert url_rules.mine_rules(labelled.limit(0)) == []


def test_one_blocked_section_leaves_room_for_other_rules(spark):
    section = [(f"http://a.b.c.d.e/f/g/h/i/j/{k}", True) for k in range(40)]
    other = [(f"http://shop/{part}/{k}", part == "win" and k % 5 > 0) for k in range(50) for part in ("win", "help")]
    mined = url_rules.mine_rules(spark.createDataFrame(section + other, "url string, blocked boolean"))
    assert mined == [[[f"host:{t}" for t in "abcde"] + [f"path:{t}" for t in "fghij"]], [["path:win"]]]
    pages = spark.createDataFrame([(f"http://{t}/",) for t in "aez"] + [("http://z/f",), ("http://z/win/3",)], "url string")
    assert [r.verdict for r in url_rules.judge_urls(pages, mined, {}).collect()] == ["block", "block", "allow", "block", "block"]


def blocked_by_any_combination(labelled, url_tokens, least, confidence):
    """Every set of tokens is tried; a URL is blocked if it holds one that passes both limits."""
    seen, bad = Counter(), Counter()
    for tokens, blocked in labelled:
        for size in range(1, len(tokens) + 1):
            for found in combinations(sorted(tokens), size):
                seen[found] += 1
                bad[found] += blocked
    good = [set(found) for found, n in bad.items() if n >= least and n / seen[found] >= confidence]
    return [any(found <= tokens for found in good) for tokens in url_tokens]


def test_mined_rules_match_trying_every_combination(spark):
    pick = np.random.default_rng(8)
    words = [sorted({"ab", "cd"} & {w} | set(pick.choice(list("pqrstu"), 3)) | ({"x", "y"} if w == "ab" else set())) for w in pick.choice(["ab", "cd", "ef"], 300)]
    blocked = [bool("x" in w and "p" in w or {"q", "r"} <= set(w) or pick.random() < 0.2) for w in words]
    urls = ["http://h/" + "/".join(w) for w in words]
    mined = url_rules.mine_rules(spark.createDataFrame(list(zip(urls, blocked)), "url string, blocked boolean").repartition(3), min_urls=6, min_confidence=0.7)
    tokens = [{"host:h", *(f"path:{t}" for t in w)} for w in words]
    expected = blocked_by_any_combination(list(zip(tokens, blocked)), tokens, 6, 0.7)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [r.verdict == "block" for r in url_rules.judge_urls(pages, mined, {}).orderBy("page_id").collect()]
    assert found == expected and 0 < sum(found) < len(found)


@pytest.mark.parametrize("copies", [1, 20])
def test_long_urls_are_mined_quickly(spark, copies):
    path = "/".join(f"{a}{b}" for a in "abcdefgh" for b in "vwxyz")
    labelled = spark.createDataFrame([(f"http://h/{path}/{k}", True) for k in range(copies)], "url string, blocked boolean")
    mined = url_rules.mine_rules(labelled)
    assert [len(rule[0]) for rule in mined] == ([41] if copies > 1 else [])


@pytest.mark.parametrize("count", [1, 10, 31])
def test_tables_smaller_than_the_pivot_orders(spark, count):
    rows = np.random.default_rng(3).normal(size=(count, 8))
    table = spark.createDataFrame([(k, v) for k, v in enumerate(rows.tolist())], "vec_id long, embedding array<double>")
    found = {}
    for r in permutation_index.nearest_vectors(table, F.col("vec_id") == 0).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    expected = [int(k) for k in np.argsort(-(rows @ rows[0]), kind="stable") if k != 0][:20]
    assert found == ({0: expected} if expected else {})


def test_mostly_equal_vectors_go_by_id(spark):
    same, other = [0.3, 0.1, 0.7], [0.1, 0.9, -0.5]
    table = spark.createDataFrame([(k, other if k % 50 == 7 else same) for k in range(5000)], "vec_id long, embedding array<double>").repartition(5)
    found = permutation_index.nearest_vectors(table, F.col("vec_id").isin(0, 4000)).orderBy("query_id", "rank").collect()
    smallest = [k for k in range(40) if k % 50 != 7]
    assert [r.vec_id for r in found] == smallest[1:21] + smallest[:20]
