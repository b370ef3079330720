"""Leaders, shared players, changed libraries, correlations and backtests on made-up rows and against brute force."""

from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from folders import data_root
from playlytics.functions.numbers import is_digit_id, price_number
from playlytics.functions.scripts import SCRIPTS, main_script
from playlytics.operators import cleaning
from playlytics.operators.copresence import pairs_in_common
from playlytics.operators.ranking import group_max_rows
from playlytics.plans import changes, ingest, playtime, reviews, tables
from playlytics.plans.inputs import Inputs

GAMES = "id long, title string, genres array<string>, tags array<string>, release_date date, price string, developer string"


def test_digits_must_be_the_whole_text(spark):
    texts = spark.createDataFrame([("123",), ("123\n",), ("\n123",), ("12\r\n",), ("",)], "id string")
    assert [r[0] for r in texts.select(is_digit_id(F.col("id"))).collect()] == [True, False, False, False, False]
    assert spark.createDataFrame([("4.99\n",)], "p string").select(price_number(F.col("p"))).first()[0] == 0.0
    shelf = spark.createDataFrame([("9\n", [("123\n", "a", 1, 0), ("5", "b", 2, 0)])],
                                  "user_id string, items array<struct<item_id string, item_name string, playtime_forever long, playtime_2weeks long>>")
    items, bad = cleaning.clean_items(shelf)
    assert [r.item_id for r in items.collect()] == [5] and [r.item_id for r in bad.collect()] == ["123\n"]
    assert cleaning.numeric_player_ids(items).count() == 0


def test_ties_stay_and_nulls_never_lead(spark):
    rows = [("a", 1, 5), ("a", 2, 5), ("a", 3, 4), (None, 4, 1), (None, 5, 0), ("b", 6, None), ("c", 7, 0), ("c", 8, 0)]
    found = group_max_rows(spark.createDataFrame(rows, "g string, who int, v int"), ["g"], "v")
    assert found.columns == ["g", "who", "v"] and sorted(r.who for r in found.collect()) == [1, 2, 4, 7, 8]


def test_empty_genre_text_survives_storing(spark, tmp_path):
    catalog = [(str(k), f"game {k}", [genre], ["t"], "2001-02-03", "1", "d") for k, genre in enumerate(["", "Action", "a/b=c"], 1)]
    folder = str(tmp_path)
    raw = spark.read.parquet(f"{data_root()}/odd/game_catalog.parquet")
    spark.createDataFrame(catalog, "id string, title string, genres array<string>, tags array<string>, release_date string, price string, developer string").select(
        [F.col(c) if c in ("id", "title", "genres", "tags", "release_date", "price", "developer") else F.lit(None).cast(raw.schema[c].dataType).alias(c)
         for c in raw.columns]).write.parquet(f"{folder}/game_catalog.parquet")
    library = spark.read.parquet(f"{data_root()}/odd/user_libraries.parquet").schema
    spark.createDataFrame([{"user_id": "u", "items": [{"item_id": str(k), "item_name": "n", "playtime_forever": k} for k in (1, 2, 3)]}], library).write.parquet(
        f"{folder}/user_libraries.parquet")
    found = playtime.genre_year_playtime(spark, folder).collect()
    assert {(r.genre, r.playtime) for r in found} == {("", 1), ("Action", 2), ("a/b=c", 3)}


def test_pairs_of_huge_and_small_collections(spark):
    pick = np.random.default_rng(6)
    owned = {owner: set(pick.integers(0, 60, size=size).tolist()) for owner, size in enumerate([0, 1, 2, 7, 30, 200, 500])}
    rows = [(owner, thing) for owner, things in owned.items() for thing in things]
    expected = Counter(pair for things in owned.values() for pair in combinations(sorted(things), 2))
    for together in (4, 1000):
        found = pairs_in_common(spark.createDataFrame(rows, "who int, what int"), "who", "what", together).collect()
        assert {(r.a, r.b): r.n_common for r in found} == expected


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_library_changes_are_the_difference_of_both_tables(spark, folder, tmp_path):
    data = f"{data_root()}/{folder}"
    best = lambda table: {tuple(r)[:2]: r[2] for r in table.groupBy("user_id", "item_id").agg(F.max("playtime_forever")).collect()}
    before = tables.clean_items(spark, data)
    latest = ingest.latest_library_per_user(ingest.literal.library_records(ingest.decoded_lines(Inputs(spark, data))))
    old, new = best(before), best(ingest.upsert_items(before, latest))
    expected = {(*key, "added" if key not in old else "removed" if key not in new else "changed", old.get(key), new.get(key))
                for key in old.keys() | new.keys() if old.get(key) != new.get(key)}
    found = [tuple(r) for r in changes.library_changes(spark, data).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and {r[2] for r in found} == {"added", "removed", "changed"}


@cache
def letter_script(letter):
    return next(name for name in SCRIPTS if regex.match(rf"\p{{Script={name}}}", letter))


def script_by_letter(text):
    letters = Counter(letter_script(c) for c in regex.findall(r"[\p{L}--[\p{Script=Common}\p{Script=Inherited}]]", text or "", regex.V1))
    return min(letters, key=lambda name: (-letters[name], name), default="NONE")


# Texts made up for this test.
TEXTS = ["10/10", "", None, "\U0001f600!", "good", "Хорошая игра ok", "好ok好", "ab вг", "好の", "ήταν ok", "ª", "ʰ", "Ⅷ", "µm", "𝒜", "한국어 게임",
         "ﷺ fun", "é" * 70000, "я" * 9 + " good " * 3, "\n\x00я", "لعبة", "ไทย", "𐐀", "ー"]


def test_scripts_of_texts(spark):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS)], "k int, t string").repartition(3)
    found = {r.k: r.s for r in rows.select("k", main_script(F.col("t")).alias("s")).collect()}
    assert [found[k] for k in range(len(TEXTS))] == [script_by_letter(t) for t in TEXTS]
    assert found[5] == "CYRILLIC" and found[6] == "HAN" and found[7] == "CYRILLIC" and found[8] == "HAN" and found[3] == "NONE"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_review_scripts_add_up(spark, folder):
    data = f"{data_root()}/{folder}"
    expected = Counter((r.item_id, script_by_letter(r.review)) for r in Inputs(spark, data).typed_reviews.select("item_id", "review").collect())
    per_game = Counter()
    for (item, _), n in expected.items():
        per_game[item] += n
    found = {(r.item_id, r.script): (r.n_reviews, r.share) for r in reviews.review_language_mix(spark, data).collect()}
    assert found == {key: (n, pytest.approx(n / per_game[key[0]])) for key, n in expected.items()}
