"""Text formats: JSON lines with NaN, list text, and CSV round trips of awkward text."""

import json
from datetime import date

from pyspark.sql import functions as F

from playlytics.operators import cleaning
from playlytics.plans import tables
from playlytics.plans.inputs import Inputs
from playlytics.sources import files


def test_json_lines_with_nan(spark, tmp_path):
    # Made-up catalog records for the test.
    lines = [
        json.dumps({"id": "10", "title": "A", "genres": ["Action"], "price": "4.99"}),
        '{"id": "11", "title": "B", "genres": NaN, "price": "Free"}',
        '{"id": NaN, "title": "NaN \\" NaN, N", "genres": ["NaN", null], "price": NaN}',
    ]
    path = tmp_path / "catalog.json"
    path.write_text("\n".join(lines) + "\n")
    rows = {r.id: r for r in files.read_json_lines(spark, str(path)).collect()}
    assert rows["10"].genres == ["Action"]
    assert rows["11"].genres is None
    assert rows["11"].price == "Free"
    assert (rows[None].title, rows[None].genres, rows[None].price) == ('NaN " NaN, N', ["NaN", None], None)


def test_list_text(spark):
    df = spark.createDataFrame([("['Action', 'Indie']",), ('["Co-op"]',), ("Action",), (None,), (r"['It\'s', 'a, \\']",), ("[]",)], "t string")
    got = [r[0] for r in df.select(files.list_text(F.col("t"))).collect()]
    assert got == ["Action, Indie", "Co-op", "Action", None, "It's, a, \\", ""]


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up awkward text for the test.
    rows = [(1, 'comma, "quote"\nline\tTab ', ["a, b", "c"]), (2, "  é 小屋 😀", None), (3, None, [])]
    df = spark.createDataFrame(rows, "id int, text string, tags array<string>")
    out = str(tmp_path / "csv")
    files.write_csv(df, out)
    back = files.read_csv(spark, out, "id int, text string, tags string").select(
        "id", "text", F.from_json("tags", "array<string>").alias("tags"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)


def test_every_value_decides_a_column_type(spark, tmp_path):
    columns = {
        "whole": (["1", "-20", None, ""], "bigint", [1, -20, None, None]),
        "long": (["9223372036854775807", "9223372036854775808", "1", "1"], "string", None),
        "number": (["4.99", "-3", None, "0.5"], "double", [4.99, -3.0, None, 0.5]),
        "odd one": (["1", "2", "3", "1e5"], "string", None),
        "flag": (["true", "FALSE", "", "True"], "boolean", [True, False, None, True]),
        "day": (["2024-02-29", "1999-12-31", None, None], "date", [date(2024, 2, 29), date(1999, 12, 31), None, None]),
        "no day": (["2023-02-29", "1999-12-31", None, None], "string", None),
        "text": (['a, "b"\nc', "NA", "null", " "], "string", None),
        "spaced": (["1", " 2", "3", "4"], "string", None),
        "empty": ([None, "", None, ""], "string", [None] * 4),
    }
    rows = list(zip(*[values for values, _, _ in columns.values()]))
    schema = ", ".join(f"`{name}` string" for name in columns)
    path = str(tmp_path / "table")
    files.write_csv(spark.createDataFrame(rows, schema).coalesce(1), path)
    loaded, profile = files.read_csv_finding_types(spark, path)
    assert profile == [(name, kind, 4, sum(1 for v in values if v)) for name, (values, kind, _) in columns.items()]
    assert [f.dataType.simpleString() for f in loaded.schema] == [kind for _, kind, _ in columns.values()]
    for name, got in zip(columns, zip(*loaded.collect())):
        values, _, expected = columns[name]
        assert list(got) == (values if expected is None else expected), name


def test_csv_without_rows_is_text(spark, tmp_path):
    files.write_csv(spark.createDataFrame([], "a long, b string"), str(tmp_path / "none"))
    loaded, profile = files.read_csv_finding_types(spark, str(tmp_path / "none"))
    assert profile == [("a", "string", 0, 0), ("b", "string", 0, 0)] and loaded.count() == 0


def test_reviews_are_scored_once_for_both_exports(spark, odd, monkeypatch):
    scored, score = [], cleaning.with_sentiment
    monkeypatch.setattr(cleaning, "with_sentiment", lambda rows, *args, **kwargs: scored.append(1) or score(rows, *args, **kwargs))
    assert tables.load_csv_tables(spark, odd).count() and len(scored) == 1


def test_exported_tables_load_with_their_types(spark, odd):
    found = {(r.table_name, r.column_name): r for r in tables.load_csv_tables(spark, odd).collect()}
    inp = Inputs(spark, odd)
    for name, table in (("games", inp.games), ("reviews", inp.reviews), ("review_facts", inp.facts)):
        rows = [r.asDict() for r in table.collect()]
        for column in table.columns:
            values = sum(1 for r in rows if r[column] is not None and r[column] != "")
            assert (found[name, column].n_rows, found[name, column].n_values) == (len(rows), values), (name, column)
    kinds = {c: found["reviews", c].data_type for c in inp.reviews.columns}
    assert kinds == {"user_id": "string", "user_url": "string", "item_id": "bigint", "posted": "date", "recommend": "boolean",
                     "review": "string", "sentiment_analysis": "bigint"}
