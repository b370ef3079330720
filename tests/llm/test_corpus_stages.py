"""The corpus stages on small made-up tables with repeated rows, repeated ids and null ids."""

import corpus_pipeline
import pytest

BIG = (1 << 53) + 1
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(word, count=60):
    return " ".join(f"{word} calm line {k} of the river and the house." for k in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [(k, f"The calm river {k} runs by the old house." if k % 2 else f"LOUD!! the TEXT!! {k}!!", "en", "a", 9) for k in range(60)]
    spark.createDataFrame(texts, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k in range(60)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def rows(spark):
    one, two, three = prose("one"), prose("two"), prose("three")
    found = [(BIG, one)] * 3 + [(None, two)] * 2 + [(7, three), (7, prose("four")), (9, three + " end"), (None, three)]
    return spark.createDataFrame([(k, t, "en" if k else None, "s", len(t)) for k, t in found], SCHEMA).coalesce(1)


@pytest.mark.parametrize("stage", [corpus_pipeline.known_language, corpus_pipeline.good_quality, corpus_pipeline.without_personal_data])
def test_stages_neither_lose_nor_multiply_rows(spark, folder, stage):
    docs = rows(spark)
    order = lambda table: sorted(map(tuple, table.collect()), key=str)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and order(found) == order(docs)


def test_one_row_stays_of_each_group_of_near_copies(spark, folder):
    found = corpus_pipeline.one_of_each(spark, rows(spark), folder).collect()
    assert sorted(((r.doc_id, r.text.split()[0]) for r in found), key=str) == sorted(
        [(BIG, "one"), (None, "two"), (7, "three"), (7, "four")], key=str)


def test_packing_keeps_ids_beside_null_ones(spark, folder):
    packed = corpus_pipeline.training_sequences(spark, rows(spark), folder)
    assert {r.doc_id for r in packed.collect()} == {BIG, None, 7, 9} and packed.columns[0] == "doc_id"
