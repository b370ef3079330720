"""Lexical search, whitening and chat formatting against plain Python versions, on rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlytics.llm import chat_format, lexical_search, queries, whitening


def plain_search(docs, items, k):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    counted = [(name, Counter(words(text))) for name, text in docs]
    total, count = sum(sum(c.values()) for _, c in counted), sum(bool(c) for _, c in counted)
    holding = Counter(word for _, c in counted for word in c)
    wanted = {}
    for name, text in items:
        wanted.setdefault(name, set()).update(words(text))
    found = []
    for item, asked in wanted.items():
        scores = []
        for name, c in counted:
            length = 100 - 50 + 50 * sum(c.values()) * count // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[w] + 1))) * (1000000000 * c[w] // (1000 * c[w] + 20 * length))
                        for w in asked if w in c)
            scores += [(-score, name is not None, name)] if score > 0 else []
        found += [(item, rank, name, -score) for rank, (score, _, name) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:k], 1)]
    return found


def test_search_matches_scoring_every_document(spark, monkeypatch):
    pick = random.Random(4)
    text = lambda size: " ".join(f"{pick.choice(['W', 'w', 'É', 'é'])}{int(pick.paretovariate(0.6)) % 300}" for _ in range(size))
    docs = [(k, text(pick.choice([1, 5, 40, 300]))) for k in range(700)] + [(800 + k, "same words w1 w2 rare") for k in range(90)]
    docs += [(900, None), (901, ""), (902, "?!\n"), (None, "rare"), (903, "W7, " * 20000), (904, docs[3][1]), (904, docs[3][1])]
    items = [(k, text(30)) for k in range(12)] + [(20, "rare w1"), (21, None), (22, ""), (23, "nowhere"), (None, "w5 w6"), (0, "w9"), (0, "w9")]
    # Small blocks, so that several grids and passes meet.
    monkeypatch.setattr(lexical_search, "DOCS_AT_ONCE", 64)
    monkeypatch.setattr(lexical_search, "RANGES_AT_ONCE", 4)
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 700)
    table = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    found = lexical_search.search(table, asked, k=20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    order = lambda rows: sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert order(found.collect()) == order(plain_search(docs, items, 20))
    assert lexical_search.search(table.limit(0), asked).count() == lexical_search.search(table, asked.limit(0)).count() == 0


def test_counts_isolate_close_and_repeated_eigenvalues():
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(24, 24)))[0]
    values = np.array([9, 5 + 1e-9, 5, 3, 3, 3, *np.linspace(2, 0.1, 14), 1e-7, 0, 0, 0])
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.eigenvalues_above(matrix, s) for s in (10, 8, 4, 2.5, -1)] == [0, 1, 3, 6, 24]
    variance, vectors = whitening.leading_components(matrix, 32)
    assert np.allclose(variance, values[:21], rtol=1e-9, atol=1e-14) and np.allclose(vectors.T @ vectors, np.eye(21), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * variance, atol=1e-8)
    assert len(whitening.leading_components(matrix, 4)[0]) == 4 and len(whitening.leading_components(np.zeros((3, 3)), 4)[0]) == 0


def test_whitened_vectors(spark):
    rows = np.random.default_rng(5).normal(size=(300, 12)) * np.linspace(3, 0.5, 12) + 1000
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12, [1.0] * 5]
    table = spark.createDataFrame([(k if k else None, v, 5) for k, v in enumerate([*rows.tolist(), rows[7].tolist(), *odd])],
                                  "vec_id long, embedding array<double>, n int")
    found = whitening.whiten(table, components=6).toPandas().sort_values(["vec_id", "component"], na_position="first")
    steps = np.floor(64 * np.vstack([rows, rows[7]])).astype(np.int64)
    centred = steps - steps.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 301)
    expected = centred @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    got = found["whitened"].to_numpy().reshape(301, 6)
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    exact = [sum((301 * int(c) - int(s)) ** 2 for c, s in zip(row, steps.sum(0))) for row in steps]
    assert found["deviation"].tolist() == np.repeat(exact, 6).tolist() and set(found["n"]) == {301}
    assert np.allclose(found["explained"][:6], values[::-1][:6] / values.sum()) and found["identity_error"].max() < 1e-9
    assert whitening.whiten(table.limit(0)).count() == whitening.whiten(table.limit(1)).count() == 0


def steering(pick):
    """A made-up text full of control strings, whole, broken and escaped."""
    return "".join(pick.choices(["<", "|", "\\", "|>", "<|", "<|turn|>", "<|end|>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "text|>", "a", "é🎉", "\n", " "], k=pick.randrange(12)))


def test_conversations_read_back_as_written(spark):
    pick = random.Random(8)
    kinds = ["text", "text", "image", "audio", "document"]

    def part():
        kind = pick.choice(kinds)
        return (kind, steering(pick), None, None, None, None, None) if kind == "text" else (kind, None, steering(pick), 57, 28, 1.5, 3)

    talks = {k: [(turn, pick.choice(["user", "assistant", "a<|end|>"]), [part() for _ in range(pick.randrange(4))]) for turn in range(pick.randrange(1, 7))]
             for k in range(200)}
    rows = [(k, *turn) for k, turns in talks.items() for turn in turns]
    pick.shuffle(rows)
    table = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    found = chat_format.format_conversations(table).withColumns({
        "turns": chat_format.read_turns(F.col("formatted")), "learned": chat_format.read_loss(F.col("formatted"), F.col("loss"))}).collect()
    assert len(found) == len(talks)
    for row in found:
        turns = talks[row.conv_id]
        assert [(t.role, [tuple(p) for p in t.parts]) for t in row.turns] == [(role, [(p[0], p[1]) for p in parts]) for _, role, parts in turns]
        assert row.learned == "".join(p[1] for _, role, parts in turns if role == "assistant" for p in parts if p[0] == "text")
        tokens = {"image": 3, "audio": 38, "document": 3072}
        assert [tuple(a) for a in row.attachments] == [(p[0], p[2], tokens[p[0]]) for _, _, parts in turns for p in parts if p[0] != "text"]
        assert row.formatted.count("<|turn|>") == row.n_turns == len(turns) and row.n_chars == len(row.formatted)
        assert "</s>" not in row.formatted and "[/INST]" not in row.formatted


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]", 0), (1, 0, "user", "Hi", 0), (2, 0, "user", None, 0), (2, None, None, "first", 0),
            (3, 0, "assistant", "twice", 0), (3, 0, "assistant", "twice", 0), (None, 0, "assistant", "é" * 300000, 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: r for r in queries.conversation_digests(table).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    written = {1: ("user\nHi\nassistant\n</s>[INST] ok [/INST]\n", "</s>[INST] ok [/INST]"), 2: ("\nfirst\nuser\n\n", ""),
               3: ("assistant\ntwice\n" * 2, "twicetwice"), None: ("assistant\n" + "é" * 300000 + "\n", "é" * 300000)}
    for key, (turns, learned) in written.items():
        row = found[key]
        assert (row.turns_sha256, row.loss_sha256, row.loss_chars) == (digest(turns), digest(learned), len(learned))
    assert len(found) == 4 and queries.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.parametrize("part", [("video", "seen", None, None, None, None, None), (None, "seen", None, None, None, None, None)])
def test_parts_of_unknown_type_are_texts(spark, part):
    table = spark.createDataFrame([(1, 0, "assistant", [part]), (1, 1, "user", None), (1, 2, "user", [("image", None, None, None, None, None, None)])],
                                  f"conv_id long, turn int, role string, parts {chat_format.PARTS}")
    (row,) = chat_format.format_conversations(table).collect()
    assert row.formatted == "<|turn|>assistant<|text|>seen<|end|><|turn|>user<|end|><|turn|>user<|image|><|end|>"
    assert row.formatted[row.loss[0].start:row.loss[0].end] == "seen" and [tuple(a) for a in row.attachments] == [("image", None, 1)]
