"""Corpus operators on small tables made up for the tests, against plain Python versions."""

import os
import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playlytics.llm import bpe, language_id, licenses, ngram_join, packing, personal_data, quality

SCHEMA = "doc_id long, text string, id string, words int"


def documents(spark, texts):
    """A table with repeated texts' ids, and columns whose names clash with the operators' own."""
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA)


def prose(seed, words, vocabulary=400):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(vocabulary)}" for _ in range(words))


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 300).split()
    texts = [None, "", "  \n", "two words", "TWO words", prose(2, 4000), prose(2, 4000)]
    for k in range(90):  # more than the number of documents that makes an n-gram hot
        copy = list(base)
        for at in random.Random(k).sample(range(300), k % 12):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
    found = {r.doc_id: r for r in ngram_join.near_duplicates(documents(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= 80 * len(a | b)] for i, a in enumerate(sets)]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min([component[i], *(component[j] for j in links[i])]) for i in range(len(texts))]
    assert [(len(s), component[i], len(links[i])) for i, s in enumerate(sets)] == [
        (found[i].n_shingles, found[i].component_id, found[i].n_links) for i in range(len(texts))]


def test_copies_read_by_several_tasks_are_one_document_to_the_join():
    # 40 documents share an n-gram: too few to make it hot, however often their texts are repeated.
    rows = pd.DataFrame({"token": 7, "node": range(40), "size": np.arange(40) % 4 * 30 + 100, "place": 0})
    once, often = (pd.concat(ngram_join._meet(80)(iter([rows] * copies))).sort_values(["a", "b"], ignore_index=True) for copies in (1, 5))
    assert len(once) and (once["met"] == 1).all() and (once["need"] > 1).all()
    pd.testing.assert_frame_equal(once, often)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_equals_the_tokenizer_library(file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    own, library, pick = bpe.ByteBpe(open(path, encoding="utf-8").read()), Tokenizer.from_file(path), random.Random(5)
    letters = "aeorst  \n\t'sdlm.,!?0123½²éß日本🎉́_-<|>İΣς\xa0\x1cABC"
    texts = ["", "<|endoftext|> a", "I'LL don't", "a" * 3000, "ab" * 400, *("".join(pick.choices(letters, k=40)) for _ in range(1500))]
    for text, raw in zip(texts, own.encode(texts)):
        ids = np.frombuffer(raw, "<u4")
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids, text
        if file.startswith("byte"):
            assert own.decode(ids) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_merged_lines_of_new_words_equal_the_tokenizer_library(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library, pick = bpe.ByteBpe(open(path, encoding="utf-8").read(), speculate=False), Tokenizer.from_file(path), random.Random(6)
    letters = "aeorst  \n\t'sdlm.,!?0123½²éß日本🎉́_-<|>İΣς\xa0\x1c\x85ABC"
    texts = ["", " ", "<|endoftext|> a", "I'LL don't", "a" * 3000, *("".join(pick.choices(letters, k=40)) for _ in range(1500))]
    ids = list(own.encode(texts))
    for text, raw in zip(texts, ids):
        assert np.frombuffer(raw, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    # What a worker has met once is not searched for words again.
    monkeypatch.setattr(own, "_words", None)
    assert list(own.encode(texts)) == ids


def test_packing_keeps_every_token_within_the_limits():
    pick, packer = random.Random(1), packing.Packer(64, 5, 40)
    examples = {k: (np.arange(pick.choice([1, 3, 30, 200]), dtype="<u4") + k, pick.randrange(20)) for k in range(300)}
    for key, (ids, no_loss) in examples.items():
        packer.add(key, ids.tobytes(), no_loss)
    packer.finish()
    pieces, sequences = {}, {}
    for key, start, length, ids, total, sequence, offset in packer.closed:
        pieces.setdefault(key, []).append((start, ids))
        sequences.setdefault(sequence, []).append((offset, length, max(0, start + length - max(start, examples[key][1]))))
        assert total == len(examples[key][0]) and len(ids) == 4 * length > 0
    assert {k: b"".join(i for _, i in sorted(p)) for k, p in pieces.items()} == {k: ids.tobytes() for k, (ids, _) in examples.items()}
    for parts in sequences.values():
        assert [o for o, _, _ in parts] == np.cumsum([0, *(n for _, n, _ in parts)])[:-1].tolist()
        assert sum(n for _, n, _ in parts) <= 64 and len(parts) <= 5 and sum(loss for _, _, loss in parts) <= 40


def test_segmentations_are_summed():
    model = language_id.Pieces(["▁", "▁a", "a", "b", "ab", "▁ab"], ["x", "y"])
    model.chance = np.random.default_rng(1).dirichlet(np.ones(model.other + 1), 2).T

    def chance(word):
        ways = [(model.index.get(word[:k], model.other if k == 1 else None), word[k:]) for k in range(1, len(word) + 1)]
        return sum((model.chance[piece] * chance(rest) for piece, rest in ways if piece is not None), np.zeros(2)) if word else np.ones(2)

    for word in ("a", "abab", "abcab"):
        assert np.allclose(model.score([word])[0], np.log(chance("▁" + word)))


def test_languages_and_quality_of_odd_texts(spark):
    texts = [None, "", "123 ...", "the cat and the dog " * 9, "der hund und die katze " * 9, "the dog", "die katze"]
    docs = documents(spark, texts)
    labelled = docs.withColumn("lang", F.when(F.col("text").startswith("the cat"), "en").when(F.col("text").startswith("der"), "de"))
    model = language_id.learn_languages(labelled)
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, model).collect()}
    assert [found[k][0] for k in range(7)] == ["und", "und", "und", "en", "de", "en", "de"]
    assert all(0 <= s <= 1 for _, s in found.values()) and language_id.identify(docs.limit(0), model).count() == 0
    rows = [(k, f"Calm text number {k}." if k % 2 else f"LOUD!! TEXT!! {k}!!", k % 2) for k in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scorer = quality.learn_quality(labelled.drop("quality"), labelled.drop("text"))
    scores = [r.score for r in quality.score_quality(documents(spark, ["Another calm line.", "MORE!! NOISE!!", None, ""]), scorer).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3] and 0 <= scores[2] <= 1


def test_personal_data_patterns_match_plain_expressions():
    def plain(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) <= 255 for p in m[0].split("."))]
        return found

    pick = random.Random(2)
    for _ in range(5000):
        text = "".join(pick.choices("0123456789.@ab+- ", k=30))
        assert [s for s in personal_data.pattern_spans(text) if s[0] in ("email", "ip")] == sorted(plain(text), key=lambda s: (s[1], s[0]))
    # Made-up personal data.
    text = "Call +1 (274) 555-9629 or pay 4111 1111 1111 1111, é mail a.b@mail.example.com"
    spans = personal_data.pattern_spans(text)
    assert [k for k, _, _ in spans] == ["phone", "card", "email"]
    assert personal_data.redact(text, spans) == "Call <phone> or pay <card>, é mail <email>"


def test_license_phrases_and_suppression(spark):
    texts = [None, "", "x; MIT-License mit license", "Licensed under the Apache License, Version 2.0.", "permit license"]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [found[k].n_words for k in range(5)] == [0, 0, 5, 8, 2]
    assert [(s.label, s.word) for s in found[2].starts] == [("mit", 1), ("mit", 3)]
    assert [(d.label, d.priority) for d in found[3].detections] == [("apache-2.0", 3)]
    assert not found[4].starts and not found[4].detections


def test_licenses_by_identifier_name_and_wording(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause", "SPDX-License-Identifier: GPL-3.0-only": "gpl-3.0",
        "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit", "SPDX-License-Identifier: MIT-0": "mit-0",
        "SPDX-License-Identifier: BSL-1.0": "boost-1.0", "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by-sa-4.0",
        "Apache-2.0": "apache-2.0", "BSD-3-Clause": "bsd-3-clause", "GPLv2": "gpl-2.0", "Licensed under MIT.": "mit",
        "CC-BY-SA-4.0": "cc-by-sa-4.0", "CC-BY 4.0": "cc-by-4.0", "in the public\ndomain": "public-domain",
        "Creative\nCommons": "creative-commons", "CC BY-NC": "cc-by-nc",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy": "boost-1.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "Neither the name of the firm nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
        "All advertising materials mentioning features or use of this software must": "bsd-4-clause",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
        "In no event will the authors be held liable for any damages arising from the use of this software.": "zlib",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is": "apache-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3.0",
        "The licenses for most software are designed to take away your freedom to share": "gpl-2.0",
        "The licenses for most software and other practical works are designed to take away your freedom": "gpl-3.0",
        "Covered Software is provided under this License on an \"as is\" basis": "mpl-2.0",
        "The accompanying program is provided under the terms of this Eclipse Public License": "epl-2.0",
        "The intent of this document is to state the conditions under which a Package may be copied": "artistic-1.0",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "You just DO WHAT THE FUCK YOU WANT TO.": "wtfpl", "PSF is making Python available to Licensee": "python-2.0",
        "has dedicated the work to the public domain by waiving all of his or her rights": "cc0-1.0",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee": "postgresql",
        "Er kam mit dem Zug; permit a database in general.": "",
    }
    found = licenses.scan_licenses(documents(spark, list(expected))).orderBy("doc_id").collect()
    labels = [",".join(sorted({d.label for d in r.detections})) for r in found]
    assert dict(zip(expected, labels)) == expected


def test_rare_languages_are_learned_beside_common_ones(spark):
    rows = [(k, f"the cat and the dog see the house number{chr(97 + k)}", "en") for k in range(20)] + [(90, "koira juoksee metsään", "fi")]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), words=5)
    found = language_id.identify(documents(spark, ["koira juoksee", "the dog and the cat"]), model).orderBy("doc_id").collect()
    assert model.languages == ["en", "fi"] and [r.lang_pred for r in found] == ["fi", "en"]


def test_learning_in_blocks_changes_nothing(monkeypatch):
    words, chances = ["ab", "abb", "b", "ba"], []
    for cells in (2, 100):
        monkeypatch.setattr(language_id, "CELLS_AT_ONCE", cells)
        model = language_id.Pieces(["▁", "▁a", "a", "b", "ab", "▁ab"], ["x", "y"])
        model.learn(words, np.array([0, 0, 1, 2, 3]), np.array([0, 1, 0, 1, 1]), np.array([3.0, 1, 2, 5, 1]))
        chances.append(model.chance)
    assert np.allclose(*chances)


def test_tagger_finds_forms_outside_the_patterns(spark, sf001):
    texts = [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").select("text").collect() if r.text]
    tagger, held_out = personal_data.learn_tagger(texts[:500]), texts[500:]
    pick, hits = random.Random(99), dict.fromkeys(personal_data.KINDS, 0)
    for k in range(400):  # made-up personal data in texts that were not learned from
        kind, text = personal_data.KINDS[k % 4], held_out[k % len(held_out)]
        form, at = personal_data.unusual_form(kind, pick), text.find(" ", len(text) // 3) + 1
        whole = text[:at] + form + " " + text[at:]
        found = personal_data.all_spans(whole, tagger.spans([whole])[0])
        hits[kind] += any(s <= at and e >= at + len(form) for _, s, e in found)
    print(hits)
    assert min(hits.values()) >= 75, hits
    added = [s for t in held_out for s in personal_data.all_spans(t, tagger.spans([t])[0]) if s not in personal_data.pattern_spans(t)]
    assert len(added) <= 5, added
