"""Memory of hashing texts; the texts are made up for the test."""

import tracemalloc

from playlytics.llm import shingles


def test_hashing_many_texts_takes_little_memory():
    texts = [f"word{n} and some more words of a made up text " * 40 for n in range(2000)]
    list(shingles.shingle_sets(texts[:3]))
    tracemalloc.start()
    try:
        found = sum(len(s) > 0 for s in shingles.shingle_sets(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts) and peak < 16e6
