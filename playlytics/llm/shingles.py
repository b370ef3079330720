"""Word shingles of whole texts as 64-bit hashes, computed over byte buffers with numpy.

Words are the runs of bytes other than the six ASCII white-space characters, after lower-casing A-Z
only. A text's set holds one hash per distinct run of ``width`` consecutive words; a text with fewer
words is one shingle, its whole word sequence; a text without words (or null) has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Texts are hashed in blocks: working arrays are many times as large as their text, in every task.
BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        steps = np.full(max(n, BLOCK_BYTES * 2), _BASE, np.uint64)
        back = np.full(len(steps), inverse, np.uint64)
        steps[0] = back[0] = 1
        _powers[:] = [np.cumprod(steps), np.cumprod(back)]
    return _powers[0], _powers[1]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, the number of words before each text (and after the
    last), and where each word starts in the texts joined by spaces."""
    joined = b" ".join(texts) + b" "
    data = np.frombuffer(joined, np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    space = _SPACE[data]
    inside = np.concatenate(([False], ~space, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)])))
    hashes = mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64) * _STEP)
    offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    return hashes, np.searchsorted(start, offsets), start


def byte_blocks(texts: Iterator[str | None], lower: bool = True) -> Iterator[list[bytes]]:
    """Encoded texts (A-Z lower-cased) in blocks of about ``BLOCK_BYTES``; a longer text is a block of its own."""
    block, size = [], 0
    for text in texts:
        raw = b"" if text is None else text.encode("utf-8", "surrogatepass")
        raw = raw.lower() if lower else raw
        if block and size + len(raw) > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(raw)
        size += len(raw) + 1
    if block:
        yield block


def shingle_sets(texts: Iterator[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, one array per text."""
    for block in byte_blocks(texts):
        words, bounds, _ = word_hashes(block)
        grams = np.zeros(max(len(words) - width + 1, 0), np.uint64)
        for k in range(width):
            grams = grams * _STEP + words[k:k + len(grams)]
        grams = mix(grams)
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if last - first >= width:
                found = np.sort(grams[first:last - width + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif last > first:
                short = np.array([last - first], np.uint64)
                for k in range(first, last):
                    short = mix(short * _STEP + words[k:k + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)
