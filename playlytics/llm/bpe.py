"""Byte-pair encoding and decoding of whole texts by speculation and verification.

A text is split into words by the tokenizer's own pattern. Each word new to a worker first gets a
guess: the longest vocabulary entry at every position. A token sequence is the byte-pair encoding of a
word exactly when every two neighbouring tokens, encoded on their own, stay those two tokens; all
neighbours of a batch are tested at once, each distinct pair only once. Words with a failing pair, and
only those, are merged exactly, in rank order.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words, or pairs of tokens, that a worker remembers before it starts to forget those it no longer meets.
REMEMBERED = 250_000
# Texts encoded and returned together.
TEXTS_AT_ONCE = 512
BATCH_CHARS = 1 << 21
# Marks the end of a word in vocabularies that have one; UTF-8 text never holds this byte.
WORD_END = b"\xff"
# White space as the Unicode property has it; Python's own class adds four control characters.
SPACE = "\t-\r \x85\xa0  -     　"


def _other_numbers() -> str:
    """Numeric characters that are not decimal digits, as ranges of a character class."""
    codes = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) in ("Nl", "No")]
    starts = [c for c, before in zip(codes, [-2, *codes]) if c != before + 1]
    ends = [c for c, after in zip(codes, [*codes[1:], -2]) if c != after - 1]
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends))


def _byte_letters() -> dict[str, int]:
    """The printable characters that stand for single bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteBpe:
    """A byte-level BPE tokenizer read from the text of its JSON file.

    Without ``speculate`` new words are merged at once, for jobs that only need the ids.
    """

    def __init__(self, spec: str, speculate: bool = True):
        self.speculate = speculate
        spec = json.loads(spec)
        model = spec["model"]
        suffix, letters = model.get("end_of_word_suffix") or "", _byte_letters()

        def raw(token: str) -> bytes:
            ends = bool(suffix) and token.endswith(suffix)
            return bytes(letters[c] for c in (token[:-len(suffix)] if ends else token)) + WORD_END * ends

        vocabulary = model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*vocabulary.values(), *added.values()])
        self.end = WORD_END if suffix else b""
        self.ids = {raw(t): i for t, i in vocabulary.items() if not (suffix and t == "ÿ")}
        self.bytes = [b""] * self.size
        for token, i in self.ids.items():
            self.bytes[i] = token
        for token, i in added.items():
            self.bytes[i] = token.encode()
        self.added = added
        self.at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        made = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if made != sorted(made):
            raise ValueError("the vocabulary's ids do not follow the order of its merges")
        # Ids are ranks, then; the end mark alone never stays, as its merges come first.
        ranks = self.ids | ({WORD_END: vocabulary["ÿ"]} if suffix else {})
        self.merge_lines = None
        if suffix and not speculate:
            # Words hold no white space, so a line break can stand for their end and many are merged in one call.
            lines = {token.replace(WORD_END, b"\n"): i for token, i in ranks.items() if b"\n" not in token}
            self.merge_lines = tiktoken.Encoding("lines", pat_str=r"[^\n]*\n", mergeable_ranks=lines, special_tokens={}).encode_to_numpy
            self.ends_word = np.zeros(self.size, bool)
            self.ends_word[[i for token, i in lines.items() if token.endswith(b"\n")]] = True
        else:
            self.merge_word = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})._encode_single_piece
        self.valid: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        # Lengths of the vocabulary's entries by their first three bytes, longest first.
        lengths: dict[bytes, set[int]] = {}
        for token in self.ids:
            lengths.setdefault(token[:3], {1, 2}).add(len(token))
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        # Python's own classes are several times faster and differ from Unicode's in few characters.
        rare = _other_numbers()
        self.is_plain = frozenset(filter(re.compile(rf"[\x1c-\x1f{rare}]").match, map(chr, range(sys.maxunicode + 1)))).isdisjoint
        self.plain_words = self._pattern(r"[^\W\d_]", r"\d", r"\s")
        self.rare_words = self._pattern(rf"[^\W_\d{rare}]", rf"\d{rare}", SPACE)
        self.between_spaces = re.compile(f"[^{SPACE}]+").findall

    def _pattern(self, letter: str, digit: str, space: str) -> Callable[[str], list[str]]:
        """The tokenizer's way of splitting a text into words; white space is dropped where words have an end mark."""
        short, other = "'s|'t|'re|'ve|'m|'ll|'d", rf"(?:[^\w{space}]|_)"
        if self.end:
            return re.compile(f"{short}|{letter}+|[{digit}]|{other}+").findall
        return re.compile(f"{short}| ?{letter}+| ?[{digit}]+| ?{other}+|[{space}]+(?![^{space}])|[{space}]+").findall

    def _words(self, text: str) -> list[str]:
        return (self.plain_words if self.is_plain(text) else self.rare_words)(text)

    def _units(self, text: str) -> list[str]:
        """What a text is encoded by, each distinct one once: its words, or where these drop white space, all
        between two spaces, so that only units new to a worker are searched for words."""
        text = self._normal(text)
        if not self.end:
            return self._words(text)
        return self.between_spaces(text) if any(map(text.__contains__, "\x1c\x1d\x1e\x1f")) else text.split()

    def _encode_units(self, units: list[str]) -> Iterator[bytes]:
        """Encodings of distinct units."""
        split = [(unit,) if not self.end or unit.isalpha() else self._words(unit) for unit in units]
        if self.merge_lines:
            ids = self.merge_lines("\n".join(chain.from_iterable(split)) + "\n")
            ends = np.concatenate(([0], np.flatnonzero(self.ends_word[ids]) + 1))
        else:
            words = [word.encode() + self.end for word in chain.from_iterable(split)]
            found = (self.encode_words if self.speculate else self.merge)(words)
            ids, ends = np.fromiter(chain.from_iterable(found), "<u4"), np.cumsum([0, *map(len, found)])
        raw, ends = ids.astype("<u4").tobytes(), (4 * ends[np.cumsum([0, *map(len, split)])]).tolist()
        return (raw[a:b] for a, b in zip(ends, ends[1:]))

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Exact encodings: apply the merge of lowest rank, leftmost first, until none is left."""
        return [self.merge_word(word) for word in words]

    def _guess(self, word: bytes) -> list[int]:
        """The longest vocabulary entry at each position."""
        found, at, ids, lengths = [], 0, self.ids, self.lengths
        # The mark of the word's end belongs to its last character and is never left alone.
        size, alone = len(word), len(word) - 1 if self.end else -1
        while at < size:
            for length in lengths.get(word[at:at + 3], (2, 1)):
                to = at + length
                if to <= size and to != alone and (token := ids.get(word[at:to])) is not None:
                    break
            found.append(token)
            at = to
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encodings of distinct words: guess, test all neighbouring tokens, merge where a test fails."""
        guesses = [self._guess(w) for w in words]
        length = np.array([len(g) for g in guesses])
        flat = np.array([t for g in guesses for t in g], np.int64)
        owner = np.repeat(np.arange(len(words)), length)
        # A word of one token is tested as that token after nothing.
        left = np.concatenate(([-1], flat[:-1]))
        left[np.concatenate(([True], owner[1:] != owner[:-1]))] = -1
        tested = (left >= 0) | (length[owner] == 1)
        pair, inverse = np.unique(left[tested] * self.size + flat[tested], return_inverse=True)
        fresh = [p for p in pair.tolist() if p not in self.valid]
        parts = [(p // self.size, p % self.size) for p in fresh]
        exact = self.merge([(self.bytes[a] if a >= 0 else b"") + self.bytes[b] for a, b in parts])
        for p, (a, b), got in zip(fresh, parts, exact):
            self.valid[p] = got == ([a, b] if a >= 0 else [b])
        good = np.array([self.valid[p] for p in pair.tolist()], bool)[inverse]
        wrong = np.unique(owner[tested][~good]).tolist()
        for k, ids in zip(wrong, self.merge([words[k] for k in wrong])):
            guesses[k] = ids
        return guesses

    def _normal(self, text: str) -> str:
        if not self.end:
            return text
        # Lower-casing goes character by character: a capital sigma has one small form wherever it stands.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        waiting, size = [], 0
        for text in texts:
            text = text or ""
            parts = self.at_added.split(text) if self.at_added and "<" in text else [text]
            waiting.append([[p] if k % 2 else self._units(p) for k, p in enumerate(parts)])
            size += len(text)
            if size > BATCH_CHARS:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, split: list[list[list[str]]]) -> Iterator[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        if len(self.valid) > REMEMBERED:
            self.valid.clear()
        known = self.known
        unseen = set().union(*(words for parts in split for words in parts[::2])).difference(known)
        met = unseen & self.older.keys()
        known.update((word, self.older[word]) for word in met)
        new = list(unseen - met)
        if new:
            known.update(zip(new, self._encode_units(new)))
        for parts in split:
            yield b"".join(b"".join(map(known.__getitem__, words)) if k % 2 == 0
                           else self.added[words[0]].to_bytes(4, "little") for k, words in enumerate(parts))

    def decode(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; bytes that are not UTF-8 become replacement characters."""
        joined = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        return (joined.replace(WORD_END, b" ") if self.end else joined).decode("utf-8", "replace")


_loaded: dict[str, ByteBpe] = {}


def shared_tokenizer(df: DataFrame, path: str, speculate: bool = True) -> Callable[[], ByteBpe]:
    """Read a tokenizer file once and hand it to the workers, which keep it between tasks."""
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    key, sent = f"{hashlib.sha256(spec.encode()).hexdigest()} {speculate}", df.sparkSession.sparkContext.broadcast(spec)

    def load() -> ByteBpe:
        if key not in _loaded:
            _loaded[key] = ByteBpe(sent.value, speculate)
        return _loaded[key]
    return load


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again: the id, ``ids`` (array of int) and ``decoded``.

    ``tokenizer`` is a byte-level BPE file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    A special token's string in a text becomes that token. Null and empty texts have no ids and decode to
    an empty text. Rows are handled one by one: repeated rows stay, and no rows give no rows.
    """
    load = shared_tokenizer(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load()
        for whole in batches:
            for low in range(0, len(whole), TEXTS_AT_ONCE):
                batch = whole.slice(low, TEXTS_AT_ONCE)
                ids = [np.frombuffer(raw, "<i4") for raw in bpe.encode(batch.column("text").to_pylist())]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(map(bpe.decode, ids), pa.string())],
                    ["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_col)
