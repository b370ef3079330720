"""Language identification with unigram pieces, summed over all ways to cut a word into them.

The pieces are a fixed public vocabulary. Each language has its own piece probabilities, learned by
expectation maximisation from labelled text. The probability of a word is the sum over all its
segmentations, which the forward algorithm gives in one sweep; a text's is the product over its words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlytics.llm.sampling import hash_sample
from playlytics.llm.shingles import mix

ROUNDS = 3
# Pieces are looked up by a hash of their letters, behind a table of the hashes' first bits.
KEY_BITS = 22
KEY_STEP = np.uint64(0x9E3779B97F4A7C15)
LONGEST = 40
WORDS_AT_ONCE = 5_000
# Words times languages that are learned from at once.
CELLS_AT_ONCE = 40_000
SMOOTHING = 0.05
REMEMBERED = 200_000
BATCH_CHARS = 1 << 21
UNKNOWN = "und"
_letters = re.compile(r"[^\W\d_]+").findall


class Pieces:
    """Unigram piece models of several languages over one vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str]):
        self.index = {p: k for k, p in enumerate(dict.fromkeys(pieces))}
        self.languages = languages
        # The last row is any single character outside the vocabulary.
        self.other = len(self.index)
        self.chance = np.full((self.other + 1, len(languages)), 1 / (self.other + 1))
        keys = np.array([self._key(p) for p in self.index], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.longest = keys[self.order], max(map(len, self.index))
        self.maybe = np.zeros(1 << KEY_BITS, bool)
        self.maybe[keys >> np.uint64(64 - KEY_BITS)] = True
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(languages)))

    @staticmethod
    def _key(piece: str) -> int:
        key = np.zeros(1, np.uint64)
        for letter in piece:
            key = key * KEY_STEP + np.uint64(ord(letter))
        return mix(key)[0]

    def lattice(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per place in the words, the pieces that end there: where they start, of which word, which piece."""
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        sizes = np.array(list(map(len, words)))
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(letters)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found, at, key = [], np.arange(len(letters)), np.zeros(len(letters), np.uint64)
        for length in range(1, self.longest + 1):
            inside = place[at] + length <= sizes[word[at]]
            at, key = at[inside], key[inside]
            key = key * KEY_STEP + letters[at + length - 1]
            mixed = mix(key)
            hit = np.flatnonzero(self.maybe[mixed >> np.uint64(64 - KEY_BITS)])
            row = np.minimum(np.searchsorted(self.keys, mixed[hit]), len(self.keys) - 1)
            same = self.keys[row] == mixed[hit]
            if length == 1:
                piece = np.full(len(at), self.other)
                piece[hit[same]] = self.order[row[same]]
                found.append((at, piece, length))
            else:
                found.append((at[hit[same]], self.order[row[same]], length))
        start = np.concatenate([f[0] for f in found])
        piece = np.concatenate([f[1] for f in found])
        end = np.concatenate([(place[f[0]] + f[2]).astype(np.int16) for f in found])
        order = np.argsort(end, kind="stable")
        start, piece = start[order], piece[order]
        cuts = np.flatnonzero(np.diff(end[order])) + 1
        return [(place[s], word[s], p) for s, p in zip(np.split(start, cuts), np.split(piece, cuts))]

    def forward(self, steps: list, words: int) -> np.ndarray:
        """Probability of each word's beginning up to each place, summed over all segmentations."""
        reach = np.zeros((len(steps) + 1, words, len(self.languages)))
        reach[0] = 1
        for place, (origin, word, piece) in enumerate(steps, 1):
            flow = reach[origin, word] * self.chance[piece]
            for k in range(len(self.languages)):
                reach[place, :, k] = np.bincount(word, flow[:, k], words)
        return reach

    def learn(self, words: list[str], word: np.ndarray, language: np.ndarray, count: np.ndarray) -> None:
        """Expectation maximisation from counts: which word (ascending), in which language, how often.

        Words are taken in blocks, so memory does not grow with their number.
        """
        size = max(1, CELLS_AT_ONCE // len(self.languages))
        for _ in range(ROUNDS):
            expected = np.full(self.chance.shape, SMOOTHING)
            for first in range(0, len(words), size):
                here = slice(*np.searchsorted(word, (first, first + size)))
                counts = np.zeros((len(words[first:first + size]), len(self.languages)))
                counts[word[here] - first, language[here]] = count[here]
                self._expect(["▁" + w for w in words[first:first + size]], counts, expected)
            self.chance = expected / expected.sum(0)

    def _expect(self, words: list[str], counts: np.ndarray, expected: np.ndarray) -> None:
        """Add to ``expected`` how often each piece is used in the words, over all segmentations."""
        steps = self.lattice(words)
        reach = self.forward(steps, len(words))
        back, end = np.zeros_like(reach), (list(map(len, words)), np.arange(len(words)))
        back[end] = counts / np.maximum(reach[end], 1e-300)
        for place in range(len(steps), 0, -1):
            origin, word, piece = steps[place - 1]
            flow = self.chance[piece] * back[place, word]
            used, cell = reach[origin, word] * flow, origin.astype(np.int64) * len(words) + word
            for k in range(len(self.languages)):
                expected[:, k] += np.bincount(piece, used[:, k], len(expected))
                np.add.at(back.reshape(-1, len(self.languages))[:, k], cell, flow[:, k])

    def _log_chance(self, words: list[str]) -> np.ndarray:
        reach = self.forward(self.lattice(words), len(words))
        return np.log(np.maximum(reach[list(map(len, words)), np.arange(len(words))], 1e-300))

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Log probability of each text's words in each language."""
        if len(self.known) > REMEMBERED:
            self.known, self.scores = {}, self.scores[:0]
        split = [_letters((text or "").lower()) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if new:
            # Longer runs of letters are scored in parts, which keeps their probability above zero.
            parts = [["▁" + w] if len(w) < LONGEST else ["▁" + w[k:k + LONGEST - 1] for k in range(0, len(w), LONGEST - 1)] for w in new]
            flat = [p for ps in parts for p in ps]
            found = np.concatenate([self._log_chance(flat[k:k + WORDS_AT_ONCE]) for k in range(0, len(flat), WORDS_AT_ONCE)])
            starts = np.cumsum([0, *map(len, parts)])[:-1]
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.concatenate((self.scores, np.add.reduceat(found, starts)))
        known = self.known
        return np.array([self.scores[list(map(known.__getitem__, words))].sum(0) for words in split]).reshape(len(texts), -1)


def public_pieces(path: str | None = None) -> list[str]:
    """The lower-case pieces of a sentencepiece model, by default ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [p for p in map(model.id_to_piece, range(model.vocab_size())) if p.lstrip("▁").isalpha() and p == p.lower()]


def learn_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 400, words: int = 60_000, vocabulary: str | None = None) -> Pieces:
    """Learn piece probabilities from a bounded sample: ``per_language`` texts of each language, chosen by
    a hash of the id, and the ``words`` commonest words of each, so that every labelled language with a word
    is learned. Repeated texts count once, null labels not at all."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    chosen = hash_sample(rows.select("id", "lang"), per_language, "id", group="lang")
    texts = rows.select("id", "text").join(F.broadcast(chosen), "id").dropDuplicates(["lang", "text"])
    found = texts.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)).alias("word"))
    commonest = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = found.groupBy("word", "lang").count().withColumn("place", F.row_number().over(commonest)).where(
        F.col("place") <= words).select(F.substring("word", 1, LONGEST - 1).alias("word"), "lang", "count").toPandas()
    counted = counted.groupby(["word", "lang"], as_index=False)["count"].sum()
    languages = sorted(counted["lang"].unique())
    model = Pieces(public_pieces(vocabulary), languages)
    if languages:
        word, distinct = pd.factorize(counted["word"])
        model.learn(list(distinct), word, np.searchsorted(languages, counted["lang"].tolist()), counted["count"].to_numpy(np.float64))
    return model


def identify(docs: DataFrame, model: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The likeliest language of every whole text: all columns of ``docs`` but the text give way to the id,
    ``lang_pred`` and ``score``, its posterior probability under equal priors.

    Null texts and texts without a letter are ``und`` with score 0; so is every text if no language was
    learned. Ties go to the language first in the alphabet. Repeated rows stay; no rows give no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sent.value
        names = np.array([*pieces.languages, UNKNOWN], object)
        for batch in batches:
            size = np.cumsum(batch["text"].str.len().fillna(0).to_numpy()) // BATCH_CHARS
            for _, part in batch.groupby(size, sort=False):
                lettered = np.array([any(map(str.isalpha, t or "")) for t in part["text"]], bool) & bool(pieces.languages)
                best, score = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if lettered.any():
                    total = pieces.score(part["text"][lettered].tolist())
                    best[lettered] = total.argmax(1)
                    score[lettered] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                yield pd.DataFrame({"id": part["id"], "lang_pred": names[best], "score": score})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
