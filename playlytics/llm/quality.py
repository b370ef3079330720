"""A quality classifier after "naive Bayes support vectors".

A text is described by which n-grams its written form holds: letters, capitals and digits become one sign
each, runs of a sign count once, other characters stay, and a word equal to the one before it is marked.
Each indicator is scaled by the log ratio of its counts in the two classes, and a linear model with hinge
loss is fitted to the scaled indicators by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.llm.sampling import hash_sample
from playlytics.llm.shingles import byte_blocks, mix, word_hashes

FEATURE_BITS = 13
LONGEST = 6
_FORM = np.arange(256, dtype=np.uint8)
_FORM[128:] = _FORM[ord("a"):ord("z") + 1] = ord("a")
_FORM[ord("A"):ord("Z") + 1] = ord("A")
_FORM[ord("0"):ord("9") + 1] = ord("0")
_REPEATED = 1


def form_indicators(texts: Iterator[str | None]) -> Iterator[np.ndarray]:
    """Blocks of rows, one per text: whether it holds an n-gram of each hashed feature."""
    for block in byte_blocks(texts, lower=False):
        signs = _FORM[np.frombuffer(b" ".join(block) + b" ", np.uint8)]
        words, bounds, start = word_hashes(block)
        again = np.concatenate(([False], words[1:] == words[:-1]))[:len(words)]
        again[bounds[:-1][bounds[:-1] < len(words)]] = False
        signs[start[again]] = _REPEATED
        owner = np.repeat(np.arange(len(block)), [len(t) + 1 for t in block])
        kept = np.concatenate(([True], (signs[1:] != signs[:-1]) | (owner[1:] != owner[:-1])))
        signs, owner = signs[kept].astype(np.uint64), owner[kept]
        out = np.zeros((len(block), 1 << FEATURE_BITS), bool)
        gram = np.zeros(len(signs), np.uint64)
        for n in range(1, min(LONGEST, len(signs)) + 1):
            gram = gram[:len(signs) - n + 1] * np.uint64(257) + signs[n - 1:]
            whole = owner[:len(gram)] == owner[n - 1:]
            out[owner[:len(gram)][whole], (mix(gram[whole]) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)] = True
        yield out


@dataclass
class QualityModel:
    """Weights of the indicators, and the logistic curve that turns margins into probabilities."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, indicators: np.ndarray) -> np.ndarray:
        margin = indicators.astype(np.float32) @ self.weights.astype(np.float32) + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin.astype(np.float64) + self.shift, -30, 30)))


def _sums(indicators: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each row's sum of the weights of its indicators, a few rows at a time."""
    return np.concatenate([indicators[k:k + 256] @ weights for k in range(0, len(indicators), 256)])


def fit(indicators: np.ndarray, label: np.ndarray, penalty: float = 1.0, rounds: int = 20, seed: int = 7) -> QualityModel:
    """Fit the model to rows of indicators and labels 0 or 1; with one class only, score its share."""
    positive = label == 1
    share = (positive.sum() + 1) / (len(label) + 2)
    if positive.all() or not positive.any():
        return QualityModel(np.zeros(indicators.shape[1]), 0.0, 0.0, float(np.log(share / (1 - share))))
    for_one, for_zero = 1 + indicators[positive].sum(0), 1 + indicators[~positive].sum(0)
    ratio = np.log(for_one / (positive.sum() + 2)) - np.log(for_zero / ((~positive).sum() + 2))
    # The scaled sample is never built: each step reads one row's indicators, and weights hold their scale.
    scale = ratio / max(float(np.linalg.norm(ratio)), 1e-9)
    square, weights, bias = scale ** 2, np.zeros(len(ratio)), 0.0
    sign = np.where(positive, 1.0, -1.0)
    # Both classes weigh the same in total.
    most = penalty * np.where(positive, 0.5 / share, 0.5 / (1 - share))
    length, dual = _sums(indicators, square) + 1, np.zeros(len(indicators))
    random = np.random.default_rng(seed)
    for _ in range(rounds):
        for k in random.permutation(len(indicators)):
            held = np.flatnonzero(indicators[k])
            step = min(max(dual[k] + (1 - sign[k] * (weights[held].sum() + bias)) / length[k], 0.0), most[k]) - dual[k]
            if step:
                dual[k] += step
                weights[held] += step * sign[k] * square[held]
                bias += step * sign[k]
    margin = _sums(indicators, weights) + bias
    # Newton steps for the logistic curve, with the class counts as softened targets.
    target = np.where(positive, 1 - 1 / (positive.sum() + 2), 1 / ((~positive).sum() + 2))
    curve, inputs = np.zeros(2), np.column_stack([margin, np.ones(len(margin))])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        spread = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve += np.linalg.solve(spread, inputs.T @ (target - chance) - 1e-3 * curve)
    return QualityModel(weights, float(bias), float(curve[0]), float(curve[1]))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  most_rows: int = 6000) -> QualityModel:
    """Fit the classifier to at most ``most_rows`` labelled texts, chosen by a hash of the id.

    ``labels`` holds ids with their labels. The sample is drawn from ids alone, so no text is read that is not
    learned from. Null labels are left out. Without any labelled text every text scores one half.
    """
    named = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    chosen = hash_sample(named.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi"), most_rows, "id")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = [row.tobytes() for block in form_indicators(batch["text"]) for row in np.packbits(block, axis=1)]
            yield pd.DataFrame({"id": batch["id"], "label": batch["label"], "bits": packed})

    kind = rows.schema["id"].dataType.simpleString()
    found = rows.join(F.broadcast(chosen), "id").select("id", "text", "label").mapInPandas(run, f"id {kind}, label int, bits binary").toPandas()
    found = found.sort_values(["id", "label", "bits"])
    bits = np.frombuffer(b"".join(found["bits"]), np.uint8).reshape(len(found), -1) if len(found) else np.zeros((0, 1 << (FEATURE_BITS - 3)), np.uint8)
    return fit(np.unpackbits(bits, axis=1).view(bool), found["label"].to_numpy(np.int64))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text between 0 and 1, higher where label 1 is likelier: the id and ``score``.

    Null and empty texts hold only their end and get the score of that. Repeated texts score alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [sent.value.score(block) for block in form_indicators(batch["text"])]
            yield pd.DataFrame({"id": batch["id"], "score": np.concatenate(scores) if scores else np.zeros(0)})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
