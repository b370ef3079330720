"""Ranked lexical search with a K2-treap over the grid of terms and documents.

Documents are taken in blocks. A block's grid has a row per query term and a column per document; the
cells that are not empty hold the term's impact in the document. A quadtree covers the grid: each node
stores which quarters hold anything and the largest impact below it, nothing is stored for empty parts.
An item follows the rows of all its terms down the tree at once. Ranges of documents are opened best first,
by the sum of the terms' largest impacts there, until no range left can reach the best documents found.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.operators.ranking import top_k_per_group

DOCS_AT_ONCE = 1 << 14
POSTINGS_AT_ONCE = 1 << 22
# Document ranges opened together.
RANGES_AT_ONCE = 128
# Items are searched in passes of about so many characters, so that their terms fit every worker.
ITEM_CHARS = 4_000_000
# Term characters are digits, letters and everything beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_CHILDREN = np.array([bin(mask).count("1") for mask in range(16)], np.int32)
_NO_ID = -(1 << 63)


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def postings(texts: pa.Array, index: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms, and by text and known term the text's place, the term's row and its occurrences."""
    length, found = [], []
    for text in texts:
        words = terms(text.as_py())
        length.append(len(words))
        found.append(np.fromiter((row for row in map(index.get, words) if row is not None), np.int64))
    owner = np.repeat(np.arange(len(found)), [len(rows) for rows in found])
    cells, count = np.unique(owner * len(index) + np.concatenate([np.zeros(0, np.int64), *found]), return_counts=True)
    return np.array(length, np.int64), cells // max(len(index), 1), cells % max(len(index), 1), count


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of numbers below 2**31."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | (values << np.uint64(shift))) & np.uint64(mask)
    return values


class ImpactTree:
    """The quadtree of one grid, level by level from the root.

    Of each node it keeps ``filled``, a bit for each quarter that holds anything, ``first``, the place of its
    first child on the next level, and ``most``, the largest impact below it.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, impact: np.ndarray):
        self.height = max(int(max(row.max(initial=0), column.max(initial=0))).bit_length(), 1)
        cell = _spread(row) << np.uint64(1) | _spread(column)
        order = np.argsort(cell)
        cell, most = cell[order], impact[order]
        self.filled, self.first, self.most = [], [], [self._with_none(most)]
        for _ in range(self.height):
            above = cell >> np.uint64(2)
            start = np.flatnonzero(np.concatenate(([True], above[1:] != above[:-1])))
            filled = np.bitwise_or.reduceat(np.left_shift(1, (cell & np.uint64(3)).astype(np.int32)), start)
            most = np.maximum.reduceat(most, start)
            cell = above[start]
            self.filled.insert(0, np.append(filled, 0))
            self.first.insert(0, np.append(start, 0))
            self.most.insert(0, self._with_none(most))

    @staticmethod
    def _with_none(values: np.ndarray) -> np.ndarray:
        """The values and a last zero, which place -1 (no node) reads."""
        return np.append(values, 0).astype(np.int64)

    def children(self, level: int, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """Places of the nodes' children in the given quarters, -1 where those are empty."""
        filled = self.filled[level][nodes]
        before = _CHILDREN[filled & (np.left_shift(1, quarter) - 1)]
        return np.where(filled >> quarter & 1, self.first[level][nodes] + before, -1)

    def search(self, rows: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of at least the ``k`` best columns scoring ``least`` or more, ties with the k-th included."""
        columns, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        root = np.zeros((1, len(rows)), np.int64)
        waiting, made = [(-int(self.most[0][root[0]] @ weights), 0, 0, np.zeros(1, np.int64), root)], 0
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, nodes = heapq.heappop(waiting)
            # Both halves of every range, each with its terms' nodes one level down.
            down = np.left_shift(rows >> (self.height - level - 1) & 1, 1)
            nodes = np.concatenate([self.children(level, nodes, down + half) for half in (0, 1)])
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            bound = self.most[level + 1][nodes] @ weights
            good = np.flatnonzero(bound >= least)
            if level + 1 == self.height:
                columns, scores = np.append(columns, ranges[good]), np.append(scores, bound[good])
                if len(scores) > k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    columns, scores = columns[scores >= least], scores[scores >= least]
                continue
            good = good[np.argsort(-bound[good], kind="stable")]
            for low in range(0, len(good), RANGES_AT_ONCE):
                part, made = good[low:low + RANGES_AT_ONCE], made + 1
                heapq.heappush(waiting, (-int(bound[part[0]]), made, level + 1, ranges[part], nodes[part]))
        return columns, scores


def _statistics(docs: DataFrame, sent) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, all their terms, and for each query term the documents holding it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, texts, words = np.zeros(len(sent.value), np.int64), 0, 0
        for batch in batches:
            length, _, row, _ = postings(batch.column("text"), sent.value)
            holding += np.bincount(row, minlength=len(holding))
            texts, words = texts + int((length > 0).sum()), words + int(length.sum())
        kept = np.flatnonzero(holding)
        yield pa.RecordBatch.from_pydict({"term": np.append(kept, [-1, -2]), "total": np.append(holding[kept], [texts, words])})

    found = docs.select("text").mapInArrow(run, "term long, total long").groupBy("term").agg(F.sum("total").alias("total"))
    totals = {row.term: row.total for row in found.collect()}
    return totals.pop(-1, 0), totals.pop(-2, 0), totals


def _search_pass(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of a bounded set of items: ``item``, ``id``, ``score``, several parts' best each."""
    spark, wanted = docs.sparkSession, {}
    for row in items.collect():
        wanted.setdefault(row.item, set()).update(terms(row.text))
    index = {term: place for place, term in enumerate(sorted(set().union(*wanted.values())))}
    sent = spark.sparkContext.broadcast(index)
    texts, words, holding = _statistics(docs, sent)
    weight = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holding.get(row, 0) + 1))) for row in range(len(index))], np.int64)
    names = list(wanted)
    asked = spark.sparkContext.broadcast([np.array(sorted(index[t] for t in wanted[name]), np.int64) for name in names])

    def best_of(tree: ImpactTree, ids: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add the best documents of a block to the best so far of each item."""
        for number, rows in enumerate(asked.value):
            old_ids, old_scores = best[number]
            columns, scores = tree.search(rows, weight[rows], k, max(1, int(old_scores[-1])) if len(old_scores) == k else 1)
            found, scores = np.append(old_ids, ids[columns]), np.append(old_scores, scores)
            order = np.lexsort((found, -scores))[:k]
            best[number] = found[order], scores[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in asked.value]
        kept, size, held = [], 0, 0

        def finish() -> None:
            ids = np.concatenate([part[0] for part in kept])
            owner, row, impact = (np.concatenate([part[k] for part in kept]) for k in (1, 2, 3))
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            if len(row):
                best_of(ImpactTree(row, place[owner], impact), ids[order], best)

        for whole in batches:
            for low in range(0, len(whole), 1024):
                batch = whole.slice(low, 1024)
                length, owner, row, count = postings(batch.column("text"), sent.value)
                share = 100 - 50 + 50 * length * texts // max(words, 1)
                impact = 1_000_000_000 * count // (1000 * count + 20 * share[owner])
                kept.append((batch.column("id").to_numpy(), owner + size, row, impact))
                size, held = size + len(batch), held + len(row)
                if size >= DOCS_AT_ONCE or held >= POSTINGS_AT_ONCE:
                    finish()
                    kept, size, held = [], 0, 0
        if kept:
            finish()
        yield pa.RecordBatch.from_pydict({
            "number": np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best]),
            "id": np.concatenate([np.zeros(0, np.int64), *(ids for ids, _ in best)]),
            "score": np.concatenate([np.zeros(0, np.int64), *(scores for _, scores in best)])})

    found = docs.mapInArrow(run, "number long, id long, score long")
    numbers = spark.createDataFrame(list(enumerate(names)), f"number long, item {items.schema['item'].dataType.simpleString()}")
    return found.join(F.broadcast(numbers), "number").drop("number")


def search(docs: DataFrame, items: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: the item's id, ``rank`` from 1, the document's id and ``score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A document's score
    sums, over the item's distinct terms, the term's rarity times a share that grows with its occurrences and
    falls with the document's length; all in whole numbers. Every document and whole text counts. Equal
    scores go to the smaller id, a missing id before all others. Null and blank texts have no terms: such a
    document is never found, and such an item finds nothing. Repeated documents are documents of their own;
    rows of items that share an id are one item with all their terms. Other columns are not read.
    """
    docs = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    parts = [items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number) for number in range(passes)]
    found = reduce(DataFrame.unionByName, [_search_pass(docs, part, k) for part in parts])
    # An item's candidates, k from each task, are thinned out in parts before one task ranks the rest.
    order = [F.desc("score"), F.asc("id")]
    thinned = top_k_per_group(found.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64))), ["item", "part"], k, order)
    return top_k_per_group(thinned, ["item"], k, order).select(
        F.col("item").alias(item_col), "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score")
