"""Nearest neighbours by a permutation index.

A vector is represented by the order of its nearest pivots. Each pivot has an inverted file of the
vectors that have it among their nearest, with its rank. A query adds up, over the files of its own
pivots, how well the ranks agree; that orders candidates by the footrule distance of the two pivot
orders. The best share of the candidates is ranked again by the exact inner product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlytics.llm.near_vectors import usable_vectors
from playlytics.llm.sampling import hash_sample

BLOCK = 4096


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """Rank of each pivot among the ``nearest`` of each vector; others have the rank ``nearest``."""
    near = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :nearest]
    ranks = np.full((len(vectors), len(pivots)), nearest, np.int16)
    np.put_along_axis(ranks, near, np.arange(nearest, dtype=np.int16)[None, :], 1)
    return ranks


def agreement(queries: np.ndarray, stored: np.ndarray, nearest: int) -> np.ndarray:
    """A constant minus the footrule distance of all queries' to all stored pivot ranks, from the inverted files."""
    total = np.zeros((len(queries), len(stored)), np.float32)
    for pivot in range(queries.shape[1]):
        asking, posted = np.flatnonzero(queries[:, pivot] < nearest), np.flatnonzero(stored[:, pivot] < nearest)
        if len(asking) and len(posted):
            worse = np.maximum(queries[asking, pivot][:, None], stored[posted, pivot][None, :])
            total[np.ix_(asking, posted)] += 2 * (nearest - worse)
    return total


def nearest_vectors(rows: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20,
                    pivots: int = 128, nearest: int = 32, share: float = 0.5) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row, other than itself.

    Returns ``query_id``, ``rank`` from 1, the id and ``score``, in double precision; ties go to the
    smaller id. Every row is indexed. Pivots are rows chosen by a hash of their id. ``share`` of the rows
    of every block, at least 8 * ``k``, is ranked exactly; rows that agree equally well go by their id. Rows whose vector is null, empty, zero, not
    finite or of another length than the pivots' take no part.
    """
    spark = rows.sparkSession
    usable = usable_vectors(rows, id_col, vector_col)
    drawn = hash_sample(usable, 4 * pivots, "id").dropDuplicates(["vector"]).orderBy(F.xxhash64("id"), "id").limit(pivots).toPandas()["vector"]
    size = int(drawn.map(len).mode()[0]) if len(drawn) else 0
    chosen = np.array(drawn[drawn.map(len) == size].tolist(), np.float64).reshape(-1, max(size, 1))
    sent = spark.sparkContext.broadcast(chosen / np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), 1e-300))
    nearest = min(nearest, len(chosen))
    usable = usable.where(F.size("vector") == size)
    asking = usable.join(rows.where(is_query).select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi")
    blocks, groups = (max(1, -(-df.count() // BLOCK)) for df in (usable, asking))
    # A stated set of queries meets all rows, block by block.
    stored = usable.select("*", F.lit(False).alias("query"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"),
                           F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"))
    asked = asking.select("*", F.lit(True).alias("query"), F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block"),
                          F.pmod(F.xxhash64("id"), F.lit(groups)).alias("part"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", ignore_index=True)
        asks, found = group["query"].to_numpy(), []
        vectors, ids = np.array(group["vector"].tolist(), np.float64), group["id"].to_numpy()
        stored_ids, stored_vectors = ids[~asks], vectors[~asks]
        keep = min(len(stored_ids), max(8 * k, int(len(stored_ids) * share)))
        ranks = pivot_ranks(stored_vectors, sent.value, nearest)
        for low in range(0, int(asks.sum()) if keep else 0, 256):
            queries, names = vectors[asks][low:low + 256], ids[asks][low:low + 256]
            agree = agreement(pivot_ranks(queries, sent.value, nearest), ranks, nearest)
            place = np.arange(len(stored_ids)) - agree.astype(np.int64) * len(stored_ids)
            best = np.argpartition(place, keep - 1, axis=1)[:, :keep]
            for query, name, candidates in zip(queries, names, best):
                candidates = candidates[stored_ids[candidates] != name]
                # Row by row, so that equal vectors have equal scores.
                score = np.einsum("ij,j->i", stored_vectors[candidates], query)
                top = np.lexsort((stored_ids[candidates], -score))[:k]
                found.append(pd.DataFrame({"query_id": name, "id": stored_ids[candidates][top], "score": score[top]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = stored.unionByName(asked).groupBy("block", "part").applyInPandas(search, "query_id long, id long, score double")
    merged = found.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id"))), 1, k).alias("best"))
    return merged.select("query_id", F.posexplode("best")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), (-F.col("col.far")).alias("score"))
