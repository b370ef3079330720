"""Ranking helpers: top-k with explicit total orders and per-group winners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order``, numbered from 1.

    ``orderBy(...).limit(k)`` plans as a distributed take-ordered; the window
    that numbers the rows only ever sees those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1.

    A row-number filter lets Spark insert a partial group limit before the
    shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def group_max_rows(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """All rows whose ``value`` is the largest of their group, ties included; null values never are.

    The maximum of a group aggregates partially on every task and is joined back
    to the rows, so no task sorts or holds a whole group. Null group keys are one group.
    """
    largest = df.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(F.max(value).alias("_largest"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group] + [F.col(value) == F.col("_largest")]
    return df.join(largest, same).select(df.columns)


def argmax_by_group(df: DataFrame, group: list[str], value: str, key: str,
                    out_value: str | None = None) -> DataFrame:
    """Per group, the ``key`` with the largest ``value``; smallest key on a tie.

    Written as ``min(struct(-value, key))`` so it aggregates partially on every
    task before the shuffle instead of sorting a whole group in one task.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(key).alias("k"))).alias("_best")
    out = df.groupBy(*group).agg(best)
    return out.select(
        *group,
        F.col("_best.k").alias(key),
        (-F.col("_best.neg")).alias(out_value or value),
    )
