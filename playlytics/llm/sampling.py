"""Bounded samples to learn from, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, most: int, key: str, group: str | None = None) -> DataFrame:
    """The ``most`` rows, of each ``group`` if one is named, whose ``key`` has the smallest hash.

    Row counts tell how small a hash must be. Only about twice as many rows as wanted pass that test and are
    then ranked, however large the table is. ``group`` must have few values.
    """
    share = lambda count: F.least(F.lit(1.0), (2.0 * most + 100) / count)
    drawn: Column = F.xxhash64(key) / 2.0 ** 64 + 0.5
    if group is None:
        return rows.where(drawn <= min(1.0, (2.0 * most + 100) / max(rows.count(), 1))).orderBy(F.xxhash64(key), key).limit(most)
    sizes = rows.groupBy(group).agg(share(F.count(F.lit(1))).alias("share"))
    ranked = rows.join(F.broadcast(sizes), group).where(drawn <= F.col("share")).withColumn(
        "place", F.row_number().over(Window.partitionBy(group).orderBy(F.xxhash64(key), key)))
    return ranked.where(F.col("place") <= most).select(rows.columns)
