"""Exact quantiles found by narrowing value ranges, so that no task holds all values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts that every range still searched is cut into; a pass returns at most this many rows for each.
PARTS = 1000


def exact_quantiles(counted: DataFrame, shares: list[float], parts: int = PARTS) -> tuple[int, list[float]]:
    """The number of rows and the value at each share of them, from finite values ``x`` that occur ``cnt`` times.

    A value between two rows is interpolated linearly. Each pass counts the rows in equal parts of the ranges
    that hold the wanted places, and goes on with the part that holds each, until it has a single value. Counts
    add up on every task, and only they reach the driver. Without rows there are no values.
    """
    n, low, high = counted.agg(F.sum("cnt"), F.min("x"), F.max("x")).first()
    if not n:
        return 0, []
    wanted = [share * (n - 1) for share in shares]
    # Per place in the sorted rows: the range that holds it and the number of rows below that range.
    ranges = {place: (low, high, 0) for at in wanted for place in (math.floor(at), math.ceil(at))}
    while searched := sorted({(low, high) for low, high, _ in ranges.values() if low < high}):
        part = F.coalesce(*[F.when(F.col("x").between(low, high), F.struct(
            F.lit(low).alias("low"), F.least(F.floor((F.col("x") - low) / (high - low) * parts), F.lit(parts - 1)).alias("part")))
            for low, high in searched])
        found = counted.select("x", "cnt", part.alias("part")).where("part is not null").groupBy("part").agg(
            F.sum("cnt").alias("rows"), F.min("x").alias("low"), F.max("x").alias("high")).orderBy("part").collect()
        for place, (low, high, below) in ranges.items():
            for row in found if low < high else []:
                if row["part"]["low"] == low:
                    if place < below + row["rows"]:
                        ranges[place] = (row["low"], row["high"], below)
                        break
                    below += row["rows"]
    values = []
    for at in wanted:
        lower, upper = ranges[math.floor(at)][0], ranges[math.ceil(at)][0]
        values.append(lower if lower == upper else (math.ceil(at) - at) * lower + (at - math.floor(at)) * upper)
    return n, values
