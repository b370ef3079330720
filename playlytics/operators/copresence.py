"""Counting how many owners two things have in common, without gathering an owner's things in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of one owner that meet each other in one task.
ROWS_TOGETHER = 1000


def pairs_in_common(owned: DataFrame, owner: str, thing: str, rows_together: int = ROWS_TOGETHER) -> DataFrame:
    """For every two things that share an owner: ``a``, ``b`` (a before b) and ``n_common`` owners.

    ``owned`` holds distinct pairs of owner and thing. An owner of more than ``rows_together`` things has one
    side of the join dealt to several parts and the other copied to each, so a huge collection is spread over
    tasks. Counts of a pair add up on every task before the shuffle, so a thing that everyone owns costs no
    more than any other.
    """
    sized = owned.select(F.col(owner).alias("owner"), F.col(thing).alias("thing")).withColumn(
        "parts", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("owner")) / rows_together).cast("int"))
    one = sized.select("owner", F.pmod(F.xxhash64("thing"), F.col("parts")).cast("int").alias("part"), F.col("thing").alias("a"))
    two = sized.select("owner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("thing").alias("b"))
    return one.join(two, ["owner", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_common"))
