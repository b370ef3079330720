"""What newly dumped records change in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.operators import cleaning
from playlytics.plans.inputs import Inputs
from playlytics.plans.ingest import decoded_lines_stored, latest_library_per_user
from playlytics.sources import literal


def value_changes(before: DataFrame, after: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Keys whose ``value`` differs between two states of a table: the keys, ``change``, ``before`` and ``after``.

    ``change`` is added, removed or changed; the side that lacks a key is null. Values are never null, and a
    key's largest value counts. Both states are grouped together in one pass, partially on every task.
    """
    sides = before.select(*keys, F.col(value).alias("before"), F.lit(None).alias("after")).unionByName(
        after.select(*keys, F.lit(None).alias("before"), F.col(value).alias("after")))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    merged = sides.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return merged.where(~F.col("before").eqNullSafe(F.col("after"))).select(*keys, change.alias("change"), "before", "after")


def library_changes_table(items: DataFrame, latest: DataFrame) -> DataFrame:
    """Games that dumped players gained, lost or played more or less, against the playtime table ``items``.

    ``latest`` holds each dumped player's newest library. Nobody else's rows can change, so only theirs are compared.
    """
    before = items.join(latest.select("user_id"), "user_id", "left_semi")
    after, _ = cleaning.clean_items(latest.select("user_id", "items"))
    return value_changes(before, after, ["user_id", "item_id"], "playtime_forever").select(
        "user_id", "item_id", "change", F.col("before").alias("playtime_before"), F.col("after").alias("playtime_after"))


def library_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dumped libraries change in the cleaned playtime table."""
    inp = Inputs(spark, data_dir)
    return library_changes_table(inp.items, latest_library_per_user(literal.library_records(decoded_lines_stored(inp))))
