"""Player × game pairs by genre, the input of the genre and player questions.

Library rows are pre-aggregated to one row per (player, game) or per game
before they meet the catalog, so the join moves at most one row per key and
a hot game shrinks to a single row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlytics.functions.text import genre_matches
from playlytics.operators.cleaning import PLAYER_TASKS


def games_matching(games: DataFrame, genre: str, dated: bool = True) -> DataFrame:
    """Catalog rows whose genres match ``genre`` (regex, case folded), as (id, release_year)."""
    g = games.where(genre_matches(F.col("genres"), genre))
    if dated:
        g = g.where(F.col("release_date").isNotNull())
    return g.select(F.col("id").alias("_gid"), F.year("release_date").alias("release_year"))


def games_by_genre(games: DataFrame, dated: bool = True) -> DataFrame:
    """One row per catalog row and distinct genre it lists: (id, genre, release_year)."""
    g = games
    if dated:
        g = g.where(F.col("release_date").isNotNull())
    return (
        g.select(
            F.col("id").alias("_gid"),
            F.year("release_date").alias("release_year"),
            F.explode(F.array_distinct(F.col("genres"))).alias("genre"),
        )
        .where(F.col("genre").isNotNull())
    )


def playtime_per_game(items: DataFrame) -> DataFrame:
    """Total playtime per game id."""
    return items.groupBy("item_id").agg(F.sum("playtime_forever").alias("playtime"))


def playtime_per_player_game(items: DataFrame) -> DataFrame:
    """Total playtime per (player, game id); a player may list a game twice."""
    return items.groupBy("user_id", "item_id").agg(F.sum("playtime_forever").alias("playtime"))


def join_catalog(per_key: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Inner join of pre-aggregated playtime to catalog rows; repeated ids count again.

    A semi join on the distinct matching ids comes first: the optimizer pushes
    it below the library aggregations to the flattened entries, so entries of
    games outside the genre are dropped before any shuffle.
    """
    ids = catalog_rows.select(F.col("_gid").alias("item_id")).distinct()
    narrowed = per_key.join(ids, "item_id", "left_semi")
    return narrowed.join(catalog_rows, F.col("item_id") == F.col("_gid"), "inner").drop("_gid")


def player_genres(items: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Players' games joined to catalog rows by genre, the rows of one player and genre together.

    A player has few games of one genre, so rows are dealt out before they are summed, not after.
    """
    return join_catalog(playtime_per_player_game(items), catalog_rows).repartition(PLAYER_TASKS, "user_id", "genre")
