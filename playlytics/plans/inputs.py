"""Cleaned tables of one input folder, built lazily from the raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from playlytics.operators import cleaning
from playlytics.sources.raw import RawTables


class Inputs:
    """Lazy cleaned views (games, items, reviews, review facts) of an input folder.

    Nothing runs until an action: every property is a DataFrame plan over the
    raw Parquet tables, so each job only scans what it uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = RawTables(spark, data_dir)

    @cached_property
    def games(self) -> DataFrame:
        return cleaning.clean_games(self.raw.game_catalog)[0]

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_items(self.raw.user_libraries)[0]

    @cached_property
    def raw_reviews(self) -> DataFrame:
        """Raw review rows, spread over all cores: each carries text to score."""
        return self.raw.user_reviews

    @cached_property
    def typed_reviews(self) -> DataFrame:
        """Review rows typed and filtered like the review table, before sentiment scoring."""
        return cleaning.typed_reviews(self.raw_reviews)[0]

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw_reviews, self.raw.sentiment_lexicon)[0]

    @cached_property
    def facts(self) -> DataFrame:
        return cleaning.review_facts(self.typed_reviews, self.games, lexicon=self.raw.sentiment_lexicon)
