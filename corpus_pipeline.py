"""Prepare a document table for training: drop, clean and pack, one stored stage after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import language_id, ngram_join, packing, personal_data, quality, queries
from playlytics.session import output_root


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each row as one column ``doc``, which operators take as the id and return beside what they find.

    Values are in text form: pandas would turn whole numbers beside null ones into inexact floats.
    """
    return docs.select(F.struct(*[F.col(c).cast("string").alias(c) for c in docs.columns]).alias("doc"))


def unpacked(docs: DataFrame) -> list[Column]:
    """The columns of ``docs`` from ``doc``, in their own types."""
    return [F.col(f"doc.{field.name}").cast(field.dataType).alias(field.name) for field in docs.schema]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the labelled documents teach; texts without letters go."""
    found = language_id.identify(whole_rows(docs), queries.language_model(spark, sf_dir), "doc", "doc.text")
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(unpacked(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score is 0.3 or more."""
    scored = quality.score_quality(whole_rows(docs), queries.quality_model(spark, sf_dir), "doc", "doc.text")
    return scored.where("score >= 0.3").select(unpacked(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; null ids come last.

    Rows are told apart by id and text together: an id may stand for several texts or be missing, and rows
    alike in both are one document.
    """
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = ngram_join.near_duplicates(keyed, "row_key").select("row_key", "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = keyed.select("doc_id", "row_key").join(found, "row_key").groupBy("component_id").agg(first.alias("first"))
    return keyed.join(kept.select("first.row_key"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data.find_personal_data(whole_rows(docs), "doc", "doc.text").select(*unpacked(docs), "redacted")
    return found.withColumns({"text": F.col("redacted"), "n_chars": F.length("redacted").cast("long")}).select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into training sequences."""
    packed = packing.pack_texts(docs.select(F.col("doc_id").cast("string"), "text"))
    return packed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each writes its table, which the next one reads."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = queries.read(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
