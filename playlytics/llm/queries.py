"""The corpus jobs as queries over the tables of one input folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlytics.llm import (
    bpe, chat_format, language_id, lexical_search, licenses, near_vectors, ngram_join, packing, permutation_index,
    personal_data, quality, url_rules, whitening,
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(column: str, folds: int) -> Column:
    """A fixed fold of each row, from the checksum of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and the smallest id of its group of near copies."""
    found = ngram_join.near_duplicates(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """The quality classifier, learned from four of five folds of the labelled documents."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels").where(fold("doc_id", 5) != 0)
    return quality.learn_quality(docs, labels.select("doc_id", "quality"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality score and verdict; one fold of five is held out of learning."""
    scored = quality.score_quality(read(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's token count and digests of its token ids and of the text they decode to."""
    found = bpe.encode_and_decode(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of up to 2048 tokens, with their checksums."""
    pieces = packing.pack_texts(read(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model(spark: SparkSession, data_dir: str) -> language_id.Pieces:
    """Piece probabilities per language, learned from two of three folds of the documents."""
    return language_id.learn_languages(read(spark, data_dir, "documents").where(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's predicted language; one fold of three is held out of learning."""
    found = language_id.identify(read(spark, data_dir, "documents"), language_model(spark, data_dir))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return permutation_index.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near copies, their smallest id, and whether it is the one to keep."""
    return near_vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word count, license phrases with their place, license labels and certainty."""
    found = licenses.scan_licenses(read(spark, data_dir, "documents"))
    base = F.coalesce(F.col("starts.label"), F.array().cast("array<string>"))
    mined = F.coalesce(F.col("detections.label"), F.array().cast("array<string>"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min("starts.word").alias("first_word"), F.array_max("starts.word").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, mined)).alias("labels"),
        F.greatest(F.when(F.size(base) > 0, 0.9).otherwise(0.0), F.coalesce(F.array_max("detections.sure"), F.lit(0.0))).alias("score"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed. A page shows the document whose number its path names, so the
    documents' quality labels teach which URLs lead to poor text."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    shown = pages.withColumn("doc_id", F.regexp_extract("url", r"://[^/?#]*/\w+/([0-9]{1,18})", 1).try_cast("long"))
    labelled = shown.join(read(spark, data_dir, "labels"), "doc_id").select("url", (F.col("quality") == 0).alias("blocked"))
    judged = url_rules.judge_urls(pages, url_rules.mine_rules(labelled))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts of personal data by kind, a digest of their places, and all spans."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter(F.col("base.kind"), F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 leading principal components, each scaled to unit variance."""
    found = whitening.whiten(read(spark, data_dir, "embeddings"))
    return found.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations whose turns are plain texts, and read turns and learned text back from the output.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``. The digests are of each turn's role and
    text, every one followed by a line break, and of all text that bears loss.
    """
    found = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    written = F.transform(chat_format.read_turns(F.col("formatted")), lambda turn: F.concat(
        turn["role"], F.lit("\n"), F.array_join(turn["parts"]["text"], ""), F.lit("\n")))
    learned = chat_format.read_loss(F.col("formatted"), F.col("loss"))
    read_back = found.select("conv_id", written.alias("turns"), learned.alias("learned"), "n_chars")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark passage best by its words."""
    return lexical_search.search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
