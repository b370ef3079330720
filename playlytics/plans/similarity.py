"""Game similarity: TF-IDF vectors of tag and genre text, nearest games and player suggestions."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playlytics.operators import cleaning, tfidf
from playlytics.operators.ranking import top_k
from playlytics.plans.catalog import canonical_games
from playlytics.plans.inputs import Inputs
from playlytics.session import table_path, write_table

K = 5


class Model:
    """Documents, idf and unit vectors of the catalog, built lazily."""

    def __init__(self, games: DataFrame):
        self.canonical = canonical_games(games)

    @cached_property
    def docs(self) -> DataFrame:
        return tfidf.documents(self.canonical)

    @cached_property
    def doc_ids(self) -> DataFrame:
        return self.docs.select("id")

    @cached_property
    def counts(self) -> DataFrame:
        return tfidf.term_counts(self.docs)

    @cached_property
    def idf(self) -> DataFrame:
        return tfidf.idf_table(self.docs, self.counts)

    @cached_property
    def vectors(self) -> DataFrame:
        return tfidf.tfidf_vectors(self.counts, self.idf)

    @cached_property
    def titles(self) -> DataFrame:
        return self.canonical.select("id", "title")


def _with_titles(model: Model, ranked: DataFrame) -> DataFrame:
    return ranked.join(model.titles, "id", "left").select("rank", "id", "title", "score").orderBy("rank")


def similar_items_table(games: DataFrame, item_id: int = 777770, skip_first: bool = False) -> DataFrame:
    """The five documents most similar to ``item_id``; none when it is not a document.

    By default the query game itself is left out. With ``skip_first`` every
    document is ranked, the query game included, and the first position is
    dropped whatever it holds.
    """
    model = Model(games)
    query = model.vectors.where(F.col("id") == F.lit(item_id)).select("term", "weight")
    scores = tfidf.scores_against(model.vectors, query, model.doc_ids)
    # No rows at all when the queried game is not a document.
    known = model.doc_ids.where(F.col("id") == F.lit(item_id)).agg(F.count(F.lit(1))).scalar()
    scores = scores.where(known > 0)
    order = [F.desc("score"), F.asc("id")]
    if skip_first:
        ranked = top_k(scores, K + 1, order).where(F.col("rank") > 1).withColumn("rank", F.col("rank") - 1)
    else:
        ranked = top_k(scores.where(F.col("id") != F.lit(item_id)), K, order)
    return _with_titles(model, ranked)


def similar_items_for_text_table(spark: SparkSession, games: DataFrame,
                                 query: str = "space survival co-op") -> DataFrame:
    """The five documents whose vectors best match free text; unknown terms are ignored."""
    model = Model(games)
    q_terms = spark.createDataFrame([(query,)], "text string").select(
        F.explode(tfidf.terms(F.col("text"))).alias("term"))
    scores = tfidf.scores_against(model.vectors, tfidf.query_vector(q_terms, model.idf), model.doc_ids)
    return _with_titles(model, top_k(scores, K, [F.desc("score"), F.asc("id")]))


def _best_in_chunk(chunk: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best partners of each document among those of its chunk."""
    terms, column = np.unique(np.concatenate(chunk["terms"].to_list()), return_inverse=True)
    rows = np.zeros((len(chunk), len(terms)))
    rows[np.repeat(np.arange(len(chunk)), chunk["terms"].map(len)), column] = np.concatenate(chunk["weights"].to_list())
    ids, scores = chunk["id"].to_numpy(), np.round(rows @ rows.T, tfidf.SCORE_DECIMALS)
    np.fill_diagonal(scores, -1)
    best = np.array([np.lexsort((ids, -row))[:min(k, len(ids) - 1)] for row in scores], np.int64).reshape(len(ids), -1)
    return pd.DataFrame({"id": np.repeat(ids, best.shape[1]), "similar_id": ids[best].reshape(-1),
                         "score": np.take_along_axis(scores, best, 1).reshape(-1)})


def approx_neighbours(model: Model, k: int = K, projections: int = 8, chunk_size: int = 128) -> DataFrame:
    """Approximate ``k`` nearest documents of every document by several random projections.

    Documents are put in order along each projection, and each order is cut into chunks of about equal
    size, equal documents included. Documents of a chunk are compared with each other, so every document
    gets ``k`` partners (all others, if fewer exist) and no chunk grows with the catalog.
    """
    packed = model.vectors.groupBy("id").agg(F.collect_list(F.struct("term", "weight")).alias("v")).select(
        "id", F.col("v.term").alias("terms"), F.col("v.weight").alias("weights"))
    packed = model.doc_ids.select("id").distinct().join(packed, "id", "left").select(
        "id", *[F.coalesce(F.col(c), F.array().cast(t)).alias(c) for c, t in (("terms", "array<string>"), ("weights", "array<double>"))])
    sign = lambda term, n: F.when(F.pmod(F.xxhash64(term, n), F.lit(2)) == 0, 1.0).otherwise(-1.0)
    placed = packed.withColumn("projection", F.explode(F.sequence(F.lit(1), F.lit(projections))))
    signed = F.zip_with("terms", "weights", lambda t, w: w * sign(t, F.col("projection")))
    # A trace of the id's hash keeps equal documents apart, so they spread over several chunks.
    trace = F.pmod(F.xxhash64("id", "projection"), F.lit(1 << 20)) * 1e-12
    placed = placed.withColumn("at", F.aggregate(signed, F.lit(0.0), lambda a, b: a + b) + trace)
    chunks = max(1, model.doc_ids.count() // chunk_size)
    cuts = placed.groupBy("projection").agg(F.percentile_approx("at", [n / chunks for n in range(1, chunks)] or [1.0], 100 * chunks).alias("cuts"))
    chunk = F.size(F.filter("cuts", lambda c: c < F.col("at"))) if chunks > 1 else F.lit(0)
    found = placed.join(F.broadcast(cuts), "projection").withColumn("chunk", chunk).select(
        "projection", "chunk", "id", "terms", "weights").groupBy("projection", "chunk").applyInPandas(
        lambda rows: _best_in_chunk(rows.drop(columns=["projection", "chunk"]), k), "id long, similar_id long, score double")
    w = Window.partitionBy("id").orderBy(F.desc("score"), F.asc("similar_id"))
    return found.distinct().withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "id", "rank", "similar_id", "score")


# Jobs over an input folder.

def term_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(Inputs(spark, data_dir).games).idf


def tfidf_item_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Model(Inputs(spark, data_dir).games).vectors


def similar_items(spark: SparkSession, data_dir: str, item_id: int = 777770) -> DataFrame:
    return similar_items_table(Inputs(spark, data_dir).games, item_id)


def similar_items_positional(spark: SparkSession, data_dir: str, item_id: int = 777770) -> DataFrame:
    return similar_items_table(Inputs(spark, data_dir).games, item_id, skip_first=True)


def similar_items_for_text(spark: SparkSession, data_dir: str, query: str = "space survival co-op") -> DataFrame:
    return similar_items_for_text_table(spark, Inputs(spark, data_dir).games, query)


def similar_items_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the five most similar games of every game."""
    model = Model(Inputs(spark, data_dir).games)
    path = write_table(tfidf.all_neighbours(model.vectors, model.doc_ids, K), table_path(spark, data_dir, "similar_items"))
    return spark.read.parquet(path).select("id", "rank", "similar_id", "score")


def approx_similar_items_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_neighbours(Model(Inputs(spark, data_dir).games))


# DuckDB SQL stating what the jobs above return with their default parameters.

_DOCS = f"""WITH games AS ({cleaning.CLEAN_GAMES_SQL}),
canon AS (SELECT * FROM games
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY title NULLS LAST,
            concat(COALESCE(array_to_string(tags, ' '), ''), ' ', COALESCE(array_to_string(genres, ' '), ''))) = 1),
docs AS (SELECT id, title, concat(COALESCE(array_to_string(tags, ' '), ''), ' ',
                                  COALESCE(array_to_string(genres, ' '), '')) AS text FROM canon),
tf AS (SELECT id, term, COUNT(*) AS tf
       FROM (SELECT id, UNNEST(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM docs)
       GROUP BY id, term),
idf AS (SELECT term, COUNT(*) AS df, ln((1 + (SELECT COUNT(*) FROM docs)) / (1 + COUNT(*))) + 1 AS idf
        FROM tf GROUP BY term),
raw AS (SELECT tf.id, tf.term, tf.tf * idf.idf AS raw FROM tf JOIN idf USING (term)),
vec AS (SELECT id, term, raw / sqrt(SUM(raw * raw) OVER (PARTITION BY id)) AS weight FROM raw)"""

TERM_IDF_SQL = f"""{_DOCS}
SELECT term, df, idf FROM idf
"""

TFIDF_ITEM_VECTORS_SQL = f"""{_DOCS}
SELECT id, term, weight FROM vec
"""


def _scores_sql(query_vec: str) -> str:
    return f"""{_DOCS},
q AS ({query_vec}),
dots AS (SELECT vec.id, SUM(vec.weight * q.weight) AS dot FROM vec JOIN q USING (term) GROUP BY vec.id),
scores AS (SELECT docs.id, docs.title, round(COALESCE(dots.dot, 0), 6) AS score FROM docs LEFT JOIN dots USING (id))"""


SIMILAR_ITEMS_SQL = f"""{_scores_sql("SELECT term, weight FROM vec WHERE id = 777770")}
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INT) AS rank, id, title, score
FROM scores WHERE id <> 777770 AND EXISTS (SELECT 1 FROM docs WHERE id = 777770)
ORDER BY rank LIMIT 5
"""

SIMILAR_ITEMS_POSITIONAL_SQL = f"""{_scores_sql("SELECT term, weight FROM vec WHERE id = 777770")}
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) - 1 AS INT) AS rank, id, title, score
FROM scores WHERE EXISTS (SELECT 1 FROM docs WHERE id = 777770)
ORDER BY score DESC, id LIMIT 5 OFFSET 1
"""

_TEXT_QUERY = """SELECT term, raw / sqrt(SUM(raw * raw) OVER ()) AS weight FROM (
  SELECT t.term, COUNT(*) * idf.idf AS raw
  FROM (SELECT UNNEST(regexp_extract_all(lower('space survival co-op'), '[\\p{L}\\p{N}_]{2,}')) AS term) t
  JOIN idf USING (term) GROUP BY t.term, idf.idf)"""

SIMILAR_ITEMS_FOR_TEXT_SQL = f"""{_scores_sql(_TEXT_QUERY)}
SELECT CAST(row_number() OVER (ORDER BY score DESC, id) AS INT) AS rank, id, title, score
FROM scores ORDER BY rank LIMIT 5
"""
