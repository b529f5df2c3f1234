"""Exact top-k search by inner product over all vectors, term at a time.

Vectors are sparse rows of integer weights by dimension. A part of the table
keeps, for each dimension, its postings: the rows that have it, with weights.
A query adds its weight times each posting into one dense array of scores, so
every row is scored in full; each part selects its best, and parts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.llm.shared import BATCH_ROWS_KEY, new_folder
from gambit.sources.tables import read_table

QUERY_BYTES = 64 << 20  # query weights sent to all tasks together
ROWS_AT_ONCE = 4096  # rows with one array of scores


def integer_weights(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``weights``, floor(scale * component), as whole doubles so that
    components of any size keep their exact weight. Vectors that are null, or hold
    a null or non-finite component, take no part, nor do rows without ``vec_id``."""
    scaled = lambda x: x.cast("double") * scale
    whole = lambda x: F.when(F.abs(scaled(x)) < 2.0**52, F.floor(scaled(x)).cast("double")).otherwise(scaled(x))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    sound = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return sound.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("weights"))


def _exact(weights: np.ndarray) -> np.ndarray:
    """Whole numbers as 64-bit integers, or as Python's own if one is too large."""
    small = not len(weights) or np.abs(weights).max() < 2.0**62
    return weights.astype(np.int64) if small else np.array([int(w) for w in weights], object)


def postings(ids: np.ndarray, rows: list[np.ndarray]) -> tuple[np.ndarray, dict]:
    """The ids in ascending order, and for each dimension the places and
    weights of the rows whose weight there is not 0."""
    order = np.argsort(ids, kind="stable")
    lengths = np.array([len(rows[i]) for i in order])
    place = np.repeat(np.arange(len(order)), lengths)
    term = np.concatenate([np.arange(n) for n in lengths]) if len(order) else place
    weight = _exact(np.concatenate([rows[i] for i in order])) if len(order) else place
    by_term = np.flatnonzero(weight)[np.argsort(term[weight != 0], kind="stable")]
    cuts = np.flatnonzero(np.diff(term[by_term])) + 1
    return ids[order], {int(term[g[0]]): (place[g], weight[g]) for g in np.split(by_term, cuts) if len(g)}


def best_rows(query: int, weights: np.ndarray, ids: np.ndarray, terms: dict, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows but the query's own, ties to smaller ids.
    Scores that may pass 64 bits are added up as Python integers."""
    highest = sum(abs(float(weights[t])) * float(np.abs(terms[t][1]).max()) for t in np.flatnonzero(weights) if t in terms)
    scores = np.zeros(len(ids), np.int64)
    if highest >= 2.0**62 or any(weight.dtype == object for _, weight in terms.values()):
        scores, weights = scores.astype(object), np.array([int(w) for w in weights], object)
    for term in np.flatnonzero(weights):
        if term in terms:
            place, weight = terms[term]
            if len(place) == len(ids):
                scores += weights[term] * weight
            else:
                scores[place] += weights[term] * weight
    others = np.flatnonzero(ids != query)
    scores = scores[others]
    if len(others) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        chosen = np.concatenate([above, np.flatnonzero(scores == least)[: k - len(above)]])
    else:
        chosen = np.arange(len(others))
    return ids[others[chosen]], scores[chosen]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest scores for each query:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``; ties go to the
    smaller ``vec_id``, fewer rows if there are fewer. Both tables have
    ``vec_id`` and whole ``weights``; missing dimensions weigh nothing.

    Rows of ``queries`` with one ``vec_id`` are one query, by the smallest weights;
    rows of ``vectors`` that repeat are matches of their own. A score returned
    must fit 64 bits, else the job fails. Queries go out in groups of about
    ``QUERY_BYTES``, split by a hash of their id; each group reads the vectors
    once and is written on its own."""
    spark = vectors.sparkSession
    folder = new_folder(spark, "top-k")
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    size = queries.agg(F.coalesce(F.sum(F.size("weights").cast("long") * 8 + 8), F.lit(0))).first()[0]
    groups = max(1, -(-size // QUERY_BYTES))

    def search(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [r.values.to_numpy(zero_copy_only=False) for r in batch.column("weights")]
                ids, terms = postings(batch.column("vec_id").to_numpy(), rows)
                found = [(q, *best_rows(q, _exact(np.frombuffer(w, "<f8")), ids, terms, k)) for q, w in shared.value]
                query = np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]) if found else []
                columns = [query, *(np.concatenate([f[c] for f in found]).tolist() if found else [] for c in (1, 2))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

        return run

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    before = spark.conf.get(BATCH_ROWS_KEY)
    spark.conf.set(BATCH_ROWS_KEY, str(ROWS_AT_ONCE))
    try:
        for group in range(groups):
            asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).select("vec_id", "weights").toArrow()
            packed = [(i, np.array(w, "<f8").tobytes()) for i, w in zip(asked["vec_id"].to_pylist(), asked["weights"].to_pylist())]
            parts = vectors.select("vec_id", "weights").mapInArrow(search(spark.sparkContext.broadcast(packed)), "query_id long, vec_id long, score long")
            merged = parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            merged.select("query_id", "rank", "vec_id", "score").write.mode("append").parquet(folder)
    finally:
        spark.conf.set(BATCH_ROWS_KEY, before)
    return spark.read.schema("query_id long, rank int, vec_id long, score long").parquet(folder)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth one."""
    weighted = integer_weights(read_table(spark, data_dir, "embeddings"))
    return top_k(weighted, weighted.where("vec_id % 100 = 0"))
