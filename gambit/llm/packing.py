"""Packing tokenised documents into training sequences by cutting stock.

A document longer than a sequence gives full sequences and a rest. The rests
are packed by a linear program over patterns (which lengths share a sequence),
solved on the histogram of lengths alone: its size does not depend on the
number of documents. Columns are generated by a knapsack over the dual prices;
the solution is rounded, and documents, ranked within their length, take the
places that the patterns give.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.llm.shared import running_total, staged, texts
from gambit.llm.tokens import encoder, tokenizer_file
from gambit.sources.tables import read_table

GRAIN = 8  # tokens by which lengths are told apart when patterns are chosen
PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable set of lengths that fits: ``prices[i]`` is the value
    of length i + 1, any number of each."""
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        options = prices[:room] + value[room - 1 :: -1][:room]
        last[room] = best = int(options.argmax())
        value[room] = options[best]
    counts, room = np.zeros(capacity, np.int64), capacity
    while room > 0 and value[room] > 0:
        counts[last[room]] += 1
        room -= int(last[room]) + 1
    return float(value[capacity]), counts


def choose_patterns(demand: np.ndarray, gap: float = 1e-4) -> list[tuple[int, np.ndarray]]:
    """``(times, counts)`` of patterns that hold ``demand[i]`` items of length
    i + 1 in sequences of length ``len(demand)``.

    The linear program is solved to within ``gap`` of its optimum by column
    generation and rounded down; what is left over, at most a few items per
    pattern, is packed longest first."""
    capacity, used = len(demand), np.flatnonzero(demand)
    if not len(used):
        return []
    fits = capacity // (used + 1)
    columns, inverse = np.diag(fits).astype(float), np.diag(1.0 / fits)
    amounts = inverse @ demand[used]
    while True:
        duals = inverse.sum(axis=0)
        prices = np.zeros(capacity)
        prices[used] = np.maximum(duals, 0)
        value, counts = best_pattern(prices, capacity)
        if value <= 1 + gap:
            break
        entering = np.where(duals > 0, counts[used], 0).astype(float)
        change = inverse @ entering
        ratios = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        leaving = int(ratios.argmin())
        step = ratios[leaving]
        amounts = np.maximum(amounts - step * change, 0)
        amounts[leaving] = step
        columns[:, leaving] = entering
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    chosen, rest = [], demand.copy()
    for times, column in zip(np.floor(amounts + 1e-9).astype(np.int64), columns.T.astype(np.int64)):
        counts = np.zeros(capacity, np.int64)
        counts[used] = column
        held = counts > 0
        times = min(int(times), int((rest[held] // counts[held]).min())) if held.any() else 0
        if times:
            chosen.append((times, counts))
            rest = rest - times * counts
    while rest.any():
        counts, room = np.zeros(capacity, np.int64), capacity
        for length in np.flatnonzero(rest)[::-1]:
            counts[length] = min(rest[length], room // (length + 1))
            room -= int(counts[length]) * (int(length) + 1)
        times = max(1, int((rest[counts > 0] // counts[counts > 0]).min()))
        chosen.append((times, counts))
        rest = rest - times * counts
    return chosen


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Encode every text (null: empty), add ``end_id`` and cut the ids into
    full sequences and a rest: one row per piece with its ``start`` in the
    document, ``length``, ``ids_crc32``, ``doc_tokens`` and, on request, the
    ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            coded = encoder(tokenizer).encode(batch.column("text"))
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), coded):
                raw += end
                for at in range(0, len(raw), 4 * length):
                    part = raw[at : at + 4 * length]
                    ids = (np.frombuffer(part, "<u4").astype(np.int32),) if with_ids else ()
                    rows.append((doc_id, at // 4, len(part) // 4, zlib.crc32(part), len(raw) // 4, *ids))
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    plain = texts(docs).withColumn("text", F.col("text").cast("string"))
    return plain.mapInArrow(run, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, length: int = 2048, grain: int = GRAIN) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces: pieces
    of a sequence follow each other without gaps from offset 0."""
    spark = pieces.sparkSession
    size_class = F.ceil(F.col("length") / grain).cast("int")
    sized = pieces.withColumn("class", size_class).withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(1024)))
    demand = np.zeros(-(-length // grain), np.int64)
    for row in sized.groupBy("class").count().collect():  # at most length / grain rows
        demand[row["class"] - 1] = row["count"]
    places, taken, sequence = [], np.zeros(len(demand), np.int64), 0
    for times, counts in choose_patterns(demand):
        slot = 0
        for at in np.flatnonzero(counts):
            each = int(counts[at])
            places.append((int(at) + 1, int(taken[at]), int(taken[at]) + times * each, each, sequence, slot))
            taken[at] += times * each
            slot += each
        sequence += times
    plan = spark.createDataFrame(places, "class int, first long, after long, each long, sequence long, slot long")
    ranked = running_total(sized, ["class"], "part", ["doc_id", "start"], F.lit(1), "rank")
    placed = ranked.join(F.broadcast(plan), "class").where("rank >= first and rank < after")
    within = F.col("rank") - F.col("first")
    placed = placed.withColumn("sequence_id", F.col("sequence") + F.floor(within / F.col("each")))
    placed = placed.withColumn("place", F.col("slot") + within % F.col("each"))
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    return placed.select(*pieces.columns, F.col("sequence_id").cast("long").alias("sequence_id"), offset.alias("offset"))


def padded_sequences(packed: DataFrame, pad_id: int = 0, length: int = 2048) -> DataFrame:
    """The sequences themselves (``sequence_id``, ``ids``) from packed pieces
    with their ids, padded to ``length`` unless they end at a power of two."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(ordered, lambda piece: piece["ids"]))
    found = packed.groupBy("sequence_id").agg(ids.alias("ids"))
    missing = F.when(F.bit_count(F.size("ids")) == 1, 0).otherwise(length - F.size("ids"))
    return found.withColumn("ids", F.concat("ids", F.array_repeat(F.lit(pad_id), missing.cast("int"))))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pack all documents: one row per piece with ``doc_id``, ``start``,
    ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    Every id lies in exactly one piece. An empty or null text is a piece of
    one end id; rows that repeat a ``doc_id`` are packed one by one. An empty
    table gives no rows."""
    return pack_pieces(staged(token_pieces(docs, tokenizer, end_id, length), "pieces"), length)


def documents_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
