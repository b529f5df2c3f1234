"""Near-duplicate documents by SimHash, with Pigeonring candidate filtering.

A fingerprint has 64 bits; two documents are linked when their fingerprints
differ in at most ``max_bits`` of them. The fingerprint is cut into a ring of
segments. If the whole ring differs in few bits, some segment starts a chain
whose first l segments differ in at most ``l * max_bits / segments`` bits, for
every l. The leading segments of such a chain have a budget below one bit, so
they are equal and serve as the join key; the longer chains prune the pairs
that meet there before the full distance is checked. No link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.components import connected_components
from gambit.llm.shared import staged, text_key, texts
from gambit.sources.tables import read_table

SEGMENTS = 5
SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: a bit is 1 if it is set in over half of the
    hashes of all word shingles, repeats included. A text shorter than one
    shingle is hashed whole; a text without words has fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, count // 100_000 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``text_key`` and the 64-bit ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], pa.int64())
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), bits], names=["doc_id", "text_key", "fingerprint"])

    return texts(docs, text_key()).mapInArrow(run, "doc_id long, text_key long, fingerprint long")


def _ring(max_bits: int, segments: int) -> tuple[list[tuple[int, int]], list[int]]:
    """Start bit and width of each segment, and the budget of each chain length."""
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])], [n * max_bits // segments for n in range(1, segments + 1)]


def _segment(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << width) - 1))


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, segments: int = SEGMENTS) -> DataFrame:
    """Pairs ``(a, b)`` of the ids of distinct fingerprints (columns ``id`` and
    ``fingerprint``) that differ in at most ``max_bits`` bits."""
    if not 0 <= max_bits < segments:
        raise ValueError("a chain needs more segments than differing bits")
    ring, budgets = _ring(max_bits, segments)
    exact = budgets.count(0)
    keys = []
    for i in range(segments):
        key = F.lit(i).cast("long")
        for k in range(exact):
            start, width = ring[(i + k) % segments]
            key = F.shiftleft(key, width).bitwiseOR(_segment(F.col("fingerprint"), start, width))
        keys.append(key)
    rows = distinct.select("id", "fingerprint", F.posexplode(F.array(*keys)).alias("chain", "key"))
    left = rows.select(F.col("id").alias("a"), F.col("fingerprint").alias("fa"), "chain", "key")
    right = rows.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.col("chain").alias("chain_b"), F.col("key").alias("key_b"))
    differing = F.col("fa").bitwiseXOR(F.col("fb"))
    chains = F.lit(False)
    for i in range(segments):
        holds, mask = F.col("chain") == i, 0
        for length, budget in enumerate(budgets, 1):
            start, width = ring[(i + length - 1) % segments]
            mask |= ((1 << width) - 1) << start
            if exact < length < segments:
                signed = mask - (1 << 64) if mask >> 63 else mask
                holds = holds & (F.bit_count(differing.bitwiseAND(F.lit(signed).cast("long"))) <= budget)
        chains = chains | holds
    same_key = (F.col("key") == F.col("key_b")) & (F.col("chain") == F.col("chain_b"))
    return left.join(right, same_key & (F.col("a") < F.col("b")) & chains & (F.bit_count(differing) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its 64-bit ``fingerprint`` and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Documents with equal fingerprints meet in one row before links are
    searched, so any number of copies costs no pairs. A null text counts as
    empty; texts without words share fingerprint 0 and are linked like others.
    An empty table gives no rows."""
    marked = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(distinct, max_bits))
    labels = distinct.join(groups, distinct.id == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id", "text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without those that have an earlier near duplicate: the
    smallest ``doc_id`` of each group stays, with all its columns.

    Rows that share a ``doc_id`` are judged each by its own text; a row that
    repeats another one entirely is the same document and stays or goes with
    it. A null ``doc_id`` comes after all others."""
    found = near_duplicates(docs, shingle_words, max_bits)
    later = found.where("not doc_id <=> component_id").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (text_key() == F.col("__key"))
    return docs.join(later, same, "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    hexadecimal = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", hexadecimal.alias("fingerprint"), "component_id")
