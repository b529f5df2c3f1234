"""Near-duplicate documents by the Jaccard similarity of their word shingles,
with adaptive multi-match prefixes.

All documents order their shingles alike, rare ones first. Two sets that
overlap enough then share at least m shingles among their first ones, for every
m; the prefix to look at grows with m. Each document picks the m that promises
the least work: one match suffices in a prefix of rare shingles, while a prefix
of common ones is made longer and must share more before a pair is compared.

Groups are wanted, not all pairs. So each shingle's list of documents is first
tied to one leader, the document with the fewest rarer shingles. Only pairs
that this leaves in different groups are searched next, which spares a crowd of
near copies its square. No link between different groups is missed.

Before whole sets are compared, pairs are dropped that differ in too many
parity bits, a sixty-fourth of a set's size.
"""

from __future__ import annotations

import hashlib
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

COUNTERS = 1 << 20  # shingle counts kept, whatever the corpus: 8 MB
SLICES = 64  # parts in which tasks send their counts
MOST_MATCHES = 8
COMPARISON_COST = 1  # of one pair, in list entries read
SEED = 42


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Hashes of the distinct word shingles, ascending. A text with fewer words
    is one shingle; a text without words has none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    short = len(words) <= shingle_words
    shingles = [b" ".join(words)] if short else map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64))


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _least_overlap(sizes, percent: int):
    """Shared shingles that two sets need, from the sum of their sizes."""
    return -(-percent * sizes // (100 + percent))


def prefix(shingles: np.ndarray, counts: np.ndarray, usual: int, percent: int) -> tuple[np.ndarray, int]:
    """The leading shingles to compare a set by, and the matches asked of them.

    ``counts`` estimates how many sets hold a shingle, ``usual`` how much of
    that is chance. If n sets hold some shingle of the prefix, at most n / m
    can share m of them."""
    held = counts[_counter(shingles)]
    order = np.argsort(held, kind="stable")
    first = len(order) + (-percent * len(order)) // 100 + 1
    lengths = np.minimum(first + np.arange(MOST_MATCHES), len(order))
    others = np.cumsum(np.maximum(held[order[: lengths[-1]]] - usual, 0))[lengths - 1]
    matches = int(np.argmin(lengths + others * (1 + COMPARISON_COST / np.arange(1, MOST_MATCHES + 1)))) + 1
    return shingles[order[: lengths[matches - 1]]], matches


def parities(shingles: np.ndarray) -> bytes:
    """Bits, at least as many as shingles: whether an odd number of hashes end in a
    bit's number. Two sets differ in at least as many shingles as in bits."""
    bits = 1 << max(3, (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def fewest_differences(a: bytes, b: bytes) -> int:
    """Differing bits of two sets; the longer row of bits is folded to the shorter."""
    a, b = sorted((a, b), key=len)
    shorter, longer, bits = int.from_bytes(a, "little"), int.from_bytes(b, "little"), 8 * len(b)
    while bits > 8 * len(a):
        bits //= 2
        longer = (longer >> bits) ^ (longer & ((1 << bits) - 1))
    return (shorter ^ longer).bit_count()


def _sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``set`` (a digest of the shingles, null if there are
    none) and ``size`` of every document; and in rows of their own, per task,
    the ``counts`` of its distinct sets' shingles, slice by slice."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("set", pa.binary()), ("size", pa.int64()), ("slice", pa.int32()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, seen = np.zeros(COUNTERS, np.int64), set()
        for batch in batches:
            found, new = [], [np.zeros(0, np.uint64)]
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                digest = hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None
                if digest not in seen:
                    seen.add(digest)
                    new.append(shingles)
                found.append((digest, len(shingles)))
            counts += np.bincount(_counter(np.concatenate(new)), minlength=COUNTERS)
            keys, sizes = zip(*found) if found else ((), ())
            none = [pa.nulls(len(found), schema.field(c).type) for c in ("slice", "counts")]
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), *none]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)
        if seen:
            parts = [{"slice": i, "counts": part.tobytes()} for i, part in enumerate(np.split(counts, SLICES))]
            yield pa.RecordBatch.from_pylist(parts, schema=schema)

    return texts(docs, text_key()).mapInArrow(run, "doc_id long, text_key long, set binary, size long, slice int, counts binary")


def _total_counts(parts: DataFrame) -> np.ndarray:
    """The tasks' counts added up; the size is the same for any corpus."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                sums[number] = sums.get(number, 0) + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    summed = parts.repartition(SLICES, "slice").mapInArrow(add, "slice int, counts binary").collect()
    total = np.zeros((SLICES, COUNTERS // SLICES), np.int64)
    for row in summed:
        total[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def _prefixes(docs: DataFrame, shingle_words: int, percent: int, counts: np.ndarray) -> DataFrame:
    """``set``, its ``parities``, the ``matches`` asked for and the ``shingles`` of its
    prefix. A task gives each set once, however many copies it reads."""
    usual, shared = int(np.median(counts)) + 1, docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            found = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                digest = hashlib.blake2b(shingles, digest_size=16).digest()
                if len(shingles) and digest not in seen:
                    seen.add(digest)
                    found.append((digest, parities(shingles), *prefix(shingles, shared.value, usual, percent)))
            keys, odd, leading, matches = zip(*found) if found else ((), (), (), ())
            columns = [pa.array(keys, pa.binary()), pa.array(odd, pa.binary()), pa.array(matches, pa.int32()), pa.array([p.view(np.int64) for p in leading], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["set", "parities", "matches", "shingles"])

    return texts(docs).mapInArrow(run, "set binary, parities binary, matches int, shingles array<long>")


def _may_match(percent: int) -> Column:
    """Whether a shingle that entries ``a`` and ``b`` share lies in both prefixes
    that count for sets of these two sizes."""
    needed = F.ceil(percent * (F.col("a.size") + F.col("b.size")) / (100 + percent) - 1e-9)
    spare = F.least("a.matches", "b.matches") - needed
    return (F.col("a.place") < F.col("a.size") + spare) & (F.col("b.place") < F.col("b.size") + spare) & (needed <= F.least("a.size", "b.size"))


def _close(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of nodes whose parities leave room for enough overlap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("sizes", "of_a", "of_b"))
            close = [fewest_differences(a, b) <= size - 2 * _least_overlap(size, percent) for size, a, b in zip(*columns)]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    a, b = (sets.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("parities").alias(f"of_{c}")) for c in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"), "of_a", "of_b")
    return both.mapInArrow(run, "a long, b long")


def _linked(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Of the pairs ``(a, b)`` of nodes, those whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), shingle_words).view(np.int64) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    wanted = staged(nodes.join(wanted, "node").select("node", F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")), "compared-documents")
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("text_key") == F.col("__key"))
    bodies = texts(docs, text_key()).join(wanted, same).dropDuplicates(["node"]).select("node", "text")
    sets = staged(bodies.mapInArrow(run, "node long, shingles array<long>"), "compared-sets")
    a, b = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"of_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    enough = (100 + percent) * shared >= percent * (F.size("of_a") + F.size("of_b"))
    return staged(pairs.join(a, "a").join(b, "b").where(enough).select("a", "b"), "similar-pairs")


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (distinct ones) and
    ``component_id``, the smallest ``doc_id`` reachable over links.

    Two documents are linked if they share at least ``percent`` of all shingles
    that either has. A text with fewer words than a shingle counts as one
    shingle; texts without words, and null texts, are linked with nothing, not
    even with each other. Copies, and rows that share a ``doc_id``, are judged
    each by its own text; a null ``doc_id`` comes after all others. Other columns
    of ``docs`` are not read. An empty table gives no rows."""
    found = staged(_sets(docs, shingle_words), "shingle-sets")
    documents = found.where("slice is null")
    first = F.min_by(F.struct("doc_id", "text_key", "size"), F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    distinct = documents.where("set is not null").groupBy("set").agg(first.alias("first"))
    nodes = staged(distinct.select(F.monotonically_increasing_id().alias("node"), "set", "first.*"), "distinct-sets")
    counts = _total_counts(found.where("slice is not null").select("slice", "counts"))

    prefixes = _prefixes(docs, shingle_words, percent, counts).dropDuplicates(["set"]).join(nodes.hint("merge"), "set")
    prefixes = staged(prefixes.select("node", "size", "parities", "matches", "shingles"), "prefixes")
    entries = prefixes.select("node", "size", "matches", F.posexplode("shingles").alias("place", "shingle"))
    # only shingles that several sets have; the set with the fewest rarer ones leads
    lists = prefixes.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(entries.join(lists.select("shingle").hint("merge"), "shingle"), "shared-shingles")
    leaders = shared.groupBy("shingle").agg(F.min(F.struct("place", "node", "size", "matches")).alias("lead"))
    shared = staged(shared.join(staged(leaders, "leaders"), "shingle").withColumn("head", F.col("lead.node")), "led-shingles")

    tied = shared.where("node != head").select(F.struct("node", "place", "size", "matches").alias("a"), F.col("lead").alias("b"), "head")
    pairs = tied.where(_may_match(percent)).select(F.greatest("a.node", "head").alias("a"), F.least("a.node", "head").alias("b")).distinct()
    links = _linked(staged(_close(staged(pairs, "leader-pairs"), prefixes, percent), "close-leader-pairs"), docs, nodes, shingle_words, percent)

    groups = staged(connected_components(links), "groups")
    labels = lambda of, name: groups.select(F.col("node").alias(f"__{of}"), F.col("component").alias(name))
    grouped = shared.join(labels("node", "own"), F.col("node") == F.col("__node"), "left").join(labels("head", "lead_own"), F.col("head") == F.col("__head"), "left")
    grouped = staged(
        grouped.select("shingle", "place", "size", "matches", "node", F.coalesce("own", "node").alias("own"), F.coalesce("lead_own", "head").alias("lead_own")),
        "grouped-shingles",
    )
    apart = grouped.where("own != lead_own").alias("a")
    other = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.own") != F.col("b.own"))
    once = (F.col("b.own") == F.col("b.lead_own")) | (F.col("a.node") > F.col("b.node"))
    matched = apart.join(grouped.alias("b"), other & once & _may_match(percent)).select(
        "a.shingle", F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b"), F.least("a.matches", "b.matches").alias("asked")
    )
    pairs = matched.distinct().groupBy("a", "b").agg(F.count("*").alias("n"), F.min("asked").alias("asked")).where("n >= asked").select("a", "b")
    links = links.union(_linked(staged(_close(staged(pairs, "pairs"), prefixes, percent), "close-pairs"), docs, nodes, shingle_words, percent))

    groups = nodes.select("node", "set", "doc_id").join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = staged(groups.join(names, "component").select("set", "component_id"), "components")
    own = F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return documents.join(labels, "set", "left").select("doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def documents_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), shingle_words=3, percent=90)
