"""Removing every passage of 50 bytes or more that an earlier document has.

Texts are indexed at sampled places: of the short pieces inside any 50-byte
string, the one with the smallest hash is its anchor, so equal strings have
equal anchors. An anchor travels with the bytes around it to the task that
owns its hash. Once all have arrived, each batch of them is sorted, sorted
arrays of similar size are merged, and all anchors are looked up in the few
levels that result. Comparisons are of the bytes themselves; nothing is
approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.shared import parallelism, staged, texts
from gambit.sources.tables import read_table

MATCH = 50  # bytes of the shortest match
PIECE = 12  # bytes of the pieces among which an anchor is chosen
LEFT = MATCH - PIECE  # most bytes of a match before its anchor
AROUND = LEFT + MATCH
CHUNK_BYTES = 4 << 20  # text indexed together in one step of a task
ENTRIES_AT_ONCE = 20_000  # anchors whose matches are written out byte by byte together
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9)]
_HALF = np.uint64(0xFFFFFFFF00000000)
_ANCHOR = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("place", "<i8"), ("far", "u1"), ("near", "u1"), ("around", "u1", AROUND)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[2]
    return x ^ (x >> np.uint64(29))


def _words(buffer: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as an integer."""
    out = np.empty(len(buffer) - 7, np.uint64)
    for i in range(8):
        part = buffer[i : i + (len(buffer) - i) // 8 * 8].view("<u8")
        out[i::8] = part
    return out


def anchors(docs: list[tuple[int, bytes]]) -> np.ndarray:
    """The anchors of all ``MATCH``-byte strings of the texts, in order.

    ``place`` is the anchor's byte in its document; the strings that have it
    start ``far`` down to ``near`` bytes before it."""
    long = [(i, t) for i, t in docs if len(t) >= MATCH]
    if not long:
        return np.zeros(0, _ANCHOR)
    buffer = np.frombuffer(bytes(LEFT) + b"".join(t for _, t in long) + bytes(MATCH + 8), np.uint8)
    lengths = np.array([len(t) for _, t in long])
    begins = np.cumsum(lengths) - lengths + LEFT
    eight = _words(buffer)
    least = _mixed(eight[: 4 - PIECE] * _ODD[0] + eight[PIECE - 8 :][: len(eight) + 4 - PIECE] * _ODD[1])
    # One number per piece: the first half of its hash, then its place counted from the end, so
    # that the smallest number of a string is its anchor and equal strings choose alike.
    backwards = np.arange(len(least), 0, -1, dtype=np.uint64)
    smallest, reach, wanted = (least & _HALF) | backwards, 1, LEFT + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[step:], smallest[:-step])
        reach += step
    count = lengths - MATCH + 1
    anchor = smallest.astype(np.uint32)
    turns = np.append(True, anchor[1:] != anchor[:-1])
    turns[begins] = turns[begins + count] = True  # behind a text's last string start those that cross into the next
    first = np.flatnonzero(turns)
    last = np.append(first[1:], len(anchor)) - 1
    own = np.searchsorted(begins, first, side="right") - 1
    inside = (own >= 0) & (first < (begins + count)[own])
    first, last, own = first[inside], last[inside], own[inside]
    at = len(least) - anchor[first].astype(np.int64)
    found = np.zeros(len(first), _ANCHOR)
    found["hash"], found["doc"] = least[at], np.array([i for i, _ in long])[own]
    found["place"], found["far"], found["near"] = at - begins[own], at - first, at - last
    found["around"] = np.lib.stride_tricks.sliding_window_view(buffer, AROUND)[at - LEFT]
    column = np.arange(AROUND)
    outside = (column < LEFT - found["far"][:, None].astype(int)) | (column >= AROUND - found["near"][:, None].astype(int))
    found["around"][outside] = 0
    return found


def packed(entries: np.ndarray) -> bytes:
    """Anchors column by column, compressed; hashes are left out."""
    columns = [np.diff(entries["doc"], prepend=0), np.diff(entries["place"], prepend=0), entries["far"], entries["near"], entries["around"]]
    return pa.Codec("zstd", compression_level=3).compress(b"".join(np.ascontiguousarray(c).tobytes() for c in columns), asbytes=True)


def unpacked(payload: bytes, count: int) -> np.ndarray:
    """The anchors that ``packed`` wrote, with their hashes."""
    entries, at = np.zeros(count, _ANCHOR), 0
    raw = pa.Codec("zstd").decompress(payload, count * (_ANCHOR.itemsize - 8), asbytes=True)
    for name in ("doc", "place", "far", "near", "around"):
        kind = _ANCHOR[name]
        part = np.frombuffer(raw, kind, count, at)
        entries[name] = np.cumsum(part) if name in ("doc", "place") else part
        at += count * kind.itemsize
    entries["hash"] = _hashed(entries["around"], _WHOLE_PIECE[0])
    return entries


def _strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _passages(entries: np.ndarray) -> np.ndarray:
    """All bytes the strings of an anchor cover, with its reach in front."""
    return _strings(np.column_stack([entries["far"] + 1, entries["near"] + 1, entries["around"]]))


class SuffixLevels:
    """Sorted arrays of byte strings, each with the smallest document that has
    it. A new array is merged with levels no larger than itself, so n batches
    leave about log n levels."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> None:
        new = self._sorted(strings, docs)
        while self.levels and len(self.levels[-1][0]) <= len(new[0]):
            old = self.levels.pop()
            new = self._sorted(np.concatenate([old[0], new[0]]), np.concatenate([old[1], new[1]]))
        self.levels.append(new)

    @staticmethod
    def _sorted(strings: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        by_doc = np.argsort(docs, kind="stable")
        order = by_doc[np.argsort(strings[by_doc], kind="stable")]
        strings, docs = strings[order], docs[order]
        first = np.append(True, strings[1:] != strings[:-1])[: len(strings)]
        return strings[first], docs[first]

    def earliest(self, strings: np.ndarray) -> np.ndarray:
        """Smallest document with each string."""
        found = np.full(len(strings), np.iinfo(np.int64).max)
        for keys, docs in self.levels:
            if len(keys):
                at = np.minimum(np.searchsorted(keys, strings), len(keys) - 1)
                found = np.where(keys[at] == strings, np.minimum(found, docs[at]), found)
        return found


def united(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each document joined where they overlap or touch."""
    order = np.lexsort((start, doc))
    doc, start, end = doc[order], start[order], end[order]
    if not len(doc):
        return doc, start, end
    number = np.cumsum(np.append(False, doc[1:] != doc[:-1]))
    room = int(end.max()) + 2
    reach = np.maximum.accumulate(end + number * room)
    first = np.append(True, (start + number * room)[1:] > reach[:-1])
    begins = np.flatnonzero(first)
    return doc[begins], start[begins], (reach - number * room)[np.append(begins[1:], len(doc)) - 1]


# A match reaches at least this far to one side of its piece: the piece and the
# bytes after it, or the piece and the bytes before it.
_FARTHEST = PIECE + LEFT // 2 - 8
_ALL = tuple(range(0, AROUND, 8))
_WHOLE_PIECE = ((LEFT, LEFT + PIECE - 8),)
_SIDES = (
    tuple(LEFT + i for i in (0, 8, 16, _FARTHEST)),
    tuple(LEFT + PIECE - 8 - i for i in (0, 8, 16, _FARTHEST)),
)


def _hashed(around: np.ndarray, starts: tuple[int, ...]) -> np.ndarray:
    """A hash of the eight bytes from each of some columns on."""
    out = np.zeros(len(around), np.uint64)
    for start in starts:
        out = _mixed(out * _ODD[0] + np.ascontiguousarray(around[:, start : start + 8]).view("<u8").ravel())
    return out


def _in_several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a key that occurs with different documents."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    sizes, ordered = np.diff(np.append(begins, len(keys))), docs[order]
    out = np.empty(len(keys), bool)
    out[order] = np.repeat(np.minimum.reduceat(ordered, begins) != np.maximum.reduceat(ordered, begins), sizes)
    return out


def earlier_matches(batches: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spans of the strings that also start in an earlier document, from
    batches that hold every anchor with their hashes."""
    entries = np.concatenate(batches)
    batch = np.repeat(np.arange(len(batches)), [len(b) for b in batches])
    for alternatives in (_WHOLE_PIECE, _SIDES):  # what no other document can match goes early
        keep = np.zeros(len(entries), bool)
        for part in alternatives:
            keep |= _in_several(_hashed(entries["around"], part), entries["doc"])
        entries, batch = entries[keep], batch[keep]
    if not len(entries):
        return []
    whole = SuffixLevels()
    for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(batch)) + 1):
        whole.add(_passages(entries[part]), entries["doc"][part])
    first = whole.earliest(_passages(entries))
    known = first < entries["doc"]
    spans = [(entries["doc"][known], (entries["place"] - entries["far"])[known], (entries["place"] - entries["near"])[known] + MATCH)]
    # Where passages with the same piece differ, their strings are looked up one by one.
    passages = _hashed(entries["around"][~known], _ALL).view(np.int64)
    several = _in_several(entries["hash"][~known], passages)
    partly, each = np.flatnonzero(~known)[several], SuffixLevels()
    for part in _slices(partly):
        each.add(*_single(entries[part])[:2])
    for part in _slices(partly):
        strings, doc, start = _single(entries[part])
        hit = each.earliest(strings) < doc
        spans.append((doc[hit], start[hit], start[hit] + MATCH))
    return spans


def _slices(places: np.ndarray) -> list[np.ndarray]:
    return [places[i : i + ENTRIES_AT_ONCE] for i in range(0, len(places), ENTRIES_AT_ONCE)]


def _single(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every string of the anchors, its document and its start there."""
    count = entries["far"].astype(int) - entries["near"] + 1
    own = np.repeat(np.arange(len(entries)), count)
    before = entries["near"][own] + np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count)
    windows = np.lib.stride_tricks.sliding_window_view(entries["around"], MATCH, axis=1)
    return _strings(windows[own, LEFT - before]), entries["doc"][own], entries["place"][own] - before


def _order() -> Column:
    """Place of a document among all; rows without an id come last."""
    return F.coalesce("doc_id", F.lit((1 << 63) - 1))


def matched_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` (the largest number for null), ``start``, ``end`` (bytes) of what is
    to go; spans may overlap."""
    buckets = 4 * parallelism(docs.sparkSession)
    dealt_schema = pa.schema([("bucket", pa.int64()), ("entries", pa.int64()), ("payload", pa.binary())])
    spans = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
    span_type = np.dtype([("doc", "<i8"), ("start", "<i8"), ("end", "<i8")])

    def index(chunk: list[tuple[int, bytes]], number: int) -> pa.RecordBatch:
        found = anchors(sorted(chunk))
        # Within the chunk, equal passages of later documents are settled here, so
        # a passage of many documents leaves one entry per chunk.
        reach = found["far"].astype(np.uint64) << np.uint64(8) | found["near"]
        _, first, same = np.unique(_hashed(found["around"], _ALL) ^ reach, return_index=True, return_inverse=True)
        earliest = found[first][same]
        later = (found["doc"] > earliest["doc"]) & (_passages(found) == _passages(earliest))
        gone = found[later]
        doc, start, end = united(gone["doc"], gone["place"] - gone["far"], gone["place"] - gone["near"] + MATCH)
        settled = np.zeros(len(doc), span_type)
        settled["doc"], settled["start"], settled["end"] = doc, start, end
        found = found[~later]
        bucket = (found["hash"] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [{"bucket": number % buckets, "entries": -len(settled), "payload": settled.tobytes()}] if len(settled) else []
        for b in np.flatnonzero(np.diff(cuts)):
            own = found[order[cuts[b] : cuts[b + 1]]]
            rows.append({"bucket": int(b), "entries": len(own), "payload": packed(own)})
        return pa.RecordBatch.from_pylist(rows, schema=dealt_schema)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                chunk.append((doc_id, text))
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield index(chunk, doc_id)
                    chunk, size = [], 0
        yield index(chunk, 0)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, held = None, []

        def matches() -> pa.RecordBatch:
            found = earlier_matches(held) if held else []
            columns = united(*(np.concatenate([f[i] for f in found]) for i in range(3))) if found else [[]] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=spans)

        for row in (r for b in batches for r in b.to_pylist()):
            if row["entries"] < 0:
                settled = np.frombuffer(row["payload"], span_type)
                yield pa.RecordBatch.from_arrays([pa.array(settled[c]) for c in ("doc", "start", "end")], schema=spans)
                continue
            if row["bucket"] != bucket:
                yield matches()
                bucket, held = row["bucket"], []
            held.append(unpacked(row["payload"], row["entries"]))
        yield matches()

    entries = texts(docs).withColumn("doc_id", _order()).mapInArrow(split, "bucket long, entries long, payload binary")
    dealt = entries.repartition(parallelism(docs.sparkSession), "bucket").sortWithinPartitions("bucket")
    return dealt.mapInArrow(search, "doc_id long, start long, end long")


def remove_long_matches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes`` of the whole
    text, and ``starts`` and ``ends`` of the removed runs, for every document.

    A byte goes if a string of ``MATCH`` bytes over it also starts in a
    document with a smaller ``doc_id``, judged on the texts as they came in.
    Null texts count as empty. Rows that share a ``doc_id`` are one document's
    parts: they do not match each other, and each loses the runs of all. Rows
    with a null ``doc_id`` are such parts too, of a document after all others."""
    found = staged(matched_spans(docs), "matches")
    runs = found.groupBy(F.col("doc_id").alias("__order")).agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    schema = pa.schema([("doc_id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text, starts, ends = row["text"], [], []
                if row["starts"]:
                    begin, end = np.array(row["starts"]), np.minimum(row["ends"], len(text))
                    _, starts, ends = (x.tolist() for x in united(np.zeros(len(begin), np.int64), begin, end))
                kept = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
                rows.append({"doc_id": row["doc_id"], "kept": kept, "n_bytes": len(text), "starts": starts, "ends": ends})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    columns = "doc_id long, kept binary, n_bytes long, starts array<long>, ends array<long>"
    return texts(docs).join(runs, _order() == F.col("__order"), "left").drop("__order").mapInArrow(cut, columns)


def documents_without_long_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents lose to earlier ones, with a digest of what stays."""
    cleaned = remove_long_matches(read_table(spark, data_dir, "documents"))
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
