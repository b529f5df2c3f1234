"""Document fingerprints by winnowing.

Of every window of consecutive k-gram hashes the smallest is kept, the
rightmost one on ties, with its position. Two texts that share a passage of
at least ``GRAM + WINDOW - 1`` characters share a kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.llm.shared import parallelism, staged, texts
from gambit.sources.tables import read_table

GRAM = 16  # characters in a hashed piece
WINDOW = 16  # consecutive hashes of which one is kept
_BASE = 0x9E3779B97F4A7C15


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and their character positions, ascending. A text shorter
    than one piece is hashed whole; an empty text keeps nothing."""
    hashes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    if not len(hashes):
        return hashes, np.zeros(0, np.int64)
    done, gram = 1, min(gram, len(hashes))
    single = hashes
    while done < gram:  # join a piece's halves, or add one character
        step = done if 2 * done <= gram else 1
        right = hashes if step == done else single
        scale = np.uint64(pow(_BASE, step, 1 << 64))
        hashes = hashes[:-step] * scale + right[done : done + len(hashes) - step]
        done += step
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes = hashes * np.uint64(0xBF58476D1CE4E5B9)
    hashes = hashes ^ (hashes >> np.uint64(29))
    least, place = hashes, np.arange(len(hashes))
    reach, window = 1, min(window, len(hashes))
    while reach < window:
        step = min(reach, window - reach)
        later = least[step:] <= least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        reach += step
    place = place[np.append(True, place[1:] != place[:-1])]
    return hashes[place], place


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of kept hashes that two fingerprints have in common: twice the
    common ones over all, from 0 to 1. Two empty fingerprints are alike."""
    a, b = np.unique(a), np.unique(b)
    return 2 * len(np.intersect1d(a, b, assume_unique=True)) / (len(a) + len(b)) if len(a) + len(b) else 1.0


def fingerprint_digest(kept: tuple[np.ndarray, np.ndarray]) -> str:
    """A short name for a fingerprint, equal for equal hashes at equal places."""
    return hashlib.blake2b(kept[0].tobytes() + kept[1].tobytes(), digest_size=16).hexdigest()


def document_fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``hashes`` and ``positions`` of every whole text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [winnow(t, gram, window) for t in batch.column("text").to_pylist()]
            hashes = pa.array([h.view(np.int64) for h, _ in kept], pa.list_(pa.int64()))
            places = pa.array([p for _, p in kept], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), hashes, places], ["doc_id", "hashes", "positions"])

    plain = texts(docs).withColumn("text", F.col("text").cast("string"))
    return plain.mapInArrow(run, "doc_id long, hashes array<long>, positions array<long>")


_COMPARED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        ("edited_sha256", pa.string()),
        ("fingerprint", pa.string()),
        ("edited_fingerprint", pa.string()),
        ("near_edited", pa.float64()),
        ("near_next", pa.float64()),
    ]
)
_COMPARED_COLUMNS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(doc_id: int, text: str, kept: tuple, following: str, kept_next: tuple) -> dict:
    cut = len(text) // 4
    edited = text[: len(text) - cut] + following[:cut]
    kept_edited = winnow(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": fingerprint_digest(kept),
        "edited_fingerprint": fingerprint_digest(kept_edited),
        "near_edited": likeness(kept[0], kept_edited[0]),
        "near_next": likeness(kept[0], kept_next[0]),
    }


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit, for every document.

    The edited text has its last quarter replaced by the beginning of the next
    document (ascending ``doc_id``, null first; after the last comes the first;
    rows that share an id follow each other in any order). Returns
    both fingerprints' digests, their likeness, and the likeness to the next
    document. A null text counts as empty.

    Texts cross one shuffle, into ranges of ids. A range's last document waits
    for the first one of the range after it: those two are written whole and
    matched afterwards, one pair per range."""
    edge = pa.schema([*_COMPARED, ("role", pa.string()), ("text", pa.string()), ("range", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, own = None, TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                kept = winnow(text)
                if waiting:
                    rows.append(_compare(*waiting, text, kept))
                else:
                    rows.append({"doc_id": doc_id, "role": "first", "text": text, "range": own})
                waiting = (doc_id, text, kept)
            yield pa.RecordBatch.from_pylist(rows, schema=edge)
        if waiting:
            yield pa.RecordBatch.from_pylist([{"doc_id": waiting[0], "role": "last", "text": waiting[1], "range": own}], schema=edge)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(r["doc_id"], r["text"], winnow(r["text"]), r["next"], winnow(r["next"])) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema=_COMPARED)

    plain = texts(docs).withColumn("text", F.col("text").cast("string"))
    ordered = plain.repartitionByRange(parallelism(docs.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    found = staged(ordered.mapInArrow(run, f"{_COMPARED_COLUMNS}, role string, text string, range int"), "compared")
    edges = found.where("role is not null")
    # a range's last document is followed by the first one of the next range that has any
    after = F.coalesce(F.lead("range").over(Window.orderBy("range")), F.min("range").over(Window.partitionBy()))
    ends = edges.where("role = 'last'").select("range", after.alias("next_range"))
    lasts = edges.where("role = 'last'").select("doc_id", "text", "range").join(ends, "range")
    firsts = edges.where("role = 'first'").select(F.col("range").alias("next_range"), F.col("text").alias("next"))
    closed = lasts.join(firsts, "next_range").select("doc_id", "text", "next").mapInArrow(finish, _COMPARED_COLUMNS)
    return found.where("role is null").select(*_COMPARED.names).unionByName(closed)


def documents_fingerprinted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited text and a neighbour."""
    return compare_with_edits(read_table(spark, data_dir, "documents"))
