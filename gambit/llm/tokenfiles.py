"""Token ids of a corpus in compact binary files, in document order.

Ids are coded word-aligned (Simple-8b): the top four bits of a 64-bit word
select how many ids it holds and how wide they are. A file is a Parquet folder
whose rows are pages of consecutive documents, so Spark's own writers commit
it on any file system and a repeated task leaves no second copy. Columns:

* ``shard`` (first document of the writing task), ``page`` (its number there)
* ``doc_ids``, ``lengths``: documents of the page and their id counts
* ``words``: little-endian 64-bit words; ``block_starts``: the word at which
  each block of 1,024 ids starts, as little-endian 32-bit integers
* ``escapes``: values of more than 60 bits; selector 0 refers to them by index
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.llm.shared import new_folder, parallelism, running_total, texts
from gambit.llm.tokens import encoder, tokenizer_file
from gambit.sources.tables import read_table

BLOCK = 1024
PAGE_IDS = 1 << 18
# Ids per word for selectors 0 to 14; each takes 60 // count bits. Selector 0
# stands for one escaped value.
COUNTS = np.array([1, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
_STRIDE = BLOCK + int(COUNTS[-1])  # room for what the last word of a block pads


def encode_ids(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Words, block starts and escapes of unsigned integers of up to 64 bits."""
    blocks = -(-len(ids) // BLOCK)
    values = np.zeros((blocks, _STRIDE), np.uint64)
    padded = np.zeros(blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    values[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    bits = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    choice = np.zeros((blocks, BLOCK), np.uint8)
    widest, reach = bits.copy(), 1
    for selector, count in enumerate(COUNTS[1:].tolist(), 1):
        while reach < count:  # widest value of the next ``count`` ids
            step = min(reach, count - reach)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        choice[widest[:, :BLOCK] <= 60 // count] = selector
    starts, at, row = np.zeros((blocks, BLOCK), bool), np.zeros(blocks, np.int64), np.arange(blocks)
    while len(row):
        starts[row, at] = True
        at = at + COUNTS[choice[row, at]]
        row, at = row[at < BLOCK], at[at < BLOCK]
    block, column = np.nonzero(starts)
    selectors, flat, first = choice[block, column], values.reshape(-1), block * _STRIDE + column
    words = selectors.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(selectors == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    for selector, count in enumerate(COUNTS[1:].tolist(), 1):
        chosen = np.flatnonzero(selectors == selector)
        for k in range(count if len(chosen) else 0):
            words[chosen] |= flat[first[chosen] + k] << np.uint64(k * (60 // count))
    return (
        words.astype("<u8").tobytes(),
        np.searchsorted(block, np.arange(blocks)).astype("<u4").tobytes(),
        flat[first[escaped]].astype("<u8").tobytes(),
    )


def decode_ids(words: bytes, block_starts: bytes, escapes: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that ``encode_ids`` coded, all blocks at once."""
    coded, starts = np.frombuffer(words, "<u8"), np.frombuffer(block_starts, "<u4").astype(np.int64)
    selectors = (coded >> np.uint64(60)).astype(np.int64)
    before = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]
    block = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(coded))))
    first = before - before[starts][block] + block * _STRIDE if len(starts) else before
    values = np.zeros(len(starts) * _STRIDE, np.uint64)
    chosen = np.flatnonzero(selectors == 0)
    values[first[chosen]] = np.frombuffer(escapes, "<u8")[coded[chosen].astype(np.int64)]
    for selector, size in enumerate(COUNTS[1:].tolist(), 1):
        chosen, width = np.flatnonzero(selectors == selector), 60 // size
        for k in range(size if len(chosen) else 0):
            values[first[chosen] + k] = (coded[chosen] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return values.reshape(-1, _STRIDE)[:, :BLOCK].reshape(-1)[:count]


PAGE_SCHEMA = (
    "shard long, page long, doc_ids array<long>, lengths array<long>, words binary, block_starts binary, escapes binary"
)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text (null: empty), close each document with ``end_id``
    and write the ids to ``folder`` in ascending ``doc_id`` order, null first. Rows
    that share an id are documents of their own and follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        shard, page, ids, coded, size = TaskContext.get().partitionId(), 0, [], [], 0

        def full() -> pa.RecordBatch:
            words, starts, escapes = encode_ids(np.frombuffer(b"".join(coded), "<u4"))
            row = [shard, page, ids, [len(c) // 4 for c in coded], words, starts, escapes]
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema=schema)

        for batch in batches:
            doc_ids = batch.column("doc_id").to_pylist()
            for doc_id, raw in zip(doc_ids, encoder(tokenizer).encode(batch.column("text"))):
                ids.append(doc_id)
                coded.append(raw + end)
                size += len(raw) // 4 + 1
                if size >= PAGE_IDS:
                    yield full()
                    page, ids, coded, size = page + 1, [], [], 0
        if ids:
            yield full()

    long, binary = pa.int64(), pa.binary()
    names = ["shard", "page", "doc_ids", "lengths", "words", "block_starts", "escapes"]
    schema = pa.schema(list(zip(names, [long, long, pa.list_(long), pa.list_(long), binary, binary, binary])))
    ordered = texts(docs).withColumn("text", F.col("text").cast("string"))
    parts = parallelism(docs.sparkSession)
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, PAGE_SCHEMA).write.option("compression", "zstd").parquet(folder)


def _per_document(pages: DataFrame, schema: str, describe) -> DataFrame:
    """Decode each page and return ``describe(ids)`` for each document, after
    its ``doc_id``, the ids before it and its id count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = decode_ids(row["words"], row["block_starts"], row["escapes"], int(ends[-1]))
                described = [describe(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                start = row["before"] + ends - lengths
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(lengths), pa.array(described)], ["doc_id", "start", "n_tokens", "described"])

    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    sized = pages.withColumn("ids", size)
    order = running_total(sized.select("shard", "page", "ids"), [], "shard", ["page"], F.col("ids"), "before")
    joined = pages.join(order.select("shard", "page", "before"), ["shard", "page"])
    return joined.mapInArrow(run, f"doc_id long, start long, n_tokens long, described {schema}")


def read_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    the ids themselves (``ids``, with the end id) from written files."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(folder)
    return _per_document(pages, "array<long>", lambda ids: ids.astype(np.int64)).withColumnRenamed("described", "ids")


def read_token_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """The same with the ids' CRC-32 as 32-bit little-endian integers
    (``ids_crc32``) in place of the ids."""
    pages = spark.read.schema(PAGE_SCHEMA).parquet(folder)
    return _per_document(pages, "long", lambda ids: zlib.crc32(ids.astype("<u4").tobytes())).withColumnRenamed("described", "ids_crc32")


def documents_as_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and describe each one as read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return read_token_checksums(spark, folder)
