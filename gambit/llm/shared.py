"""Helpers the training-data operators share: the folder all executors reach,
written intermediate tables, positions in a global order, and document texts
handed to Python as bytes."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Documents per Arrow batch. Spark bounds batches by rows, not bytes, so a low
# number keeps a batch of very long texts small.
TEXTS_PER_BATCH = "1000"


_kept: dict[str, Any] = {}


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, kept for the next tasks of the same Python worker.
    Only the last name's object is kept: a worker serves one operator after the
    other, and would else gather the tables of all."""
    if name not in _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        _kept[name] = make()
    return _kept[name]


def shared_folder(spark: SparkSession) -> str:
    """The folder ``spark.checkpoint.dir`` names, which every executor reaches.
    Only a local session without the setting gets a fresh temporary folder."""
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="gambit-shared-")
        spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for one run's output; nothing is ever overwritten."""
    return f"{shared_folder(spark)}/gambit-llm/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Later steps start
    from the written table, so a lost executor costs no recomputation, and the
    shuffle files behind it are removed at once."""
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, before)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *extra: Column | str, column: str = "text") -> DataFrame:
    """``doc_id`` and the text as UTF-8 bytes (null: empty), plus ``extra``
    columns; every other column is left behind."""
    docs.sparkSession.conf.set(BATCH_ROWS_KEY, TEXTS_PER_BATCH)
    body = F.coalesce(F.col(column), F.lit("")).cast("binary").alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), body, *extra)


def text_key() -> Column:
    """``text_key``: a hash that tells apart the texts of rows with equal ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def parallelism(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(
    df: DataFrame, groups: list[str], block: str, order: list[str | Column], value: Column, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the group, in
    the order of ``block`` and then ``order``.

    ``block`` splits a group into bounded parts, so a group holding a third of
    all rows is summed by many tasks; only one row per block is summed in
    sequence. The group and block columns must not be null, and ``df`` must give the same
    rows each time it is read."""
    inside = Window.partitionBy(*groups, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*groups, block).agg(F.sum(value).alias("__sum"))
    before = sums.select(*groups, block, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    rows = df.withColumn("__inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(before, [*groups, block]).withColumn(out, F.col("__before") + F.col("__inside")).drop("__before", "__inside")
