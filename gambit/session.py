"""Locations derived from the Spark session.

Everything the library persists (cached copies, exports, quarantine tables,
stream state) lives under one shared root: ``spark.gambit.outputDir`` when the
application sets it, otherwise the folder named by ``spark.checkpoint.dir``.
Both must name storage every executor can reach (HDFS, S3, a shared mount).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "spark.gambit.outputDir"

# Version of the on-disk layout of caches, stored layers and stream state. A
# change to a stream's plan, a cached schema or the rules that classify raw
# games gets a new number, so no job resumes from or reads output written
# under different rules.
LAYOUT_VERSION = "v2"


def output_root(spark: SparkSession) -> str:
    """Shared folder for everything the library writes."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "no shared output folder: set spark.checkpoint.dir or spark.gambit.outputDir"
        )
    return root.rstrip("/") + "/gambit"


def source_tag(path: str) -> str:
    """Short stable tag naming state that belongs to one input path."""
    return hashlib.sha1(path.encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, kind: str, name: str, source: str | None = None) -> str:
    """``<root>/<kind>/<layout version>/<name>[-<tag of source>]``."""
    leaf = name if source is None else f"{name}-{source_tag(source)}"
    return f"{output_root(spark)}/{kind}/{LAYOUT_VERSION}/{leaf}"


def cluster_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for a run over ``input_bytes`` of Parquet on
    ``total_cores`` executor cores.

    * Shuffle partitions: enough that each holds about
      ``target_partition_bytes`` of the widest shuffle (the full-row
      de-duplication of the raw games), and at least three waves of tasks;
      adaptive execution then coalesces small partitions and splits skewed
      ones (a hot player's rows in a join).
    * Scan splits of 256 MB keep file tasks large on object stores.
    * Broadcast joins stay under 64 MB and are chosen from run-time sizes.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for k, v in settings.items():
        spark.conf.set(k, v)
