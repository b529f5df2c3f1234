"""Groups of tables that change together, and only after they were checked.

A load writes its tables to a folder of its own below ``root``. They count
from the moment ``publish`` names that folder; readers then move from the old
tables to the new ones at once. A load that fails before leaves the old ones in
force."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gambit.sources.files import hadoop_path


def stage_tables(tables: dict[str, DataFrame], root: str, looked_up_by: tuple[str, ...] = ()) -> tuple[str, dict[str, DataFrame], dict[str, int]]:
    """Write each table once, aside from the published ones. Returns the load's
    name, the stored tables and the rows that were handed to each writer. The
    columns in ``looked_up_by`` get Bloom filters where a table has them."""
    load, stored, rows = uuid.uuid4().hex, {}, {}
    for name, df in tables.items():
        path, seen = f"{root}/loads/{load}/{name}", Observation(f"{name} of {load}")
        filters = {f"parquet.bloom.filter.enabled#{c}": "true" for c in looked_up_by if c in df.columns}
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write
        writer.options(**filters, **{"parquet.bloom.filter.adaptive.enabled": "true"}).parquet(path)
        stored[name], rows[name] = df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]
    return load, stored, rows


def _published(spark: SparkSession, root: str) -> list[str]:
    """One empty file per published load, named by its number and the load."""
    folder, fs = hadoop_path(spark, f"{root}/published")
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def publish(spark: SparkSession, root: str, load: str) -> None:
    """Put a load's tables in force. Earlier loads stay readable."""
    done = _published(spark, root)
    number = int(done[-1].split("-")[0]) + 1 if done else 1
    mark, fs = hadoop_path(spark, f"{root}/published/{number:09d}-{load}")
    if not fs.createNewFile(mark):
        raise RuntimeError(f"{mark} exists already")


def published_tables(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame] | None:
    """The tables in force, or None before the first load."""
    done = _published(spark, root)
    if not done:
        return None
    return {name: spark.read.parquet(f"{root}/loads/{done[-1].split('-')[1]}/{name}") for name in names}
