"""File sources and sinks: headed CSV in and out, materialise-once ingestion,
conforming to a declared schema, and checked appends."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens a headed CSV uses for a missing value.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, as Hadoop's own objects."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """A folder written by a Spark job counts only once its commit marker exists."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def conform(df: DataFrame, schema: T.StructType, defaults: dict | None = None) -> DataFrame:
    """Select the declared columns by name, in declared order, with their
    declared types. A value that cannot be read as its type becomes NULL, a
    column the input lacks takes its default (NULL unless given), and columns
    not declared are dropped."""
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                src = src.try_cast(field.dataType)
        else:
            src = F.lit(defaults.get(field.name)).cast(field.dataType)
        cols.append(src.alias(field.name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    na_tokens: Iterable[str] = NA_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV. Every field is read as text, the usual missing-value
    tokens become NULL, and with a schema the columns are conformed to it
    (unreadable values become NULL); without one, the text columns are kept.

    With ``multi_line``, quoted fields may hold line breaks of any kind; each
    file is then read by one task, so an export should have many files."""
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .csv(path)
    )
    tokens = list(na_tokens)
    cleaned = raw.select(
        *[F.when(F.col(f"`{c}`").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    return conform(cleaned, schema) if schema is not None else cleaned


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV export (a folder of part files).
    Every field is quoted and text is kept to the character, white space at
    its ends included; times without a zone keep their microseconds."""
    local_times = {f.name: F.col(f"`{f.name}`").cast("string") for f in df.schema if isinstance(f.dataType, T.TimestampNTZType)}
    writer = df.withColumns(local_times).write.mode("overwrite").option("header", True)
    writer = writer.option("escape", '"').option("quoteAll", True).option("lineSep", "\n")
    writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def load_cached(
    spark: SparkSession,
    source: str,
    cache: str,
    schema: T.StructType,
    source_format: str = "parquet",
) -> DataFrame:
    """Materialise-once ingestion.

    If ``cache`` holds a complete copy (its commit marker exists), read it and
    never touch ``source``. Otherwise read ``source`` under the declared
    schema, write the typed copy to ``cache`` (replacing any incomplete
    attempt) and read that copy back, so the first run and every later one
    return the same rows.
    """
    if not is_complete(spark, cache):
        if source_format == "csv":
            src = read_csv(spark, source, schema)
        else:
            src = conform(spark.read.format(source_format).load(source), schema)
        src.write.mode("overwrite").parquet(cache)
    return spark.read.schema(schema).parquet(cache)


def append_checked(df: DataFrame, path: str, report: DataFrame, key: str | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path`` only if ``report`` (a
    constraint report with a ``violations`` column) is all zero.

    The rows are first written aside and counted again there. With ``key``, the
    table must exist, and no key may occur twice among stored and new rows
    together. Only then do the new files move into the table, so a failed check
    leaves it as it was."""
    from gambit.operators.constraints import check_primary_key, check_row_count, enforce

    enforce(report)
    spark, seen = df.sparkSession, Observation(f"rows for {path}")
    incoming = f"{path.rstrip('/')}/_incoming-{uuid.uuid4().hex}"  # readers skip names that begin so
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(incoming)
    new = spark.read.schema(df.schema).parquet(incoming)
    enforce(check_row_count(new, seen.get["rows"], path))
    if key is not None:
        stored = spark.read.schema(df.schema).parquet(path)
        enforce(check_primary_key(stored.select(key).unionByName(new.select(key)), key, path))
    folder, fs = hadoop_path(spark, incoming)
    for status in fs.listStatus(folder):
        part = status.getPath()
        if part.getName().startswith("part-") and not fs.rename(part, hadoop_path(spark, f"{path.rstrip('/')}/{part.getName()}")[0]):
            raise RuntimeError(f"{part} could not be moved into the table")
    fs.delete(folder, True)
