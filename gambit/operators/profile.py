"""Profiling: shape, missing values, duplicates, distinct values and frequencies.

Each profile is a single aggregation over the input, so a table is scanned
once however many columns it has, and partial aggregation runs before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns (pandas treats NaN as missing)."""
    dtype = df.schema[name].dataType
    c = _q(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in stored order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_columns(df: DataFrame, keep) -> DataFrame:
    """Keep the columns whose name satisfies ``keep`` (a predicate on the
    name), in stored order; for example ``lambda c: c >= "1950"`` on a pivot
    whose columns are decades."""
    return df.select(*[_q(c) for c in df.columns if keep(c)])


def shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns`` (the stored columns)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def null_profile(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Missing count and percentage of every column, one output row per column:
    ``[table_name,] column_name, n_rows, nulls, null_pct`` (NULL pct for an
    empty table)."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [
        F.count_if(_is_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    out = wide.select(F.col("__n").alias("n_rows"), rows).select(
        "column_name",
        "n_rows",
        "nulls",
        F.when(F.col("n_rows") > 0, F.col("nulls").cast("double") * 100 / F.col("n_rows")).alias("null_pct"),
    )
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def sparse_columns(profile: DataFrame, threshold: float) -> DataFrame:
    """Columns of a ``null_profile`` whose missing share reaches ``threshold``."""
    share = F.col("nulls").cast("double") / F.col("n_rows")
    keys = [c for c in ("table_name", "column_name") if c in profile.columns]
    return profile.where((F.col("n_rows") > 0) & (share >= threshold)).select(
        *keys, share.alias("null_share")
    )


def drop_sparse_columns(df: DataFrame, threshold: float) -> DataFrame:
    """Drop the columns whose missing share reaches ``threshold``. Runs one
    profiling job to learn which columns those are."""
    prof = sparse_columns(null_profile(df), threshold).collect()
    return df.drop(*[r["column_name"] for r in prof])


def row_digest(df: DataFrame, cols: list[str] | None = None) -> Column:
    """128 bits that stand for the values of ``cols`` (all columns by default):
    rows are equal exactly when these are, up to a chance below one in 10^15
    among 10^11 different rows. NULL equals NULL and nothing else."""
    values = [v for c in cols or df.columns for v in (_q(c).isNull(), _q(c))]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values, F.lit(1)).alias("b"))


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every different row, judged on all columns. Wide
    columns that are not kept count by their digest and are never shuffled."""
    return df.select(*[_q(c) for c in keep], row_digest(df).alias("__row")).distinct().drop("__row")


def duplicate_count(df: DataFrame, subset: list[str] | None = None, name: str = "duplicates") -> DataFrame:
    """Surplus rows over ``subset`` (all columns by default): a value seen k
    times adds k - 1. NULL equals NULL. One row with ``name``. Only digests
    are shuffled."""
    groups = df.select(row_digest(df, subset).alias("__row")).groupBy("__row").agg(F.count(F.lit(1)).alias("__k"))
    return groups.agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long").alias(name))


def distinct_counts(df: DataFrame, table_name: str | None = None) -> DataFrame:
    """Exact distinct non-NULL count and presence of NULL for every column:
    ``[table_name,] column_name, distinct_values, has_null``.

    Every row is stacked into pairs of a column and its value's digest; a first
    aggregation removes repeated pairs (partially, before the shuffle) and a
    second counts them per column. Two shuffles in total, however many columns,
    and no value crosses them."""
    pair = lambda c: F.struct(F.lit(c).alias("column_name"), row_digest(df, [c]).alias("__v"), _q(c).isNull().alias("__null"))
    pairs = df.select(F.inline(F.array(*[pair(c) for c in df.columns]))).distinct()
    out = pairs.groupBy("column_name").agg(F.count_if(~F.col("__null")).alias("distinct_values"), F.max("__null").alias("has_null"))
    if table_name is not None:
        out = out.select(F.lit(table_name).alias("table_name"), "*")
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values of one column, NULL included."""
    return df.select(_q(col)).distinct()


def value_counts(df: DataFrame, col: str, normalize: bool = False, name: str = "count") -> DataFrame:
    """Frequency of every non-NULL value; with ``normalize`` also ``pct``, its
    percentage of the non-NULL rows."""
    counts = df.where(_q(col).isNotNull()).groupBy(_q(col)).agg(F.count(F.lit(1)).alias(name))
    if not normalize:
        return counts
    from gambit.operators.relational import share_of_total

    return share_of_total(counts, name)
