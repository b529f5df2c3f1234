"""Reshaping: pivots, melt, zero-filled contingency grids and splitting
delimited lists into rows."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_table(df: DataFrame, index: list[str], columns: str, values: str, column_values: list | None = None) -> DataFrame:
    """Mean of ``values`` per (index, column) cell, wide; empty cells NULL.
    Pass ``column_values`` to skip the extra job that finds them."""
    return df.groupBy(*index).pivot(columns, column_values).agg(F.avg(values))


def pivot_fill(df: DataFrame, index: str, columns: str, values: str, column_values: list | None = None) -> DataFrame:
    """Spread unique (index, column) pairs to wide form, gaps filled with 0.
    Fails when a pair occurs twice."""
    from gambit.operators.constraints import check_primary_key, enforce

    enforce(check_primary_key(df.withColumn("__pair", F.struct(index, columns)), "__pair", "pivot"))
    return df.groupBy(index).pivot(columns, column_values).agg(F.first(values)).fillna(0)


def melt(df: DataFrame, ids: list[str], values: list[str], var_name: str, value_name: str) -> DataFrame:
    """Wide to long, keeping NULL cells."""
    return df.unpivot(ids, values, var_name, value_name)


def category_grid(cells: DataFrame, row: str, col: str) -> DataFrame:
    """Every (row, col) combination of the non-NULL category values present
    in an aggregated table. The two value sets are gathered into one row and
    exploded; they hold distinct categories, not data rows. Because a set
    ignores repeats, Spark computes it straight from the two input columns
    (partial sets per task), without the aggregations behind ``cells``."""
    sets = cells.agg(F.collect_set(row).alias("__r"), F.collect_set(col).alias("__c"))
    return sets.select(F.explode("__r").alias(row), "__c").select(row, F.explode("__c").alias(col))


def fill_grid(cells: DataFrame, row: str, col: str, values: list[str]) -> DataFrame:
    """Spread an aggregated ``(row, col, values...)`` table over the full grid
    of the non-NULL row and column values it contains; absent cells get NULL
    values. The grid comes from the value sets of ``cells`` (``collect_set``
    skips NULL) and meets ``cells`` again through a NULL-safe join, which
    adds no inferred filter to the aggregated side."""
    from gambit.operators.windows import _null_safe_join

    grid = category_grid(cells, row, col)
    return _null_safe_join(grid, cells.select(row, col, *values), [row, col], how="left")


def crosstab_long(df: DataFrame, row: str, col: str, name: str = "count") -> DataFrame:
    """Contingency counts in long form over the full grid of present row and
    column values, zero cells kept; rows with a NULL key are dropped."""
    base = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    cells = base.groupBy(row, col).agg(F.count(F.lit(1)).alias(name))
    grid = fill_grid(cells, row, col, [name])
    return grid.select(row, col, F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name))


def split_explode(df: DataFrame, col: str, sep: str, out: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per ``sep``-separated token (``sep`` is literal text); NULL
    lists are dropped, tokens are not trimmed or de-duplicated."""
    out = out or col
    tokens = F.explode(F.split(F.col(col), re.escape(sep)))
    return df.where(F.col(col).isNotNull()).select(*(keep or []), tokens.alias(out))
