"""Table constraints checked as Spark jobs.

Each check returns ``(table_name, constraint_name, violations)`` rows, always
present even when the count is 0, so reports from several checks union into
one table. ``enforce`` turns a report into a failure before anything is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "constraint_name", "violations"]


class ConstraintViolation(Exception):
    """Raised by ``enforce`` when a report holds a non-zero count."""


def _report(table: str, pairs: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    wide = df.agg(*[F.coalesce(agg, F.lit(0)).cast("long").alias(f"__v{i}") for i, (_, agg) in enumerate(pairs)])
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("constraint_name"), F.col(f"__v{i}").alias("violations"))
                for i, (name, _) in enumerate(pairs)
            ]
        )
    )
    return wide.select(F.lit(table).alias("table_name"), rows)


def check_not_null(df: DataFrame, cols: list[str], table: str) -> DataFrame:
    """'not_null:COL' rows: how many rows are NULL in each column (one scan)."""
    return _report(table, [(f"not_null:{c}", F.count_if(F.col(c).isNull())) for c in cols], df)


def check_conditions(df: DataFrame, conditions: dict[str, Column], table: str) -> DataFrame:
    """'check:NAME' rows: rows where the condition is false. A NULL result passes,
    as in SQL CHECK constraints."""
    return _report(
        table,
        [(f"check:{name}", F.count_if(~F.coalesce(cond, F.lit(True)))) for name, cond in conditions.items()],
        df,
    )


def check_table(df: DataFrame, key: str, not_null: list[str], conditions: dict[str, Column], table: str) -> DataFrame:
    """Not-null, primary-key and check constraints of one table in a single
    pass: rows are counted per key with partial aggregation (one row per key
    and task crosses the shuffle, so a hot key costs nothing extra), and the
    per-key counts are summed. Emits 'not_null:COL' for each of
    ``not_null``, 'primary_key:KEY' (rows whose non-NULL key occurs more
    than once) and 'check:NAME' for each condition (NULL passes)."""
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(not_null)],
        *[F.count_if(~F.coalesce(cond, F.lit(True))).alias(f"__c{i}") for i, cond in enumerate(conditions.values())],
    )
    pairs = [(f"not_null:{c}", F.sum(f"__n{i}")) for i, c in enumerate(not_null)]
    dup = F.when(F.col(key).isNotNull() & (F.col("__rows") > 1), F.col("__rows"))
    pairs.append((f"primary_key:{key}", F.sum(dup)))
    pairs += [(f"check:{name}", F.sum(f"__c{i}")) for i, name in enumerate(conditions)]
    return _report(table, pairs, per_key)


def check_primary_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """'primary_key:KEY': rows whose non-NULL key occurs in more than one row."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__k"))
    dup = per_key.agg(F.sum(F.when(F.col("__k") > 1, F.col("__k")).otherwise(0)).alias("__v"))
    return dup.select(
        F.lit(table).alias("table_name"),
        F.lit(f"primary_key:{key}").alias("constraint_name"),
        F.coalesce(F.col("__v"), F.lit(0)).cast("long").alias("violations"),
    )


def check_foreign_key(child: DataFrame, fk: str, parent: DataFrame, pk: str, table: str) -> DataFrame:
    """'foreign_key:FK': non-NULL child keys with no parent row. Rows are
    counted per key first, so a frequent key is one row in the join."""
    keys = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("__rows"))
    orphans = keys.join(parent.select(F.col(pk).alias(fk)), on=fk, how="left_anti")
    return orphans.agg(F.coalesce(F.sum("__rows"), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(f"foreign_key:{fk}").alias("constraint_name"), "violations"
    )


def check_row_count(df: DataFrame, expected: int, table: str) -> DataFrame:
    """'row_count': absolute difference between the stored and expected count."""
    return df.agg(F.abs(F.count(F.lit(1)) - F.lit(expected)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("row_count").alias("constraint_name"), "violations"
    )


def union_reports(*reports: DataFrame) -> DataFrame:
    out = reports[0].select(*REPORT_COLUMNS)
    for r in reports[1:]:
        out = out.unionByName(r.select(*REPORT_COLUMNS))
    return out


def enforce(report: DataFrame) -> None:
    """Raise ``ConstraintViolation`` listing every constraint with violations.
    The report has one row per constraint, so collecting it is bounded."""
    bad = report.where(F.col("violations") > 0).collect()
    if bad:
        detail = ", ".join(f"{r['table_name']}.{r['constraint_name']}={r['violations']}" for r in bad)
        raise ConstraintViolation(f"constraint violations: {detail}")
