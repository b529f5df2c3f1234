"""Relational helpers: role stacking, group-size filters, shares, keyed
first/last, arg-extremes, modes and deterministic top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def stack_roles(df: DataFrame, roles: dict[str, dict[str, Column | str]], role_col: str = "role") -> DataFrame:
    """Union-all of several projections of the same rows, in one scan.

    ``roles`` maps a role label to ``{output column: expression}``; every role
    must produce the same output columns. Each input row yields one output row
    per role (``inline`` over an array of structs), keeping duplicates.
    """
    structs = []
    for label, cols in roles.items():
        fields = [F.lit(label).alias(role_col)] + [
            (F.col(e) if isinstance(e, str) else e).alias(name) for name, e in cols.items()
        ]
        structs.append(F.struct(*fields))
    return df.select(F.inline(F.array(*structs)))


def filter_by_group_size(df: DataFrame, key: str | list[str], min_rows: int) -> DataFrame:
    """Rows whose key occurs at least ``min_rows`` times (a semi join against
    the per-key counts, which are partially aggregated before the shuffle)."""
    keys = [key] if isinstance(key, str) else key
    big = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") >= min_rows).select(*keys)
    return df.join(big, on=keys, how="left_semi")


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global ``agg``) to every row.

    The row is broadcast through an equi-join on a constant key; its size is
    one row by construction. Unlike a scalar subquery it stays in the same
    plan, so a shuffle both sides share (the input of ``df`` and of the
    aggregate) runs once and is reused."""
    return df.withColumn("__one", F.lit(1)).join(F.broadcast(one_row.withColumn("__one", F.lit(1))), "__one").drop("__one")


def share_of_total(df: DataFrame, count_col: str, out: str = "pct") -> DataFrame:
    """Add ``100 * count / sum(count)``, the total attached as one row."""
    with_total = attach(df, df.agg(F.sum(count_col).alias("__total")))
    return with_total.withColumn(out, F.col(count_col).cast("double") * 100 / F.col("__total")).drop("__total")


def aligned_add(left: DataFrame, right: DataFrame, key: str, value: str, out: str | None = None) -> DataFrame:
    """Add two keyed values, an absent key counting as 0 (full outer join)."""
    out = out or value
    return left.select(key, F.col(value).alias("__l")).join(
        right.select(key, F.col(value).alias("__r")), on=key, how="full"
    ).select(key, (F.coalesce("__l", F.lit(0)) + F.coalesce("__r", F.lit(0))).alias(out))


def last_per_key(df: DataFrame, key: str, value: str, order: Column | str) -> DataFrame:
    """Last non-NULL ``value`` per key in ``order`` (partial aggregation, no sort)."""
    return df.where(F.col(value).isNotNull()).groupBy(key).agg(F.max_by(value, order).alias(value))


def first_row_per_key(df: DataFrame, key: str, order: Column | str, cols: list[str]) -> DataFrame:
    """The whole first row per key in ``order``: ``min_by`` over a struct, one
    aggregation, partial before the shuffle."""
    picked = df.groupBy(key).agg(F.min_by(F.struct(*cols), order).alias("__r"))
    return picked.select(key, *[F.col(f"__r.{c}").alias(c) for c in cols])


def arg_extreme(df: DataFrame, col: str, largest: bool = False, tiebreak: list[str] | None = None) -> DataFrame:
    """The row at the minimum (or maximum) non-NULL ``col``; ``tiebreak``
    columns decide ties. Top-1 runs as a per-partition take, not a sort."""
    order = [F.col(col).desc() if largest else F.col(col).asc()] + [F.col(t).asc() for t in (tiebreak or [])]
    return df.where(F.col(col).isNotNull()).orderBy(*order).limit(1)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """First ``k`` rows by ``order`` (give a full tie-break for determinism)."""
    return df.orderBy(*order).limit(k)


def mode_with_count(df: DataFrame, by: list[str], col: str, name: str = "count") -> DataFrame:
    """Most frequent non-NULL ``col`` per ``by`` group with its count; ties go to
    the smaller value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(*by, col).agg(F.count(F.lit(1)).alias(name))
    # max of (count, -value) is not expressible for strings, so rank the
    # per-value counts (one row per distinct value, not per input row)
    w = Window.partitionBy(*by).orderBy(F.col(name).desc(), F.col(col).asc())
    return counts.withColumn("__r", F.row_number().over(w)).where("__r = 1").drop("__r")


def conditional_rate(df: DataFrame, predicate: Column, by: list[str] | None = None, name: str = "rate") -> DataFrame:
    """Count of rows, count meeting ``predicate`` and their percentage."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(predicate, F.lit(False))).alias("hits"),
    ]
    out = df.groupBy(*(by or [])).agg(*aggs)
    return out.withColumn(name, F.when(F.col("rows") > 0, F.col("hits").cast("double") * 100 / F.col("rows")))
