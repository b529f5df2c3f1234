"""Window operators.

Two families:

* Operators over **bounded groups** (a temperature series, a small aggregate)
  use ordinary Spark windows: one partition key, one sort.
* Operators over **entity keys that can be hot** (one player may own a third
  of all games) never put a whole key into one task:

  - ``rank_within`` ranks the distinct ``(key, value)`` pairs, whose number is
    bounded by the distinct values per key, and joins the ranks back.
  - ``running_totals`` splits each key's rows into blocks of the order column
    (``order // block_width``), numbers rows and sums values inside each block
    with a window over ``(key, block)``, then adds the totals of all earlier
    blocks, computed on the small per-block table. The result is the exact
    position ``seq`` and inclusive prefix counts/sums for every row.
  - ``rolling_mean`` and ``lag_within`` read the prefix columns of the row
    ``n`` positions back through an equi-join on ``(key, seq)``, a unique key,
    so no task receives more than its share of rows.

  Prefix sums are exact for integer columns; use the bounded-group variants
  for floating columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BLOCK_WIDTH = 1 << 20


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _null_safe_join(left: DataFrame, right: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in on else F.col(c) for c in right.columns])
    cond = None
    for c in on:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in on])


def rank_within(df: DataFrame, key: str | list[str], value: str, descending: bool = True, out: str = "rank") -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY key ORDER BY value [DESC])``: 1 plus the
    number of the key's rows that sort strictly before; ties share a rank.

    The window runs over distinct ``(key, value)`` counts, so a hot key costs
    as many rows as it has distinct values, not as many as it has rows."""
    keys = _keys(key)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*keys, value, (F.coalesce(F.sum("__c").over(before), F.lit(0)) + 1).cast("int").alias(out))
    return _null_safe_join(df, ranks, keys + [value])


def top_per_group(counts: DataFrame, group: str | list[str], value: str) -> DataFrame:
    """Rows of an aggregated table whose ``value`` equals its group's maximum,
    all ties kept (rank 1)."""
    keys = _keys(group)
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return counts.withColumn("__rk", F.rank().over(w)).where("__rk = 1").drop("__rk")


def running_totals(
    df: DataFrame,
    key: str | list[str],
    order: str,
    values: list[str] = (),
    tiebreak: list[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    seq: str = "seq",
    key_rows: str | None = None,
) -> DataFrame:
    """Add ``seq`` (0-based position within the key by ``order`` then
    ``tiebreak``, a long: a hot key can pass 2^31 rows) and, for each integer column ``v`` in ``values``,
    ``v__cnt`` and ``v__sum``: the non-NULL count and sum over this row and
    all earlier rows of the key. ``order`` must be numeric. With
    ``key_rows``, also add the key's total row count under that name (taken
    from the per-block table, so filtering keys by size needs no extra pass
    over the rows)."""
    keys = _keys(key)
    values = list(values)
    block = F.floor(F.col(order) / F.lit(block_width)).cast("long")
    x = df.withColumn("__blk", block)
    inside = Window.partitionBy(*keys, "__blk").orderBy(F.col(order), *[F.col(t) for t in tiebreak])
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("__pos", F.row_number().over(inside) - 1)
    for v in values:
        x = x.withColumn(f"__c_{v}", F.count(v).over(upto)).withColumn(
            f"__s_{v}", F.coalesce(F.sum(F.col(v).cast("long")).over(upto), F.lit(0))
        )
    sizes = x.groupBy(*keys, "__blk").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(v).alias(f"__bc_{v}") for v in values],
        *[F.coalesce(F.sum(F.col(v).cast("long")), F.lit(0)).alias(f"__bs_{v}") for v in values],
    )
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("__n").over(Window.partitionBy(*keys)).alias(key_rows)] if key_rows else []
    offsets = sizes.select(
        *keys,
        "__blk",
        *extra,
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__off"),
        *[F.coalesce(F.sum(f"__bc_{v}").over(earlier), F.lit(0)).alias(f"__oc_{v}") for v in values],
        *[F.coalesce(F.sum(f"__bs_{v}").over(earlier), F.lit(0)).alias(f"__os_{v}") for v in values],
    )
    x = _null_safe_join(x, offsets, keys + ["__blk"])
    x = x.withColumn(seq, (F.col("__off") + F.col("__pos")).cast("long"))
    for v in values:
        x = x.withColumn(f"{v}__cnt", F.col(f"__oc_{v}") + F.col(f"__c_{v}")).withColumn(
            f"{v}__sum", F.col(f"__os_{v}") + F.col(f"__s_{v}")
        )
    helper = ["__blk", "__pos", "__off"] + [f"__{p}_{v}" for v in values for p in ("c", "s", "oc", "os")]
    return x.drop(*helper)


def rows_back(df: DataFrame, key: str | list[str], n: int, cols: list[str], seq: str = "seq", suffix: str = "__back") -> DataFrame:
    """Attach ``cols`` of the row ``n`` positions earlier in the same key
    (NULL when there is none), by an equi-join on the unique ``(key, seq)``."""
    keys = _keys(key)
    back = df.select(*keys, (F.col(seq) + n).alias(seq), *[F.col(c).alias(f"{c}{suffix}") for c in cols])
    return _null_safe_join(df, back, keys + [seq], how="left")


def rolling_mean(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: str,
    n: int,
    min_periods: int | None = None,
    tiebreak: list[str] = (),
    out: str | None = None,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Trailing mean of an integer column over this row and the ``n - 1``
    before it; NULL unless ``min_periods`` (default ``n``) non-NULL values are
    in the window. Also adds ``seq``. Skew-safe (see the module notes)."""
    out = out or f"rolling_{n}"
    need = n if min_periods is None else min_periods
    x = running_totals(df, key, order, [value], tiebreak, block_width)
    x = rows_back(x, key, n, [f"{value}__cnt", f"{value}__sum"])
    cnt = F.col(f"{value}__cnt") - F.coalesce(F.col(f"{value}__cnt__back"), F.lit(0))
    tot = F.col(f"{value}__sum") - F.coalesce(F.col(f"{value}__sum__back"), F.lit(0))
    return x.withColumn(out, F.when(cnt >= F.lit(max(need, 1)), tot.cast("double") / cnt)).drop(
        f"{value}__cnt__back", f"{value}__sum__back"
    )


def expanding_mean(x: DataFrame, value: str, out: str = "expanding_avg") -> DataFrame:
    """Mean of all non-NULL values so far, from ``running_totals`` columns."""
    cnt, tot = F.col(f"{value}__cnt"), F.col(f"{value}__sum")
    return x.withColumn(out, F.when(cnt > 0, tot.cast("double") / cnt))


def lag_within(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: str,
    out: str | None = None,
    tiebreak: list[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    min_key_rows: int = 0,
) -> DataFrame:
    """``LAG(value) OVER (PARTITION BY key ORDER BY order)``; skew-safe.
    Keys with fewer than ``min_key_rows`` rows are left out."""
    out = out or f"prev_{value}"
    x = running_totals(df, key, order, [], tiebreak, block_width, seq="__seq", key_rows="__rows")
    x = x.where(F.col("__rows") >= min_key_rows).drop("__rows")
    x = rows_back(x, key, 1, [value], seq="__seq")
    return x.withColumnRenamed(f"{value}__back", out).drop("__seq")


def rolling_mean_bounded(
    df: DataFrame, partition: list[str], order: list[Column], value: str, n: int, min_periods: int | None = None, out: str | None = None
) -> DataFrame:
    """Trailing ``n``-row mean inside groups that are small by nature (one
    series); NULL until ``min_periods`` (default ``n``) non-NULL values exist."""
    out = out or f"rolling_{n}"
    need = n if min_periods is None else min_periods
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(1 - n, 0)
    return df.withColumn(out, F.when(F.count(value).over(w) >= max(need, 1), F.avg(value).over(w)))


def expanding_mean_bounded(df: DataFrame, partition: list[str], order: list[Column], value: str, out: str = "expanding_avg") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(out, F.avg(value).over(w))


def sequence_number(df: DataFrame, partition: list[str], order: list[Column], out: str = "seq") -> DataFrame:
    """Zero-based position inside bounded groups."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(*partition).orderBy(*order)) - 1)


def global_running_sum(df: DataFrame, order: str, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows whose ``order`` is
    smaller or equal (``order`` unique per row, e.g. a table of distinct
    values with their counts).

    A single ordered window would move every row into one task. Instead the
    rows are cut into ``buckets`` ranges of ``order`` at approximate
    quantiles, summed with a window inside each range, and shifted by the
    totals of all earlier ranges; the per-range table has at most ``buckets``
    rows, so broadcasting it is bounded by construction."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(order, probs, 10000).alias("__b"))
    x = df.withColumn("__one", F.lit(1)).join(F.broadcast(bounds.withColumn("__one", F.lit(1))), "__one").drop("__one")
    x = x.withColumn("__bucket", F.size(F.filter("__b", lambda b: b < F.col(order)))).drop("__b")
    inside = Window.partitionBy("__bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumn("__in", F.sum(value).over(inside))
    totals = x.groupBy("__bucket").agg(F.sum(value).alias("__t"))
    before = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"))
    x = x.join(F.broadcast(offsets), "__bucket")
    return x.withColumn(out, F.col("__off") + F.col("__in")).drop("__bucket", "__in", "__off")
