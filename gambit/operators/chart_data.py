"""Tables behind charts: histograms, box plots, weighted scatter points and
sign splits. Drawing is left to the caller."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gambit.operators.relational import attach


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def histogram(
    df: DataFrame,
    measures: dict[str, Column | str],
    bins: int,
    name_col: str = "measure",
    with_center: bool = False,
) -> DataFrame:
    """Equal-width histograms from each measure's min to max.

    With ``lo, hi`` the non-NULL min and max (``lo - 0.5, hi + 0.5`` when
    equal) and ``w = (hi - lo) / bins``, bin ``i`` covers
    ``[lo + (i-1)w, lo + iw)`` and the last bin also holds ``hi``. Every bin
    is returned, empty ones with count 0; a measure without values has no
    rows. With ``with_center`` the measure's mean and median repeat on each
    row. Values are stacked into ``(measure, x)`` rows in one scan; min/max
    (and the centre) come from one aggregation per measure and every bin
    index is computed row-wise before a single count aggregation."""
    names = list(measures)
    long = df.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("__m"), _col(measures[n]).cast("double").alias("__x")) for n in names]))
    ).where(F.col("__x").isNotNull())
    stat_aggs = [F.min("__x").alias("__lo0"), F.max("__x").alias("__hi0")]
    if with_center:
        stat_aggs += [F.avg("__x").alias("mean"), F.percentile("__x", 0.5).alias("median")]
    stats = long.groupBy("__m").agg(*stat_aggs)
    same = F.col("__lo0") == F.col("__hi0")
    stats = stats.select(
        "*",
        F.when(same, F.col("__lo0") - 0.5).otherwise(F.col("__lo0")).alias("__lo"),
        F.when(same, F.col("__hi0") + 0.5).otherwise(F.col("__hi0")).alias("__hi"),
    )
    idx = F.floor(F.lit(float(bins)) * (F.col("__x") - F.col("__lo")) / (F.col("__hi") - F.col("__lo"))) + 1
    # all bounds travel as one row, so no measure's values meet in one task
    entry = F.struct("__m", F.struct("__lo", "__hi"))
    bounds = stats.agg(F.map_from_entries(F.collect_list(entry)).alias("__bounds"))
    counts = (
        attach(long, bounds)
        .select("__m", "__x", F.col("__bounds")[F.col("__m")].alias("__b"))
        .select("__m", "__x", "__b.__lo", "__b.__hi")
        .select("__m", F.least(F.greatest(idx, F.lit(1)), F.lit(bins)).cast("int").alias("bin"))
        .groupBy("__m", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = (F.col("__hi") - F.col("__lo")) / bins
    grid = stats.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    ).select(
        "*",
        (F.col("__lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("__lo") + F.col("bin") * w).alias("bin_hi"),
    )
    out = grid.join(counts, ["__m", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    extra = ["mean", "median"] if with_center else []
    return out.select(F.col("__m").alias(name_col), "bin", "bin_lo", "bin_hi", "count", *extra)


def box_summary(df: DataFrame, value: str, by: str) -> DataFrame:
    """Box-plot figures per group over non-NULL values: n, q1, median, q3
    (linear interpolation), whiskers at the furthest values within 1.5 IQR
    of the quartiles, and the number of values outside the whiskers.
    The rows are first reduced to distinct values with counts; quartiles and
    whiskers come from that small table. A value outside the whiskers is exactly a value outside the
    fences, so whiskers and outliers share one aggregation."""
    v = F.col(value)
    base = df.where(v.isNotNull() & F.col(by).isNotNull()).groupBy(by, v.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    q = base.groupBy(by).agg(
        F.sum("__n").alias("n"), F.percentile("__v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("__n")).alias("__q")
    )
    q = q.select(by, "n", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(by, (F.col("q1") - 1.5 * iqr).alias("__lo"), (F.col("q3") + 1.5 * iqr).alias("__hi"))
    inside = (F.col("__v") >= F.col("__lo")) & (F.col("__v") <= F.col("__hi"))
    wh = (
        base.join(fences, by)
        .groupBy(by)
        .agg(
            F.min(F.when(inside, F.col("__v"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("__v"))).alias("whisker_high"),
            F.sum(F.when(inside, 0).otherwise(F.col("__n"))).alias("n_outliers"),
        )
    )
    return q.join(wh, by).select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def scatter_points(df: DataFrame, x: str, y: str, name: str = "games") -> DataFrame:
    """Distinct (x, y) points with their multiplicity as a weight, NULLs dropped."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(x, y).agg(F.count(F.lit(1)).alias(name))
