"""Two-sample tests, effect sizes, confidence intervals and the chi-square
test of independence.

Executors reduce the rows to sufficient statistics (moments, counts per
distinct value, cell counts or per-replicate sums) and the closing formulas
are projections over those few rows; samples never reach the driver.
Distribution functions come from the Apache Commons Math library that ships
with Spark, called through ``try_reflect``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.operators.windows import global_running_sum

_BETA = "'org.apache.commons.math3.special.Beta', 'regularizedBeta'"
_GAMMA = "'org.apache.commons.math3.special.Gamma', 'regularizedGammaQ'"
_ERF = "'org.apache.commons.math3.special.Erf', 'erfc'"


def _sql(c: Column | str) -> Column:
    return F.expr(c) if isinstance(c, str) else c


def t_two_sided_p(t: str, df: str) -> Column:
    """Two-sided Student t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    return F.expr(
        f"CAST(try_reflect({_BETA}, CAST({df} / ({df} + {t} * {t}) AS DOUBLE), "
        f"CAST({df} / 2 AS DOUBLE), 0.5D) AS DOUBLE)"
    )


def chi2_upper_p(x: str, dof: str) -> Column:
    """Upper tail of chi-square: Q(dof/2, x/2)."""
    return F.expr(f"CAST(try_reflect({_GAMMA}, CAST({dof} / 2 AS DOUBLE), CAST({x} / 2 AS DOUBLE)) AS DOUBLE)")


def normal_two_sided_p(z: str) -> Column:
    """2 * (1 - Phi(z)) = erfc(z / sqrt 2), capped at 1."""
    return F.expr(f"least(1.0D, CAST(try_reflect({_ERF}, CAST({z} / sqrt(2.0D) AS DOUBLE)) AS DOUBLE))")


def t_quantile(p: float, df: str, steps: int = 64) -> Column:
    """Student t quantile for ``p`` in (0.5, 1) by bisection on the CDF over
    [0, 10^4], evaluated inside one SQL expression."""
    cdf = (
        f"1.0D - 0.5D * CAST(try_reflect({_BETA}, CAST({df} / ({df} + m * m) AS DOUBLE), "
        f"CAST({df} / 2 AS DOUBLE), 0.5D) AS DOUBLE)"
    )
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0.0D, 'hi', 10000.0D), "
        f"(acc, i) -> transform(array((acc.lo + acc.hi) / 2), m -> "
        f"if({cdf} < {p}D, named_struct('lo', m, 'hi', acc.hi), named_struct('lo', acc.lo, 'hi', m)))[0], "
        f"acc -> (acc.lo + acc.hi) / 2)"
    )


def two_sample_moments(df: DataFrame, value: str, in_first: Column, in_second: Column) -> DataFrame:
    """One row: n1, n2, mean1, mean2, var1, var2 over non-NULL values of each
    sample (one aggregation)."""
    v = F.col(value).cast("double")
    first = F.coalesce(in_first, F.lit(False))
    second = F.coalesce(in_second, F.lit(False))
    a = F.when(first, v)
    b = F.when(second, v)
    # the same row filter as the rank and bootstrap paths, so plans that
    # combine them share one computation of the input
    return df.where(F.col(value).isNotNull() & (first | second)).agg(
        F.count(a).alias("n1"),
        F.count(b).alias("n2"),
        F.avg(a).alias("mean1"),
        F.avg(b).alias("mean2"),
        F.var_samp(a).alias("var1"),
        F.var_samp(b).alias("var2"),
    )


def welch_and_cohen(moments: DataFrame) -> DataFrame:
    """Welch t, Welch-Satterthwaite df, two-sided p and Cohen's d
    (``(m1 - m2) / sqrt((v1 + v2) / 2)``, variances not size-weighted)."""
    m = moments.withColumn("__se2", F.col("var1") / F.col("n1") + F.col("var2") / F.col("n2"))
    m = m.withColumn("welch_t", F.when(F.col("__se2") > 0, (F.col("mean1") - F.col("mean2")) / F.sqrt("__se2")))
    dfree = F.col("__se2") ** 2 / (
        (F.col("var1") / F.col("n1")) ** 2 / (F.col("n1") - 1) + (F.col("var2") / F.col("n2")) ** 2 / (F.col("n2") - 1)
    )
    m = m.withColumn("welch_df", F.when(F.col("__se2") > 0, dfree))
    m = m.withColumn("welch_p", t_two_sided_p("welch_t", "welch_df"))
    pooled = F.sqrt((F.col("var1") + F.col("var2")) / 2)
    return m.withColumn("cohens_d", F.when(pooled > 0, (F.col("mean1") - F.col("mean2")) / pooled)).drop("__se2")


def cohens_d(moments: DataFrame) -> Column:
    pooled = F.sqrt((F.col("var1") + F.col("var2")) / 2)
    return F.when(pooled > 0, (F.col("mean1") - F.col("mean2")) / pooled)


def mann_whitney_u(df: DataFrame, value: str, in_first: Column, in_second: Column) -> DataFrame:
    """Two-sided Mann-Whitney U with mid-ranks, tie-corrected variance and a
    0.5 continuity correction (normal approximation): one row ``mw_u, mw_p``.

    Rows are first reduced to counts per distinct value; mid-ranks come from a
    running sum over those distinct values, computed in value ranges (see
    ``global_running_sum``), so no task holds all distinct values."""
    v = F.col(value)
    first = F.coalesce(in_first, F.lit(False))
    second = F.coalesce(in_second, F.lit(False))
    counts = (
        df.where(v.isNotNull() & (first | second))
        .groupBy(v.alias("__v"))
        .agg(F.count(F.lit(1)).cast("double").alias("t"), F.count_if(first).cast("double").alias("a"))
    )
    ranked = global_running_sum(counts, "__v", "t", "__cum")
    ranked = ranked.withColumn("midrank", F.col("__cum") - (F.col("t") - 1) / 2)
    s = ranked.agg(
        F.sum(F.col("a") * F.col("midrank")).alias("r1"),
        F.sum("a").alias("n1"),
        F.sum("t").alias("nn"),
        F.sum(F.col("t") ** 3 - F.col("t")).alias("tie"),
    )
    s = s.withColumn("n2", F.col("nn") - F.col("n1"))
    s = s.withColumn("mw_u", F.col("r1") - F.col("n1") * (F.col("n1") + 1) / 2)
    var = F.col("n1") * F.col("n2") / 12 * ((F.col("nn") + 1) - F.col("tie") / (F.col("nn") * (F.col("nn") - 1)))
    s = s.withColumn("__z", F.when(var > 0, (F.abs(F.col("mw_u") - F.col("n1") * F.col("n2") / 2) - 0.5) / F.sqrt(var)))
    return s.select("mw_u", normal_two_sided_p("__z").alias("mw_p"))


def rank_sum_counts(most: int) -> np.ndarray:
    """``[m, n, u]``: in how many ways m of m + n different values can be chosen
    so that u pairs have the chosen value above. Either the highest value is
    chosen, above all n others, or it is not."""
    ways = np.zeros((most + 1, most + 1, most * most + 1), np.int64)
    ways[0, :, 0] = ways[:, 0, 0] = 1
    for m in range(1, most + 1):
        for n in range(1, most + 1):
            ways[m, n] = ways[m, n - 1]
            ways[m, n, n:] += ways[m - 1, n, : ways.shape[2] - n]
    return ways


def rank_sum_by_group(df: DataFrame, group: str, value: str, in_first: Column, exact_upto: int = 12) -> DataFrame:
    """``group, n1, n2, mean1, mean2, u, p_value`` for every group with a value in
    both samples: a two-sided rank-sum test of the rows with ``in_first`` against
    the others. ``u`` counts the pairs where the first sample is higher, equal
    ones by half.

    Without equal values and with at most ``exact_upto`` in each sample, p is
    exact: the share of all divisions that lie as far from the middle. Else it
    comes from the normal approximation with tie-corrected variance and
    continuity correction, and is 1 if all values are equal. Missing values
    (NULL, NaN) and rows with NULL ``in_first`` take no part."""
    x = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double")).alias("x")
    counts = df.select(group, x, in_first.alias("first")).dropna(subset=["x", "first"]).groupBy(group, "x")
    counts = counts.agg(F.count_if("first").alias("a"), F.count_if(~F.col("first")).alias("b"))
    lower = F.sum("b").over(Window.partitionBy(group).orderBy("x")) - F.col("b")
    a, b, t = F.col("a"), F.col("b"), F.col("a") + F.col("b")
    sums = counts.withColumn("lower", lower).groupBy(group).agg(
        F.sum("a").alias("n1"),
        F.sum("b").alias("n2"),
        (F.sum(a * F.col("x")) / F.sum("a")).alias("mean1"),
        (F.sum(b * F.col("x")) / F.sum("b")).alias("mean2"),
        F.sum(a * (F.col("lower") + b / 2)).alias("u"),
        F.sum((t * t * t - t).cast("double")).alias("tie"),
    )
    sums = sums.where("n1 > 0 and n2 > 0")

    ways, exact = rank_sum_counts(exact_upto), []
    for m, n in np.ndindex(exact_upto, exact_upto):
        own = ways[m + 1, n + 1, : (m + 1) * (n + 1) + 1]
        upto = np.cumsum(own)
        far = [float(min(1.0, 2 * upto[min(u, len(own) - 1 - u)] / upto[-1])) for u in range(len(own))]
        exact.append((m + 1, n + 1, far))
    table = df.sparkSession.createDataFrame(exact, "n1 long, n2 long, exact array<double>")
    total = F.col("n1") + F.col("n2")
    pairs = F.col("n1") * F.col("n2")
    variance = pairs / 12 * (total + 1 - F.col("tie") / (total * (total - 1)))
    z = F.when(variance > 0, (F.abs(F.col("u") - pairs / 2) - 0.5) / F.sqrt(variance))
    judged = sums.join(F.broadcast(table), ["n1", "n2"], "left").withColumn("z", z)
    p = F.when((F.col("tie") == 0) & F.col("exact").isNotNull(), F.get("exact", F.col("u").cast("int")))
    p = p.when(F.col("z").isNull(), 1.0).otherwise(normal_two_sided_p("z"))
    return judged.select(group, "n1", "n2", "mean1", "mean2", "u", p.alias("p_value"))


def false_discovery_adjusted(df: DataFrame, p: str, out: str) -> DataFrame:
    """Add ``out``: the smallest q * m / k over all p-values q from the row's own
    up, with m rows in all and k rows up to q. Rows are reduced to the different
    p-values first; these are ordered in one task."""
    counts = df.groupBy(p).agg(F.count(F.lit(1)).alias("__c"))
    order = Window.orderBy(p)
    ranked = counts.select(p, F.sum("__c").over(order).alias("__k"), F.sum("__c").over(Window.partitionBy()).alias("__m"))
    above = order.rowsBetween(0, Window.unboundedFollowing)
    return df.join(ranked.select(p, F.min(F.col(p) * F.col("__m") / F.col("__k")).over(above).alias(out)), p)


def mean_diff_ci(moments: DataFrame, confidence: float = 0.95) -> DataFrame:
    """``diff ± t_crit * se`` with ``se = sqrt(v1/n1 + v2/n2)`` and
    ``min(n1, n2) - 1`` degrees of freedom: diff, se, df, t_crit, lo, hi."""
    m = moments.select(
        (F.col("mean1") - F.col("mean2")).alias("diff"),
        F.sqrt(F.col("var1") / F.col("n1") + F.col("var2") / F.col("n2")).alias("se"),
        (F.least("n1", "n2") - 1).cast("long").alias("df"),
    )
    m = m.withColumn("t_crit", F.when(F.col("df") > 0, t_quantile((1 + confidence) / 2, "CAST(df AS DOUBLE)")))
    return m.withColumn("lo", F.col("diff") - F.col("t_crit") * F.col("se")).withColumn(
        "hi", F.col("diff") + F.col("t_crit") * F.col("se")
    )


_REPLICATE_SCHEMA = "grp int, replicate int, sw double, swv double"


def _poisson_replicates(n_boot: int, seed: int):
    """Per-partition generator of replicate weight sums. It refers only to
    numpy and pandas, so Python workers can run it without this package."""

    def draw(batches):
        sums: dict[int, list[np.ndarray]] = {}
        for pdf in batches:
            for g, v, f in zip(pdf["grp"].to_numpy(), pdf["v"].to_numpy(), pdf["f"].to_numpy()):
                value_bits = int(np.float64(v).view(np.uint64))
                rng = np.random.default_rng([seed, int(g), value_bits])
                w = rng.poisson(float(f), n_boot).astype(np.float64)
                acc = sums.setdefault(int(g), [np.zeros(n_boot), np.zeros(n_boot)])
                acc[0] += w
                acc[1] += w * float(v)
        for g, (sw, swv) in sums.items():
            yield pd.DataFrame(
                {"grp": np.full(n_boot, g, dtype=np.int32), "replicate": np.arange(n_boot, dtype=np.int32), "sw": sw, "swv": swv}
            )

    return draw


def bootstrap_mean_diff(
    df: DataFrame,
    value: str,
    in_first: Column,
    in_second: Column,
    n_boot: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Percentile bootstrap interval of ``mean(first) - mean(second)``.

    Poisson bootstrap: in every replicate each row is drawn a Poisson(1)
    number of times, independently. The rows sharing a value then carry a
    Poisson(f) total weight (f = how often the value occurs), so the weights
    are drawn per distinct value, seeded by (seed, sample, value), which makes
    the result independent of partitioning and its cost independent of the row
    count. Each partition emits per-replicate partial sums that Spark adds up;
    a replicate with zero weight in a sample is dropped. One row:
    ``diff, lo, hi, n_boot``.
    """
    v = F.col(value).cast("double")
    first = F.coalesce(in_first, F.lit(False))
    second = F.coalesce(in_second, F.lit(False))
    base = df.where(v.isNotNull() & (first | second)).select(
        F.when(first, 1).otherwise(2).alias("grp"), v.alias("v")
    )
    freq = base.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("f"))
    parts = freq.mapInPandas(_poisson_replicates(n_boot, seed), _REPLICATE_SCHEMA)
    sums = parts.groupBy("replicate").agg(
        F.sum(F.when(F.col("grp") == 1, F.col("sw"))).alias("sw1"),
        F.sum(F.when(F.col("grp") == 1, F.col("swv"))).alias("swv1"),
        F.sum(F.when(F.col("grp") == 2, F.col("sw"))).alias("sw2"),
        F.sum(F.when(F.col("grp") == 2, F.col("swv"))).alias("swv2"),
    )
    diffs = sums.where((F.col("sw1") > 0) & (F.col("sw2") > 0)).select(
        (F.col("swv1") / F.col("sw1") - F.col("swv2") / F.col("sw2")).alias("d")
    )
    alpha = 1 - confidence
    interval = diffs.agg(F.percentile("d", F.array(F.lit(alpha / 2), F.lit(1 - alpha / 2))).alias("__q"))
    point = base.agg(
        (F.avg(F.when(F.col("grp") == 1, F.col("v"))) - F.avg(F.when(F.col("grp") == 2, F.col("v")))).alias("diff")
    )
    from gambit.operators.relational import attach

    return attach(point, interval).select(
        "diff",
        F.col("__q")[0].alias("lo"),
        F.col("__q")[1].alias("hi"),
        F.lit(n_boot).cast("int").alias("n_boot"),
    )


def chi_square_test(cells: DataFrame, row: str, col: str, count: str = "observed") -> DataFrame:
    """Chi-square test of independence over a long contingency table that
    already holds every (row, col) cell, zero cells included (see
    ``gambit.operators.reshape.crosstab_long``). Yates' correction applies
    when dof is 1. One row: n, dof, statistic, p_value."""
    whole = Window.partitionBy()
    t = cells.select(
        F.col(row),
        F.col(col),
        F.col(count).cast("double").alias("o"),
        F.sum(count).over(Window.partitionBy(row)).cast("double").alias("rt"),
        F.sum(count).over(Window.partitionBy(col)).cast("double").alias("ct"),
        F.sum(count).over(whole).cast("double").alias("nn"),
        F.size(F.collect_set(row).over(whole)).alias("nr"),
        F.size(F.collect_set(col).over(whole)).alias("nc"),
    )
    t = t.withColumn("e", F.col("rt") * F.col("ct") / F.col("nn"))
    t = t.withColumn("dof", ((F.col("nr") - 1) * (F.col("nc") - 1)).cast("int"))
    dev = F.abs(F.col("o") - F.col("e"))
    dev = F.when(F.col("dof") == 1, dev - F.least(F.lit(0.5), dev)).otherwise(dev)
    t = t.withColumn("term", F.when(F.col("e") > 0, dev * dev / F.col("e")).otherwise(0.0))
    s = t.groupBy().agg(
        F.max("nn").cast("long").alias("n"), F.max("dof").alias("dof"), F.sum("term").alias("statistic")
    )
    s = s.withColumn("statistic", F.when(F.col("dof") > 0, F.col("statistic")).otherwise(0.0))
    return s.withColumn("p_value", F.when(F.col("dof") > 0, chi2_upper_p("statistic", "dof")).otherwise(1.0))
