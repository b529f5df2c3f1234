"""Statistical tests and intervals against published table values and
direct computations on small samples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.operators.inference import (
    bootstrap_mean_diff,
    chi2_upper_p,
    chi_square_test,
    mann_whitney_u,
    mean_diff_ci,
    normal_two_sided_p,
    t_quantile,
    t_two_sided_p,
    two_sample_moments,
    welch_and_cohen,
)
from gambit.operators.reshape import crosstab_long


def one(spark, col):
    return spark.range(1).select(col.alias("x")).first()["x"]


def test_distribution_functions(spark):
    # Student t with 10 dof: t = 2.228139 leaves 5% in two tails
    assert one(spark, t_two_sided_p("2.228139D", "10D")) == pytest.approx(0.05, abs=1e-6)
    assert one(spark, t_quantile(0.975, "10D")) == pytest.approx(2.228139, abs=1e-6)
    assert one(spark, t_quantile(0.975, "1D")) == pytest.approx(12.706205, abs=1e-5)
    # chi-square with 4 dof has the closed form exp(-x/2) * (1 + x/2)
    assert one(spark, chi2_upper_p("7.0D", "4")) == pytest.approx(math.exp(-3.5) * 4.5, rel=1e-9)
    assert one(spark, normal_two_sided_p("1.959964D")) == pytest.approx(0.05, abs=1e-6)
    assert one(spark, normal_two_sided_p("-3.0D")) == 1.0


@pytest.fixture(scope="module")
def samples(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(10, 60, 80)
    b = rng.integers(5, 55, 50)
    rows = [(True, int(x)) for x in a] + [(False, int(x)) for x in b] + [(None, 7), (True, None)]
    return a, b, spark.createDataFrame(rows, "g boolean, v int")


def test_welch_and_cohen(spark, samples):
    a, b, df = samples
    r = welch_and_cohen(two_sample_moments(df, "v", F.col("g"), ~F.col("g"))).first()
    v1, v2 = a.var(ddof=1), b.var(ddof=1)
    se2 = v1 / len(a) + v2 / len(b)
    assert r["welch_t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(se2))
    dof = se2**2 / ((v1 / len(a)) ** 2 / (len(a) - 1) + (v2 / len(b)) ** 2 / (len(b) - 1))
    assert r["welch_df"] == pytest.approx(dof)
    assert r["cohens_d"] == pytest.approx((a.mean() - b.mean()) / math.sqrt((v1 + v2) / 2))
    assert 0 < r["welch_p"] < 1


def test_mann_whitney_against_pair_count(spark, samples):
    a, b, df = samples
    r = mann_whitney_u(df, "v", F.col("g"), ~F.col("g")).first()
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    assert r["mw_u"] == pytest.approx(u)
    pooled = np.concatenate([a, b])
    _, counts = np.unique(pooled, return_counts=True)
    n1, n2, n = len(a), len(b), len(pooled)
    var = n1 * n2 / 12 * ((n + 1) - (counts**3 - counts).sum() / (n * (n - 1)))
    z = (abs(u - n1 * n2 / 2) - 0.5) / math.sqrt(var)
    assert r["mw_p"] == pytest.approx(min(1.0, math.erfc(z / math.sqrt(2))), rel=1e-9)


def test_parametric_interval(spark, samples):
    a, b, df = samples
    r = mean_diff_ci(two_sample_moments(df, "v", F.col("g"), ~F.col("g"))).first()
    assert r["df"] == min(len(a), len(b)) - 1
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    assert r["se"] == pytest.approx(se)
    assert r["lo"] == pytest.approx(r["diff"] - r["t_crit"] * se)
    assert 2.0 < r["t_crit"] < 2.02


def test_bootstrap_is_seeded_bounded_and_partition_independent(spark):
    rng = np.random.default_rng(11)
    a = rng.integers(1, 200, 4000)
    b = rng.integers(1, 190, 1500)
    df = spark.createDataFrame([(True, int(x)) for x in a] + [(False, int(x)) for x in b], "g boolean, v int")
    first = bootstrap_mean_diff(df, "v", F.col("g"), ~F.col("g"), n_boot=1000, seed=42).first()
    again = bootstrap_mean_diff(df.repartition(5), "v", F.col("g"), ~F.col("g"), n_boot=1000, seed=42).first()
    assert (first["lo"], first["hi"]) == (again["lo"], again["hi"])
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    diff = a.mean() - b.mean()
    assert first["diff"] == pytest.approx(diff)
    assert abs(first["lo"] - (diff - 1.959964 * se)) < 0.25 * se
    assert abs(first["hi"] - (diff + 1.959964 * se)) < 0.25 * se
    other = bootstrap_mean_diff(df, "v", F.col("g"), ~F.col("g"), n_boot=1000, seed=7).first()
    assert (other["lo"], other["hi"]) != (first["lo"], first["hi"])


def test_chi_square_with_yates_and_zero_cell(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 20 + [("y", "p")] * 30
    cells = crosstab_long(spark.createDataFrame(rows, "r string, c string"), "r", "c", "n")
    assert {(r["r"], r["c"]): r["n"] for r in cells.collect()}[("y", "q")] == 0
    r = chi_square_test(cells, "r", "c", "n").first()
    obs = np.array([[10, 20], [30, 0]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dev = np.abs(obs - exp)
    dev = dev - np.minimum(0.5, dev)
    stat = (dev**2 / exp).sum()
    assert (r["n"], r["dof"]) == (60, 1)
    assert r["statistic"] == pytest.approx(stat)
    assert r["p_value"] == pytest.approx(math.erfc(math.sqrt(stat / 2)), rel=1e-9)
