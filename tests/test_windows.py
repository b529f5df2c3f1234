"""Skew-aware window operators against straightforward pandas versions.

A tiny block width forces every key across many blocks, and one key holds
most rows, so the block offsets and the joins back are exercised."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from gambit.operators.windows import lag_within, rank_within, rolling_mean, running_totals, expanding_mean


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(7)
    n = 400
    keys = np.where(rng.random(n) < 0.6, "hot", rng.choice(["a", "b", "c", "d"], n))
    order = rng.permutation(np.arange(1000, 1000 + 3 * n, 3))[:n]
    vals = rng.integers(1000, 2000, n).astype(float)
    vals[rng.random(n) < 0.1] = np.nan
    pdf = pd.DataFrame({"k": keys, "o": order.astype("int64"), "v": vals})
    pdf["v"] = pdf["v"].astype("Int64")
    sdf = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "k string, o long, v int")
    return pdf.sort_values(["k", "o"]).reset_index(drop=True), sdf


def test_running_totals_match_cumulative_sums(frame):
    pdf, sdf = frame
    got = running_totals(sdf, "k", "o", ["v"], block_width=17).toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    exp_seq = pdf.groupby("k").cumcount()
    exp_cnt = pdf.groupby("k")["v"].transform(lambda s: s.notna().cumsum())
    exp_sum = pdf.groupby("k")["v"].transform(lambda s: s.fillna(0).cumsum())
    assert list(got["seq"]) == list(exp_seq)
    assert list(got["v__cnt"]) == list(exp_cnt)
    assert list(got["v__sum"]) == [int(x) for x in exp_sum]


def test_rolling_and_expanding_means(frame):
    pdf, sdf = frame
    got = expanding_mean(rolling_mean(sdf, "k", "o", "v", 5, block_width=13), "v")
    got = got.toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    vf = pdf["v"].astype(float)
    exp_roll = vf.groupby(pdf["k"]).transform(lambda s: s.rolling(5, min_periods=5).mean())
    exp_exp = vf.groupby(pdf["k"]).transform(lambda s: s.expanding().mean())
    np.testing.assert_allclose(got["rolling_5"].astype(float), exp_roll, equal_nan=True)
    np.testing.assert_allclose(got["expanding_avg"].astype(float), exp_exp, equal_nan=True)


def test_rolling_with_min_periods_one(frame):
    pdf, sdf = frame
    got = rolling_mean(sdf, "k", "o", "v", 3, min_periods=1, block_width=11).toPandas().sort_values(["k", "o"])
    exp = pdf["v"].astype(float).groupby(pdf["k"]).transform(lambda s: s.rolling(3, min_periods=1).mean())
    np.testing.assert_allclose(got["rolling_3"].astype(float).to_numpy(), exp.to_numpy(), equal_nan=True)


def test_lag_within(frame):
    pdf, sdf = frame
    got = lag_within(sdf, "k", "o", "v", block_width=19).toPandas().sort_values(["k", "o"]).reset_index(drop=True)
    exp = pdf.groupby("k")["v"].shift(1)
    assert [None if pd.isna(x) else int(x) for x in got["prev_v"]] == [None if pd.isna(x) else int(x) for x in exp]


def test_rank_within_matches_sql_rank(frame):
    pdf, sdf = frame
    got = rank_within(sdf, "k", "v", descending=True).toPandas()
    merged = got.sort_values(["k", "o"]).reset_index(drop=True)
    exp = pdf.assign(r=pdf.groupby("k")["v"].rank(method="min", ascending=False, na_option="bottom"))
    assert list(merged["rank"].astype(int)) == list(exp["r"].astype(int))


def test_global_running_sum_over_many_ranges(spark):
    rng = np.random.default_rng(5)
    vals = rng.permutation(np.arange(3000)).astype(float) / 7
    w = rng.integers(1, 5, 3000)
    sdf = spark.createDataFrame([(float(v), int(x)) for v, x in zip(vals, w)], "v double, w long")
    from gambit.operators.windows import global_running_sum

    got = global_running_sum(sdf, "v", "w", "cum", buckets=16).toPandas().sort_values("v")
    order = np.argsort(vals)
    assert list(got["cum"]) == list(np.cumsum(w[order]))
