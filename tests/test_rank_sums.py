"""Rank-sum tests per group against counting every division by hand."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.operators.inference import false_discovery_adjusted, rank_sum_by_group, rank_sum_counts
from tests.conftest import data_dir


def wins(first, others):
    return sum((a > b) + (a == b) / 2 for a in first for b in others)


def share_as_far(first, others):
    values, middle = first + others, len(first) * len(others) / 2
    own = abs(wins(first, others) - middle)
    divisions = [set(c) for c in itertools.combinations(range(len(values)), len(first))]
    far = [abs(wins([values[i] for i in c], [v for i, v in enumerate(values) if i not in c]) - middle) >= own for c in divisions]
    return sum(far) / len(far)


def test_known_counts():
    assert rank_sum_counts(3)[2, 2, :5].tolist() == [1, 1, 2, 1, 1]
    assert rank_sum_counts(8)[8, 8].sum() == math.comb(16, 8)


def test_small_samples_are_exact(spark):
    draw = np.random.default_rng(1)
    groups = {f"g{i}": draw.permutation(100)[: m + n].astype(float).tolist() for i, (m, n) in enumerate([(1, 1), (2, 3), (5, 4), (6, 2), (8, 8)])}
    sizes = dict(zip(groups, [1, 2, 5, 6, 8]))
    rows = [(g, v, i < sizes[g]) for g, own in groups.items() for i, v in enumerate(own)]
    rows += [("tied", v, i < 2) for i, v in enumerate([1.0, 2.0, 2.0, 3.0, 4.0])] + [("same", 1.0, True), ("same", 1.0, False)]
    rows += [("one side", 1.0, True), ("g0", None, True), ("g0", float("nan"), False), ("g0", 5.0, None)]
    df = spark.createDataFrame(rows, "g string, v double, first boolean")
    got = {r["g"]: r for r in rank_sum_by_group(df, "g", "v", F.col("first")).collect()}
    assert got.keys() == {*groups, "tied", "same"}
    for g, own in groups.items():
        first, others = own[: sizes[g]], own[sizes[g] :]
        assert (got[g]["n1"], got[g]["n2"], got[g]["u"]) == (len(first), len(others), wins(first, others))
        assert got[g]["p_value"] == pytest.approx(share_as_far(first, others)), g
    # by hand: u = 0.5, variance 6 / 12 * (6 - 6 / 20) = 2.85
    z = (abs(0.5 - 3) - 0.5) / math.sqrt(2.85)
    assert got["tied"]["u"] == 0.5 and got["tied"]["p_value"] == pytest.approx(math.erfc(z / math.sqrt(2)))
    assert got["same"]["p_value"] == 1.0


def test_adjusted_for_many_tests(spark):
    # by hand: 0.01 * 5 / 1, then 0.04 * 5 / 4 for the three ranks up to 4, then 0.5
    df = spark.createDataFrame([(0.01,), (0.03,), (0.04,), (0.04,), (0.5,)], "p double")
    got = sorted((r["p"], round(r["q"], 9)) for r in false_discovery_adjusted(df, "p", "q").collect())
    assert got == [(0.01, 0.05), (0.03, 0.05), (0.04, 0.05), (0.04, 0.05), (0.5, 0.5)]
