"""Queries without a reference statement, checked against direct pandas and
NumPy computations over the same tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from gambit.plans import explore, table_quality
from gambit.sources.tables import PROJECT_TABLES
from tests.conftest import data_dir

FOLDER = "sf0.01"


def table(name: str, folder: str = FOLDER) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(folder), f"{name}.parquet"))


@pytest.fixture(scope="module")
def games():
    return table("games_raw").drop_duplicates()


def test_rated_length_tests_and_interval(spark, games):
    a = games.loc[games["rated"].eq(True), "turns"].dropna().to_numpy(float)
    b = games.loc[games["rated"].eq(False), "turns"].dropna().to_numpy(float)
    r = explore.rated_length_tests(spark, data_dir(FOLDER)).first()
    assert (r["n1"], r["n2"]) == (len(a), len(b))
    se2 = a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)
    assert r["welch_t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(se2))
    ranks = pd.Series(np.concatenate([a, b])).rank(method="average").to_numpy()
    assert r["mw_u"] == pytest.approx(ranks[: len(a)].sum() - len(a) * (len(a) + 1) / 2)
    ci = explore.rated_length_ci(spark, data_dir(FOLDER)).first()
    assert ci["diff"] == pytest.approx(a.mean() - b.mean())
    assert ci["df"] == min(len(a), len(b)) - 1
    assert ci["hi"] - ci["lo"] == pytest.approx(2 * ci["t_crit"] * math.sqrt(se2))


def test_rated_length_bootstrap_bounds(spark, games):
    a = games.loc[games["rated"].eq(True), "turns"].dropna().to_numpy(float)
    b = games.loc[games["rated"].eq(False), "turns"].dropna().to_numpy(float)
    se = math.sqrt(a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b))
    diff = a.mean() - b.mean()
    r = explore.rated_length_bootstrap(spark, data_dir(FOLDER)).first()
    assert r["n_boot"] == 1000 and r["diff"] == pytest.approx(diff)
    assert r["lo"] < diff < r["hi"]
    assert abs(r["lo"] - (diff - 1.959964 * se)) <= 0.25 * se
    assert abs(r["hi"] - (diff + 1.959964 * se)) <= 0.25 * se


def _group(r):
    return np.select([(r > 0) & (r <= 1400), (r > 1400) & (r <= 1800), (r > 1800) & (r <= 3000)], ["low", "medium", "high"], None)


def test_rating_group_chi_square(spark, games):
    g = games.assign(rating_group=_group(games["white_rating"].astype(float)))
    g = g[g["rating_group"].notna() & g["winner"].notna()]
    obs = pd.crosstab(g["rating_group"], g["winner"]).to_numpy(float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    r = explore.rating_group_chi_square(spark, data_dir(FOLDER)).first()
    assert r["n"] == len(g)
    assert r["dof"] == (obs.shape[0] - 1) * (obs.shape[1] - 1)
    assert r["statistic"] == pytest.approx(((obs - exp) ** 2 / exp).sum())
    assert 0 <= r["p_value"] <= 1


def test_turns_quantiles_approx_rank_bounds(spark, games):
    g = games[games["victory_status"].notna()]
    for row in explore.turns_quantiles_approx(spark, data_dir(FOLDER)).collect():
        t = np.sort(g.loc[g["victory_status"] == row["victory_status"], "turns"].dropna().to_numpy())
        n = len(t)
        assert row["n"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert q in t
            assert (t < q).sum() <= math.ceil((p + 0.01) * n)
            assert (t <= q).sum() >= math.floor((p - 0.01) * n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_quality_reports(spark, folder):
    nulls = {(r["table_name"], r["column_name"]): r for r in table_quality.table_null_profile(spark, data_dir(folder)).collect()}
    distinct = {(r["table_name"], r["column_name"]): r for r in table_quality.column_distinct_counts(spark, data_dir(folder)).collect()}
    dups = {r["table_name"]: r for r in table_quality.table_duplicate_report(spark, data_dir(folder)).collect()}
    sparse = {(r["table_name"], r["column_name"]) for r in table_quality.sparse_columns(spark, data_dir(folder)).collect()}
    for name, key in PROJECT_TABLES.items():
        t = table(name, folder)
        assert dups[name]["n_rows"] == len(t)
        assert dups[name]["duplicate_rows"] == int(t.duplicated().sum())
        assert dups[name]["duplicate_keys"] == len(t) - t[key].nunique(dropna=False)
        for c in t.columns:
            missing = int(t[c].isna().sum())
            assert nulls[(name, c)]["nulls"] == missing
            assert distinct[(name, c)]["distinct_values"] == t[c].nunique(dropna=True)
            assert distinct[(name, c)]["has_null"] == (missing > 0)
            assert ((name, c) in sparse) == (len(t) > 0 and missing / len(t) >= 0.9)
