"""Fits from added-up sums against direct solutions over all rows."""

import numpy as np
import pytest

from gambit.operators.least_squares import linear_fit, period_effects
from gambit.plans.game_records import OPENING_GROUPS, repertoires
from tests.conftest import data_dir
from tests.fixtures import GAMES_RAW_STORED, game_row


def test_period_effects_equal_a_fit_with_one_column_per_group_and_period(spark):
    draw = np.random.default_rng(5)
    rows = [(f"s{s}", int(y), float(draw.normal(s, 1))) for s in range(12) for y in range(s, s + draw.integers(1, 6))]
    rows += [("s3", 4, 9.0), ("far", 90, 5.0), ("far", 91, 7.0), ("alone", 200, 3.0)]  # a repeated year; years of their own
    got = {r["year"]: (r["groups"], r["effect"]) for r in period_effects(spark.createDataFrame(rows, "name string, year int, value double"), "name", "year", "value").collect()}
    names, years = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    design = np.array([[r[0] == n for n in names] + [r[1] == y for y in years] for r in rows], float)
    solved = np.linalg.lstsq(design, np.array([r[2] for r in rows]), rcond=None)[0][len(names) :]
    early = np.array([y < 90 for y in years])
    solved[early] -= solved[early].mean()
    expected = dict(zip(years, solved)) | {90: -1.0, 91: 1.0, 200: 0.0}
    assert {y: e for y, (_, e) in got.items()} == pytest.approx(expected, abs=1e-9)
    assert {y: n for y, (n, _) in got.items()} == {y: len({r[0] for r in rows if r[1] == y}) for y in years}


def test_fits_without_a_single_solution_are_null(spark):
    rows = [("p", 1.0, 1.0, 0.1), ("p", 2.0, 2.0, 0.1), ("q", 4.0, 3.0, 0.1), ("q", 4.0, None, 0.1), ("q", 4.0, float("nan"), 0.1)]
    data = spark.createDataFrame(rows, "g string, y double, x double, same double")
    assert [tuple(r)[1:] for r in linear_fit(data, "y", ["x", "same"], "g").collect()] == [(3, None, None, None)] * 3
    slope = linear_fit(data, "y", ["x"], "g").collect()[1]
    assert slope["coefficient"] == pytest.approx(1.5) and slope["std_error"] is None  # without p one row is left


def test_repertoires_by_hand(spark, tmp_dir):
    codes = ["C20", "C41", "A00", "a00", "Z99", "", "C20\n"]
    games = [game_row(i, "ann", 1500, "bob" if i else "cy ", 1400, "Draw", 3, "m", c, "Open") for i, c in enumerate(codes)]
    got = {(r["player"], r["side"]): tuple(r)[2:] for r in repertoires(spark.createDataFrame(games, GAMES_RAW_STORED), f"{tmp_dir}/new").collect()}
    assert got == {("ann", "White"): (7, 1, 0, 2, 0, 0, 4), ("bob", "Black"): (6, 1, 0, 1, 0, 0, 4), ("cy ", "Black"): (1, 0, 0, 1, 0, 0, 0)}
    long = {(r["player"], r["opening"]): r["games"] for r in spark.read.parquet(f"{tmp_dir}/new/long").collect()}
    assert len(long) == 3 * len(OPENING_GROUPS) and long["bob", "b"] == 0 and long["bob", "other"] == 4
