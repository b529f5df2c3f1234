"""Strengths from results of games, against a direct solution of the equations."""

from __future__ import annotations

import numpy as np
import pytest

from gambit.operators.paired_comparison import fit_strengths
from gambit.plans.game_records import player_strengths
from gambit.plans.games import ACCEPTED_CTE
from tests.conftest import data_dir, duck


def solved_directly(games: list[tuple[str, str, float]]) -> tuple[dict[str, float], float]:
    """Newton's method with the whole matrix; the last unknown is the advantage."""
    names = sorted({p for g in games for p in g[:2]})
    place = {p: i for i, p in enumerate(names)}
    rows, x = np.zeros((len(games), len(names) + 1)), np.zeros(len(names) + 1)
    for k, (a, b, _) in enumerate(games):
        rows[k, place[a]] += 1
        rows[k, place[b]] -= 1
        rows[k, -1] = 1
    score = np.array([g[2] for g in games])
    for _ in range(50):
        e = 1 / (1 + np.exp(-rows @ x))
        x += np.linalg.solve(np.eye(len(x)) + rows.T @ (rows * (e * (1 - e))[:, None]), rows.T @ (score - e) - x)
    assert abs(rows.T @ (score - 1 / (1 + np.exp(-rows @ x))) - x).max() < 1e-9
    return dict(zip(names, x)), x[-1]


def made_up_games(kind: str) -> list[tuple[str, str, float]]:
    draw = np.random.default_rng(5)
    if kind == "one player in every game, who always wins":
        return [("hub", f"p{i % 40}", 1.0) if i % 2 else (f"p{i % 40}", "hub", 0.0) for i in range(400)]
    if kind == "separate groups, repeated games and a game against oneself":
        return [("a", "b", 1.0)] * 9 + [("c", "d", 0.5), ("d", "c", 0.0), ("e", "e", 1.0)]
    strength = draw.normal(0, 1, 30)
    pairs = [draw.choice(30, 2, replace=False) for _ in range(300)]
    return [(f"p{a}", f"p{b}", float(draw.choice([0, 0.5, 1]) if draw.random() < 0.3 else strength[a] > strength[b])) for a, b in pairs]


@pytest.mark.parametrize("kind", ["a mixed field", "one player in every game, who always wins", "separate groups, repeated games and a game against oneself"])
def test_strengths_solve_the_equations(spark, tmp_dir, kind):
    games = made_up_games(kind)
    players, advantage = fit_strengths(spark.createDataFrame(games, "first string, second string, score double"), f"{tmp_dir}/new")
    exact, first = solved_directly(games)
    got = {r["player"]: r for r in players.collect()}
    assert got.keys() == exact.keys() and advantage == pytest.approx(first, abs=5e-4)
    for name, s in exact.items():
        assert got[name]["s"] == pytest.approx(s, abs=5e-4)
        assert got[name]["games"] == sum((a == name) + (b == name) for a, b, _ in games)
        assert got[name]["points"] == sum((a == name) * x + (b == name) * (1 - x) for a, b, x in games)


def test_steps_move_neither_players_nor_pairs(spark, tmp_dir):
    """What is shuffled stays within a few times the size of the pairs, though dozens of steps read them all."""
    draw = np.random.default_rng(3)
    first, second = draw.integers(0, 8000, (2, 60_000)).tolist()
    games = [(f"p{a}", f"p{b}", float(a > b)) for a, b in zip(first, second)]
    shuffled = lambda: spark.sparkContext._jsc.sc().statusStore().executorSummary("driver").totalShuffleWrite()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more players than fit a broadcast
    try:
        before = shuffled()
        players, _ = fit_strengths(spark.createDataFrame(games, "first string, second string, score double"), f"{tmp_dir}/new")
        assert players.count() == len({p for g in games for p in g[:2]})
        moved = (shuffled() - before) / len(games)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert moved < 400, moved


def test_no_games_give_no_players(spark, tmp_dir):
    players, advantage = fit_strengths(spark.createDataFrame([], "first string, second string, score double"), f"{tmp_dir}/new")
    assert players.count() == 0 and advantage == 0


def test_strengths_of_the_stored_games(spark):
    sql = ACCEPTED_CTE + "SELECT white_id, black_id, CASE winner WHEN 'White' THEN 1.0 WHEN 'Black' THEN 0.0 ELSE 0.5 END::DOUBLE AS score FROM accepted"
    exact, _ = solved_directly(list(duck(sql, data_dir("sf0.001")).itertuples(index=False, name=None)))
    got = {r["player"]: r["strength"] for r in player_strengths(spark, data_dir("sf0.001")).collect()}
    assert got.keys() == exact.keys()
    assert max(abs(got[p] - 1500 - 400 * s / np.log(10)) for p, s in exact.items()) < 0.1
    assert np.mean(list(got.values())) == pytest.approx(1500, abs=0.01)
