"""Queries on a deliberately skewed games table: one player holds most White
seats, one row is copied hundreds of times, one game_id carries several
versions, and game ids are spread widely so that per-player blocks split.
Results must equal the reference statements. All rows are invented."""

from __future__ import annotations

import numpy as np
import pytest

from gambit.plans import explore, sql_analyses, warehouse
from tests.conftest import assert_same_rows, duck
from tests.fixtures import game_row, write_folder

QUERIES = [
    (warehouse, "build_players"),
    (warehouse, "build_players_chronological"),
    (warehouse, "game_ranks_export"),
    (warehouse, "feature_table_export"),
    (sql_analyses, "rating_ranks"),
    (sql_analyses, "previous_ratings"),
    (sql_analyses, "top_white_winners"),
    (sql_analyses, "status_counts"),
    (explore, "player_rating_trend"),
    (explore, "player_activity_profile"),
    (explore, "longest_win_streaks"),
    (explore, "games_quality"),
    (explore, "rated_length_tests"),
]


@pytest.fixture(scope="module")
def skewed_dir(spark, tmp_path_factory):
    rng = np.random.default_rng(21)
    rows = []
    for i in range(1, 1201):
        white = "hot" if rng.random() < 0.6 else f"p{rng.integers(0, 40)}"
        black = f"q{rng.integers(0, 60)}"
        winner = ["White", "Black", "Draw"][rng.integers(0, 3)]
        rating = int(rng.integers(900, 2400)) if rng.random() > 0.05 else None
        rows.append(
            game_row(
                i * 300_000,
                white,
                rating,
                black,
                int(rng.integers(900, 2400)),
                winner,
                int(rng.integers(1, 200)),
                f"mv{i % 97}",
                f"C{i % 13:02d}",
                f"Family {i % 7}: Line {i % 3}",
                rated=bool(rng.random() < 0.8),
            )
        )
    rows += [rows[10]] * 500
    rows += [game_row(20 * 300_000, "hot", 1500, "q1", 1400, "Black", 33, "x", "C01", "Family 1"),
             game_row(20 * 300_000, "hot", 1500, "q1", 1400, "White", 34, "x", "C01", "Family 1")]
    folder = str(tmp_path_factory.mktemp("skewed"))
    return write_folder(spark, folder, rows)


@pytest.mark.parametrize("module,name", QUERIES, ids=[n for _, n in QUERIES])
def test_skewed_table_matches_reference(spark, skewed_dir, module, name):
    sql_name = name.upper() + "_SQL"
    if not hasattr(module, sql_name):
        df = getattr(module, name)(spark, skewed_dir)
        assert df.count() == 1
        return
    assert_same_rows(getattr(module, name)(spark, skewed_dir), duck(getattr(module, sql_name), skewed_dir))


def test_hot_player_blocks_split(spark, skewed_dir):
    from gambit.operators.windows import running_totals
    from gambit.plans.games import accepted_games, raw_games

    acc = accepted_games(raw_games(spark, skewed_dir)).where("white_id = 'hot'").select("white_id", "game_id", "white_rating")
    x = running_totals(acc, "white_id", "game_id", ["white_rating"], block_width=3_000_000)
    got = sorted((r["game_id"], r["seq"]) for r in x.collect())
    assert [s for _, s in got] == list(range(len(got)))
    assert len(got) > 600
