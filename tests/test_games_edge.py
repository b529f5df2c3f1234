"""Hand-worked expectations on a six-game table (see tests/fixtures.py)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gambit.plans import explore, registry, sql_analyses, warehouse
from tests.fixtures import edge_rows, game_row, write_folder


@pytest.fixture(scope="module")
def edge_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_folder(spark, folder, edge_rows(), registry_rows=[("ann", "USA"), ("bob", None)])


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_players_last_rating_follows_colour_order(spark, edge_dir):
    p = warehouse.build_players(spark, edge_dir)
    assert as_dict(p, "username", "total_games") == {"ann": 4, "bob": 4, "cy": 2, "dee": 2}
    assert as_dict(p, "username", "last_rating") == {"ann": 1390, "bob": 1520, "cy": 1410, "dee": 1790}


def test_players_chronological(spark, edge_dir):
    p = warehouse.build_players_chronological(spark, edge_dir)
    assert as_dict(p, "username", "last_rating") == {"ann": 1800, "bob": 1530, "cy": 1410, "dee": 1790}


def test_suspicious_and_duplicate_moves(spark, edge_dir):
    assert explore.cleaning_summary(spark, edge_dir).first()["suspicious_games"] == 1
    q = explore.games_quality(spark, edge_dir).first()
    assert (q["n_rows"], q["n_columns"], q["duplicate_rows"], q["duplicate_moves"]) == (6, 18, 0, 2)


def test_game_length_classes(spark, edge_dir):
    shares = as_dict(explore.game_length_shares(spark, edge_dir), "game_length", "games")
    assert shares == {"Short": 3, "Medium": 2, "Long": 1}


def test_rating_groups(spark, edge_dir):
    cells = explore.rating_group_crosstab(spark, edge_dir)
    totals = {r["rating_group"]: r["n"] for r in cells.groupBy("rating_group").agg(F.sum("games").alias("n")).collect()}
    assert totals == {"low": 1, "medium": 4, "high": 1}


def test_turn_quartiles(spark, edge_dir):
    d = explore.games_describe(spark, edge_dir).where("measure = 'turns'").first()
    assert (d["q1"], d["median"], d["q3"]) == (8.5, 19.5, 35.0)


def test_never_played_white(spark, edge_dir):
    assert sql_analyses.never_played_white(spark, edge_dir).first()[0] == 1


def test_higher_rated_win_rate_signed_and_as_coded(spark, edge_dir):
    r = explore.higher_rated_win_rate(spark, edge_dir).first()
    assert r["decisive_games"] == 5
    assert r["pct_signed"] == pytest.approx(60.0)
    assert r["pct_as_coded"] == pytest.approx(20.0)


def test_family_from_cleaning_and_from_dimension(spark, edge_dir):
    cleaned = warehouse.clean_games(spark, edge_dir)
    assert cleaned.where("game_id = 4").first()["opening_family"] == "Other Opening"
    fams = sql_analyses.longest_opening_families(spark, edge_dir, min_games=0, k=10)
    assert "French Defense" in {r["opening_family"] for r in fams.collect()}


def test_unregistered_white_players(spark, edge_dir):
    r = registry.unregistered_white_players(spark, edge_dir).first()
    assert (r["white_players"], r["unregistered_as_coded"], r["unregistered_strict"]) == (3, 2, 1)


def test_rejections_and_constraint_report(spark, tmp_dir):
    planted = [
        # a repeated game_id whose second row differs
        game_row(2, "bob", 1510, "ann", 1390, "Black", 5, "m1", "B20", "Sicilian Defense"),
        game_row(7, "eve", 1500, "fay", 1500, "white", 30, "m5", "B20", "Sicilian Defense"),
        game_row(8, "eve", 1500, "fay", 1500, "White", 0, "m6", "B20", "Sicilian Defense"),
        game_row(9, "eve", None, "fay", 1500, "White", 30, "m7", "B20", "Sicilian Defense"),
        game_row(10, "eve", 1500, "fay", 1500, "White", 30, "m8", "B20", "Sicilian Defense", time_increment="15"),
        game_row(11, "eve", 1500, "fay", 1500, "White", 30, "m9", "B20", "Sicilian Defense", time_increment="1+2+3"),
        # an exact repeat of game 1
        edge_rows()[0],
    ]
    folder = write_folder(spark, tmp_dir, edge_rows(planted))
    games = warehouse.build_games(spark, folder)
    assert sorted(r["game_id"] for r in games.collect()) == [1, 3, 4, 5, 6, 10, 11]
    report = as_dict(warehouse.games_constraint_report(spark, folder), "constraint_name", "violations")
    assert report["primary_key:game_id"] == 4
    assert report["check:winner"] == 1
    assert report["check:turns"] == 1
    assert report["not_null:white_rating"] == 1
    assert report["not_null:game_id"] == 0
    cleaned = warehouse.clean_games(spark, folder)
    kept = {r["game_id"] for r in cleaned.collect()}
    assert 9 not in kept and 10 not in kept and 11 not in kept
    assert cleaned.count() == cleaned.distinct().count()


def test_empty_table_totals(spark, tmp_dir):
    folder = write_folder(spark, tmp_dir, [])
    r = sql_analyses.game_totals(spark, folder).first()
    assert (r["total_games"], r["rated_games"]) == (0, 0)
    assert explore.shortest_game(spark, folder).count() == 0


def test_warehouse_report_blocks_planted_violations(spark):
    from gambit.operators.constraints import ConstraintViolation, enforce
    from gambit.plans.warehouse import warehouse_report

    players = spark.createDataFrame([("ann", 1400, 2), ("bob", 1500, 1), ("bob", 1500, 1)], "username string, last_rating int, total_games bigint")
    openings = spark.createDataFrame([("B20", "Sicilian", "Sicilian Defense")], "opening_code string, opening_shortname string, opening_fullname string")
    games = spark.createDataFrame(
        [
            (1, "ann", "bob", "White", "Resign", 30, "10+5", 1, "B20", 1400, 1500),
            (2, "ann", "zed", "Black", "Mate", 12, "10+5", 2, "C00", 1400, 1500),
        ],
        "game_id bigint, white_id string, black_id string, winner string, victory_status string, turns int, "
        "time_increment string, rated int, opening_code string, white_rating int, black_rating int",
    )
    report = {(r["table_name"], r["constraint_name"]): r["violations"] for r in warehouse_report(players, openings, games).collect()}
    assert report[("players", "primary_key:username")] == 2
    assert report[("games", "foreign_key:black_id")] == 1
    assert report[("games", "foreign_key:opening_code")] == 1
    assert report[("games", "check:rated")] == 1
    assert report[("games", "foreign_key:white_id")] == 0
    with pytest.raises(ConstraintViolation):
        enforce(warehouse_report(players, openings, games))
