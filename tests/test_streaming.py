"""Incremental loads: files arrive in several batches and jobs are re-run
(a restart); the result must equal the batch computation, with nothing
counted twice."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from gambit.plans.games import games_fact, players_dim
from gambit.streaming.games_stream import append_valid_games, count_games_by_status, upsert_players
from tests.conftest import data_dir
from tests.fixtures import GAMES_RAW_STORED, game_row, write_folder



@pytest.fixture(scope="module")
def parts(spark):
    """Raw games of the smallest folder, cut into three files by game_id."""
    raw = spark.read.parquet(os.path.join(data_dir("sf0.001"), "games_raw.parquet"))
    bounds = raw.agg(F.percentile("game_id", [1 / 3, 2 / 3]).alias("q")).first()["q"]
    pieces = [
        raw.where(F.col("game_id") <= bounds[0]),
        raw.where((F.col("game_id") > bounds[0]) & (F.col("game_id") <= bounds[1])),
        raw.where(F.col("game_id") > bounds[1]),
    ]
    return raw, pieces


def valid(df):
    ok = F.col("winner").isin("White", "Black", "Draw") & (F.col("turns") >= 1)
    for c in ["game_id", "white_id", "black_id", "victory_status", "time_increment", "rated", "opening_code", "white_rating", "black_rating"]:
        ok = ok & F.col(c).isNotNull()
    return df.where(ok)


def stable_ids(raw):
    """game_ids whose valid rows are all identical (no choice to make)."""
    v = valid(raw).dropDuplicates()
    return v.groupBy("game_id").count().where("count = 1").select("game_id")


def feed(spark, pieces, source, upto):
    for i in range(upto):
        path = os.path.join(source, f"part-{i}.parquet")
        if not os.path.exists(path):
            pieces[i].coalesce(1).write.mode("overwrite").parquet(os.path.join(source, f"stage-{i}"))
            produced = [f for f in os.listdir(os.path.join(source, f"stage-{i}")) if f.endswith(".parquet")]
            os.rename(os.path.join(source, f"stage-{i}", produced[0]), path)


def test_append_survives_restart(spark, parts, tmp_dir):
    raw, pieces = parts
    source, base = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    os.makedirs(source)
    feed(spark, pieces, source, 2)
    first = append_valid_games(spark, source, base, max_files_per_trigger=1).count()
    feed(spark, pieces, source, 3)
    table = append_valid_games(spark, source, base, max_files_per_trigger=1)
    again = append_valid_games(spark, source, base)
    expected_ids = valid(raw).select("game_id").distinct().count()
    assert first < table.count() == again.count() == expected_ids
    assert table.select("game_id").distinct().count() == table.count()
    stable = stable_ids(raw)
    exp = games_fact(valid(raw).dropDuplicates().join(stable, "game_id"))
    got = table.join(stable, "game_id")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    quarantined = spark.read.parquet(os.path.join(base, "quarantine"))
    assert quarantined.count() == raw.count() - valid(raw).count()
    assert quarantined.where("reason IS NULL").count() == 0


def test_status_counts_and_players_upsert_survive_restart(spark, parts, tmp_dir):
    raw, pieces = parts
    source, base = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    os.makedirs(source)
    feed(spark, pieces, source, 1)
    count_games_by_status(spark, source, base, max_files_per_trigger=1).collect()
    upsert_players(spark, source, base, max_files_per_trigger=1).collect()
    feed(spark, pieces, source, 3)
    counts = count_games_by_status(spark, source, base, max_files_per_trigger=1)
    players = upsert_players(spark, source, base, max_files_per_trigger=1)
    assert count_games_by_status(spark, source, base).collect() == counts.collect()
    assert sum(r["games"] for r in counts.collect()) == valid(raw).select("game_id").distinct().count()
    stable = stable_ids(raw)
    batch = players_dim(valid(raw).dropDuplicates().join(stable, "game_id"), chronological=True)
    unstable_users = (
        valid(raw).join(stable, "game_id", "left_anti").select(F.inline(F.array(F.struct(F.col("white_id").alias("u")), F.struct(F.col("black_id").alias("u")))))
    )
    got = players.join(unstable_users, players.username == unstable_users.u, "left_anti")
    exp = batch.join(unstable_users, batch.username == unstable_users.u, "left_anti")
    assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0
    assert players.select("username").distinct().count() == players.count()


def test_players_upsert_rewrites_only_touched_buckets(spark, tmp_dir):
    source, base = os.path.join(tmp_dir, "in"), os.path.join(tmp_dir, "out")
    os.makedirs(source)
    # made-up games: the second batch has two of the forty players, the third a new one
    first = [game_row(i, f"w{i}", 1500 + i, f"b{i}", 1400, "White", 10, "m", "A00", "Open") for i in range(20)]
    later = [[game_row(50, "w3", 1900, "b4", 1300, "Draw", 9, "m", "A00", "Open")], [game_row(60, "new", 1000, "w3", 1950, "Draw", 9, "m", "A00", "Open")]]

    def stored() -> set[str]:
        return {os.path.join(d, f) for d, _, files in os.walk(f"{base}/players") for f in files if f.endswith(".parquet")}

    seen = []
    for number, rows in enumerate([first, *later]):
        spark.createDataFrame(rows, GAMES_RAW_STORED).coalesce(1).write.parquet(os.path.join(tmp_dir, f"part{number}"))
        piece = next(f for f in os.listdir(os.path.join(tmp_dir, f"part{number}")) if f.endswith(".parquet"))
        shutil.copy(os.path.join(tmp_dir, f"part{number}", piece), os.path.join(source, f"{number}.parquet"))
        players = {r["username"]: (r["last_rating"], r["total_games"]) for r in upsert_players(spark, source, base).collect()}
        seen.append(stored())
    assert len(players) == 41 and players["w3"] == (1950, 3) and players["b4"] == (1300, 2) and players["w5"] == (1505, 1)
    assert seen[0] < seen[1] < seen[2] and len(seen[2] - seen[0]) <= 4


def test_append_with_no_valid_rows_returns_empty_table(spark, tmp_dir):
    # every row is made up and breaks a games-table rule
    rows = [
        game_row(1, "ann", 1400, "bob", 1500, "white", 10, "m", "A00", "Polish Opening"),
        game_row(2, "ann", None, "bob", 1500, "White", 10, "m", "A00", "Polish Opening"),
    ]
    folder = write_folder(spark, os.path.join(tmp_dir, "in"), rows)
    table = append_valid_games(spark, os.path.join(folder, "games_raw.parquet"), os.path.join(tmp_dir, "out"))
    assert table.count() == 0
    assert "game_id" in table.columns
