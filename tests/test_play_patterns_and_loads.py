"""Loads of later exports, exact CSV round trips, predictions and the typed
catalogue, against plain computations on small or given tables."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pandas as pd
import pytest

from gambit.operators.constraints import ConstraintViolation, check_not_null
from gambit.plans import play_patterns, table_quality, titles
from gambit.plans.batch_load import append_games, create_games_store
from gambit.sources.files import append_checked, read_csv, write_csv
from gambit.sources.tables import GAMES_EXPORT_SCHEMA, PROJECT_TABLES, read_table
from tests.conftest import data_dir
from tests.fixtures import GAMES_RAW_STORED, edge_rows, game_row, write_folder


def test_csv_keeps_text_to_the_character(spark, tmp_dir):
    # made-up field texts that CSV readers often change
    odd = [" both ends ", 'a "quoted" word', '"', "back\\slash", "\\", 'ends in \\"', "one\ntwo", "one\r\ntwo", "one\rtwo", "\n", "a,b", "#start", "žluťoučký 象", "\t", " "]
    missing = ["", "NA", "None", "-1.#IND", "n/a"]
    when = datetime.datetime(2016, 3, 27, 2, 30, 0, 123456)
    rows = [game_row(i, t, 1, "b", 2, "White", 3, t, "C20", "Open", created_at=when) for i, t in enumerate(odd + missing)]
    write_csv(spark.createDataFrame(rows, GAMES_RAW_STORED), os.path.join(tmp_dir, "csv"))
    back = read_csv(spark, os.path.join(tmp_dir, "csv"), GAMES_EXPORT_SCHEMA, multi_line=True)
    found = {r["game_id"]: r for r in back.collect()}
    assert [found[i]["white_id"] for i in range(len(rows))] == odd + [None] * len(missing)
    assert [found[i]["moves"] for i in range(len(rows))] == odd + [None] * len(missing)
    assert {r["created_at"] for r in found.values()} == {when}


def test_append_games_outcomes_and_second_load(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    create_games_store(spark.createDataFrame(edge_rows(), GAMES_RAW_STORED), store)
    batch = edge_rows()[:1] + [
        game_row(2, "bob", 1510, "ann", 1390, "White", 6, "m1", "B20", "Sicilian Defense"),  # stored with 5 turns
        game_row(7, "eve", 1500, "ann", 1400, "Draw", 9, "m", "D00", "Queen's Pawn"),
        game_row(7, "eve", 1500, "ann", 1400, "Draw", 9, "m", "D00", "Queen's Pawn"),
        game_row(8, "eve", 1500, "ann", 1400, "white", 9, "m", "D00", "Queen's Pawn"),
        game_row(9, "eve", 1500, "ann", 1400, "White", 9, "m", "D00", "Queen's Pawn"),
        game_row(9, "eve", 1500, "ann", 1400, "White", 10, "m", "D00", "Queen's Pawn"),
    ]
    raw = spark.createDataFrame(batch, GAMES_RAW_STORED)
    first = dict(map(tuple, append_games(spark, raw, store).collect()))
    assert first == {1: "unchanged", 2: "conflict", 7: "appended", 8: "rejected", 9: "rejected"}
    again = dict(map(tuple, append_games(spark, raw, store).collect()))
    assert again == {**first, 7: "unchanged"}
    assert spark.read.parquet(f"{store}/games").count() == 7
    assert spark.read.parquet(f"{store}/players").where("username = 'eve'").count() == 1
    assert spark.read.parquet(f"{store}/openings").where("opening_code = 'D00'").count() == 1
    reasons = {(r["game_id"], r["reason"]) for r in spark.read.parquet(f"{store}/quarantine/*").collect()}
    assert reasons == {(2, "stored_with_other_values"), (8, "check:winner"), (9, "conflicting_rows")}


def test_append_checked_refuses_stored_keys(spark, tmp_dir):
    rows, path = spark.range(3), os.path.join(tmp_dir, "t")
    rows.write.parquet(path)
    with pytest.raises(ConstraintViolation):
        append_checked(spark.range(2, 5), path, check_not_null(rows, ["id"], "t"), "id")
    append_checked(spark.range(3, 5), path, check_not_null(rows, ["id"], "t"), "id")
    assert spark.read.parquet(path).count() == 5


def test_result_chances_are_as_good_as_a_logistic_model(spark):
    path = data_dir("sf0.01")
    got = play_patterns.result_prediction(spark, path).toPandas()
    chances = got[["p_white", "p_black", "p_draw"]].to_numpy()
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-6) and got.game_id.is_unique
    shares = got.label.map(got.label.value_counts(normalize=True))
    loss = -np.log(np.choose(got.label.map({"White": 0, "Black": 1, "Draw": 2}), chances.T)).mean()
    assert loss < -np.log(shares).mean()


def test_result_chances_without_earlier_games(spark, tmp_dir):
    rows = edge_rows([game_row(20, "ann", 1500, "bob", 1500, "White", 9, "m", "C20", "Open", created_at=datetime.datetime(2018, 1, 1))])
    folder = write_folder(spark, os.path.join(tmp_dir, "late"), rows[-1:])
    row = play_patterns.result_prediction(spark, folder).first()
    assert np.allclose(row[1:4], 1 / 3, atol=1e-3)


def test_catalog_rows_are_typed(spark, tmp_dir):
    names = "show_id type title director country date_added release_year rating duration listed_in description".split()
    rows = [
        ("s1", "Movie", "A", None, "France, , Japan,", " March 5, 2019", 2018, "PG", "90 min", "Drama, Comedy", "d"),
        ("s1", "Movie", "A", None, "France, , Japan,", " March 5, 2019", 2018, "PG", "90 min", "Drama, Comedy", "d"),
        ("s2", "TV Show", "B", "x", None, "February 30, 2019", 2018, "PG", "2 Seasons", ",", "d"),
        ("s3", "movie", "C", "x", "peru", None, 2018, "PG", "80 min", "Drama", "d"),
    ]
    types = ", ".join(f"{n} {'int' if n == 'release_year' else 'string'}" for n in names)
    spark.createDataFrame(rows, types).write.parquet(os.path.join(tmp_dir, "catalog_titles.parquet"))
    got = {r["show_id"]: r for r in titles.catalog_clean(spark, tmp_dir).collect()}
    assert len(got) == 3
    assert got["s1"]["countries"] == ["France", "Japan"] and got["s1"]["genres"] == ["Drama", "Comedy"]
    assert got["s1"]["date_added"] == datetime.date(2019, 3, 5) and got["s1"]["minutes"] == 90 and got["s1"]["seasons"] is None
    assert got["s2"]["countries"] is None and got["s2"]["genres"] == [] and got["s2"]["date_added"] is None and got["s2"]["seasons"] == 2
    assert got["s3"]["minutes"] is None


def test_sparse_columns_are_dropped_once(spark, tmp_dir):
    path = data_dir("sf0.001")
    first = {r["table_name"]: r for r in table_quality.sparse_columns_drop(spark, path, target=tmp_dir).collect()}
    assert set(first) == set(PROJECT_TABLES) and first["games_raw"]["dropped"] == ["opening_response"]
    for name, row in first.items():
        whole, kept = read_table(spark, path, name), read_table(spark, tmp_dir, name)
        assert whole.drop(*row["dropped"]).exceptAll(kept).isEmpty() and kept.count() == whole.count() == row["n_rows"]
    again = table_quality.sparse_columns_drop(spark, tmp_dir, target=os.path.join(tmp_dir, "again"))
    assert again.where("size(dropped) > 0").isEmpty()
