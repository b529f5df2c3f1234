"""Stored games are read only when the session names them, and a later run
leaves earlier results readable."""

from __future__ import annotations

import os

import pytest

from gambit.functions.columns import is_time_control, strip
from gambit.operators.reshape import pivot_fill
from gambit.plans import sql_analyses, warehouse
from gambit.plans.games import STORED_GAMES_KEY, write_split
from tests.fixtures import edge_rows, game_row, write_folder


def test_stored_games_are_the_callers_choice(spark, tmp_dir):
    folder = write_folder(spark, os.path.join(tmp_dir, "data"), edge_rows())
    stored = os.path.join(tmp_dir, "stored")
    write_split(spark, folder, stored)
    extra = [game_row(7, "eve", 1500, "fay", 1500, "White", 30, "m9", "B20", "Sicilian Defense")]
    write_folder(spark, folder, edge_rows(extra))
    assert sql_analyses.game_totals(spark, folder).first()["total_games"] == 7
    spark.conf.set(STORED_GAMES_KEY, stored)
    try:
        assert sql_analyses.game_totals(spark, folder).first()["total_games"] == 6
    finally:
        spark.conf.unset(STORED_GAMES_KEY)


def test_results_stay_readable_after_another_run(spark, tmp_dir):
    folder = write_folder(spark, os.path.join(tmp_dir, "data"), edge_rows())
    for query in (warehouse.game_ranks_export, warehouse.feature_table_export, warehouse.build_games, warehouse.clean_games):
        first = query(spark, folder)
        query(spark, folder)
        assert first.count() == len(first.collect()) > 0


def test_reading_needs_no_output_folder(spark, tmp_dir):
    folder = write_folder(spark, os.path.join(tmp_dir, "data"), edge_rows())
    before = spark.conf.get("spark.gambit.outputDir")
    spark.conf.unset("spark.gambit.outputDir")
    try:
        assert sql_analyses.game_totals(spark, folder).first()["total_games"] == 6
    finally:
        spark.conf.set("spark.gambit.outputDir", before)


def test_line_breaks_and_unicode_spaces(spark):
    df = spark.createDataFrame([("10+5\n", "\u00a0French\u00a0\n"), ("10+5", "French")], "t string, f string")
    assert [tuple(r) for r in df.select(is_time_control("t"), strip("f")).collect()] == [(False, "French"), (True, "French")]


def test_pivot_fill_tells_missing_keys_apart(spark):
    df = spark.createDataFrame([("a", None, 1), (None, "a", 2)], "i string, c string, v int")
    assert pivot_fill(df, "i", "c", "v").count() == 2
    with pytest.raises(Exception, match="pivot"):
        pivot_fill(df.unionByName(df), "i", "c", "v")
