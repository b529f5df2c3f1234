"""Exact quantiles without a full sort, comparison of rows by digest, joins on
a very active player, and loads that count only once they were checked."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gambit.operators.profile import distinct_counts, distinct_rows, duplicate_count
from gambit.plans import warehouse
from gambit.plans.games import load_accepted
from gambit.sources.files import append_checked
from gambit.sources.versions import publish, published_tables, stage_tables
from tests.conftest import data_dir


def test_rows_compare_by_digest(spark):
    rows = [(1, None, "a"), (1, "a", None), (1, None, "a"), (2, "", None), (2, None, ""), (2, None, None)]
    df = spark.createDataFrame(rows, "k int, x string, y string")
    assert duplicate_count(df).first()[0] == 1
    assert duplicate_count(df, ["x"]).first()[0] == 3
    assert sorted(r["k"] for r in distinct_rows(df, ["k"]).collect()) == [1, 1, 2, 2, 2]
    found = {r["column_name"]: (r["distinct_values"], r["has_null"]) for r in distinct_counts(df).collect()}
    assert found == {"k": (2, False), "x": (2, True), "y": (2, True)}


def test_lists_of_moves_cross_no_shuffle(spark):
    plan = load_accepted(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("moves" in line for line in grouped)


def test_join_on_a_very_active_player_is_split(spark):
    games = spark.range(0, 60_000, numPartitions=8).select(
        F.col("id").alias("game_id"), F.when(F.col("id") % 3 > 0, "hot").otherwise(F.col("id").cast("string")).alias("white_id"),
        F.lit("A00").alias("opening_code"), F.lit(1500).alias("white_rating"), F.lit(1400).alias("black_rating"),
        F.lit(9).alias("turns"), F.lit(1).alias("rated"), F.lit("White").alias("winner"),
    )
    openings = spark.createDataFrame([("A00", "Made-up Opening")], "opening_code string, opening_shortname string")
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        features = warehouse.feature_rows(games, openings, warehouse.white_experience(games)).select("game_id", "white_experience")
        rows = features.collect()
        plan = features._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in small:
            spark.conf.unset(key)
    assert len(rows) == 60_000 and sum(r["white_experience"] == 40_000 for r in rows) == 40_000
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line and "white_id" in line]
    assert any("skew=true" in line for line in joins)


def test_a_failed_append_leaves_the_table(spark, tmp_dir):
    table, schema = f"{tmp_dir}/table", "k int, v string"
    spark.createDataFrame([(1, "a"), (2, "b")], schema).write.parquet(table)
    clean = spark.createDataFrame([("t", "c", 0)], "table_name string, constraint_name string, violations long")
    with pytest.raises(Exception):
        append_checked(spark.createDataFrame([(2, "again"), (3, "c")], schema), table, clean, "k")
    assert spark.read.parquet(table).count() == 2
    append_checked(spark.createDataFrame([(3, "c")], schema), table, clean, "k")
    assert sorted(r["k"] for r in spark.read.parquet(table).collect()) == [1, 2, 3]


def test_tables_count_once_published(spark, tmp_dir):
    assert published_tables(spark, tmp_dir, ["t"]) is None
    for n in (3, 5):
        load, stored, rows = stage_tables({"t": spark.range(n)}, tmp_dir)
        assert rows == {"t": n} and stored["t"].count() == n
        if n == 5:  # not yet in force
            assert published_tables(spark, tmp_dir, ["t"])["t"].count() == 3
        publish(spark, tmp_dir, load)
        assert published_tables(spark, tmp_dir, ["t"])["t"].count() == n


def test_a_load_that_breaks_a_constraint_is_not_published(spark, tmp_dir):
    accepted = load_accepted(spark, data_dir("sf0.001"))
    good = warehouse.load_warehouse(accepted, tmp_dir)["games"].count()
    with pytest.raises(Exception):
        warehouse.load_warehouse(accepted.withColumn("turns", F.lit(0)), tmp_dir)
    assert published_tables(spark, tmp_dir, ["games"])["games"].count() == good


def test_any_statement_over_the_warehouse(spark):
    folder = data_dir("sf0.001")
    accepted = load_accepted(spark, folder)
    assert warehouse.warehouse_sql(spark, folder, "SELECT count(*) AS n FROM games").first()["n"] == accepted.count()
    by_opening = warehouse.warehouse_sql(spark, folder)
    assert by_opening.agg(F.sum("games")).first()[0] == accepted.count()


def test_a_player_is_looked_up_in_few_files(spark, tmp_dir):
    accepted = load_accepted(spark, data_dir("sf0.01"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    games = warehouse.load_warehouse(accepted, tmp_dir)["games"]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = games.select("white_id", F.input_file_name().alias("file")).groupBy("white_id").agg(F.countDistinct("file").alias("files"))
    held = {r["white_id"]: r["files"] for r in files.collect()}
    assert len(games.inputFiles()) > 2 and sum(n > 1 for n in held.values()) < len(games.inputFiles())
    ranges = games.groupBy(F.input_file_name()).agg(F.min("white_id").alias("first"), F.max("white_id").alias("last")).orderBy("first", "last").collect()
    assert all(a["last"] <= b["first"] for a, b in zip(ranges, ranges[1:]))
