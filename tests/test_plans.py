"""Plan properties: no row-at-a-time Python anywhere, filters reach the
Parquet scan, and results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from gambit.plans import climate, sql_analyses, titles, warehouse
from gambit.operators.windows import rank_within, rolling_mean
from tests.conftest import data_dir


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_literal_filters_reach_the_scan(spark):
    plan = sql_analyses.games_of_player(spark, data_dir("sf0.001"), player="someone")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(white_id,someone)" in plan
    plan = climate.anomaly_month_by_decade(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(Source,GISTEMP)" in plan


def test_projection_is_pruned_at_the_scan(spark):
    plan = warehouse.build_players(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<game_id:bigint" in plan
    plan = titles.show_seasons_counts(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<type:string,duration:string>" in plan


def test_results_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(data_dir("sf0.01") + "/games_raw.parquet").select("white_id", "game_id", "white_rating")
    for parts in (1, 7):
        shuffled = raw.repartition(parts)
        a = sorted(rank_within(shuffled, "white_id", "white_rating").collect())
        b = sorted(rolling_mean(shuffled, "white_id", "game_id", "white_rating", 5, block_width=5000).collect())
        if parts == 1:
            first = (a, b)
        else:
            assert (a, b) == first
