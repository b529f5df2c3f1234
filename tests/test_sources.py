"""Sources and sinks: typed conforming, CSV with missing-value tokens,
materialise-once caching and checked appends."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import types as T

from gambit.operators.constraints import ConstraintViolation, check_not_null
from gambit.sources.files import append_checked, conform, load_cached, read_csv, write_csv
from gambit.sources.tables import GAMES_RAW_SCHEMA
from tests.conftest import data_dir


def test_conform_casts_by_name_and_nulls_unreadable(spark):
    df = spark.createDataFrame([("7", "x", "extra"), ("oops", "y", "extra")], "a string, b string, c string")
    schema = T.StructType([T.StructField("b", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("d", T.LongType())])
    rows = conform(df, schema).collect()
    assert [tuple(r) for r in rows] == [("x", 7, None), ("y", None, None)]


def test_read_csv_maps_missing_tokens(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t.csv")
    with open(path, "w") as f:
        f.write('name,score\n"a, quoted",NA\nb,3\n,4\n')
    schema = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.IntegerType())])
    rows = [tuple(r) for r in read_csv(spark, path, schema).collect()]
    assert rows == [("a, quoted", None), ("b", 3), (None, 4)]


def test_write_csv_round_trip(spark, tmp_dir):
    df = spark.createDataFrame([(1, 'say "hi", ok'), (2, None)], "id int, text string")
    out = os.path.join(tmp_dir, "export")
    write_csv(df, out)
    write_csv(df, out)
    back = spark.read.option("header", True).option("escape", '"').schema("id int, text string").csv(out)
    assert sorted(map(tuple, back.collect()), key=lambda t: t[0]) == [(1, 'say "hi", ok'), (2, None)]


def test_cached_copy_is_written_once_and_replaces_incomplete_copies(spark, tmp_dir):
    source = os.path.join(tmp_dir, "games_raw.parquet")
    shutil.copy(os.path.join(data_dir("sf0.001"), "games_raw.parquet"), source)
    cache = os.path.join(tmp_dir, "cache")
    os.makedirs(cache)
    with open(os.path.join(cache, "part-broken.parquet"), "w") as f:
        f.write("left by a stopped run")  # made-up leftover of an interrupted write
    first = load_cached(spark, source, cache, GAMES_RAW_SCHEMA)
    n = first.count()
    assert first.columns == [f.name for f in GAMES_RAW_SCHEMA.fields]
    assert os.path.exists(os.path.join(cache, "_SUCCESS"))
    os.remove(source)
    again = load_cached(spark, source, cache, GAMES_RAW_SCHEMA)
    assert again.count() == n


def test_append_checked_refuses_bad_rows(spark, tmp_dir):
    target = os.path.join(tmp_dir, "t")
    good = spark.createDataFrame([(1,)], "x int")
    append_checked(good, target, check_not_null(good, ["x"], "t"))
    bad = spark.createDataFrame([(None,)], "x int")
    with pytest.raises(ConstraintViolation):
        append_checked(bad, target, check_not_null(bad, ["x"], "t"))
    assert spark.read.parquet(target).count() == 1


def test_cached_copy_from_csv_source(spark, tmp_dir):
    source = os.path.join(tmp_dir, "games.csv")
    with open(source, "w") as f:
        # two made-up games; the second has an unreadable rating
        f.write("game_id,rated,turns,winner,white_rating,extra\n")
        f.write("1,true,40,White,1500,x\n2,false,12,Black,oops,y\n")
    cache = os.path.join(tmp_dir, "cache")
    rows = load_cached(spark, source, cache, GAMES_RAW_SCHEMA, source_format="csv").orderBy("game_id").collect()
    assert [(r["game_id"], r["rated"], r["turns"], r["white_rating"]) for r in rows] == [(1, True, 40, 1500), (2, False, 12, None)]
    assert rows[0]["black_id"] is None


def test_cluster_settings_scale_with_input():
    from gambit.session import cluster_settings

    small = cluster_settings(10 << 30, 64)
    large = cluster_settings(100 << 40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
