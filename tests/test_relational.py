"""Relational helpers on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from gambit.operators.profile import numeric_columns, select_columns
from gambit.operators.relational import (
    aligned_add,
    arg_extreme,
    attach,
    conditional_rate,
    filter_by_group_size,
    first_row_per_key,
    last_per_key,
    mode_with_count,
    share_of_total,
    stack_roles,
    top_k,
)
from gambit.sources.tables import query


def test_keyed_first_last_and_extremes(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, None, "y"), ("a", 3, 30, "z"), ("b", 5, 7, "w"), ("b", 4, 9, "v")],
        "k string, o int, v int, t string",
    )
    assert {r["k"]: r["v"] for r in last_per_key(df, "k", "v", "o").collect()} == {"a": 30, "b": 7}
    first = {r["k"]: (r["v"], r["t"]) for r in first_row_per_key(df, "k", F.col("o"), ["v", "t"]).collect()}
    assert first == {"a": (10, "x"), "b": (9, "v")}
    assert arg_extreme(df, "v", largest=True).first()["t"] == "z"
    assert arg_extreme(df, "v").first()["t"] == "w"
    assert [r["o"] for r in top_k(df, 2, [F.col("o").desc()]).collect()] == [5, 4]


def test_group_size_shares_and_rates(spark):
    df = spark.createDataFrame([("a", True), ("a", False), ("a", None), ("b", True)], "k string, f boolean")
    assert filter_by_group_size(df, "k", 2).select("k").distinct().collect()[0]["k"] == "a"
    counts = df.groupBy("k").count()
    shares = {r["k"]: r["pct"] for r in share_of_total(counts, "count").collect()}
    assert shares == {"a": 75.0, "b": 25.0}
    rates = {r["k"]: (r["rows"], r["hits"], r["rate"]) for r in conditional_rate(df, F.col("f"), ["k"]).collect()}
    assert rates["a"] == (3, 1, 100 / 3)
    with_total = attach(counts, counts.agg(F.sum("count").alias("total")))
    assert {r["total"] for r in with_total.collect()} == {4}


def test_aligned_add_and_stacking(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    b = spark.createDataFrame([("y", 5), ("z", 7)], "k string, n long")
    assert {r["k"]: r["n"] for r in aligned_add(a, b, "k", "n").collect()} == {"x": 1, "y": 7, "z": 7}
    games = spark.createDataFrame([(1, "ann", "bob")], "g int, w string, b string")
    stacked = stack_roles(games, {"White": {"player": "w", "g": "g"}, "Black": {"player": "b", "g": "g"}}, "side")
    assert sorted(tuple(r) for r in stacked.collect()) == [("Black", "bob", 1), ("White", "ann", 1)]


def test_mode_ties_go_to_smaller_value(spark):
    df = spark.createDataFrame([("w", "b"), ("w", "a"), ("w", "b"), ("w", "a"), ("l", None)], "g string, v string")
    got = [tuple(r) for r in mode_with_count(df, ["g"], "v").collect()]
    assert got == [("w", "a", 2)]


def test_column_selection_and_sql_views(spark):
    df = spark.createDataFrame([(1, "x", 2.5)], "a int, b string, c double")
    assert numeric_columns(df) == ["a", "c"]
    assert select_columns(df, lambda c: c >= "b").columns == ["b", "c"]
    out = query(spark, "WITH t AS (SELECT a + c AS s FROM games) SELECT s FROM t", games=df)
    assert out.first()["s"] == 3.5
