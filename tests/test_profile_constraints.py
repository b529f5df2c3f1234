"""Profiling and constraint operators, including planted violations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gambit.operators.constraints import (
    ConstraintViolation,
    check_conditions,
    check_foreign_key,
    check_not_null,
    check_primary_key,
    check_table,
    enforce,
    union_reports,
)
from gambit.operators.profile import distinct_counts, duplicate_count, null_profile, sparse_columns, value_counts
from gambit.operators.reshape import melt, pivot_fill, pivot_table, split_explode


@pytest.fixture(scope="module")
def df(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (2, None, float("nan")), (3, "b", None), (None, "b", 2.0)]
    return spark.createDataFrame(rows, "k int, s string, x double")


def test_null_profile_counts_nan(df):
    got = {r["column_name"]: (r["n_rows"], r["nulls"]) for r in null_profile(df).collect()}
    assert got == {"k": (5, 1), "s": (5, 1), "x": (5, 2)}
    sparse = sparse_columns(null_profile(df), 0.4).collect()
    assert [r["column_name"] for r in sparse] == ["x"]


def test_duplicates_and_distinct(df):
    assert duplicate_count(df).first()[0] == 1
    assert duplicate_count(df, ["s"]).first()[0] == 2
    d = {r["column_name"]: (r["distinct_values"], r["has_null"]) for r in distinct_counts(df).collect()}
    assert d["k"] == (3, True) and d["s"] == (2, True)


def test_value_counts_shares(df):
    got = {r["s"]: (r["count"], r["pct"]) for r in value_counts(df, "s", normalize=True).collect()}
    assert got == {"a": (2, 50.0), "b": (2, 50.0)}


def test_constraints_catch_planted_violations(spark, df):
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    report = union_reports(
        check_not_null(df, ["k", "s"], "t"),
        check_primary_key(df, "k", "t"),
        check_foreign_key(df, "k", parent, "k", "t"),
        check_conditions(df, {"positive": F.col("k") > 1}, "t"),
    )
    got = {r["constraint_name"]: r["violations"] for r in report.collect()}
    assert got == {"not_null:k": 1, "not_null:s": 1, "primary_key:k": 2, "foreign_key:k": 1, "check:positive": 2}
    with pytest.raises(ConstraintViolation):
        enforce(report)
    enforce(check_not_null(parent, ["k"], "p"))


def test_reshaping(spark):
    df = spark.createDataFrame([("r1", "a", 1.0), ("r1", "a", 3.0), ("r2", "b", 5.0)], "i string, c string, v double")
    wide = {r["i"]: (r["a"], r["b"]) for r in pivot_table(df, ["i"], "c", "v", ["a", "b"]).collect()}
    assert wide == {"r1": (2.0, None), "r2": (None, 5.0)}
    long = melt(pivot_table(df, ["i"], "c", "v", ["a", "b"]), ["i"], ["a", "b"], "c", "v")
    assert long.count() == 4
    with pytest.raises(ConstraintViolation):
        pivot_fill(df, "i", "c", "v")
    filled = pivot_fill(df.dropDuplicates(["i", "c"]), "i", "c", "v", ["a", "b"]).where("i = 'r2'").first()
    assert filled["a"] == 0
    lists = spark.createDataFrame([("France, Spain",), ("France,",), (None,)], "c string")
    assert sorted(r["c"] for r in split_explode(lists, "c", ", ").collect()) == ["France", "France,", "Spain"]


def test_one_pass_table_report_matches_separate_checks(spark, df):
    conditions = {"positive": F.col("k") > 1}
    one = {r["constraint_name"]: r["violations"] for r in check_table(df, "k", ["k", "s"], conditions, "t").collect()}
    separate = union_reports(
        check_not_null(df, ["k", "s"], "t"), check_primary_key(df, "k", "t"), check_conditions(df, conditions, "t")
    )
    assert one == {r["constraint_name"]: r["violations"] for r in separate.collect()}


def test_a_table_of_empty_columns_only(spark, tmp_dir, monkeypatch):
    from gambit.plans import table_quality

    hollow = spark.createDataFrame([(None, None)] * 3, "a int, b string")
    monkeypatch.setattr(table_quality, "_tables", lambda spark, data_dir: {"hollow": hollow})
    for _ in range(2):  # the second run replaces the first one's copy
        row = table_quality.sparse_columns_drop(spark, tmp_dir, target=f"{tmp_dir}/out").first()
        assert (row["n_rows"], row["columns_before"], row["columns_after"], row["dropped"]) == (0, 2, 0, ["a", "b"])
    assert spark.read.parquet(f"{tmp_dir}/out/hollow.parquet").count() == 0
