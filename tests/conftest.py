"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB
reader of the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = [
    "games_raw",
    "player_registry",
    "temp_monthly",
    "temp_annual",
    "catalog_titles",
    "health_indicators",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("gambit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    # every test run writes to a fresh folder of its own
    session.conf.set("spark.gambit.outputDir", tempfile.mkdtemp(prefix="gambit-tests-"))
    yield session


@pytest.fixture()
def tmp_dir():
    """A fresh folder for one test."""
    return tempfile.mkdtemp(prefix="gambit-test-")


def duck(sql: str, folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.date().isoformat() if v.time() == datetime.time(0) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_pandas(pdf):
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, expected_pdf, float_tol: float = 1e-6):
    """Order-insensitive comparison of a Spark result with a pandas frame."""
    got_cols = spark_df.columns
    assert got_cols == list(expected_pdf.columns), (got_cols, list(expected_pdf.columns))
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = rows_of_pandas(expected_pdf)
    got.sort(key=lambda t: tuple((x is None, str(x)) for x in t))
    exp.sort(key=lambda t: tuple((x is None, str(x)) for x in t))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and abs(float(a) - float(b)) <= float_tol * max(1.0, abs(float(b))), (g, e)
            else:
                assert a == b, (g, e)
