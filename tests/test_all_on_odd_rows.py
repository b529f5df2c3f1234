"""Every analysis runs to completion on the copy of the tables with NULLs,
repeated rows, repeated keys and malformed values."""

from __future__ import annotations

import pytest

from gambit.catalog import analyses
from tests.conftest import data_dir

NAMES = sorted(analyses())


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_odd_rows(spark, name):
    df = analyses()[name](spark, data_dir("odd"))
    rows = df.collect()
    assert all(len(r) == len(df.columns) for r in rows)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    """Every project table with its real schema and no rows."""
    import os

    from gambit.sources.tables import PROJECT_TABLES

    folder = str(tmp_path_factory.mktemp("empty"))
    for name in PROJECT_TABLES:
        schema = spark.read.parquet(os.path.join(data_dir("odd"), f"{name}.parquet")).schema
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    df = analyses()[name](spark, empty_dir)
    rows = df.collect()
    if name in ("game_totals", "games_quality", "never_played_white", "registry_quality", "unregistered_white_players"):
        assert len(rows) == 1
