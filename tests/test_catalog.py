"""The analysis catalogue and the command line."""

from __future__ import annotations

import os

from gambit.__main__ import main
from tests.conftest import data_dir


def test_command_line_lists_and_runs(spark, tmp_dir, capsys):
    assert main(["list"]) == 0
    assert "longest_win_streaks" in capsys.readouterr().out
    out = os.path.join(tmp_dir, "result")
    assert main(["run", "status_counts", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert main(["run", "no_such_analysis", data_dir("sf0.001")]) == 2
