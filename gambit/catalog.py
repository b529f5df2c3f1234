"""Every named analysis of the library, found by its signature: the public
functions of the plan and streaming modules whose first two parameters are
``(spark, data_dir)``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from gambit.plans import climate, explore, game_records, health, play_patterns, registry, sql_analyses, table_quality, titles, warehouse
from gambit.streaming import games_stream

MODULES = [warehouse, sql_analyses, explore, registry, climate, titles, health, play_patterns, game_records, table_quality, games_stream]


def analyses() -> dict[str, Callable]:
    found: dict[str, Callable] = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found
