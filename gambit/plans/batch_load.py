"""Appending later, overlapping exports to a stored games table.

The store is a folder with three Parquet tables: ``players`` (usernames),
``openings`` (codes and names) and ``games``. Stored rows never change, and
loading the same export again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.operators.constraints import check_conditions, check_foreign_key, check_not_null, union_reports
from gambit.plans.games import FACT_COLUMNS, accepted_games, games_fact, openings_dim, split_games
from gambit.sources.files import append_checked, conform
from gambit.sources.tables import GAMES_SCHEMA, OPENINGS_SCHEMA


def _usernames(games: DataFrame) -> DataFrame:
    return games.select(F.explode(F.array("white_id", "black_id")).alias("username")).distinct()


def create_games_store(raw: DataFrame, store: str) -> None:
    """Write the accepted games of a first export, with their players and
    openings, to the new folder ``store``."""
    accepted = accepted_games(raw)
    conform(games_fact(accepted), GAMES_SCHEMA).write.parquet(f"{store}/games")
    conform(openings_dim(accepted), OPENINGS_SCHEMA).write.parquet(f"{store}/openings")
    _usernames(accepted.sparkSession.read.parquet(f"{store}/games")).write.parquet(f"{store}/players")


def append_games(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Load an export into the store and return one row per ``game_id`` with
    its ``outcome``, the first that applies: 'rejected' (its rows differ or are
    invalid), 'unchanged' (stored with equal values), 'conflict' (stored with
    others) or 'appended'.

    Missing players and openings are added before the games that refer to
    them. Keys are checked against the stored rows, row counts are compared
    with the expected ones, and rejected and conflicting rows are kept with the
    reason under ``<store>/quarantine``."""
    run = uuid.uuid4().hex
    stored = spark.read.schema(GAMES_SCHEMA).parquet(f"{store}/games")
    known = stored.select(F.col("game_id").alias("__id"), F.struct(*FACT_COLUMNS).alias("__stored"))
    new = F.struct(*[F.col(c).cast(GAMES_SCHEMA[c].dataType).alias(c) for c in FACT_COLUMNS])
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("__id").isNull(), "appended")
        .when(F.col("__stored") == new, "unchanged")
        .otherwise("conflict")
    )
    judged = split_games(raw).join(known, F.col("game_id") == F.col("__id"), "left").withColumn("outcome", outcome)
    # written before the store changes, so every later step sees the same outcomes
    judged.drop("__id", "__stored").write.parquet(f"{store}/loads/{run}")
    judged = spark.read.schema(judged.drop("__id", "__stored").schema).parquet(f"{store}/loads/{run}")

    refused = judged.where(F.col("outcome").isin("rejected", "conflict"))
    refused.withColumn("reason", F.coalesce("reason", F.lit("stored_with_other_values"))).write.parquet(f"{store}/quarantine/{run}")

    accepted = judged.where(F.col("outcome") == "appended")
    games = conform(games_fact(accepted), GAMES_SCHEMA)
    for name, key, rows in (("players", "username", _usernames(games)), ("openings", "opening_code", conform(openings_dim(accepted), OPENINGS_SCHEMA))):
        there = spark.read.schema(rows.schema).parquet(f"{store}/{name}")
        missing = f"{store}/loads/{run}-{name}"
        rows.join(there, key, "left_anti").select(*rows.columns).write.parquet(missing)
        rows = spark.read.schema(rows.schema).parquet(missing)
        append_checked(rows, f"{store}/{name}", check_not_null(rows, rows.columns, name), key)
    players = spark.read.parquet(f"{store}/players")
    openings = spark.read.parquet(f"{store}/openings")
    report = union_reports(
        check_conditions(games, {"turns": F.col("turns") >= 1}, "games"),
        check_foreign_key(games, "white_id", players, "username", "games"),
        check_foreign_key(games, "black_id", players, "username", "games"),
        check_foreign_key(games, "opening_code", openings, "opening_code", "games"),
    )
    append_checked(games, f"{store}/games", report, "game_id")
    # rows of one game_id that differ are all rejected, so they agree on the outcome
    return judged.select("game_id", "outcome").distinct()
