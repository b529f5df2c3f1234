"""Small hand-made games tables for edge-case tests. All rows are invented."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import SparkSession
from pyspark.sql import types as T

GAMES_RAW_STORED = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("rated", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("turns", T.IntegerType()),
        T.StructField("victory_status", T.StringType()),
        T.StructField("winner", T.StringType()),
        T.StructField("time_increment", T.StringType()),
        T.StructField("white_id", T.StringType()),
        T.StructField("white_rating", T.IntegerType()),
        T.StructField("black_id", T.StringType()),
        T.StructField("black_rating", T.IntegerType()),
        T.StructField("moves", T.StringType()),
        T.StructField("opening_code", T.StringType()),
        T.StructField("opening_fullname", T.StringType()),
        T.StructField("opening_shortname", T.StringType()),
        T.StructField("opening_response", T.StringType()),
        T.StructField("opening_variation", T.StringType()),
        T.StructField("opening_ply", T.IntegerType()),
    ]
)

# (game_id, white_id, white_rating, black_id, black_rating, winner, turns, moves, code, fullname)
EDGE_GAMES = [
    (1, "ann", 1400, "bob", 1500, "Black", 4, "m1", "B20", "Sicilian Defense: Bowdler Attack"),
    (2, "bob", 1510, "ann", 1390, "White", 5, "m1", "B20", "Sicilian Defense"),
    (3, "ann", 1401, "cy", 1401, "White", 19, "m2", "C00", "French Defense : Knight Variation"),
    (4, "ann", 1800, "bob", 1520, "Black", 20, "m1", "C00", "Other Opening"),
    (5, "dee", 1801, "cy", 1410, "Draw", 40, "m3", "A00", "Polish Opening"),
    (6, "bob", 1530, "dee", 1790, "Black", 41, "m4", "A00", "Polish Opening"),
]


def game_row(game_id, white_id, white_rating, black_id, black_rating, winner, turns, moves, code, fullname, **over):
    row = {
        "game_id": game_id,
        "rated": True,
        "created_at": datetime.datetime(2016, 1, 1) + datetime.timedelta(hours=game_id % 40000),
        "turns": turns,
        "victory_status": "Draw" if winner == "Draw" else "Resign",
        "winner": winner,
        "time_increment": "10+5",
        "white_id": white_id,
        "white_rating": white_rating,
        "black_id": black_id,
        "black_rating": black_rating,
        "moves": moves,
        "opening_code": code,
        "opening_fullname": fullname,
        "opening_shortname": fullname.split(":")[0].strip(),
        "opening_response": None,
        "opening_variation": fullname.split(":")[1].strip() if ":" in fullname else None,
        "opening_ply": 3,
    }
    row.update(over)
    return tuple(row[f.name] for f in GAMES_RAW_STORED.fields)


def edge_rows(extra=()):
    return [game_row(*g) for g in EDGE_GAMES] + list(extra)


def write_folder(spark: SparkSession, folder: str, games_rows, registry_rows=None) -> str:
    """Write ``games_raw`` (and optionally ``player_registry``) as the
    ``<folder>/<table>.parquet`` layout the queries read."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(games_rows, GAMES_RAW_STORED).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "games_raw.parquet")
    )
    if registry_rows is not None:
        schema = (
            "username string, display_name string, country string, registered_year int, rating_registry int, "
            "total_games_registry bigint, account_status string, email_verified boolean, join_platform string"
        )
        rows = [(u, u.upper(), c, 2015, 1500, 10, "active", True, "web") for u, c in registry_rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "player_registry.parquet")
        )
    return folder
