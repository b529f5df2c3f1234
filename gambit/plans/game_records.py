"""Records derived from accepted games: every move as a row, the score between
every two players who have met, what each player opens with, and how strong
each player is."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.columns import strip
from gambit.operators.paired_comparison import fit_strengths
from gambit.operators.relational import stack_roles
from gambit.operators.reshape import melt, pivot_fill
from gambit.plans.games import ACCEPTED_CTE, accepted_games, load_accepted, raw_games
from gambit.session import output_path
from gambit.sources.tables import table_path

CASTLING = r"O-O(-O)?[+#]?"
# piece, origin file and rank, capture, target square, promotion, check or mate
MOVE = r"([NBRQK]?)([a-h]?[1-8]?)(x?)([a-h][1-8])(=[NBRQ])?[+#]?"


def move_rows(games: DataFrame) -> DataFrame:
    """One row per move of ``games`` (``game_id`` and ``moves``, separated by white
    space): its ``ply`` from 1, ``side``, text, and what the notation says. A
    move that cannot be read has these four columns NULL."""
    split = F.split(strip("moves"), r"(?U)\s+")
    rows = games.select("game_id", F.posexplode(F.filter(split, lambda m: m != "")).alias("at", "move"))
    castles, readable = F.col("move").rlike(rf"\A{CASTLING}\z"), F.col("move").rlike(rf"\A({CASTLING}|{MOVE})\z")
    part = lambda n: F.regexp_extract("move", rf"\A{MOVE}\z", n)
    known = lambda value: F.when(readable, value)
    letter = F.when(castles, "K").when(part(1) == "", "P").otherwise(part(1))
    return rows.select(
        "game_id",
        (F.col("at") + 1).alias("ply"),
        F.when(F.col("at") % 2 == 0, "White").otherwise("Black").alias("side"),
        "move",
        known(letter).alias("piece"),
        F.when(readable & ~castles, part(4)).alias("to_square"),
        known(part(3) == "x").alias("is_capture"),
        known(F.col("move").rlike(r"[+#]\z")).alias("is_check"),
    )


def build_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moves table of all accepted games, written and read back. Only the
    games' ids and moves leave the scan after the duplicates are gone."""
    moves = move_rows(accepted_games(raw_games(spark, data_dir)).select("game_id", "moves"))
    path = f"{output_path(spark, 'games', 'moves', table_path(data_dir, 'games_raw'))}/{uuid.uuid4().hex}"
    moves.write.parquet(path)
    return spark.read.schema(moves.schema).parquet(path)


BUILD_MOVES_SQL = ACCEPTED_CTE + r"""
, m AS (SELECT game_id, list_filter(string_split_regex(moves, '\s+'), lambda x: x <> '') AS l FROM accepted),
r AS (SELECT game_id, unnest(range(1, len(l) + 1))::INTEGER AS ply, unnest(l) AS move FROM m),
k AS (SELECT *, regexp_full_match(move, 'O-O(-O)?[+#]?') AS c,
             regexp_full_match(move, '[NBRQK]?[a-h]?[1-8]?x?[a-h][1-8](=[NBRQ])?[+#]?') AS p FROM r)
SELECT game_id, ply, CASE WHEN ply % 2 = 1 THEN 'White' ELSE 'Black' END AS side, move,
       CASE WHEN c THEN 'K' WHEN p THEN CASE WHEN move[1] BETWEEN 'A' AND 'Z' THEN move[1] ELSE 'P' END END AS piece,
       CASE WHEN p THEN regexp_extract(move, '([a-h][1-8])(=[NBRQ])?[+#]?$', 1) END AS to_square,
       CASE WHEN c OR p THEN contains(move, 'x') END AS is_capture,
       CASE WHEN c OR p THEN move[-1] IN ('+', '#') END AS is_check
FROM k
"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins, draws and games of fewer than five plies between every two
    players who met, whoever had White; ``player_a`` comes first by code point."""
    games = load_accepted(spark, data_dir).where("white_id != black_id")
    a, b = F.least("white_id", "black_id").alias("player_a"), F.greatest("white_id", "black_id").alias("player_b")
    winner = F.when(F.col("winner") == "White", F.col("white_id")).when(F.col("winner") == "Black", F.col("black_id"))
    return games.select(a, b, winner.alias("won"), "turns", "game_id").groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("won") == F.col("player_a")).alias("a_wins"),
        F.count_if(F.col("won") == F.col("player_b")).alias("b_wins"),
        F.count_if(F.col("won").isNull()).alias("draws"),
        F.count_if(F.col("turns") < 5).alias("short_games"),
        F.max("game_id").alias("last_game_id"),
    )


HEAD_TO_HEAD_SQL = ACCEPTED_CTE + """
, s AS (SELECT white_id AS a, black_id AS b, winner = 'White' AS a_won, winner = 'Black' AS b_won, turns, game_id FROM accepted
        WHERE white_id < black_id
        UNION ALL SELECT black_id, white_id, winner = 'Black', winner = 'White', turns, game_id FROM accepted WHERE black_id < white_id)
SELECT a AS player_a, b AS player_b, count(*)::BIGINT AS games, count(*) FILTER (WHERE a_won)::BIGINT AS a_wins,
       count(*) FILTER (WHERE b_won)::BIGINT AS b_wins, count(*) FILTER (WHERE NOT a_won AND NOT b_won)::BIGINT AS draws,
       count(*) FILTER (WHERE turns < 5)::BIGINT AS short_games, max(game_id) AS last_game_id
FROM s GROUP BY a, b
"""


OPENING_GROUPS = ["a", "b", "c", "d", "e", "other"]  # first letters of opening codes


def repertoires(games: DataFrame, folder: str) -> DataFrame:
    """Games per player, side and group of openings, one column per group and 0
    where a group was never played. The same counts in long form are written
    to ``long`` in ``folder``, a new one."""
    sides = {side: {"player": f"{side.lower()}_id", "opening_code": "opening_code"} for side in ("White", "Black")}
    letter = F.when(F.col("opening_code").rlike(r"\A[A-E][0-9]{2}\z"), F.lower(F.substring("opening_code", 1, 1)))
    played = stack_roles(games, sides, role_col="side").select(F.struct("player", "side").alias("who"), F.coalesce(letter, F.lit("other")).alias("opening"))
    counts = played.groupBy("who", "opening").agg(F.count(F.lit(1)).alias("games"))
    counts.write.parquet(f"{folder}/counts")
    stored = games.sparkSession.read.schema(counts.schema).parquet(f"{folder}/counts")
    wide = pivot_fill(stored, "who", "opening", "games", OPENING_GROUPS).select("who.*", *OPENING_GROUPS)
    melt(wide, ["player", "side"], OPENING_GROUPS, "opening", "games").write.parquet(f"{folder}/long")
    return wide.select("player", "side", sum(map(F.col, OPENING_GROUPS[1:]), F.col("a")).alias("games"), *OPENING_GROUPS)


def player_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each player opens with as White and as Black, to prepare for an opponent."""
    folder = f"{output_path(spark, 'games', 'repertoires', table_path(data_dir, 'games_raw'))}/{uuid.uuid4().hex}"
    return repertoires(load_accepted(spark, data_dir), folder)


PLAYER_REPERTOIRES_SQL = ACCEPTED_CTE + """
, s AS (SELECT white_id AS player, 'White' AS side, opening_code AS o FROM accepted
        UNION ALL SELECT black_id, 'Black', opening_code FROM accepted),
g AS (SELECT player, side, CASE WHEN regexp_full_match(o, '[A-E][0-9][0-9]') THEN lower(o[1]) ELSE 'other' END AS k FROM s)
SELECT player, side, count(*)::BIGINT AS games, """ + ", ".join(f"count(*) FILTER (WHERE k = '{k}')::BIGINT AS {k}" for k in OPENING_GROUPS) + """
FROM g GROUP BY player, side
"""


MEAN_STRENGTH, POINTS_PER_TENFOLD_ODDS = 1500, 400


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's strength, estimated from all results at once with the
    opponents met and White's advantage allowed for. 400 points more mean
    tenfold odds; the average player has 1500."""
    score = F.when(F.col("winner") == "White", 1.0).when(F.col("winner") == "Black", 0.0).otherwise(0.5)
    games = load_accepted(spark, data_dir).select(F.col("white_id").alias("first"), F.col("black_id").alias("second"), score.alias("score"))
    folder = f"{output_path(spark, 'games', 'strengths', table_path(data_dir, 'games_raw'))}/{uuid.uuid4().hex}"
    players, _ = fit_strengths(games, folder)
    strength = MEAN_STRENGTH + POINTS_PER_TENFOLD_ODDS * F.col("s") / math.log(10)
    return players.select("player", "games", "points", strength.alias("strength"))
