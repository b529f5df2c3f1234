"""The games layer shared by every chess analysis.

* ``distinct_games``: the raw export with exact repeated rows counted once.
* ``split_games``: every distinct raw row with the reason it is rejected, or
  NULL when its game is accepted. A game_id is accepted when all its raw rows
  are identical and that row passes the games-table constraints.
* ``players_dim`` / ``openings_dim`` / ``games_fact``: the star schema.

Acceptance reads the raw table once. Rows are compared on all columns, but the
long lists of moves only by a digest unless they are wanted, so they cross no
shuffle. De-duplication runs with partial aggregation, so a row copied a billion times collapses inside each task
before the first shuffle; the distinct rows are then hash-partitioned on
game_id and counted per game_id with a window, which needs no further
shuffle. (A self-join of the distinct rows with their per-game counts would
scan and de-duplicate the raw table twice, since Spark does not reuse that
exchange across the two branches.) A game_id's distinct versions share one
task, which spills to disk if one id ever carried very many.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.operators.profile import distinct_rows
from gambit.operators.relational import first_row_per_key, stack_roles
from gambit.session import output_path
from gambit.sources.tables import read_table, table_path

FACT_COLUMNS = [
    "game_id",
    "white_id",
    "black_id",
    "winner",
    "victory_status",
    "turns",
    "time_increment",
    "rated",
    "opening_code",
    "white_rating",
    "black_rating",
]
WINNERS = ("White", "Black", "Draw")


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "games_raw")


def distinct_games(raw: DataFrame) -> DataFrame:
    """Exact repeated rows count once (NULL equals NULL)."""
    return raw.dropDuplicates()


def rejection_reason(conflicting: Column) -> Column:
    """First failed rule of a distinct raw row, NULL when it passes."""
    expr = F.when(conflicting, F.lit("conflicting_rows"))
    for c in FACT_COLUMNS:
        expr = expr.when(F.col(c).isNull(), F.lit(f"not_null:{c}"))
    expr = expr.when(~F.col("winner").isin(*WINNERS), F.lit("check:winner"))
    return expr.when(F.col("turns") < 1, F.lit("check:turns"))


def split_games(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Distinct raw rows plus ``reason`` (NULL for accepted games); with
    ``keep``, only these columns, which must hold those of the games table."""
    d = distinct_rows(raw, keep) if keep else raw.dropDuplicates()
    versions = F.count(F.lit(1)).over(Window.partitionBy("game_id"))
    return d.withColumn("reason", rejection_reason(versions > 1))


def accepted_games(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One raw row per accepted game_id, all raw columns or those to ``keep``."""
    return split_games(raw, keep).where(F.col("reason").isNull()).drop("reason")


# ---------------------------------------------------------------- stored layer
# ``write_split`` stores the classified distinct rows (partitioned by status).
# A session that names such a folder in ``STORED_GAMES_KEY`` reads its games
# from there; without the setting, every analysis starts from the raw table.

STORED_GAMES_KEY = "spark.gambit.storedGames"


def write_split(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Classify the distinct raw rows once, store them (partitioned by
    ``status``: 'accepted' or 'quarantined', with ``reason``) in ``folder``, by
    default a new one, and return the stored copy."""
    store = folder or f"{output_path(spark, 'games', 'games_split', table_path(data_dir, 'games_raw'))}/{uuid.uuid4().hex}"
    split = split_games(raw_games(spark, data_dir)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))
    )
    split.write.partitionBy("status").parquet(store)
    # with the written schema, an empty input (no partition folders) reads too
    return spark.read.schema(split.schema).parquet(store)


def stored_split(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The stored classified rows the session has chosen, or None."""
    store = spark.conf.get(STORED_GAMES_KEY, None)
    if not store:
        return None
    schema = raw_games(spark, data_dir).schema.add("reason", "string").add("status", "string")
    return spark.read.schema(schema).parquet(store)


def load_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted games of ``data_dir`` without their lists of moves, from the
    stored games if the session has chosen any (reading only the accepted
    partition)."""
    stored = stored_split(spark, data_dir)
    if stored is not None:
        return stored.where(F.col("status") == "accepted").drop("status", "reason", "moves")
    raw = raw_games(spark, data_dir)
    return accepted_games(raw, [c for c in raw.columns if c != "moves"])


def load_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows of ``data_dir``, from the stored games if chosen."""
    stored = stored_split(spark, data_dir)
    if stored is not None:
        return stored.drop("status", "reason")
    return distinct_games(raw_games(spark, data_dir))


def games_fact(accepted: DataFrame) -> DataFrame:
    """The eleven-column games table, ``rated`` as 1/0."""
    return accepted.select(
        *[F.col(c).cast("int").alias(c) if c == "rated" else F.col(c) for c in FACT_COLUMNS]
    )


def openings_dim(accepted: DataFrame) -> DataFrame:
    """One row per opening code with the names of its smallest accepted game_id.

    Games are first reduced, by a hash aggregation, to one row per distinct
    (code, short name, full name) with its smallest game_id; the choice per
    code then runs over that small table."""
    names = accepted.groupBy("opening_code", "opening_shortname", "opening_fullname").agg(
        F.min("game_id").alias("__first")
    )
    return first_row_per_key(
        names,
        "opening_code",
        F.struct("__first", "opening_shortname", "opening_fullname"),
        ["opening_shortname", "opening_fullname"],
    )


def appearances(games: DataFrame) -> DataFrame:
    """One row per (game, side): ``side`` 'White'/'Black', ``username``,
    ``rating`` (the player's own), ``game_id``, ``winner``. One scan."""
    return stack_roles(
        games,
        {
            "White": {"username": "white_id", "rating": "white_rating", "game_id": "game_id", "winner": "winner"},
            "Black": {"username": "black_id", "rating": "black_rating", "game_id": "game_id", "winner": "winner"},
        },
        role_col="side",
    )


def players_dim(accepted: DataFrame, chronological: bool = False) -> DataFrame:
    """One row per username in accepted games: ``total_games`` over both
    colours and ``last_rating``.

    By default ``last_rating`` follows the order in which all White
    appearances precede all Black ones: the rating in the user's Black game
    with the largest game_id if it has any, else in its latest White game.
    With ``chronological`` it is the user's own rating in its latest game,
    the White rating if the user played both sides of it. One aggregation with
    partial aggregation, so a very active user does not load one task.
    """
    a = appearances(accepted)
    white, black = F.col("side") == "White", F.col("side") == "Black"
    # per side, the latest game_id and its rating; every buffer is fixed-width,
    # so the aggregation stays hash-based with partial aggregation
    per_user = a.groupBy("username").agg(
        F.count(F.lit(1)).alias("total_games"),
        F.max(F.when(white, F.col("game_id"))).alias("__wg"),
        F.max(F.when(black, F.col("game_id"))).alias("__bg"),
        F.max_by(F.when(white, F.col("rating")), F.when(white, F.col("game_id"))).alias("__wr"),
        F.max_by(F.when(black, F.col("rating")), F.when(black, F.col("game_id"))).alias("__br"),
    )
    if chronological:
        use_white = F.col("__bg").isNull() | (F.col("__wg").isNotNull() & (F.col("__wg") >= F.col("__bg")))
    else:
        use_white = F.col("__bg").isNull()
    last = F.when(use_white, F.col("__wr")).otherwise(F.col("__br"))
    return per_user.select("username", last.alias("last_rating"), "total_games")


def family_of_dimension(openings: DataFrame) -> DataFrame:
    """Opening code and the family of the dimension's full name (spaces trimmed)."""
    return openings.select("opening_code", F.trim(F.substring_index("opening_fullname", ":", 1)).alias("opening_family"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables, used by the tests as an independent
# statement of what each query returns. ``ACCEPTED_CTE`` defines the
# ``distinct_games``, ``accepted`` and ``openings`` relations they share.

_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FACT_COLUMNS)

ACCEPTED_CTE = f"""
WITH distinct_games AS (SELECT DISTINCT * FROM games_raw),
single AS (SELECT game_id FROM distinct_games GROUP BY game_id HAVING count(*) = 1),
accepted AS (
  SELECT * FROM distinct_games
  WHERE game_id IN (SELECT game_id FROM single)
    AND {_NOT_NULL}
    AND winner IN ('White', 'Black', 'Draw') AND turns >= 1
),
openings AS (
  SELECT opening_code,
         arg_min(opening_shortname, game_id) AS opening_shortname,
         arg_min(opening_fullname, game_id) AS opening_fullname
  FROM accepted GROUP BY opening_code
)
"""

DISTINCT_CTE = """
WITH distinct_games AS (SELECT DISTINCT * FROM games_raw)
"""


def sql_half_up(num: str, den: str, scale: int) -> str:
    """DuckDB text of ``num / den`` rounded half up exactly (integer inputs)."""
    k = 10**scale
    return f"CAST((({num}) * {2 * k} + ({den})) // (2 * ({den})) AS DOUBLE) / {k}"


def sql_histogram(measures: dict[str, str], bins: int, source: str, center: bool) -> str:
    union = "\nUNION ALL\n".join(f"SELECT '{m}' AS measure, CAST({e} AS DOUBLE) AS x FROM {source}" for m, e in measures.items())
    extra_stats = ", avg(x) AS mean, quantile_cont(x, 0.5) AS median" if center else ""
    extra_cols = ", s.mean, s.median" if center else ""
    """DuckDB text (CTEs continuing a WITH, then the final SELECT) of the
    equal-width histogram of ``measures`` over ``source``."""
    return f""", v AS ({union}),
s0 AS (SELECT measure, min(x) AS lo0, max(x) AS hi0{extra_stats} FROM v WHERE x IS NOT NULL GROUP BY measure),
s AS (SELECT *, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM s0),
c AS (SELECT v.measure, CAST(least(greatest(floor({float(bins)} * (x - lo) / (hi - lo)) + 1, 1), {bins}) AS INTEGER) AS bin,
             count(*)::BIGINT AS count
      FROM v JOIN s USING (measure) WHERE x IS NOT NULL GROUP BY 1, 2),
g AS (SELECT s.*, CAST(b AS INTEGER) AS bin FROM s, range(1, {bins + 1}) r(b))
SELECT g.measure, g.bin, lo + (g.bin - 1) * ((hi - lo) / {bins}) AS bin_lo, lo + g.bin * ((hi - lo) / {bins}) AS bin_hi,
       coalesce(c.count, 0)::BIGINT AS count{extra_cols.replace('s.', 'g.')}
FROM g LEFT JOIN c ON c.measure = g.measure AND c.bin = g.bin
"""
