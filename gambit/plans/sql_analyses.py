"""Questions asked of the normalised games tables.

Every query here reads ``games_raw`` from ``data_dir`` and works on the
accepted games (see ``gambit.plans.games``). Thresholds and limits are keyword
parameters; every top-k carries a full tie-break so its rows are determined.
Each query has a DuckDB statement beside it (``*_SQL``) that the tests use as
an independent statement of the expected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.functions.columns import ratio_half_up
from gambit.operators.windows import lag_within, rank_within, top_per_group
from gambit.plans.games import (
    ACCEPTED_CTE,
    accepted_games,
    family_of_dimension,
    games_fact,
    load_accepted,
    openings_dim,
    raw_games,
    sql_half_up,
)


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_accepted(spark, data_dir)


def _total_over(df: DataFrame, col: str) -> F.Column:
    """Sum of ``col`` over a whole aggregated table that has at most a
    handful of rows (accepted games have three winner values)."""
    return F.sum(col).over(Window.partitionBy())


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted games and how many of them are rated (one row)."""
    return _accepted(spark, data_dir).agg(
        F.count(F.lit(1)).alias("total_games"), F.count_if(F.col("rated")).alias("rated_games")
    )


GAME_TOTALS_SQL = ACCEPTED_CTE + """
SELECT count(*)::BIGINT AS total_games, count(*) FILTER (WHERE rated)::BIGINT AS rated_games FROM accepted
"""


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted games per victory status."""
    return _accepted(spark, data_dir).groupBy("victory_status").agg(F.count(F.lit(1)).alias("count"))


STATUS_COUNTS_SQL = ACCEPTED_CTE + """
SELECT victory_status, count(*)::BIGINT AS count FROM accepted GROUP BY victory_status
"""


def longest_games(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accepted games with most turns, ties to the smaller game_id."""
    return (
        _accepted(spark, data_dir)
        .select("game_id", "winner", "turns")
        .orderBy(F.col("turns").desc(), F.col("game_id").asc())
        .limit(k)
    )


LONGEST_GAMES_SQL = ACCEPTED_CTE + """
SELECT game_id, winner, turns FROM accepted ORDER BY turns DESC, game_id LIMIT 10
"""


def win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of accepted games per winner, rounded half up to 2 places."""
    counts = _accepted(spark, data_dir).groupBy("winner").agg(F.count(F.lit(1)).alias("n"))
    total = _total_over(counts, "n")
    return counts.select("winner", ratio_half_up(F.col("n") * 100, total, 2).alias("win_rate_pct"))


WIN_RATES_SQL = ACCEPTED_CTE + f"""
, c AS (SELECT winner, count(*) AS n FROM accepted GROUP BY winner)
SELECT winner, {sql_half_up('n * 100', '(SELECT sum(n) FROM c)', 2)} AS win_rate_pct FROM c
"""


def turns_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean (1 place, half up) and longest game length per victory status."""
    return (
        _accepted(spark, data_dir)
        .groupBy("victory_status")
        .agg(F.sum("turns").alias("s"), F.count("turns").alias("n"), F.max("turns").alias("max_turns"))
        .select("victory_status", ratio_half_up("s", "n", 1).alias("avg_turns"), "max_turns")
    )


TURNS_BY_STATUS_SQL = ACCEPTED_CTE + f"""
SELECT victory_status, {sql_half_up('sum(turns)', 'count(turns)', 1)} AS avg_turns, max(turns) AS max_turns
FROM accepted GROUP BY victory_status
"""


def popular_opening_codes(spark: SparkSession, data_dir: str, min_games: int = 500, k: int = 5) -> DataFrame:
    """The ``k`` most played codes among those with more than ``min_games``."""
    return (
        _accepted(spark, data_dir)
        .groupBy("opening_code")
        .agg(F.count(F.lit(1)).alias("total"))
        .where(F.col("total") > min_games)
        .orderBy(F.col("total").desc(), F.col("opening_code").asc())
        .limit(k)
    )


POPULAR_OPENING_CODES_SQL = ACCEPTED_CTE + """
SELECT opening_code, count(*)::BIGINT AS total FROM accepted GROUP BY opening_code
HAVING count(*) > 500 ORDER BY total DESC, opening_code LIMIT 5
"""


def top_openings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most played codes with the full name kept by the openings
    dimension. The top-k is taken before the join, so the join sees k rows."""
    acc = _accepted(spark, data_dir)
    top = (
        acc.groupBy("opening_code")
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy(F.col("total").desc(), F.col("opening_code").asc())
        .limit(k)
    )
    names = openings_dim(acc).select("opening_code", "opening_fullname")
    return top.join(names, "opening_code").select("opening_code", "opening_fullname", "total")


TOP_OPENINGS_SQL = ACCEPTED_CTE + """
, c AS (SELECT opening_code, count(*)::BIGINT AS total FROM accepted GROUP BY opening_code
        ORDER BY total DESC, opening_code LIMIT 5)
SELECT c.opening_code, o.opening_fullname, c.total FROM c JOIN openings o USING (opening_code)
"""


def never_played_white(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of accepted games who never had White (one row)."""
    acc = _accepted(spark, data_dir)
    white = F.struct(F.col("white_id").alias("username"), F.lit(True).alias("white"))
    black = F.struct(F.col("black_id").alias("username"), F.lit(False).alias("white"))
    players = acc.select(F.inline(F.array(white, black))).groupBy("username").agg(F.bool_or("white").alias("white"))
    return players.agg(F.count_if(~F.col("white")).alias("never_played_white"))


NEVER_PLAYED_WHITE_SQL = ACCEPTED_CTE + """
SELECT count(*)::BIGINT AS never_played_white FROM (
  SELECT DISTINCT black_id FROM accepted WHERE black_id NOT IN (SELECT white_id FROM accepted))
"""


def top_white_winners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with most wins as White."""
    return (
        _accepted(spark, data_dir)
        .where(F.col("winner") == "White")
        .groupBy("white_id")
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.col("wins").desc(), F.col("white_id").asc())
        .limit(k)
    )


TOP_WHITE_WINNERS_SQL = ACCEPTED_CTE + """
SELECT white_id, count(*)::BIGINT AS wins FROM accepted WHERE winner = 'White'
GROUP BY white_id ORDER BY wins DESC, white_id LIMIT 5
"""


def _winning_player() -> F.Column:
    return F.when(F.col("winner") == "White", F.col("white_id")).when(F.col("winner") == "Black", F.col("black_id"))


def top_total_winners(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` players with most wins over both colours (one scan: each game
    credits its winning side)."""
    return (
        _accepted(spark, data_dir)
        .select(_winning_player().alias("player"))
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(F.count(F.lit(1)).alias("total_wins"))
        .orderBy(F.col("total_wins").desc(), F.col("player").asc())
        .limit(k)
    )


TOP_TOTAL_WINNERS_SQL = ACCEPTED_CTE + """
, w AS (SELECT white_id AS player FROM accepted WHERE winner = 'White'
        UNION ALL SELECT black_id FROM accepted WHERE winner = 'Black')
SELECT player, count(*)::BIGINT AS total_wins FROM w GROUP BY player ORDER BY total_wins DESC, player LIMIT 5
"""


def rating_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted game ranked within its White player by White's rating,
    highest first; ties share a rank. Skew-safe (ranks distinct ratings)."""
    acc = _accepted(spark, data_dir).select("white_id", "game_id", "white_rating")
    return rank_within(acc, "white_id", "white_rating", descending=True, out="rating_rank").select(
        "white_id", "game_id", "white_rating", "rating_rank"
    )


RATING_RANKS_SQL = ACCEPTED_CTE + """
SELECT white_id, game_id, white_rating,
       CAST(rank() OVER (PARTITION BY white_id ORDER BY white_rating DESC) AS INTEGER) AS rating_rank
FROM accepted
"""


def previous_ratings(spark: SparkSession, data_dir: str, min_games: int = 5) -> DataFrame:
    """For White players with at least ``min_games`` accepted White games,
    each game's rating next to the rating of their previous White game."""
    acc = _accepted(spark, data_dir).select("white_id", "game_id", "white_rating")
    return lag_within(acc, "white_id", "game_id", "white_rating", out="prev_rating", min_key_rows=min_games).select(
        "white_id", "game_id", "white_rating", "prev_rating"
    )


PREVIOUS_RATINGS_SQL = ACCEPTED_CTE + """
, regular AS (SELECT white_id FROM accepted GROUP BY white_id HAVING count(*) >= 5)
SELECT white_id, game_id, white_rating,
       lag(white_rating) OVER (PARTITION BY white_id ORDER BY game_id) AS prev_rating
FROM accepted WHERE white_id IN (SELECT white_id FROM regular)
"""


def draw_rate_by_opening(spark: SparkSession, data_dir: str, min_games: int = 10, k: int = 5) -> DataFrame:
    """The ``k`` codes with the highest draw rate (percent, 2 places, half
    up) among codes with more than ``min_games`` accepted games."""
    return (
        _accepted(spark, data_dir)
        .groupBy("opening_code")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("winner") == "Draw").alias("draws"))
        .where(F.col("total") > min_games)
        .withColumn("draw_rate", ratio_half_up(F.col("draws") * 100, "total", 2))
        .orderBy(F.col("draw_rate").desc(), F.col("opening_code").asc())
        .limit(k)
    )


DRAW_RATE_BY_OPENING_SQL = ACCEPTED_CTE + f"""
, c AS (SELECT opening_code, count(*)::BIGINT AS total, count(*) FILTER (WHERE winner = 'Draw')::BIGINT AS draws
        FROM accepted GROUP BY opening_code HAVING count(*) > 10)
SELECT opening_code, total, draws, {sql_half_up('draws * 100', 'total', 2)} AS draw_rate
FROM c ORDER BY draw_rate DESC, opening_code LIMIT 5
"""


def stronger_as_black(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Players with more wins as Black than as White, the ``k`` with most
    Black wins. One scan credits each game's winning side."""
    wins = (
        _accepted(spark, data_dir)
        .select(_winning_player().alias("player"), F.col("winner"))
        .where(F.col("player").isNotNull())
        .groupBy("player")
        .agg(
            F.count_if(F.col("winner") == "Black").alias("black_wins"),
            F.count_if(F.col("winner") == "White").alias("white_wins"),
        )
    )
    return (
        wins.where(F.col("black_wins") > F.col("white_wins"))
        .orderBy(F.col("black_wins").desc(), F.col("player").asc())
        .limit(k)
    )


STRONGER_AS_BLACK_SQL = ACCEPTED_CTE + """
, b AS (SELECT black_id AS player, count(*)::BIGINT AS black_wins FROM accepted WHERE winner = 'Black' GROUP BY 1),
w AS (SELECT white_id AS player, count(*)::BIGINT AS white_wins FROM accepted WHERE winner = 'White' GROUP BY 1)
SELECT b.player, b.black_wins, coalesce(w.white_wins, 0)::BIGINT AS white_wins
FROM b LEFT JOIN w USING (player) WHERE b.black_wins > coalesce(w.white_wins, 0)
ORDER BY black_wins DESC, player LIMIT 10
"""


def top_opening_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per victory status, the most seen opening code(s), ties kept."""
    counts = _accepted(spark, data_dir).groupBy("victory_status", "opening_code").agg(F.count(F.lit(1)).alias("cnt"))
    return top_per_group(counts, "victory_status", "cnt")


TOP_OPENING_PER_STATUS_SQL = ACCEPTED_CTE + """
, c AS (SELECT victory_status, opening_code, count(*)::BIGINT AS cnt FROM accepted GROUP BY 1, 2)
SELECT victory_status, opening_code, cnt FROM c
WHERE cnt = (SELECT max(cnt) FROM c c2 WHERE c2.victory_status = c.victory_status)
"""


def longest_opening_families(spark: SparkSession, data_dir: str, min_games: int = 50, k: int = 3) -> DataFrame:
    """The ``k`` families (from the openings dimension's names) with the
    longest mean game among families with more than ``min_games`` games.
    Games are aggregated per code before the join with the dimension."""
    acc = _accepted(spark, data_dir)
    per_code = acc.groupBy("opening_code").agg(F.count(F.lit(1)).alias("n"), F.sum("turns").alias("s"))
    fam = family_of_dimension(openings_dim(acc))
    return (
        per_code.join(fam, "opening_code")
        .groupBy("opening_family")
        .agg(F.sum("n").alias("total"), F.sum("s").alias("s"))
        .where(F.col("total") > min_games)
        .select("opening_family", ratio_half_up("s", "total", 2).alias("avg_turns"), "total")
        .orderBy(F.col("avg_turns").desc(), F.col("opening_family").asc())
        .limit(k)
    )


LONGEST_OPENING_FAMILIES_SQL = ACCEPTED_CTE + f"""
, f AS (SELECT a.turns, trim(split_part(o.opening_fullname, ':', 1)) AS opening_family
        FROM accepted a JOIN openings o USING (opening_code))
SELECT opening_family, {sql_half_up('sum(turns)', 'count(*)', 2)} AS avg_turns, count(*)::BIGINT AS total
FROM f GROUP BY opening_family HAVING count(*) > 50 ORDER BY avg_turns DESC, opening_family LIMIT 3
"""


def games_of_player(spark: SparkSession, data_dir: str, player: str | None = None) -> DataFrame:
    """Every accepted game ``player`` played as White, as games-table rows.

    With a player name the filter reaches the Parquet scan, and acceptance is
    decided only for the game_ids that player appears in. Without one, the
    most active White player of the accepted games is looked up."""
    raw = raw_games(spark, data_dir)
    if player is None:
        acc = load_accepted(spark, data_dir)
        who = (
            acc.groupBy("white_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("white_id").asc())
            .limit(1)
            .select("white_id")
        )
        return games_fact(acc.join(who, "white_id"))
    ids = raw.where(F.col("white_id") == player).select("game_id")
    candidates = raw.join(ids, "game_id", "left_semi")
    return games_fact(accepted_games(candidates).where(F.col("white_id") == player))


GAMES_OF_PLAYER_SQL = ACCEPTED_CTE + """
, who AS (SELECT white_id FROM accepted GROUP BY white_id ORDER BY count(*) DESC, white_id LIMIT 1)
SELECT game_id, white_id, black_id, winner, victory_status, turns, time_increment,
       CAST(rated AS INTEGER) AS rated, opening_code, white_rating, black_rating
FROM accepted WHERE white_id = (SELECT white_id FROM who)
"""
