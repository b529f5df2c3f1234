"""Exploration of the raw games export: quality figures, outcome shares,
distributions, chart tables and statistical comparisons.

Unless a query says otherwise it works on the distinct rows of
``games_raw`` (exact repeats once; rows that share a game_id but differ all
stay), and values compare exactly and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.functions.columns import (
    classify_length,
    opening_family,
    ratio_half_up,
    rating_group,
    time_control_part,
)
from gambit.operators.chart_data import box_summary, histogram, scatter_points
from gambit.operators.inference import (
    bootstrap_mean_diff,
    chi_square_test,
    cohens_d,
    mann_whitney_u,
    mean_diff_ci,
    two_sample_moments,
    welch_and_cohen,
)
from gambit.operators.profile import duplicate_count, shape
from gambit.operators.relational import attach, mode_with_count, stack_roles
from gambit.operators.reshape import crosstab_long, fill_grid
from gambit.operators.stats import approx_quantiles, describe, distribution_profile
from gambit.operators.windows import expanding_mean, rows_back, running_totals
from gambit.plans.games import (
    ACCEPTED_CTE,
    DISTINCT_CTE,
    appearances,
    load_accepted,
    load_distinct,
    raw_games,
    sql_half_up,
    sql_histogram,
)

_SQL_FAMILY = "regexp_replace(split_part(opening_fullname, ':', 1), '^\\s+|\\s+$', '', 'g')"


def _games(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_distinct(spark, data_dir)


def _rating_gap() -> F.Column:
    return F.abs(F.col("white_rating") - F.col("black_rating"))


# ------------------------------------------------------------------ quality


def games_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored columns, surplus repeated rows and surplus repeated move
    sequences (NULL counts as one value) of the raw export."""
    raw = raw_games(spark, data_dir)
    dup_rows = duplicate_count(raw, name="d").scalar()
    dup_moves = duplicate_count(raw, ["moves"], name="d").scalar()
    return shape(raw).select(
        "n_rows", "n_columns", dup_rows.alias("duplicate_rows"), dup_moves.alias("duplicate_moves")
    )


GAMES_QUALITY_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'games_raw')::INTEGER AS n_columns,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM games_raw)))::BIGINT AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT moves FROM games_raw)))::BIGINT AS duplicate_moves
FROM games_raw
"""


def shortest_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game with the fewest turns; ties go to the smallest game_id (then
    the remaining output columns)."""
    cols = ["game_id", "turns", "winner", "victory_status", "white_id", "black_id"]
    return (
        _games(spark, data_dir)
        .where(F.col("turns").isNotNull())
        .select(*cols)
        .orderBy("turns", "game_id", "winner", "victory_status", "white_id", "black_id")
        .limit(1)
    )


SHORTEST_GAME_SQL = DISTINCT_CTE + """
SELECT game_id, turns, winner, victory_status, white_id, black_id FROM distinct_games
WHERE turns IS NOT NULL
ORDER BY turns, game_id, winner NULLS FIRST, victory_status NULLS FIRST, white_id NULLS FIRST, black_id NULLS FIRST LIMIT 1
"""


def higher_rated_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of decisive games won by the higher-rated side, with the signed
    rating difference (``pct_signed``) and as an absolute difference makes it
    (``pct_as_coded``: White wins with unequal ratings)."""
    g = _games(spark, data_dir).where(F.col("winner") != "Draw")
    wr, br, w = F.col("white_rating"), F.col("black_rating"), F.col("winner")
    out = g.agg(
        F.count(F.lit(1)).alias("decisive_games"),
        F.count_if(((w == "White") & (wr > br)) | ((w == "Black") & (wr < br))).alias("s"),
        F.count_if((w == "White") & (wr != br)).alias("c"),
    )
    return out.select(
        "decisive_games",
        F.when(F.col("decisive_games") > 0, F.col("s") * 100.0 / F.col("decisive_games")).alias("pct_signed"),
        F.when(F.col("decisive_games") > 0, F.col("c") * 100.0 / F.col("decisive_games")).alias("pct_as_coded"),
    )


HIGHER_RATED_WIN_RATE_SQL = DISTINCT_CTE + """
, d AS (SELECT * FROM distinct_games WHERE winner <> 'Draw')
SELECT count(*)::BIGINT AS decisive_games,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE (winner = 'White' AND white_rating > black_rating)
       OR (winner = 'Black' AND white_rating < black_rating)) AS DOUBLE) * 100.0 / count(*) END AS pct_signed,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE winner = 'White' AND white_rating <> black_rating) AS DOUBLE)
       * 100.0 / count(*) END AS pct_as_coded
FROM d
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspiciously short games (turns < 5) and distinct opening families."""
    return _games(spark, data_dir).agg(
        F.count_if(F.col("turns") < 5).alias("suspicious_games"),
        F.count_distinct(opening_family()).alias("opening_families"),
    )


CLEANING_SUMMARY_SQL = DISTINCT_CTE + f"""
SELECT count(*) FILTER (WHERE turns < 5)::BIGINT AS suspicious_games,
       count(DISTINCT {_SQL_FAMILY})::BIGINT AS opening_families
FROM distinct_games
"""


def outcome_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and percentages per winner and per victory status, in one scan."""
    g = _games(spark, data_dir)
    long = stack_roles(g, {"winner": {"value": "winner"}, "victory_status": {"value": "victory_status"}}, "dimension")
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("games"))
    totals = counts.groupBy("dimension").agg(F.sum("games").alias("__total"))
    return counts.join(F.broadcast(totals), "dimension").select(
        "dimension", "value", "games", (F.col("games") * 100.0 / F.col("__total")).alias("pct")
    )


OUTCOME_SHARES_SQL = DISTINCT_CTE + """
, c AS (SELECT 'winner' AS dimension, winner AS value, count(*)::BIGINT AS games FROM distinct_games
        WHERE winner IS NOT NULL GROUP BY winner
        UNION ALL
        SELECT 'victory_status', victory_status, count(*)::BIGINT FROM distinct_games
        WHERE victory_status IS NOT NULL GROUP BY victory_status)
SELECT dimension, value, games, CAST(games AS DOUBLE) * 100.0 / sum(games) OVER (PARTITION BY dimension) AS pct FROM c
"""


def avg_turns_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean turns per victory status, 2 places half up."""
    return (
        _games(spark, data_dir)
        .where(F.col("victory_status").isNotNull())
        .groupBy("victory_status")
        .agg(ratio_half_up(F.sum("turns"), F.count("turns"), 2).alias("avg_turns"))
    )


AVG_TURNS_BY_STATUS_SQL = DISTINCT_CTE + f"""
SELECT victory_status, CASE WHEN count(turns) > 0 THEN {sql_half_up('sum(turns)', 'count(turns)', 2)} END AS avg_turns
FROM distinct_games WHERE victory_status IS NOT NULL GROUP BY victory_status
"""


def top_family_by_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common opening family among White wins and among Black wins."""
    g = (
        _games(spark, data_dir)
        .where(F.col("winner").isin("White", "Black"))
        .select("winner", opening_family().alias("opening_family"))
    )
    return mode_with_count(g, ["winner"], "opening_family", "games").select("winner", "opening_family", "games")


TOP_FAMILY_BY_WINNER_SQL = DISTINCT_CTE + f"""
, c AS (SELECT winner, {_SQL_FAMILY} AS opening_family, count(*)::BIGINT AS games FROM distinct_games
        WHERE winner IN ('White', 'Black') AND opening_fullname IS NOT NULL GROUP BY 1, 2)
SELECT winner, opening_family, games FROM (
  SELECT *, row_number() OVER (PARTITION BY winner ORDER BY games DESC, opening_family) AS r FROM c) WHERE r = 1
"""


def white_win_rate_by_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """White's win percentage in rated and in unrated games, draws included."""
    return (
        _games(spark, data_dir)
        .where(F.col("rated").isNotNull())
        .groupBy("rated")
        .agg(F.count(F.lit(1)).alias("games"), F.count_if(F.col("winner") == "White").alias("w"))
        .select("rated", "games", (F.col("w") * 100.0 / F.col("games")).alias("white_win_pct"))
    )


WHITE_WIN_RATE_BY_RATED_SQL = DISTINCT_CTE + """
SELECT rated, count(*)::BIGINT AS games,
       CAST(count(*) FILTER (WHERE winner = 'White') AS DOUBLE) * 100.0 / count(*) AS white_win_pct
FROM distinct_games WHERE rated IS NOT NULL GROUP BY rated
"""


def game_length_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Short (< 20), Medium (20-40) and Long games, 2 places half up."""
    counts = (
        _games(spark, data_dir)
        .select(classify_length().alias("game_length"))
        .groupBy("game_length")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    # three classes at most, so the whole-table window sees three rows
    total = F.sum("games").over(Window.partitionBy())
    return counts.withColumn("pct", ratio_half_up(F.col("games") * 100, total, 2))


GAME_LENGTH_SHARES_SQL = DISTINCT_CTE + f"""
, c AS (SELECT CASE WHEN turns < 20 THEN 'Short' WHEN turns <= 40 THEN 'Medium' ELSE 'Long' END AS game_length,
               count(*)::BIGINT AS games FROM distinct_games GROUP BY 1)
SELECT game_length, games, {sql_half_up('games * 100', '(SELECT sum(games) FROM c)', 2)} AS pct FROM c
"""


def rating_vs_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter points (White's rating, turns) of rated games with multiplicity."""
    g = _games(spark, data_dir).where(F.col("rated"))
    return scatter_points(g, "white_rating", "turns", "games")


RATING_VS_TURNS_SQL = DISTINCT_CTE + """
SELECT white_rating, turns, count(*)::BIGINT AS games FROM distinct_games
WHERE rated AND white_rating IS NOT NULL AND turns IS NOT NULL GROUP BY 1, 2
"""


def turns_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of turns per victory status."""
    return box_summary(_games(spark, data_dir), "turns", "victory_status")


TURNS_BOXPLOT_SQL = DISTINCT_CTE + """
, b AS (SELECT victory_status, turns FROM distinct_games WHERE victory_status IS NOT NULL AND turns IS NOT NULL),
q AS (SELECT victory_status, count(*)::BIGINT AS n, quantile_cont(turns, 0.25) AS q1, quantile_cont(turns, 0.5) AS median,
             quantile_cont(turns, 0.75) AS q3 FROM b GROUP BY 1),
w AS (SELECT b.victory_status,
             min(turns) FILTER (WHERE turns >= q1 - 1.5 * (q3 - q1) AND turns <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
             max(turns) FILTER (WHERE turns >= q1 - 1.5 * (q3 - q1) AND turns <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
             count(*) FILTER (WHERE turns < q1 - 1.5 * (q3 - q1) OR turns > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
      FROM b JOIN q USING (victory_status) GROUP BY 1)
SELECT victory_status, n, q1, median, q3, whisker_low, whisker_high, n_outliers FROM q JOIN w USING (victory_status)
"""


def turns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean turns (1 place, half up) for every (victory status, winner) pair
    of the present values, NULL for empty cells (long form)."""
    # cells keep NULL statuses and winners, so the grid spans every value seen
    # anywhere, also in rows whose other field is NULL
    cells = (
        _games(spark, data_dir)
        .groupBy("victory_status", "winner")
        .agg(F.sum("turns").alias("s"), F.count("turns").alias("n"))
    )
    filled = fill_grid(cells, "victory_status", "winner", ["s", "n"])
    return filled.select("victory_status", "winner", ratio_half_up("s", "n", 1).alias("avg_turns"))


TURNS_PIVOT_SQL = DISTINCT_CTE + f"""
, s AS (SELECT DISTINCT victory_status FROM distinct_games WHERE victory_status IS NOT NULL),
w AS (SELECT DISTINCT winner FROM distinct_games WHERE winner IS NOT NULL),
c AS (SELECT victory_status, winner, sum(turns) AS s, count(turns) AS n FROM distinct_games GROUP BY 1, 2)
SELECT s.victory_status, w.winner, CASE WHEN c.n > 0 THEN {sql_half_up('c.s', 'c.n', 1)} END AS avg_turns
FROM s CROSS JOIN w LEFT JOIN c ON c.victory_status = s.victory_status AND c.winner = w.winner
"""


# ------------------------------------------------------------------ trends


def player_rating_trend(spark: SparkSession, data_dir: str, min_games: int = 15) -> DataFrame:
    """For White players with at least ``min_games`` rows, the rating sequence
    by game_id with a trailing 5-game mean (NULL unless all five ratings
    exist), the running mean and the first peak.

    Skew-safe: positions, prefix sums and per-player row counts come from
    game_id blocks, the 5-back prefix is fetched by a join on (player,
    position), and the peak is one aggregated row per player."""
    g = _games(spark, data_dir).select("white_id", "game_id", "white_rating")
    # rows sharing a game_id share their ratings, so the order among them does
    # not change any output value; the rating keeps the order deterministic
    x = running_totals(g, "white_id", "game_id", ["white_rating"], ["white_rating"], key_rows="__rows")
    x = x.where(F.col("__rows") >= min_games).drop("__rows")
    x = rows_back(x, "white_id", 5, ["white_rating__cnt", "white_rating__sum"])
    cnt = F.col("white_rating__cnt") - F.coalesce(F.col("white_rating__cnt__back"), F.lit(0))
    tot = F.col("white_rating__sum") - F.coalesce(F.col("white_rating__sum__back"), F.lit(0))
    x = x.withColumn("rolling_5", F.when(cnt == 5, tot / 5.0))
    x = expanding_mean(x, "white_rating")
    # highest rating first, then earliest position, packed into one long so
    # the per-player aggregation stays hash-based (positions stay below 2^40,
    # ratings far below 2^22)
    first_peak_order = -F.col("white_rating").cast("long") * F.lit(1 << 40) + F.col("seq")
    peak = (
        x.where(F.col("white_rating").isNotNull())
        .groupBy("white_id")
        .agg(F.min_by("seq", first_peak_order).alias("seq"))
        .withColumn("__peak", F.lit(True))
    )
    # the pair is unique, so a very active player's rows spread over all tasks
    x = x.join(peak, ["white_id", "seq"], "left")
    return x.select(
        "white_id",
        F.col("seq").cast("int").alias("seq"),
        "game_id",
        "white_rating",
        "rolling_5",
        "expanding_avg",
        F.coalesce("__peak", F.lit(False)).alias("is_peak"),
    )


PLAYER_RATING_TREND_SQL = DISTINCT_CTE + """
, f AS (SELECT * FROM distinct_games WHERE white_id IN
        (SELECT white_id FROM distinct_games GROUP BY white_id HAVING count(*) >= 15)),
s AS (SELECT white_id, game_id, white_rating,
        (row_number() OVER (PARTITION BY white_id ORDER BY game_id, white_rating, turns, winner, victory_status, black_id, moves) - 1)::INTEGER AS seq
      FROM f),
r AS (SELECT *,
        CASE WHEN count(white_rating) OVER w5 = 5 THEN avg(white_rating) OVER w5 END AS rolling_5,
        avg(white_rating) OVER wa AS expanding_avg
      FROM s WINDOW w5 AS (PARTITION BY white_id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
                    wa AS (PARTITION BY white_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
p AS (SELECT white_id, arg_min(seq, struct_pack(a := -white_rating, b := seq)) AS peak FROM s
      WHERE white_rating IS NOT NULL GROUP BY white_id)
SELECT r.white_id, seq, game_id, white_rating, rolling_5, expanding_avg, coalesce(seq = p.peak, false) AS is_peak
FROM r LEFT JOIN p USING (white_id)
"""


# ------------------------------------------------------------------ distributions


def games_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of turns and of the absolute rating gap."""
    return describe(_games(spark, data_dir), {"turns": "turns", "rating_gap": _rating_gap()})


def _sql_describe(measure: str, expr: str) -> str:
    return f"""SELECT '{measure}' AS measure, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std,
  min(x)::DOUBLE AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
  max(x)::DOUBLE AS max, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
  CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skew
FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM distinct_games)"""


GAMES_DESCRIBE_SQL = DISTINCT_CTE + _sql_describe("turns", "turns") + "\nUNION ALL\n" + _sql_describe(
    "rating_gap", "abs(white_rating - black_rating)"
)


def sqrt_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution profile of the square roots of turns and rating gap."""
    t, gap = F.col("turns"), _rating_gap()
    return distribution_profile(
        _games(spark, data_dir),
        {"sqrt_turns": F.when(t >= 0, F.sqrt(t)), "sqrt_rating_gap": F.when(gap >= 0, F.sqrt(gap))},
    )


def _sql_profile(measure: str, expr: str) -> str:
    return f"""SELECT '{measure}' AS measure, count(x)::BIGINT AS n, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
  stddev_samp(x) AS std, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr,
  CASE WHEN count(x) < 3 THEN NULL WHEN var_pop(x) = 0 THEN 0.0 ELSE skewness(x) END AS skew
FROM (SELECT CASE WHEN {expr} >= 0 THEN sqrt({expr}) END AS x FROM distinct_games)"""


SQRT_PROFILE_SQL = DISTINCT_CTE + _sql_profile("sqrt_turns", "turns") + "\nUNION ALL\n" + _sql_profile(
    "sqrt_rating_gap", "abs(white_rating - black_rating)"
)


def games_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """``bins``-bin histograms with mean and median of turns, rating gap and
    their square roots."""
    t, gap = F.col("turns"), _rating_gap()
    return histogram(
        _games(spark, data_dir),
        {
            "turns": t,
            "rating_gap": gap,
            "sqrt_turns": F.when(t >= 0, F.sqrt(t)),
            "sqrt_rating_gap": F.when(gap >= 0, F.sqrt(gap)),
        },
        bins,
        with_center=True,
    )


GAMES_HISTOGRAMS_SQL = DISTINCT_CTE + sql_histogram(
    {
        "turns": "turns",
        "rating_gap": "abs(white_rating - black_rating)",
        "sqrt_turns": "CASE WHEN turns >= 0 THEN sqrt(turns) END",
        "sqrt_rating_gap": "CASE WHEN abs(white_rating - black_rating) >= 0 THEN sqrt(abs(white_rating - black_rating)) END",
    },
    50,
    "distinct_games",
    True,
)


def turns_quantiles_approx(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of turns per victory status in bounded memory;
    rank error at most ``1 / accuracy`` of the group size."""
    g = _games(spark, data_dir).where(F.col("victory_status").isNotNull())
    out = approx_quantiles(g, "turns", ["victory_status"], [0.25, 0.5, 0.75], ["q25", "q50", "q75"], accuracy)
    return out.select("victory_status", "n", *[F.col(c).cast("int").alias(c) for c in ("q25", "q50", "q75")])


def rating_band_turns_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of turns within each rating group of the White player."""
    g = _games(spark, data_dir).withColumn("rating_group", rating_group()).where(F.col("rating_group").isNotNull())
    d = describe(g, {"turns": "turns"}, by=["rating_group"])
    return d.select(
        "rating_group", "n", "mean", "std", F.col("min").cast("int").alias("min"), "q1", "median", "q3", F.col("max").cast("int").alias("max")
    )


_SQL_GROUP = (
    "CASE WHEN white_rating > 0 AND white_rating <= 1400 THEN 'low' WHEN white_rating > 1400 AND white_rating <= 1800 "
    "THEN 'medium' WHEN white_rating > 1800 AND white_rating <= 3000 THEN 'high' END"
)

RATING_BAND_TURNS_DESCRIBE_SQL = DISTINCT_CTE + f"""
, g AS (SELECT {_SQL_GROUP} AS rating_group, turns FROM distinct_games)
SELECT rating_group, count(turns)::BIGINT AS n, avg(turns) AS mean, stddev_samp(turns) AS std, min(turns) AS min,
       quantile_cont(turns, 0.25) AS q1, quantile_cont(turns, 0.5) AS median, quantile_cont(turns, 0.75) AS q3, max(turns) AS max
FROM g WHERE rating_group IS NOT NULL GROUP BY rating_group
"""


# ------------------------------------------------------------------ tests and intervals


def _rated_split():
    return F.col("rated") == F.lit(True), F.col("rated") == F.lit(False)


def rated_length_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns of rated (1) versus unrated (2) games: Welch t-test, Cohen's d
    and Mann-Whitney U, two-sided."""
    first, second = _rated_split()
    # both tests read the same filtered rows, so Spark computes them once
    g = _games(spark, data_dir).where(F.col("turns").isNotNull() & F.col("rated").isNotNull()).select("turns", "rated")
    w = welch_and_cohen(two_sample_moments(g, "turns", first, second))
    mw = mann_whitney_u(g, "turns", first, second)
    return attach(w, mw).select(
        "n1", "n2", "mean1", "mean2", "welch_t", "welch_df", "welch_p", "cohens_d", "mw_u", "mw_p"
    )


def rated_length_ci(spark: SparkSession, data_dir: str, confidence: float = 0.95) -> DataFrame:
    """Parametric interval of rated minus unrated mean turns, with
    ``min(n1, n2) - 1`` degrees of freedom."""
    first, second = _rated_split()
    return mean_diff_ci(two_sample_moments(_games(spark, data_dir), "turns", first, second), confidence)


def rated_length_bootstrap(
    spark: SparkSession, data_dir: str, n_boot: int = 1000, confidence: float = 0.95, seed: int = 42
) -> DataFrame:
    """Bootstrap percentile interval of rated minus unrated mean turns."""
    first, second = _rated_split()
    return bootstrap_mean_diff(_games(spark, data_dir), "turns", first, second, n_boot, confidence, seed)


def _rating_group_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games(spark, data_dir).withColumn("rating_group", rating_group()).where(F.col("rating_group").isNotNull())


def rating_group_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games per (White's rating group, winner), zero cells kept."""
    return crosstab_long(_rating_group_games(spark, data_dir), "rating_group", "winner", "games")


RATING_GROUP_CROSSTAB_SQL = DISTINCT_CTE + f"""
, g AS (SELECT {_SQL_GROUP} AS rating_group, winner FROM distinct_games),
b AS (SELECT * FROM g WHERE rating_group IS NOT NULL AND winner IS NOT NULL),
c AS (SELECT rating_group, winner, count(*) AS games FROM b GROUP BY 1, 2)
SELECT r.rating_group, w.winner, coalesce(c.games, 0)::BIGINT AS games
FROM (SELECT DISTINCT rating_group FROM b) r CROSS JOIN (SELECT DISTINCT winner FROM b) w
LEFT JOIN c ON c.rating_group = r.rating_group AND c.winner = w.winner
"""


def rating_group_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of rating group and result."""
    cells = rating_group_crosstab(spark, data_dir)
    return chi_square_test(cells, "rating_group", "winner", "games")


def rating_group_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's d of White's win indicator, high minus low rating group."""
    g = _rating_group_games(spark, data_dir).withColumn("white_win", (F.col("winner") == "White").cast("int"))
    g = g.withColumn("white_win", F.coalesce("white_win", F.lit(0)))
    m = two_sample_moments(g, "white_win", F.col("rating_group") == "high", F.col("rating_group") == "low")
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    return m.select(
        F.col("n1").alias("n_high"),
        F.col("n2").alias("n_low"),
        F.col("mean1").alias("mean_high"),
        F.col("mean2").alias("mean_low"),
        F.when(ok, cohens_d(m)).alias("cohens_d"),
    )


RATING_GROUP_EFFECT_SQL = DISTINCT_CTE + f"""
, g AS (SELECT {_SQL_GROUP} AS rating_group, CASE WHEN winner = 'White' THEN 1 ELSE 0 END AS x FROM distinct_games),
m AS (SELECT count(x) FILTER (WHERE rating_group = 'high')::BIGINT AS n_high, count(x) FILTER (WHERE rating_group = 'low')::BIGINT AS n_low,
             avg(x) FILTER (WHERE rating_group = 'high') AS mean_high, avg(x) FILTER (WHERE rating_group = 'low') AS mean_low,
             var_samp(x) FILTER (WHERE rating_group = 'high') AS vh, var_samp(x) FILTER (WHERE rating_group = 'low') AS vl FROM g)
SELECT n_high, n_low, mean_high, mean_low,
       CASE WHEN n_high >= 2 AND n_low >= 2 AND (vh + vl) > 0 THEN (mean_high - mean_low) / sqrt((vh + vl) / 2) END AS cohens_d
FROM m
"""


# ------------------------------------------------------------------ breakdowns


def time_control_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, mean turns and draw share per parsed time control; malformed
    time controls share one row with NULL base and increment."""
    g = _games(spark, data_dir)
    return (
        g.select(
            time_control_part("time_increment", 1).alias("time_base"),
            time_control_part("time_increment", 2).alias("time_inc"),
            "turns",
            "winner",
        )
        .groupBy("time_base", "time_inc")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("turns").alias("avg_turns"),
            (F.count_if(F.col("winner") == "Draw") * 100.0 / F.count(F.lit(1))).alias("draw_pct"),
        )
    )


TIME_CONTROL_PROFILE_SQL = DISTINCT_CTE + """
, p AS (SELECT regexp_full_match(time_increment, '[0-9]+\\+[0-9]+')
                 AND TRY_CAST(split_part(time_increment, '+', 1) AS INTEGER) IS NOT NULL
                 AND TRY_CAST(split_part(time_increment, '+', 2) AS INTEGER) IS NOT NULL AS ok, * FROM distinct_games),
t AS (SELECT CASE WHEN ok THEN TRY_CAST(split_part(time_increment, '+', 1) AS INTEGER) END AS b,
             CASE WHEN ok THEN TRY_CAST(split_part(time_increment, '+', 2) AS INTEGER) END AS i,
             turns, winner FROM p)
SELECT b AS time_base, i AS time_inc, count(*)::BIGINT AS games, avg(turns) AS avg_turns,
       CAST(count(*) FILTER (WHERE winner = 'Draw') AS DOUBLE) * 100.0 / count(*) AS draw_pct
FROM t GROUP BY 1, 2
"""


def opening_family_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per opening family: games, result shares, mean turns and codes."""
    g = _games(spark, data_dir).withColumn("opening_family", opening_family()).where(F.col("opening_family").isNotNull())
    n = F.count(F.lit(1))
    return g.groupBy("opening_family").agg(
        n.alias("games"),
        (F.count_if(F.col("winner") == "White") * 100.0 / n).alias("white_pct"),
        (F.count_if(F.col("winner") == "Black") * 100.0 / n).alias("black_pct"),
        (F.count_if(F.col("winner") == "Draw") * 100.0 / n).alias("draw_pct"),
        F.avg("turns").alias("avg_turns"),
        F.count_distinct("opening_code").alias("codes"),
    )


OPENING_FAMILY_STATS_SQL = DISTINCT_CTE + f"""
, g AS (SELECT *, {_SQL_FAMILY} AS opening_family FROM distinct_games)
SELECT opening_family, count(*)::BIGINT AS games,
  CAST(count(*) FILTER (WHERE winner = 'White') AS DOUBLE) * 100.0 / count(*) AS white_pct,
  CAST(count(*) FILTER (WHERE winner = 'Black') AS DOUBLE) * 100.0 / count(*) AS black_pct,
  CAST(count(*) FILTER (WHERE winner = 'Draw') AS DOUBLE) * 100.0 / count(*) AS draw_pct,
  avg(turns) AS avg_turns, count(DISTINCT opening_code)::BIGINT AS codes
FROM g WHERE opening_family IS NOT NULL GROUP BY opening_family
"""


def opening_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes whose games carry more than one full name, with the name the
    openings dimension keeps (the smallest game_id's, then the smallest name)."""
    g = _games(spark, data_dir).where(F.col("opening_code").isNotNull())
    # one row per distinct (code, name) with its smallest game_id, by a hash
    # aggregation over the games; the per-code figures come from that table
    names = g.groupBy("opening_code", "opening_fullname").agg(F.min("game_id").alias("__first"))
    out = names.groupBy("opening_code").agg(
        F.count("opening_fullname").alias("names"),
        F.count_distinct(opening_family()).alias("families"),
        F.min_by("opening_fullname", F.struct("__first", "opening_fullname")).alias("first_name"),
    )
    return out.where(F.col("names") > 1)


OPENING_NAME_CONFLICTS_SQL = DISTINCT_CTE + f"""
SELECT opening_code, count(DISTINCT opening_fullname)::BIGINT AS names, count(DISTINCT {_SQL_FAMILY})::BIGINT AS families,
       arg_min(opening_fullname, struct_pack(a := game_id, b := opening_fullname)) AS first_name
FROM distinct_games WHERE opening_code IS NOT NULL GROUP BY opening_code HAVING count(DISTINCT opening_fullname) > 1
"""


def player_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player over both colours: games, wins, draws, first and last
    game_id and rating range. One scan stacks both seats; the aggregation is
    partial before the shuffle, so very active players do not load one task."""
    g = _games(spark, data_dir)
    a = stack_roles(
        g,
        {
            "White": {"player": "white_id", "rating": "white_rating", "game_id": "game_id", "winner": "winner"},
            "Black": {"player": "black_id", "rating": "black_rating", "game_id": "game_id", "winner": "winner"},
        },
        "side",
    ).where(F.col("player").isNotNull())
    return a.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("side")).alias("wins"),
        F.count_if(F.col("winner") == "Draw").alias("draws"),
        F.min("game_id").alias("first_game_id"),
        F.max("game_id").alias("last_game_id"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


PLAYER_ACTIVITY_PROFILE_SQL = DISTINCT_CTE + """
, a AS (SELECT white_id AS player, 'White' AS side, white_rating AS rating, game_id, winner FROM distinct_games
        UNION ALL SELECT black_id, 'Black', black_rating, game_id, winner FROM distinct_games)
SELECT player, count(*)::BIGINT AS games, count(*) FILTER (WHERE winner = side)::BIGINT AS wins,
       count(*) FILTER (WHERE winner = 'Draw')::BIGINT AS draws, min(game_id) AS first_game_id, max(game_id) AS last_game_id,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM a WHERE player IS NOT NULL GROUP BY player
"""


def upset_rate_by_rating_gap(spark: SparkSession, data_dir: str, band: int = 100) -> DataFrame:
    """How often the lower-rated side wins, per band of the rating gap.

    Decisive games (winner exactly 'White' or 'Black') with both ratings
    present and unequal; ``gap_band`` is the absolute gap rounded down to a
    multiple of ``band``. Per band: games, upsets (won by the lower-rated
    side) and their percentage."""
    g = _games(spark, data_dir).where(
        F.col("winner").isin("White", "Black") & (F.col("white_rating") != F.col("black_rating"))
    )
    lower_won = ((F.col("winner") == "White") & (F.col("white_rating") < F.col("black_rating"))) | (
        (F.col("winner") == "Black") & (F.col("black_rating") < F.col("white_rating"))
    )
    gap = F.abs(F.col("white_rating") - F.col("black_rating"))
    out = g.groupBy((F.floor(gap / band) * band).cast("int").alias("gap_band")).agg(
        F.count(F.lit(1)).alias("games"), F.count_if(lower_won).alias("upsets")
    )
    return out.withColumn("upset_pct", F.col("upsets") * 100.0 / F.col("games"))


UPSET_RATE_BY_RATING_GAP_SQL = DISTINCT_CTE + """
, d AS (SELECT * FROM distinct_games WHERE winner IN ('White', 'Black') AND white_rating <> black_rating)
SELECT CAST(floor(abs(white_rating - black_rating) / 100) * 100 AS INTEGER) AS gap_band, count(*)::BIGINT AS games,
       count(*) FILTER (WHERE (winner = 'White' AND white_rating < black_rating)
                           OR (winner = 'Black' AND black_rating < white_rating))::BIGINT AS upsets,
       CAST(count(*) FILTER (WHERE (winner = 'White' AND white_rating < black_rating)
                                OR (winner = 'Black' AND black_rating < white_rating)) AS DOUBLE) * 100.0 / count(*) AS upset_pct
FROM d GROUP BY 1
"""


def longest_win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player, over both colours of the accepted games in game_id order:
    games played and the longest run of consecutive wins, with the game_id
    that ends the first such run (NULL streak end when the player never won).

    Consecutive wins share ``position - wins so far``, so runs are groups of
    that key; positions and running win counts come from game_id blocks, so a
    very active player is spread over many tasks."""
    a = appearances(load_accepted(spark, data_dir)).select(
        F.col("username").alias("player"),
        "game_id",
        (F.col("winner") == F.col("side")).cast("int").alias("won"),
        (F.col("side") == "Black").cast("int").alias("__black"),
    )
    x = running_totals(a, "player", "game_id", ["won"], ["__black"], key_rows="games")
    runs = (
        x.where(F.col("won") == 1)
        .groupBy("player", (F.col("seq") - F.col("won__sum")).alias("__run"))
        .agg(F.count(F.lit(1)).alias("__len"), F.max("game_id").alias("__end"))
    )
    # longest run per player, then the earliest run of that length: two hash
    # aggregations and an equi-join on (player, length), which spreads a very
    # active player's runs over the length values
    longest = runs.groupBy("player").agg(F.max("__len").alias("__len"))
    best = runs.join(longest, ["player", "__len"]).groupBy("player", "__len").agg(F.min("__end").alias("__end"))
    games = x.groupBy("player").agg(F.max("games").alias("games"))
    out = games.join(best, "player", "left")
    return out.select(
        "player",
        "games",
        F.coalesce(F.col("__len"), F.lit(0)).cast("long").alias("longest_win_streak"),
        F.col("__end").alias("streak_end_game_id"),
    )


LONGEST_WIN_STREAKS_SQL = ACCEPTED_CTE + """
, a AS (SELECT white_id AS player, game_id, CAST(winner = 'White' AS INTEGER) AS won, 0 AS black FROM accepted
      UNION ALL SELECT black_id, game_id, CAST(winner = 'Black' AS INTEGER), 1 FROM accepted),
s AS (SELECT *, row_number() OVER (PARTITION BY player ORDER BY game_id, black) - 1 AS seq,
             sum(won) OVER (PARTITION BY player ORDER BY game_id, black ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS wins
      FROM a),
r AS (SELECT player, seq - wins AS run, count(*) AS len, max(game_id) AS run_end FROM s WHERE won = 1 GROUP BY 1, 2),
b AS (SELECT player, max(len) AS best FROM r GROUP BY player),
e AS (SELECT r.player, min(r.run_end) AS run_end FROM r JOIN b ON r.player = b.player AND r.len = b.best GROUP BY r.player),
g AS (SELECT player, count(*)::BIGINT AS games FROM a GROUP BY player)
SELECT g.player, g.games, coalesce(b.best, 0)::BIGINT AS longest_win_streak, e.run_end AS streak_end_game_id
FROM g LEFT JOIN b USING (player) LEFT JOIN e USING (player)
"""
