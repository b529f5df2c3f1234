"""Player registry: standardised countries, quality figures and the join of
games to their White player's country.

Country spellings are recoded with a literal map evaluated inside the scan
(no join); games meet the registry through an equi-join on the exact
username that Spark plans by the registry's size at run time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.columns import COUNTRY_ALIASES, recode_country
from gambit.operators.relational import share_of_total
from gambit.plans.games import DISTINCT_CTE, load_distinct
from gambit.sources.tables import read_table


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_registry")


def clean_registry(registry: DataFrame) -> DataFrame:
    """Registry rows with ``country`` standardised; other columns unchanged."""
    return registry.withColumn("country", recode_country("country"))


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with its country spelled one way per country."""
    return clean_registry(_registry(spark, data_dir))


_SQL_RECODE = "CASE country " + " ".join(
    "WHEN '{}' THEN '{}'".format(k.replace("'", "''"), v.replace("'", "''")) for k, v in COUNTRY_ALIASES.items()
) + " ELSE country END"

REGISTRY_CLEAN_SQL = f"""
SELECT username, display_name, {_SQL_RECODE} AS country, registered_year, rating_registry, total_games_registry,
       account_status, email_verified, join_platform FROM player_registry
"""


def games_with_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games with the White player's standardised registry country
    (left join on the exact username; k registry rows give k rows)."""
    games = load_distinct(spark, data_dir).select(
        "game_id", "white_id", "white_rating", "winner", "turns", "rated"
    )
    reg = clean_registry(_registry(spark, data_dir)).select(F.col("username").alias("white_id"), "country")
    return games.join(reg, "white_id", "left").select(
        "game_id", "white_id", "white_rating", "winner", "turns", "rated", "country"
    )


GAMES_WITH_COUNTRY_SQL = DISTINCT_CTE + f"""
, r AS (SELECT username, {_SQL_RECODE} AS country FROM player_registry)
SELECT g.game_id, g.white_id, g.white_rating, g.winner, g.turns, g.rated, r.country
FROM distinct_games g LEFT JOIN r ON g.white_id = r.username
"""


def registry_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored columns, missing countries, and distinct country
    spellings before and after standardisation (one aggregation)."""
    reg = _registry(spark, data_dir)
    return reg.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_distinct("country").alias("countries_before"),
        F.count_distinct(recode_country("country")).alias("countries_after"),
    ).select(
        "n_rows",
        F.lit(len(reg.columns)).cast("int").alias("n_columns"),
        "null_country",
        "countries_before",
        "countries_after",
    )


REGISTRY_QUALITY_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'player_registry')::INTEGER AS n_columns,
       count(*) FILTER (WHERE country IS NULL)::BIGINT AS null_country,
       count(DISTINCT country)::BIGINT AS countries_before,
       count(DISTINCT {_SQL_RECODE})::BIGINT AS countries_after
FROM player_registry
"""


def unregistered_white_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """White players without a registry country: as a left join sees it
    (no registry row, or a registry row without country) and strictly (no
    registry row). White ids are reduced to distinct values before the join."""
    whites = load_distinct(spark, data_dir).where(F.col("white_id").isNotNull()).select("white_id").distinct()
    reg = _registry(spark, data_dir).select(F.col("username").alias("white_id"), "country", F.lit(True).alias("__reg"))
    joined = whites.join(reg, "white_id", "left")
    per_player = joined.groupBy("white_id").agg(
        F.max(F.col("country").isNull()).alias("no_country"), F.max(F.col("__reg").isNull()).alias("no_row")
    )
    return per_player.agg(
        F.count(F.lit(1)).alias("white_players"),
        F.count_if("no_country").alias("unregistered_as_coded"),
        F.count_if("no_row").alias("unregistered_strict"),
    )


UNREGISTERED_WHITE_PLAYERS_SQL = DISTINCT_CTE + """
, w AS (SELECT DISTINCT white_id FROM distinct_games WHERE white_id IS NOT NULL),
j AS (SELECT w.white_id, r.username, r.country FROM w LEFT JOIN player_registry r ON w.white_id = r.username)
SELECT (SELECT count(*) FROM w)::BIGINT AS white_players,
       count(DISTINCT white_id) FILTER (WHERE country IS NULL)::BIGINT AS unregistered_as_coded,
       count(DISTINCT white_id) FILTER (WHERE username IS NULL)::BIGINT AS unregistered_strict
FROM j
"""


def registry_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered users per standardised country with their percentage."""
    counts = (
        clean_registry(_registry(spark, data_dir))
        .where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    return share_of_total(counts, "users")


REGISTRY_COUNTRY_COUNTS_SQL = f"""
WITH c AS (SELECT {_SQL_RECODE} AS country, count(*)::BIGINT AS users FROM player_registry WHERE country IS NOT NULL GROUP BY 1)
SELECT country, users, CAST(users AS DOUBLE) * 100.0 / sum(users) OVER () AS pct FROM c
"""


def player_country_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """White's games and win percentage per standardised country of the
    White player, NULL country included."""
    joined = games_with_country(spark, data_dir)
    return joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("games"),
        (F.count_if(F.col("winner") == "White") * 100.0 / F.count(F.lit(1))).alias("white_win_pct"),
    )


PLAYER_COUNTRY_OUTCOMES_SQL = DISTINCT_CTE + f"""
, r AS (SELECT username, {_SQL_RECODE} AS country FROM player_registry),
j AS (SELECT g.winner, r.country FROM distinct_games g LEFT JOIN r ON g.white_id = r.username)
SELECT country, count(*)::BIGINT AS games, CAST(count(*) FILTER (WHERE winner = 'White') AS DOUBLE) * 100.0 / count(*) AS white_win_pct
FROM j GROUP BY country
"""


def _normal_name(c) -> F.Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def registry_username_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of the games with no registry row under their exact username
    that do match a registry username once both are trimmed and lower-cased:
    the rows a padded or re-cased registry export loses in the exact join.
    One row per such player: its appearances over both colours, the smallest
    matching registry username, and how many registry rows match."""
    games = load_distinct(spark, data_dir)
    seats = games.select(F.explode(F.array("white_id", "black_id")).alias("player")).where(F.col("player").isNotNull())
    players = seats.groupBy("player").agg(F.count(F.lit(1)).alias("games"))
    reg = _registry(spark, data_dir).select("username")
    unmatched = players.join(reg.select(F.col("username").alias("player")), "player", "left_anti")
    keyed = reg.select("username", _normal_name(F.col("username")).alias("__key"))
    return (
        unmatched.withColumn("__key", _normal_name(F.col("player")))
        .join(keyed, "__key")
        .groupBy("player", "games")
        .agg(F.min("username").alias("registry_username"), F.count(F.lit(1)).alias("candidates"))
    )


REGISTRY_USERNAME_MISMATCHES_SQL = DISTINCT_CTE + """
, s AS (SELECT white_id AS player FROM distinct_games UNION ALL SELECT black_id FROM distinct_games),
p AS (SELECT player, count(*)::BIGINT AS games FROM s WHERE player IS NOT NULL GROUP BY player),
u AS (SELECT * FROM p WHERE player NOT IN (SELECT username FROM player_registry))
SELECT u.player, u.games, min(r.username) AS registry_username, count(*)::BIGINT AS candidates
FROM u JOIN player_registry r
  ON lower(regexp_replace(u.player, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(r.username, '^\\s+|\\s+$', '', 'g'))
GROUP BY u.player, u.games
"""
