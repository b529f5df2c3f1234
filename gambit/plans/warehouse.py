"""Loading the games star schema: typed ingestion, cleaning, the three
normalised tables, constraint reports, and the two analysis exports.

Everything written goes under the session's output root (see
``gambit.session``), in folders named after the input path, and is replaced
on every run. Writes finish with a commit marker, so a run stopped half way
never leaves a table that is read as complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.columns import is_time_control, opening_family, time_control_part
from gambit.operators.constraints import (
    check_foreign_key,
    check_not_null,
    check_row_count,
    check_table,
    enforce,
    union_reports,
)
from gambit.operators.windows import rank_within
from gambit.plans.games import (
    ACCEPTED_CTE,
    FACT_COLUMNS,
    WINNERS,
    games_fact,
    load_accepted,
    load_distinct,
    openings_dim,
    players_dim,
    raw_games,
    write_split,
)
from gambit.session import output_path
from gambit.sources.files import conform, load_cached, write_csv
from gambit.sources.tables import GAMES_RAW_SCHEMA, GAMES_SCHEMA, OPENINGS_SCHEMA, PLAYERS_SCHEMA, query, table_path
from gambit.sources.versions import publish, published_tables, stage_tables

RAW_COLUMNS = [f.name for f in GAMES_RAW_SCHEMA.fields]


def _status(reason) -> F.Column:
    return F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("quarantined"))


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_path(spark, "games", name, table_path(data_dir, "games_raw"))


# ------------------------------------------------------------------ ingestion


def games_cached_ingest(spark: SparkSession, data_dir: str, cache: str | None = None) -> DataFrame:
    """The raw export under the declared sixteen-column schema, read from a
    complete typed copy; the copy is written once, on the first run (or after
    a stop left it incomplete), and later runs never read the source."""
    source = table_path(data_dir, "games_raw")
    cache = cache or output_path(spark, "cache", "games_raw", source)
    return load_cached(spark, source, cache, GAMES_RAW_SCHEMA)


GAMES_CACHED_INGEST_SQL = "SELECT " + ", ".join(RAW_COLUMNS) + " FROM games_raw"


# ------------------------------------------------------------------ cleaning


def clean_games(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Distinct raw games with ``time_base``, ``time_inc``, absolute
    ``rating_diff``, ``opening_family`` and ``is_suspicious`` (turns < 5).

    Rows with a malformed time control or a missing rating are quarantined
    with the reason. All rows are classified in one job and stored; the
    stored cleaned rows are checked (no missing rating gap, no repeated row)
    before they are exported as headed CSV."""
    # distinct rows of the sixteen columns; starting from the stored distinct
    # games (when fresh) gives the same rows with copies already collapsed
    raw = conform(load_distinct(spark, data_dir), GAMES_RAW_SCHEMA).dropDuplicates()
    reason = (
        F.when(~F.coalesce(is_time_control("time_increment"), F.lit(False)), F.lit("bad_time_increment"))
        .when(F.col("white_rating").isNull(), F.lit("missing:white_rating"))
        .when(F.col("black_rating").isNull(), F.lit("missing:black_rating"))
    )
    rows = raw.withColumn("quarantine_reason", reason)
    rows = rows.withColumn("status", _status(F.col("quarantine_reason")))
    store = _out(spark, data_dir, "clean_games_rows")
    store = f"{store}/{uuid.uuid4().hex}"
    rows.write.partitionBy("status").parquet(store)
    stored = spark.read.schema(rows.schema).parquet(store)
    kept = stored.where(F.col("status") == "accepted").select(*RAW_COLUMNS)
    cleaned = derive_clean_columns(kept)
    assert_clean(cleaned)
    write_csv(cleaned, export or _out(spark, data_dir, "export_clean_games"))
    return cleaned


def derive_clean_columns(games: DataFrame) -> DataFrame:
    """The five derived columns; applying it again gives the same values."""
    return games.withColumns(
        {
            "time_base": time_control_part("time_increment", 1),
            "time_inc": time_control_part("time_increment", 2),
            "rating_diff": F.abs(F.col("white_rating") - F.col("black_rating")),
            "opening_family": opening_family("opening_fullname"),
            "is_suspicious": F.coalesce(F.col("turns") < 5, F.lit(False)),
        }
    )


def assert_clean(cleaned: DataFrame) -> None:
    """Fail unless no rating gap is missing and no row is repeated."""
    nulls = check_not_null(cleaned, ["rating_diff"], "clean_games")
    dups = cleaned.groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("__k"))
    dup_report = dups.agg(F.coalesce(F.sum(F.col("__k") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit("clean_games").alias("table_name"), F.lit("unique_rows").alias("constraint_name"), "violations"
    )
    enforce(union_reports(nulls, dup_report))


CLEAN_GAMES_SQL = f"""
WITH d AS (SELECT DISTINCT {', '.join(RAW_COLUMNS)} FROM games_raw)
SELECT *, CAST(split_part(time_increment, '+', 1) AS INTEGER) AS time_base,
       CAST(split_part(time_increment, '+', 2) AS INTEGER) AS time_inc,
       abs(white_rating - black_rating) AS rating_diff,
       regexp_replace(split_part(opening_fullname, ':', 1), '^\\s+|\\s+$', '', 'g') AS opening_family,
       coalesce(turns < 5, false) AS is_suspicious
FROM d
WHERE regexp_full_match(time_increment, '[0-9]+\\+[0-9]+')
  AND TRY_CAST(split_part(time_increment, '+', 1) AS INTEGER) IS NOT NULL
  AND TRY_CAST(split_part(time_increment, '+', 2) AS INTEGER) IS NOT NULL
  AND white_rating IS NOT NULL AND black_rating IS NOT NULL
"""


# ------------------------------------------------------------------ star schema


def _split_stored(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The classified distinct raw rows, stored in a folder of this run:
    accepted rows, and quarantined rows with ``reason``."""
    stored = write_split(spark, data_dir)
    accepted = stored.where(F.col("status") == "accepted").drop("status", "reason")
    rejected = stored.where(F.col("status") == "quarantined").drop("status")
    return accepted, rejected


def build_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """The games fact table of accepted games; rejected raw rows are stored
    in the quarantine folder with the failed rule."""
    accepted, _ = _split_stored(spark, data_dir)
    return games_fact(accepted)


BUILD_GAMES_SQL = ACCEPTED_CTE + """
SELECT game_id, white_id, black_id, winner, victory_status, turns, time_increment, CAST(rated AS INTEGER) AS rated,
       opening_code, white_rating, black_rating FROM accepted
"""


def build_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players dimension; ``last_rating`` puts all White games before all
    Black games (the rating of the latest Black game if there is one)."""
    return players_dim(load_accepted(spark, data_dir))


_SQL_APPEARANCES = """
, a AS (SELECT white_id AS username, white_rating AS rating, game_id, 1 AS is_white FROM accepted
        UNION ALL SELECT black_id, black_rating, game_id, 0 FROM accepted)
"""

BUILD_PLAYERS_SQL = ACCEPTED_CTE + _SQL_APPEARANCES + """
SELECT username, arg_max(rating, struct_pack(b := 1 - is_white, g := game_id)) AS last_rating, count(*)::BIGINT AS total_games
FROM a GROUP BY username
"""


def build_players_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players dimension whose ``last_rating`` is the rating in the user's
    latest accepted game (White's rating if the user played both sides)."""
    return players_dim(load_accepted(spark, data_dir), chronological=True)


BUILD_PLAYERS_CHRONOLOGICAL_SQL = ACCEPTED_CTE + _SQL_APPEARANCES + """
SELECT username, arg_max(rating, struct_pack(g := game_id, w := is_white)) AS last_rating, count(*)::BIGINT AS total_games
FROM a GROUP BY username
"""


def build_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Openings dimension: per code, the names of its smallest accepted game_id."""
    return openings_dim(load_accepted(spark, data_dir))


BUILD_OPENINGS_SQL = ACCEPTED_CTE + "SELECT opening_code, opening_shortname, opening_fullname FROM openings"


def games_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every games-table constraint over the raw export (every
    row, repeats included), one row per constraint even when 0."""
    checks = {"winner": F.col("winner").isin(*WINNERS), "turns": F.col("turns") >= 1}
    return check_table(raw_games(spark, data_dir), "game_id", FACT_COLUMNS, checks, "games")


GAMES_CONSTRAINT_REPORT_SQL = (
    "WITH r AS (SELECT * FROM games_raw), k AS (SELECT game_id, count(*) AS c FROM r WHERE game_id IS NOT NULL GROUP BY game_id)\n"
    + "\nUNION ALL\n".join(
        f"SELECT 'games' AS table_name, 'not_null:{c}' AS constraint_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS violations FROM r"
        for c in FACT_COLUMNS
    )
    + "\nUNION ALL\nSELECT 'games', 'primary_key:game_id', coalesce(sum(c) FILTER (WHERE c > 1), 0)::BIGINT FROM k"
    + "\nUNION ALL\nSELECT 'games', 'check:winner', count(*) FILTER (WHERE winner NOT IN ('White', 'Black', 'Draw'))::BIGINT FROM r"
    + "\nUNION ALL\nSELECT 'games', 'check:turns', count(*) FILTER (WHERE turns < 1)::BIGINT FROM r"
)


def warehouse_report(players: DataFrame, openings: DataFrame, games: DataFrame) -> DataFrame:
    """Every constraint of the three tables: not-null, keys, references,
    checks. One pass per table plus one anti-join per reference."""
    game_checks = {
        "winner": F.col("winner").isin(*WINNERS),
        "turns": F.col("turns") >= 1,
        "rated": F.col("rated").isin(0, 1),
    }
    return union_reports(
        check_table(players, "username", ["username", "last_rating", "total_games"], {}, "players"),
        check_table(openings, "opening_code", ["opening_code", "opening_shortname", "opening_fullname"], {}, "openings"),
        check_table(games, "game_id", FACT_COLUMNS, game_checks, "games"),
        check_foreign_key(games, "white_id", players, "username", "games"),
        check_foreign_key(games, "black_id", players, "username", "games"),
        check_foreign_key(games, "opening_code", openings, "opening_code", "games"),
    )


def game_ranking(games: DataFrame) -> DataFrame:
    """Each game ranked within its White player by turns, longest first."""
    g = games.select("white_id", "game_id", "turns")
    return rank_within(g, "white_id", "turns", descending=True, out="turn_rank").select(
        "white_id", "game_id", "turns", "turn_rank"
    )


def white_experience(games: DataFrame) -> DataFrame:
    """White's accepted games per player, written once. Spark splits a join on a
    very active player only if both sides come straight from a shuffle, and a
    stored table does; a fresh aggregation does not."""
    counts = games.groupBy("white_id").agg(F.count(F.lit(1)).alias("white_experience"))
    path = f"{output_path(games.sparkSession, 'tables', 'white_experience')}/{uuid.uuid4().hex}"
    counts.write.parquet(path)
    return games.sparkSession.read.schema(counts.schema).parquet(path)


def feature_rows(games: DataFrame, openings: DataFrame, experience: DataFrame) -> DataFrame:
    """Per game: signed rating gap, turns, rated, opening short name, White's
    accepted-game count and the result label.

    ``white_experience`` counts all of the player's White games, later ones
    included, so it looks ahead in time; keep that in mind before training
    on it."""
    return (
        games.join(openings.select("opening_code", "opening_shortname"), "opening_code", "left")
        .join(experience, "white_id", "left")
        .select(
            "game_id",
            (F.col("white_rating") - F.col("black_rating")).alias("rating_diff"),
            "turns",
            F.col("rated").cast("int").alias("rated"),
            "opening_shortname",
            "white_experience",
            F.col("winner").alias("label"),
        )
    )


WAREHOUSE_TABLES = ["players", "openings", "games"]
BY_PLAYER = ["white_id", "game_id"]


def load_warehouse(accepted: DataFrame, root: str) -> dict[str, DataFrame]:
    """Derive the three tables from accepted games, write each once aside,
    check every constraint and the row counts on what was written, and only
    then put them in force below ``root``. Returns the stored tables.

    Games lie in the order of White's name, so that looking up a player opens
    few files; a very active player's games are spread by number. Finding the
    ranges reads ``accepted`` once more."""
    spark = accepted.sparkSession
    # conform to the declared table schemas (types, column order, defaults)
    tables = {
        "players": conform(players_dim(accepted), PLAYERS_SCHEMA, defaults={"total_games": 0}),
        "openings": conform(openings_dim(accepted), OPENINGS_SCHEMA),
        "games": conform(games_fact(accepted), GAMES_SCHEMA).repartitionByRange(*BY_PLAYER).sortWithinPartitions(*BY_PLAYER),
    }
    load, stored, rows = stage_tables(tables, root, looked_up_by=("username", "white_id", "black_id"))
    counts = [check_row_count(stored[name], rows[name], name) for name in WAREHOUSE_TABLES]
    enforce(union_reports(warehouse_report(**stored), *counts))
    publish(spark, root, load)
    return stored


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end load: classify raw rows (quarantining rejects), load the
    three tables (see ``load_warehouse``), then write the ranking and feature
    exports. Returns ``table_name, row_count`` of the tables in force."""
    accepted, _ = _split_stored(spark, data_dir)
    stored = load_warehouse(accepted, _out(spark, data_dir, "warehouse"))
    write_csv(game_ranking(stored["games"]), _out(spark, data_dir, "export_game_ranks"))
    features = feature_rows(stored["games"], stored["openings"], white_experience(stored["games"]))
    write_csv(features, _out(spark, data_dir, "export_feature_table"))
    counts = [t.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, t in stored.items()]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


RESULTS_BY_OPENING = """
SELECT o.opening_shortname, count(*) AS games, avg(CASE WHEN g.winner = 'White' THEN 1.0D ELSE 0.0D END) AS white_wins,
       avg(p.last_rating) AS white_rating
FROM games g JOIN openings o ON o.opening_code = g.opening_code JOIN players p ON p.username = g.white_id
GROUP BY o.opening_shortname
"""


def _tables_in_force(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    root = _out(spark, data_dir, "warehouse")
    return published_tables(spark, root, WAREHOUSE_TABLES) or load_warehouse(load_accepted(spark, data_dir), root)


def warehouse_sql(spark: SparkSession, data_dir: str, statement: str = RESULTS_BY_OPENING) -> DataFrame:
    """The rows of any Spark SQL statement over the tables ``players``,
    ``openings`` and ``games`` in force. Loads the warehouse first if it was never
    loaded. By default: games, White's wins and ratings per opening."""
    return query(spark, statement, **_tables_in_force(spark, data_dir))


def player_lookup(spark: SparkSession, data_dir: str, player: str | None = None) -> DataFrame:
    """The games ``player`` played as White, from the stored games table, of which
    only the files that may hold this name are opened. Loads the warehouse first
    if it was never loaded. By default the player with the most games."""
    tables = _tables_in_force(spark, data_dir)
    if player is None:
        most = tables["players"].orderBy(F.col("total_games").desc(), "username").first()
        player = most["username"] if most else ""
    return tables["games"].where(F.col("white_id") == player)


PLAYER_LOOKUP_SQL = ACCEPTED_CTE + _SQL_APPEARANCES + """
SELECT game_id, white_id, black_id, winner, victory_status, turns, time_increment, CAST(rated AS INTEGER) AS rated,
       opening_code, white_rating, black_rating
FROM accepted WHERE white_id = (SELECT username FROM a GROUP BY username ORDER BY count(*) DESC, username LIMIT 1)
"""


BUILD_WAREHOUSE_SQL = ACCEPTED_CTE + _SQL_APPEARANCES + """
SELECT 'players' AS table_name, count(DISTINCT username)::BIGINT AS row_count FROM a
UNION ALL SELECT 'openings', count(*)::BIGINT FROM openings
UNION ALL SELECT 'games', count(*)::BIGINT FROM accepted
"""


def _stage_and_export(spark: SparkSession, df: DataFrame, stage: str, export: str) -> DataFrame:
    """Compute ``df`` once into a Parquet copy, export that copy as headed CSV
    and return it, so neither the export nor the caller recomputes ``df``. Each
    run has a copy of its own; earlier results stay readable."""
    stage = f"{stage}/{uuid.uuid4().hex}"
    df.write.parquet(stage)
    stored = spark.read.schema(df.schema).parquet(stage)
    write_csv(stored, export)
    return stored


def game_ranks_export(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Rank every accepted game within its White player by turns (ties share
    a rank) and export the ranking as headed CSV."""
    ranking = game_ranking(games_fact(load_accepted(spark, data_dir)))
    return _stage_and_export(
        spark, ranking, _out(spark, data_dir, "game_ranks"), export or _out(spark, data_dir, "export_game_ranks")
    )


GAME_RANKS_EXPORT_SQL = ACCEPTED_CTE + """
SELECT white_id, game_id, turns, CAST(rank() OVER (PARTITION BY white_id ORDER BY turns DESC) AS INTEGER) AS turn_rank
FROM accepted
"""


def feature_table_export(spark: SparkSession, data_dir: str, export: str | None = None) -> DataFrame:
    """Build the per-game feature table and export it as headed CSV."""
    accepted = load_accepted(spark, data_dir)
    games = games_fact(accepted)
    features = feature_rows(games, openings_dim(accepted), white_experience(games))
    return _stage_and_export(
        spark, features, _out(spark, data_dir, "feature_table"), export or _out(spark, data_dir, "export_feature_table")
    )


FEATURE_TABLE_EXPORT_SQL = ACCEPTED_CTE + """
, e AS (SELECT white_id, count(*)::BIGINT AS white_experience FROM accepted GROUP BY white_id)
SELECT a.game_id, a.white_rating - a.black_rating AS rating_diff, a.turns, CAST(a.rated AS INTEGER) AS rated,
       o.opening_shortname, e.white_experience, a.winner AS label
FROM accepted a LEFT JOIN openings o USING (opening_code) LEFT JOIN e USING (white_id)
"""
