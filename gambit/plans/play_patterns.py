"""How games begin, how long players stay, and what result to expect: opening
lines, monthly retention and chances learned from earlier games."""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.functions.columns import strip
from gambit.plans.games import DISTINCT_CTE, WINNERS, load_accepted, load_distinct, raw_games
from gambit.session import output_path
from gambit.sources.tables import table_path


def opening_ply_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct games and their mean length for each length of the named opening."""
    games = load_distinct(spark, data_dir)
    return games.groupBy("opening_ply").agg(F.count(F.lit(1)).alias("games"), F.avg("turns").alias("avg_turns"))


OPENING_PLY_PROFILE_SQL = DISTINCT_CTE + """
SELECT opening_ply, count(*)::BIGINT AS games, avg(turns) AS avg_turns FROM distinct_games GROUP BY opening_ply
"""


def player_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month's new players, how many play in each later month.

    A player's months are gathered in one aggregation with map-side combining;
    they number at most the months of the export, however active the player."""
    month = F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    seats = raw_games(spark, data_dir).select(F.explode(F.array("white_id", "black_id")).alias("player"), month)
    months = seats.dropna().groupBy("player").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    counts = active.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active"))
    players = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("players", players).select(
        "cohort", "months_since", "players", "active", (100 * F.col("active") / F.col("players")).alias("active_pct")
    )


PLAYER_RETENTION_SQL = """
WITH seats AS (SELECT white_id AS player, date_trunc('month', created_at) AS month FROM games_raw
               UNION SELECT black_id, date_trunc('month', created_at) FROM games_raw),
first AS (SELECT player, min(month) AS cohort FROM seats GROUP BY player),
sizes AS (SELECT cohort, count(*) AS players FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       players::BIGINT AS players, count(*)::BIGINT AS active, 100.0 * count(*) / players AS active_pct
FROM seats JOIN first USING (player) JOIN sizes USING (cohort) GROUP BY cohort, month, players
"""


def opening_tree(spark: SparkSession, data_dir: str, more_than: int = 10) -> DataFrame:
    """Every sequence of first moves that more than ``more_than`` games begin
    with, how many do, and how they ended.

    Lines are counted in stretches of growing length. A line can only be
    frequent if its beginning is, so a stretch reads only the games whose line
    up to it was frequent: few games are followed beyond their opening, and
    the number of stretches grows with the logarithm of the longest line."""
    folder = f"{output_path(spark, 'games', 'opening_tree', table_path(data_dir, 'games_raw'))}/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    moves = F.split(strip("moves"), r"(?U)\s+")
    games = load_distinct(spark, data_dir).where(strip("moves") != "").select(moves.alias("moves"), "winner")
    games = stored(games, "games")
    beginning = lambda ply: F.array_join(F.slice("moves", 1, ply), " ")
    shares = [(100 * F.count_if(F.col("winner") == w) / F.count(F.lit(1))).alias(f"{w.lower()}_pct") for w in WINNERS]
    done, upto, lines = 0, 4, None
    while True:
        plies = F.sequence(F.lit(done + 1), F.least(F.size("moves"), F.lit(upto)))
        longer = games.where(F.size("moves") > done)
        if lines is not None:
            frequent = lines.where(F.col("ply") == done).select("line")
            longer = longer.join(frequent, beginning(done) == F.col("line"), "left_semi")
        begun = longer.select("moves", "winner", F.explode(plies).alias("ply")).select(beginning(F.col("ply")).alias("line"), "ply", "winner")
        counts = begun.groupBy("line", "ply").agg(F.count(F.lit(1)).alias("games"), *shares)
        found = stored(counts.where(F.col("games") > more_than), f"lines/upto={upto}")
        lines = found if lines is None else lines.unionByName(found)
        if found.where(F.col("ply") == upto).isEmpty():
            return lines
        done, upto = upto, 2 * upto


OPENING_TREE_SQL = DISTINCT_CTE + """
, g AS (SELECT string_split_regex(trim(moves), '\\s+') AS m, winner FROM distinct_games WHERE trim(moves) <> ''),
l AS (SELECT m, winner, unnest(range(1, len(m) + 1)) AS ply FROM g)
SELECT array_to_string(m[1:ply], ' ') AS line, CAST(ply AS INTEGER) AS ply, count(*)::BIGINT AS games,
       100.0 * count(*) FILTER (WHERE winner = 'White') / count(*) AS white_pct,
       100.0 * count(*) FILTER (WHERE winner = 'Black') / count(*) AS black_pct,
       100.0 * count(*) FILTER (WHERE winner = 'Draw') / count(*) AS draw_pct
FROM l GROUP BY 1, 2 HAVING count(*) > 10
"""


def result_prediction(spark: SparkSession, data_dir: str, start: datetime.datetime = datetime.datetime(2017, 1, 1)) -> DataFrame:
    """Chances of each result for every accepted game from ``start`` on,
    learned from the earlier ones: a multinomial logistic model of the signed
    and the absolute rating gap.

    Training games are first counted per rating gap and result, so fitting
    reads a table whose size does not grow with the games. One game of each
    result between equals is added, which defines the chances when a result,
    or any earlier game, is missing."""
    gap = (F.col("white_rating") - F.col("black_rating")).alias("gap")
    games = load_accepted(spark, data_dir).select("game_id", gap, F.col("winner").alias("label"), "created_at")
    earlier = F.coalesce(F.col("created_at") < F.lit(start).cast("timestamp_ntz"), F.lit(False))
    counts = games.where(earlier).groupBy("gap", "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    equals = spark.range(1).select(F.lit(0).alias("gap"), F.explode(F.array(*map(F.lit, WINNERS))).alias("label"), F.lit(1.0).alias("weight"))
    number = (F.array_position(F.array(*map(F.lit, WINNERS)), F.col("label")) - 1).cast("double")
    inputs = lambda df: VectorAssembler(inputCols=["signed", "size"], outputCol="features").transform(
        df.withColumns({"signed": F.col("gap") / 400, "size": F.abs("gap") / 400})
    )
    model = LogisticRegression(labelCol="number", weightCol="weight", family="multinomial", regParam=1e-6).fit(
        inputs(counts.unionByName(equals).withColumn("number", number))
    )
    scored = model.transform(inputs(games.where(~earlier))).withColumn("chances", vector_to_array("probability"))
    return scored.select("game_id", *[F.col("chances")[i].alias(f"p_{w.lower()}") for i, w in enumerate(WINNERS)], "label")
