"""Declared schemas of the project's inputs and the normalised tables, and a
reader for the Parquet layout ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw export of online games: the sixteen columns the analyses use.
GAMES_RAW_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("rated", T.BooleanType()),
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
    ]
)

# The whole export, all eighteen columns in stored order.
GAMES_EXPORT_SCHEMA = T.StructType(
    [
        *GAMES_RAW_SCHEMA.fields[:2],
        T.StructField("created_at", T.TimestampNTZType()),
        *GAMES_RAW_SCHEMA.fields[2:],
        T.StructField("opening_ply", T.IntegerType()),
    ]
)

# Normalised star schema: every column is required.
PLAYERS_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType(), False),
        T.StructField("last_rating", T.IntegerType(), False),
        T.StructField("total_games", T.LongType(), False),
    ]
)
OPENINGS_SCHEMA = T.StructType(
    [
        T.StructField("opening_code", T.StringType(), False),
        T.StructField("opening_shortname", T.StringType(), False),
        T.StructField("opening_fullname", T.StringType(), False),
    ]
)
GAMES_SCHEMA = T.StructType(
    [
        T.StructField("game_id", T.LongType(), False),
        T.StructField("white_id", T.StringType(), False),
        T.StructField("black_id", T.StringType(), False),
        T.StructField("winner", T.StringType(), False),
        T.StructField("victory_status", T.StringType(), False),
        T.StructField("turns", T.IntegerType(), False),
        T.StructField("time_increment", T.StringType(), False),
        T.StructField("rated", T.IntegerType(), False),
        T.StructField("opening_code", T.StringType(), False),
        T.StructField("white_rating", T.IntegerType(), False),
        T.StructField("black_rating", T.IntegerType(), False),
    ]
)

# Tables the data-quality reports scan, each with the column that keys it.
PROJECT_TABLES = {
    "games_raw": "game_id",
    "player_registry": "username",
    "temp_monthly": "Source",
    "temp_annual": "Source",
    "catalog_titles": "show_id",
    "health_indicators": "country",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as temporary views under the
    given names (common table expressions and all of Spark SQL included)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
