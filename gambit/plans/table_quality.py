"""Data-quality reports over every input table of the project: missing
values, distinct values, repeated rows and keys, and sparse columns.

Each table is profiled by one aggregation; the per-table results are
unioned, so the job scans every table once per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.operators.profile import distinct_counts, drop_sparse_columns, duplicate_count, null_profile, sparse_columns as sparse_of
from gambit.session import output_path
from gambit.sources.tables import PROJECT_TABLES, read_table, table_path


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in PROJECT_TABLES}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and percentage of every column of every table (NaN
    counts as missing; an empty string does not)."""
    return _union([null_profile(df, name) for name, df in _tables(spark, data_dir).items()])


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-NULL values and presence of NULL, every column."""
    return _union([distinct_counts(df, name) for name, df in _tables(spark, data_dir).items()])


def table_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, surplus repeated rows and surplus repeated keys
    (the table's first column)."""
    frames = []
    for name, df in _tables(spark, data_dir).items():
        key = PROJECT_TABLES[name]
        frames.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                "n_rows",
                duplicate_count(df, name="d").scalar().alias("duplicate_rows"),
                duplicate_count(df, [key], name="d").scalar().alias("duplicate_keys"),
            )
        )
    return _union(frames)


def sparse_columns(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Columns whose missing share reaches ``threshold`` (nothing is dropped)."""
    return sparse_of(table_null_profile(spark, data_dir), threshold)


def sparse_columns_drop(spark: SparkSession, data_dir: str, threshold: float = 0.9, target: str | None = None) -> DataFrame:
    """Write every table again without its mostly empty columns, to
    ``<target>/<table>.parquet`` (replacing an earlier copy), and report per
    table the rows written and the columns dropped.

    Parquet stores no rows without columns: where every column is mostly empty,
    all count as dropped, and an empty table replaces the earlier copy."""
    target = target or output_path(spark, "tables", "without_sparse_columns", data_dir)
    report = []
    for name, df in _tables(spark, data_dir).items():
        kept = drop_sparse_columns(df, threshold)
        written = kept if kept.columns else df.limit(0)
        written.write.mode("overwrite").parquet(table_path(target, name))
        rows = spark.read.schema(written.schema).parquet(table_path(target, name)).count()
        dropped = [c for c in df.columns if c not in kept.columns]
        report.append((name, rows, len(df.columns), len(kept.columns), dropped))
    return spark.createDataFrame(report, "table_name string, n_rows long, columns_before int, columns_after int, dropped array<string>")


# Stored columns of each table, in order, as (name, is_floating); the
# reference statements below are written out from them.
TABLE_COLUMNS = {
    "games_raw": [
        ("game_id", False), ("rated", False), ("created_at", False), ("turns", False), ("victory_status", False),
        ("winner", False), ("time_increment", False), ("white_id", False), ("white_rating", False),
        ("black_id", False), ("black_rating", False), ("moves", False), ("opening_code", False),
        ("opening_fullname", False), ("opening_shortname", False), ("opening_response", False),
        ("opening_variation", False), ("opening_ply", False),
    ],
    "player_registry": [
        ("username", False), ("display_name", False), ("country", False), ("registered_year", False),
        ("rating_registry", False), ("total_games_registry", False), ("account_status", False),
        ("email_verified", False), ("join_platform", False),
    ],
    "temp_monthly": [("Source", False), ("Year", False), ("Mean", True)],
    "temp_annual": [("Source", False), ("Year", False), ("Mean", True)],
    "catalog_titles": [
        ("show_id", False), ("type", False), ("title", False), ("director", False), ("country", False),
        ("date_added", False), ("release_year", False), ("rating", False), ("duration", False),
        ("listed_in", False), ("description", False),
    ],
    "health_indicators": [
        ("country", False), ("year", False), ("status", False), ("life_expectancy", True),
        ("adult_mortality", True), ("infant_deaths", False), ("alcohol", True), ("bmi", True), ("gdp", True),
        ("population", True), ("schooling", True), ("hiv_aids", True),
    ],
}


def _sql_missing(col: str, floating: bool) -> str:
    return f'("{col}" IS NULL OR isnan("{col}"))' if floating else f'"{col}" IS NULL'


TABLE_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE {_sql_missing(c, fl)})::BIGINT AS nulls,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE {_sql_missing(c, fl)}) AS DOUBLE) * 100 / count(*) END AS null_pct
FROM {t}"""
    for t, cols in TABLE_COLUMNS.items()
    for c, fl in cols
)

COLUMN_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT "{c}")::BIGINT AS distinct_values,
  coalesce(bool_or("{c}" IS NULL), false) AS has_null FROM {t}"""
    for t, cols in TABLE_COLUMNS.items()
    for c, _ in cols
)

TABLE_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS n_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT "{PROJECT_TABLES[t]}" FROM {t})))::BIGINT AS duplicate_keys FROM {t}"""
    for t in TABLE_COLUMNS
)

SPARSE_COLUMNS_SQL = f"""
WITH p AS ({TABLE_NULL_PROFILE_SQL})
SELECT table_name, column_name, CAST(nulls AS DOUBLE) / n_rows AS null_share FROM p
WHERE n_rows > 0 AND CAST(nulls AS DOUBLE) / n_rows >= 0.9
"""
