"""Temperature anomaly series: trailing means, signs, hottest years, monthly
means by decade, and the agreement of annual and monthly figures.

Windows here are partitioned by series (``Source``); a series holds at most
one row per month of its span, so each window partition is bounded by time,
not by how many series the data holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gambit.functions.columns import month_name, sign_label
from gambit.operators.least_squares import period_effects
from gambit.operators.windows import rolling_mean_bounded
from gambit.sources.tables import read_table

_MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"


def parse_month(c: str = "Year") -> Column:
    """First day of a 'yyyy-MM' month; NULL for anything else."""
    col = F.col(c)
    return F.when(
        col.rlike(_MONTH_TEXT),
        F.make_date(F.substring(col, 1, 4).cast("int"), F.substring(col, 6, 2).cast("int"), F.lit(1)),
    )


_SQL_MONTH = (
    "CASE WHEN regexp_full_match(Year, '[0-9]{4}-(0[1-9]|1[0-2])') "
    "THEN make_date(CAST(substr(Year, 1, 4) AS INTEGER), CAST(substr(Year, 6, 2) AS INTEGER), 1) END"
)


def annual_anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and year: 10-year trailing mean of the non-NULL anomalies
    (fewer years at the start), the sign, and the earliest hottest year."""
    t = read_table(spark, data_dir, "temp_annual")
    t = rolling_mean_bounded(t, ["Source"], [F.col("Year")], "Mean", 10, min_periods=1, out="rolling_10")
    series = Window.partitionBy("Source")
    t = t.withColumn("__hot", F.when(F.col("Mean").isNotNull(), F.struct(-F.col("Mean"), F.col("Year"))))
    hottest = F.min_by("Year", F.col("__hot")).over(series)
    return t.select(
        "Source",
        "Year",
        "Mean",
        "rolling_10",
        sign_label("Mean").alias("sign"),
        F.coalesce(F.col("Year") == hottest, F.lit(False)).alias("is_hottest"),
    )


ANNUAL_ANOMALY_TREND_SQL = """
WITH t AS (SELECT *, avg(Mean) OVER (PARTITION BY Source ORDER BY Year ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS rolling_10
           FROM temp_annual),
h AS (SELECT Source, arg_min(Year, struct_pack(m := -Mean, y := Year)) AS hot FROM temp_annual WHERE Mean IS NOT NULL GROUP BY Source)
SELECT Source, Year, Mean, rolling_10,
       CASE WHEN Mean > 0 THEN 'above' WHEN Mean <= 0 THEN 'below' END AS sign,
       coalesce(Year = h.hot, false) AS is_hottest
FROM t LEFT JOIN h USING (Source)
"""


def anomaly_month_by_decade(spark: SparkSession, data_dir: str, source: str = "GISTEMP", first_decade: int = 1950) -> DataFrame:
    """Mean anomaly of one series per calendar month and decade, decades
    from ``first_decade``. The series filter reaches the Parquet scan."""
    t = read_table(spark, data_dir, "temp_monthly").where(F.col("Source") == source)
    t = t.withColumn("__d", parse_month("Year")).where(F.col("__d").isNotNull())
    t = t.withColumn("month", F.month("__d")).withColumn("decade", (F.floor(F.year("__d") / 10) * 10).cast("int"))
    return (
        t.where(F.col("decade") >= first_decade)
        .groupBy("month", "decade")
        .agg(F.avg("Mean").alias("avg_anomaly"))
        .select("month", month_name("month").alias("month_name"), "decade", "avg_anomaly")
    )


ANOMALY_MONTH_BY_DECADE_SQL = f"""
WITH t AS (SELECT {_SQL_MONTH} AS d, Mean FROM temp_monthly WHERE Source = 'GISTEMP'),
u AS (SELECT CAST(month(d) AS INTEGER) AS month, CAST(floor(year(d) / 10) * 10 AS INTEGER) AS decade, Mean FROM t WHERE d IS NOT NULL)
SELECT month, strftime(make_date(2000, month, 1), '%b') AS month_name, decade, avg(Mean) AS avg_anomaly
FROM u WHERE decade >= 1950 GROUP BY month, decade
"""


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_table(spark, data_dir, "temp_monthly").dropDuplicates()
    return t.withColumn("month", parse_month("Year")).where(F.col("month").isNotNull())


def station_rolling_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-month mean of every monthly series (exact repeats once)."""
    t = _monthly(spark, data_dir)
    t = rolling_mean_bounded(t, ["Source"], [F.col("month")], "Mean", 12, min_periods=1, out="rolling_12")
    return t.select("Source", "month", "Mean", "rolling_12")


STATION_ROLLING_MONTHLY_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM temp_monthly), u AS (SELECT Source, {_SQL_MONTH} AS month, Mean FROM t)
SELECT Source, month, Mean,
       avg(Mean) OVER (PARTITION BY Source ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS rolling_12
FROM u WHERE month IS NOT NULL
"""


def annual_monthly_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published annual anomaly beside the mean of its series' monthly
    values for that year. Months are aggregated per (series, year) before
    the join, so the join sees one row per series-year on each side."""
    annual = read_table(spark, data_dir, "temp_annual")
    monthly = (
        _monthly(spark, data_dir)
        .groupBy("Source", F.year("month").alias("Year"))
        .agg(F.count("Mean").alias("months"), F.avg("Mean").alias("monthly_mean"))
    )
    j = annual.join(monthly, ["Source", "Year"], "left")
    return j.select(
        "Source",
        "Year",
        F.col("Mean").alias("annual"),
        F.coalesce("months", F.lit(0)).cast("long").alias("months"),
        "monthly_mean",
        F.abs(F.col("Mean") - F.col("monthly_mean")).alias("abs_diff"),
    )


ANNUAL_MONTHLY_RECONCILE_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM temp_monthly), u AS (SELECT Source, {_SQL_MONTH} AS d, Mean FROM t),
m AS (SELECT Source, CAST(year(d) AS INTEGER) AS Year, count(Mean) AS months, avg(Mean) AS monthly_mean FROM u WHERE d IS NOT NULL GROUP BY 1, 2)
SELECT a.Source, a.Year, a.Mean AS annual, coalesce(m.months, 0)::BIGINT AS months, m.monthly_mean, abs(a.Mean - m.monthly_mean) AS abs_diff
FROM temp_annual a LEFT JOIN m ON a.Source = m.Source AND a.Year = m.Year
"""


COMPOSITES = ("GISTEMP", "gcag")  # global series that combine stations already


def station_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """One yearly series from all stations. Each station keeps an offset of its own,
    so stations that start or end in different years do not bend the series."""
    finite = ~F.isnan("Mean") & (F.abs("Mean") < float("inf"))
    rows = read_table(spark, data_dir, "temp_annual").where(~F.col("Source").isin(*COMPOSITES) & F.col("Year").isNotNull() & finite)
    return period_effects(rows, "Source", "Year", "Mean").toDF("year", "stations", "anomaly")
