"""Streaming-title catalogue: running times, countries, genres, seasons and
titles added per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gambit.functions.columns import extract_number, strip
from gambit.operators.chart_data import histogram
from gambit.operators.reshape import split_explode
from gambit.plans.games import sql_histogram
from gambit.sources.tables import read_table

# Full English month names, January first; dates are matched case-sensitively.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_titles")


def movie_duration_histogram(spark: SparkSession, data_dir: str, bins: int = 40) -> DataFrame:
    """``bins``-bin histogram of movie running times in minutes (the first
    run of digits in ``duration``)."""
    movies = _titles(spark, data_dir).where(F.col("type") == "Movie")
    h = histogram(movies, {"minutes": extract_number("duration")}, bins)
    return h.select("bin", "bin_lo", "bin_hi", "count")


MOVIE_DURATION_HISTOGRAM_SQL = "WITH m AS (SELECT * FROM catalog_titles WHERE type = 'Movie')" + sql_histogram(
    {"minutes": "TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS DOUBLE)"}, 40, "m", False
).replace("SELECT g.measure, g.bin", "SELECT g.bin", 1)


def top_title_countries(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` countries listed most often; each listed country counts once
    per title, tokens split on ', ' exactly and kept as written."""
    tokens = split_explode(_titles(spark, data_dir), "country", ", ")
    return (
        tokens.groupBy("country")
        .agg(F.count(F.lit(1)).alias("titles"))
        .orderBy(F.col("titles").desc(), F.col("country").asc())
        .limit(k)
    )


TOP_TITLE_COUNTRIES_SQL = """
WITH t AS (SELECT unnest(string_split(country, ', ')) AS country FROM catalog_titles WHERE country IS NOT NULL)
SELECT country, count(*)::BIGINT AS titles FROM t GROUP BY country ORDER BY titles DESC, country LIMIT 10
"""


def parse_added_date(c: str = "date_added") -> F.Column:
    """'MonthName d, yyyy' after stripping white space; NULL when the text
    does not match exactly or names an impossible day."""
    text = strip(c)
    pattern = r"^(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})$"
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.regexp_extract(text, pattern, 1)).cast("int")
    day = F.regexp_extract(text, pattern, 2).try_cast("int")
    year = F.regexp_extract(text, pattern, 3).try_cast("int")
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(pattern), stamp.cast("date"))


def list_items(c: str) -> F.Column:
    """The pieces between ', ', without commas and white space at their ends;
    empty pieces are dropped, a NULL text gives a NULL list."""
    trimmed = F.transform(F.split(c, ", "), lambda x: F.regexp_replace(x, r"(?U)^[\s,]+|[\s,]+\z", ""))
    return F.filter(trimmed, lambda x: x != "")


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per title: the date it was added, running time or number
    of seasons, and lists of countries and genres. What cannot be read becomes
    NULL; no title is lost."""
    number = extract_number("duration", "int")
    return _titles(spark, data_dir).dropDuplicates(["show_id"]).select(
        "show_id",
        "type",
        "title",
        "director",
        list_items("country").alias("countries"),
        parse_added_date().alias("date_added"),
        "release_year",
        "rating",
        F.when(F.col("type") == "Movie", number).alias("minutes"),
        F.when(F.col("type") == "TV Show", number).alias("seasons"),
        list_items("listed_in").alias("genres"),
        "description",
    )


def titles_added_per_year(spark: SparkSession, data_dir: str, first: int = 2013, last: int = 2021) -> DataFrame:
    """Movies and shows added per year from ``first`` to ``last``, zero for
    a type with none; unparseable dates are dropped."""
    t = _titles(spark, data_dir).withColumn("year_added", F.year(parse_added_date()))
    t = t.where(F.col("year_added").between(first, last) & F.col("type").isin("Movie", "TV Show"))
    return t.groupBy("year_added").agg(
        F.count_if(F.col("type") == "Movie").alias("movies"),
        F.count_if(F.col("type") == "TV Show").alias("tv_shows"),
    )


_SQL_MONTHS = "[" + ", ".join(f"'{m}'" for m in MONTH_NAMES) + "]"
_SQL_DATE_RE = "^(" + "|".join(MONTH_NAMES) + ") ([0-9]{1,2}), ([0-9]{4})$"

TITLES_ADDED_PER_YEAR_SQL = f"""
WITH s AS (SELECT type, regexp_replace(date_added, '^\\s+|\\s+$', '', 'g') AS d FROM catalog_titles),
p AS (SELECT type, CASE WHEN regexp_matches(d, '{_SQL_DATE_RE}') THEN
        try_strptime(lpad(CAST(list_position({_SQL_MONTHS}, regexp_extract(d, '{_SQL_DATE_RE}', 1)) AS VARCHAR), 2, '0')
                     || '-' || lpad(regexp_extract(d, '{_SQL_DATE_RE}', 2), 2, '0') || '-' || regexp_extract(d, '{_SQL_DATE_RE}', 3), '%m-%d-%Y') END AS ts
      FROM s)
SELECT CAST(year(ts) AS INTEGER) AS year_added, count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS tv_shows
FROM p WHERE ts IS NOT NULL AND year(ts) BETWEEN 2013 AND 2021 AND type IN ('Movie', 'TV Show') GROUP BY 1
"""


def title_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per (type, genre); each listed genre counts once per title."""
    t = _titles(spark, data_dir).where(F.col("type").isNotNull())
    g = split_explode(t, "listed_in", ", ", out="genre", keep=["type"])
    return g.groupBy("type", "genre").agg(F.count(F.lit(1)).alias("titles"))


TITLE_GENRE_COUNTS_SQL = """
WITH t AS (SELECT type, unnest(string_split(listed_in, ', ')) AS genre FROM catalog_titles
           WHERE listed_in IS NOT NULL AND type IS NOT NULL)
SELECT type, genre, count(*)::BIGINT AS titles FROM t GROUP BY 1, 2
"""


def show_seasons_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many TV shows have each number of seasons."""
    t = _titles(spark, data_dir).where(F.col("type") == "TV Show")
    s = t.select(extract_number("duration", "int").alias("seasons")).where(F.col("seasons").isNotNull())
    return s.groupBy("seasons").agg(F.count(F.lit(1)).alias("titles"))


SHOW_SEASONS_COUNTS_SQL = """
WITH t AS (SELECT TRY_CAST(nullif(regexp_extract(duration, '([0-9]+)', 1), '') AS INTEGER) AS seasons
           FROM catalog_titles WHERE type = 'TV Show')
SELECT seasons, count(*)::BIGINT AS titles FROM t WHERE seasons IS NOT NULL GROUP BY 1
"""
