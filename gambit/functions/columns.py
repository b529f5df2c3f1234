"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "COUNTRY_ALIASES",
    "MONTH_ABBREVIATIONS",
    "classify_length",
    "cut",
    "extract_number",
    "is_time_control",
    "month_name",
    "opening_family",
    "parse_date",
    "pct",
    "prefix_before",
    "ratio_half_up",
    "rating_group",
    "recode",
    "recode_country",
    "sign_label",
    "strip",
    "time_control_part",
]

# Country spellings found in the player registry and the name each maps to.
# Matching is exact: case and surrounding spaces matter.
COUNTRY_ALIASES = {
    "RUS": "Russia",
    "russian federation": "Russia",
    "US": "United States",
    "USA": "United States",
    "united states": "United States",
    "UA": "Ukraine",
    "BRA": "Brazil",
    "brazil": "Brazil",
    "GB": "United Kingdom",
    "UK": "United Kingdom",
    "united kingdom": "United Kingdom",
    "DE": "Germany",
    "Deutschland": "Germany",
    "FR": "France",
    "france": "France",
    "PL": "Poland",
    "poland": "Poland",
    "IN": "India",
    "ES": "Spain",
}

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks, no-break and other Unicode spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+\z", "")


def prefix_before(c, sep: str = ":") -> Column:
    """Text before the first ``sep`` (all of it if there is none), stripped."""
    return strip(F.substring_index(_col(c), sep, 1))


def opening_family(c="opening_fullname") -> Column:
    """Opening family: the full name up to its first ':' with white space stripped."""
    return prefix_before(c, ":")


_TIME_CONTROL = r"^[0-9]+\+[0-9]+\z"


def _part(c: Column, i: int) -> Column:
    return F.split_part(c, F.lit("+"), F.lit(i)).try_cast("int")


def is_time_control(c="time_increment") -> Column:
    """True when the text is two unsigned integers joined by one '+', no spaces,
    and both fit an int."""
    c = _col(c)
    return F.coalesce(c.rlike(_TIME_CONTROL) & _part(c, 1).isNotNull() & _part(c, 2).isNotNull(), F.lit(False))


def time_control_part(c, i: int) -> Column:
    """Part ``i`` (1 = base minutes, 2 = increment seconds) of a ``base+inc``
    time control as an int; NULL for both parts when the text is not well
    formed."""
    c = _col(c)
    return F.when(is_time_control(c), _part(c, i))


def extract_number(c, as_type: str = "double") -> Column:
    """First run of ASCII digits as a number; NULL when there is none."""
    return F.regexp_extract(_col(c), r"([0-9]+)", 1).try_cast(as_type)


def recode(c, mapping: dict[str, str]) -> Column:
    """Exact lookup in a literal map; unmapped values and NULL pass through."""
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def recode_country(c="country") -> Column:
    return recode(c, COUNTRY_ALIASES)


def classify_length(turns="turns") -> Column:
    """'Short' below 20 plies, 'Medium' from 20 to 40, anything else 'Long'."""
    t = _col(turns)
    return F.when(t < 20, "Short").when(t <= 40, "Medium").otherwise("Long")


def cut(c, edges: list[float], labels: list[str]) -> Column:
    """Right-closed bins (e0, e1], (e1, e2], ...; values outside are NULL."""
    c = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > lo) & (c <= hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def rating_group(c="white_rating") -> Column:
    """'low' (0, 1400], 'medium' (1400, 1800], 'high' (1800, 3000]."""
    return cut(c, [0, 1400, 1800, 3000], ["low", "medium", "high"])


def sign_label(c) -> Column:
    """'above' for values above zero, 'below' at or under it, NULL for NULL."""
    c = _col(c)
    return F.when(c > 0, "above").when(c <= 0, "below")


def month_name(month) -> Column:
    """Three-letter English month name of a month number 1-12."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.try_element_at(names, _col(month).cast("int"))


def parse_date(c, fmt: str, strict: bool = False) -> Column:
    """Date from text in the Spark datetime pattern ``fmt``. Lenient by
    default (text that does not parse becomes NULL); with ``strict`` the job
    fails on such text instead."""
    return F.to_date(_col(c), fmt) if strict else F.try_to_date(_col(c), fmt)


def ratio_half_up(num, den, scale: int) -> Column:
    """``num / den`` rounded half up to ``scale`` decimals, computed exactly in
    integer arithmetic for non-negative integer ``num`` and positive ``den``.
    NULL when ``den`` is 0 or NULL."""
    num, den = _col(num).cast("long"), _col(den).cast("long")
    k = 10**scale
    top = num * (2 * k) + den
    bottom = den * 2
    quotient = (top - top % bottom) / bottom
    return F.when(den > 0, quotient.cast("long").cast("double") / k)


def pct(part, whole) -> Column:
    """100 * part / whole as a double; NULL when whole is 0."""
    return F.when(_col(whole) != 0, _col(part).cast("double") * 100 / _col(whole))
