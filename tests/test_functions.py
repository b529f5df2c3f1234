"""Column expressions on hand-picked values, including malformed ones."""

from __future__ import annotations

import pytest


from gambit.functions.columns import (
    classify_length,
    extract_number,
    is_time_control,
    opening_family,
    ratio_half_up,
    rating_group,
    recode_country,
    time_control_part,
)
from gambit.plans.climate import parse_month
from gambit.plans.titles import parse_added_date


def values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_time_control(spark):
    data = [("15+2",), ("15",), ("1+2+3",), (" 10+5",), ("10 + 0",), ("inf",), ("",), (None,), ("99999999999+1",)]
    assert values(spark, data, "t string", is_time_control("t")) == [True, False, False, False, False, False, False, False, False]
    assert values(spark, data, "t string", time_control_part("t", 1))[:2] == [15, None]
    assert values(spark, data, "t string", time_control_part("t", 2))[0] == 2


def test_opening_family_strips_white_space(spark):
    data = [("French Defense : Knight",), ("\tPolish Opening ",), ("A: b: c",), (None,)]
    assert values(spark, data, "n string", opening_family("n")) == ["French Defense", "Polish Opening", "A", None]


def test_recode_country_exact_and_idempotent(spark):
    data = [("USA",), ("usa ",), ("Brasil",), ("UK",), (None,), ("United States",)]
    once = values(spark, data, "c string", recode_country("c"))
    assert once == ["United States", "usa ", "Brasil", "United Kingdom", None, "United States"]
    twice = values(spark, data, "c string", recode_country(recode_country("c")))
    assert twice == once


def test_classes_and_bins(spark):
    data = [(19,), (20,), (40,), (41,), (None,)]
    assert values(spark, data, "t int", classify_length("t")) == ["Short", "Medium", "Medium", "Long", "Long"]
    data = [(0,), (1,), (1400,), (1401,), (1800,), (1801,), (3000,), (3001,), (None,)]
    assert values(spark, data, "r int", rating_group("r")) == [None, "low", "low", "medium", "medium", "high", "high", None, None]


def test_ratio_half_up_is_exact(spark):
    data = [(1005, 1000), (1, 8), (2, 3), (5, 0), (0, 7), (12345, 2)]
    assert values(spark, data, "n long, d long", ratio_half_up("n", "d", 2)) == [1.01, 0.13, 0.67, None, 0.0, 6172.5]


def test_extract_number(spark):
    data = [("90 min",), ("2 Seasons",), ("min",), (None,), ("x12y34",)]
    assert values(spark, data, "d string", extract_number("d", "int")) == [90, 2, None, None, 12]


def test_date_parsers(spark):
    data = [("1880-01",), ("2024-12",), ("2024-13",), ("2024-1",), ("bad",)]
    got = values(spark, data, "y string", parse_month("y").cast("string"))
    assert got == ["1880-01-01", "2024-12-01", None, None, None]
    data = [(" March 5, 2019",), ("march 5, 2019",), ("February 30, 2019",), ("unknown",), ("2019-13-01",), ("December 31, 2021 ",)]
    got = values(spark, data, "d string", parse_added_date("d").cast("string"))
    assert got == ["2019-03-05", None, None, None, None, "2021-12-31"]


def test_time_control_parts_fail_together(spark):
    data = [("99999999999+1",), ("10+99999999999",), ("5+3",)]
    base = values(spark, data, "t string", time_control_part("t", 1))
    inc = values(spark, data, "t string", time_control_part("t", 2))
    assert list(zip(base, inc)) == [(None, None), (None, None), (5, 3)]


def test_parse_date_lenient_and_strict(spark):
    from gambit.functions.columns import parse_date

    data = [("2019-03-05",), ("not a date",)]
    assert [str(v) if v else None for v in values(spark, data, "d string", parse_date("d", "yyyy-MM-dd"))] == ["2019-03-05", None]
    with pytest.raises(Exception):
        values(spark, data, "d string", parse_date("d", "yyyy-MM-dd", strict=True))
