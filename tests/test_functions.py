"""Unit vectors for the column-level cleaning and parsing functions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caregrid.functions.cleaning import MISSING_TOKENS, normalize_header, nullify_tokens, strip_ws
from caregrid.functions.numeric import benchmark_flag, exact_mean, round2
from caregrid.functions.parsing import date_key, parse_date, parse_flag, parse_score, parse_whole_int


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@pytest.mark.parametrize("raw,expected", [
    ("Facility ID", "facility_id"),
    ("City/Town", "city_town"),
    (" Score (%) ", "score"),
    ("a__b", "a_b"),
    ("HCAHPS Answer Percent", "hcahps_answer_percent"),
])
def test_normalize_header(raw, expected):
    assert normalize_header(raw) == expected


def test_missing_tokens_are_exact(spark):
    assert len(MISSING_TOKENS) == 24
    values = ["Not Available", "None", "Not Available ", "", " ",
              "not available", " NA", "  ", "-", "Unknown", "x"]
    got = one_col(spark, values, nullify_tokens)
    assert got[:5] == [None] * 5
    assert got[5:] == ["not available", " NA", "  ", "-", "Unknown", "x"]


def test_strip_ws(spark):
    got = one_col(spark, [" al ", "\t010001 ", "  ", "a  b", None, " x　"], strip_ws)
    assert got == ["al", "010001", "", "a  b", None, "x"]


def test_parse_score(spark):
    values = ["91", "91%", "168 minutes", "-3.5", ".5", "1,234", "1e3", "10-20", "OP-18",
              "high", None, "123456789", "99999999.5"]
    got = one_col(spark, values, parse_score)
    assert got == [Decimal("91"), Decimal("91"), Decimal("168"), Decimal("-3.5"), Decimal("0.5"),
                   Decimal("1"), Decimal("1"), Decimal("10"), Decimal("-18"), None, None, None,
                   Decimal("99999999.5")]


def test_parse_whole_int(spark):
    values = ["12", "12.0", " 4 ", "1e3", "-1", "1,234", "12d", "abc", "12.5", None, "3.0",
              "99999999999"]
    got = one_col(spark, values, parse_whole_int)
    assert got == [12, 12, 4, 1000, -1, None, None, None, None, None, 3, None]


def test_parse_flag(spark):
    values = ["Yes", " TRUE ", "no", "False", "Y", "1", "unknown", None, "yes"]
    got = one_col(spark, values, parse_flag)
    assert got == [True, True, False, False, None, None, None, None, True]


def test_parse_date_and_key(spark):
    values = ["07/01/2023", "7/1/2023", "2023-07-01", "02/30/2023", "bad", "13/01/2022",
              "Q3 2022", None]
    got = one_col(spark, values, parse_date)
    july = dt.date(2023, 7, 1)
    assert got == [july, july, july, None, None, None, None, None]
    df = spark.createDataFrame([(july,)], "d date")
    row = df.select(date_key(F.col("d")), F.year("d"), F.quarter("d"), F.month("d"),
                    F.date_format("d", "MMMM")).first()
    assert tuple(row) == (20230701, 2023, 3, 7, "July")


def test_round2_half_away_from_zero(spark):
    # 12.344999999999 is 12.3450000000 at ten decimals, so it rounds up;
    # 12.3449999 stays below the half.
    got = one_col(spark, [1.005, -1.005, 2.675, 0.125, None, 12.344999999999, 12.3449999],
                  round2, "double")
    assert got == [1.01, -1.01, 2.68, 0.13, None, 12.35, 12.34]


def test_benchmark_flag(spark):
    got = one_col(spark, [0.004, -0.004, 0.005, -0.006, None], benchmark_flag, "double")
    assert got == ["At", "At", "Above", "Below", None]


def test_exact_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(Decimal("1.0000"),), (Decimal("2.0000"),), (Decimal("2.0000"),),
                                (None,)], "s decimal(12,4)")
    assert df.agg(exact_mean(F.col("s"))).first()[0] == pytest.approx(5 / 3, rel=1e-15)
    empty = df.filter("s is null")
    assert empty.agg(exact_mean(F.col("s"))).first()[0] is None
