"""Scalar functions: cell numbers, labels, month headers, change and rounding."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kpimart.functions import (
    cell_value,
    cell_values,
    column_label,
    header_month,
    month_index,
    month_key,
    pct_change,
    round_half_away,
    strip_unicode,
)

CELL = "struct<kind:string,text:string>"


def _eval(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


@pytest.mark.parametrize(
    "kind,text,expected",
    [
        ("float", "80", 80.0),
        ("percentage", "0.87", 0.87),
        ("string", "99.5", 99.5),
        ("string", " 42 ", 42.0),
        ("string", "-1e-3", -0.001),
        ("string", "-", None),
        ("string", "ND", None),
        ("string", "n/d", None),
        ("string", "*", None),
        ("string", "1,5", None),
        ("string", "0,0", None),
        ("string", "12%", None),
        ("string", "inf", None),
        ("string", "NaN", None),
        ("string", "1e999", None),
        ("string", "1d", None),
        ("empty", None, None),
        ("date", "2019-01-01", None),
    ],
)
def test_cell_value(spark, kind, text, expected):
    got = _eval(spark, [((kind, text),)], f"c {CELL}", cell_value(F.col("c")))[0]
    assert got == expected


def test_cells_of_an_array_are_parsed_once(spark):
    cells = [("float", "1.5"), None, ("float", "Infinity"), ("string", " 2 "), ("string", "ND")]
    df = spark.createDataFrame([(cells,)], f"c array<{CELL}>").select(cell_values(F.col("c")).alias("out"))
    assert df.first()[0] == [1.5, None, None, 2.0, None]
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("as double)") == 2  # one for numeric cells, one for text cells


def test_strip_unicode_keeps_case_and_inner_spaces(spark):
    texts = ["  ALGAR ", "\tOi ", " NOVA  VOZ\n", "   ", "x\x1f"]
    got = _eval(spark, [(t,) for t in texts], "t string", strip_unicode(F.col("t")))
    assert got == ["ALGAR", "Oi", "NOVA  VOZ", "", "x"]


@pytest.mark.parametrize(
    "kind,text,expected",
    [
        ("string", "2019-01", "2019-01"),
        ("string", "2019/03", "2019-03"),
        ("date", "2019-03-15", "2019-03"),
        ("string", "2019-13", None),
        ("string", "mar/19", None),
        ("string", "2019-3", None),
        ("string", "2019-04-15", None),
        ("string", "Total", None),
        ("string", " 2019-01", None),
    ],
)
def test_header_month(spark, kind, text, expected):
    assert _eval(spark, [((kind, text),)], f"c {CELL}", header_month(F.col("c")))[0] == expected


def test_pct_change_defaults_to_zero(spark):
    rows = [(90.0, 60.0), (10.0, 0.0), (None, 5.0), (5.0, None), (30.0, 40.0)]
    got = _eval(spark, rows, "cur double, prev double", pct_change(F.col("cur"), F.col("prev")))
    assert got[:4] == [50.0, 0.0, 0.0, 0.0]
    assert math.isclose(got[4], -25.0)


def test_round_half_away_from_zero(spark):
    rows = [(14.285,), (-14.285,), (1.005,), (2.5e-3,), (-0.001,), (None,)]
    got = _eval(spark, rows, "x double", round_half_away(F.col("x")))
    assert got == [14.29, -14.29, 1.01, 0.0, 0.0, None]


def test_month_index_round_trip(spark):
    keys = ["2019-01", "2019-12", "2020-01", "2013-07"]
    got = _eval(spark, [(k,) for k in keys], "k string", month_key(month_index(F.col("k"))))
    assert got == keys
    idx = _eval(spark, [("2019-12",), ("2020-01",)], "k string", month_index(F.col("k")))
    assert idx[1] - idx[0] == 1


def test_column_label():
    assert column_label("IPÊ TELECOM") == "ipe_telecom"
    assert column_label("ESTRELA MÓVEL") == "estrela_movel"
    assert column_label("NOVAVOZ") == "novavoz"
