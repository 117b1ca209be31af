"""Cleaning and parsing of delivered text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from trilha.functions.text import clean_text, derive_duration, derive_total, parse_date, parse_decimal, parse_int


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        (" \tAgência\r\n", "Agência"),
        ("   ", None),
        ("", None),
        (None, None),
        ("a  b", "a  b"),
        ("nome ", "nome "),
        ("NA", "NA"),
    ],
)
def test_clean_text(spark, text, expected):
    assert _one(spark, clean_text("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1.234,56", Decimal("1234.56")),
        ("1234,56", Decimal("1234.56")),
        ("1,005", Decimal("1.01")),
        ("-1,005", Decimal("-1.01")),
        ("-0,01", Decimal("-0.01")),
        ("0,00", Decimal("0.00")),
        ("99999999,99", Decimal("99999999.99")),
        ("99999999,995", None),
        ("12.50", None),
        ("1e3", None),
        ("12,", None),
        ("+12", None),
        ("1.23,4", None),
        ("abc", None),
        (None, None),
    ],
)
def test_parse_decimal(spark, text, expected):
    assert _one(spark, parse_decimal("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("29/02/2024", dt.date(2024, 2, 29)),
        ("01/06/2025", dt.date(2025, 6, 1)),
        ("31/02/2025", None),
        ("1/2/2025", None),
        ("2025-02-01", None),
        ("01/02/25", None),
    ],
)
def test_parse_date(spark, text, expected):
    assert _one(spark, parse_date("v"), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("01", 1), ("+7", 7), ("-3", -3), ("2147483647", 2147483647), ("2147483648", None), ("1º", None), ("1.0", None)],
)
def test_parse_int(spark, text, expected):
    assert _one(spark, parse_int("v"), text) == expected


def test_derive_total_and_duration(spark):
    schema = "a decimal(10,2), b decimal(10,2), r decimal(10,2), s date, e date"
    rows = [
        (Decimal("10.00"), None, Decimal("2.50"), dt.date(2025, 1, 1), dt.date(2025, 1, 3)),
        (None, None, None, dt.date(2025, 1, 3), dt.date(2025, 1, 1)),
        (None, None, Decimal("1.00"), None, dt.date(2025, 1, 1)),
    ]
    out = (
        spark.createDataFrame(rows, schema)
        .select(derive_total(["a", "b"], ["r"]).alias("t"), derive_duration("s", "e").alias("d"))
        .collect()
    )
    assert [(r.t, r.d) for r in out] == [(Decimal("7.50"), 3), (None, -1), (Decimal("-1.00"), None)]
    assert spark.createDataFrame(rows, schema).select(derive_total(["a"], ["r"]).alias("t")).schema["t"].dataType.simpleString() == "decimal(12,2)"


def test_all_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("1,00",)], "v string").select(parse_decimal(clean_text("v")).alias("x"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert df.first()["x"] == Decimal("1.00")
    assert F is not None
