"""Tests for column expressions."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from matricula.functions import names, periods
from matricula.functions.gpa_text import parse_gpa, is_invalid_gpa
from matricula.functions.values import differs, exact_mean
from matricula.sources.scratch import create_literal_table

VALID_NUMERIC_STRINGS = {
    "3.67": "3.67",
    " \t3.5\r\n\x0b\x0c": "3.5",
    "+4.": "4",
    "-.5": "-0.5",
    "87.5": "87.5",
    "2.9999995": "3",
    "-0.0000005": "-0.000001",
    "0.00000049": "0",
    "345e-2": "3.45",
    "5E-7": "0.000001",
    "1e-999999999": "0",
    "0e99999999999": "0",
    "999999999999.9999994": "999999999999.999999",
    "0" * 60 + "1." + "4" * 60: "1.444444",
}

# These malformed strings are synthetic test data.
INVALID_NUMERIC_STRINGS = [
    "",
    " ",
    ".",
    "-",
    "NaN",
    "Infinity",
    "N/A",
    "3,45",
    "3.45/4.0",
    "3..2",
    "3 4",
    "1d",
]
INVALID_NUMERIC_STRINGS += [
    "1e",
    "e1",
    "1e12",
    "1e999999999",
    "999999999999.9999995",
    "9" * 16,
    "0x10",
]
INVALID_NUMERIC_STRINGS += [
    "\u0663.\u0665",
    "3.5\u00a0",
    "3.5\u2028",
    "\x013.5",
    "1" * 4000 + " see remarks",
]


def make_string_df(spark, values):
    """Create a string DataFrame, repartitioned to exercise codegen, which a literal table bypasses."""
    return create_literal_table(spark, zip(values), "text string").repartition(2)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_gpa_returns_exact_decimal_or_null(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    df = make_string_df(spark, [*VALID_NUMERIC_STRINGS, *INVALID_NUMERIC_STRINGS, None])
    parsed = df.select("text", parse_gpa("text"), is_invalid_gpa("text")).collect()
    expected = {
        text: (Decimal(value), False) for text, value in VALID_NUMERIC_STRINGS.items()
    }
    expected |= dict.fromkeys(INVALID_NUMERIC_STRINGS, (None, True)) | {
        None: (None, False)
    }
    assert {text: (value, is_invalid) for text, value, is_invalid in parsed} == expected


def test_parse_gpa_matches_python_decimal_on_random_strings(spark):
    def parse_with_decimal(text):
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip()):
            return None
        value = Decimal(text)
        return (
            value.quantize(Decimal("1e-6"), ROUND_HALF_UP)
            if value.copy_abs() < 10**12
            else None
        )

    rng = random.Random(1)
    samples = {
        "".join(rng.choices("0123459..e-+ ", k=rng.randint(1, 9))) for _ in range(5000)
    }
    parsed = dict(
        make_string_df(spark, samples).select("text", parse_gpa("text")).collect()
    )
    assert parsed == {text: parse_with_decimal(text) for text in samples}


def test_is_regular_term_excludes_only_exact_summer_suffix(spark):
    expected = dict.fromkeys(["201010", "201030 ", "2030", ""], True)
    expected |= {"201030": False, None: None}
    result = make_string_df(spark, expected).select(
        "text", periods.is_regular_term("text")
    )
    assert dict(result.collect()) == expected


def test_period_number_requires_six_ascii_digits(spark):
    expected = {"201810": 201810, "001810": 1810} | dict.fromkeys(
        ["2018", "201810 ", "201810\n"]
    )
    result = make_string_df(spark, expected).select(
        "text", periods.period_number("text")
    )
    assert dict(result.collect()) == expected


def test_dated_table_name_matches_date_suffix(spark):
    name = names.format_dated_table_name(
        "Demo", "input_table", ["XYZ", "ZYX"], date(2000, 6, 3)
    )
    assert name == "demo_input_table_xyz_zyx_03_jun_2000"
    dates_df = create_literal_table(
        spark, [(date(2020, month, 5),) for month in range(1, 13)], "day date"
    )
    for day, suffix in dates_df.select(
        "day", names.format_date_suffix("day")
    ).collect():
        assert (
            names.format_dated_table_name("m", "k", [], day) == f"m_k_{suffix.lower()}"
        )


def test_qualified_name_splits_on_first_dot(spark):
    parts = make_string_df(spark, ["a.b", "a.b.c", "a"]).select(
        *names.split_qualified_name(F.col("text"))
    )
    assert set(parts.collect()) == {("a", "b"), ("a", "b.c"), ("a", None)}


def test_exact_mean_does_not_round_decimals(spark):
    df = create_literal_table(
        spark, zip([*map(Decimal, [1, 0, 0]), None]), "x decimal(3,2)"
    )
    assert df.agg(exact_mean("x")).first()[0] == 1 / 3
    assert df.filter("x IS NULL").agg(exact_mean("x")).first()[0] is None


def test_differs_applies_tolerance_and_is_null_safe(spark):
    pairs = [(1.0, 1.0 + 1e-12), (1.0, 1.1), (None, 1.0), (1.0, None), (None, None)]
    result = (
        create_literal_table(spark, pairs, "a double, b double")
        .select(differs("a", "b"))
        .collect()
    )
    assert [row[0] for row in result] == [False, True, True, True, False]
