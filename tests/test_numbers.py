"""Test number parsing, number formatting and timestamp truncation."""

from __future__ import annotations

from datetime import UTC, date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankmeans.frames import create_local_df
from rankmeans.functions.dates import truncate_to_period
from rankmeans.functions.numbers import (
    all_finite,
    number_text,
    parse_number_at,
    parse_numbers,
)
from tests import brute_force as brute
from tests.made_up import EDGE_CASE_CSV_LINES
from tests.support import collect_rows


@pytest.mark.parametrize(
    "dtype, python_type", [("double", float), ("float", np.float32)]
)
def test_parser_accepts_only_decimal_numbers(spark, dtype, python_type):
    # Fuzz with strings that resemble what a lenient parser would accept.
    rng = Random(1)
    fuzz_lines = [
        "".join(rng.choices("0112399..eE+- ,,dfx\t", k=rng.randint(0, 8)))
        for _ in range(5000)
    ]
    lines_df = create_local_df(
        spark, [(line,) for line in fuzz_lines + EDGE_CASE_CSV_LINES], "line string"
    )
    numbers = parse_numbers(F.col("line"), dtype)
    parsed_df = lines_df.select(
        "line", numbers, all_finite(numbers), parse_number_at(F.col("line"), 1, dtype)
    )
    for line, values, is_valid, second_value in collect_rows(parsed_df):
        expected = brute.parse_line(line, python_type)
        assert [
            value if brute.finite([value]) else None for value in values
        ] == expected, line
        assert is_valid == brute.finite(expected)
        assert (second_value if brute.finite([second_value]) else None) == (
            expected[1] if len(expected) > 1 else None
        )


@pytest.mark.parametrize("ending", ["7", " 7e0 ,,"])
def test_multi_megabyte_line_is_fully_parsed(spark, ending):
    numbers = parse_numbers(F.col("line"))
    lines_df = create_local_df(spark, [("0.25," * 400_000 + ending,)], "line string")
    assert collect_rows(
        lines_df.select(F.size(numbers), F.element_at(numbers, -1))
    ) == [(400_001, 7.0)]


def test_numbers_are_formatted_as_shortest_round_trip_decimal(spark):
    rng = np.random.default_rng(2)
    edge_cases = [
        0.0,
        1.0,
        0.001,
        0.0009999,
        5e-4,
        1e7,
        9999999.0,
        2e23,
        1e23,
        2.82879384806159e17,
        0.1 + 0.2,
        1.7e308,
    ]
    random_values = rng.random(3000) * 10.0 ** rng.integers(-30, 30, 3000)
    values = [
        *edge_cases,
        *random_values,
        *(float(f"{value:.3g}") for value in -random_values),
    ]
    formatted_df = create_local_df(spark, zip(values), "value double").select(
        "value", number_text(F.col("value"))
    )
    for value, text in collect_rows(formatted_df):
        if value == 0 or 1e-3 <= abs(value) < 1e7:
            assert text == repr(value)
        else:
            assert text == np.format_float_scientific(
                value, trim="0", exp_digits=1
            ).upper().replace("+", "")


def test_truncate_to_period_uses_utc(spark):
    timestamps = [
        datetime(2025, 3, 31, 23, 59, 59, 999999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
    ]
    period_starts = (
        truncate_to_period("at", period) for period in ("week", "month", "quarter")
    )
    assert collect_rows(
        create_local_df(spark, zip(timestamps), "at timestamp").select(*period_starts)
    ) == [
        (date(2025, 3, 31), date(2025, 3, 1), date(2025, 1, 1)),
        (date(1969, 12, 29), date(1969, 12, 1), date(1969, 10, 1)),
    ]
