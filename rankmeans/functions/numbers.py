"""Numeric text utilities: splitting comma-separated lines, strict parsing and shortest round-trip formatting."""

from __future__ import annotations

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "Infinity", "1d", hexadecimal and tabs, and incurs an exception for every invalid field, so
# fields are validated against this pattern first. Possessive quantifiers keep matching linear on megabyte-long lines.
_DECIMAL_PATTERN = r" *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+"
_NON_DECIMAL_FIELD_PATTERN = rf"(?<![^,])(?!{_DECIMAL_PATTERN}(?![^,]))[^,]*+"
# Fast path: most lines contain only unsigned decimals such as 7 and 0.5, which are cheaper to match.
_UNSIGNED_DECIMAL_LINE_PATTERN = r"\A\d++(?:\.\d++)?+(?:,\d++(?:\.\d++)?+)*+\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite (null for null input). The predicate can be pushed down to Parquet scans."""
    return (value > -inf) & (value < inf)


def all_finite(values: Column) -> Column:
    """Check whether an array is non-empty and contains only finite numbers. Never returns null."""
    # array_contains returns null if there is no match and the array has a null element. NaN sorts above infinity.
    no_nulls = ~F.array_contains(values, inf)
    return F.coalesce(
        no_nulls & (F.array_min(values) > -inf) & (F.array_max(values) < inf),
        F.lit(False),
    )


def split_fields(line: Column) -> Column:
    """Split a line on commas, dropping trailing empty fields. Quotes have no special meaning."""
    trimmed = _strip_trailing_commas(line)
    return F.when(trimmed != "", F.split(trimmed, ",")).otherwise(F.array())


def split_decimal_fields(line: Column) -> Column:
    """Split like :func:`split_fields`, replacing non-decimal fields with the string ``NaN`` so that all can be cast."""
    trimmed = _strip_trailing_commas(line)
    return (
        F.when(line.rlike(_UNSIGNED_DECIMAL_LINE_PATTERN), F.split(line, ","))
        .when(
            trimmed != "",
            F.split(F.regexp_replace(trimmed, _NON_DECIMAL_FIELD_PATTERN, "NaN"), ","),
        )
        .otherwise(F.array())
    )


def parse_numbers(line: Column, dtype: str = "double") -> Column:
    """Parse a comma-separated line into a numeric array, with NaN for non-decimal fields and infinity on overflow."""
    return split_decimal_fields(line).cast(f"array<{dtype}>")


def validate_field_position(position: int) -> None:
    if position < 0:
        raise ValueError(f"a field position counts from 0, got {position}")


def parse_number_at(line: Column, position: int, dtype: str = "double") -> Column:
    """Parse the field at a zero-based position. Returns null if missing or non-decimal, and infinity on overflow."""
    validate_field_position(position)
    # Pad with commas so short lines yield an empty field. Extracting one field costs a third as much as a full split.
    prefix = F.substring_index(F.concat(line, F.lit("," * position)), ",", position + 1)
    field = F.substring_index(prefix, ",", -1)
    return F.when(field.rlike(rf"\A{_DECIMAL_PATTERN}\z"), field).cast(dtype)


def number_text(value: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips, such as ``0.5``, ``4.0`` or ``5.0E-4``."""
    is_fixed_notation = (value == 0) | ((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7))
    return F.coalesce(
        F.when(~is_fixed_notation, _format_shortest_scientific(value)),
        value.cast("string"),
    )


def _format_shortest_scientific(value: Column) -> Column:
    """Format in scientific notation, trying increasing precisions because casts can add extra digits before Java 19."""
    # Java's formatter starts from the same digits as the cast. For integers that fit in a long, use the exact digits.
    integer_text = F.when(
        (F.abs(value) >= 2.0**53) & (F.abs(value) < 2.0**63),
        value.cast("bigint").cast("string"),
    )
    mantissa = F.regexp_replace(integer_text, r"^-?\d", "$0.").cast("decimal(19, 18)")
    exponent = F.regexp_count(integer_text, F.lit(r"\d")) - 1

    def format_if_round_trips(decimals: int) -> Column:
        integer_scientific = F.concat(
            F.bround(mantissa, decimals), F.lit("E"), exponent
        )
        text = F.coalesce(integer_scientific, F.format_string(f"%.{decimals}E", value))
        return F.when(text.try_cast("double") == value, text)

    return F.regexp_replace(
        F.coalesce(*map(format_if_round_trips, (14, 15, 16))),
        r"(\.\d+?)0*E\+?(-?)0*(\d)",
        "$1E$2$3",
    )


def _strip_trailing_commas(line: Column) -> Column:
    return F.rtrim(line, F.lit(","))
