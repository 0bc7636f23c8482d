"""Missing values, lenient casts and exact arithmetic on counts."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    from_json,
    get,
    lit,
    regexp_extract,
    substring,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType

ColumnOrName = Column | str

# Strings that represent a missing value in exported data.
MISSING_TOKENS = ("", "NA")

_SECONDS_PER_DAY = 86_400


def as_column(value: ColumnOrName) -> Column:
    """Resolve a column or column name to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def constant(value: Any, schema: DataType | str) -> Column:
    """Build a single literal from nested lists and dicts. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value)), schema)


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals, hex-encoded to avoid escaping."""
    return ", ".join(f"string(X'{value.encode().hex()}')" for value in values)


def null_if_missing(
    text: ColumnOrName, tokens: Sequence[str] = MISSING_TOKENS
) -> Column:
    """Replace text that exactly matches a missing-value token with null."""
    text = as_column(text)
    return when(~text.isin(*tokens), text)


def concat_non_missing(*texts: ColumnOrName) -> Column:
    """Concatenate the non-missing texts with single spaces; return an empty string if all are missing."""
    return concat_ws(" ", *map(null_if_missing, texts))


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a numeric string such as ``" 34.5 "`` as a bigint, truncating decimals; return null if invalid."""
    return regexp_extract(text, r"\A *(-?[0-9]{1,18})(?:\.[0-9]*)? *\z", 1).try_cast(
        "bigint"
    )


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as ``YYYY-MM``."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without casting to double."""
    return call_function("div", dividend, lit(divisor))


def share_floor(count: ColumnOrName, fraction: float) -> Column:
    """Compute ``floor(fraction * count)`` exactly, using the decimal representation of ``fraction``."""
    ratio = Fraction(str(fraction))
    return integer_divide(
        as_column(count).cast("decimal(19,0)") * ratio.numerator, ratio.denominator
    )


def share_ceil(count: ColumnOrName, fraction: float) -> Column:
    """Compute ``ceil(fraction * count)`` exactly, using the decimal representation of ``fraction``."""
    ratio = Fraction(str(fraction))
    scaled = as_column(count).cast("decimal(19,0)") * ratio.numerator
    return integer_divide(scaled + (ratio.denominator - 1), ratio.denominator)


def divide_round_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two counts exactly and round to the nearest integer, with ties to even."""
    quotient = integer_divide(dividend, divisor)
    twice_remainder = 2 * (dividend % divisor)
    return quotient + (twice_remainder + quotient % 2 > divisor).cast("int")


def percent_label(count: Column, total: Column) -> Column:
    """Format the exact ratio of two counts as a percentage such as ``2.5%``, rounding half up."""
    tenths = integer_divide(count * 2000 + total, total * 2)
    return format_string("%d.%d%%", integer_divide(tenths, 10), tenths % 10)


def rounded_sort_key(value: ColumnOrName, decimals: int) -> Column:
    """Build a sort key on which values tie if they are equal when rounded to ``decimals`` places."""
    return floor(as_column(value) * 10.0**decimals + 0.5)


def yes_no(condition: Column) -> Column:
    """Map a boolean to ``yes`` or ``no``, preserving nulls."""
    return get(lit(["no", "yes"]), condition.cast("int"))
