"""Format values as plain strings that round-trip without loss."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    format_string,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    rpad,
    substring_index,
    transform,
    upper,
    when,
)
from pyspark.sql.types import BooleanType, DataType, DoubleType

from tallyward.functions.cells import as_column

_SCIENTIFIC_PATTERN = r"\A(-?)([1-9])\.?([0-9]*?)0*[Ee]([-+]?[0-9]{1,3})\z"
# Any decimal with 15 significant digits round-trips through a double; 17 digits uniquely identify any double.
_DOUBLE_DIGITS = (15, 16, 17)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once no matter how often ``func`` references it."""
    return transform(array(value), func)[0]


def without_exponent(number: Column | str) -> Column:
    """Expand scientific notation and strip trailing fractional zeros. Non-numeric strings are unchanged."""
    number = as_column(number)
    sign, leading_digit, fraction, exponent = (
        regexp_extract(number, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3, 4)
    )
    digits = concat(leading_digit, fraction)
    decimal_pos = exponent.try_cast("int") + 1
    expanded = (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
    trimmed = regexp_replace(
        number, r"\A(-?[0-9]+)(?:(\.[0-9]*[1-9])0+|\.0*)\z", "$1$2"
    )
    return when(number.rlike(_SCIENTIFIC_PATTERN), concat(sign, expanded)).otherwise(
        trimmed
    )


def format_decimal(value: Column | str) -> Column:
    """Format a double as the shortest plain decimal that round-trips, e.g. ``2``, ``0.5``, ``0.00001``."""
    value = as_column(value)
    candidates = [format_string(f"%.{digits - 1}e", value) for digits in _DOUBLE_DIGITS]
    shortest = coalesce(
        *[when(text.try_cast("double") == value, text) for text in candidates]
    )

    def to_plain_decimal(text: Column) -> Column:
        is_short = length(text) <= _DOUBLE_DIGITS[0]
        is_plain = is_short & ~text.contains("E")
        return (
            when(is_plain & ~text.endswith("0"), text)
            .when(is_plain & text.endswith(".0"), substring_index(text, ".", 1))
            .otherwise(_let(when(is_short, text).otherwise(shortest), without_exponent))
        )

    # The JVM's native string cast is much faster, but long results sometimes have an extra digit.
    return _let(value.cast("string"), to_plain_decimal)


def format_csv_value(value: Column | str, data_type: DataType) -> Column:
    """Format a value for untyped CSV output: ``TRUE`` or ``FALSE``, an ISO date, or a plain decimal."""
    if isinstance(data_type, DoubleType):
        return format_decimal(value)
    text = as_column(value).cast("string")
    return upper(text) if isinstance(data_type, BooleanType) else text
