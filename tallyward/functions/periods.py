"""Period keys: ``YYYY.Q`` for a quarter or, where hubs report monthly, ``YYYY.MM`` for a month.

Both are stored in the ``qtr`` column, with one granularity per directory. Keys are strings because Q1
(2018.1) and October (2018.10) would be equal as numbers. Lexicographic order matches chronological order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    length,
    lit,
    month,
    pmod,
    replace,
    substring,
    unix_micros,
    when,
    year,
)

from tallyward.functions.cells import as_column

PERIOD_PATTERN = r"[0-9]{4}\.(?:0[1-9]|1[0-2]|[1-4])"
_QUARTER_LENGTH = len("2018.1")
_MICROS_PER_DAY = 86_400_000_000


class PeriodError(ValueError):
    """Raised when a period key is malformed or has the wrong granularity."""


def validate_periods(*periods: str | None) -> None:
    """Validate that period keys are well-formed and share one granularity; a typo could expire the wrong history."""
    keys = [key for key in periods if key is not None]
    for key in keys:
        if not re.fullmatch(PERIOD_PATTERN, key):
            raise PeriodError(
                f"{key!r} is not a period; write a quarter like 2018.1 or a month like 2018.01"
            )
    if len(set(map(len, keys))) > 1:
        raise PeriodError(f"quarters and months can't be compared: {', '.join(keys)}")


def _periods_per_year(period: Column | str) -> Column:
    return when(length(period) == _QUARTER_LENGTH, 4).otherwise(12)


def period_index(period: Column | str) -> Column:
    """Map a period to an integer index so that consecutive periods differ by 1, even across year boundaries."""
    return (
        substring(period, 1, 4).cast("int") * _periods_per_year(period)
        + substring(period, 6, 2).cast("int")
        - 1
    )


def periods_after(period: Column | str, timestamp: Column | str) -> Column:
    """Return the number of periods from ``period`` to ``timestamp`` in UTC, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    utc_date = date_from_unix_date(
        ((micros - pmod(micros, _MICROS_PER_DAY)) / _MICROS_PER_DAY).cast("int")
    )
    month_index = year(utc_date) * 12 + month(utc_date) - 1
    return floor(month_index * _periods_per_year(period) / 12) - period_index(period)


def period_bounds(period: str = "qtr") -> list[Column]:
    """Return a group's ``first_`` and ``last_`` period. Aggregates integers, as strings would force a sort aggregate."""
    encoded_period = concat(lit("1"), replace(period, lit("."))).cast("int")

    def decode_period(encoded: Column) -> Column:
        digits = encoded.cast("string")
        return concat_ws(".", substring(digits, 2, 4), substring(digits, 6, 2))

    return [
        decode_period(F.min(encoded_period)).alias(f"first_{period}"),
        decode_period(F.max(encoded_period)).alias(f"last_{period}"),
    ]


def month_key(date: Column | str) -> Column:
    """Format a date as a ``YYYY.MM`` period key."""
    return when(
        as_column(date).isNotNull(), format_string("%04d.%02d", year(date), month(date))
    )
