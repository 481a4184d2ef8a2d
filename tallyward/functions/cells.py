"""Parse ids, numbers and dates from formatted report cells. Unparseable values become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    get,
    lit,
    replace,
    split,
    substring,
    substring_index,
    translate,
    when,
)

# Placeholder used in reports for a missing id, name or lookup value.
UNKNOWN = "0"
# Markers in hub files: one for rolled-up cells in subtotal rows, one for the coder cell of a file's last row.
TOTAL_MARKER = "---"
GRAND_TOTAL_MARKER = "Grand Totals"

# Anchor with \A and \z because ^ and $ would accept a trailing newline.
_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_INTEGER_PATTERN = r"\A *[0-9]{1,9} *\z"
_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def as_column(col: Column | str) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Backtick-quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def coalesce_unknown(col: Column | str) -> Column:
    """Replace null with ``UNKNOWN``."""
    return coalesce(col, lit(UNKNOWN))


def coalesce_zero(col: Column | str) -> Column:
    """Replace null with 0, since hubs often leave zero values blank."""
    return coalesce(col, lit(0))


def split_first(col: Column | str, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is no separator."""
    return substring_index(col, separator, 1)


def split_second(col: Column | str, separator: str) -> Column:
    """Split on the separator and return the second field, or null if there is no separator."""
    return get(split(col, re.escape(separator), 3), 1)


def replace_first(col: Column | str, old: str, new: str) -> Column:
    """Replace only the first occurrence of the literal string ``old``."""
    return array_join(split(col, re.escape(old), 2), new)


def text_before_parenthesis(col: Column | str) -> Column:
    """Return the substring before the first opening or closing parenthesis."""
    return split_first(split_first(col, "("), ")")


def text_in_parentheses(col: Column | str) -> Column:
    """Return the substring from the first parenthesis (opening or closing) to the next, or null if there are none."""
    return split_second(replace(col, lit(")"), lit("(")), "(")


def extract_person_id(col: Column | str) -> Column:
    """Extract the id from ``Name (id)``. Name spellings vary across hubs, so only ids are used for matching."""
    return coalesce_unknown(text_in_parentheses(col))


def number(col: Column | str) -> Column:
    """Parse a plain decimal number, optionally space-padded, as a double."""
    col = as_column(col)
    return when(col.rlike(_NUMBER_PATTERN), col.try_cast("double"))


def parse_int(col: Column | str) -> Column:
    """Parse one to nine digits, optionally space-padded, as an int."""
    col = as_column(col)
    return when(col.rlike(_INTEGER_PATTERN), col.try_cast("int"))


def strip_number_format(col: Column | str) -> Column:
    """Remove dollar signs, thousands separators and percent signs."""
    return translate(col, "$,%", "")


def parse_report_date(col: Column | str) -> Column:
    """Parse a month/day/year string as a date, or return null if it is not a valid date."""
    col = as_column(col)
    ymd_string = concat_ws(
        "-", substring(col, -4, 4), split_first(col, "/"), split_second(col, "/")
    )
    return when(col.rlike(_DATE_PATTERN), ymd_string.try_cast("date"))
