"""Enrich rows from the facility, code and DRG lookup tables. Lookups never add or drop rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyward.functions.cells import UNKNOWN, coalesce_unknown
from tallyward.operators.joins import null_safe_join
from tallyward.sources.extracts import Extracts

# A facility's short code, region and size class.
FACILITY_DETAIL_COLUMNS = ("fac", "fac_group", "size_class")
# The only string treated as true in code book flag columns.
FLAG_TRUE = "TRUE"


def with_facility_details(
    df: DataFrame,
    extracts: Extracts,
    name_column: str = "facility",
    fill_value: str | None = UNKNOWN,
) -> DataFrame:
    """Join ``FACILITY_DETAIL_COLUMNS`` on exact name, using ``fill_value`` for unmatched facilities and null values."""
    facilities = extracts["facilities"].select(
        col("facility").alias(name_column), *FACILITY_DETAIL_COLUMNS
    )
    enriched = null_safe_join(df, facilities, [name_column])
    return (
        enriched
        if fill_value is None
        else enriched.fillna(fill_value, FACILITY_DETAIL_COLUMNS)
    )


def with_code_attributes(
    df: DataFrame, extracts: Extracts, columns: Sequence[str]
) -> DataFrame:
    """Join code book ``columns`` on exact code, converting ``is_`` flags to booleans and missing text to unknown."""
    exprs = {
        name: (
            col(name).eqNullSafe(FLAG_TRUE)
            if name.startswith("is_")
            else coalesce_unknown(name)
        )
        for name in columns
    }
    return null_safe_join(
        df, extracts["code_book"].select("code", *columns), ["code"]
    ).withColumns(exprs)


def drg_weights(extracts: Extracts, grouper: str) -> DataFrame:
    """Return the weight table for ``grouper``, with one row per ``drg`` and ``soi``."""
    return extracts["drg_weights"].filter(col("grouper") == grouper).drop("grouper")
