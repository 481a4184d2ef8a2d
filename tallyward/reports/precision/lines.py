"""Normalise the precision and recall extracts into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tallyward.functions.cells import (
    GRAND_TOTAL_MARKER,
    TOTAL_MARKER,
    coalesce_unknown,
    extract_person_id,
    replace_first,
)
from tallyward.functions.labels import report_dx_px, report_ip_op
from tallyward.functions.measures import CODE_COUNTS, reported_measures
from tallyward.sources.extracts import Extracts

# Facility value that marks a coder's subtotal across facilities.
TOTAL_LABEL = "Total"
# Keys that identify a precision source file, and a stratum that is comparable across hubs.
SOURCE_FILE_KEYS = ("qtr", "hub", "ip_op", "dx_px")
STRATUM_KEYS = ("qtr", "ip_op", "dx_px")


def get_reported_lines(extracts: Extracts) -> DataFrame:
    """Return each coder's subtotal and facility lines, with percentages as reported in the source."""
    facility = col("facility")
    facility_label = when(
        facility.contains(TOTAL_MARKER),
        replace_first(facility, TOTAL_MARKER, TOTAL_LABEL),
    ).otherwise(facility)
    return (
        extracts["precision_extract"]
        .filter(col("coder") != GRAND_TOTAL_MARKER)
        .select(
            "qtr",
            "hub",
            report_ip_op().alias("ip_op"),
            report_dx_px().alias("dx_px"),
            "line_no",
            extract_person_id("coder").alias("coder_id"),
            coalesce_unknown(facility_label).alias("facility"),
            *reported_measures(),
        )
    )


def precision_lines(extracts: Extracts) -> DataFrame:
    """Return one row per coder line in the four precision reports, across all hubs.

    Lines with facility ``Total`` are coder subtotals. Rates are the reported percentages converted to fractions.
    """
    return get_reported_lines(extracts).select(
        *SOURCE_FILE_KEYS,
        "line_no",
        "coder_id",
        "facility",
        *CODE_COUNTS,
        (col("precision_pct") / 100).alias("precision_rate"),
        (col("recall_pct") / 100).alias("recall_rate"),
    )


def get_detail_lines(extracts: Extracts) -> DataFrame:
    """Return the coder-facility rows of :func:`precision_lines`. Subtotals are excluded, so counts are safe to sum."""
    return precision_lines(extracts).filter(col("facility") != TOTAL_LABEL)
