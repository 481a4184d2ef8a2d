"""Flatten the grouped visit listing into one row per visit.

Columns are parsed before the headings are forward-filled, so that the shuffle moves short codes and numbers
instead of long labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tallyward.functions.cells import coalesce_unknown, extract_person_id
from tallyward.functions.labels import (
    extract_leading_code,
    patient_ip_op,
    patient_subtype,
)
from tallyward.operators.fill import forward_fill
from tallyward.sources.extracts import Extracts

LINE_KEYS = ("qtr", "hub", "line_no")


def is_visit() -> Column:
    """Return whether a listing line is a visit, rather than a heading or a total."""
    return col("visit_id").isNotNull()


def get_raw_visits(extracts: Extracts) -> DataFrame:
    """Return the unparsed visit lines, for reports that need neither the coder nor the payer."""
    return extracts["visit_listing"].filter(is_visit())


def parse_visit_columns() -> dict[str, Column]:
    """Return expressions that parse a listing line's care setting, principal diagnosis and principal procedure."""
    return {
        "ip_op": patient_ip_op("pt_type"),
        "dx": extract_leading_code("prin_dx"),
        "px": extract_leading_code("prin_proc"),
    }


def fill_coder_headings(
    lines: DataFrame, extracts: Extracts, *extra_headings: str
) -> DataFrame:
    """Forward-fill ``coder_id`` from the headings and return the visits. ``lines`` must cover the whole listing."""
    coder_id = when(col("coder").isNotNull(), extract_person_id("coder"))
    lines, heading_source = (
        df.withColumn("coder_id", coder_id) for df in (lines, extracts["visit_listing"])
    )
    filled = forward_fill(lines, ["coder_id", *extra_headings], heading_source)
    return filled.filter(is_visit()).withColumn(
        "coder_id", coalesce_unknown("coder_id")
    )


def visit_lines(extracts: Extracts) -> DataFrame:
    """Return one row per visit line, with coder and payer forward-filled and patient name and number excluded."""
    parsed = extracts["visit_listing"].withColumns(
        {**parse_visit_columns(), "ptype": patient_subtype("pt_type")}
    )
    return fill_coder_headings(parsed, extracts, "financial_class").select(
        *LINE_KEYS,
        "visit_id",
        "coder_id",
        "financial_class",
        "ip_op",
        "ptype",
        "dx",
        "px",
        "disch_date",
        "los",
        "disch_disposition",
    )
