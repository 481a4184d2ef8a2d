"""Parse and clean the code-level extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyward.functions.cells import TOTAL_MARKER, coalesce_unknown, extract_person_id
from tallyward.functions.labels import (
    ADMITTING_DIAGNOSIS,
    label_code,
    label_dx_px,
    label_type,
    report_ip_op,
)
from tallyward.functions.measures import reported_measures
from tallyward.sources.extracts import Extracts
from tallyward.sources.schemas import get_reports_with_suffix

LINE_KEYS = ("qtr", "hub", "ip_op", "line_no")


def _get_code_lines(
    extracts: Extracts,
    report_suffix: str,
    entity_column: Column,
    min_suggested: int | None,
) -> DataFrame:
    """Return code-level detail lines. Admitting diagnoses are provisional, so they are excluded from scoring."""
    lines = extracts["code_extract"].filter(
        col("report").isin(get_reports_with_suffix("code_extract", report_suffix))
        & (col("dx_proc") != TOTAL_MARKER)
        & (label_type("dx_proc") != ADMITTING_DIAGNOSIS)
    )
    if min_suggested is not None:
        lines = lines.filter(col("all_suggested") >= min_suggested)
    return lines.withColumn("ip_op", report_ip_op()).select(
        *LINE_KEYS,
        entity_column,
        label_dx_px("dx_proc").alias("dx_px"),
        label_code("dx_proc").alias("code"),
        *reported_measures(),
    )


def get_coder_code_lines(
    extracts: Extracts, min_suggested: int | None = None
) -> DataFrame:
    """Return one row per coder-code line, optionally requiring at least ``min_suggested`` reported suggestions."""
    return _get_code_lines(
        extracts, "_cdr", extract_person_id("coder").alias("coder_id"), min_suggested
    )


def get_facility_code_lines(
    extracts: Extracts, min_suggested: int | None = None
) -> DataFrame:
    """Return one row per facility-code line, optionally requiring at least ``min_suggested`` reported suggestions."""
    return _get_code_lines(
        extracts, "_fac", coalesce_unknown("facility").alias("facility"), min_suggested
    )
