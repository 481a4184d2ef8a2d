"""Parse report names, code labels (``type: code-description``) and DRG labels (``number-title (grouper)``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from tallyward.functions.cells import (
    as_column,
    text_before_parenthesis,
    split_first,
    replace_first,
    split_second,
    parse_int,
)

INPATIENT = "Ip"
OUTPATIENT = "Op"
DIAGNOSIS = "Dx"
PROCEDURE = "Px"
ADMITTING_DIAGNOSIS = "Admit Dx"
APR = "APRDRG"
MS = "MSDRG"

# Regex patterns that identify a grouper as APR or MS. In a DRG label the first parenthesis may belong to the
# title, as in the APR title "... (ECMO)", so labels need an extra APR marker.
APR_MARKERS = "APR"
APR_LABEL_MARKERS = "APR|ECMO"
MS_MARKERS = "MS|Medicare|(?i:TRI)"


def report_ip_op(report: Column | str = "report") -> Column:
    """Classify a report as inpatient or outpatient based on its name."""
    report = as_column(report)
    return when(report.contains("_ip"), INPATIENT).when(
        report.contains("_op"), OUTPATIENT
    )


def report_dx_px(report: Column | str = "report") -> Column:
    """Classify a report as diagnosis or procedure based on its name."""
    report = as_column(report)
    return when(report.contains("_dx"), DIAGNOSIS).when(
        report.contains("_px"), PROCEDURE
    )


def patient_ip_op(pt_type: Column | str) -> Column:
    """Extract the care setting from a patient type such as ``I/ACUTE``."""
    return replace_first(
        replace_first(split_first(pt_type, "/"), "I", INPATIENT), "O", OUTPATIENT
    )


def patient_subtype(pt_type: Column | str) -> Column:
    """Extract the subtype, e.g. ``ACUTE`` from ``I/ACUTE``. Some hubs prefix it with the facility code."""
    return split_second(pt_type, "/")


def extract_leading_code(col: Column | str) -> Column:
    """Extract the code from ``code-description``, removing the single space that reports put before it."""
    return replace_first(split_first(col, "-"), " ", "")


def label_type(label: Column | str) -> Column:
    """Extract the raw type from a code label."""
    return split_first(label, ":")


def label_dx_px(label: Column | str) -> Column:
    """Normalize the type of a code label to Dx, Px or CPT."""
    raw_type = label_type(label)
    normalized_type = replace_first(
        replace_first(raw_type, "ICD Px", PROCEDURE), "HCPCS Px", "CPT"
    )
    # Fast path: skip string replacement for the two most common types.
    return (
        when(raw_type == DIAGNOSIS, DIAGNOSIS)
        .when(raw_type == "ICD Px", PROCEDURE)
        .otherwise(normalized_type)
    )


def label_code(label: Column | str) -> Column:
    """Extract the code from a code label, or return null if the label has no colon."""
    return extract_leading_code(split_second(label, ":"))


def extract_drg_number(label: Column | str) -> Column:
    """Extract the leading number from a DRG label."""
    return parse_int(text_before_parenthesis(split_first(label, "-")))


def classify_grouper(grouper: Column | str, apr_markers: str = APR_MARKERS) -> Column:
    """Classify a grouper name as APR or MS. Unrecognized names pass through so that audits can report them."""
    grouper = as_column(grouper)
    return (
        when(grouper.rlike(apr_markers), APR)
        .when(grouper.rlike(MS_MARKERS), MS)
        .otherwise(grouper)
    )


def severity(soi_rom: Column | str) -> Column:
    """Parse severity of illness from the first field of ``SOI/ROM``."""
    return parse_int(split_first(soi_rom, "/"))


def mortality_risk(soi_rom: Column | str) -> Column:
    """Parse risk of mortality from the second field of ``SOI/ROM``."""
    return parse_int(split_second(soi_rom, "/"))
