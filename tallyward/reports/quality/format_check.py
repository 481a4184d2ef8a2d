"""Detect malformed extract lines that would silently corrupt report results."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyward.functions.cells import (
    GRAND_TOTAL_MARKER,
    text_in_parentheses,
    number,
    coalesce_zero,
    parse_report_date,
)
from tallyward.operators.group_stats import with_group_stats
from tallyward.operators.joins import null_safe_join
from tallyward.operators.reshape import stack_variants, union_all
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

_FILE_KEYS = ("qtr", "hub", "report")


def _find_violations(lines: DataFrame, rules: dict[str, Column]) -> DataFrame:
    invalid_lines = lines.filter(reduce(or_, rules.values()))
    rule_results = stack_variants(
        invalid_lines,
        "rule",
        {rule: {"broken": is_violated} for rule, is_violated in rules.items()},
    )
    return rule_results.filter("broken").select(*_FILE_KEYS, "line_no", "rule")


def _get_visit_lines(listing: DataFrame, heading_column: str) -> DataFrame:
    """Return a listing's visit lines, flagging those before the file's first ``heading_column`` value as ``headless``."""
    headings = listing.filter(col(heading_column).isNotNull())
    first_headings = materialise(
        headings.groupBy("qtr", "hub").agg(F.min("line_no").alias("first_heading"))
    )
    return null_safe_join(
        listing.filter(col("visit_id").isNotNull()), first_headings, ["qtr", "hub"]
    ).withColumn("headless", coalesce(col("line_no") < col("first_heading"), lit(True)))


def _validate_precision_extract(extract: DataFrame) -> DataFrame:
    rules = {
        "no_coder_id": text_in_parentheses("coder").isNull(),
        "accepted_over_suggested": coalesce_zero("accepted")
        > coalesce_zero("all_suggested"),
    }
    return _find_violations(extract.filter(col("coder") != GRAND_TOTAL_MARKER), rules)


def _validate_visit_listing(listing: DataFrame) -> DataFrame:
    invalid_primary, invalid_secondary = (
        col(name).isNotNull() & number(name).isNull() for name in ("pri_wgt", "sec_wgt")
    )
    rules = {
        "no_coder_heading": col("headless"),
        "no_secondary_drg": col("sec_drg").isNull(),
        "bad_weight": invalid_primary | invalid_secondary,
    }
    return _find_violations(_get_visit_lines(listing, "coder"), rules)


def _find_duplicate_visits(listing: DataFrame) -> DataFrame:
    lines = listing.filter(col("visit_id").isNotNull()).select(
        *_FILE_KEYS, "line_no", "visit_id"
    )
    visits = with_group_stats(
        lines, ["qtr", "hub", "visit_id"], {"first_line": F.min("line_no")}
    )
    return _find_violations(
        visits, {"repeated_visit": col("line_no") > col("first_line")}
    )


def _validate_suggestion_listing(listing: DataFrame) -> DataFrame:
    rules = {
        "no_code_heading": col("headless"),
        "bad_date": col("disch_date").isNotNull()
        & parse_report_date("disch_date").isNull(),
    }
    return _find_violations(_get_visit_lines(listing, "dx_proc"), rules)


def format_findings(extracts: Extracts) -> DataFrame:
    """Return one row per line and violated rule. Lines are identified by file and line number, never by patient."""
    return union_all(
        [
            _validate_precision_extract(extracts["precision_extract"]),
            _validate_visit_listing(extracts["visit_listing"]),
            _find_duplicate_visits(extracts["visit_listing"]),
            _validate_suggestion_listing(extracts["suggestion_listing"]),
        ]
    )


def findings_per_file(findings: DataFrame) -> DataFrame:
    """Count violations per file and rule, with the line number of the first occurrence."""
    return findings.groupBy(*_FILE_KEYS, "rule").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )
