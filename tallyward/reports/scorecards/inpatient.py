"""Scorecards that combine precision, entry method and productivity metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col

from tallyward.functions.cells import extract_person_id
from tallyward.functions.measures import (
    CODE_COUNTS,
    TARGET_PRECISION_PERCENT,
    acceptance_percents,
    alias_columns,
    rounded_percent,
    sums,
)
from tallyward.operators.joins import null_safe_join
from tallyward.reports.entry.mix import retyped_codes
from tallyward.reports.entry.sheets import FAMILY_PATTERNS, entry_method_families
from tallyward.reports.precision.lines import TOTAL_LABEL, precision_lines
from tallyward.reports.precision.outliers import facility_goal_distance
from tallyward.reports.productivity.minutes import compute_inpatient_pace
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Both the manual entry rate and the share of manual entries that retype a suggested code should stay below this.
MANUAL_LIMIT_PERCENT = 25

_ENTRY_CATEGORIES = ("cac", "cdi", "man", "oth")


def _filter_inpatient_diagnoses(extracts: Extracts) -> Extracts:
    return extracts.replacing(
        precision_extract=extracts["precision_extract"].filter(
            col("report") == "CAC001_ip_dx"
        )
    )


def _compute_entry_percentages(
    extracts: Extracts, report: str, owner_key: Column
) -> DataFrame:
    totals = (
        entry_method_families(extracts, [report])
        .groupBy("qtr", "hub", owner_key)
        .agg(*sums(*FAMILY_PATTERNS))
    )
    return (
        totals.withColumn(
            "total_codes", sum(col(f"n_{category}") for category in _ENTRY_CATEGORIES)
        )
        .withColumns(
            {
                f"{category}_pct": rounded_percent(f"n_{category}", "total_codes")
                for category in _ENTRY_CATEGORIES
            }
        )
        .withColumn("man_auto_pct", rounded_percent(retyped_codes(), "n_man"))
        .drop(*FAMILY_PATTERNS)
    )


def coder_scorecard(
    extracts: Extracts,
    goal: float = TARGET_PRECISION_PERCENT,
    manual_limit: float = MANUAL_LIMIT_PERCENT,
) -> DataFrame:
    """Compute precision, recall, entry method shares, minutes per visit and goal flags per coder and hub.

    ``hub_minutes`` is the mean minutes per visit across the hub's coders. A goal flag is false if any of
    its metrics is null.
    """
    coder_keys = ["qtr", "hub", "coder_id"]
    precision = (
        precision_lines(_filter_inpatient_diagnoses(extracts))
        .filter(col("facility") == TOTAL_LABEL)
        .groupBy(*coder_keys)
        .agg(*sums(*CODE_COUNTS))
        .select(*coder_keys, *alias_columns(acceptance_percents()))
    )
    entry_percentages = _compute_entry_percentages(
        extracts, "CAC007_ip_dx_cdr", extract_person_id("owner").alias("coder_id")
    )
    pace = compute_inpatient_pace(extracts, coder_keys).select(
        *coder_keys, "minutes_per_visit"
    )
    scorecards = materialise(
        precision.join(entry_percentages, coder_keys, "full").join(
            pace, coder_keys, "left"
        )
    )

    hub_averages = scorecards.groupBy("qtr", "hub").agg(
        avg("minutes_per_visit").alias("hub_minutes")
    )
    goal_flags = {
        "meets_precision_goal": (col("precision_pct") >= goal)
        & (col("recall_pct") >= goal),
        "meets_manual_goal": (col("man_pct") < manual_limit)
        & (col("man_auto_pct") < manual_limit),
    }
    return (
        null_safe_join(scorecards, hub_averages, ["qtr", "hub"])
        .withColumns(goal_flags)
        .fillna(False, list(goal_flags))
    )


def facility_scorecard(extracts: Extracts) -> DataFrame:
    """Compute trimmed precision and recall, along with entry method shares, per facility and hub."""
    facility_keys = ["qtr", "hub", "facility"]
    precision = facility_goal_distance(_filter_inpatient_diagnoses(extracts)).select(
        *facility_keys, "precision_pct", "recall_pct"
    )
    entry_percentages = _compute_entry_percentages(
        extracts, "CAC007_ip_dx_fac", col("owner").alias("facility")
    )
    return precision.join(entry_percentages, facility_keys, "full")
