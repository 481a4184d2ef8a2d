"""Quarterly coder metrics in a baseball-style box score, covering strengths that speed alone doesn't measure."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from tallyward.functions.cells import coalesce_zero, extract_person_id
from tallyward.functions.labels import APR, INPATIENT, patient_ip_op
from tallyward.functions.measures import (
    TARGET_PRECISION_PERCENT,
    exceeds_with_tolerance,
)
from tallyward.reports.entry.sheets import method_totals
from tallyward.reports.precision.coders import CODER_KEYS
from tallyward.reports.productivity.minutes import (
    WORKLOAD_COLUMNS,
    compute_minutes_per_workload,
)
from tallyward.reports.severity.outcomes import BASES_FOR_RUN, grade_cases
from tallyward.reports.visits.drgs import SECONDARY
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

_INPATIENT_SHEETS = ("CAC007_ip_dx_cdr", "CAC007_ip_px_cdr")
# Patterns matching the evidence-based entry methods and all entry methods, respectively.
_ENTRY_METHODS = {"from_evidence": "Evi", "entered": ""}


def coder_box_score(
    extracts: Extracts, goal: float = TARGET_PRECISION_PERCENT
) -> DataFrame:
    """Compute severity outcome, productivity and entry method metrics for every coder with graded cases.

    The outcome metrics aggregate the outcomes of ``visit_outcome_ladder``. ``stolen_base`` is true if the
    coder's minutes per patient day for the quarter don't exceed their region's. ``putout`` is true if at
    least ``goal`` percent of their inpatient codes were entered from the evidence in the record. Each flag
    is null if the coder is missing from its source report.
    """
    bases = col("bases")
    workload_sources = dict(zip(WORKLOAD_COLUMNS, ("los", "wgt", "alos")))
    # A visit with an APR result in both slots counts as two cases but only one stay.
    is_second_result = col("slot").eqNullSafe(SECONDARY) & (col("pri_grouper") == APR)
    is_stay = (patient_ip_op("pt_type") == INPATIENT) & ~is_second_result
    coder_stats = materialise(
        grade_cases(extracts, keep_visits_without=True)
        .groupBy(*CODER_KEYS)
        .agg(
            count(bases).alias("at_bats"),
            count_if(bases > 0).alias("hits"),
            count_if(bases >= BASES_FOR_RUN).alias("runs"),
            avg(bases).alias("bases_per_case"),
            *[
                F.sum(when(is_stay, coalesce_zero(source))).alias(name)
                for name, source in workload_sources.items()
            ],
        )
    )
    outcomes = coder_stats.filter("at_bats > 0").drop(*WORKLOAD_COLUMNS)
    workload = coder_stats.select(*CODER_KEYS, *WORKLOAD_COLUMNS).dropna()
    pace_columns = ("minutes_per_day", "group_minutes_per_day")
    meets_region_pace = ~exceeds_with_tolerance(*pace_columns)
    productivity = compute_minutes_per_workload(workload, extracts).select(
        *CODER_KEYS, *pace_columns, meets_region_pace.alias("stolen_base")
    )
    evidence_shares = (
        method_totals(extracts, _INPATIENT_SHEETS, _ENTRY_METHODS)
        .groupBy("qtr", extract_person_id("owner").alias("coder_id"))
        .agg(
            try_divide(F.sum("from_evidence"), F.sum("entered")).alias("evidence_share")
        )
        .withColumn("putout", col("evidence_share") >= goal / 100)
    )
    return outcomes.join(productivity, list(CODER_KEYS), "left").join(
        evidence_shares, list(CODER_KEYS), "left"
    )
