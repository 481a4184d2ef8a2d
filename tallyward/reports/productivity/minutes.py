"""Coding time in minutes: per visit as reported, and normalised by length of stay and DRG weight."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from tallyward.functions.cells import (
    GRAND_TOTAL_MARKER,
    coalesce_zero,
    extract_person_id,
)
from tallyward.functions.labels import INPATIENT, report_ip_op
from tallyward.functions.measures import sums, weighted_mean
from tallyward.operators.joins import null_safe_join
from tallyward.reports.precision.coders import (
    CODER_KEYS,
    coder_lead_facility,
    get_lead_facilities,
    with_lead_facility,
)
from tallyward.reports.visits.drgs import visit_drg_wide
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Totals over a coder's inpatient visits: length of stay, DRG weight and expected length of stay for the DRG.
WORKLOAD_COLUMNS = ("patient_days", "total_weight", "expected_days")
# Relative tolerance for treating a pace as equal to its benchmark.
_PACE_TOLERANCE = 1e-9


def coder_productivity(extracts: Extracts) -> DataFrame:
    """Return one row per coder line in the inpatient and outpatient productivity reports, with values as reported."""
    return (
        extracts["productivity_extract"]
        .filter(~col("coder").eqNullSafe(GRAND_TOTAL_MARKER))
        .withColumns({"ip_op": report_ip_op(), "coder_id": extract_person_id("coder")})
        .select(
            "qtr",
            "hub",
            "ip_op",
            "line_no",
            "coder_id",
            "total_visits",
            "total_minutes",
            "minutes_per_visit",
        )
    )


def _get_timed_lines(extracts: Extracts) -> DataFrame:
    """Return lines with both visits and minutes, since a null in either would distort minutes per visit."""
    return coder_productivity(extracts).filter(
        col("total_visits").isNotNull() & col("total_minutes").isNotNull()
    )


def compute_inpatient_pace(extracts: Extracts, keys: Sequence[str]) -> DataFrame:
    """Compute inpatient ``total_visits``, ``total_minutes`` and ``minutes_per_visit``, grouped by ``keys``."""
    return (
        _get_timed_lines(extracts)
        .filter(col("ip_op") == INPATIENT)
        .groupBy(*keys)
        .agg(*sums("total_visits", "total_minutes"))
        .withColumn("minutes_per_visit", try_divide("total_minutes", "total_visits"))
    )


def facility_productivity(extracts: Extracts) -> DataFrame:
    """Aggregate coder visits and minutes by lead facility, and compute minutes per visit."""
    coders = (
        _get_timed_lines(extracts)
        .groupBy(*CODER_KEYS, "ip_op")
        .agg(*sums("total_visits", "total_minutes"))
    )
    return (
        with_lead_facility(coders, get_lead_facilities(extracts))
        .groupBy("qtr", "lead_facility", "ip_op")
        .agg(count("*").alias("n_coders"), *sums("total_visits", "total_minutes"))
        .withColumn("minutes_per_visit", try_divide("total_minutes", "total_visits"))
    )


def coder_normalised_productivity(extracts: Extracts) -> DataFrame:
    """Return inpatient minutes per patient day, DRG weight and expected day, with the region's minutes per day.

    Unlike minutes per visit, these three measures don't penalise coders who handle long, complex stays.
    """
    visits = visit_drg_wide(extracts).filter(col("ip_op") == INPATIENT)
    totals = [
        F.sum(coalesce_zero(source)).alias(name)
        for name, source in zip(WORKLOAD_COLUMNS, ("los", "apr_wgt", "apr_alos"))
    ]
    return compute_minutes_per_workload(
        visits.groupBy(*CODER_KEYS).agg(*totals), extracts
    )


def compute_minutes_per_workload(workloads: DataFrame, extracts: Extracts) -> DataFrame:
    """Compute :func:`coder_normalised_productivity` from each coder's inpatient ``WORKLOAD_COLUMNS``."""
    minutes = (
        coder_productivity(extracts)
        .filter((col("ip_op") == INPATIENT) & col("total_minutes").isNotNull())
        .groupBy(*CODER_KEYS)
        .agg(F.sum("total_minutes").alias("minutes"))
    )
    coders = with_lead_facility(
        workloads.join(minutes, list(CODER_KEYS)),
        coder_lead_facility(extracts),
        ["fac_group"],
    )
    coders = materialise(coders)
    regions = coders.groupBy("qtr", "fac_group").agg(
        try_divide(F.sum("minutes"), F.sum("patient_days")).alias(
            "group_minutes_per_day"
        )
    )
    return null_safe_join(coders, regions, ["qtr", "fac_group"]).select(
        *CODER_KEYS,
        "fac_group",
        "minutes",
        *WORKLOAD_COLUMNS,
        try_divide("minutes", "patient_days").alias("minutes_per_day"),
        try_divide("minutes", "total_weight").alias("minutes_per_weight"),
        try_divide("minutes", "expected_days").alias("minutes_per_expected_day"),
        "group_minutes_per_day",
    )


def coder_drg_pace(extracts: Extracts) -> DataFrame:
    """Compare each coder's minutes per patient day with their region's for the same DRGs, to adjust for case mix.

    Time isn't recorded per visit, so each case is assigned its coder's overall pace. A DRG's benchmark is the regional
    mean pace weighted by patient days. Slower cases count as ``caught_stealing``, and the rest as ``stolen_bases``.
    """
    is_valid_case = col("apr_drg").isNotNull() & (col("los") > 0)
    drg_totals = materialise(
        visit_drg_wide(extracts)
        .filter(col("ip_op") == INPATIENT)
        .groupBy(*CODER_KEYS, when(is_valid_case, col("apr_drg")).alias("drg"))
        .agg(count("*").alias("n_cases"), F.sum(coalesce_zero("los")).alias("days"))
    )
    workloads = drg_totals.groupBy(*CODER_KEYS).agg(
        F.sum("days").alias(WORKLOAD_COLUMNS[0]),
        *[lit(0).alias(name) for name in WORKLOAD_COLUMNS[1:]],
    )
    paces = (
        compute_minutes_per_workload(workloads, extracts)
        .select(*CODER_KEYS, "fac_group", "minutes_per_day")
        .dropna()
    )
    cases = null_safe_join(drg_totals.dropna(subset="drg"), paces, CODER_KEYS, "inner")
    peer_keys = ["qtr", "fac_group", "drg"]
    benchmarks = cases.groupBy(*peer_keys).agg(
        weighted_mean("minutes_per_day", "days").alias("benchmark")
    )
    is_slow = (
        col("minutes_per_day") - col("benchmark") > F.abs("benchmark") * _PACE_TOLERANCE
    )
    expected_pace = weighted_mean("benchmark", "days")
    return (
        null_safe_join(cases, benchmarks, peer_keys)
        .groupBy(*CODER_KEYS, "fac_group")
        .agg(
            *sums("n_cases"),
            F.max("minutes_per_day").alias("minutes_per_day"),
            expected_pace.alias("expected_minutes_per_day"),
            try_divide(F.max("minutes_per_day"), expected_pace).alias("pace_ratio"),
            F.sum(when(is_slow, 0).otherwise(col("n_cases"))).alias("stolen_bases"),
            F.sum(when(is_slow, col("n_cases")).otherwise(0)).alias("caught_stealing"),
        )
    )
