"""Score cases by severity, deducting one point for a long stay. Scores and outcomes use baseball terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, get, lit, when

from tallyward.functions.cells import coalesce_unknown
from tallyward.functions.labels import APR
from tallyward.functions.measures import sums
from tallyward.operators.reshape import explode_levels
from tallyward.reports.visits.drgs import CASE_COLUMNS, get_drg_results_with_coder
from tallyward.reports.visits.facility import with_visit_facility
from tallyward.sources.extracts import Extracts

# Outcome labels indexed by the ``bases`` score; a case scoring two or more counts as a run.
OUTCOMES = ("out", "single", "double", "triple", "home_run")
BASES_FOR_RUN = 2


def grade_cases(extracts: Extracts, keep_visits_without: bool = False) -> DataFrame:
    """Return the APR results with a ``long_stay`` flag and a ``bases`` score (0 to 4, or null)."""
    soi = col("soi")
    is_long_stay = col("los") > col("glos")
    bases = when(soi == 4, soi).when(soi.between(1, 3), soi - is_long_stay.cast("int"))
    return get_drg_results_with_coder(extracts, APR, keep_visits_without).withColumns(
        {"long_stay": is_long_stay, "bases": bases}
    )


def visit_outcome_ladder(extracts: Extracts) -> DataFrame:
    """Return the outcome of every APR case. A stay is long if it exceeds the DRG's geometric mean length of stay.

    Severity 4 is always a ``home_run``; other cases have a null outcome if length of stay or severity is missing.
    """
    return grade_cases(extracts).select(
        *CASE_COLUMNS,
        "soi",
        "long_stay",
        get(lit(list(OUTCOMES)), "bases").alias("outcome"),
        coalesce(col("bases") >= BASES_FOR_RUN, lit(False)).alias("is_run"),
    )


def outcome_standings(extracts: Extracts) -> DataFrame:
    """Aggregate outcome counts and ``run_rate`` at the coder, facility, region and company levels."""
    bases = col("bases")
    count_columns = [f"{outcome}s" for outcome in OUTCOMES]
    cases = with_visit_facility(
        grade_cases(extracts).filter(bases.isNotNull()), extracts
    )
    outcome_counts = cases.groupBy("qtr", "coder_id", "facility", "fac_group").agg(
        count("*").alias("n_cases"),
        *[
            count_if(bases == index).alias(name)
            for index, name in enumerate(count_columns)
        ],
    )
    levels = {
        "coder": "coder_id",
        "facility": coalesce_unknown("facility"),
        "fac_group": coalesce_unknown("fac_group"),
        "company": lit("all"),
    }
    return (
        explode_levels(outcome_counts, levels)
        .groupBy("qtr", "level", "level_value")
        .agg(*sums("n_cases", *count_columns))
        .withColumn(
            "run_rate",
            sum(col(name) for name in count_columns[BASES_FOR_RUN:]) / col("n_cases"),
        )
    )
