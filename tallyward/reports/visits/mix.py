"""DRG case mix per coder and facility, with weight, severity and length-of-stay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tallyward.functions.labels import APR, MS
from tallyward.functions.measures import strict_mean
from tallyward.operators.joins import null_safe_join
from tallyward.reports.lookups import drg_weights
from tallyward.reports.visits.drgs import (
    BIRTH_CATEGORIES,
    get_drg_results_with_coder,
    get_drg_results,
    ms_cases,
)
from tallyward.reports.visits.facility import with_visit_facility
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def coder_ms_mix(extracts: Extracts) -> DataFrame:
    """Count each coder's cases per MS DRG. Visits without an MS result are counted under a null DRG."""
    cases = get_drg_results_with_coder(extracts, MS, keep_visits_without=True)
    return cases.groupBy("qtr", "coder_id", "drg").agg(count("*").alias("n_cases"))


def facility_drg_patterns(extracts: Extracts) -> DataFrame:
    """Compute each facility's case count, case share, mean weight and mean length of stay per APR and MS DRG."""
    partition_keys = ("qtr", "hub", "facility", "grouper")
    cases = with_visit_facility(
        get_drg_results(extracts).filter(col("grouper").isin(APR, MS)), extracts
    )
    # After aggregation, each window partition has one row per DRG in the grouper: about a thousand at most.
    case_share = col("n_cases") / F.sum("n_cases").over(
        Window.partitionBy(*partition_keys)
    )
    return (
        cases.groupBy(*partition_keys, "drg")
        .agg(
            count("*").alias("n_cases"),
            avg("wgt").alias("mean_wgt"),
            avg("los").alias("mean_los"),
        )
        .select(
            *partition_keys,
            "drg",
            "n_cases",
            case_share.alias("case_share"),
            "mean_wgt",
            "mean_los",
        )
    )


def coder_drg_severity(extracts: Extracts) -> DataFrame:
    """Compute mean severity and length of stay per coder and APR DRG, plus the DRG's mean severity over all coders."""
    coder_drg_stats = materialise(
        get_drg_results_with_coder(extracts, APR)
        .groupBy("qtr", "coder_id", "drg")
        .agg(
            count("*").alias("n_cases"),
            strict_mean("soi").alias("mean_soi"),
            strict_mean("los").alias("mean_los"),
            F.sum("soi").alias("soi_sum"),
            count("soi").alias("n_soi"),
        )
    )
    benchmarks = coder_drg_stats.groupBy("qtr", "drg").agg(
        try_divide(F.sum("soi_sum"), F.sum("n_soi")).alias("drg_mean_soi")
    )
    return null_safe_join(
        coder_drg_stats.drop("soi_sum", "n_soi"), benchmarks, ["qtr", "drg"]
    )


def coder_adjusted_case_mix(extracts: Extracts) -> DataFrame:
    """Compute each coder's mean MS weight with and without deliveries and newborns, which lower the mean."""
    mdc_lookup = drg_weights(extracts, MS).filter(col("soi") == 0).select("drg", "mdc")
    is_birth = coalesce(col("mdc").isin(*BIRTH_CATEGORIES), lit(False))
    return (
        null_safe_join(ms_cases(extracts).filter(col("wgt") > 0), mdc_lookup, ["drg"])
        .groupBy("qtr", "coder_id")
        .agg(
            count("*").alias("n_cases"),
            count_if(is_birth).alias("n_birth_cases"),
            avg("wgt").alias("case_mix"),
            avg(when(~is_birth, col("wgt"))).alias("case_mix_adjusted"),
        )
        .withColumn("adjustment_factor", try_divide("case_mix_adjusted", "case_mix"))
    )


def approx_stay_profile(extracts: Extracts) -> DataFrame:
    """Summarise length of stay per APR DRG and severity over all visits. Quartiles come from mergeable sketches."""
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    return (
        get_drg_results(extracts, APR)
        .dropna(subset=["drg", "soi", "los"])
        .groupBy("drg", "soi")
        .agg(
            count("*").alias("n_cases"),
            avg("los").alias("mean_los"),
            F.min("los").alias("min_los"),
            F.max("los").alias("max_los"),
            percentile_approx("los", list(quartiles.values()), QUANTILE_ACCURACY).alias(
                "quartiles"
            ),
        )
        .withColumns(
            {name: col("quartiles")[index] for index, name in enumerate(quartiles)}
        )
        .drop("quartiles")
    )
