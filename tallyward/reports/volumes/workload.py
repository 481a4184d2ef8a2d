"""Counts of codes, accounts and coders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lower, when

from tallyward.functions.cells import UNKNOWN, coalesce_zero
from tallyward.functions.labels import INPATIENT, patient_ip_op
from tallyward.functions.measures import CODE_COUNTS, sums
from tallyward.operators.group_stats import with_quarter_stats
from tallyward.operators.ranking import with_ascending_rank
from tallyward.operators.reshape import union_all
from tallyward.reports.physician_queries.volumes import get_active_queries
from tallyward.reports.precision.coders import CODER_KEYS
from tallyward.reports.precision.lines import get_detail_lines
from tallyward.reports.visits.facility import with_visit_facility
from tallyward.reports.visits.listing import get_raw_visits, visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Diagnosis and procedure coding of inpatients and outpatients are four different skills.
SKILLS = ("ip_dx", "ip_px", "op_dx", "op_px")


def coder_body_of_work(extracts: Extracts) -> DataFrame:
    """Aggregate each coder's code counts across all hubs and ``SKILLS``; ``volume_rank`` 1 is the highest volume.

    ``never_accepts`` flags coders who assigned codes but accepted no suggestions.
    """
    skill = lower(concat_ws("_", "ip_op", "dx_px"))
    coders = (
        get_detail_lines(extracts)
        .groupBy(*CODER_KEYS)
        .agg(
            count_distinct("hub").alias("n_hubs"),
            count_distinct("facility").alias("n_facilities"),
            *[
                F.sum(when(skill == name, col("coded")).otherwise(0)).alias(
                    f"{name}_coded"
                )
                for name in SKILLS
            ],
            *sums("coded", "accepted"),
        )
        .withColumns(
            {
                "never_accepts": (col("coded") > 0) & (col("accepted") == 0),
                "order": -col("coded"),
            }
        )
    )
    return with_ascending_rank(
        materialise(coders), ["qtr"], "order", "volume_rank"
    ).drop("order")


def facility_volumes(extracts: Extracts) -> DataFrame:
    """Compute each facility's accounts, inpatient accounts, patient days and share of company-wide accounts.

    Duplicate accounts are counted once, using the longest inpatient stay.
    """
    facility_keys = ("qtr", "facility", "fac_group")
    is_inpatient = patient_ip_op("pt_type") == INPATIENT
    volumes = (
        with_visit_facility(get_raw_visits(extracts), extracts)
        .fillna(UNKNOWN, facility_keys)
        .groupBy(*facility_keys, "hub", "visit_id")
        .agg(F.max(when(is_inpatient, coalesce_zero("los"))).alias("days"))
        .groupBy(*facility_keys)
        .agg(
            count("*").alias("n_accounts"),
            count("days").alias("n_inpatient_accounts"),
            coalesce_zero(F.sum("days")).alias("patient_days"),
        )
    )
    with_totals = with_quarter_stats(
        materialise(volumes), {"all_accounts": F.sum("n_accounts")}
    )
    return with_totals.withColumn(
        "account_share", col("n_accounts") / col("all_accounts")
    ).drop("all_accounts")


def hub_overview(extracts: Extracts) -> DataFrame:
    """Count coders, accounts, queries and codes per hub; the row with a null hub is the company total.

    A coder who works on several hubs is counted once per hub and once in the company total.
    """
    hub_keys = ("qtr", "hub")
    metric_dfs = [
        visit_lines(extracts).select(*hub_keys, "coder_id").distinct(),
        get_raw_visits(extracts)
        .groupBy(*hub_keys)
        .agg(count_distinct("visit_id").alias("n_accounts")),
        get_active_queries(extracts)
        .groupBy(*hub_keys)
        .agg(count("*").alias("n_queries")),
        get_detail_lines(extracts).groupBy(*hub_keys).agg(*sums(*CODE_COUNTS)),
    ]
    totals = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("n_accounts", "n_queries", *CODE_COUNTS)
    ]
    grouped = union_all(metric_dfs).groupingSets([hub_keys, ["qtr"]], *hub_keys)
    return grouped.agg(count_distinct("coder_id").alias("n_coders"), *totals)
