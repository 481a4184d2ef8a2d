"""Physician query volumes by coder, facility and queried physician."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, try_divide

from tallyward.functions.cells import (
    UNKNOWN,
    text_before_parenthesis,
    coalesce_unknown,
    extract_person_id,
)
from tallyward.functions.labels import mortality_risk, severity
from tallyward.operators.group_stats import with_quarter_stats
from tallyward.reports.lookups import FACILITY_DETAIL_COLUMNS, with_facility_details
from tallyward.sources.extracts import Extracts

# Physician response values as they appear in the query listing.
AGREED = "Agreed"
NO_RESPONSE = "No Response"
WITHDRAWN = "Withdrawn/Not Applicable"


def get_active_queries(extracts: Extracts) -> DataFrame:
    """Return the listing's non-withdrawn query lines, with coder and physician IDs extracted."""
    return (
        extracts["query_listing"]
        .filter(col("visit_id").isNotNull() & (col("provider_response") != WITHDRAWN))
        .withColumns(
            {
                "coder_id": extract_person_id("query_author"),
                "queried_id": extract_person_id("queried_provider"),
                "responding_id": extract_person_id("responding_provider"),
            }
        )
    )


def count_queries(extracts: Extracts, group_key: str) -> DataFrame:
    """Count active queries as ``n_queries`` by quarter and ``group_key`` (``coder_id`` or ``facility``)."""
    return (
        get_active_queries(extracts)
        .fillna(UNKNOWN, group_key)
        .groupBy("qtr", group_key)
        .agg(count("*").alias("n_queries"))
    )


def physician_query_lines(extracts: Extracts) -> DataFrame:
    """Return one row per query with its coder, physicians and facility, excluding patient name and number."""
    return with_facility_details(get_active_queries(extracts), extracts).select(
        "qtr",
        "hub",
        "coder_id",
        "visit_id",
        "query_date",
        coalesce_unknown("facility").alias("facility"),
        *FACILITY_DETAIL_COLUMNS,
        coalesce_unknown(text_before_parenthesis("queried_provider")).alias(
            "queried_name"
        ),
        "queried_id",
        coalesce_unknown(text_before_parenthesis("responding_provider")).alias(
            "responding_name"
        ),
        "responding_id",
        "provider_response",
    )


def _compute_query_volume(extracts: Extracts, group_key: str) -> DataFrame:
    n_queries = col("n_queries")
    company_aggs = {"total": F.sum(n_queries), "mean": avg(n_queries)}
    return with_quarter_stats(count_queries(extracts, group_key), company_aggs).select(
        "qtr",
        group_key,
        n_queries,
        (n_queries / col("total")).alias("query_share"),
        (n_queries - col("mean")).alias("from_mean"),
    )


def coder_query_volume(extracts: Extracts) -> DataFrame:
    """Return each coder's query count, share of all queries and deviation from the mean, among coders with queries."""
    return _compute_query_volume(extracts, "coder_id")


def facility_query_volume(extracts: Extracts) -> DataFrame:
    """Return each facility's query count, share of all queries and deviation from the mean across facilities."""
    return with_facility_details(
        _compute_query_volume(extracts, "facility"), extracts
    ).select(
        "qtr", "facility", "fac", "fac_group", "n_queries", "query_share", "from_mean"
    )


def provider_query_patterns(extracts: Extracts) -> DataFrame:
    """Count each physician's queries, querying coders and outcomes: agreed, unanswered or answered by someone else."""
    response = col("provider_response")
    responder = col("responding_id")
    return (
        get_active_queries(extracts)
        .groupBy("qtr", "queried_id")
        .agg(
            count("*").alias("n_queries"),
            count_distinct("hub", "visit_id").alias("n_visits"),
            count_distinct("coder_id").alias("n_coders"),
            count_if(response == AGREED).alias("n_agreed"),
            count_if(response == NO_RESPONSE).alias("n_no_response"),
            count_if((responder != UNKNOWN) & (responder != col("queried_id"))).alias(
                "n_by_other"
            ),
        )
        .withColumn("agree_rate", col("n_agreed") / col("n_queries"))
    )


def query_severity_impact(extracts: Extracts) -> DataFrame:
    """Measure the impact of each coder's queries by how often they raise or lower severity plus mortality risk.

    A query counts as rated only if the listing has both scores before and after the query.
    """
    before, after = (
        severity(name) + mortality_risk(name)
        for name in ("soi_rom_before", "soi_rom_after")
    )
    gain = col("gain")
    return (
        get_active_queries(extracts)
        .withColumn("gain", after - before)
        .groupBy("qtr", "coder_id")
        .agg(
            count("*").alias("n_queries"),
            count(gain).alias("n_rated"),
            count_if(gain > 0).alias("n_raised"),
            count_if(gain < 0).alias("n_lowered"),
            avg(gain).alias("mean_gain"),
        )
        .withColumn("raise_rate", try_divide("n_raised", "n_rated"))
    )
