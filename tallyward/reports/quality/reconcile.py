"""Reconcile the extracts against their own totals, each other, and the lookup tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from tallyward.functions.cells import TOTAL_MARKER, UNKNOWN, coalesce_zero
from tallyward.functions.labels import APR, INPATIENT, MS, classify_grouper, label_code
from tallyward.functions.measures import CODE_COUNTS
from tallyward.functions.periods import period_bounds
from tallyward.operators.joins import null_safe_join
from tallyward.operators.reshape import union_all
from tallyward.reports.lookups import drg_weights
from tallyward.reports.precision.lines import (
    SOURCE_FILE_KEYS,
    TOTAL_LABEL,
    precision_lines,
)
from tallyward.reports.productivity.minutes import coder_productivity
from tallyward.reports.suggestions.listing import ACCEPTED
from tallyward.reports.visits.drgs import get_drg_results
from tallyward.reports.visits.listing import visit_lines
from tallyward.sources.extracts import Extracts


def subtotal_check(extracts: Extracts) -> DataFrame:
    """Find coders whose totals differ from the sum of their facility lines, indicating a corrupt or mispasted file."""
    is_total = col("facility") == TOTAL_LABEL
    gap_columns = [f"{name}_gap" for name in CODE_COUNTS]
    return (
        precision_lines(extracts)
        .groupBy(*SOURCE_FILE_KEYS, "coder_id")
        .agg(
            count_if(is_total).alias("n_total_lines"),
            count_if(~is_total).alias("n_detail_lines"),
            *[
                F.sum(when(is_total, -1).otherwise(1) * col(name)).alias(f"{name}_gap")
                for name in CODE_COUNTS
            ],
        )
        .filter(
            (least("n_total_lines", "n_detail_lines") == 0)
            | (greatest(*map(F.abs, gap_columns)) > 0)
        )
    )


def volume_reconciliation(extracts: Extracts) -> DataFrame:
    """Compare each coder's inpatient account counts between the visit listing and the productivity report."""
    coder_keys = ["qtr", "hub", "coder_id"]
    is_inpatient = col("ip_op") == INPATIENT
    visits_by_coder = visit_lines(extracts).filter(is_inpatient).groupBy(*coder_keys)
    productivity_by_coder = (
        coder_productivity(extracts).filter(is_inpatient).groupBy(*coder_keys)
    )
    listed_count = col("listed_accounts")
    reported_count = col("reported_accounts")
    status = (
        when(reported_count.isNull(), "listing_only")
        .when(listed_count.isNull(), "productivity_only")
        .when(listed_count == reported_count, "equal")
        .otherwise("differs")
    )
    return (
        visits_by_coder.agg(count_distinct("visit_id").alias("listed_accounts"))
        .join(
            productivity_by_coder.agg(
                F.sum(coalesce_zero("total_visits")).alias("reported_accounts")
            ),
            coder_keys,
            "full",
        )
        .withColumns(
            {
                "difference": coalesce_zero(listed_count)
                - coalesce_zero(reported_count),
                "status": status,
            }
        )
    )


def visit_activity_match(extracts: Extracts) -> DataFrame:
    """Count each visit's lines, suggestions and queries across all quarters; 0 means it is absent from that listing.

    The listings are unioned and aggregated once, rather than aggregated separately and joined.
    """
    one = lit(1)
    counts_by_table = {
        "visit_listing": {"n_visit_lines": one},
        "suggestion_listing": {
            "n_suggestions": one,
            "n_accepted": (col("code_action") == ACCEPTED).cast("int"),
        },
        "query_listing": {"n_queries": one},
    }
    activity = union_all(
        extracts[table].withColumns(counts).select("hub", "visit_id", "qtr", *counts)
        for table, counts in counts_by_table.items()
    )
    totals = [
        F.sum(coalesce_zero(name)).alias(name)
        for counts in counts_by_table.values()
        for name in counts
    ]
    return (
        activity.filter(col("visit_id").isNotNull())
        .groupBy("hub", "visit_id")
        .agg(*totals, *period_bounds())
    )


def lookup_gaps(extracts: Extracts) -> DataFrame:
    """Find facility names, codes and APR DRG/severity pairs that are in use but missing from the lookup tables."""

    def find_missing_keys(
        kind: str,
        source_df: DataFrame,
        source_key: Column,
        lookup_df: DataFrame,
        lookup_key: Column,
    ) -> DataFrame:
        usage = source_df.groupBy(source_key.alias("missing_value")).agg(
            count("*").alias("n_lines"), *period_bounds()
        )
        unmatched = null_safe_join(
            usage, lookup_df.select(lookup_key.alias("missing_value")), how="anti"
        )
        return unmatched.filter(col("missing_value").isNotNull()).select(
            lit(kind).alias("kind"), "*"
        )

    facility = col("facility")
    facility_tables = ("precision_extract", "code_extract", "query_listing")
    facility_names = union_all(
        extracts[table].select("qtr", facility) for table in facility_tables
    ).filter(facility != TOTAL_MARKER)
    drg_soi = concat(col("drg").cast("string"), lit("/"), col("soi").cast("string"))
    return union_all(
        [
            find_missing_keys(
                "facility", facility_names, facility, extracts["facilities"], facility
            ),
            find_missing_keys(
                "code",
                extracts["code_extract"],
                label_code("dx_proc"),
                extracts["code_book"],
                col("code"),
            ),
            find_missing_keys(
                "apr_drg",
                get_drg_results(extracts, APR),
                drg_soi,
                drg_weights(extracts, APR),
                drg_soi,
            ),
        ]
    )


def grouper_inventory(extracts: Extracts) -> DataFrame:
    """List every grouper name in use with its ``grouper`` classification, or null if no marker matches.

    Review this each quarter: new names need a marker, and a word such as "pediatric" can be mistaken for a grouper.
    """
    visit_groupers = get_drg_results(extracts).select("qtr", "grouper_text", "grouper")
    casemix = extracts["casemix_extract"].filter(col("coder") != TOTAL_MARKER)
    casemix_groupers = casemix.select(
        "qtr",
        col("grouper").alias("grouper_text"),
        classify_grouper("grouper").alias("grouper"),
    )
    groupers_by_table = {
        "visit_listing": visit_groupers,
        "casemix_extract": casemix_groupers,
    }
    known_grouper = when(col("grouper").isin(APR, MS), col("grouper"))
    return (
        union_all(
            df.withColumn("extract_table", lit(table))
            for table, df in groupers_by_table.items()
        )
        .filter(~col("grouper_text").isin(UNKNOWN, TOTAL_MARKER))
        .groupBy("extract_table", "grouper_text", known_grouper.alias("grouper"))
        .agg(count("*").alias("n_lines"), *period_bounds())
    )
