"""Severity per coder from the billing system's DRG files, for sites whose listing lacks the APR result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tallyward.functions.measures import sums
from tallyward.operators.joins import null_safe_join
from tallyward.reports.visits.listing import visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.sources.typed_csv import read_typed_csv

# Read the account number as a string: a numeric type would drop leading zeros and break the join to visits.
FEED_SCHEMA = "hub bigint, account string, drg int, soi int, los int"

_MEASURES = ("soi", "los")


def read_billing_feeds(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read and deduplicate feeds, which may overlap. A row with the wrong column count raises an error naming its file."""
    return (
        read_typed_csv(spark, paths, FEED_SCHEMA, misshapen="refuse")
        .drop("n_bad_cells")
        .distinct()
    )


def coder_feed_severity(extracts: Extracts, records: DataFrame) -> DataFrame:
    """Compute account count, mean severity and mean length of stay per coder and DRG from the billing ``records``.

    A record counts once for each quarter and coder that its account was coded under. A mean is null
    if any of its input values is null.
    """
    account_coders = (
        visit_lines(extracts)
        .select("qtr", "hub", col("visit_id").alias("account"), "coder_id")
        .distinct()
    )
    # Pre-aggregate by account to limit join fan-out when an account has many records and coders.
    account_totals = (
        records.filter(col("account") != "")
        .groupBy("hub", "account", "drg")
        .agg(
            count("*").alias("n_accounts"),
            *sums(*_MEASURES),
            *[count(name).alias(f"n_{name}") for name in _MEASURES],
        )
    )
    n_accounts = F.sum("n_accounts")
    means = [
        when(F.sum(f"n_{name}") == n_accounts, F.sum(name) / n_accounts).alias(
            f"mean_{name}"
        )
        for name in _MEASURES
    ]
    return (
        null_safe_join(account_coders, account_totals, ["hub", "account"], "inner")
        .groupBy("qtr", "coder_id", "drg")
        .agg(*sums("n_accounts"), *means)
    )
