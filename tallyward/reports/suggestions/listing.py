"""Flatten the grouped suggestion listing into one row per suggestion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    when,
    xxhash64,
)

from tallyward.functions.cells import extract_person_id, parse_report_date
from tallyward.functions.labels import ADMITTING_DIAGNOSIS, label_code, label_dx_px
from tallyward.operators.fill import forward_fill
from tallyward.operators.group_stats import with_group_stats
from tallyward.sources.extracts import Extracts

# The only action that counts as accepting a suggestion.
ACCEPTED = "Accepted"
# Distinct counts use HyperLogLog sketches with 2**13 buckets, giving a standard error of about 1 percent.
SKETCH_BITS = 13

_SUGGESTION_COLUMNS = (
    "qtr",
    "hub",
    "line_no",
    "visit_id",
    "coder_id",
    "dx_px",
    "code",
    "pt_type",
    "disch_date",
    "code_action",
)


def parse_code_heading() -> Column:
    """Parse a heading line into a struct of ``dx_px`` and ``code`` for the lines below it; null on other lines."""
    parsed = struct(
        label_dx_px("dx_proc").alias("dx_px"), label_code("dx_proc").alias("code")
    )
    return when(col("dx_proc").isNotNull(), parsed)


def fill_code_headings(lines: DataFrame) -> DataFrame:
    """Forward-fill and flatten ``heading``, keeping only lines under a final diagnosis or procedure heading."""
    filled = forward_fill(lines, ["heading"]).select("*", "heading.*").drop("heading")
    return filled.filter(col("dx_px") != ADMITTING_DIAGNOSIS)


def is_refused() -> Column:
    """Return whether the coder took any action other than accepting the suggestion; null if there is no action yet."""
    return col("code_action") != ACCEPTED


def get_suggestions(extracts: Extracts, predicate: Column | None = None) -> DataFrame:
    """Return one row per suggestion, with its code and the coder's action.

    ``predicate`` filters suggestions on their own raw columns. It is applied before the shuffle because
    Spark can't push down a later filter without dropping the heading lines.
    """
    is_selected = col("visit_id").isNotNull() & (
        True if predicate is None else predicate
    )
    lines = extracts["suggestion_listing"].withColumn("is_wanted", is_selected)
    parsed_columns = {
        "heading": parse_code_heading(),
        "coder_id": extract_person_id("coder"),
        "disch_date": parse_report_date("disch_date"),
    }
    parsed = lines.filter(col("is_wanted") | col("dx_proc").isNotNull()).withColumns(
        parsed_columns
    )
    return fill_code_headings(parsed).filter("is_wanted").select(*_SUGGESTION_COLUMNS)


def suggested_code_accounts(extracts: Extracts) -> DataFrame:
    """Return every suggestion with its visit's suggestion count, for investigating why codes are refused."""
    return with_group_stats(
        get_suggestions(extracts),
        ["qtr", "hub", "visit_id"],
        {"codes_on_visit": count("*")},
    )


def approx_code_reach(extracts: Extracts) -> DataFrame:
    """Estimate the number of distinct visits and coders for each suggested code across the company."""

    def approx_distinct(*columns: str) -> Column:
        # Hash first so that one sketch can cover multiple columns and count empty strings, which it otherwise skips.
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), SKETCH_BITS))

    return (
        get_suggestions(extracts)
        .filter(col("code").isNotNull())
        .groupBy("dx_px", "code")
        .agg(
            count("*").alias("n_suggestions"),
            approx_distinct("hub", "visit_id").alias("approx_visits"),
            approx_distinct("coder_id").alias("approx_coders"),
        )
    )
