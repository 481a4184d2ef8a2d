"""Precision, recall and lead facility per coder, with quarter-over-quarter trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, row_number, struct, try_divide, when

from tallyward.functions.cells import coalesce_unknown, coalesce_zero
from tallyward.functions.measures import (
    CODE_COUNTS,
    LOW_PRECISION_PERCENT,
    acceptance_rates,
    alias_columns,
    precision_at_most,
    sums,
)
from tallyward.functions.periods import period_index
from tallyward.operators.joins import null_safe_join
from tallyward.reports.lookups import FACILITY_DETAIL_COLUMNS, with_facility_details
from tallyward.reports.precision.lines import get_detail_lines
from tallyward.sources.extracts import Extracts

CODER_KEYS = ("qtr", "coder_id")
CODER_STRATUM_KEYS = (*CODER_KEYS, "ip_op", "dx_px")
LEAD_COLUMNS = ("lead_facility", "lead_share", *FACILITY_DETAIL_COLUMNS)
# A rate is considered reliable only if it is based on more than this many suggestions.
LOW_VOLUME_THRESHOLD = 100

_SERIES_KEYS = ("coder_id", "ip_op", "dx_px")


def lead_sort_key() -> Column:
    """Build a sort key whose minimum identifies the lead detail line: code count descending, then facility name."""
    return struct((-col("coded")).alias("minus_coded"), col("facility"))


def coder_rate_columns() -> dict[str, Column]:
    """Build coder precision and recall expressions, defaulting to 0 when nothing was suggested or coded."""
    return {name: coalesce_zero(rate) for name, rate in acceptance_rates().items()}


def _lead_columns(lead_key: Column, total_coded: Column) -> dict[str, Column]:
    return {
        "lead_facility": lead_key["facility"],
        "lead_share": coalesce_zero(try_divide(-lead_key["minus_coded"], total_coded)),
    }


def _compute_stratum_totals(extracts: Extracts) -> DataFrame:
    return (
        get_detail_lines(extracts)
        .groupBy(*CODER_STRATUM_KEYS)
        .agg(*sums(*CODE_COUNTS), F.min(lead_sort_key()).alias("lead"))
    )


def _aggregate_lead_facilities(extracts: Extracts) -> DataFrame:
    return (
        extracts.derived(_compute_stratum_totals)
        .groupBy(*CODER_KEYS)
        .agg(*alias_columns(_lead_columns(F.min("lead"), F.sum("coded"))))
    )


def get_lead_facilities(extracts: Extracts) -> DataFrame:
    """Return :func:`coder_lead_facility` without the facility lookup columns."""
    return extracts.derived(_aggregate_lead_facilities)


def coder_lead_facility(extracts: Extracts) -> DataFrame:
    """Return the facility on each coder's highest-volume line per quarter, with that line's share of their codes."""
    return with_facility_details(
        get_lead_facilities(extracts), extracts, "lead_facility"
    )


def with_lead_facility(
    df: DataFrame,
    lead_facilities: DataFrame,
    columns: Sequence[str] = ("lead_facility",),
) -> DataFrame:
    """Join ``columns`` from :func:`coder_lead_facility` onto ``df``, defaulting to unknown or 0 for unmatched coders.

    If ``df`` is large, materialise ``lead_facilities`` first: if it is small enough to broadcast, ``df`` isn't shuffled.
    """
    filled_columns = {
        name: coalesce_zero(name) if name == "lead_share" else coalesce_unknown(name)
        for name in columns
    }
    return null_safe_join(
        df, lead_facilities.select(*CODER_KEYS, *columns), CODER_KEYS
    ).withColumns(filled_columns)


def _compute_coder_totals(extracts: Extracts) -> DataFrame:
    # A coder has at most four rows, so the lead facility comes from a window rather than a second scan.
    coder_window = Window.partitionBy(*CODER_KEYS)
    return (
        extracts.derived(_compute_stratum_totals)
        .withColumns(
            {
                **coder_rate_columns(),
                **_lead_columns(
                    F.min("lead").over(coder_window), F.sum("coded").over(coder_window)
                ),
            }
        )
        .drop("lead")
    )


def coder_precision_recall(extracts: Extracts) -> DataFrame:
    """Return each coder's counts and rates by care setting and code type across all hubs, with their lead facility."""
    return with_facility_details(
        _compute_coder_totals(extracts), extracts, "lead_facility"
    )


def coder_quarter_trend(extracts: Extracts) -> DataFrame:
    """Return each coder's volume and rates with the previous calendar quarter's values (null if it is missing)."""
    return compute_quarter_trend(_compute_coder_totals(extracts))


def compute_quarter_trend(coders: DataFrame) -> DataFrame:
    """:func:`coder_quarter_trend` from rows of :func:`coder_precision_recall`."""
    series_window = Window.partitionBy(*_SERIES_KEYS).orderBy("qtr")
    is_consecutive = (
        period_index("qtr") - period_index(lag("qtr").over(series_window)) == 1
    )
    trend_columns = ("coded", "precision_rate", "recall_rate", "lead_facility")
    lag_columns = {
        f"prev_{name}": when(is_consecutive, lag(name).over(series_window))
        for name in trend_columns
    }
    return (
        coders.select(*CODER_STRATUM_KEYS, *trend_columns)
        .withColumns(lag_columns)
        .withColumns(
            {
                "coded_change": col("coded") - col("prev_coded"),
                "precision_change": col("precision_rate") - col("prev_precision_rate"),
                "recall_change": col("recall_rate") - col("prev_recall_rate"),
                "facility_changed": col("lead_facility") != col("prev_lead_facility"),
            }
        )
        .drop("lead_facility", "prev_lead_facility")
    )


def persistent_low_precision(extracts: Extracts, min_quarters: int = 2) -> DataFrame:
    """Find streaks of consecutive low-precision quarters, to distinguish persistent outliers from one-off dips."""
    return find_low_precision_streaks(_compute_coder_totals(extracts), min_quarters)


def find_low_precision_streaks(coders: DataFrame, min_quarters: int = 2) -> DataFrame:
    """:func:`persistent_low_precision` from rows of :func:`coder_precision_recall`."""
    # Gaps and islands: quarter index minus row number is constant within a streak, so it serves as the streak ID.
    streak_id = period_index("qtr") - row_number().over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("qtr")
    )
    return (
        coders.filter(
            (col("suggested") > LOW_VOLUME_THRESHOLD)
            & precision_at_most(LOW_PRECISION_PERCENT)
        )
        .withColumn("run", streak_id)
        .groupBy(*_SERIES_KEYS, "run")
        .agg(
            F.min("qtr").alias("first_qtr"),
            F.max("qtr").alias("last_qtr"),
            count("*").alias("n_quarters"),
            *sums("suggested", "accepted"),
        )
        .filter(col("n_quarters") >= min_quarters)
        .withColumn("precision_rate", col("accepted") / col("suggested"))
        .drop("run")
    )
