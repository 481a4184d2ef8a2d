"""Statistical comparisons of coder query rates and outcomes: bootstrap confidence intervals and a Pareto frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyward.functions.measures import LOW_VOLUME_ACCOUNTS
from tallyward.operators.bootstrap import (
    CORRELATION,
    N_RESAMPLES,
    RATIO,
    SPREAD,
    bootstrap_intervals,
)
from tallyward.operators.reshape import explode_levels, stack_variants
from tallyward.operators.skyline import with_pareto_frontier
from tallyward.reports.physician_queries.rates import COMPARISONS, coder_query_context
from tallyward.reports.precision.coders import (
    CODER_KEYS,
    get_lead_facilities,
    with_lead_facility,
)
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Maps each statistic to its kind and two input columns. A single facility has too few coders for correlations.
STATISTICS = {
    "rate": (RATIO, "n_queries", "n_accounts"),
    "spread": (SPREAD, "query_rate", "query_rate"),
    **{versus: (CORRELATION, *measures) for versus, measures in COMPARISONS.items()},
}
# Optimisation direction of each potentially competing goal: 1 to maximise, -1 to minimise.
GOAL_DIRECTIONS = {"mean_severity": 1, "precision_rate": 1, "minutes_per_visit": -1}
# Round measures to this many decimals so that floating-point error doesn't affect Pareto dominance.
_DECIMALS = 9


def query_rate_intervals(
    extracts: Extracts, n_resamples: int = N_RESAMPLES, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for ``STATISTICS`` per quarter, company-wide and by lead facility.

    Resampling is by coder rather than by account, since one coder's accounts aren't independent. If a facility's
    interval contains the company rate, or a correlation's interval contains 0, the difference may be due to chance.
    """
    coders = materialise(
        with_lead_facility(coder_query_context(extracts), get_lead_facilities(extracts))
    )
    measures = {
        name: {
            "kind": lit(kind),
            "x": col(x).cast("double"),
            "y": col(y).cast("double"),
        }
        for name, (kind, x, y) in STATISTICS.items()
    }
    units = stack_variants(
        explode_levels(coders, {"company": lit("all"), "facility": "lead_facility"}),
        "statistic",
        measures,
    )
    eligible_units = units.filter(
        (col("level") == "company") | (col("kind") != CORRELATION)
    )
    intervals = bootstrap_intervals(
        eligible_units,
        ["qtr", "level", "level_value", "statistic"],
        CODER_KEYS,
        n_resamples,
        seed=seed,
    )
    return intervals.withColumnRenamed("n_units", "n_coders")


def coder_tradeoff_frontier(
    extracts: Extracts, volume_threshold: int = LOW_VOLUME_ACCOUNTS
) -> DataFrame:
    """Return coders with every ``GOAL_DIRECTIONS`` measure, flagging the Pareto-optimal ones as ``on_frontier``.

    Coders are compared within the same quarter and volume group, split at ``volume_threshold`` accounts, because small
    samples give extreme values. A small frontier means some coders lead on every goal; a large one means goals conflict.
    """
    complete_rows = coder_query_context(extracts).dropna(subset=list(GOAL_DIRECTIONS))
    high_volume = (col("n_accounts") > volume_threshold).alias("high_volume")
    coders = materialise(
        complete_rows.select(*CODER_KEYS, "n_accounts", high_volume, *GOAL_DIRECTIONS)
    )
    measures = [
        F.round(name, _DECIMALS) * direction
        for name, direction in GOAL_DIRECTIONS.items()
    ]
    return with_pareto_frontier(coders, ["qtr", "high_volume"], measures, "on_frontier")
