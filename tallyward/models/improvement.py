"""Estimate the effect of query rate and precision on severity capture and productivity.

A cross-sectional comparison is confounded by coder ability, so the model uses quarter-over-quarter first
differences for each coder and facility. Differencing removes unit fixed effects, and subtracting each
quarter's mean change removes time effects shared by all units. The estimates are still observational:
a quarter with sicker patients can raise both a coder's query rate and their mean severity.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, log, sqrt, try_divide, when

from tallyward.functions.cells import UNKNOWN, coalesce_zero
from tallyward.functions.measures import sums, varies, weighted_mean
from tallyward.functions.periods import period_index
from tallyward.operators.joins import null_safe_join
from tallyward.operators.reshape import explode_levels, stack_variants
from tallyward.reports.physician_queries.rates import (
    CONTEXT_COUNT_COLUMNS,
    compute_coder_context_counts,
    compute_context_measures,
)
from tallyward.reports.precision.coders import get_lead_facilities, with_lead_facility
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

LEVERS = ("query_rate", "precision_rate")
# Maps each outcome to its direction of improvement and effect unit. Time is log-transformed and reported
# in percent so that a few extreme reported times don't dominate the estimate.
OUTCOMES = {"mean_severity": (1, "points"), "minutes_per_visit": (-1, "percent")}
# Effects are reported per increase of ten percentage points in the lever.
DEFAULT_LEVER_STEP = 0.1

_EFFECT_KEYS = ("level", "lever", "outcome", "effect_unit", "direction")


def build_context_panel(extracts: Extracts) -> DataFrame:
    """Build a quarterly panel of levers and outcomes for identified coders, by coder and by lead facility."""
    coder_counts = compute_coder_context_counts(extracts).filter(
        col("coder_id") != UNKNOWN
    )
    with_facility = with_lead_facility(coder_counts, get_lead_facilities(extracts))
    units = explode_levels(
        with_facility, {"coder": "coder_id", "facility": "lead_facility"}
    ).filter(col("level_value") != UNKNOWN)
    return compute_context_measures(
        units.groupBy("level", "level_value", "qtr").agg(*sums(*CONTEXT_COUNT_COLUMNS))
    )


def _build_observations(panel: DataFrame) -> DataFrame:
    """Return ``x``, ``y`` and ``weight`` per effect, unit, quarter and ``basis`` (raw values or first differences)."""
    pairs = {
        f"{lever} {outcome}": {
            "lever": lit(lever),
            "outcome": lit(outcome),
            "effect_unit": lit(unit),
            "direction": lit(direction),
            "lever_value": lever,
            "outcome_value": 100 * log(outcome) if unit == "percent" else outcome,
        }
        for lever in LEVERS
        for outcome, (direction, unit) in OUTCOMES.items()
    }
    unit_window = Window.partitionBy(*_EFFECT_KEYS, "level_value").orderBy("qtr")
    x = col("lever_value")
    y = col("outcome_value")
    n = col("n_accounts").cast("double")
    is_consecutive = (
        period_index("qtr") - period_index(lag("qtr").over(unit_window)) == 1
    )
    differenced = stack_variants(panel, "pair", pairs).withColumns(
        {
            "x_change": x - lag(x).over(unit_window),
            "y_change": y - lag(y).over(unit_window),
            # The variance of a difference between two means is proportional to 1/n1 + 1/n2.
            "change_weight": when(
                is_consecutive, 1 / (1 / n + 1 / lag(n).over(unit_window))
            ),
        }
    )
    bases = {
        "standing": {"x": x, "y": y, "weight": n},
        "change": {"x": "x_change", "y": "y_change", "weight": "change_weight"},
    }
    observations = stack_variants(differenced, "basis", bases)
    return observations.select(
        *_EFFECT_KEYS, "basis", "level_value", "qtr", "x", "y", "weight"
    ).dropna()


def _fit_weighted_slopes(observations: DataFrame) -> DataFrame:
    """Fit the weighted within-quarter slope of ``y`` on ``x``, with standard errors clustered by unit."""
    fit_keys = [*_EFFECT_KEYS, "basis"]
    quarter_means = observations.groupBy(*fit_keys, "qtr").agg(
        *[weighted_mean(name, "weight").alias(f"mean_{name}") for name in ("x", "y")],
        varies("x").alias("x_varies"),
    )
    dx = when(col("x_varies"), col("x") - col("mean_x")).otherwise(0.0)
    dy = col("y") - col("mean_y")
    unit_sums = (
        null_safe_join(observations, quarter_means, [*fit_keys, "qtr"])
        .groupBy(*fit_keys, "level_value")
        .agg(
            count("*").alias("n"),
            F.sum(col("weight") * dx * dx).alias("xx"),
            F.sum(col("weight") * dx * dy).alias("xy"),
        )
    )
    xx = col("xx")
    xy = col("xy")
    n_units = count("*")
    slope = try_divide(F.sum(xy), F.sum(xx))
    # Expand the sum of (xy - slope * xx) ** 2 over units to avoid a second pass.
    squared_scores = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    std_error = try_divide(
        sqrt(F.abs(squared_scores) * try_divide(n_units, n_units - 1)), F.sum(xx)
    )
    return unit_sums.groupBy(*fit_keys).agg(
        n_units.alias("n_units"),
        *sums("n"),
        slope.alias("slope"),
        std_error.alias("error"),
    )


def t_critical_value_95(dof: int) -> float:
    """Compute the two-sided 95% critical value of Student's t using Newton's method on the integrated density."""
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)

    def density(t: np.ndarray | float) -> np.ndarray:
        return norm_constant * np.exp(-(dof + 1) / 2 * np.log1p(t * t / dof))

    (nodes, weights), t_critical = np.polynomial.legendre.leggauss(64), 1.0
    for _ in range(20):
        t_critical += (
            0.475 - t_critical / 2 * weights @ density((nodes + 1) * t_critical / 2)
        ) / density(t_critical)
    return float(t_critical)


def estimate_effects(
    panel: DataFrame, lever_step: float = DEFAULT_LEVER_STEP
) -> DataFrame:
    """Estimate one effect per level, lever and outcome from the output of :func:`build_context_panel`.

    ``effect`` is the change in the outcome when a unit increases its lever by ``lever_step``. ``verdict`` is
    based solely on its 95% confidence interval. ``naive_effect`` is the cross-sectional estimate.
    """

    def get_stat(basis: str, name: str) -> Column:
        return F.max(when(col("basis") == basis, col(name)))

    slopes = materialise(_fit_weighted_slopes(materialise(_build_observations(panel))))
    t_critical = lit(None)
    # Safe to collect: there is one row per effect and basis, regardless of the number of units.
    for (n_units,) in set(slopes.filter("n_units > 1").select("n_units").collect()):
        t_critical = when(
            col("n_units") == n_units, t_critical_value_95(n_units - 1)
        ).otherwise(t_critical)
    effect = col("effect")
    margin = t_critical * col("std_error")
    is_significant = F.abs(effect) > margin
    verdict = when(is_significant & (effect * col("direction") > 0), "improves").when(
        is_significant, "worsens"
    )
    return (
        slopes.groupBy(*_EFFECT_KEYS)
        .agg(
            coalesce_zero(get_stat("change", "n_units")).alias("n_units"),
            coalesce_zero(get_stat("change", "n")).alias("n_changes"),
            lit(lever_step).alias("lever_step"),
            (get_stat("standing", "slope") * lever_step).alias("naive_effect"),
            (get_stat("change", "slope") * lever_step).alias("effect"),
            (get_stat("change", "error") * lever_step).alias("std_error"),
        )
        .withColumns(
            {
                "ci_low": effect - margin,
                "ci_high": effect + margin,
                "verdict": verdict.otherwise("unclear"),
            }
        )
        .drop("direction")
    )


def improvement_effect(extracts: Extracts) -> DataFrame:
    """Estimate how query rate and precision affect severity and minutes per visit, for coders and facilities."""
    return estimate_effects(build_context_panel(extracts))
