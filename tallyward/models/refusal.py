"""Predict which suggestions coders will refuse, to prioritise chart reviews and engine tuning.

The log-odds of a refusal are a company-wide intercept plus a code effect and a coder effect.
The number of coders grows with the data, so the effects are stored as DataFrames and fitted with
joins and aggregations instead of being held in a coefficient vector on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, greatest, least, lit, log

from tallyward.functions.cells import coalesce_zero
from tallyward.functions.measures import sums
from tallyward.models.severity_effects import NotConvergedError
from tallyward.operators.joins import null_safe_join
from tallyward.reports.suggestions.listing import is_refused, get_suggestions
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

FACTORS = ("code", "coder_id")
# Smooth each code and coder with this many pseudo-observations at the company-wide refusal rate.
PRIOR_WEIGHT = 5.0
# The fit has converged when a pass over both factors changes no predicted probability by more than this.
TOLERANCE = 0.005
MAX_PASSES = 100

# Keeps a probability strictly between 0 and 1 in double precision.
_MAX_LOG_ODDS = 20.0


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1 + exp(-greatest(least(log_odds, lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS)))
    )


@dataclass(frozen=True)
class RefusalModel:
    """Logistic model with a company-wide refusal rate and one DataFrame of log-odds effects per factor."""

    base_rate: float
    effects: dict[str, DataFrame]

    @property
    def base_log_odds(self) -> Column:
        """The intercept: the log-odds of refusal for an unseen code and an unseen coder."""
        return lit(math.log(self.base_rate / (1 - self.base_rate)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``p_refused`` and an effect column per factor. Values not seen in training have an effect of 0."""
        for factor in FACTORS:
            effect_col = f"{factor}_effect"
            if factor in self.effects:
                df = null_safe_join(df, self.effects[factor], [factor]).withColumn(
                    effect_col, coalesce_zero(effect_col)
                )
            else:
                df = df.withColumn(effect_col, lit(0.0))
        log_odds = sum(
            (col(f"{factor}_effect") for factor in FACTORS), self.base_log_odds
        )
        return df.withColumn("p_refused", _sigmoid(log_odds))


def _refit_factor(
    model: RefusalModel, counts: DataFrame, factor: str, prior_weight: float
) -> RefusalModel:
    """Update each effect of one factor by the difference between the observed and predicted log-odds of its rows."""
    effect = col(f"{factor}_effect")

    def smoothed_log_odds(refusals_col: str, prior_rate: Column) -> Column:
        smoothed_refusals = col(refusals_col) + prior_weight * prior_rate
        return log(smoothed_refusals / (col("n") + prior_weight - smoothed_refusals))

    observed = smoothed_log_odds("n_refused", lit(model.base_rate))
    predicted = smoothed_log_odds("n_predicted", _sigmoid(model.base_log_odds + effect))
    effects = (
        model.score(counts)
        .groupBy(factor, effect)
        .agg(
            *sums("n", "n_refused"),
            F.sum(col("n") * col("p_refused")).alias("n_predicted"),
        )
        # Round to remove floating-point noise that depends on summation order.
        .select(
            factor, F.round(effect + observed - predicted, 6).alias(f"{factor}_effect")
        )
    )
    return RefusalModel(
        model.base_rate, {**model.effects, factor: materialise(effects)}
    )


def _max_prediction_change(
    previous_model: RefusalModel, model: RefusalModel, counts: DataFrame
) -> float:
    previous_scores = previous_model.score(counts).select(
        *FACTORS, col("p_refused").alias("p_before")
    )
    return (
        model.score(previous_scores)
        .agg(F.max(F.abs(col("p_refused") - col("p_before"))))
        .first()[0]
        or 0.0
    )


def fit_refusal_model(
    counts: DataFrame,
    prior_weight: float = PRIOR_WEIGHT,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> RefusalModel:
    """Fit one factor at a time to ``counts`` with columns ``FACTORS``, ``n`` and ``n_refused``.

    With empty input, the model predicts 0.5.
    Raises :class:`NotConvergedError` if the predictions have not converged after ``max_passes``.
    """
    n, n_refused = counts.agg(
        coalesce_zero(F.sum("n")), coalesce_zero(F.sum("n_refused"))
    ).first()
    model = RefusalModel((n_refused + 1) / (n + 2), {})
    for _ in range(max_passes):
        previous_model = model
        for factor in FACTORS:
            model = _refit_factor(model, counts, factor, prior_weight)
        if _max_prediction_change(previous_model, model, counts) <= tolerance:
            return model
    raise NotConvergedError(f"the refusal fit did not converge in {max_passes} passes")


def _get_decided_suggestions(extracts: Extracts) -> DataFrame:
    decided = get_suggestions(extracts, col("code_action").isNotNull())
    return decided.select(
        "qtr", "hub", "line_no", "coder_id", "code", is_refused().alias("refused")
    )


def suggestion_refusal_model(extracts: Extracts) -> DataFrame:
    """Predict the refusal probability of each decided suggestion in the latest quarter, training on earlier quarters."""
    decided = _get_decided_suggestions(extracts)
    count_exprs = [count("*").alias("n"), count_if("refused").alias("n_refused")]
    counts = materialise(decided.groupBy("qtr", *FACTORS).agg(*count_exprs))
    latest_qtr = lit(counts.agg(F.max("qtr")).first()[0])
    model = fit_refusal_model(counts.filter(col("qtr") < latest_qtr))
    return model.score(decided.filter(col("qtr") == latest_qtr)).select(
        *decided.columns, "p_refused"
    )
