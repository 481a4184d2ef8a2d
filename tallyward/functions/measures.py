"""Ratios and aggregates with consistent null handling across reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    lit,
    nullif,
    stddev_pop,
    try_divide,
    when,
)

from tallyward.functions.cells import as_column, coalesce_zero

# Count columns: codes suggested by the engine, accepted by the coder, and finally coded.
CODE_COUNTS = ("suggested", "accepted", "coded")
# Precision or recall at or below this percentage is flagged for review.
LOW_PRECISION_PERCENT = 55
# Target percentage for precision and recall.
TARGET_PRECISION_PERCENT = 75
# Coder metrics based on this many accounts or fewer are unreliable.
LOW_VOLUME_ACCOUNTS = 99

_FLOAT_TOLERANCE = 1e-12


def alias_columns(expressions: Mapping[str, Column], prefix: str = "") -> list[Column]:
    """Alias each expression with its key and an optional prefix."""
    return [expression.alias(prefix + name) for name, expression in expressions.items()]


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def reported_measures() -> list[Column]:
    """Return the count and percentage columns of the precision or code extract, with nulls replaced by 0."""
    return [
        coalesce_zero("all_suggested").alias("suggested"),
        coalesce_zero("accepted").alias("accepted"),
        coalesce_zero("all_coded").alias("coded"),
        coalesce_zero("pct_precision").alias("precision_pct"),
        coalesce_zero("pct_recall").alias("recall_pct"),
    ]


def acceptance_rates() -> dict[str, Column]:
    """Compute precision and recall from a row's ``CODE_COUNTS``; null on division by zero."""
    return {
        "precision_rate": try_divide("accepted", "suggested"),
        "recall_rate": try_divide("accepted", "coded"),
    }


def precision_at_most(percent: int) -> Column:
    """Check that precision is at most ``percent``, using integer arithmetic so the boundary is exact."""
    return (
        col("accepted").cast("decimal(20,0)") * 100
        <= col("suggested").cast("decimal(20,0)") * percent
    )


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute the percentage of two counts to two decimals, rounding half away from zero; null if ``denominator`` is 0.

    Rounding uses integer arithmetic because a double can't represent 1.005 exactly and would round it down.
    """
    numerator, denominator = (
        as_column(count).cast("decimal(20,0)") for count in (numerator, denominator)
    )
    divisor = nullif(F.abs(denominator) * 2, lit(0))
    dividend = F.abs(numerator) * 20_000 + F.abs(denominator)
    basis_points = (dividend - dividend % divisor) / divisor
    return (
        when((numerator < 0) != (denominator < 0), -basis_points)
        .otherwise(basis_points)
        .cast("double")
        / 100
    )


def acceptance_percents() -> dict[str, Column]:
    """Compute precision and recall from a row's ``CODE_COUNTS`` as rounded percentages."""
    return {
        "precision_pct": rounded_percent("accepted", "suggested"),
        "recall_pct": rounded_percent("accepted", "coded"),
    }


def exceeds_with_tolerance(value: Column | str, benchmark: Column | str) -> Column:
    """Check ``value > benchmark`` with a floating-point tolerance, so ties don't depend on summation order."""
    return as_column(value) - as_column(benchmark) > F.abs(benchmark) * _FLOAT_TOLERANCE


def strict_mean(value: Column | str) -> Column:
    """Return the mean, or null if any value is null, since a mean over partial data would be misleading."""
    return when(F.count(value) == F.count("*"), avg(value))


def weighted_mean(value: Column | str, weight: Column | str) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, or null if the weights sum to 0."""
    return try_divide(
        F.sum(as_column(value).cast("double") * as_column(weight)), F.sum(weight)
    )


def varies(value: Column | str) -> Column:
    """Check whether a group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(value) < F.max(value)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = (
        when(coefficient > 1, 1.0).when(coefficient < -1, -1.0).otherwise(coefficient)
    )
    return when(varies(x) & varies(y), clamped)
