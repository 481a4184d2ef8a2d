"""Multiple regression of coders' severity capture on query rate, precision and coding time."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop

from tallyward.functions.measures import varies
from tallyward.reports.physician_queries.rates import coder_query_context
from tallyward.sources.extracts import Extracts

PREDICTORS = ("query_rate", "precision_rate", "minutes_per_visit")
# Predictors count as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12

_FIT_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "estimate": pa.float64(),
        "n_rows": pa.int64(),
        "r_squared": pa.float64(),
    }
)


def _solve_slopes(covariance: np.ndarray) -> np.ndarray | None:
    """Return the regression slopes of the last variable on the others, or None if the predictors are collinear.

    The collinearity check uses the correlation matrix so that it is scale-invariant.
    """
    std_devs = np.sqrt(covariance.diagonal()[:-1])
    correlations = covariance[:-1, :-1] / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlations, covariance[:-1, -1] / std_devs) / std_devs


def fit_least_squares(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares from the means and covariances of complete rows, returning one row per term.

    If the fit has no unique solution, estimates are null rather than artefacts of regularisation.
    """
    variables = [*predictors, target]
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    n_rows, means, has_variance, moments = (
        df.dropna(subset=variables)
        .agg(
            count("*"),
            array(*map(avg, variables)),
            array(*map(varies, variables)),
            array(*[covar_pop(variables[i], variables[j]) for i, j in pairs]),
        )
        .first()
    )
    estimates, r_squared = [None] * len(variables), None
    if n_rows >= len(variables) and all(has_variance[:-1]):
        covariance = np.zeros((len(variables), len(variables)))
        for (i, j), moment in zip(pairs, moments):
            covariance[i, j] = covariance[j, i] = moment
        slopes = _solve_slopes(covariance)
        if slopes is not None:
            estimates = [means[-1] - slopes @ means[:-1], *slopes]
            r_squared = (
                slopes @ covariance[:-1, -1] / covariance[-1, -1]
                if has_variance[-1]
                else None
            )

    records = [
        {"term": term, "estimate": estimate, "n_rows": n_rows, "r_squared": r_squared}
        for term, estimate in zip(["intercept", *predictors], estimates)
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(records, _FIT_SCHEMA))


def severity_regression(extracts: Extracts) -> DataFrame:
    """Regress coders' mean severity on ``PREDICTORS`` across all quarters, weighting each coder-quarter equally."""
    return fit_least_squares(coder_query_context(extracts), "mean_severity", PREDICTORS)
