"""Estimate each coder's severity capture, adjusted for their DRG case mix.

Per quarter, severity plus mortality risk is modelled as a DRG baseline (``level``) plus a coder effect,
using least squares with a ridge penalty on the effects. Given the levels, each effect has a closed
form. Substituting it leaves one linear equation per DRG, so the DRG weight table bounds the system's size
regardless of the number of coders. One distributed pass aggregates the equations, the driver solves
them iteratively, and a second pass computes the coder effects.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, explode, inline, struct

from tallyward.functions.measures import sums
from tallyward.operators.group_stats import with_quarter_stats
from tallyward.operators.joins import null_safe_join
from tallyward.reports.visits.drgs import apr_cases
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Ridge penalty, equivalent to this many extra zero-effect cases per coder.
SHRINKAGE = 10.0
TOLERANCE = 1e-13
MAX_ITERATIONS = 10_000


class NotConvergedError(ArithmeticError):
    """Raised when an iterative fit reaches its iteration limit without converging."""


def solve_conjugate_gradient(
    matrix: np.ndarray, rhs: np.ndarray, tolerance: float, max_iterations: int
) -> np.ndarray:
    """Solve a positive definite system with the Jacobi-preconditioned conjugate gradient method.

    Stops once the residual relative to ``rhs`` is within ``tolerance``. Unknowns with an all-zero row stay 0.
    """
    diagonal = matrix.diagonal()
    preconditioner = np.divide(
        1.0, diagonal, out=np.zeros_like(diagonal), where=diagonal > 0
    )
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = preconditioner * residual
    norm_sq = initial_norm_sq = residual @ direction
    iterations = 0
    while not norm_sq <= tolerance**2 * initial_norm_sq:
        if iterations == max_iterations:
            raise NotConvergedError(
                f"residual still {np.sqrt(norm_sq / initial_norm_sq):.1e} after {iterations} iterations"
            )
        matvec = matrix @ direction
        step = norm_sq / (direction @ matvec)
        solution += step * direction
        residual -= step * matvec
        norm_sq, previous_norm_sq = residual @ (preconditioner * residual), norm_sq
        direction = preconditioner * residual + norm_sq / previous_norm_sq * direction
        iterations += 1
    return solution


def _get_coder_case_mix(extracts: Extracts) -> DataFrame:
    """Return one row per coder and quarter, with a ``mix`` array holding one entry per weighted DRG they coded."""
    return (
        apr_cases(extracts)
        .filter(col("scored") & col("soi_rom_sum").isNotNull())
        .groupBy("qtr", "coder_id", "drg")
        .agg(count("*").alias("n_cases"), F.sum("soi_rom_sum").alias("total"))
        .groupBy("qtr", "coder_id")
        .agg(
            *sums("n_cases", "total"),
            collect_list(struct("drg", "n_cases", "total")).alias("mix"),
        )
    )


def _build_level_equations(
    case_mix: DataFrame, drgs: list[int], shrinkage: float
) -> dict[str, np.ndarray]:
    """Build each quarter's normal equations for the DRG levels, with the right-hand side as the last column."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        systems = {}
        for batch in batches:
            mix = batch["mix"].flatten()
            indices = batch["mix"].value_parent_indices().to_numpy(), np.searchsorted(
                drgs, mix.field("drg").to_numpy()
            )
            counts, totals = np.zeros((2, len(batch), len(drgs)))
            counts[indices], totals[indices] = (
                mix.field("n_cases").to_numpy(),
                mix.field("total").to_numpy(),
            )
            quarters = batch["qtr"].to_numpy(zero_copy_only=False)
            for qtr in set(quarters):
                n = counts[quarters == qtr]
                total = totals[quarters == qtr]
                shrunk_shares = (n / (n.sum(axis=1, keepdims=True) + shrinkage)).T
                matrix = np.diag(n.sum(axis=0)) - shrunk_shares @ n
                rhs = total.sum(axis=0) - shrunk_shares @ total.sum(axis=1)
                systems[qtr] = systems.get(qtr, 0) + np.column_stack([matrix, rhs])
        for qtr, system in systems.items():
            nonzero = np.flatnonzero(system)
            yield pa.record_batch(
                {
                    "qtr": pa.repeat(qtr, len(nonzero)),
                    "index": nonzero,
                    "value": system.flat[nonzero],
                }
            )

    partial_sums = case_mix.select("qtr", "mix").mapInArrow(
        aggregate_partition, "qtr string, index bigint, value double"
    )
    totals = partial_sums.groupBy("qtr", "index").agg(*sums("value")).toArrow()
    systems = {
        qtr: np.zeros((len(drgs), len(drgs) + 1))
        for qtr in totals["qtr"].unique().to_pylist()
    }
    for qtr, system in systems.items():
        quarter_totals = totals.filter(pc.field("qtr") == qtr)
        system.flat[quarter_totals["index"].to_numpy()] = quarter_totals[
            "value"
        ].to_numpy()
    return systems


def coder_severity_effects(
    extracts: Extracts,
    shrinkage: float = SHRINKAGE,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return each coder's mean severity per quarter, both raw and adjusted to the company-wide DRG mix.

    Raises :class:`NotConvergedError`, naming the quarter, if a fit does not converge.
    """
    case_mix = materialise(_get_coder_case_mix(extracts))
    drgs = sorted(
        row.drg
        for row in case_mix.select(explode("mix.drg").alias("drg")).distinct().collect()
    )
    levels = {}
    for qtr, system in _build_level_equations(case_mix, drgs, shrinkage).items():
        try:
            levels[qtr] = solve_conjugate_gradient(
                system[:, :-1], system[:, -1], tolerance, max_iterations
            )
        except NotConvergedError as error:
            raise NotConvergedError(
                f"the severity fit of {qtr} did not converge: {error}"
            ) from error

    level_records = [
        {"qtr": qtr, "drg": drg, "level": level}
        for qtr in levels
        for drg, level in zip(drgs, levels[qtr])
    ]
    schema = pa.schema({"qtr": pa.string(), "drg": pa.int32(), "level": pa.float64()})
    levels_df = case_mix.sparkSession.createDataFrame(
        pa.Table.from_pylist(level_records, schema)
    )
    coder_drgs = with_quarter_stats(
        case_mix, {"company_mean": F.sum("total") / F.sum("n_cases")}
    ).select("qtr", "coder_id", "company_mean", inline("mix"))
    effect = F.sum(col("total") - col("n_cases") * col("level")) / (
        F.sum("n_cases") + shrinkage
    )
    return (
        null_safe_join(coder_drgs, levels_df, ["qtr", "drg"])
        .groupBy("qtr", "coder_id")
        .agg(
            *sums("n_cases"),
            (F.sum("total") / F.sum("n_cases")).alias("raw_severity"),
            (F.max("company_mean") + effect).alias("adjusted_severity"),
        )
    )
