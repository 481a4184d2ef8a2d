"""Compute the per-group Pareto frontier (skyline) on up to three measures, without pairwise comparison.

Each task first prunes its points locally, which usually leaves very few. In the worst case all survive, so the remaining
points stay distributed. They are split into similarly sized buckets (slabs) by the first measure, and again by the
second. A point that dominates another is in the same x bucket, the same y bucket, or a higher bucket on both axes.
That last case only needs the maximum of the third measure in each grid cell.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lead,
    lit,
    nanvl,
    sequence,
    struct,
    to_json,
    when,
)

from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import with_ascending_rank
from tallyward.operators.reshape import union_all
from tallyward.storage.scratch import materialise

POINTS_PER_BUCKET = 100_000
_POINT_COLUMNS = ("_group", "_x", "_y", "_z")


def _filter_non_dominated(points: pa.Table) -> pa.Table:
    """Drop dominated points by sweeping distinct points in descending ``x``, tracking the ``y``/``z`` frontier."""
    points = points.select(_POINT_COLUMNS).sort_by(
        [(name, "descending") for name in _POINT_COLUMNS]
    )
    keep_mask = []
    current_group = None
    frontier_y = []
    frontier_z = []
    for group, y, z in zip(
        *[points[name].to_pylist() for name in ("_group", "_y", "_z")]
    ):
        if group != current_group:
            current_group = group
            frontier_y = []
            frontier_z = []
        start = end = bisect_left(frontier_y, y)
        keep_mask.append(end == len(frontier_y) or frontier_z[end] < z)
        if keep_mask[-1]:
            while start and frontier_z[start - 1] <= z:
                start -= 1
            frontier_y[start:end], frontier_z[start:end] = [y], [z]
    return points.filter(pa.array(keep_mask, pa.bool_()))


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _filter_non_dominated(pa.table(batch)).to_batches()


def _with_buckets(points: DataFrame, slab_points: int) -> DataFrame:
    """Add ascending x and y bucket indexes. Ties share a bucket, so a higher bucket has strictly higher values."""
    for axis in ("_x", "_y"):
        ranked = with_ascending_rank(points, ["_group"], axis, "_rank")
        points = materialise(
            ranked.withColumn(f"{axis}_slab", floor(col("_rank") / slab_points)).drop(
                "_rank"
            )
        )
    return points


def _prune_across_cells(points: DataFrame) -> DataFrame:
    """Drop points dominated by a grid cell that is higher on both axes.

    The running maximum ``z`` of each y bucket is propagated to lower x buckets, then scanned along ``y``.
    """
    cells = points.groupBy("_group", "_x_slab", "_y_slab").agg(F.max("_z").alias("_z"))
    x_window = Window.partitionBy("_group", "_y_slab").orderBy(desc("_x_slab"))
    running_max = cells.withColumns(
        {
            "_rival": F.max("_z").over(x_window),
            "_next": lead("_x_slab", 1, 0).over(x_window),
        }
    )
    lower_buckets = explode(sequence("_next", col("_x_slab") - 1)).alias("_x_slab")
    propagated = running_max.filter("_x_slab > 0").select(
        "_group", lower_buckets, "_y_slab", "_rival"
    )

    y_window = Window.partitionBy("_group", "_x_slab").orderBy(desc("_y_slab"))
    max_higher_z = F.max("_rival").over(
        y_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    candidates = union_all([points, propagated]).withColumn("_rival", max_higher_z)
    return candidates.filter("_z is not null and (_rival is null or _rival < _z)").drop(
        "_rival"
    )


def with_pareto_frontier(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    output_col: str,
    slab_points: int = POINTS_PER_BUCKET,
) -> DataFrame:
    """Add the boolean ``output_col``, which is true if no row with the same ``keys`` dominates this one.

    A row dominates another if it is at least as high on all ``measures`` (up to three finite numbers) and higher on one.
    Rows tied on all measures get the same flag. A row with a missing measure dominates no others and gets a null flag.

    Each task holds ``slab_points`` points, plus any ties at the bucket boundary that survive pruning.
    """
    if not 1 <= len(measures) <= 3:
        raise ValueError("a frontier is found for one to three measures")
    values = [
        nanvl(measure.cast("double"), lit(None))
        for measure in [*measures, lit(0), lit(0)][:3]
    ]
    keyed = df.withColumns(
        dict(zip(_POINT_COLUMNS, [to_json(struct(lit(0), *keys)), *values]))
    )
    distinct = keyed.select(*_POINT_COLUMNS).dropna().distinct()
    points = _with_buckets(
        materialise(distinct.mapInArrow(_prune_batches, distinct.schema)), slab_points
    )

    by_x = (
        _prune_across_cells(points)
        .groupBy("_group", "_x_slab")
        .applyInArrow(_filter_non_dominated, distinct.schema)
    )
    by_y = points.groupBy("_group", "_y_slab").applyInArrow(
        _filter_non_dominated, distinct.schema
    )
    frontier = by_x.intersect(by_y).withColumn("_is_unbeaten", lit(True))
    flag = when(
        (col("_x") + col("_y") + col("_z")).isNotNull(), col("_is_unbeaten").isNotNull()
    )
    return (
        null_safe_join(keyed, frontier, _POINT_COLUMNS)
        .withColumn(output_col, flag)
        .drop(*_POINT_COLUMNS, "_is_unbeaten")
    )
