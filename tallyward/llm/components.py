"""Compute connected components using only joins and aggregations, so no component is collected onto one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from tallyward.llm.frames import stored
from tallyward.storage.scratch import release


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("root")
    oriented = edges.select(*endpoints, changed.alias("moved"))
    return stored(
        oriented.filter("node != root")
        .groupBy("node", "root")
        .agg(F.max("moved").alias("moved"))
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest id in its component.

    Each iteration reattaches a node's other edges to its smallest neighbour and applies one step of pointer jumping.
    This halves path lengths, so the number of iterations is logarithmic. Both sides of each join are materialised, the
    plan shape in which adaptive query execution can split the skewed partition of a high-degree root.
    """
    edges = _orient_edges(edges, edges[0], edges[1], lit(True))
    while not edges.filter("moved").isEmpty():
        min_neighbours = stored(edges.groupBy("node").agg(F.min("root").alias("least")))
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "above"), "root", "left"
        )
        is_min_edge = col("root") == col("least")
        src = when(is_min_edge, col("node")).otherwise(col("least"))
        changed = ~is_min_edge | col("above").isNotNull()
        previous_edges = edges
        edges = _orient_edges(joined, src, coalesce("above", "root"), changed)
        release(previous_edges, min_neighbours)
    return edges.drop("moved")
