"""Cluster coders into peer groups by code acceptance and entry patterns, to target coaching."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    struct,
)

from tallyward.models.severity_effects import NotConvergedError
from tallyward.reports.scorecards.inpatient import coder_scorecard
from tallyward.sources.extracts import Extracts

CLUSTER_FEATURES = ("precision_pct", "recall_pct", "man_pct", "man_auto_pct")
N_PEER_GROUPS = 4
DEFAULT_SEED = 1
MAX_ITERATIONS = 1000

_MIN_PARTITIONS = 8
_POINTS_PER_PARTITION = 500_000
# K-means stops once no centre moves by more than this many percentage points.
_CONVERGENCE_TOLERANCE = 0.05


def _find_nearest_centre(features: Sequence[str], centres: list[list[float]]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest cluster centre and that centre's ``index``."""
    distances = [
        sum((col(name) - value) ** 2 for name, value in zip(features, centre))
        for centre in centres
    ]
    candidates = [
        struct(distance.alias("distance"), lit(i).alias("index"))
        for i, distance in enumerate(distances)
    ]
    return array_min(array(*candidates))


def _fit_k_means(
    df: DataFrame, n_rows: int, features: Sequence[str], k: int, seed: int
) -> list[list[float]]:
    # K-means samples its initial centres per partition, so partitioning and row order must depend only on the data.
    points = (
        df.groupBy(*features)
        .agg(count("*").alias("weight"))
        .repartition(
            max(_MIN_PARTITIONS, math.ceil(n_rows / _POINTS_PER_PARTITION)), *features
        )
        .sortWithinPartitions(*features)
        .select(array_to_vector(array(*features)).alias("features"), "weight")
    )
    model = KMeans(
        k=k,
        seed=seed,
        weightCol="weight",
        maxIter=MAX_ITERATIONS + 1,
        tol=_CONVERGENCE_TOLERANCE,
    ).fit(points)
    if model.summary.numIter > MAX_ITERATIONS:
        raise NotConvergedError(
            f"k-means did not converge in {MAX_ITERATIONS} iterations"
        )
    return [centre.tolist() for centre in model.clusterCenters()]


def with_clusters(
    df: DataFrame, features: Sequence[str], k: int, seed: int, output_col: str
) -> DataFrame:
    """Assign rows to ``k`` non-empty k-means clusters, numbered from 1 by ascending mean of the first feature.

    With fewer than ``k`` distinct points, each gets its own cluster. ``df`` is scanned several times.
    """
    n_rows = df.count()
    if n_rows == 0:
        return df.withColumn(output_col, lit(None).cast("int"))
    centres = _fit_k_means(df, n_rows, features, k, seed)
    while True:
        assignments = df.select(
            *features, _find_nearest_centre(features, centres).alias("nearest")
        )
        farthest = F.max(struct("nearest.distance", *features)).alias("farthest")
        clusters = (
            assignments.groupBy("nearest.index")
            .agg(avg(features[0]).alias("mean"), farthest)
            .collect()
        )
        distance, *outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) == k or distance == 0:
            break
        # K-means can leave a cluster empty; reseed it with the point farthest from its assigned centre.
        centres = [
            *(centres[cluster["index"]] for cluster in sorted(clusters)),
            outlier,
        ]

    order = [
        cluster["index"]
        for cluster in sorted(
            clusters, key=lambda cluster: (cluster.mean, cluster["index"])
        )
    ]
    return df.withColumn(
        output_col,
        array_position(
            lit(order), _find_nearest_centre(features, centres)["index"]
        ).cast("int"),
    )


def coder_peer_groups(
    extracts: Extracts, n_groups: int = N_PEER_GROUPS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a peer group to each complete scorecard across all quarters; group 1 has the lowest acceptance rate."""
    scorecards = coder_scorecard(extracts).select(
        "qtr", "hub", "coder_id", *CLUSTER_FEATURES, "minutes_per_visit"
    )
    return with_clusters(
        scorecards.dropna(subset=CLUSTER_FEATURES),
        CLUSTER_FEATURES,
        n_groups,
        seed,
        "peer_group",
    )
