"""Add group-level aggregates to each row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tallyward.functions.measures import alias_columns
from tallyward.operators.joins import null_safe_join

# These keys have at most four combinations per quarter, regardless of company size.
_LOW_CARDINALITY_KEYS = {"qtr", "ip_op", "dx_px"}


def with_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each aggregate in ``stats``, grouped by ``keys``.

    Equivalent to a window aggregate, but avoids sending a skewed group to a single task. Groups are
    aggregated map-side and joined back, so adaptive query execution can split skewed partitions.
    """
    stats_df = df.groupBy(*keys).agg(*alias_columns(stats))
    return null_safe_join(df.drop(*stats), stats_df, keys).select(
        *dict.fromkeys([*df.columns, *stats])
    )


def compute_quarter_stats(
    df: DataFrame, stats: Mapping[str, Column], keys: Sequence[str] = ("qtr",)
) -> DataFrame:
    """Compute company-wide aggregates per quarter, optionally by setting and code type, with a broadcast hint."""
    if not set(keys) <= _LOW_CARDINALITY_KEYS:
        raise ValueError(
            f"only groups by {sorted(_LOW_CARDINALITY_KEYS)} are few enough to broadcast, not by {keys}"
        )
    return broadcast(df.groupBy(*keys).agg(*alias_columns(stats)))


def with_quarter_stats(
    df: DataFrame, stats: Mapping[str, Column], keys: Sequence[str] = ("qtr",)
) -> DataFrame:
    """Join the output of :func:`compute_quarter_stats` to every row, without shuffling ``df``."""
    return null_safe_join(df, compute_quarter_stats(df, stats, keys), keys)
