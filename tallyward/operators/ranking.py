"""Exact ranks, percentiles, top-N selection and sampling within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    log1p,
    signum,
    when,
    xxhash64,
)

from tallyward.functions.cells import coalesce_zero
from tallyward.operators.joins import null_safe_join

# Range bucket resolution: about 2,800 buckets between 0 and 1, and as many for each doubling after that.
_BUCKETS_PER_LOG_UNIT = 4096


def _get_range_bucket(value_col: str) -> Column:
    """Map any finite number to an order-preserving bucket. No sampling is used, so task retries are deterministic."""
    return floor(
        signum(value_col)
        * log1p(F.abs(col(value_col).cast("double")))
        * _BUCKETS_PER_LOG_UNIT
    )


def _count_preceding_rows(window: WindowSpec) -> Column:
    return coalesce_zero(
        F.sum("n_equal").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    n_equal = F.sum(weight_col) if weight_col else count("*")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(n_equal.alias("n_equal"))
    )


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str | None = None
) -> DataFrame:
    """Return ``n_equal``, ``n_below`` and ``n_in_group`` for each distinct non-null value in each group.

    To avoid sorting a whole group in one task, equal values are counted map-side, distinct values are sorted
    within narrow range buckets, and only the bucket counts are accumulated per group.
    """
    counts = _count_values(df, keys, value_col, weight_col).withColumn(
        "_band", _get_range_bucket(value_col)
    )
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("n_equal").alias("n_equal"))
        .select(
            *keys,
            "_band",
            _count_preceding_rows(group_window.orderBy("_band")).alias("_below_band"),
            F.sum("n_equal").over(group_window).alias("n_in_group"),
        )
    )
    local_offsets = counts.withColumn(
        "_below_in_band",
        _count_preceding_rows(Window.partitionBy(*keys, "_band").orderBy(value_col)),
    )
    n_below = col("_below_band") + col("_below_in_band")
    return null_safe_join(local_offsets, bucket_offsets, [*keys, "_band"]).select(
        *keys, value_col, "n_equal", n_below.alias("n_below"), "n_in_group"
    )


def with_ascending_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Rank rows within each group by ascending ``value_col``. Ties share a rank; null values get a null rank.

    For pre-aggregated input, ``weight_col`` holds the number of records each row represents.
    """
    ranks = compute_value_positions(df, keys, value_col, weight_col).select(
        *keys, value_col, (col("n_below") + 1).alias(output_col)
    )
    return null_safe_join(df, ranks, [*keys, value_col])


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return one row per group with a column for each of ``percentiles``, interpolating linearly and ignoring nulls."""

    def value_at(position: Column) -> Column:
        return F.max(when(col("n_below") <= position, col(value_col))).cast("double")

    def percentile(percent: int) -> Column:
        # Keep positions as integers scaled by 100 to avoid floating-point rounding errors.
        scaled_position = (col("n_in_group") - 1) * percent
        low = value_at(floor(scaled_position / 100))
        high = value_at(ceil(scaled_position / 100))
        return low + (high - low) * F.max(scaled_position % 100) / 100

    return (
        compute_value_positions(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            *[percentile(percent).alias(name) for name, percent in percentiles.items()]
        )
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per group by ``order_by``, numbered from 1. ``order_by`` must break all ties.

    Spark also applies the limit map-side, so only a few rows per group and task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(col(output_col) <= limit)


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], value_col: str, max_rank: int
) -> DataFrame:
    """Return each group's rows whose rank (``place``) by descending ``value_col`` is at most ``max_rank``, with ties."""
    top_values = top_n_per_group(
        _count_values(df, keys, value_col), keys, [desc(value_col)], max_rank
    )
    rank = _count_preceding_rows(Window.partitionBy(*keys).orderBy(desc(value_col))) + 1
    ranked_values = top_values.select(*keys, value_col, rank.alias("place")).filter(
        col("place") <= max_rank
    )
    return null_safe_join(df, ranked_values, [*keys, value_col], "inner")


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows per group without replacement, adding ``draw_no`` and ``n_candidates``.

    Rows are ordered by a seeded hash of ``keys`` and ``id_cols``, so the sample is deterministic
    regardless of storage layout or task retries.
    """
    row_hash = xxhash64(lit(seed), *keys, *id_cols)
    sampled = top_n_per_group(df, keys, [row_hash, *id_cols], size, "draw_no")
    return null_safe_join(
        sampled, df.groupBy(*keys).agg(count("*").alias("n_candidates")), keys
    )
