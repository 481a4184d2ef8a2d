"""Split skewed buckets of sets that are similar but below the match threshold, such as templated documents.

Such a family of sets has no rare tokens, so prefix filtering is ineffective. However, two matching sets differ in at
most *radius* tokens. Tokens are hashed into enough partitions that one of them has fewer than ``depth`` differing
tokens, and each token is assigned a vector of ``depth`` bits. A *mask* is another such vector, and selects the tokens
of a partition whose dot product with it is odd. Some mask is orthogonal to all differing tokens, and under it the two
sets are equal. Each partition and mask thus gives a set one signature: matching sets always share a signature, while
others rarely do (Pagh, "Locality-sensitive hashing without false negatives").

A greater depth produces more signatures but far fewer collisions. It is chosen per family, based on the family's size
and mean pairwise distance.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    arrow_udf,
    call_function,
    ceil,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from tallyward.llm.arrays import mix
from tallyward.llm.frames import stored
from tallyward.operators.group_stats import with_group_stats
from tallyward.operators.joins import null_safe_join

MAX_DEPTH = 8


@cache
def _build_parity_masks(depth: int) -> np.ndarray:
    vectors = np.arange(1, 1 << depth)
    return (np.bitwise_count(vectors[:, None] & vectors) & 1).astype(np.uint64)


def signatures(tokens: np.ndarray, family: int, radius: int, depth: int) -> np.ndarray:
    """Return LSH signatures. Two sets in a family share at least one if they differ in at most ``radius`` tokens."""
    hashes = mix(tokens)
    sums = np.zeros((radius // depth + 1, (1 << depth) - 1), np.uint64)
    np.add.at(sums.ravel(), (hashes % np.uint64(sums.size)).astype(np.int64), hashes)
    salts = mix(mix(np.array([family])) + np.arange(sums.size, dtype=np.uint64))
    return ((sums @ _build_parity_masks(depth)).ravel() + salts).view(np.int64)


def _compute_signatures(
    tokens: pa.Array, families: pa.Array, radii: pa.Array, depths: pa.Array
) -> pa.Array:
    params = (column.to_pylist() for column in (families, radii, depths))
    return pa.array(
        list(map(signatures, tokens.to_numpy(zero_copy_only=False), *params)),
        pa.list_(pa.int64()),
    )


def _group_buckets_into_families(
    skewed_members: DataFrame, sets: DataFrame
) -> DataFrame:
    """Group buckets by their highest-weight token. Such buckets hold mostly the same sets, so they are split together."""
    bucket_sets = skewed_members.select("home", "doc_id").join(sets, "doc_id")
    token_weights = (
        bucket_sets.select("home", inline(arrays_zip("tokens", "weights")))
        .groupBy("home", "tokens")
        .sum("weights")
    )
    return token_weights.groupBy("home").agg(
        F.max(struct("sum(weights)", "tokens"))["tokens"].alias("family")
    )


def _max_missing_tokens(percent: int) -> Column:
    """Return the most tokens of a set that a match of at least ``least_size`` can lack, taking lowest weights first."""

    def consume_slack(acc: Column, weight: Column) -> Column:
        return array(acc[0] - weight, acc[1] + (acc[0] >= weight).cast("long"))

    def ceil_div(dividend: Column, divisor: int) -> Column:
        return call_function("div", dividend + divisor - 1, lit(divisor))

    size = col("n_shingles")
    combined_size = col("n_shingles") + col("least_size")
    min_overlap = greatest(
        ceil_div(percent * size, 100), ceil_div(percent * combined_size, 100 + percent)
    )
    slack = aggregate("weights", -min_overlap, lambda acc, weight: acc + weight)
    return aggregate(
        sort_array("weights"), array(slack, lit(0)).cast("array<long>"), consume_slack
    )[1]


def _plan_splits(family_members: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Return the ``radius`` and best ``depth`` of each family whose estimated cost (``n_seats``) drops when split."""
    families = with_group_stats(
        family_members, ["family"], {"least_size": F.min("n_shingles")}
    ).groupBy("family")
    family_stats = families.agg(
        count("*").alias("n"),
        F.sum("n_seats").alias("n_seats"),
        (F.sum("room") / block_sets).alias("n_blocks"),
        (2 * F.max(_max_missing_tokens(percent))).alias("radius"),
    )
    token_counts = (
        family_members.select("family", explode("tokens"))
        .groupBy("family", "col")
        .count()
    )
    moments = token_counts.groupBy("family").agg(
        F.sum("count").alias("held"), F.sum(F.pow("count", 2)).alias("squares")
    )
    mean_distance = 2 * (col("held") / col("n") - col("squares") / F.pow("n", 2))

    def estimate_cost(depth: Column) -> Column:
        n_signatures = (floor(col("radius") / depth) + 1) * (F.pow(2, depth) - 1)
        collision_probability = exp(-mean_distance * F.pow(2, depth - 1) / n_signatures)
        cost = (
            col("n") * n_signatures * (1 + 2 * col("n_blocks") * collision_probability)
        )
        return struct(cost.alias("n_seats"), depth.alias("depth"))

    best_plan = array_min(transform(sequence(lit(1), lit(MAX_DEPTH)), estimate_cost))
    plans = (
        family_stats.join(moments, "family")
        .withColumn("best", best_plan)
        .filter("best.n_seats < n_seats")
    )
    return plans.select(
        "family", "radius", "best.depth", col("n_seats").alias("n_seats_unsplit")
    )


def split_skewed_buckets(
    skewed_members: DataFrame, sets: DataFrame, percent: int, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the buckets to drop and the members of the buckets that replace them. No matching pair is lost.

    ``skewed_members`` has one row per bucket (``home``) and ``doc_id``, with the set's size within a block (``room``),
    how ``typical`` it is, and its cost (``n_seats``), the number of rows it would need across tiles. The cost of the
    new buckets is measured, and a family is split only if that cost is actually lower.
    """
    sets = sets.select("doc_id", "n_shingles", "tokens", "weights")
    families = stored(_group_buckets_into_families(skewed_members, sets))
    member_aggs = (
        F.sum("n_seats").alias("n_seats"),
        F.max("room").alias("room"),
        F.max("typical").alias("typical"),
    )
    family_members = stored(
        null_safe_join(skewed_members, families, ["home"])
        .groupBy("family", "doc_id")
        .agg(*member_aggs)
        .join(sets, "doc_id")
    )
    plans = stored(_plan_splits(family_members, percent, block_sets))

    new_bucket = explode(
        arrow_udf(_compute_signatures, "array<long>")(
            "tokens", "family", "radius", "depth"
        )
    ).alias("home")
    rebucketed = stored(
        null_safe_join(family_members, plans, ["family"], "inner").select(
            "family", new_bucket, "doc_id", "room", "typical"
        )
    )
    bucket_cost = count("*") * (2 * ceil(F.sum("room") / block_sets) - 1)
    costs = (
        rebucketed.groupBy("family", "home")
        .agg(bucket_cost.alias("n"))
        .groupBy("family")
        .agg(F.sum("n").alias("n"))
    )
    split_families = stored(
        costs.join(plans, "family").filter("n < n_seats_unsplit").select("family")
    )
    return families.join(split_families, "family", "semi").select(
        "home"
    ), null_safe_join(rebucketed, split_families, ["family"], "semi")
