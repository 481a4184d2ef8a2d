"""Learn prefix rules that predict a label, and match texts against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    least,
    left,
    length,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyward.operators.joins import null_safe_join
from tallyward.operators.reshape import union_all
from tallyward.storage.scratch import materialise

MIN_EXAMPLES = 5
PURITY_PERCENT = 99
# Maximum prefix length in the first pass, and the factor by which it grows in each later pass.
_PREFIX_LENGTHS_PER_PASS = 4


def _explode_prefixes(
    df: DataFrame,
    text_col: str,
    min_length: int,
    max_length: Column | int,
    output_col: str,
) -> DataFrame:
    """Explode each row into one row per prefix of ``text_col``, from ``min_length`` to ``max_length`` characters."""
    upper_bound = least(length(text_col), lit(max_length))
    lengths = df.withColumn(
        output_col,
        explode(
            when(upper_bound >= min_length, sequence(lit(min_length), upper_bound))
        ),
    )
    return lengths.withColumn(output_col, left(text_col, col(output_col)))


def _compute_prefix_stats(
    text_counts: DataFrame, keys: Sequence[str], min_length: int, max_length: int
) -> DataFrame:
    """Compute each prefix's example count ``n``, most frequent ``label`` and that label's count ``n_support``.

    ``branches`` is true if more than one distinct text shares the prefix.
    """
    prefixes = _explode_prefixes(
        text_counts.withColumn("hash", xxhash64("text")),
        "text",
        min_length,
        max_length,
        "prefix",
    )
    label_counts = prefixes.groupBy(*keys, "prefix", "label").agg(
        F.sum("n").alias("n_support"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    top_label = F.max(struct("n_support", "label"))
    has_multiple_texts = F.min("low") < F.max("high")
    stats = label_counts.groupBy(*keys, "prefix").agg(
        F.sum("n_support").alias("n"), top_label.alias("top"), has_multiple_texts
    )
    return stats.toDF(*keys, "prefix", "n", "top", "branches").select(
        *keys, "prefix", "n", "top.*", "branches"
    )


def find_pure_prefixes(
    examples: DataFrame,
    keys: Sequence[str],
    min_examples: int = MIN_EXAMPLES,
    purity_percent: int = PURITY_PERCENT,
) -> DataFrame:
    """Find the shortest prefixes of ``text`` that predict ``label`` within each group of ``keys``.

    A prefix is pure if it matches at least ``min_examples`` examples and at least ``purity_percent`` of them share a
    label. Extensions of a pure prefix are excluded, so at most one rule matches any text. ``n_support`` counts the
    examples with the majority label and ``n_conflicts`` counts the rest. Null texts and labels are ignored.

    Prefix length is unbounded, but each pass only processes texts that shorter prefixes left unresolved.
    """
    if not 50 < purity_percent <= 100:
        raise ValueError("purity_percent must be a majority")
    prefix_keys = [*keys, "prefix"]
    min_length = 1
    max_length = _PREFIX_LENGTHS_PER_PASS
    rules = []
    has_min_examples = col("n") >= min_examples
    is_pure = col("n_support") * 100 >= col("n") * purity_percent
    text_counts = (
        examples.dropna(subset=["text", "label"])
        .groupBy(*keys, "text", "label")
        .agg(count("*").alias("n"))
    )
    while True:
        stats = materialise(
            _compute_prefix_stats(text_counts, keys, min_length, max_length).filter(
                has_min_examples
            )
        )
        pure_prefixes = stats.filter(is_pure).select(*keys, col("prefix").alias("stem"))
        ancestors = _explode_prefixes(
            stats.select(prefix_keys),
            "prefix",
            min_length,
            length("prefix") - 1,
            "stem",
        )
        candidates = null_safe_join(
            stats,
            null_safe_join(ancestors, pure_prefixes, [*keys, "stem"], "semi"),
            prefix_keys,
            "anti",
        )
        rules.append(candidates.filter(is_pure))
        # Skip prefixes whose texts are all identical: a longer prefix would match the same examples.
        extendable = candidates.filter(
            ~is_pure & col("branches") & (length("prefix") == max_length)
        ).select(prefix_keys)
        longer_texts = text_counts.filter(length("text") > max_length).withColumn(
            "prefix", substring("text", 1, max_length)
        )
        text_counts = materialise(
            null_safe_join(longer_texts, extendable, prefix_keys, "semi").drop("prefix")
        )
        if text_counts.isEmpty():
            n_conflicts = (col("n") - col("n_support")).alias("n_conflicts")
            return union_all(rules).select(
                *prefix_keys, "label", "n_support", n_conflicts
            )
        min_length = max_length + 1
        max_length = max_length * _PREFIX_LENGTHS_PER_PASS


def match_prefixes(df: DataFrame, rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join ``df`` to ``rules`` where ``keys`` match and ``text`` starts with ``prefix``.

    Uses an equi-join with one lookup per distinct prefix length in a row's group, instead of testing every rule.
    """
    lengths = rules.groupBy(*keys).agg(collect_set(length("prefix")).alias("prefix"))
    exploded = null_safe_join(df, lengths, keys, "inner").withColumn(
        "prefix", explode("prefix")
    )
    candidates = exploded.filter(col("prefix") <= length("text")).withColumn(
        "prefix", left("text", col("prefix"))
    )
    return null_safe_join(candidates, rules, [*keys, "prefix"], "inner")
