"""Find each language's top-scoring collocations by best-first branch and bound.

A phrase that occurs ``a`` times among ``n`` words is split into two parts that occur ``l`` and ``r`` times. Its score
is the minimum of ``1000 * a * n / (l * r)`` over all splits. As ``a`` is at most ``r``, no extension of a prefix with
count ``l`` scores above ``1000 * n / l``; the first word is the most frequent prefix, and gives the tightest bound.

The frontier therefore holds the first words that have not been expanded into phrases, highest bound first. It is
expanded in rounds (the ``wave`` column). After each round, entries whose bound is below their language's top-N cutoff
score are pruned. A bound equal to the cutoff is kept, so ties are resolved correctly. Most phrases start with a
frequent word and are rarely explored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyward.llm.frames import get_shuffle_partitions, stored
from tallyward.llm.phrase_counts import PhraseCounter
from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.reshape import create_empty_df, union_all
from tallyward.storage.scratch import release

TOP_PHRASES = 2000
MIN_COUNT = 100
MAX_WORDS = 5
# Every pass scans the whole corpus regardless of the number of seeds, so the first round covers this fraction of a
# language's word occurrences, capped at the count below. Each later round multiplies the coverage by the growth factor.
FIRST_ROUND_FRACTION = 1 / 8
FIRST_WAVE_OCCURRENCES = 1 << 27
ROUND_GROWTH_FACTOR = 8

_RESULT_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)


def association_score(*counts: Column | str) -> Column:
    """Compute ``floor(1000 * a * n / (l * r))`` from counts ``a``, ``n``, ``l`` and ``r``, exact up to 10**16 each."""
    phrase_count, total_count, left_count, right_count = (
        coalesce(count).cast("decimal(16, 0)") for count in counts
    )
    return call_function(
        "div",
        phrase_count * total_count * lit(1000).cast("decimal(4, 0)"),
        left_count * right_count,
    )


def _build_initial_frontier(counter: PhraseCounter) -> DataFrame:
    """Group words by ``lang`` and ``count``, adding the score upper ``bound`` and the expansion round ``wave``."""
    count_groups = counter.words.groupBy("lang", "count").agg(
        F.sum("count").alias("n_occurrences")
    )
    rarer_occurrences = F.sum("n_occurrences").over(
        Window.partitionBy("lang").orderBy("count")
    ) - col("n_occurrences")
    budget_ratio = rarer_occurrences / least(
        col("n") * FIRST_ROUND_FRACTION, lit(FIRST_WAVE_OCCURRENCES)
    )
    round_index = when(
        budget_ratio >= 1, floor(log(float(ROUND_GROWTH_FACTOR), budget_ratio)) + 1
    ).otherwise(0)
    upper_bound = association_score(lit(1), "n", "count", lit(1))
    return (
        null_safe_join(count_groups, counter.totals)
        .withColumns({"bound": upper_bound, "wave": round_index})
        .drop("n")
    )


def _enumerate_splits(candidates: DataFrame, max_words: int) -> DataFrame:
    """Return every two-way split of each phrase, skipping phrases subsumed by a longer one with the same count."""
    with_size = candidates.withColumn("size", size(split("phrase", " ")))
    eligible = with_size.filter((col("size") == max_words) | ~col("never_alone"))
    return eligible.withColumn(
        "cut", explode(sequence(lit(1), col("size") - 1))
    ).selectExpr(
        "lang",
        "phrase",
        "count as a",
        "cut",
        "substring_index(phrase, ' ', cut) as first",
        "substring_index(phrase, ' ', cut - size) as rest",
    )


def _score_phrases(
    splits: DataFrame, counts: DataFrame, totals: DataFrame
) -> DataFrame:
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        splits = null_safe_join(
            splits, counts.toDF("lang", part_col, count_col), ["lang", part_col]
        )
    min_split = F.min(
        struct(association_score("a", "n", "l", "r").alias("score"), "cut", "l", "r")
    )
    phrases = (
        null_safe_join(splits, totals)
        .groupBy("lang", "phrase", "a", "n")
        .agg(min_split.alias("weakest"))
    )
    return phrases.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def _rank_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Rank the top phrases per language, taking a salted top-N first so that no task sorts a whole language."""
    order = [desc("score"), desc("a"), "phrase"]
    n_salts = get_shuffle_partitions(phrases.sparkSession)
    partial_top = top_n_per_group(
        phrases.withColumn("part", pmod(xxhash64("phrase"), n_salts)),
        ["lang", "part"],
        order,
        top,
    )
    return top_n_per_group(partial_top, ["lang"], order, top, "rank").to(
        StructType.fromDDL(_RESULT_SCHEMA)
    )


def _merge_top_phrases(
    top_phrases: DataFrame,
    candidates: DataFrame,
    counter: PhraseCounter,
    top: int,
    max_words: int,
) -> DataFrame:
    """Score one round's ``candidates`` and merge them into ``top_phrases``. Both input DataFrames are released."""
    splits = _enumerate_splits(candidates, max_words)
    # A suffix may start with a word that the search never expands, so it may need to be counted separately.
    suffixes = (
        splits.select("lang", col("rest").alias("phrase"))
        .filter(col("phrase").contains(" "))
        .distinct()
    )
    missing_suffixes = stored(suffixes.join(candidates, ["lang", "phrase"], "anti"))
    suffix_counts = (
        [] if missing_suffixes.isEmpty() else [counter.count(missing_suffixes)]
    )
    counts = (
        union_all([counter.words, candidates, *suffix_counts])
        .select("lang", "phrase", "count")
        .distinct()
    )
    merged = stored(
        _rank_top_phrases(
            _score_phrases(splits, counts, counter.totals)
            .union(top_phrases.drop("rank"))
            .distinct(),
            top,
        )
    )
    release(candidates, missing_suffixes, *suffix_counts, top_phrases)
    return merged


def mine_collocations(
    docs: DataFrame,
    top: int = TOP_PHRASES,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
) -> DataFrame:
    """Return the ``top`` phrases per ``lang`` that have 2 to ``max_words`` words and at least ``min_count`` occurrences.

    Columns: ``lang``, 1-based ``rank``, ``phrase``, the counts ``a``, ``l``, ``r`` and ``n``, and the ``score`` rounded
    down. If several splits share the minimum score, the first is used. Ranking ties are broken by descending ``a``,
    then by the phrase's bytes. A phrase is excluded if it occurs only inside one longer phrase of at most ``max_words``
    words.

    ASCII letters are lowercased, words are split on spaces and tabs, and no phrase spans a line break or any of
    ``.,;:!?``. Overlapping occurrences are counted. Texts are never truncated; null and empty ones have no words. A
    null ``lang`` becomes ``und``. Duplicate rows are each counted, other columns are ignored, and empty input returns
    no rows.
    """
    if top < 1 or min_count < 1 or max_words < 2:
        raise ValueError(
            "top and min_count must be positive, and a phrase needs two words"
        )
    counter = PhraseCounter(docs, min_count, max_words)
    frontier = stored(_build_initial_frontier(counter))
    top_phrases = create_empty_df(docs.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    while (
        next_round := frontier.groupBy("wave")
        .agg(F.sum("n_occurrences"))
        .orderBy("wave")
        .first()
    ):
        round_index, n_occurrences = next_round
        seeds = null_safe_join(
            counter.words,
            frontier.filter(col("wave") == round_index),
            ["lang", "count"],
            "semi",
        )
        top_phrases = _merge_top_phrases(
            top_phrases, counter.grow(seeds, n_occurrences), counter, top, max_words
        )
        cutoff_scores = top_phrases.filter(col("rank") == top).select("lang", "score")
        remaining = null_safe_join(
            frontier.filter(col("wave") > round_index), cutoff_scores
        ).filter("score is null or bound >= score")
        previous_frontier = frontier
        frontier = stored(remaining.drop("score"))
        release(previous_frontier)
    counter.close()
    return top_phrases
