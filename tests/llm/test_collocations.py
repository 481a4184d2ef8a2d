from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tallyward.llm import bitmaps, jobs
from tallyward.llm.collocations import association_score, mine_collocations
from tallyward.llm.phrase_counts import PhraseCounter
from tests.llm.brute_force import collocations
from tests.llm.samples import make_documents_df, prose
from tests.support.compare import rows_of

DOCS = [
    *[("en", prose(seed, 300)) for seed in range(20)],
    *[("en", "The Quick brown fox jumps over\tthe lazy dog")] * 4,
    *[("en", "new york, new york city: new\vyork. in new york")] * 3,
    *[
        ("de", prose(50, 30_000)),
        ("", "la " * 40),
        ("fr", "rien"),
        ("fr", None),
        ("fr", ""),
        ("es", " .; "),
    ],
    *[(None, "É\0 é 😀 ￮! ￮ é"), ("und", "É\0 é 😀 ￮? 😀 é")] * 3,
]


def make_corpus_df(spark, docs):
    langs, texts = zip(*docs)
    return make_documents_df(
        spark, list(texts), [None] * len(docs), lang=list(langs), phrase="mine", count=1
    ).repartition(3)


@pytest.fixture
def seeds(monkeypatch):
    """Record the seed words passed to PhraseCounter.grow for expansion."""
    original_grow = PhraseCounter.grow
    seed_words = set()

    def spy_grow(counter, seeds_df, n_occurrences):
        seed_words.update(row.phrase for row in seeds_df.collect())
        return original_grow(counter, seeds_df, n_occurrences)

    monkeypatch.setattr(PhraseCounter, "grow", spy_grow)
    return seed_words


def test_phrases_match_brute_force_with_saturated_bitmap(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "MAX_BITMAP_BITS", 9)
    result_df = mine_collocations(make_corpus_df(spark, DOCS), top=5000, min_count=3)
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert rows_of(result_df) == collocations(DOCS, 5000, 3)


def test_search_stops_before_expanding_frequent_words(spark, seeds):
    docs = [
        *[("en", prose(seed, 300)) for seed in range(20)],
        *[("en", f"x{i} y{i}") for i in range(9)] * 3,
    ]
    assert rows_of(
        mine_collocations(make_corpus_df(spark, docs), top=5, min_count=3)
    ) == collocations(docs, 5, 3)
    assert "x0" in seeds and "the" not in seeds


def test_expands_seed_when_upper_bound_ties_cutoff_score(spark, seeds, monkeypatch):
    # Both bigrams score 1000 * n / 4, the upper bound for "c". The one found later wins the tie-break on frequency.
    docs = [("en", "a b. a b. b. b. " + "c d. " * 4 + "e. " * 40)]
    monkeypatch.setattr("tallyward.llm.collocations.FIRST_WAVE_OCCURRENCES", 2)
    assert rows_of(
        mine_collocations(make_corpus_df(spark, docs), top=1, min_count=2)
    ) == [("en", 1, "c d", 4, 4, 4, 54, 13500)]
    assert "e" not in seeds


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 - 1
    total_count = 10**15 + 1
    left_count = 10**14 + 1
    right_count = 10**13
    scores = [
        association_score(*map(lit, counts))
        for counts in [
            (phrase_count, total_count, left_count, right_count),
            (total_count - 1, total_count, total_count, total_count),
            (1, total_count, 1, 1),
        ]
    ]
    assert tuple(spark.range(1).select(scores).first()) == (
        1000 * phrase_count * total_count // (left_count * right_count),
        999,
        1000 * total_count,
    )


def test_empty_input_returns_no_phrases(spark):
    assert mine_collocations(make_documents_df(spark, [], lang="en")).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    expected = collocations(
        rows_of(pq.read_table(f"{sample_dir}/documents.parquet"), "lang", "text"),
        2000,
        100,
    )
    assert expected and rows_of(jobs.top_collocations(spark, sample_dir)) == expected
