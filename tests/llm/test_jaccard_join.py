from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import jobs, shingle_sets
from tallyward.llm.components import find_connected_components
from tallyward.llm.crowds import signatures
from tallyward.llm.jaccard_join import JaccardJoin
from tallyward.llm.prefix_tree import PrefixTree, TokenSet
from tests.llm.brute_force import component_ids, build_shingle_set, find_similar_pairs
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    collect_sorted,
    prose,
)
from tests.support.compare import rows_of

_SETS_STRATEGY = st.lists(
    st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 3)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=200, deadline=None, database=None)
@given(_SETS_STRATEGY, _SETS_STRATEGY, st.sampled_from([30, 50, 80, 100]))
def test_pruning_preserves_all_similar_pairs(indexed_sets, probe_sets, threshold_pct):
    def sum_weights(tokens):
        return sum(token % 3 + 1 for token in tokens)

    def to_token_sets(samples):
        return [
            TokenSet(
                sum_weights(tokens) + n_unique,
                np.array(sorted(tokens)),
                np.array(sorted(tokens)) % 3 + 1,
            )
            for tokens, n_unique in samples
        ]

    matches = PrefixTree(to_token_sets(indexed_sets)).similar(
        to_token_sets(probe_sets), threshold_pct
    )
    assert {
        (indexed_id, *hit) for indexed_id, *hits in matches for hit in zip(*hits)
    } == {
        (indexed_id, probe_id, sum_weights(indexed_tokens & probe_tokens))
        for indexed_id, (indexed_tokens, indexed_n_unique) in enumerate(indexed_sets)
        for probe_id, (probe_tokens, probe_n_unique) in enumerate(probe_sets)
        if 100 * sum_weights(indexed_tokens & probe_tokens)
        >= threshold_pct
        * (
            sum_weights(indexed_tokens | probe_tokens)
            + indexed_n_unique
            + probe_n_unique
        )
    }


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *[(99, leaf) for leaf in range(50, 90)],
        (95, 95),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
        ).collect()
    )
    assert [roots.get(node, node) for node in range(100)] == component_ids(100, edges)


@pytest.fixture(scope="module")
def texts():
    edit_chain = [prose(1, 120)]
    numbered_words = [f"w{i}" for i in range(14)]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *[
            None,
            "",
            " \t\n",
            "",
            "Two Words",
            "two\nwords",
            "two words more",
            "É a",
            "é a",
        ],
        *[" ".join(numbered_words[:count]) for count in (14, 12)],
        *[" ".join(numbered_words[::-1][:count]) for count in (14, 11)],
        *[
            "la " * 30,
            "la " * 9,
            prose(2, 30_000),
            replace_random_words(prose(2, 30_000), 0, 300),
        ],
        *edit_chain,
        *[replace_random_words(prose(3, 100), seed, seed % 5) for seed in range(60)],
        *[prose(4, 60)] * 30,
        *[prose(5, 40) + " " + prose(seed, seed % 14) for seed in range(10, 50)],
    ]
    return random.Random(0).sample(texts, len(texts))


def test_buckets_split_into_blocks_match_brute_force(spark, texts):
    doc_shingles = [build_shingle_set(text) for text in texts]
    similar_pairs = find_similar_pairs(doc_shingles)
    assert (8, 10) in similar_pairs.values()
    join = JaccardJoin(
        make_documents_df(spark, texts, component_id="mine", tokens=0), block_sets=8
    )
    assert rows_of(join.components()) == list(
        zip(
            range(len(doc_shingles)),
            map(len, doc_shingles),
            component_ids(len(doc_shingles), similar_pairs),
        )
    )
    class_ids = [
        doc_shingles.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(doc_shingles)
    ]
    assert [row["class_id"] for row in collect_sorted(join.membership())] == class_ids
    expected_pairs = [
        (*pair, *sizes)
        for pair, sizes in similar_pairs.items()
        if all(class_ids[doc_id] == doc_id for doc_id in pair)
    ]
    assert rows_of(join.pairs()) == sorted(expected_pairs)


def test_components_match_brute_force_with_small_shards(spark, texts, monkeypatch):
    monkeypatch.setattr(shingle_sets, "TEXT_BYTES_PER_SHARD", 200)
    short_texts = [text for text in texts if len(text or "") < 5000]
    doc_shingles = [build_shingle_set(text) for text in short_texts]
    actual = collect_sorted(
        JaccardJoin(make_documents_df(spark, short_texts)).components()
    )
    assert [row["component_id"] for row in actual] == component_ids(
        len(doc_shingles), find_similar_pairs(doc_shingles)
    )


def make_templated_texts(n_texts: int, n_fields: int = 30) -> list[str]:
    """Generate texts from a template with ten words per field, filling each field with one of four values."""
    words = [f"w{i}" for i in range(10 * n_fields)]
    rng = random.Random(0)
    return [
        " ".join(word + rng.choice("abcd") * word.endswith("5") for word in words)
        for _ in range(n_texts)
    ]


def test_shuffle_size_scales_linearly_for_templated_texts(spark, monkeypatch):
    original_tiles = JaccardJoin._tiles
    shuffle_row_counts = []

    def spy_tiles(join, assignments_df):
        shuffle_row_counts[-1] += assignments_df.count()
        return original_tiles(join, assignments_df)

    monkeypatch.setattr(JaccardJoin, "_tiles", spy_tiles)
    for n_texts in (1500, 3000):
        templated_texts = make_templated_texts(n_texts)
        # Add near-duplicates with six fields replaced, which just meets the similarity threshold.
        near_duplicates = [
            " ".join(
                templated_texts[i + 100].split()[:60] + templated_texts[i].split()[60:]
            )
            for i in range(100)
        ]
        shuffle_row_counts.append(0)
        actual = collect_sorted(
            JaccardJoin(
                make_documents_df(spark, templated_texts + near_duplicates)
            ).components()
        )
        assert [row["component_id"] for row in actual] == [*range(n_texts), *range(100)]
    assert (
        shuffle_row_counts[1] <= 2.5 * shuffle_row_counts[0]
        and shuffle_row_counts[1] < 40 * 3000
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.integers(0, 60)),
    st.sets(st.integers(0, 60), max_size=12),
    st.integers(1, 5),
)
def test_sets_within_hamming_radius_share_a_signature(tokens, flipped_tokens, depth):
    left_signatures, right_signatures = (
        signatures(np.array([*token_set], int), 7, len(flipped_tokens), depth)
        for token_set in (tokens, tokens ^ flipped_tokens)
    )
    assert set(left_signatures) & set(right_signatures)


def test_duplicate_rows_and_null_ids(spark):
    docs_df = make_documents_df(
        spark, [prose(1, 20)] * 4 + [prose(2, 20)], [5, 5, None, 3, 9]
    )
    assert rows_of(JaccardJoin(docs_df).components()) == [
        (None, 16, None),
        (3, 16, 3),
        (5, 16, 3),
        (5, 16, 3),
        (9, 16, 9),
    ]


def test_empty_input_returns_no_components_or_pairs(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.components().count() == join.pairs().count() == 0


def test_job_matches_brute_force(spark, small_dir):
    table = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id")
    doc_ids = table["doc_id"].to_pylist()
    doc_shingles = [build_shingle_set(text) for text in table["text"].to_pylist()]
    roots = [
        doc_ids[root]
        for root in component_ids(len(doc_shingles), find_similar_pairs(doc_shingles))
    ]
    assert rows_of(jobs.near_duplicate_groups(spark, small_dir)) == list(
        zip(doc_ids, map(len, doc_shingles), roots)
    )
