from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import jobs, repeats
from tallyward.llm.arrays import flatten_to_bytes, rebatch_by_key
from tallyward.llm.repeats import remove_indexed_repeats, remove_repeats
from tallyward.llm.suffix_arrays import SuffixSampler, hash_heads
from tallyward.llm.suffix_index import SuffixIndex
from tests.llm.brute_force import find_repeated_spans, remove_spans
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    collect_sorted,
    prose,
)


def assert_matches_brute_force(result_df, texts, min_length, sort_key="doc_id"):
    rows = collect_sorted(result_df, sort_key)
    assert len(rows) == len(texts)
    for row, text, spans in zip(rows, texts, find_repeated_spans(texts, min_length)):
        assert [(span["start"], span["end"]) for span in row["spans"]] == spans
        assert row["kept_bytes"] == remove_spans(text, spans)
        assert (row["n_bytes"], row["n_removed"]) == (
            len((text or "").encode()),
            sum(end - start for start, end in spans),
        )
    return rows


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab\0é", max_size=80), max_size=6))
def test_each_window_has_one_content_defined_anchor(texts):
    data, bounds = flatten_to_bytes(pa.array(texts, pa.string()))
    anchor_offsets, window_starts = {}, []
    for anchors in SuffixSampler(20).anchors(data, bounds):
        for position, start, end in zip(anchors.position, anchors.start, anchors.end):
            for window_start in range(start, end - 19):
                assert 0 <= position - window_start <= 12
                assert (
                    anchor_offsets.setdefault(
                        data[window_start : window_start + 20].tobytes(),
                        position - window_start,
                    )
                    == position - window_start
                )
                window_starts.append(window_start)
    assert window_starts == [
        window_start
        for start, end in zip(bounds, bounds[1:])
        for window_start in range(start, end - 19)
    ]


def test_rebatch_does_not_split_key_groups():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [2], [], [2, 3], [4])
    ]
    assert [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")] == [
        [1, 1],
        [2, 2, 2],
        [3, 4],
    ]


def test_edge_case_rows_match_brute_force(spark):
    passage = prose(1, 80)
    split_passage = prose(2, 60)
    texts = [
        None,
        "",
        "short",
        "short",
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"({passage[:199]})",
        split_passage[:150],
        split_passage[150:],
        split_passage,
        "a" * 200,
        "b" * 201,
        "ab" * 40_000,
        "\0" * 300 + "end",
        "é" + prose(3, 70) + "ä",
        "©" + prose(3, 70) + "ö",
        prose(4, 40_000) + prose(5, 70) + prose(6, 100) + prose(5, 70),
        *[prose(7, 90)] * 2,
        prose(8, 90),
        prose(9, 90),
        prose(10, 90) + prose(9, 90),
    ]
    ids = [*range(17), 17, 17, 17, None, None]
    docs_df = make_documents_df(
        spark,
        texts,
        ids,
        place=list(range(len(texts))),
        spans="mine",
        key="k",
        text_hash=1,
    )
    rows = assert_matches_brute_force(remove_repeats(docs_df), texts, 200, "place")
    assert [row["n_removed"] for row in rows[4:12]] == [200, 200, 0, 0, 0, 0, 0, 201]
    assert (rows[14]["kept_bytes"], rows[14]["kept_text"]) == (b"\xc3\xa4", "")
    assert {(row["key"], row["text_hash"]) for row in rows} == {("k", 1)}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


def test_index_merges_levels_geometrically_and_persists_across_runs(spark, tmp_path):
    rng = random.Random(0)
    passages = [prose(seed, 12) for seed in range(12)]
    excerpts = [
        "".join(rng.choice(passages)[rng.randrange(20) :] for _ in range(3))
        for _ in range(80)
    ]
    texts = [prose(seed, 30) + excerpt for seed, excerpt in enumerate(excerpts, 100)]
    n_levels = []
    for start in range(0, 80, 20):
        index = SuffixIndex(spark, str(tmp_path), length=32)
        index.add(
            make_documents_df(
                spark, texts[start : start + 20], list(range(start, start + 20))
            )
        )
        size_classes = [size.bit_length() for size in index.level_sizes]
        assert size_classes == sorted(set(size_classes), reverse=True)
        n_levels.append(len(size_classes))
    assert n_levels == [1, 1, 2, 1]
    assert_matches_brute_force(
        remove_indexed_repeats(make_documents_df(spark, texts), index), texts, 32
    )
    assert_matches_brute_force(
        remove_indexed_repeats(
            make_documents_df(spark, texts), index, crowd_limits=(2, 2)
        ),
        texts,
        32,
    )
    with pytest.raises(ValueError, match="32 bytes"):
        SuffixIndex(spark, str(tmp_path), length=200)


def test_incremental_add_shuffle_is_proportional_to_batch_size(
    spark, tmp_path, monkeypatch
):
    texts = [
        *[prose(seed, 200) for seed in range(100)],
        prose(200, 100) + prose(7, 200)[300:700],
    ]
    index = SuffixIndex(spark, str(tmp_path))
    original_method = SuffixIndex._worth_scanning
    shuffled_sizes = []

    def record_shuffled_sizes(*args):
        page_dfs = original_method(*args)
        shuffled_sizes.extend(row.size for df in page_dfs for row in df.collect())
        return page_dfs

    index.add(make_documents_df(spark, texts[:100]))
    monkeypatch.setattr(SuffixIndex, "_worth_scanning", record_shuffled_sizes)
    index.add(make_documents_df(spark, texts[100:], [100]))
    assert (
        0 < sum(shuffled_sizes) < 2 * index.level_sizes[1] < index.level_sizes[0] / 20
    )
    assert_matches_brute_force(
        remove_indexed_repeats(make_documents_df(spark, texts), index), texts, 200
    )


def test_hot_key_segments_are_spread_over_distinct_keys():
    sampler = SuffixSampler(200)
    texts = pa.array(
        [
            prose(seed, 40) + prose(0, 60) + replace_random_words(prose(1, 40), seed, 9)
            for seed in range(2, 202)
        ]
    )
    keys = [
        hash_heads(
            np.concatenate(
                [anchors.head for anchors in sampler.anchors(*flatten_to_bytes(texts))]
            )
        )
    ] + [[]] * 199
    columns = {
        "doc_id": range(200),
        "text_hash": [0] * 200,
        "text": texts,
        "keys": keys,
        "crowded_keys": keys,
    }
    segments = pa.Table.from_batches(
        repeats._extract_segments([pa.record_batch(columns)], sampler)
    ).drop_null()
    assert len(segments) > 200 and len(segments["key"].unique()) == len(segments)


def test_job_matches_brute_force(spark, small_dir):
    texts = (
        pq.read_table(f"{small_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        (len(spans), hashlib.sha256(remove_spans(text, spans)).hexdigest())
        for text, spans in zip(texts, find_repeated_spans(texts, 200))
    ]
    rows = collect_sorted(jobs.repeat_removals(spark, small_dir))
    assert [(row["n_spans"], row["kept_sha256"]) for row in rows] == expected
