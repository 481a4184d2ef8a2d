from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import jobs
from tallyward.llm.arrays import sizes_to_offsets
from tallyward.llm.chunked_bpe import SPLIT_PATTERN, RankTokenizer
from tallyward.llm.rank_codec import PreTokenizer, parse_ranks
from tests.llm.samples import make_documents_df, prose
from tests.support.compare import rows_of

# Digits are grouped in threes, so a chunk that starts mid-group stays misaligned until the number ends.
THREE_DIGIT_SPLIT_PATTERN = r"(?i:'s|'ll)|[^\r\n\p{L}\p{N}]?\p{L}+|\p{N}{1,3}| ?[^\s\p{L}\p{N}]+[\r\n]*|\s*[\r\n]|\s+(?!\S)|\s+"
TEXTS = [
    *[
        None,
        "",
        " ",
        "we'll've it's 'S ''re",
        "<|endoftext|>",
        "a\0b\x1c\x85  \n\n x",
        "naïve 東京 😀👩‍👩‍👧 ١٢٣",
    ],
    *[
        prose(1, 3000),
        "a" * 5000,
        " " * 3000 + "x",
        "'s" * 999,
        "7" * 1001,
        prose(2, 2000).replace(" ", ""),
    ],
    "".join(
        f" {chr(code_point)}'s a{chr(code_point)}1"
        for code_point in range(0x80, 0x34000, 61)
        if not 0xD800 <= code_point < 0xE000
    ),
]


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS_FILE)


@cache
def library(pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(ranks_path()).read_bytes())
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"  \n\r''slre7é!東", "'ll", "7777777", "     "]),
        min_size=1,
        max_size=30,
    ).map("".join),
    st.integers(1, 14),
    st.integers(0, 9),
    st.sampled_from([SPLIT_PATTERN, THREE_DIGIT_SPLIT_PATTERN]),
)
def test_chunked_pretokenization_matches_full_text(text, chunk_size, overlap, pattern):
    pre_tokenizer = PreTokenizer(pattern)
    starts = range(0, len(text), chunk_size)
    offsets_per_chunk = [
        start
        + sizes_to_offsets(
            pre_tokenizer.settled_sizes(
                text[start : start + chunk_size + overlap], start == starts[-1]
            )
        )
        for start in starts
    ]
    assert (
        pre_tokenizer.stitch(text, offsets_per_chunk).tolist()
        == sizes_to_offsets(list(map(len, pre_tokenizer.pieces(text)))).tolist()
    )


@pytest.mark.parametrize(
    ("pattern", "sizes"),
    [
        (SPLIT_PATTERN, ()),
        (SPLIT_PATTERN, (100, 30)),
        (THREE_DIGIT_SPLIT_PATTERN, (97, 0)),
    ],
    ids=str,
)
def test_encode_matches_tiktoken_and_round_trips(spark, pattern, sizes):
    texts = [*TEXTS, *TEXTS, *TEXTS]
    doc_ids = [*range(len(TEXTS))] * 2 + [None] * len(TEXTS)
    docs_df = make_documents_df(spark, texts, doc_ids, start="mine", token_ids=0)
    encoded_df = RankTokenizer(spark, ranks_path(), pattern).encode(
        docs_df, *sizes, round_trip=True
    )
    assert Counter(
        (doc_id, tuple(token_ids), decoded)
        for doc_id, token_ids, decoded in rows_of(encoded_df)
    ) == Counter(
        (
            doc_id,
            tuple(library(pattern).encode_ordinary(text or "")),
            (text or "").encode(),
        )
        for doc_id, text in zip(doc_ids, texts)
    )


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark):
    lead_byte_id, letter_id = (
        library().encode_single_token(token) for token in (b"\xe6", b"a")
    )
    id_lists = pa.array(
        [None, [], [lead_byte_id], [letter_id, None, -1, 10**6, letter_id]],
        pa.list_(pa.int32()),
    )
    decoded_df = spark.createDataFrame(pa.table({"ids": id_lists})).select(
        RankTokenizer(spark, ranks_path()).decode("ids")
    )
    assert rows_of(decoded_df) == [(b"",), (b"",), (b"aa",), (b"\xe6",)]


def test_empty_input_returns_no_rows(spark):
    encoded_df = RankTokenizer(spark, ranks_path()).encode(make_documents_df(spark, []))
    assert (encoded_df.columns, encoded_df.count()) == (["doc_id", "token_ids"], 0)


def test_rejects_unsupported_patterns_and_vocabularies():
    for invalid_call in (
        lambda: PreTokenizer(r"(?<=a)b|."),
        lambda: PreTokenizer("a").pieces("ab"),
        lambda: parse_ranks(b"YQ== 0"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_job_matches_tiktoken(spark, sample_dir):
    def compute_checksums(text: str) -> tuple[int, str, str]:
        token_ids = library().encode_ordinary(text)
        return len(token_ids), *[
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, token_ids)), text)
        ]

    docs = rows_of(pq.read_table(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    expected = [(doc_id, *compute_checksums(text)) for doc_id, text in docs]
    assert rows_of(jobs.multilingual_token_checksums(spark, sample_dir)) == expected
