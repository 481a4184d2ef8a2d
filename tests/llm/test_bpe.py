from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyward.llm import bpe_codec, jobs
from tallyward.llm.bpe import BytePairTokenizer
from tallyward.llm.bpe_codec import Codec
from tests.llm.samples import make_documents_df, collect_sorted, prose
from tests.support.compare import rows_of

_FRAGMENTS = [
    *"a e é × 漢 😀 7 . , ! ' 's 'll the <| |> <|endoftext|>".split(),
    *" \n\t\r\x1c\x85\xa0᠎ ​\0",
    "  ",
]
_TEXT_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(_FRAGMENTS) | st.text(max_size=3),
        st.sampled_from([1, 1, 2, 3, 90, 301]),
    )
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def codec(path):
    return Codec(path.read_text(encoding="utf-8"))


@settings(max_examples=400, deadline=None, database=None)
@given(_TEXT_STRATEGY, st.integers(1, 9))
def test_concatenated_chunks_match_full_text_encoding(
    library, codec, fragments, n_chunks
):
    text = "".join(fragment * count for fragment, count in fragments)
    offsets = [len(text) * i // n_chunks for i in range(n_chunks + 1)]
    token_ids = codec.concatenate(
        [codec.encode(text[start:end]) for start, end in zip(offsets, offsets[1:])]
    )
    assert token_ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_join_matches_reference_at_every_split_offset(library, codec):
    text = f"{prose(1, 90)} they'll!'s  \n\n <|endoftext|>漢字😀 {'a' * 45} 1234567 {prose(2, 90)}"
    expected = library.encode(text, add_special_tokens=False).ids
    for offset in range(len(text)):
        assert (
            codec.join(
                codec.encode(text[:offset]), codec.encode(text[offset:])
            ).tolist()
            == expected
        )


def test_join_reencodes_one_small_window_for_typical_text(codec, monkeypatch):
    text = prose(1, 5000)
    original_encode = codec.encode
    windows = []
    halves = original_encode(text[:10_001]), original_encode(text[10_001:])
    monkeypatch.setattr(
        codec,
        "encode",
        lambda window: windows.append(window) or original_encode(window),
    )
    codec.join(*halves)
    assert len(windows) == 1 and len(windows[0]) < 600


def test_word_cache_is_bounded(library, path, monkeypatch):
    monkeypatch.setattr(bpe_codec, "CACHED_WORDS", 50)
    codec = Codec(path.read_text(encoding="utf-8"))
    assert (
        codec.encode(prose(1, 2000)).tolist() == library.encode(prose(1, 2000)).ids
        and len(codec._words) <= 50
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(library, codec, token_ids):
    decoded = codec.decode(
        pa.array([None, [*token_ids, None, -1]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == ["", library.decode(token_ids, skip_special_tokens=False)]


def test_edge_case_rows_round_trip(spark, library, path):
    unspaced_text = prose(1, 9000).replace(" ", "")
    texts = [None, "", "a<|endoftext|>b", "a" * 5001, " " * 3000 + "x", "漢😀" * 900]
    texts += [unspaced_text, unspaced_text, prose(2, 900), unspaced_text]
    doc_ids = [0, 1, 2, 3, 4, 5, 6, 6, 6, None]
    tokenizer = BytePairTokenizer(spark, str(path))
    docs_df = make_documents_df(spark, texts, doc_ids, token_ids="mine", leaf_no=1)
    encoded_df = tokenizer.encode(docs_df, leaf_bytes=1000, round_trip=True).withColumn(
        "text", tokenizer.decode("token_ids")
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "", text or "")
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(rows_of(encoded_df), key=str) == sorted(expected, key=str)
    assert tokenizer.encode(make_documents_df(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairTokenizer(spark, str(path.with_name("word_bpe_49k.json")))


def test_job_matches_reference_tokenizer(spark, library, small_dir):
    docs = pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    for doc, row in zip(
        docs, collect_sorted(jobs.token_checksums(spark, small_dir)), strict=True
    ):
        token_ids = library.encode(doc["text"], add_special_tokens=False).ids
        checksums = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        ]
        assert list(row.values()) == [doc["doc_id"], len(token_ids), *checksums]
