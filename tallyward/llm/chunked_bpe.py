"""Encode documents with rank-based byte-level BPE, in overlapping chunks, and decode token ids to raw bytes.

A text that fits in one chunk is encoded without a shuffle. A longer one is split into overlapping chunks, which are
pre-tokenised in parallel without the preceding context. The chunks are stitched where their pre-token boundaries agree,
and the resulting segments are repartitioned for encoding. The ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    length,
    lit,
    sequence,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import rows_to_batch, sizes_to_offsets, run_offsets
from tallyward.llm.rank_codec import (
    PreTokenizer,
    split_by_sizes,
    parse_ranks,
    rank_codec_for,
)
from tallyward.llm.words import iter_slices

# Pre-tokenisation regex of the 50k vocabularies: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_INT_LIST_TYPE = pa.list_(pa.int32())
_CHUNK_KEY_FIELDS = {"doc_id": pa.int64(), "text_key": pa.binary(), "start": pa.int64()}
_CHUNK_SCHEMA = pa.schema(
    {**_CHUNK_KEY_FIELDS, "text": pa.string(), "is_last": pa.bool_()}
)
# A text segment shared by ``n_rows`` duplicate rows, with its pre-token lengths (scan) or its token ids (encoded).
_SCAN_SCHEMA = pa.schema(
    {
        **_CHUNK_KEY_FIELDS,
        "n_rows": pa.int64(),
        "text": pa.string(),
        "sizes": _INT_LIST_TYPE,
    }
)
_ENCODED_SCHEMA = pa.schema(
    {**_CHUNK_KEY_FIELDS, "n_rows": pa.int64(), "token_ids": _INT_LIST_TYPE}
)


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], size: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            text_key, starts = xxhash.xxh3_128_digest(text.encode()), range(
                0, len(text), size
            )
            chunks += [
                (
                    doc_id,
                    text_key,
                    start,
                    text[start : start + size + overlap],
                    start == starts[-1],
                )
                for start in starts
            ]
        yield rows_to_batch(chunks, _CHUNK_SCHEMA)


def _pretokenize_chunks(
    batches: Iterator[pa.RecordBatch], splitter: PreTokenizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = map(
            splitter.settled_sizes,
            batch["text"].to_pylist(),
            batch["is_last"].to_pylist(),
        )
        yield batch.append_column(
            "sizes", pa.array(list(sizes), _INT_LIST_TYPE)
        ).select(_SCAN_SCHEMA.names)


def _align_chunk_boundaries(
    chunks: pa.Table, splitter: PreTokenizer, size: int
) -> pa.Table:
    """Convert one text's pre-tokenised chunks into roughly chunk-sized segments aligned to pre-token boundaries."""
    chunks = chunks.sort_by("start")
    doc_id, text_key, n_rows = (
        chunks[name][0].as_py() for name in ("doc_id", "text_key", "n_rows")
    )
    text = "".join(chunk[:size] for chunk in chunks["text"].to_pylist())
    chunk_bounds = [
        start + sizes_to_offsets(sizes)
        for start, sizes in zip(chunks["start"].to_pylist(), chunks["sizes"].to_numpy())
    ]
    bounds = splitter.stitch(text, chunk_bounds)
    segments = [
        bounds[first : last + 1]
        for first, last in pairwise(run_offsets(bounds[:-1] // size))
    ]
    rows = [
        (
            doc_id,
            text_key,
            offsets[0],
            n_rows,
            text[offsets[0] : offsets[-1]],
            np.diff(offsets),
        )
        for offsets in segments
    ]
    return pa.table(rows_to_batch(rows, _SCAN_SCHEMA))


def _encode_segments(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pretokens = (
            split_by_sizes(text.as_py(), sizes.as_py())
            for text, sizes in zip(batch["text"], batch["sizes"])
        )
        token_ids = pa.array(
            list(map(rank_codec_for(ranks.value).encode, pretokens)), _INT_LIST_TYPE
        )
        yield batch.append_column("token_ids", token_ids).select(_ENCODED_SCHEMA.names)


def _encode_unchunked(
    batches: Iterator[pa.RecordBatch],
    splitter: PreTokenizer,
    ranks: Broadcast,
    round_trip: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec, doc_ids = rank_codec_for(ranks.value), batch["doc_id"]
        for texts in iter_slices(batch["text"]):
            token_ids = pa.array(
                [codec.encode(splitter.pieces(text)) for text in texts.to_pylist()],
                _INT_LIST_TYPE,
            )
            decoded = {"decoded_bytes": codec.decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": doc_ids[: len(texts)], "token_ids": token_ids, **decoded}
            )
            doc_ids = doc_ids[len(texts) :]


class RankTokenizer:
    """BPE tokenizer that broadcasts the vocabulary in a ``.tiktoken`` file and pre-tokenises text with ``pattern``."""

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        vocab_bytes = Path(path).read_bytes()
        self.n_tokens = len(parse_ranks(vocab_bytes))
        self._splitter = PreTokenizer(pattern)
        self._ranks = spark.sparkContext.broadcast(vocab_bytes)

    def encode(
        self,
        docs: DataFrame,
        chunk_chars: int = CHUNK_CHARS,
        overlap_chars: int = OVERLAP_CHARS,
        round_trip: bool = False,
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every input row. ``round_trip`` adds ``decoded_bytes``.

        Special tokens are not supported and are encoded as ordinary text. ``chunk_chars`` and ``overlap_chars`` affect
        only how the work is distributed: a pre-token that spans many chunks is still merged as a whole.

        Null or empty text yields no ids. Duplicate rows are preserved, though long ones are encoded only once, and rows
        with a null or non-unique ``doc_id`` are encoded from their own text. Other columns are ignored, and empty input
        returns no rows.
        """
        if chunk_chars < 1 or overlap_chars < 0:
            raise ValueError(
                "a chunk needs a character, and its overlap can't be negative"
            )
        texts = docs.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        )
        is_long = length("text") > chunk_chars
        encode_short = partial(
            _encode_unchunked,
            splitter=self._splitter,
            ranks=self._ranks,
            round_trip=round_trip,
        )
        output_schema = (
            "doc_id long, token_ids array<int>" + ", decoded_bytes binary" * round_trip
        )
        short_df = texts.where(~is_long).mapInArrow(encode_short, output_schema)
        long_df = self._encode_long(texts.where(is_long), chunk_chars, overlap_chars)
        long_output_df = (
            long_df.withColumn("decoded_bytes", self.decode("token_ids"))
            if round_trip
            else long_df
        )
        return short_df.union(
            long_output_df.withColumn(
                "row", explode(sequence(lit(1), "n_rows"))
            ).select(short_df.columns)
        )

    def _encode_long(self, texts: DataFrame, size: int, overlap: int) -> DataFrame:
        splitter = self._splitter
        scan_schema = from_arrow_schema(_SCAN_SCHEMA)
        chunks = texts.mapInArrow(
            partial(_split_into_chunks, size=size, overlap=overlap),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        # The shuffle that deduplicates the chunks also distributes them across tasks.
        distinct_chunks = chunks.groupBy(*_CHUNK_SCHEMA.names).agg(
            count("*").alias("n_rows")
        )
        sorted_segments = sort_array(collect_list(struct("start", "token_ids")))
        return (
            distinct_chunks.mapInArrow(
                partial(_pretokenize_chunks, splitter=splitter), scan_schema
            )
            .groupBy("doc_id", "text_key")
            .applyInArrow(
                lambda doc_chunks: _align_chunk_boundaries(doc_chunks, splitter, size),
                scan_schema,
            )
            .repartition(*_CHUNK_KEY_FIELDS)
            .mapInArrow(
                partial(_encode_segments, ranks=self._ranks),
                from_arrow_schema(_ENCODED_SCHEMA),
            )
            .groupBy("doc_id", "text_key", "n_rows")
            .agg(flatten(sorted_segments["token_ids"]).alias("token_ids"))
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token ids to bytes, which are valid UTF-8 unless the ids begin or end mid-character.

        A null or empty list decodes to empty bytes. Null and unknown ids are skipped.
        """
        ranks = self._ranks

        @arrow_udf("binary")
        def concatenate_tokens(id_lists: pa.Array) -> pa.Array:
            return rank_codec_for(ranks.value).decode(id_lists)

        return concatenate_tokens(token_ids)
