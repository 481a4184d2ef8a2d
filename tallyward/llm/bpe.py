"""Encode and decode documents with a byte-level BPE tokenizer.

Short texts are encoded without a shuffle. Long texts are recursively bisected into leaf chunks, ignoring word
boundaries. The leaves are encoded in parallel, then merged by re-encoding a window around each boundary. The token ids
are identical to those from encoding the whole text, even if it has no whitespace to split on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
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
    count,
    explode,
    lit,
    octet_length,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import rows_to_batch
from tallyward.llm.bpe_codec import Codec, validate_tokenizer, codec_for
from tallyward.llm.words import iter_slices

LEAF_BYTES = 32_768
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_LEAF_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_key": pa.binary(),
        "leaf_no": pa.int32(),
        "text": pa.string(),
    }
)
_ENCODED_LEAF_SCHEMA = (
    "doc_id long, text_key binary, leaf_no int, n_rows long, token_ids array<int>"
)


def _split_into_leaves(
    batches: Iterator[pa.RecordBatch], leaf_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            text_bytes = text.encode()
            n_leaves, text_key = 1 << (
                (len(text_bytes) - 1) // leaf_bytes
            ).bit_length(), xxhash.xxh3_128_digest(text_bytes)
            offsets = [len(text) * i // n_leaves for i in range(n_leaves + 1)]
            leaves += [
                (doc_id, text_key, i, text[offsets[i] : offsets[i + 1]])
                for i in range(n_leaves)
            ]
        yield rows_to_batch(leaves, _LEAF_SCHEMA)


def _append_token_ids(
    keys: pa.RecordBatch, encodings: list[np.ndarray], codec: Codec, round_trip: bool
) -> pa.RecordBatch:
    batch = keys.append_column("token_ids", pa.array(encodings, _TOKEN_IDS_TYPE))
    return (
        batch.append_column("decoded_text", codec.decode(batch["token_ids"]))
        if round_trip
        else batch
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codec = codec_for(definition.value)
        keys = batch.drop_columns("text")
        for texts in iter_slices(batch["text"]):
            yield _append_token_ids(
                keys[: len(texts)],
                list(map(codec.encode, texts.to_pylist())),
                codec,
                round_trip,
            )
            keys = keys[len(texts) :]


def _merge_leaves(
    leaves: pa.Table, definition: Broadcast, round_trip: bool
) -> pa.Table:
    """Merge the encoded leaves of one text, which is shared by ``n_rows`` identical input rows."""
    codec = codec_for(definition.value)
    leaves = leaves.sort_by("leaf_no")
    keys = leaves.select(["doc_id", "n_rows"]).slice(0, 1).to_batches()[0]
    return pa.table(
        _append_token_ids(
            keys, [codec.concatenate(leaves["token_ids"].to_numpy())], codec, round_trip
        )
    )


class BytePairTokenizer:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file. The definition is vocabulary-sized and is broadcast.

    If ``special_tokens`` is false, special token strings in a text are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, path: str, special_tokens: bool = True):
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        validate_tokenizer(spec)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        if not special_tokens:
            definition = json.dumps({**spec, "added_tokens": []})
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, docs_df: DataFrame, leaf_bytes: int = LEAF_BYTES, round_trip: bool = False
    ) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for every input row, without added tokens, truncation or padding.

        ``round_trip`` adds ``decoded_text``, equivalent to calling :meth:`decode` but without a second Python worker.

        A special token that appears in the text is encoded as its id. Null or empty text yields no ids. Duplicate rows
        are preserved, and rows with a null or non-unique ``doc_id`` are each encoded from their own text. Other columns
        are ignored, and an empty input produces no rows.
        """
        long_df, short_df = self.encode_by_length(docs_df, leaf_bytes, round_trip)
        return short_df.union(long_df)

    def encode_by_length(
        self, docs_df: DataFrame, leaf_bytes: int = LEAF_BYTES, round_trip: bool = False
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`encode`, but return long and short texts separately. Long texts hold shuffle space until written."""
        definition = self._definition
        result_schema = "token_ids array<int>" + ", decoded_text string" * round_trip
        texts_df = docs_df.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        )
        is_long = octet_length("text") > leaf_bytes
        encode = partial(_encode_batches, definition=definition)
        long_df = (
            texts_df.where(is_long)
            .mapInArrow(
                partial(_split_into_leaves, leaf_bytes=leaf_bytes),
                from_arrow_schema(_LEAF_SCHEMA),
            )
            .groupBy(*_LEAF_SCHEMA.names)
            .agg(count("*").alias("n_rows"))
            .mapInArrow(partial(encode, round_trip=False), _ENCODED_LEAF_SCHEMA)
            .groupBy("doc_id", "text_key")
            .applyInArrow(
                lambda leaves: _merge_leaves(leaves, definition, round_trip),
                f"doc_id long, n_rows long, {result_schema}",
            )
            .withColumn("n_rows", explode(sequence(lit(1), "n_rows")))
            .drop("n_rows")
        )
        return long_df, texts_df.where(~is_long).mapInArrow(
            partial(encode, round_trip=round_trip), f"doc_id long, {result_schema}"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode a column of token ids to text, including special tokens.

        A null or empty list yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        definition = self._definition

        @arrow_udf("string")
        def decode_ids(id_lists: pa.Array) -> pa.Array:
            return codec_for(definition.value).decode(id_lists)

        return decode_ids(token_ids)
