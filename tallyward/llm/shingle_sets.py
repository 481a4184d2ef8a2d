"""Convert texts to word shingle sets, globally ordered by ascending document frequency.

Two optimizations shrink the sets without changing any overlap. Shingles that occur in only one document can't be
shared, so only their count is kept. Shingles that occur in exactly the same documents are collapsed into one *token*
weighted by their count, so two near-duplicates that resemble no other document share a single token.

Texts are read in chunks. Each chunk sends each distinct shingle once to the shard that counts it, and the result is
shuffled back to the chunk. This limits skew: even the most frequent shingle costs a shard at most one entry per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import (
    rows_to_batch,
    sizes_to_offsets,
    mix,
    pack_records,
    ranges,
    build_records,
    run_offsets,
    unpack_records,
)
from tallyward.llm.frames import compute_shard_count
from tallyward.llm.words import TokenizedTexts, iter_slices

TEXT_BYTES_PER_SHARD = 4_000_000

# Within a chunk, a shingle's documents are identified by the first one and, if several, a 1-based group ID (``circle``).
_SHINGLE_DTYPE = np.dtype(
    [("shingle", "<u8"), ("first", "<i4"), ("circle", "<i4"), ("n_docs", "<i4")]
)
_TOKEN_DTYPE = np.dtype(
    [
        ("first", "<i4"),
        ("circle", "<i4"),
        ("token", "<i8"),
        ("home", "<i8"),
        ("weight", "<i4"),
    ]
)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_shingles", "<i8")])
_MEMBER_DTYPE = np.dtype([("circle", "<i4"), ("doc", "<i4")])
_DTYPES_BY_KIND = {
    "shingles": _SHINGLE_DTYPE,
    "tokens": _TOKEN_DTYPE,
    "documents": _DOCUMENT_DTYPE,
    "members": _MEMBER_DTYPE,
}
_MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "chunk": pa.int64(),
        "kind": pa.string(),
        "size": pa.int32(),
        "records": pa.binary(),
    }
)
_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "tokens": pa.list_(pa.int64()),
        "weights": pa.list_(pa.int64()),
        "homes": pa.list_(pa.int64()),
    }
)


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (shingle hash, text index) pairs as two parallel arrays."""
    hashes, text_indices, base = [], [], 0
    for text_slice in iter_slices(texts):
        words = TokenizedTexts(pc.ascii_lower(text_slice))
        ngram_starts, ngram_hashes = words.grams(size)
        short_texts = np.flatnonzero((words.counts > 0) & (words.counts < size)).astype(
            np.int32
        )
        short_hashes = [
            xxhash.xxh3_64_intdigest(
                words.hashes[words.bounds[i] : words.bounds[i + 1]]
            )
            for i in short_texts
        ]
        hashes += [ngram_hashes, np.array(short_hashes, np.uint64)]
        text_indices += [words.owners[ngram_starts] + base, short_texts + base]
        base += len(text_slice)
    hashes = np.concatenate(hashes)
    text_indices = np.concatenate(text_indices)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = text_indices[order]
    distinct = run_offsets(hashes, text_indices)[:-1]
    return hashes[distinct], text_indices[distinct]


def _pack_messages(
    kind: str, records: np.ndarray, to: str, **routing_keys: np.ndarray | int
) -> pa.RecordBatch:
    """Pack records into messages keyed by ``shard`` and ``chunk``. The key named by ``to`` may vary per record."""
    routing_keys[to], sizes, packed = pack_records(routing_keys[to], records)
    key_columns = {
        name: np.full(len(sizes), value) for name, value in routing_keys.items()
    }
    payload_columns = {
        "kind": pa.repeat(kind, len(sizes)),
        "size": sizes,
        "records": packed,
    }
    return pa.record_batch(key_columns | payload_columns, schema=_MESSAGE_SCHEMA)


def _emit_shingles(
    chunks: Iterator[pa.RecordBatch], size: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        hashes, doc_indices = _hash_shingles(chunk["text"], size)
        offsets = run_offsets(hashes)
        starts, n_docs = offsets[:-1], np.diff(offsets)
        shared = np.flatnonzero(n_docs > 1)
        signatures = np.add.reduceat(mix(np.arange(len(chunk)))[doc_indices], starts)[
            shared
        ]
        _, representatives, inverse = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        group_ids = np.zeros(len(starts), np.int32)
        group_ids[shared] = inverse + 1
        representatives = shared[representatives]

        shingles = build_records(
            _SHINGLE_DTYPE, hashes[starts], doc_indices[starts], group_ids, n_docs
        )
        shards = (shingles["shingle"] >> np.uint64(32)) * np.uint64(
            n_shards
        ) >> np.uint64(32)
        yield _pack_messages(
            "shingles", shingles, "shard", shard=shards, chunk=chunk_id
        )

        # Chunk metadata passes through an arbitrary shard unchanged and is regrouped with the tokens in the next shuffle.
        doc_ids = chunk["doc_id"]
        relay_shard = xxhash.xxh32_intdigest(str(chunk_id).encode()) % n_shards
        documents = build_records(
            _DOCUMENT_DTYPE,
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
            np.bincount(doc_indices, minlength=len(chunk)),
        )
        member_docs = doc_indices[
            ranges(starts[representatives], n_docs[representatives])
        ]
        members = build_records(
            _MEMBER_DTYPE,
            np.repeat(group_ids[representatives], n_docs[representatives]),
            member_docs,
        )
        yield _pack_messages(
            "documents", documents, "shard", shard=relay_shard, chunk=chunk_id
        )
        yield _pack_messages(
            "members", members, "shard", shard=relay_shard, chunk=chunk_id
        )


def _open(messages: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the messages of the given kind and return their records with each record's chunk ID."""
    selected = messages.filter(pc.equal(messages["kind"], kind))
    records, row_indices = unpack_records(
        selected["size"].to_numpy(), selected["records"], _DTYPES_BY_KIND[kind]
    )
    return records, selected["chunk"].to_numpy()[row_indices]


def _assign_tokens(shard: pa.Table) -> pa.Table:
    """Count document frequencies in a shard and emit, for each chunk, the tokens of its shared shingles."""
    entries, chunk_ids = _open(shard, "shingles")
    order = np.argsort(entries["shingle"], kind="stable")
    offsets = run_offsets(entries["shingle"][order])
    n_docs = np.add.reduceat(entries["n_docs"][order], offsets[:-1], dtype=np.int64)
    sizes = np.diff(offsets)[n_docs > 1]
    order = order[ranges(offsets[:-1][n_docs > 1], sizes)]
    entries, chunk_ids, starts = (
        entries.take(order),
        chunk_ids[order],
        sizes_to_offsets(sizes)[:-1],
    )

    first_doc_hashes = mix(mix(chunk_ids) + entries["first"].astype(np.uint64))
    group_hashes = mix(first_doc_hashes + entries["circle"].astype(np.uint64))
    # A token's high byte is its log-scaled document frequency, which sets the sort order. The rest hashes its documents.
    log_frequency = np.minimum(4 * np.log2(n_docs[n_docs > 1]), 127).astype(np.uint64)
    tokens = np.repeat(
        log_frequency << np.uint64(56)
        | np.add.reduceat(group_hashes, starts) >> np.uint64(8),
        sizes,
    )
    blocking_keys = np.repeat(np.minimum.reduceat(first_doc_hashes, starts), sizes)

    _, distinct, weights = np.unique(
        mix(group_hashes) ^ tokens, return_index=True, return_counts=True
    )
    columns = [
        values[distinct]
        for values in (entries["first"], entries["circle"], tokens, blocking_keys)
    ]
    token_records = build_records(_TOKEN_DTYPE, *columns, weights)
    chunk_order = np.argsort(chunk_ids[distinct])
    messages = _pack_messages(
        "tokens",
        token_records.take(chunk_order),
        "chunk",
        shard=0,
        chunk=chunk_ids[distinct][chunk_order],
    )
    passthrough = shard.filter(pc.not_equal(shard["kind"], "shingles")).cast(
        _MESSAGE_SCHEMA
    )
    return pa.concat_tables([passthrough, pa.table(messages)])


def _assemble_token_sets(chunk: pa.Table, threshold_percent: int) -> pa.Table:
    """Join a chunk's tokens to its documents and build one token set per document."""
    documents, members, token_records = (
        _open(chunk, kind)[0] for kind in ("documents", "members", "tokens")
    )
    starts, ends = (
        np.searchsorted(members["circle"], token_records["circle"], side)
        for side in ("left", "right")
    )
    ungrouped = np.flatnonzero(token_records["circle"] == 0)
    doc_indices = np.concatenate(
        [
            token_records["first"][ungrouped],
            members["doc"][ranges(starts, ends - starts)],
        ]
    )
    doc_tokens = token_records.take(
        np.concatenate(
            [ungrouped, np.repeat(np.arange(len(token_records)), ends - starts)]
        )
    )
    order = np.lexsort([doc_tokens["token"], doc_indices])
    doc_indices = doc_indices[order]
    doc_tokens = doc_tokens.take(order)
    run_starts = run_offsets(doc_indices, doc_tokens["token"])[:-1]
    all_tokens = doc_tokens["token"][run_starts]
    all_blocking_keys = doc_tokens["home"][run_starts]
    all_weights = np.add.reduceat(doc_tokens["weight"], run_starts, dtype=np.int64)
    offsets = np.searchsorted(doc_indices[run_starts], np.arange(len(documents) + 1))

    rows = []
    for (doc_id, has_id, size), start, end in zip(
        documents.tolist(), offsets, offsets[1:]
    ):
        tokens = all_tokens[start:end]
        weights = all_weights[start:end]
        remaining_weight = np.cumsum(weights[::-1])[::-1]
        # Prefix filter: a similar set must share a token at which the remaining weight still meets the threshold.
        blocking_keys = (
            sorted(
                set(
                    all_blocking_keys[start:end][
                        100 * remaining_weight >= threshold_percent * size
                    ].tolist()
                )
            )
            if has_id
            else []
        )
        all_shared = bool(blocking_keys) and remaining_weight[0] == size
        set_key = xxhash.xxh3_128_digest(
            tokens.tobytes()
            + (b"" if all_shared else f"{doc_id} {has_id} {size}".encode())
        )
        set_fields = (
            (tokens, weights, blocking_keys) if blocking_keys else (None, None, None)
        )
        rows.append((doc_id if has_id else None, size, set_key, *set_fields))
    return pa.table(rows_to_batch(rows, _SET_SCHEMA))


def build_ordered_sets(docs: DataFrame, size: int, threshold_percent: int) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, and a ``set_key`` shared by equal, non-empty sets.

    Sets with enough shared shingles to reach a similarity of ``threshold_percent`` also get their sorted ``tokens``,
    ``weights``, and blocking keys (``homes``). A token's blocking key identifies one of its documents, chosen by hash,
    and a set's keys are those of its prefix tokens. Similar sets therefore always share a key, while near-duplicates,
    whose tokens occur in nearly the same documents, have few distinct keys.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    emit = partial(
        _emit_shingles,
        size=size,
        n_shards=compute_shard_count(docs.sparkSession, n_bytes, TEXT_BYTES_PER_SHARD),
    )
    # Sort so that a retried task produces exactly the same chunks.
    shingles = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        emit, message_schema
    )
    tokens = shingles.groupBy("shard").applyInArrow(_assign_tokens, message_schema)
    return tokens.groupBy("chunk").applyInArrow(
        lambda chunk: _assemble_token_sets(chunk, threshold_percent),
        from_arrow_schema(_SET_SCHEMA),
    )
