"""Count given phrases and mine frequent phrases from seed words, tokenizing the corpus only once.

The corpus is stored as dictionary-encoded chunks, each with a vocabulary and a sequence of word IDs. Each pass
broadcasts its candidates as a bounded-size bitmap of phrase hashes. Hash collisions can only cause false positives, and
the final pass groups by phrase text, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, inline, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import (
    HASH_MULTIPLIER,
    mix,
    pack_records,
    build_records,
    run_offsets,
    runs,
    unpack_records,
)
from tallyward.llm.bitmaps import (
    bit_indices,
    bitmap_cell_count,
    collect_bitmap,
    bitmap_contains,
)
from tallyward.llm.frames import stored
from tallyward.llm.words import TokenizedTexts, build_byte_class_table, iter_slices
from tallyward.storage.scratch import release

# Phrases never span these characters.
PHRASE_DELIMITERS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
OCCURRENCES_PER_SHARD = 1_000_000
# A task's arrays use roughly 30 times as much memory as the chunk's text.
CHUNK_BYTES = 1 << 21

_KEY_BUFFER_SIZE = 1 << 20
_DELIMITER_BYTE_CLASSES = build_byte_class_table(1, {" \t": 0, PHRASE_DELIMITERS: 2})
_WORD_ID_DTYPE = np.dtype("<i4")
_KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<u4")])
_CHUNK_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "words": pa.list_(pa.string()),
        "counts": pa.list_(pa.int32()),
        "n_words": pa.int64(),
        "hashes": pa.binary(),
        "size": pa.int64(),
        "sequence": pa.binary(),
    }
)
_PHRASE_SCHEMA = "lang string, phrase string, count long, before long, after long"


def _word_keys(lang: str, words: TokenizedTexts) -> np.ndarray:
    return mix(words.hashes + np.uint64(xxhash.xxh3_64_intdigest(lang.encode())))


def _group_by_language(
    batch: pa.RecordBatch, column: str
) -> Iterator[tuple[str, pa.Array]]:
    langs = batch["lang"].dictionary_encode()
    order = np.argsort(langs.indices.to_numpy())
    for lang_id, rows in runs(langs.indices.to_numpy()[order], order):
        yield langs.dictionary[lang_id].as_py(), batch[column].take(rows)


def _encode_chunk(lang: str, texts: pa.Array) -> pa.RecordBatch:
    """Dictionary-encode texts as one chunk. Word IDs start at 1; 0 marks delimiters and both ends of every text."""
    tokens, is_word = [], [np.zeros(1, bool)]
    for text_slice in iter_slices(texts):
        words = TokenizedTexts(
            pc.binary_join_element_wise(
                pc.ascii_lower(text_slice).cast(pa.string()), ".", ""
            ),
            _DELIMITER_BYTE_CLASSES,
        )
        is_word.append(words.classes(_DELIMITER_BYTE_CLASSES)[words.starts] == 1)
        tokens.append(words.spelt().filter(is_word[-1]))
    encoded = pa.concat_arrays(tokens).dictionary_encode()
    is_word = np.concatenate(is_word)
    sequence = np.zeros(len(is_word), _WORD_ID_DTYPE)
    sequence[is_word] = encoded.indices.to_numpy() + 1
    vocabulary = pa.ListArray.from_arrays(
        [0, len(encoded.dictionary)], encoded.dictionary
    )
    counts = np.bincount(sequence)[1:]
    hashes = _word_keys(lang, TokenizedTexts(encoded.dictionary)).tobytes()
    _, size, packed = pack_records(0, sequence, len(sequence))
    return pa.record_batch(
        [[lang], vocabulary, [counts], [len(encoded)], [hashes], size, packed],
        schema=_CHUNK_SCHEMA,
    )


def _make_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, texts in _group_by_language(batch, "text"):
            yield from (
                _encode_chunk(lang, text_slice)
                for text_slice in iter_slices(texts, CHUNK_BYTES)
            )


class _Chunk:
    """A deserialized chunk. ``hashes`` is indexed by word ID and holds 0 for the delimiter."""

    def __init__(self, row: pa.RecordBatch):
        self.row = row
        self.sequence = unpack_records(
            row["size"].to_numpy(), row["sequence"], _WORD_ID_DTYPE
        )[0]
        self.hashes = np.append(
            np.uint64(0), np.frombuffer(row["hashes"][0].as_py(), np.uint64)
        )

    def marked_words(self, bitmap: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of every occurrence of a word in ``bitmap``."""
        is_candidate = bitmap_contains(bitmap, self.hashes)
        is_candidate[0] = False
        positions = np.flatnonzero(is_candidate[self.sequence])
        return positions, self.hashes[self.sequence[positions]]

    def extended(
        self, positions: np.ndarray, keys: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the phrases at ``positions`` that extend to ``size`` words, and all the extended hashes."""
        next_word_ids = self.sequence[positions + size - 1]
        return next_word_ids != 0, keys * HASH_MULTIPLIER + self.hashes[next_word_ids]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    return (
        _Chunk(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    )


def _buffer_hashes(found: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield a task's hashes in batches of about ``_KEY_BUFFER_SIZE``."""
    buffer, size = [], 0
    for keys in found:
        buffer.append(keys)
        if (size := size + len(keys)) >= _KEY_BUFFER_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _pack_counts_by_shard(
    found: Iterator[np.ndarray], key_bits: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Count each hash and pack the counts by shard. Hashes are truncated to ``key_bits`` so that they compress well."""
    dropped_bits = np.uint64(64 - key_bits)
    half_bits = np.uint64(32)
    for keys in _buffer_hashes(found):
        key_counts = build_records(
            _KEY_COUNT_DTYPE,
            *np.unique(keys >> dropped_bits << dropped_bits, return_counts=True),
        )
        shards, sizes, packed = pack_records(
            (key_counts["key"] >> half_bits) * np.uint64(n_shards) >> half_bits,
            key_counts,
        )
        yield pa.record_batch(
            {"shard": shards.astype(np.int64), "size": sizes, "records": packed}
        )


def _extension_keys(
    batches: Iterator[pa.RecordBatch], bitmap: Broadcast, size: int
) -> Iterator[np.ndarray]:
    """Yield the hash of every n-gram of ``size`` words whose proper prefixes are all in ``bitmap``."""
    for chunk in _chunks(batches):
        positions, keys = chunk.marked_words(bitmap.value)
        for prefix_size in range(2, size):
            has_next, keys = chunk.extended(positions, keys, prefix_size)
            matches = np.flatnonzero(has_next & bitmap_contains(bitmap.value, keys))
            positions = positions[matches]
            keys = keys[matches]
        has_next, keys = chunk.extended(positions, keys, size)
        yield keys[has_next]


def _prefix_bits(
    batches: Iterator[pa.RecordBatch], n_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield the bit indices of each phrase and all of its prefixes."""
    for batch in batches:
        for lang, phrases in _group_by_language(batch, "phrase"):
            words = TokenizedTexts(phrases)
            keys = _word_keys(lang, words)
            for offset in range(1, words.counts.max()):
                positions = words.bounds[:-1][words.counts > offset] + offset
                keys[positions] += keys[positions - 1] * HASH_MULTIPLIER
            yield pa.record_batch({"bit": bit_indices(keys, n_cells)})


def _frequent_bits(shard: pa.Table, min_count: int, n_cells: int) -> pa.Table:
    key_counts = unpack_records(
        shard["size"].to_numpy(), shard["records"], _KEY_COUNT_DTYPE
    )[0]
    order = np.argsort(key_counts["key"])
    keys = key_counts["key"][order]
    starts = run_offsets(keys)[:-1]
    is_frequent = (
        np.add.reduceat(key_counts["count"][order], starts, dtype=np.int64) >= min_count
    )
    return pa.table({"bit": bit_indices(keys[starts][is_frequent], n_cells)})


def _count_candidate_phrases(
    batches: Iterator[pa.RecordBatch], bitmap: Broadcast, max_words: int
) -> Iterator[pa.RecordBatch]:
    """Count candidate phrases per chunk, with the hash of the adjacent word on each side, or 0 if none is constant."""
    for chunk in _chunks(batches):
        positions, keys = chunk.marked_words(bitmap.value)
        prefix_ids = chunk.sequence[positions].astype(np.int64)
        lang, vocabulary = chunk.row["lang"][0].as_py(), chunk.row[
            "words"
        ].flatten().cast(pa.string())
        for size in range(2, max_words + 1):
            has_next, keys = chunk.extended(positions, keys, size)
            matches = np.flatnonzero(has_next & bitmap_contains(bitmap.value, keys))
            if not len(matches):
                break
            # The (prefix ID, last word ID) pair identifies a phrase without collisions.
            pairs = (
                prefix_ids[matches] << 32
                | chunk.sequence[positions[matches] + size - 1]
            )
            order = np.argsort(pairs)
            bounds, positions, keys = (
                run_offsets(pairs[order]),
                positions[matches[order]],
                keys[matches[order]],
            )
            starts, counts = bounds[:-1], np.diff(bounds)
            prefix_ids = np.repeat(np.arange(len(counts)), counts)

            words = [
                vocabulary.take(chunk.sequence[positions[starts] + offset] - 1)
                for offset in range(size)
            ]
            columns = {
                "phrase": pc.binary_join_element_wise(*words, " "),
                "count": counts,
            }
            for side, offset in (("before", -1), ("after", size)):
                adjacent_ids = chunk.sequence[positions + offset]
                min_ids = np.minimum.reduceat(adjacent_ids, starts)
                max_ids = np.maximum.reduceat(adjacent_ids, starts)
                columns[side] = chunk.hashes[min_ids * (min_ids == max_ids)].view(
                    np.int64
                )
            yield pa.record_batch({"lang": pa.repeat(lang, len(counts)), **columns})


class PhraseCounter:
    """Count phrases in the ``text`` of ``docs`` per ``lang``, lowercasing A-Z and tokenizing on spaces and tabs.

    ``words`` holds the ``count`` of every word (in the ``phrase`` column) that occurs at least ``min_count`` times in
    its ``lang``. ``totals`` holds the total word count ``n`` per language.
    """

    def __init__(self, docs: DataFrame, min_count: int, max_words: int):
        self._spark = docs.sparkSession
        self._min_count = min_count
        self._max_words = max_words
        texts = docs.select(
            coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang"),
            "text",
        )
        self._chunks = stored(
            texts.where("text != ''").mapInArrow(
                _make_chunks, from_arrow_schema(_CHUNK_SCHEMA)
            )
        )
        exploded = self._chunks.select(
            "lang", inline(arrays_zip("words", "counts"))
        ).toDF("lang", "phrase", "count")
        counts = exploded.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        self.words = stored(counts.where(col("count") >= min_count))
        self.totals = stored(
            self._chunks.groupBy("lang").agg(F.sum("n_words").alias("n"))
        )
        max_frequent_phrases = (
            self.totals.agg(F.sum("n")).first()[0] or 0
        ) // min_count
        self._n_cells = bitmap_cell_count(max_frequent_phrases)

    @contextmanager
    def _shared(self, bitmap: np.ndarray) -> Iterator[Broadcast]:
        bitmap_bc = self._spark.sparkContext.broadcast(bitmap)
        yield bitmap_bc
        bitmap_bc.destroy()

    def _marking(self, phrases: DataFrame) -> np.ndarray:
        compute_bits = partial(_prefix_bits, n_cells=self._n_cells)
        return collect_bitmap(
            phrases.select("lang", "phrase").mapInArrow(compute_bits, "bit long"),
            self._n_cells,
        )

    def _marking_frequent(
        self, find_keys: Callable[..., Iterator[np.ndarray]], n_keys: int
    ) -> np.ndarray:
        """Build a bitmap of the frequent hashes from ``find_keys``, which yields at most ``n_keys`` over all chunks.

        Tasks pre-aggregate counts before the shuffle, so a hot phrase does not skew its shard. The number of shards is
        kept to the minimum needed, because every task sends a row to each shard.
        """
        n_shards = n_keys // OCCURRENCES_PER_SHARD + 1
        key_bits = max(64 * self._n_cells - 1, 4 * n_keys).bit_length()
        pack_counts = partial(
            _pack_counts_by_shard, key_bits=key_bits, n_shards=n_shards
        )
        select_frequent = partial(
            _frequent_bits, min_count=self._min_count, n_cells=self._n_cells
        )
        chunks = self._chunks.select("hashes", "size", "sequence")
        partial_counts = chunks.mapInArrow(
            lambda batches: pack_counts(find_keys(batches)),
            "shard long, size long, records binary",
        )
        bits = partial_counts.groupBy("shard").applyInArrow(
            lambda shard: select_frequent(shard), "bit long"
        )
        return collect_bitmap(bits, self._n_cells)

    def _count_marked(self, bitmap: np.ndarray) -> DataFrame:
        same_neighbour = [
            (F.min(side) == F.max(side)) & (F.min(side) != 0)
            for side in ("before", "after")
        ]
        with self._shared(bitmap) as bitmap_bc:
            count_phrases = partial(
                _count_candidate_phrases, bitmap=bitmap_bc, max_words=self._max_words
            )
            grouped = (
                self._chunks.drop("counts")
                .mapInArrow(count_phrases, _PHRASE_SCHEMA)
                .groupBy("lang", "phrase")
            )
            counts = grouped.agg(
                F.sum("count").alias("count"),
                (same_neighbour[0] | same_neighbour[1]).alias("never_alone"),
            )
            return stored(counts.where(col("count") >= self._min_count))

    def count(self, phrases: DataFrame) -> DataFrame:
        """Return a materialized superset of the frequent multi-word ``phrases`` (``lang``, ``phrase``).

        Each row has a ``count`` and a ``never_alone`` flag, set if the same word always precedes or always follows it.
        """
        return self._count_marked(self._marking(phrases))

    def grow(self, seeds: DataFrame, n_occurrences: int) -> DataFrame:
        """Like :meth:`count`, but for all frequent phrases that start with one of ``seeds``, a subset of ``words``.

        Each pass extends the frequent prefixes by one word. ``n_occurrences``, the seeds' total count, is used to size
        the shuffles.
        """
        bitmap = self._marking(seeds)
        for size in range(2, self._max_words + 1):
            with self._shared(bitmap) as bitmap_bc:
                extensions = self._marking_frequent(
                    partial(_extension_keys, bitmap=bitmap_bc, size=size), n_occurrences
                )
            if not extensions.any():
                break
            bitmap = bitmap | extensions
        return self._count_marked(bitmap)

    def close(self) -> None:
        """Release the materialized corpus, ``words`` and ``totals``."""
        release(self._chunks, self.words, self.totals)
