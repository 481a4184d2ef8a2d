"""An incremental, LSM-style suffix index, stored as levels that each occupy a different power-of-two size tier.

Each new batch is sorted into a suffix array, merge-joined against every level to find matches, and then compacted with
the levels in its size tier or below, like a carry in a binary counter. As a result there are at most log2(n) levels,
each suffix is rewritten at most that many times, and the texts of earlier batches are never re-sorted.

A level is a Parquet table of compressed pages. Suffixes are hash-partitioned into shards by head, so a task holds one
bounded shard of each level. Levels store one suffix per head and heads are deduplicated before any shuffle, so even a
passage that occurs in a third of all documents causes no skew. Levels much larger than a batch aren't shuffled in full:
they are prefiltered with a bitmap of the batch's heads, and only the suffixes that pass are shuffled.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import (
    flatten_to_bytes,
    mix,
    pack_records,
    build_records,
    runs,
    unpack_records,
)
from tallyward.llm.bitmaps import (
    bit_indices,
    bitmap_cell_count,
    collect_bitmap,
    bitmap_contains,
)
from tallyward.llm.frames import get_keyed_texts, compute_shard_count
from tallyward.llm.suffix_arrays import (
    SuffixSampler,
    hash_heads,
    find_matches_against,
    find_matches_within,
)
from tallyward.operators.reshape import create_empty_df, union_all
from tallyward.storage.files import Folder
from tallyward.storage.scratch import releasing_shuffles

MIN_REPEAT_BYTES = 200
SUFFIXES_PER_SHARD = 250_000
_SUFFIXES_PER_PAGE = 4096
# Prefilter levels before the shuffle once they hold this many times as many suffixes as the batch.
_PREFILTER_RATIO = 4
_PAGE_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "shard": pa.int32(),
        "size": pa.int32(),
        "suffixes": pa.binary(),
    }
)
_PAGE_SPARK_SCHEMA = from_arrow_schema(_PAGE_SCHEMA)
# Reserved values of the ``part`` partition column. Batches and levels are numbered from 0.
_MATCHES, _NEW = -1, -2


def _pack_pages(
    part: int, suffixes: np.ndarray, shards: np.ndarray | int = 0
) -> pa.RecordBatch:
    shards, sizes, packed = pack_records(shards, suffixes, _SUFFIXES_PER_PAGE)
    return pa.record_batch(
        [np.full(len(sizes), part), shards, sizes, packed], schema=_PAGE_SCHEMA
    )


def _parts(
    pages: pa.RecordBatch | pa.Table, sampling: SuffixSampler
) -> dict[int, np.ndarray]:
    """Unpack pages into a mapping from ``part`` to its suffixes, concatenated in page order."""
    pages_by_part = {
        part: pages.filter(pc.equal(pages["part"], part))
        for part in pages["part"].unique().to_pylist()
    }
    return {
        part: unpack_records(rows["size"].to_numpy(), rows["suffixes"], sampling.dtype)[
            0
        ]
        for part, rows in pages_by_part.items()
    }


def _partition_by_key(
    suffixes: np.ndarray, keys: np.ndarray, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition suffixes by key, preserving order within each partition. Return the partition IDs and the suffixes."""
    partition_ids = keys.view(np.uint64) % np.uint64(n_partitions)
    order = np.argsort(partition_ids, kind="stable")
    return partition_ids[order], suffixes.take(order)


def _build_suffix_arrays(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler, n_batches: int
) -> Iterator[pa.RecordBatch]:
    """For each chunk, yield the matches found within it and its sorted suffixes, partitioned into batches."""
    for chunk in chunks:
        (data, offsets), doc_ids = (
            flatten_to_bytes(chunk["text"]),
            chunk["doc_id"].to_numpy(),
        )
        arrays, matches, last_position = [], [], -1
        for anchors in sampling.anchors(data, offsets):
            suffixes = build_records(
                sampling.dtype,
                anchors.head,
                doc_ids[anchors.text],
                anchors.position - offsets[anchors.text],
            )
            # Adjacent blocks may both emit the anchor at their boundary, so skip positions already seen.
            distinct, matched = find_matches_within(
                sampling.merge([suffixes.compress(anchors.position > last_position)])
            )
            last_position = anchors.position.max(initial=last_position)
            arrays.append(distinct)
            matches.append(matched)
        distinct, matched = find_matches_within(sampling.merge(arrays))
        yield _pack_pages(_MATCHES, np.concatenate([*matches, matched]))
        for batch_id, suffixes in runs(
            *_partition_by_key(distinct, mix(distinct["doc_id"]), n_batches)
        ):
            yield _pack_pages(batch_id, suffixes)


def _shard_suffixes(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for part, suffixes in _parts(chunk, sampling).items():
            shards, partitioned = _partition_by_key(
                suffixes, hash_heads(suffixes["head"]), n_shards
            )
            yield _pack_pages(part, partitioned, shards)


def _emit_head_bits(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler, n_cells: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for suffixes in _parts(chunk, sampling).values():
            yield pa.record_batch(
                {"bit": bit_indices(hash_heads(suffixes["head"]), n_cells)}
            )


def _filter_by_bitmap(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler, bitmap: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for part, suffixes in _parts(chunk, sampling).items():
            yield _pack_pages(
                part,
                suffixes.compress(
                    bitmap_contains(bitmap.value, hash_heads(suffixes["head"]))
                ),
            )


def _scan_and_merge(
    shard: pa.Table, sampling: SuffixSampler, compacted_ids: Sequence[int]
) -> pa.Table:
    """Match one shard of a batch against every level, then merge it with the levels in ``compacted_ids``."""
    parts = _parts(shard, sampling)
    new_suffixes, matched = find_matches_within(
        sampling.merge([parts.pop(_NEW)] if _NEW in parts else [])
    )
    levels = {
        level_id: sampling.merge([suffixes]) for level_id, suffixes in parts.items()
    }
    matches = [matched]
    for level in levels.values():
        new_suffixes, matched = find_matches_against(new_suffixes, level)
        matches.append(matched)
    merged = sampling.merge(
        [
            new_suffixes,
            *[level for level_id, level in levels.items() if level_id in compacted_ids],
        ]
    )
    return pa.Table.from_batches(
        [_pack_pages(_NEW, merged), _pack_pages(_MATCHES, np.concatenate(matches))]
    )


def _emit_match_rows(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for matches in _parts(chunk, sampling).values():
            keys = hash_heads(matches["head"])
            yield pa.record_batch(
                {"doc_id": matches["doc_id"], "offset": matches["offset"], "key": keys}
            )


@dataclass
class _IndexState:
    """Index manifest. ``levels`` holds (table, input suffix count) pairs, largest first; ``matches`` holds table names."""

    length: int
    number: int = 0
    levels: list[tuple[str, int]] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)


class SuffixIndex:
    """A suffix index persisted under ``path`` that later runs can reopen and extend. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, length: int = MIN_REPEAT_BYTES):
        self.spark = spark
        self.sampling = SuffixSampler(length)
        self._folder = Folder(spark, path)
        state_file = self._folder.last("state-*.json")
        self._state = (
            _IndexState(**json.loads(self._folder.read_text(state_file)))
            if state_file
            else _IndexState(length)
        )
        if self._state.length != length:
            raise ValueError(
                f"the index in {path} finds repeats of {self._state.length} bytes, not {length}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of suffixes inserted into each level, largest first."""
        return [size for _, size in self._state.levels]

    def _write(self, pages: DataFrame) -> str:
        table = f"pages-{uuid.uuid4().hex}"
        with releasing_shuffles(self.spark):
            pages.write.partitionBy("part").parquet(
                self._folder / table, compression="none"
            )
        return table

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_PAGE_SPARK_SCHEMA).parquet(self._folder / table)

    def _part(self, table: str, part: int, output_part: int) -> DataFrame:
        return (
            self._read(table)
            .where(col("part") == part)
            .withColumn("part", lit(output_part))
        )

    def _worth_scanning(
        self, levels: list[tuple[str, int]], batch: DataFrame, size: int
    ) -> list[DataFrame]:
        """Read the levels that aren't being compacted, prefiltered by the batch's heads if they are large enough."""
        pages = [
            self._part(table, _NEW, level_id)
            for level_id, (table, _) in enumerate(levels)
        ]
        if (
            n_suffixes := sum(level_size for _, level_size in levels)
        ) < _PREFILTER_RATIO * size:
            return pages
        bits = batch.mapInArrow(
            partial(
                _emit_head_bits,
                sampling=self.sampling,
                n_cells=bitmap_cell_count(n_suffixes),
            ),
            "bit long",
        )
        bitmap = self.spark.sparkContext.broadcast(
            collect_bitmap(bits, bitmap_cell_count(n_suffixes))
        )
        return [
            union_all(pages).mapInArrow(
                partial(_filter_by_bitmap, sampling=self.sampling, bitmap=bitmap),
                _PAGE_SPARK_SCHEMA,
            )
        ]

    def _insert(
        self, batch: DataFrame, size: int, levels: list[tuple[str, int]]
    ) -> list[tuple[str, int]]:
        """Insert a batch and return the updated levels. The last level is new, and its table also holds the matches."""
        n_shards = compute_shard_count(
            self.spark,
            size + sum(level_size for _, level_size in levels),
            SUFFIXES_PER_SHARD,
        )
        n_retained, batch_size = len(levels), size
        while (
            n_retained and levels[n_retained - 1][1].bit_length() <= size.bit_length()
        ):
            n_retained -= 1
            size += levels[n_retained][1]
        sampling = self.sampling
        compacted_ids = range(n_retained, len(levels))
        compacted_pages = [
            self._part(levels[level_id][0], _NEW, level_id)
            for level_id in compacted_ids
        ]
        pages = union_all(
            [
                batch,
                *self._worth_scanning(levels[:n_retained], batch, batch_size),
                *compacted_pages,
            ]
        )
        sharded_pages = pages.mapInArrow(
            partial(_shard_suffixes, sampling=sampling, n_shards=n_shards),
            _PAGE_SPARK_SCHEMA,
        )
        shards = sharded_pages.groupBy("shard")
        merged = shards.applyInArrow(
            lambda shard: _scan_and_merge(shard, sampling, compacted_ids),
            sharded_pages.schema,
        )
        return [*levels[:n_retained], (self._write(merged), size)]

    def add(self, docs: DataFrame, n_batches: int = 1) -> None:
        """Index new documents in ``n_batches`` batches, reading them once. A failed call leaves the index unchanged."""
        build_arrays = partial(
            _build_suffix_arrays, sampling=self.sampling, n_batches=n_batches
        )
        staging_table = self._write(
            get_keyed_texts(docs)
            .drop("text_hash")
            .mapInArrow(build_arrays, _PAGE_SPARK_SCHEMA)
        )
        batch_sizes = (
            self._read(staging_table)
            .where(col("part") != _MATCHES)
            .groupBy("part")
            .sum("size")
            .collect()
        )
        levels = self._state.levels
        written_tables = [staging_table]
        for batch_id, size in sorted(batch_sizes):
            previous_levels = levels
            levels = self._insert(
                self._part(staging_table, batch_id, _NEW), size, levels
            )
            # Delete only data written by this call. Levels from earlier calls may still have active readers.
            self._folder.remove(f"{staging_table}/part={batch_id}")
            for table, _ in previous_levels[len(levels) - 1 :]:
                if table in written_tables:
                    self._folder.remove(f"{table}/part={_NEW}")
            written_tables.append(levels[-1][0])
        state = _IndexState(
            self._state.length,
            self._state.number + 1,
            levels,
            self._state.matches + written_tables,
        )
        self._folder.create_text(
            f"state-{state.number:08d}.json", json.dumps(asdict(state))
        )
        self._state = state

    def matches(self) -> DataFrame:
        """Return ``doc_id``, ``offset`` and head hash (``key``), with at least one row per document and repeated head."""
        empty_df = create_empty_df(self.spark, _PAGE_SPARK_SCHEMA)
        pages = union_all(
            [
                empty_df,
                *[
                    self._part(table, _MATCHES, _MATCHES)
                    for table in self._state.matches
                ],
            ]
        )
        return pages.mapInArrow(
            partial(_emit_match_rows, sampling=self.sampling),
            "doc_id long, offset int, key long",
        )
