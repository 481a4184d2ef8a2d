"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

The suffix index identifies repeated heads (fixed-length suffix prefixes). For each occurrence, the windows that
selected it are extracted as one *segment*, and segments with the same head are compared byte for byte. Text without a
repeated head is never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tallyward.llm.arrays import (
    rows_to_batch,
    sizes_to_offsets,
    flatten_to_bytes,
    ranges,
    duplicate_mask,
    run_offsets,
    rebatch_by_key,
)
from tallyward.llm.frames import (
    get_keyed_texts,
    get_shuffle_partitions,
    stored,
    join_document_results,
)
from tallyward.llm.suffix_arrays import SuffixSampler, hash_heads
from tallyward.llm.suffix_index import MIN_REPEAT_BYTES, SuffixIndex
from tallyward.operators.joins import null_safe_join
from tallyward.storage.scratch import create_scratch_dir

N_BATCHES = 4
# A head is a hot key if its match count exceeds the average per shuffle partition, clamped to this range.
BUCKET_SIZE_LIMITS = (256, 50_000)
_MAX_CACHED_PIECES = 100_000

_RANGE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int32(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
# ``piece`` holds the segment and ``lead`` the anchor's offset in it. A null ``piece`` marks a confirmed repeated range.
_SEGMENT_SCHEMA = pa.schema(
    [*_RANGE_SCHEMA, ("key", pa.int64()), ("lead", pa.int32()), ("piece", pa.binary())]
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_STRIPPED_TEXT_TYPE = pa.struct(
    {"spans": _SPANS_TYPE, "kept_bytes": pa.binary(), "kept_text": pa.string()}
)


class _SegmentCombiner:
    """Map-side combiner that deduplicates segments within a task, so that only the first occurrence is shuffled."""

    def __init__(self):
        self._firsts: dict[bytes, tuple | None] = {}
        self._pieces: list[tuple] = []
        self._settled: list[list] = []

    def _settle(self, doc_key: tuple, start: int, end: int) -> None:
        if (
            self._settled
            and (last := self._settled[-1])[0] == doc_key
            and last[1] <= start <= last[2]
        ):
            last[2] = max(last[2], end)
        else:
            self._settled.append([doc_key, start, end])

    def is_new(self, segment: bytes, doc_key: tuple, start: int, end: int) -> bool:
        """Record a segment and return whether it is new. If it is not, mark both occurrences as repeats."""
        if segment not in self._firsts:
            if len(self._firsts) >= _MAX_CACHED_PIECES:
                self._firsts.clear()
            self._firsts[segment] = (doc_key, start, end)
            return True
        if first_occurrence := self._firsts[segment]:
            self._settle(*first_occurrence)
            self._firsts[segment] = None
        self._settle(doc_key, start, end)
        return False

    def send(
        self,
        segment: bytes,
        doc_key: tuple,
        start: int,
        end: int,
        key: int,
        anchor_offset: int,
    ) -> None:
        if self.is_new(segment, doc_key, start, end):
            self._pieces.append((*doc_key, start, end, key, anchor_offset, segment))

    def take(self) -> pa.RecordBatch:
        rows = self._pieces + [
            (*doc_key, start, end, sum(doc_key) % 2**63, 0, None)
            for doc_key, start, end in self._settled
        ]
        self._pieces, self._settled = [], []
        return rows_to_batch(rows, _SEGMENT_SCHEMA)


def _extract_segments(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Extract the segments around matched heads. For hot keys, emit each window's 128-bit hash instead to avoid skew."""
    combiner = _SegmentCombiner()
    length = sampling.length
    for chunk in chunks:
        data, offsets = flatten_to_bytes(chunk["text"])
        doc_keys = list(
            zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
        )
        matched_keys, hot_keys = (
            set(chunk[name].flatten().to_numpy().tolist())
            for name in ("keys", "crowded_keys")
        )
        raw_bytes = data.tobytes()
        for anchors in sampling.anchors(data, offsets):
            bases = offsets[anchors.text]
            columns = (
                hash_heads(anchors.head),
                anchors.text,
                bases,
                anchors.start - bases,
                anchors.end - bases,
            )
            for key, text_idx, base, start, end, anchor_offset in np.column_stack(
                [*columns, anchors.position - anchors.start]
            ).tolist():
                if key not in matched_keys:
                    continue
                segment = raw_bytes[base + start : base + end]
                doc_key = doc_keys[text_idx]
                if key not in hot_keys:
                    combiner.send(segment, doc_key, start, end, key, anchor_offset)
                elif combiner.is_new(segment, doc_key, start, end):
                    for window_start in range(start, end - length + 1):
                        digest = xxhash.xxh3_128_digest(
                            raw_bytes[
                                base + window_start : base + window_start + length
                            ]
                        )
                        combiner.send(
                            digest,
                            doc_key,
                            window_start,
                            window_start + length,
                            int.from_bytes(digest[:7], "big"),
                            0,
                        )
            yield combiner.take()


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of bytes and return each row's rank and the longest common prefix (LCP) array, indexed by rank."""
    strings, width = np.ascontiguousarray(strings), strings.shape[1]
    order = np.argsort(strings.view(f"S{width}").ravel())
    mismatches = strings[order[1:]] != strings[order[:-1]]
    return np.argsort(order), np.concatenate(
        [[0], np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)]
    )


def _flag_shared_windows(
    segments: pa.Array,
    anchor_offsets: np.ndarray,
    n_windows: np.ndarray,
    sampling: SuffixSampler,
) -> np.ndarray:
    """Return a flat mask over the windows of distinct segments, true where another segment has the same window.

    Segments are sorted twice: by the bytes starting at the anchor, and by the reversed bytes before it. Two windows
    that start the same distance before their anchors are equal if, in both sort orders, they fall in the same run
    with a sufficiently long common prefix.
    """
    data, offsets = flatten_to_bytes(segments)
    length = sampling.length
    window_offsets = sizes_to_offsets(n_windows)
    is_shared = np.zeros(window_offsets[-1], bool)
    unhashed = np.flatnonzero(np.diff(offsets) >= length)
    if len(unhashed) < 2:
        return is_shared
    anchor_offsets = anchor_offsets[unhashed]
    n_windows = n_windows[unhashed]
    window_offsets = window_offsets[unhashed]
    windows = sliding_window_view(np.pad(data, length), length)
    anchors = offsets[unhashed] + anchor_offsets
    rank_after, lcp_after = _compute_ranks_and_lcp(windows[anchors + length])
    rank_before, lcp_before = _compute_ranks_and_lcp(windows[anchors][:, ::-1])
    for distance in range(anchor_offsets.max() + 1):
        candidates = np.flatnonzero(
            (distance <= anchor_offsets) & (anchor_offsets - distance < n_windows)
        )
        group_after = np.cumsum(lcp_after < length - distance)[rank_after[candidates]]
        group_before = np.cumsum(lcp_before < distance)[rank_before[candidates]]
        is_shared[
            window_offsets[candidates] + anchor_offsets[candidates] - distance
        ] = duplicate_mask(group_after * (len(anchor_offsets) + 1) + group_before)
    return is_shared


def _compare_segments(
    chunks: Iterator[pa.RecordBatch], sampling: SuffixSampler
) -> Iterator[pa.RecordBatch]:
    """Compare segments and yield their repeated ranges. The input must be sorted by key."""
    for chunk in rebatch_by_key(chunks, "key"):
        yield chunk.filter(chunk["piece"].is_null()).select(_RANGE_SCHEMA.names)
        rows = chunk.filter(chunk["piece"].is_valid())
        starts, ends, anchor_offsets = (
            rows[name].to_numpy() for name in ("start", "end", "lead")
        )
        n_windows = ends - starts - sampling.length + 1
        encoded = rows["piece"].dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        _, first_rows, n_copies = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        is_repeated = _flag_shared_windows(
            encoded.dictionary,
            anchor_offsets[first_rows],
            n_windows[first_rows],
            sampling,
        )
        is_repeated |= np.repeat(n_copies > 1, n_windows[first_rows])

        is_repeated = is_repeated[
            ranges(sizes_to_offsets(n_windows[first_rows])[segment_ids], n_windows)
        ]
        window_rows = np.repeat(np.arange(len(rows), dtype=np.int32), n_windows)
        run_bounds = run_offsets(window_rows, is_repeated)
        is_repeated_run = is_repeated[run_bounds[:-1]]
        run_starts = run_bounds[:-1][is_repeated_run]
        run_ends = run_bounds[1:][is_repeated_run]
        run_rows = window_rows[run_starts]
        shift = (starts - sizes_to_offsets(n_windows)[:-1])[run_rows]
        endpoints = (run_starts + shift).astype(np.int32), (
            run_ends - 1 + shift + sampling.length
        ).astype(np.int32)
        yield pa.record_batch(
            [
                rows["doc_id"].take(run_rows),
                rows["text_hash"].take(run_rows),
                *endpoints,
            ],
            schema=_RANGE_SCHEMA,
        )


def _find_repeated_ranges(
    docs: DataFrame, index: SuffixIndex, crowd_limits: tuple[int, int]
) -> DataFrame:
    """Return the repeated byte ``ranges`` of each text that has any. Ranges are unsorted and may overlap."""
    matches = stored(index.matches().drop("offset"))
    skew_threshold = int(
        np.clip(
            matches.count() // get_shuffle_partitions(docs.sparkSession), *crowd_limits
        )
    )
    hot_keys = stored(
        matches.groupBy("key").count().where(col("count") > skew_threshold)
    )
    keys_by_doc = (
        null_safe_join(matches, hot_keys, ["key"])
        .groupBy("doc_id")
        .agg(
            collect_set("key").alias("keys"),
            collect_set(when(col("count").isNotNull(), col("key"))).alias(
                "crowded_keys"
            ),
        )
    )
    extract, compare = (
        partial(step, sampling=index.sampling)
        for step in (_extract_segments, _compare_segments)
    )
    segments = (
        get_keyed_texts(docs)
        .join(keys_by_doc, "doc_id")
        .mapInArrow(extract, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    repeats = (
        segments.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, from_arrow_schema(_RANGE_SCHEMA))
    )
    return stored(
        repeats.groupBy("doc_id", "text_hash").agg(
            collect_set(struct("start", "end")).alias("ranges")
        )
    )


def _strip_ranges(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge each text's ranges into maximal spans and remove those spans from the text."""
    (data, offsets), flat_ranges = flatten_to_bytes(texts), covered.flatten()
    intervals = list(
        zip(*[flat_ranges.field(name).to_numpy().tolist() for name in ("start", "end")])
    )
    interval_offsets = sizes_to_offsets(covered.value_lengths().fill_null(0).to_numpy())
    rows = []
    for i in range(len(texts)):
        text, spans = data[offsets[i] : offsets[i + 1]].tobytes(), []
        for start, end in sorted(
            intervals[interval_offsets[i] : interval_offsets[i + 1]]
        ):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(spans[-1][1], end))
            else:
                spans.append((start, end))
        boundaries = [0, *[endpoint for span in spans for endpoint in span], len(text)]
        kept_parts = [
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        rows.append(
            (
                spans,
                b"".join(kept_parts),
                "".join(part.decode(errors="ignore") for part in kept_parts),
            )
        )
    return pa.array(rows, _STRIPPED_TEXT_TYPE)


def remove_indexed_repeats(
    docs: DataFrame,
    index: SuffixIndex,
    crowd_limits: tuple[int, int] = BUCKET_SIZE_LIMITS,
) -> DataFrame:
    """Like :func:`remove_repeats`, but for documents that have all been added to ``index`` already."""
    # Marked nondeterministic only to stop Spark from evaluating the UDF a second time for a downstream filter.
    strip_udf = arrow_udf(
        _strip_ranges, from_arrow_type(_STRIPPED_TEXT_TYPE)
    ).asNondeterministic()
    ranges_df = _find_repeated_ranges(docs, index, crowd_limits)
    stripped = col("spans")
    joined_df = join_document_results(
        docs, ranges_df, lambda results: {"spans": strip_udf("text", results["ranges"])}
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    size_columns = {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - octet_length(stripped["kept_bytes"]),
    }
    return joined_df.withColumns(
        {
            **size_columns,
            **{field.name: stripped[field.name] for field in _STRIPPED_TEXT_TYPE},
        }
    )


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, n_batches: int = N_BATCHES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once, within a text or across texts.

    All occurrences are removed, including overlapping ones, and the result doesn't depend on ``n_batches``. Adds:

    - ``n_bytes`` and ``n_removed``: the original and removed sizes in UTF-8 bytes;
    - ``spans``: the maximal removed ranges as byte offsets, end exclusive;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining text, without any characters that were split at a span boundary.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. A long text is searched in full by a
    single task. Duplicate rows count as repeats of each other, and rows with null or duplicate IDs are processed
    normally. Other columns pass through unless their names collide with those above. Empty input gives empty output.
    """
    index = SuffixIndex(
        docs.sparkSession, create_scratch_dir(docs.sparkSession), length
    )
    index.add(docs, n_batches)
    return remove_indexed_repeats(docs, index)
