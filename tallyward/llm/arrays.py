"""NumPy and Arrow helpers shared by the operators' executor tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

# An odd multiplier with evenly mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Blocks with fewer records than this aren't worth the compression overhead.
_MIN_COMPRESSION_SIZE = 32


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers bijectively, so that sums and minima of the results behave like those of random numbers."""
    mixed = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift in (32, 29):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to boundary offsets: a prefix sum starting at zero."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def runs(keys: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the key and ``items`` of each run of consecutive equal ``keys``."""
    offsets = run_offsets(keys)
    for start, end in zip(offsets, offsets[1:]):
        yield int(keys[start]), items[start:end]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for every start and size pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in ``mask`` between each pair of consecutive ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    duplicate_positions = np.flatnonzero(np.diff(values[order]) == 0)
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[duplicate_positions]] = is_duplicate[
        order[duplicate_positions + 1]
    ] = True
    return is_duplicate


def _compress(records: np.ndarray) -> bytes:
    """Compress records with zstd after splitting them into byte planes, which suits sorted and small numbers."""
    planes = (
        np.ascontiguousarray(records).view(np.uint8).reshape(-1, records.itemsize).T
    )
    return zstandard.compress(planes.tobytes(), 1)


def _decompress(compressed: bytes, dtype: np.dtype) -> bytes:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return planes.T.tobytes()


def pack_records(
    keys: np.ndarray | int, records: np.ndarray, max_size: int = 1 << 30
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Serialise each run of equal ``keys`` into blocks of at most ``max_size`` records, for a shuffle or a table.

    Returns each block's key, record count and bytes. The more shards a corpus has, the fewer records a task has per
    shard. Small blocks are therefore sliced from a single buffer without a Python loop, which keeps the cost per
    record constant up to millions of shards.
    """
    keys = np.broadcast_to(keys, len(records))
    block_offsets = run_offsets(
        keys, np.arange(len(records), dtype=np.int32) // max_size
    )
    starts = block_offsets[:-1]
    sizes = np.diff(block_offsets)
    small = np.flatnonzero(sizes < _MIN_COMPRESSION_SIZE)
    large = np.flatnonzero(sizes >= _MIN_COMPRESSION_SIZE)
    byte_offsets = pa.py_buffer(sizes_to_offsets(sizes[small]) * records.itemsize)
    data = pa.py_buffer(records.take(ranges(starts[small], sizes[small])).tobytes())
    uncompressed = pa.Array.from_buffers(
        pa.large_binary(), len(small), [None, byte_offsets, data]
    ).cast(pa.binary())
    compressed = pa.array(
        [_compress(records[block_offsets[i] : block_offsets[i + 1]]) for i in large],
        pa.binary(),
    )
    order = np.concatenate([small, large])
    return (
        keys[starts[order]],
        sizes[order],
        pa.concat_arrays([uncompressed, compressed]),
    )


def unpack_records(
    sizes: np.ndarray, blocks: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialise blocks from :func:`pack_records`, returning the records in order and each record's block index."""
    payloads = blocks.to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(sizes >= _MIN_COMPRESSION_SIZE):
        payloads[i] = _decompress(payloads[i], dtype)
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(
        np.arange(len(sizes), dtype=np.int32), sizes
    )


def build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to an Arrow record batch."""
    return pa.RecordBatch.from_struct_array(pa.array(list(rows), pa.struct(schema)))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key's rows span two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
