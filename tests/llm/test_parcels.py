from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyward.llm import arrays
from tallyward.llm.arrays import pack_records, build_records, unpack_records

RECORD_DTYPE = np.dtype([("place", "<i8"), ("key", "<i4"), ("odd", "?")])


def make_indexed_records(keys: np.ndarray) -> np.ndarray:
    return build_records(RECORD_DTYPE, np.arange(len(keys)), keys, keys % 2)


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(0, 100), max_size=8), st.integers(1, 120))
def test_pack_unpack_round_trip_preserves_order_within_batches(
    run_lengths, max_batch_size
):
    records = make_indexed_records(
        np.repeat(np.arange(len(run_lengths)), np.array(run_lengths, int))
    )
    keys, sizes, batches = pack_records(records["key"], records, max_batch_size)
    unpacked, batch_indices = unpack_records(sizes, batches, RECORD_DTYPE)
    assert (
        sorted(unpacked.tolist()) == records.tolist()
        and (unpacked["key"] == keys[batch_indices]).all()
    )
    assert (sizes <= max_batch_size).all() and (
        np.diff(unpacked["place"])[np.diff(batch_indices) == 0] == 1
    ).all()


def test_only_large_batches_are_compressed_individually(monkeypatch):
    original_compress, calls = arrays._compress, []
    monkeypatch.setattr(
        arrays,
        "_compress",
        lambda records: calls.append(len(records)) or original_compress(records),
    )
    keys = np.minimum(np.arange(100_000), 99_000)
    assert len(
        pack_records(keys, make_indexed_records(keys))[2]
    ) == 99_001 and calls == [1000]
