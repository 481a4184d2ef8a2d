"""Sparse suffix arrays: sample, sort, scan and merge suffixes within a task.

Only long repeats matter, so a small sample of suffixes is enough. Each window of ``length`` bytes selects one position,
its *anchor* (a minimizer), based only on its own bytes. Equal windows select the same anchor, and adjacent windows
usually share one: about 85 windows per anchor at a length of 200 bytes. The arrays hold the suffixes that start at
anchors, sorted by a fixed-length prefix, the *head*. A head lies within every window that selected it, so every repeat
contains a repeated head.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyward.llm.arrays import HASH_MULTIPLIER, mix, run_offsets

_BLOCK_WINDOWS = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Parallel arrays of each anchor's text index, head, position, and the byte range of the windows that selected it."""

    text: np.ndarray
    head: np.ndarray
    position: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass(frozen=True)
class SuffixSampler:
    """Samples the suffixes needed to find every repeat of ``length`` bytes."""

    length: int

    def __post_init__(self):
        if not 16 <= self.length <= _BLOCK_WINDOWS:
            raise ValueError(
                f"the length of a repeat must lie between 16 and {_BLOCK_WINDOWS} bytes"
            )

    @property
    def head_bytes(self) -> int:
        return min(32, self.length // 16 * 8)

    @property
    def dtype(self) -> np.dtype:
        """The structured dtype of a suffix array entry."""
        return np.dtype(
            [("head", f"S{self.head_bytes}"), ("doc_id", "<i8"), ("offset", "<i4")]
        )

    def _choices(self, block: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the leftmost position whose next eight bytes have the lowest hash."""
        n_heads = len(block) - self.head_bytes + 1
        heads_per_window = self.length - self.head_bytes + 1
        ranks = np.ndarray(n_heads, "<u8", block, strides=(1,)) * HASH_MULTIPLIER
        ranks &= ~_POSITION_MASK
        ranks |= np.arange(n_heads, dtype=np.uint64)
        width = 1
        while width < heads_per_window:
            step = min(width, heads_per_window - width)
            ranks = np.minimum(ranks[:-step], ranks[step:])
            width += step
        return (ranks & _POSITION_MASK).view(np.int64)

    def anchors(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Anchors]:
        """Yield the anchors of the texts concatenated in ``data``, block by block. Windows never cross text boundaries."""
        for base in range(0, len(data) - self.length + 1, _BLOCK_WINDOWS):
            minimizers = self._choices(
                data[base : base + _BLOCK_WINDOWS + self.length - 1]
            )
            run_bounds = run_offsets(minimizers)
            positions = base + minimizers[run_bounds[:-1]]
            text_indices = np.searchsorted(offsets, positions, "right") - 1
            starts = np.maximum(base + run_bounds[:-1], offsets[text_indices])
            ends = np.minimum(
                base + run_bounds[1:] - 1 + self.length, offsets[text_indices + 1]
            )
            heads = np.ndarray(
                len(data) - self.head_bytes + 1, self.dtype["head"], data, strides=(1,)
            )
            is_valid = ends - starts >= self.length
            yield Anchors(
                text_indices[is_valid],
                heads[positions[is_valid]],
                positions[is_valid],
                starts[is_valid],
                ends[is_valid],
            )

    def merge(self, arrays: Iterable[np.ndarray]) -> np.ndarray:
        """Merge several suffix arrays into one. The stable sort detects presorted runs and only has to merge them."""
        suffixes = np.concatenate([np.empty(0, self.dtype), *arrays])
        return suffixes.take(np.argsort(suffixes["head"], kind="stable"))


def hash_heads(heads: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each head, used as the partition key for suffixes."""
    keys = np.zeros(len(heads), np.uint64)
    for word in (
        np.ascontiguousarray(heads).view("<u8").reshape(-1, heads.itemsize // 8).T
    ):
        keys = mix(keys + word)
    return keys.view(np.int64)


def find_matches_within(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a suffix array by head. Return the distinct suffixes and one match per document and repeated head."""
    offsets = run_offsets(suffixes["head"])
    sizes = np.diff(offsets)
    duplicates = suffixes.compress(np.repeat(sizes > 1, sizes))
    return suffixes.take(offsets[:-1]), duplicates.take(
        run_offsets(duplicates["head"], duplicates["doc_id"])[:-1]
    )


def find_matches_against(
    new_suffixes: np.ndarray, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-join two arrays of distinct heads. Return the unmatched new suffixes and the matches from both sides."""
    heads = np.concatenate([level["head"], new_suffixes["head"]])
    order = np.argsort(heads, kind="stable")
    sorted_heads = heads.take(order)
    match_positions = np.flatnonzero(sorted_heads[1:] == sorted_heads[:-1])
    level_indices = order[match_positions]
    new_indices = order[match_positions + 1] - len(level)
    return np.delete(new_suffixes, new_indices), np.concatenate(
        [level.take(level_indices), new_suffixes.take(new_indices)]
    )
