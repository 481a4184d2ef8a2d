"""Vectorised word tokenization and hashing for batches of texts, without allocating a Python string per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyward.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    count_per_segment,
    flatten_to_bytes,
    mix,
    duplicate_mask,
    run_offsets,
)

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18
_LONG_WORD_BYTES = 64
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(default: int, classes: dict[str, int]) -> bytes:
    """Build a lookup table mapping the given ASCII characters to their class, and all other bytes to ``default``."""
    class_by_byte = {
        ord(char): byte_class for chars, byte_class in classes.items() for char in chars
    }
    return bytes(class_by_byte.get(byte, default) for byte in range(256))


# Tokenization modes: a word is a run of bytes with the same non-zero class.
SPLIT_ON_WHITESPACE = build_byte_class_table(1, {string.whitespace: 0})
SPLIT_PUNCTUATION = build_byte_class_table(
    1, {string.whitespace: 0, string.punctuation: 2}
)
DROP_PUNCTUATION = build_byte_class_table(
    1, {string.whitespace + string.punctuation: 0}
)


class TokenizedTexts:
    """The words of an array of texts, in order. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array, class_table: bytes = SPLIT_ON_WHITESPACE):
        data, self.byte_bounds = flatten_to_bytes(texts)
        self.data = data.tobytes()
        byte_classes = self.classes(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.byte_bounds] = True
        self._in_word = byte_classes != 0
        self.starts = np.flatnonzero(is_boundary[:-1] & self._in_word)
        self.ends = np.flatnonzero(is_boundary[1:] & self._in_word) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def classes(self, table: bytes) -> np.ndarray:
        """Return the class of every byte."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that a 0/1 lookup table maps to 1."""
        return count_per_segment(self.classes(table).view(bool), self.byte_bounds)

    def spelt(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._in_word]
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_string(), len(self.starts), buffers).cast(
            pa.string()
        )

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, computed eight bytes at a time."""
        uint64_windows = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        sizes = self.ends - self.starts
        hashes = mix(
            sizes.astype(np.uint64) * HASH_MULTIPLIER
            + (uint64_windows[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = (
                uint64_windows[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(sizes[pending] - offset, 8)]
            )
            hashes[pending] = mix(hashes[pending] + chunks)
            pending = pending[sizes[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram of ``size`` words within a text."""
        count = max(len(self.starts) - size + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, size):
            hashes = hashes * HASH_MULTIPLIER + self.hashes[offset : offset + count]
        ngram_starts = np.flatnonzero(self.owners[:count] == self.owners[size - 1 :])
        return ngram_starts, hashes[ngram_starts]

    def count_repeated(self, size: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of ``size`` words that is duplicated within that text."""
        ngram_starts, hashes = self.grams(size)
        duplicate_starts = ngram_starts[
            duplicate_mask(
                hashes + mix(np.arange(len(self.counts)))[self.owners[ngram_starts]]
            )
        ]
        covered = np.zeros(len(self.starts), bool)
        for offset in range(size):
            covered[duplicate_starts + offset] = True
        return count_per_segment(covered, self.bounds)


def iter_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``n_bytes`` without splitting any text. An empty array yields one empty slice."""
    offsets = (
        run_offsets(flatten_to_bytes(texts)[1][:-1] // n_bytes)
        if len(texts)
        else [0, 0]
    )
    for start, end in zip(offsets, offsets[1:]):
        yield texts[start:end]


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one slice at a time."""

    @arrow_udf(result_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(text_slice) for text_slice in iter_slices(texts)])

    return process_batch("text")
