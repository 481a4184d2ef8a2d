"""Executor-side byte-level BPE codec: encode text, decode token ids, and merge two encodings exactly."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyward.llm.arrays import sizes_to_offsets

CACHED_WORDS = 300_000
_MAX_CACHED_WORD_LENGTH = 40
_FIRST_WINDOW_TOKENS = 64

# Regex character classes for Unicode whitespace and Latin letters.
_WHITESPACE_CHARS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LATIN_CHARS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
# Split only where the pre-tokenizer always does: before whitespace, and between a Latin word and a period or comma.
_WORD_PATTERN = re.compile(
    f" ?[{_LATIN_CHARS}]+(?=[ .,])|[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_LATIN_WORD_PATTERN = re.compile(f" ?[{_LATIN_CHARS}]+")


def _build_byte_alphabet() -> str:
    """Map each byte to its vocabulary character: itself if visible, else the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    )


_ALPHABET = _build_byte_alphabet()


def validate_tokenizer(spec: dict) -> None:
    """Raise ``ValueError`` unless the tokenizer is lossless BPE with the standard byte-level pre-tokenizer."""
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = (
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or model.get("end_of_word_suffix")
    )
    is_standard_bpe = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and not model.get("ignore_merges")
    )
    special_tokens_supported = all(
        re.fullmatch(r"<[\w|/]+>", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in spec["added_tokens"]
    )
    if (
        not (is_byte_level and is_standard_bpe and special_tokens_supported)
        or modifies_text
    ):
        raise ValueError(
            "a byte-level BPE tokenizer without normalisation or prefix space is needed"
        )


class _WordCache(dict):
    """Cache of packed token ids by word. Evicts the newer half when full, since frequent words tend to appear early."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        if _LATIN_WORD_PATTERN.fullmatch(word):
            ids = [
                token.id
                for token in self._merge(
                    word.encode().decode("latin-1").translate(_ALPHABET)
                )
            ]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        packed = array("i", ids).tobytes()
        if len(self) >= CACHED_WORDS:
            for _ in range(CACHED_WORDS // 2):
                self.popitem()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed
        return packed


class Codec:
    """A BPE encoder and decoder built from a tokenizer's JSON definition string."""

    def __init__(self, definition: str):
        self._definition = definition
        spec = json.loads(definition)
        char_to_byte = {ord(char): byte for byte, char in enumerate(_ALPHABET)}
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
        }
        special_tokens = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        bytes_by_id |= special_tokens
        # The extra empty piece at the end is the placeholder for unknown ids.
        self._pieces = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._piece_array = pa.array(self._pieces, pa.binary())
        self._sizes = np.array([len(piece) for piece in self._pieces])
        # A word boundary depends on at most four characters on either side, or on a special token.
        self._margin = 16 + max(map(len, special_tokens.values()), default=0)

    @cached_property
    def _words(self) -> _WordCache:
        return _WordCache(self._definition)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(
            b"".join(map(self._words.__getitem__, _WORD_PATTERN.findall(text))),
            np.int32,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        unknown_id = len(self._pieces) - 1
        ids = np.minimum(
            id_lists.flatten().fill_null(unknown_id).to_numpy().astype(np.uint64),
            np.uint64(unknown_id),
        )
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._piece_array.take(ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _continues_character(self, token_id: int) -> bool:
        return self._pieces[token_id][0] & 0xC0 == 0x80

    def _agreement(
        self, side_offsets: np.ndarray, window: np.ndarray
    ) -> tuple[int, int] | None:
        """Find a splice point, given the token byte offsets of one side and of the re-encoded window.

        Returns the index in each of the first shared token that is at least ``_margin`` bytes from both ends of the
        side, or None if there is no such token.
        """
        common, side_idx, window_idx = np.intersect1d(
            side_offsets, window, assume_unique=True, return_indices=True
        )
        is_interior = (common[:-1] >= side_offsets[0] + self._margin) & (
            common[1:] <= side_offsets[-1] - self._margin
        )
        shared = np.flatnonzero(
            is_interior & (np.diff(side_idx) == 1) & (np.diff(window_idx) == 1)
        )
        return (side_idx[shared[0]], window_idx[shared[0]]) if len(shared) else None

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two adjacent texts into the encoding of their concatenation.

        A window around the boundary is re-encoded, and doubled until it shares a token with each side or covers that
        whole side. Splicing at shared tokens is exact: a sequence is the BPE encoding of its text if every adjacent
        token pair within a word is the encoding of its own text, and each such pair here comes from one valid encoding.
        """
        window_radius = _FIRST_WINDOW_TOKENS
        while True:
            start = max(len(left) - window_radius, 0)
            end = min(window_radius, len(right))
            while start and self._continues_character(left[start]):
                start -= 1
            while end < len(right) and self._continues_character(right[end]):
                end += 1
            old_ids = np.concatenate([left[start:], right[:end]])
            new_ids = self.encode(
                b"".join(map(self._pieces.__getitem__, old_ids.tolist())).decode()
            )
            old_offsets = sizes_to_offsets(self._sizes[old_ids])
            new_offsets = sizes_to_offsets(self._sizes[new_ids])
            n_left = len(left) - start
            left_splice = (
                self._agreement(old_offsets[: n_left + 1], new_offsets)
                if start
                else (0, 0)
            )
            right_splice = (
                self._agreement(old_offsets[n_left:], new_offsets)
                if end < len(right)
                else (end, len(new_ids))
            )
            if left_splice and right_splice:
                return np.concatenate(
                    [
                        left[: start + left_splice[0]],
                        new_ids[left_splice[1] : right_splice[1]],
                        right[right_splice[0] :],
                    ]
                )
            window_radius *= 2

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Recursively merge the encodings of consecutive chunks of a text."""
        if len(leaves) == 1:
            return leaves[0]
        mid = len(leaves) // 2
        return self.join(self.concatenate(leaves[:mid]), self.concatenate(leaves[mid:]))


@lru_cache(maxsize=1)
def codec_for(definition: str) -> Codec:
    """Return the per-process cached codec, so that its word cache is reused across tasks."""
    return Codec(definition)
