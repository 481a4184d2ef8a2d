"""Task-local BPE tokenizer built from merge ranks: pre-tokenize text, encode pieces, and decode token IDs."""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterable, Sequence
from functools import cache, cached_property, lru_cache
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tallyward.llm.arrays import sizes_to_offsets

MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_LENGTH = 40
# Truncating a text changes at most this many of its trailing pieces.
_UNSTABLE_TAIL_PIECES = 3
# If two chunks share no boundary in their overlap, the first scan is extended by this many pieces at a time.
_RESYNC_PIECES = 256
_UNASSIGNED_CODE_POINT = 0xFFFF


def parse_ranks(listing: bytes) -> dict[bytes, int]:
    """Parse ``<base64 token> <rank>`` lines into a token-to-rank mapping. The rank is also the token ID."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, listing.splitlines()))
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    return ranks


def split_by_sizes(text: str, sizes: Iterable[int]) -> list[str]:
    """Split the text into consecutive pieces with the given character lengths."""
    return [text[start:end] for start, end in pairwise(accumulate(sizes, initial=0))]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.astype("<u4").tobytes().decode("utf-32-le", "ignore")


@cache
def _unsupported_character_mask() -> np.ndarray:
    """Flag code points that are letters, marks or numbers in ``regex`` but not in tiktoken's older Unicode tables."""
    all_chars = _from_code_points(np.arange(sys.maxunicode + 1))
    pattern = r"[\p{L}\p{M}\p{N}]{1,8}"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    matched_chars = "".join(regex.findall(pattern, all_chars))
    unsupported = np.zeros(sys.maxunicode + 1, bool)
    unsupported[_to_code_points(matched_chars)] = True
    unsupported[
        _to_code_points(bytes(probe.encode_ordinary(matched_chars)).decode())
    ] = False
    return unsupported


def _mask_unsupported_characters(text: str) -> str:
    """Replace each character that is too new for tiktoken with an unassigned code point."""
    if not text.isascii():
        code_points = _to_code_points(text)
        if (unsupported := _unsupported_character_mask()[code_points]).any():
            return _from_code_points(
                np.where(unsupported, _UNASSIGNED_CODE_POINT, code_points)
            )
    return text


class PreTokenizer:
    """Splits text into pieces using a regex that matches every character and has no lookbehind.

    Two scans that reach the same boundary are therefore identical from that point on, regardless of where they started.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups or regex.search(
            r"\(\?<[=!]|\\[bBA]|(?<![\[\\])\^", pattern
        ):
            raise ValueError(
                "the split pattern may neither capture groups nor look behind"
            )

    def pieces(self, text: str) -> list[str]:
        masked_text = _mask_unsupported_characters(text)
        pieces = self._pattern.findall(masked_text, concurrent=False)
        if sum(map(len, pieces)) != len(text):
            raise ValueError(
                "the split pattern skips characters, which could not be decoded again"
            )
        return pieces if masked_text is text else split_by_sizes(text, map(len, pieces))

    def settled_sizes(self, chunk: str, is_last: bool) -> list[int]:
        """Return the lengths of a chunk's pieces, excluding trailing pieces that subsequent text could change."""
        return list(map(len, self.pieces(chunk)))[
            : None if is_last else -_UNSTABLE_TAIL_PIECES
        ]

    def stitch(self, text: str, scans: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the stable boundaries found in each chunk into the piece boundaries of the full text.

        The first scan is known to be correct, and the merge switches to the next scan at their first common boundary.
        If their overlap has none, the current scan is extended until it aligns with the next scan or passes its end.
        """
        finalized = []
        current = scans[0]
        masked_text = _mask_unsupported_characters(text)
        for scan in scans[1:]:
            while (
                not len(common := np.intersect1d(current, scan, assume_unique=True))
                and current[-1] < scan[-1]
            ):
                finalized.append(current)
                next_matches = islice(
                    self._pattern.finditer(masked_text, int(current[-1])),
                    _RESYNC_PIECES,
                )
                current = np.array([match.end() for match in next_matches])
            if len(common):
                finalized.append(current[current < common[0]])
                current = scan[scan >= common[0]]
        return np.concatenate([*finalized, current])


class _PieceCache(dict):
    """Caches packed token IDs by piece. Evicts the newer half when full, since common pieces tend to appear early."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._merge = tiktoken.Encoding(
            "", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, piece: str) -> bytes:
        packed_ids = array("i", self._merge(piece)).tobytes()
        if len(self) >= MAX_CACHED_PIECES:
            for _ in range(MAX_CACHED_PIECES // 2):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed_ids
        return packed_ids


class RankCodec:
    """BPE encoder and decoder built from the contents of a ranks file."""

    def __init__(self, listing: bytes):
        self._ranks = parse_ranks(listing)
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        # Append an empty sentinel token that unknown IDs decode to.
        self._tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    @cached_property
    def _cache(self) -> _PieceCache:
        return _PieceCache(self._ranks)

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """Encode each piece independently and return the concatenated token IDs."""
        return np.frombuffer(b"".join(map(self._cache.__getitem__, pieces)), np.int32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs into the concatenated bytes of its tokens."""
        ids = id_lists.flatten().fill_null(-1).to_numpy().astype(np.uint64)
        tokens = self._tokens.take(np.minimum(ids, np.uint64(len(self._tokens) - 1)))
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


@lru_cache(maxsize=1)
def rank_codec_for(listing: bytes) -> RankCodec:
    """Return the process-wide codec, so that its piece cache is reused across tasks."""
    return RankCodec(listing)
