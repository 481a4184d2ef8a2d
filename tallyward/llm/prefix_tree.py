"""A trie of sorted token sets for batched set-similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

# Maximum number of cells in the token-by-probe weight matrix, which determines the probe batch size.
_MAX_CELLS = 1 << 22


class TokenSet(NamedTuple):
    """Sorted tokens and their weights. ``size`` also includes the elements that are unique to this set."""

    size: int
    tokens: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A trie node with its incoming edge's tokens, and the minimum set size and maximum suffix weight of its subtree."""

    tokens: np.ndarray
    least_size: int
    most_beyond: int = 0
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class PrefixTree:
    """A radix tree of token sets: common prefixes are shared, and non-branching paths are compressed into one edge."""

    def __init__(self, sets: Sequence[TokenSet]):
        self._sizes = [token_set.size for token_set in sets]
        self._tokens, first_indices = np.unique(
            np.concatenate([token_set.tokens for token_set in sets]), return_index=True
        )
        self._weights = np.concatenate([token_set.weights for token_set in sets])[
            first_indices
        ]
        self._root = _Node(np.empty(0, np.int64), 0)
        for set_id, token_set in enumerate(sets):
            self._insert(set_id, np.searchsorted(self._tokens, token_set.tokens))

    def _insert(self, set_id: int, path: np.ndarray) -> None:
        node, size = self._root, self._sizes[set_id]
        while len(path):
            child = node.children.setdefault(path[0], _Node(path, size))
            min_len = min(len(path), len(child.tokens))
            prefix_len = np.append(
                path[:min_len] != child.tokens[:min_len], True
            ).argmax()
            if prefix_len < len(child.tokens):
                suffix_node, suffix_node.tokens = child, child.tokens[prefix_len:]
                suffix_weight = (
                    suffix_node.most_beyond + self._weights[suffix_node.tokens].sum()
                )
                child = _Node(
                    path[:prefix_len],
                    suffix_node.least_size,
                    suffix_weight,
                    {suffix_node.tokens[0]: suffix_node},
                )
                node.children[path[0]] = child
            node, path = child, path[prefix_len:]
            node.least_size = min(node.least_size, size)
            node.most_beyond = max(node.most_beyond, self._weights[path].sum())
        node.ending.append(set_id)

    def similar(
        self, probes: Sequence[TokenSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (set index, probe indices, overlaps) for matches with Jaccard similarity of at least ``percent``."""
        batch_size = max(_MAX_CELLS // len(self._tokens), 1)
        for start in range(0, len(probes), batch_size):
            for set_id, probe_indices, overlaps in self._walk(
                probes[start : start + batch_size], percent
            ):
                yield set_id, start + probe_indices, overlaps

    def _walk(
        self, probes: Sequence[TokenSet], percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the tree for a batch of probes, computing each edge's overlap once for all sets below it.

        A subtree is pruned for a probe when the upper bound on their overlap misses the threshold even for the
        smallest set in that subtree.
        """
        probe_weights = np.zeros((len(self._tokens) + 1, len(probes)), np.int32)
        for column, probe in enumerate(probes):
            rows = np.searchsorted(self._tokens[:-1], probe.tokens)
            is_indexed = self._tokens[rows] == probe.tokens
            probe_weights[rows[is_indexed], column] = probe.weights[is_indexed]
        suffix_weights = np.cumsum(probe_weights[::-1], axis=0, dtype=np.int32)[::-1]
        sizes = np.array([probe.size for probe in probes])

        def meets_threshold(
            overlaps: np.ndarray, active: np.ndarray, size: int
        ) -> np.ndarray:
            return 100 * overlaps >= percent * (sizes[active] + size - overlaps)

        all_probes = np.arange(len(probes))
        zero_overlaps = np.zeros(len(probes), np.int64)
        stack = [
            (child, all_probes, zero_overlaps) for child in self._root.children.values()
        ]
        while stack:
            node, active, overlaps = stack.pop()
            overlaps = overlaps + probe_weights[node.tokens[:, None], active].sum(
                axis=0
            )
            upper_bounds = overlaps + np.minimum(
                suffix_weights[node.tokens[-1] + 1, active], node.most_beyond
            )
            is_candidate = meets_threshold(upper_bounds, active, node.least_size)
            if is_candidate.any():
                active, overlaps = active[is_candidate], overlaps[is_candidate]
                for set_id in node.ending:
                    if (
                        is_match := meets_threshold(
                            overlaps, active, self._sizes[set_id]
                        )
                    ).any():
                        yield set_id, active[is_match], overlaps[is_match]
                stack += [(child, active, overlaps) for child in node.children.values()]
