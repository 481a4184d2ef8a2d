"""Brute-force reference implementations of the exact operators."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

_WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_word_stats(text: str | None) -> dict[str, int]:
    text = text or ""
    words = _WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if _WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def find_repeated_spans(
    texts: list[str | None], length: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[i : i + length]
        for encoded in encoded_texts
        for i in range(len(encoded) - length + 1)
    )
    spans = []
    for encoded in encoded_texts:
        mask = bytearray(len(encoded))
        for i in range(len(encoded) - length + 1):
            if counts[encoded[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    encoded = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del encoded[start:end]
    return bytes(encoded)


def build_shingle_set(text: str | None, size: int = 5) -> frozenset[tuple[str, ...]]:
    words = _WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_pct: int = 80
) -> dict[tuple[int, int], tuple[int, int]]:
    """Return the intersection and union sizes for each index pair that meets the Jaccard similarity threshold."""
    pairs = {}
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        intersection_size = len(left & right)
        if intersection_size and 100 * intersection_size >= threshold_pct * (
            union_size := len(left) + len(right) - intersection_size
        ):
            pairs[i, j] = intersection_size, union_size
    return pairs


def component_ids(n_nodes: int, edges) -> list[int]:
    parents = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted([find_root(src), find_root(dst)])
        parents[high] = low
    return [find_root(node) for node in range(n_nodes)]


def split_documents(tokens: list[int], separator: int) -> list[tuple[int, int, bool]]:
    """Return each document's start offset, length and whether it is followed by a separator."""
    documents, start = [], 0
    for i, token in enumerate(tokens):
        if token == separator:
            documents.append((start, i - start, True))
            start = i + 1
    return documents + [(start, len(tokens) - start, False)] * (start < len(tokens))


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rank_documents(
    docs: list[tuple], queries: list[tuple], top: int = 20
) -> list[tuple]:
    """Rank documents by BM25, returning (query id, rank, document id, score) rows. Both inputs are (id, text) pairs."""

    def tokenise(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(text)
        )

    doc_tfs = [
        (doc_id, Counter(tokenise(text))) for doc_id, text in docs if tokenise(text)
    ]
    doc_freqs = Counter(term for _, tf in doc_tfs for term in tf)
    total_terms = sum(tf.total() for _, tf in doc_tfs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(doc_tfs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }

    def compute_bm25(query_terms: list[str], tf: Counter) -> int:
        length_norm = 75 + 25 * tf.total() * len(doc_tfs) // total_terms
        return sum(
            idf[term] * (10**9 * tf[term] // (1000 * tf[term] + 12 * length_norm))
            for term in query_terms
            if term in tf
        )

    rows = []
    for query_id, text in dict.fromkeys(queries):
        query_terms = tokenise(text)
        scores = sorted(
            (-compute_bm25(query_terms, tf), doc_id)
            for doc_id, tf in doc_tfs
            if doc_id is not None
        )
        rows += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(scores[:top], 1)
            if neg_score
        ]
    return rows


def collocations(
    docs: list[tuple], top: int, min_count: int, max_words: int = 5
) -> list[tuple]:
    """Return the top collocations per language from (language, text) pairs.

    Each row is (language, rank, phrase, phrase count, left count, right count, total word count, score).
    """
    counts_by_lang: dict[str, Counter] = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", _ascii_lower(text)):
            counts_by_lang["und" if lang is None else lang].update(
                _extract_ngrams(tuple(re.findall(r"[^\x20\x09]+", segment)), max_words)
            )
    rows = []
    for lang, counts in sorted(counts_by_lang.items()):
        total_words = sum(freq for phrase, freq in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= min_count
        }
        subsumed = {
            ngram
            for phrase in candidates
            for ngram in _extract_ngrams(phrase, len(phrase) - 1)
            if counts[phrase] >= counts[ngram]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            scores = [
                1000 * counts[phrase] * total_words // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *split_counts[scores.index(min(scores))],
                    total_words,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], 1)]
    return rows


def _extract_ngrams(words: tuple, max_size: int) -> list[tuple]:
    return [
        words[i : i + size]
        for size in range(1, max_size + 1)
        for i in range(len(words) - size + 1)
    ]
