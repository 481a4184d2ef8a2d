"""Rank all documents for each of many items by BM25, with the search turned around.

The corpus is neither indexed nor shuffled. An inverted index of the items is broadcast, each document's term counts
stream through it, and every task keeps a bounded heap per item. Only the heaps are shuffled, and merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyward.llm.arrays import rows_to_batch, sizes_to_offsets, ranges, run_offsets
from tallyward.llm.frames import stored
from tallyward.llm.words import TokenizedTexts, build_byte_class_table
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.reshape import union_all

TOP_DOCUMENTS = 20
# The two constants of BM25 as whole numbers: k1 = 1.2 and b = 0.25.
BM25_K1_TENTHS = 12
LENGTH_NORM_PERCENT = 25
MAX_INDEXED_BYTES = 4 * 1024 * 1024

_TERM_BYTE_CLASSES = build_byte_class_table(
    1, {"".join(chr(code) for code in range(128) if not chr(code).isalnum()): 0}
)
_ANY_TERM = -1
# What an item counts for beside its text, which bounds the number of heaps.
_ITEM_BYTES = 128
# Documents are scored together until they have met this many postings and items.
_STEP_CELLS = 1 << 18
# An item's heaps are first merged in this many groups, so that no task gets those of the whole cluster.
_MERGE_GROUPS = 64


class _TermCounts(NamedTuple):
    """The ``lengths`` of some documents, and how often each of them has each indexed term, by document."""

    lengths: np.ndarray
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


class _ScoringParams(NamedTuple):
    """What scores need beside term counts: the totals of the corpus, the weight of each term, and the constants."""

    n_docs: int
    n_terms: int
    weights: np.ndarray
    saturation_tenths: int
    length_percent: int

    def gains(self, found: _TermCounts) -> np.ndarray:
        """What each count adds to the score of an item that has the term once."""
        scale = self.length_percent * self.n_docs
        total = max(self.n_terms, 1)
        # In Python's integers, since the product may pass 64 bits.
        norms = (
            100
            - self.length_percent
            + np.array([scale * n // total for n in found.lengths.tolist()], np.int64)
        )
        saturated = (
            1_000_000_000
            * found.counts
            // (1000 * found.counts + self.saturation_tenths * norms[found.docs])
        )
        return self.weights[found.terms] * saturated


class _ItemIndex:
    """For each of the ``terms``, the items that have it and how often. Items are known by their position."""

    def __init__(self, items: pa.RecordBatch):
        words = TokenizedTexts(pc.ascii_lower(items["text"]), _TERM_BYTE_CLASSES)
        coded = words.spelt().dictionary_encode()
        self.item_ids = items["item_id"]
        self.terms = coded.dictionary
        postings = coded.indices.to_numpy().astype(np.int64) << 32 | words.owners
        postings, self._repeats = np.unique(postings, return_counts=True)
        self._items = postings & 0xFFFFFFFF
        self._bounds = np.searchsorted(postings >> 32, np.arange(len(self.terms) + 1))

    def count(self, texts: pa.Array) -> _TermCounts:
        words = TokenizedTexts(pc.ascii_lower(texts), _TERM_BYTE_CLASSES)
        terms = pc.index_in(words.spelt(), self.terms).fill_null(-1).to_numpy()
        known = terms >= 0
        pairs, counts = np.unique(
            words.owners[known].astype(np.int64) << 32 | terms[known],
            return_counts=True,
        )
        return _TermCounts(words.counts, pairs >> 32, pairs & 0xFFFFFFFF, counts)

    def scores(
        self, found: _TermCounts, gains: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Runs of documents, each with its table of scores by document and item."""
        n_items = len(self.item_ids)
        firsts = self._bounds[found.terms]
        sizes = self._bounds[found.terms + 1] - firsts
        by_doc = np.searchsorted(found.docs, np.arange(len(found.lengths) + 1))
        cells_before = sizes_to_offsets(sizes)[by_doc[:-1]] + n_items * np.arange(
            len(found.lengths)
        )
        steps = run_offsets(cells_before // _STEP_CELLS)
        for start, end in zip(steps, steps[1:]):
            part = slice(by_doc[start], by_doc[end])
            postings = ranges(firsts[part], sizes[part])
            cells = (
                np.repeat((found.docs[part] - start) * n_items, sizes[part])
                + self._items[postings]
            )
            table = np.zeros((end - start, n_items), np.int64)
            np.add.at(
                table.ravel(),
                cells,
                np.repeat(gains[part], sizes[part]) * self._repeats[postings],
            )
            yield slice(start, end), table


class _TopKHeaps:
    """Each item's best documents so far, the worst on top. Only scores that could displace it reach the heap."""

    def __init__(self, n_items: int, size: int):
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self._size = size
        self._worst_scores = np.zeros(n_items, np.int64)
        self._worst_ids = np.full(n_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        tied = (scores == self._worst_scores) & (doc_ids[:, None] < self._worst_ids)
        rows, items = np.nonzero((scores > self._worst_scores) | tied)
        for item, score, doc_id in zip(
            items.tolist(), scores[rows, items].tolist(), doc_ids[rows].tolist()
        ):
            heap = self._heaps[item]
            (heapq.heappush if len(heap) < self._size else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
        for item in np.unique(items).tolist():
            if len(heap := self._heaps[item]) == self._size:
                self._worst_scores[item], self._worst_ids[item] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def entries(self) -> Iterator[tuple[int, int, int]]:
        """Item, document and score."""
        return (
            (item, -negated, score)
            for item, heap in enumerate(self._heaps)
            for score, negated in heap
        )


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Per indexed term, and for any term at all, the documents that have it and its occurrences."""
    totals = np.zeros((2, len(index.value.terms) + 1), np.int64)
    for batch in batches:
        found = index.value.count(batch["text"])
        np.add.at(totals[0], found.terms, 1)
        np.add.at(totals[1], found.terms, found.counts)
        totals[:, _ANY_TERM] += np.count_nonzero(found.lengths), found.lengths.sum()
    terms = np.append(np.flatnonzero(totals[0, :_ANY_TERM]), _ANY_TERM)
    yield pa.record_batch(
        {"term": terms, "n_docs": totals[0, terms], "n_terms": totals[1, terms]}
    )


def _compute_corpus_statistics(
    texts: DataFrame, index: Broadcast, n_indexed: int
) -> tuple[int, int, np.ndarray]:
    """The first three fields of :class:`_Scoring`. One row per indexed term is collected."""
    counts = texts.mapInArrow(
        partial(_count_term_frequencies, index=index),
        "term long, n_docs long, n_terms long",
    )
    terms, *sums = (
        counts.groupBy("term").agg(F.sum("n_docs"), F.sum("n_terms")).toArrow().columns
    )
    totals = np.zeros((2, n_indexed + 1), np.int64)
    totals[:, terms.to_numpy()] = [column.to_numpy() for column in sums]
    n_docs, n_terms = totals[:, _ANY_TERM].tolist()
    weights = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for n in totals[0, :_ANY_TERM].tolist()
    ]
    return n_docs, n_terms, np.array(weights, np.int64)


def _select_partition_top_k(
    batches: Iterator[pa.RecordBatch],
    index: Broadcast,
    scoring: Broadcast,
    top: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    item_ids = index.value.item_ids.to_pylist()
    heaps = _TopKHeaps(len(item_ids), top)
    for batch in batches:
        found = index.value.count(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        for rows, scores in index.value.scores(found, scoring.value.gains(found)):
            heaps.offer(doc_ids[rows], scores)
    yield rows_to_batch(
        ((item_ids[entry[0]], *entry) for entry in heaps.entries()), schema
    )


def _search_block(
    texts: DataFrame, items: pa.RecordBatch, top: int, constants: tuple[int, int]
) -> DataFrame:
    share = texts.sparkSession.sparkContext.broadcast
    built = _ItemIndex(items)
    index = share(built)
    scoring = share(
        _ScoringParams(
            *_compute_corpus_statistics(texts.select("text"), index, len(built.terms)),
            *constants,
        )
    )
    schema = pa.schema(
        {
            "item_id": built.item_ids.type,
            "item": pa.int32(),
            "doc_id": pa.int64(),
            "score": pa.int64(),
        }
    )
    fill = partial(
        _select_partition_top_k, index=index, scoring=scoring, top=top, schema=schema
    )
    heaps = texts.dropna(subset="doc_id").mapInArrow(fill, from_arrow_schema(schema))

    order = [desc("score"), "doc_id"]
    group = pmod(F.hash("doc_id"), lit(_MERGE_GROUPS))
    merged = top_n_per_group(
        heaps.withColumn("group", group), ["item", "group"], order, top, "rank"
    )
    ranked = stored(
        top_n_per_group(merged, ["item"], order, top, "rank").select(
            "item_id", "rank", "doc_id", "score"
        )
    )
    index.destroy()
    scoring.destroy()
    return ranked


def _split_item_blocks(items: DataFrame, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The distinct items in one or more blocks, none above ``max_bytes`` unless it is a single item."""
    distinct = items.select("item_id", "text").where("text != ''").distinct()
    n_bytes = distinct.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    schema = to_arrow_schema(distinct.schema)
    block = []
    room = max_bytes
    for item in distinct.repartition(n_bytes // max_bytes + 1).toLocalIterator():
        size = len(item.text.encode()) + _ITEM_BYTES
        if block and size > room:
            yield rows_to_batch(block, schema)
            block, room = [], max_bytes
        block.append(tuple(item))
        room -= size
    yield rows_to_batch(block, schema)


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = TOP_DOCUMENTS,
    saturation_tenths: int = BM25_K1_TENTHS,
    length_percent: int = LENGTH_NORM_PERCENT,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """The ``top`` documents for each of ``items`` (``item_id``, ``text``): ``rank`` from 1, ``doc_id`` and ``score``.

    A term is a run of ASCII letters, digits and characters beyond ASCII, with A to Z in lower case. The score is BM25
    over the item's terms, repeats included, times a billion. It is worked out in whole numbers, so it doesn't depend on
    the order of additions. Only scores above 0 count, and of equal ones the smaller id comes first.

    Items are indexed ``max_indexed_bytes`` at a time, which bounds the broadcast; each block reads the corpus twice.

    Texts are read whole, however long. Null and empty ones have no terms, and such an item has no rows; nor has any
    item if either table is empty. A repeated document counts, and is ranked, each time. One without an id counts in the
    statistics but is never returned. A repeated item is ranked once, and different texts under one id, or none, each
    get their own ranking. Other columns are ignored.
    """
    if top < 1 or saturation_tenths < 0 or not 0 <= length_percent <= 100:
        raise ValueError(
            "top must be positive, saturation_tenths not negative, and length_percent a percentage"
        )
    texts = docs.select(col("doc_id").cast("long"), "text")
    constants = (saturation_tenths, length_percent)
    return union_all(
        _search_block(texts, block, top, constants)
        for block in _split_item_blocks(items, max_indexed_bytes)
    )
