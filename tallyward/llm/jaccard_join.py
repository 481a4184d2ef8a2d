"""Exact Jaccard similarity self-join over word shingles, using prefix trees.

Identical sets are deduplicated into a *class*, identified by its smallest id. Classes are compared within buckets
(the ``home`` column; see ``shingle_sets``). A large bucket is salted into blocks, and a task holds at most two blocks,
called a *tile*: one is indexed in a prefix tree and the other probes it. Skewed buckets that would need many tiles are
split first (see ``crowds``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.llm.arrays import rows_to_batch
from tallyward.llm.components import find_connected_components
from tallyward.llm.crowds import split_skewed_buckets
from tallyward.llm.frames import stored
from tallyward.llm.prefix_tree import PrefixTree, TokenSet
from tallyward.llm.shingle_sets import build_ordered_sets
from tallyward.operators.joins import null_safe_join

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_SETS = 256
# A set with more tokens than this counts as several sets towards the block size.
_TOKENS_PER_PLACE = 4096
_PAIR_SCHEMA = pa.schema(
    {
        "left_id": pa.int64(),
        "right_id": pa.int64(),
        "n_common": pa.int64(),
        "n_union": pa.int64(),
    }
)
_STAR_EDGE_SCHEMA = pa.schema(
    {"home": pa.int64(), "doc_id": pa.int64(), "root": pa.int64(), "stray": pa.bool_()}
)


def _find_tile_matches(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each indexed row of a tile with its matching probe rows and their intersection sizes."""
    sets = list(
        map(
            TokenSet,
            *[tile[name].to_numpy() for name in ("n_shingles", "tokens", "weights")],
        )
    )
    tree_rows, probe_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("in_tree", "probing")
    )
    if len(tree_rows):
        tree = PrefixTree([sets[row] for row in tree_rows])
        for tree_index, probe_indices, overlaps in tree.similar(
            [sets[row] for row in probe_rows], percent
        ):
            yield tree_rows[tree_index], probe_rows[probe_indices], overlaps


def _compute_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    ids = tile["doc_id"].to_pylist()
    sizes = tile["n_shingles"].to_pylist()
    pairs = {
        (*sorted([ids[row], ids[match]]), overlap, sizes[row] + sizes[match] - overlap)
        for row, matches, overlaps in _find_tile_matches(tile, percent)
        for match, overlap in zip(matches.tolist(), overlaps.tolist())
        if ids[row] != ids[match]
    }
    return pa.table(rows_to_batch(pairs, _PAIR_SCHEMA))


def _compute_star_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Reduce a tile's matches to one edge per class, pointing to the smallest id reachable within the tile."""
    ids = tile["doc_id"].to_numpy()
    roots = ids.copy()
    for row, matches, _ in _find_tile_matches(tile, percent):
        if (roots[matches] != roots[row]).any():
            roots_to_merge = np.append(roots[matches], roots[row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    reaches_pivot = (roots[:, None] == roots[ids == tile["pivot"].to_numpy()]).any(
        axis=1
    )
    return pa.table(
        [tile["home"], ids, roots, ~reaches_pivot & (tile["n_blocks"].to_numpy() > 1)],
        schema=_STAR_EDGE_SCHEMA,
    )


def _hash_block_id(count_column: str) -> Column:
    return pmod(xxhash64("doc_id"), col(count_column))


def _block_range(first: Column | int, last: Column) -> Column:
    return sequence(lit(first).cast("long"), last)


def _assign_to_tiles(
    members: DataFrame,
    probe_blocks: Column,
    tree_blocks: Column,
    probing: bool,
    in_tree: bool,
) -> DataFrame:
    """Replicate each bucket member to the tile of every given probe block and tree block combination."""
    assignments = members.withColumn("probe_block", explode(probe_blocks)).withColumn(
        "tree_block", explode(tree_blocks)
    )
    role_flags = lit(probing).alias("probing"), lit(in_tree).alias("in_tree")
    return assignments.select(
        "home", "probe_block", "tree_block", "doc_id", "pivot", "n_blocks", *role_flags
    )


class JaccardJoin:
    """Find the pairs of ``docs`` whose Jaccard similarity is at least ``percent`` per cent (inclusive).

    A document's set holds its distinct shingles of ``shingle_words`` words, split on ASCII whitespace, with A to Z
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Nothing is sampled or capped.

    Null, empty or blank texts have an empty set and match nothing, and rows with a null id also match nothing. Rows
    that share an id are treated as one document with the union of their matches. Long texts keep all their shingles
    and count as several sets towards the block size. Only ``doc_id`` and ``text`` are read, and empty input gives
    empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = SIMILARITY_PERCENT,
        block_sets: int = BLOCK_SETS,
    ):
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and a shingle needs a word"
            )
        self._percent = percent
        self._block_sets = block_sets
        self._sets = stored(build_ordered_sets(docs, shingle_words, percent))
        set_columns = [
            F.first(name).alias(name)
            for name in ("n_shingles", "tokens", "weights", "homes")
        ]
        bucketed_sets = self._sets.where(col("homes").isNotNull())
        self._classes = stored(
            bucketed_sets.groupBy("set_key").agg(
                F.min("doc_id").alias("doc_id"), *set_columns
            )
        )

    def _n_blocks(self) -> Column:
        return ceil(F.sum("room") / self._block_sets)

    def _members(self) -> DataFrame:
        frequencies = zip_with(
            "tokens", "weights", lambda token, weight: shiftright(token, 56) * weight
        )
        mean_frequency = aggregate(frequencies, lit(0.0), lambda acc, x: acc + x) / col(
            "n_shingles"
        )
        n_slots = ceil(size("tokens") / _TOKENS_PER_PLACE)
        classes = self._classes.select(
            "doc_id", "homes", mean_frequency.alias("typical"), n_slots.alias("room")
        )
        return self._housed(classes.withColumn("home", explode("homes")))

    def _housed(self, members: DataFrame) -> DataFrame:
        """Keep buckets with multiple classes; add ``n_blocks`` and ``pivot``, the class with the commonest shingles."""
        members = members.select("home", "doc_id", "room", "typical")
        bucket_stats = members.groupBy("home").agg(
            count("*").alias("n_classes"),
            self._n_blocks().alias("n_blocks"),
            max_by("doc_id", struct("typical", "doc_id")).alias("pivot"),
        )
        return stored(
            null_safe_join(
                members, bucket_stats.where("n_classes > 1"), ["home"], "inner"
            )
        )

    def _tiles(self, assignments: DataFrame) -> GroupedData:
        sets = self._classes.select("doc_id", "n_shingles", "tokens", "weights")
        return assignments.join(sets, "doc_id").groupBy(
            "home", "probe_block", "tree_block"
        )

    def _per_document(self, classes: DataFrame, id_column: str) -> DataFrame:
        joined = null_safe_join(
            self._sets.select("doc_id", "n_shingles", "set_key"),
            classes.toDF("set_key", id_column),
            ["set_key"],
        )
        return joined.select(
            "doc_id", "n_shingles", coalesce(id_column, "doc_id").alias(id_column)
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``class_id`` (the smallest id with the same set) per input row."""
        return self._per_document(self._classes.select("set_key", "doc_id"), "class_id")

    def pairs(self) -> DataFrame:
        """Return each similar pair of classes once: ``left_id`` < ``right_id``, ``n_common`` and ``n_union``."""
        members = self._members()
        block_id = _hash_block_id("n_blocks")
        last_block = col("n_blocks") - 1
        probe_side = _assign_to_tiles(
            members,
            array(block_id),
            _block_range(block_id, last_block),
            probing=True,
            in_tree=False,
        )
        build_side = _assign_to_tiles(
            members,
            _block_range(0, block_id),
            array(block_id),
            probing=False,
            in_tree=True,
        )
        tiles = self._tiles(probe_side.union(build_side))
        percent = self._percent
        return tiles.applyInArrow(
            lambda tile: _compute_tile_pairs(tile, percent),
            from_arrow_schema(_PAIR_SCHEMA),
        ).distinct()

    def _connect(self, assignments: DataFrame) -> DataFrame:
        percent = self._percent
        return stored(
            self._tiles(assignments).applyInArrow(
                lambda tile: _compute_star_edges(tile, percent),
                from_arrow_schema(_STAR_EDGE_SCHEMA),
            )
        )

    def _edges(self, members: DataFrame, may_split: bool) -> DataFrame:
        """Return enough edges to preserve the connected components within each bucket."""
        block_id = _hash_block_id("n_blocks")
        all_blocks = _block_range(0, col("n_blocks") - 1)
        blocks = when(col("doc_id") == col("pivot"), all_blocks).otherwise(
            array(block_id)
        )
        edges = self._connect(
            _assign_to_tiles(members, array(lit(0)), blocks, probing=True, in_tree=True)
        )
        if edges.where("stray").isEmpty():
            return edges
        unconnected = members.join(edges.where("stray"), ["home", "doc_id"], "semi")
        block_counts = stored(
            unconnected.groupBy("home").agg(self._n_blocks().alias("n_stray_blocks"))
        )
        if (
            may_split
            and not (
                skewed_buckets := block_counts.where("n_stray_blocks > 1")
            ).isEmpty()
        ):
            # Without a split, each member is replicated once per block of unconnected classes, and the probe side
            # adds about as many rows again.
            skewed_members = null_safe_join(
                members, skewed_buckets, ["home"], "inner"
            ).withColumn("n_seats", 2 * col("n_stray_blocks"))
            split_buckets, rebucketed = split_skewed_buckets(
                skewed_members, self._classes, self._percent, self._block_sets
            )
            if not split_buckets.isEmpty():
                edges = edges.union(
                    self._edges(self._housed(rebucketed), may_split=False)
                )
                block_counts = stored(block_counts.join(split_buckets, "home", "anti"))
        unconnected, members = (
            null_safe_join(df, block_counts, ["home"], "inner")
            for df in (unconnected, members)
        )
        probe_side = _assign_to_tiles(
            unconnected,
            array(_hash_block_id("n_stray_blocks")),
            all_blocks,
            probing=True,
            in_tree=False,
        )
        build_side = _assign_to_tiles(
            members,
            _block_range(0, col("n_stray_blocks") - 1),
            array(block_id),
            probing=False,
            in_tree=True,
        )
        return edges.union(self._connect(probe_side.union(build_side)))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id) per input row.

        Large clusters of near-duplicates are connected without comparing all pairs. Each block is joined with itself
        and the bucket's pivot, so all classes that reach the pivot form one component. Only the unconnected classes
        (flagged ``stray``) then probe the other blocks. If there are many, as with templated documents, the bucket is
        split into smaller ones that are processed the same way.
        """
        edges = self._edges(self._members(), may_split=True)
        roots = find_connected_components(edges.select("doc_id", "root")).toDF(
            "doc_id", "root"
        )
        classes = self._classes.join(roots, "doc_id", "left").select(
            "set_key", coalesce("root", "doc_id")
        )
        return self._per_document(classes, "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the document with the smallest id in each :class:`JaccardJoin` component, preserving all columns.

    Rows with the same id and text are deduplicated. Apart from that, rows with a null id or no words are never
    treated as duplicates.
    """
    duplicates = (
        JaccardJoin(docs, shingle_words, percent)
        .components()
        .where("doc_id != component_id")
    )
    return docs.join(
        stored(duplicates.select("doc_id")), "doc_id", "anti"
    ).dropDuplicates(["doc_id", "text"])
