"""Extract the main text of web pages by classifying their blocks with a decision tree.

The features are the word count and link density of a block and its two neighbours, plus signals from the enclosing
markup. The training data includes pages with missing or misleading markup, so that text statistics can override those
signals. Only HTML parsing runs in Python; feature extraction, prediction and concatenation are Spark expressions over
each page's array of blocks, so no shuffle is needed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    get,
    inline,
    length,
    lit,
    split,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyward.llm.decision_tree import Split, grow, verdict
from tallyward.llm.html_blocks import Block, parse_blocks

MAX_TRAINING_BLOCKS = 200_000
MAX_DEPTH = 12
# Features taken from the current, previous and next block.
_CONTEXT_FEATURES = ("link_density", "n_words", "is_heading", "in_article")
FEATURES = {
    ("", 0): (
        "furniture_tag",
        "furniture_name",
        "is_prose",
        *_CONTEXT_FEATURES,
        "marked_words",
    ),
    ("previous_", -1): _CONTEXT_FEATURES,
    ("next_", 1): _CONTEXT_FEATURES,
}
_BLOCK_FIELD_TYPES = {"text": pa.string(), "link_density": pa.float64()}
_BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        {name: _BLOCK_FIELD_TYPES.get(name, pa.int32()) for name in Block._fields}
    )
)


def _parse_pages(pages: pa.Array) -> pa.Array:
    return pa.array(
        [parse_blocks(html or "") for html in pages.to_pylist()], _BLOCK_LIST_TYPE
    )


def _blocks_column() -> Column:
    return arrow_udf(_parse_pages, from_arrow_type(_BLOCK_LIST_TYPE))("html")


def _block_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the feature columns for the block at ``index``. Features of out-of-range neighbours default to 0."""
    return {
        prefix + name: coalesce(get(blocks, index + offset)[name], lit(0))
        for (prefix, offset), names in FEATURES.items()
        for name in names
    }


def fit_block_tree(
    labelled_pages: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = 5,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> Split | bool:
    """Fit the decision tree on pages with ``html`` and ``main_text`` (the content blocks joined by blank lines).

    At most ``max_blocks`` blocks are used, sampled by hash. Pages with a null in either column are ignored. If there
    are no training blocks, the tree keeps every block.
    """
    pages = labelled_pages.dropna(subset=["html", "main_text"])
    pages = pages.select(
        _blocks_column().alias("blocks"), split("main_text", "\n\n").alias("wanted")
    )

    def build_example(block: Column, index: Column) -> Column:
        features = [
            column.alias(name)
            for name, column in _block_features(col("blocks"), index).items()
        ]
        return struct(array_contains("wanted", block["text"]).alias("label"), *features)

    examples = pages.select(inline(transform("blocks", build_example)))
    table = examples.orderBy(xxhash64(*examples.columns)).limit(max_blocks).toArrow()
    columns = {name: table[name].to_numpy() for name in table.column_names}
    labels = columns.pop("label")
    return grow(columns, labels, max_depth, min_leaf)


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add ``text`` (the ``html`` blocks classified as content, joined by blank lines) and its length ``n_chars``.

    The whole page is parsed, however long or malformed; an unterminated tag or comment is treated as markup up to the
    end of the page. Null or empty HTML yields empty text, and duplicate rows yield identical text. Existing ``text``
    and ``n_chars`` columns are overwritten, and other columns pass through. Empty input gives empty output.
    """
    blocks = col("text")
    content_blocks = F.filter(
        blocks, lambda _, index: verdict(tree, _block_features(blocks, index))
    )
    extracted = pages.withColumn("text", _blocks_column()).withColumn(
        "text", array_join(content_blocks["text"], "\n\n")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
