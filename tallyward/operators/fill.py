"""Forward-fill the group headings of a listing onto its detail rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, max_by, shiftright, when

# A block is 2**16 consecutive line numbers of one file.
BLOCK_BITS = 16

_FILE_KEYS = ("qtr", "hub")
_BLOCK_KEYS = (*_FILE_KEYS, "_block")


def get_block_id(line_no_col: str, block_bits: int = BLOCK_BITS) -> Column:
    """Return the ID of the block containing a line number."""
    return shiftright(line_no_col, block_bits)


def _get_carry_in_headings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per block, with the last non-null headings from preceding blocks as ``_open_`` columns."""
    last_in_block = [
        max_by(name, when(col(name).isNotNull(), col("line_no"))).alias(name)
        for name in columns
    ]
    preceding_blocks = (
        Window.partitionBy(*_FILE_KEYS)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Spark uses sort-based aggregation for string values, so deduplicate the headings first.
    headings = df.groupBy(*_BLOCK_KEYS, *columns).agg(F.max("line_no").alias("line_no"))
    return (
        headings.groupBy(*_BLOCK_KEYS)
        .agg(*last_in_block)
        .select(
            *_BLOCK_KEYS,
            *[
                last(name, True).over(preceding_blocks).alias(f"_open_{name}")
                for name in columns
            ],
        )
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    headings_df: DataFrame | None = None,
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last non-null value by ``line_no`` within each ``qtr`` and ``hub``.

    To avoid processing a whole file in one task, rows are filled block by block, and each block's initial
    headings come from a summary with one row per block. Building that summary takes a second, column-pruned scan
    of ``df``. Pass ``headings_df`` to scan a cheaper DataFrame with the same line numbers and headings instead.
    """
    block_id = get_block_id("line_no", block_bits)
    carry_in_headings = _get_carry_in_headings(
        (df if headings_df is None else headings_df).withColumn("_block", block_id),
        columns,
    )
    fill_window = (
        Window.partitionBy(*_BLOCK_KEYS)
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_block", block_id)
        .withColumns({name: last(name, True).over(fill_window) for name in columns})
        .join(carry_in_headings, list(_BLOCK_KEYS), "left")
        .withColumns({name: coalesce(name, f"_open_{name}") for name in columns})
        .drop("_block", *[f"_open_{name}" for name in columns])
    )
