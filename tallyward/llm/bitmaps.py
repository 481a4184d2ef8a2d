"""Bitmap filters over 64-bit hashes, used by tasks to skip non-matches. Their size is fixed, so they can be broadcast.

A bitmap is an array of 64-bit cells whose length is a power of two. A hash's leading bits determine its bit index.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, shiftright

from tallyward.storage.scratch import releasing_shuffles

# A bitmap has at most 2**27 bits, which is 16 MB.
MAX_BITMAP_BITS = 27


def bitmap_cell_count(n_hashes: int) -> int:
    """Return a power-of-two cell count with at least one cell per hash to insert or probe, capped at the size limit."""
    return 1 << min(n_hashes.bit_length(), MAX_BITMAP_BITS - 6)


def bit_indices(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(59 - n_cells.bit_length())).view(
        np.int64
    )


def bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = bit_indices(hashes, len(bitmap))
    return (bitmap[bits >> 6] >> (bits & 63) & 1).astype(bool)


def collect_bitmap(bits_df: DataFrame, n_cells: int) -> np.ndarray:
    """Build a bitmap with every index in the ``bit`` column set, collecting at most one row per cell to the driver."""
    cells_df = bits_df.groupBy(shiftright("bit", 6)).agg(
        bit_or(expr("shiftleft(1L, int(bit % 64))"))
    )
    with releasing_shuffles(bits_df.sparkSession):
        cell_indices, cell_values = cells_df.toArrow().columns
    bitmap = np.zeros(n_cells, np.int64)
    bitmap[cell_indices.to_numpy()] = cell_values.to_numpy()
    return bitmap
