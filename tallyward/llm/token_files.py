"""Count tokens per document in flat token files, which contain only token ids and end-of-document separators.

Files are split into blocks that tasks scan for separators independently. A document may span many blocks, so a prefix
scan over per-block summaries gives each block the number of preceding documents and the offset of the last separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyward.functions.measures import alias_columns
from tallyward.llm.arrays import rows_to_batch
from tallyward.llm.frames import get_shuffle_partitions, stored
from tallyward.llm.task_files import (
    make_staging_name,
    get_committed_name,
    resolve_filesystem,
)
from tallyward.storage.files import Folder

TOKEN_DTYPE = "<u2"
BLOCK_TOKENS = 1 << 20
SEGMENT_BLOCKS = 1024
_BLOCK_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "block": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)
_MANIFEST_SCHEMA = "doc_id long, draft string, file string, doc_no long"


def _write_partition(
    batches: Iterator[pa.RecordBatch], uri: str, separator: int, dtype: str
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    (fs, folder), staging_name, docs_written = (
        resolve_filesystem(uri),
        make_staging_name(".bin"),
        0,
    )
    with fs.open_output_stream(f"{folder}/{staging_name}") as stream:
        for batch in chain([first_batch], batches):
            ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
            ids = np.insert(
                ids,
                np.cumsum(batch["token_ids"].value_lengths().fill_null(0).to_numpy()),
                separator,
            )
            if ids.min() < 0 or ids.max() > np.iinfo(dtype).max:
                raise ValueError(
                    f"a token id is null or doesn't fit {np.dtype(dtype).name}"
                )
            stream.write(ids.astype(dtype).tobytes())
            sizes = batch["token_ids"].value_lengths().fill_null(0).to_numpy() + 1
            row_indices = np.searchsorted(
                np.cumsum(sizes), np.flatnonzero(ids == separator), "right"
            )
            file_columns = {
                "draft": pa.repeat(staging_name, len(row_indices)),
                "file": pa.repeat(get_committed_name(staging_name), len(row_indices)),
            }
            doc_numbers = docs_written + np.arange(len(row_indices))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    **file_columns,
                    "doc_no": doc_numbers,
                }
            )
            docs_written += len(row_indices)


def write_token_files(
    encoded: DataFrame, path: str, separator: int, dtype: str = TOKEN_DTYPE
) -> DataFrame:
    """Add one file per partition to the folder ``path``, writing each row's ``token_ids`` followed by the separator.

    Returns a manifest mapping each ``file`` and ``doc_no`` to its ``doc_id``. A null list is written as an empty
    document, and a list containing the separator as several documents. Lists are never split across files, and rows
    are not deduplicated. Other columns are ignored, and empty input produces no files. Files are committed only after
    all of them have been written.
    """
    folder = Folder(encoded.sparkSession, path)
    folder.make("")
    write = partial(_write_partition, uri=folder.uri, separator=separator, dtype=dtype)
    manifest = stored(
        encoded.select(col("doc_id").cast("long"), "token_ids").mapInArrow(
            write, _MANIFEST_SCHEMA
        )
    )
    for staging_name, committed_name in (
        manifest.where("doc_no = 0").select("draft", "file").collect()
    ):
        folder.rename(staging_name, committed_name)
    return manifest.drop("draft")


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets: every separator, plus EOF if the file has no trailing separator."""
    token_bytes = np.dtype(dtype).itemsize
    for batch in batches:
        for uri, n_bytes, block in zip(*batch.to_pydict().values()):
            if n_bytes % token_bytes:
                raise ValueError(f"{uri} ends in the middle of a token")
            (fs, path), start, file_tokens = (
                resolve_filesystem(uri),
                block * block_tokens,
                n_bytes // token_bytes,
            )
            with fs.open_input_file(path) as file:
                tokens = np.frombuffer(
                    file.read_at(
                        min(block_tokens, file_tokens - start) * token_bytes,
                        start * token_bytes,
                    ),
                    dtype,
                )
            ends = start + np.flatnonzero(tokens == separator)
            if start + len(tokens) == file_tokens and tokens[-1] != separator:
                ends = np.append(ends, file_tokens)
            yield rows_to_batch([(uri, file_tokens, block, ends)], _BLOCK_SCHEMA)


def _with_running_totals(
    df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Compute ``n_before`` (sum of ``n``) and ``last_before`` (maximum of ``last``) over the preceding rows."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_before = F.sum("n").over(window)
    last_before = F.max("last").over(window)
    totals = coalesce(n_before, lit(0)).alias("n_before"), coalesce(
        last_before, lit(-1)
    ).alias("last_before")
    return df.select(*partition_cols, order_col, *totals)


def _prefix_scan(blocks: DataFrame, segment_blocks: int) -> DataFrame:
    """Return the number of document ends before each block and the offset of the last one.

    The scan runs within segments and then across segment totals, so no single task processes every block of a huge file.
    """
    summary_cols = size("ends").alias("n"), array_max("ends").alias("last")
    summaries = blocks.select(
        "path",
        "block",
        floor(col("block") / segment_blocks).alias("segment"),
        *summary_cols,
    )
    segments = summaries.groupBy("path", "segment").agg(
        F.sum("n").alias("n"), F.max("last").alias("last")
    )
    segment_offsets = _with_running_totals(segments, ["path"], "segment").toDF(
        "path", "segment", "n_carried", "last_carried"
    )
    scanned = _with_running_totals(summaries, ["path", "segment"], "block").join(
        segment_offsets, ["path", "segment"]
    )
    n_before = col("n_before") + col("n_carried")
    last_before = greatest("last_before", "last_carried")
    return scanned.select(
        "path", "block", n_before.alias("n_before"), last_before.alias("last_before")
    )


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = TOKEN_DTYPE,
    block_tokens: int = BLOCK_TOKENS,
    segment_blocks: int = SEGMENT_BLOCKS,
) -> DataFrame:
    """Return one row per document in the files at ``path``, reading token ids as the NumPy type ``dtype``.

    Columns: the file's ``path``, ``doc_no`` (zero-based within the file), ``start`` (token offset), ``n_tokens``
    (excluding the separator) and ``terminated`` (false for tokens after a file's last separator). Two consecutive
    separators delimit an empty document. An empty file or folder yields no rows, and a file truncated mid-token raises
    an error.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    last_block = floor((col("length") - 1) / (block_tokens * np.dtype(dtype).itemsize))
    splits = files.withColumn("block", explode(sequence(lit(0), last_block)))
    find_ends = partial(
        _find_document_ends, separator=separator, dtype=dtype, block_tokens=block_tokens
    )
    repartitioned = splits.repartition(get_shuffle_partitions(spark), "path", "block")
    blocks = stored(
        repartitioned.mapInArrow(find_ends, from_arrow_schema(_BLOCK_SCHEMA))
    )

    def build_document_struct(end: Column, index: Column) -> Column:
        start = coalesce(get("ends", index - 1), col("last_before")) + 1
        position = {"doc_no": col("n_before") + index, "start": start}
        return struct(
            *alias_columns(
                {**position, "n_tokens": end - start, "terminated": end < col("size")}
            )
        )

    blocks_with_offsets = blocks.join(
        _prefix_scan(blocks, segment_blocks), ["path", "block"]
    )
    return blocks_with_offsets.select(
        "path", inline(transform("ends", build_document_struct))
    )
