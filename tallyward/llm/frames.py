"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from tallyward.storage.scratch import materialise, releasing_shuffles

# A table with two or three numeric columns takes about 50 MB at this row count.
MAX_BROADCAST_ROWS = 1_000_000
# Maximum number of rows (two numbers each) in a Bloom filter. It stays sparse up to roughly ten million keys.
FILTER_CELLS = 1 << 20
_MIN_SURROGATE_ID = -(2**63)
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless already configured. Python worker memory is a multiple of the batch size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to shared storage, release its shuffle files and read it back."""
    with releasing_shuffles(df.sparkSession):
        return materialise(df)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_shard_count(spark: SparkSession, total: int, per_shard: int) -> int:
    """Return a shard count that targets ``per_shard`` per shard, with at least four per task to balance the load."""
    return max(4 * get_shuffle_partitions(spark), -(-total // per_shard))


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to rows whose ``key`` is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    Use this before a shuffle join. The keys are broadcast as a Bloom filter of at most ``FILTER_CELLS`` rows.
    """
    key_hash = xxhash64(col(key).cast("long"))
    filter_name = f"filter_{uuid.uuid4().hex}"
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    cell = key_hash.bitwiseAND(FILTER_CELLS - 1)
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(cell.alias(f"{filter_name}_cell")).agg(
        bit_or(mask).alias(filter_name)
    )
    might_contain = (cell == col(f"{filter_name}_cell")) & (
        col(filter_name).bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, "semi")


def get_valid_labels(labels: DataFrame, name: str) -> DataFrame:
    """Return one ``label`` per ``doc_id`` from column ``name``. Only 0 and 1 are valid; conflicts resolve to 1."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(name).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max(name).cast("int").alias("label"))


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, feature: Column | str = "text"
) -> DataFrame:
    """Return ``label`` and ``text``, or a ``feature`` derived from the text, for each labelled document.

    The labels are counted, and broadcast if small enough. Otherwise the documents are prefiltered with a Bloom filter
    and projected to ``feature`` before the shuffle.
    """
    docs = docs.select("doc_id", "text")
    labels = labels.select("doc_id", "label")
    if labels.count() <= MAX_BROADCAST_ROWS:
        return docs.join(broadcast(labels), "doc_id").select("label", feature)
    return labels.join(
        prefilter_by_keys(docs, labels, "doc_id").select("doc_id", feature), "doc_id"
    ).drop("doc_id")


def _text_key_columns() -> dict[str, Column]:
    """Return the join key columns. Null ids get a negative surrogate hashed from the text, so they don't share a key."""
    surrogate_id = xxhash64("text").bitwiseOR(_MIN_SURROGATE_ID)
    return {
        "doc_id": coalesce(col("doc_id").cast("long"), surrogate_id),
        "text_hash": F.hash("text"),
    }


def get_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return ``text`` keyed by ``doc_id`` and ``text_hash``, which distinguish texts even with null or duplicate ids."""
    return docs.select(
        *[column.alias(name) for name, column in _text_key_columns().items()], "text"
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives each document's result row as a struct, which is null if there is no match.
    ``results`` must be keyed like :func:`get_keyed_texts`.
    """
    struct_name = f"findings_{uuid.uuid4().hex}"
    join_condition = [
        column == col(struct_name)[key] for key, column in _text_key_columns().items()
    ]
    joined = docs.join(
        results.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return joined.withColumns(dict(build_columns(col(struct_name)))).drop(struct_name)
