"""Detect duplicate report files saved under a different quarter, hub or report name.

A duplicate passes the completeness check, but causes one file's data to be double-counted and another's to be omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from tallyward.operators.group_stats import with_group_stats
from tallyward.operators.reshape import union_all
from tallyward.sources.extracts import Extracts
from tallyward.sources.report_files import FILE_KEYS
from tallyward.sources.schemas import REPORTS_BY_TABLE, SCHEMAS
from tallyward.storage.scratch import materialise

_METADATA_COLUMNS = (*FILE_KEYS, "received_at", "line_no")
_HASH_SEEDS = (1, 2)


def _null_safe_hash_inputs(field: StructField) -> list[Column]:
    """Return the field with null flags. Hashing skips nulls, so a value in the next column could otherwise collide."""
    if isinstance(field.dataType, ArrayType):
        return [isnull(field.name), col(field.name), transform(field.name, isnull)]
    return [isnull(field.name), col(field.name)]


def _compute_file_fingerprints(extracts: Extracts, table: str) -> DataFrame:
    """Fingerprint each file with two sums of 64-bit row hashes, which ignore row order but reflect duplicate rows."""
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table])
        if field.name not in _METADATA_COLUMNS
    ]
    hash_inputs = [
        column for field in fields for column in _null_safe_hash_inputs(field)
    ]
    hash_sums = [
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(19, 0)"))
        for seed in _HASH_SEEDS
    ]
    files = (
        extracts[table]
        .groupBy(*FILE_KEYS)
        .agg(count("*").alias("n_lines"), array(*hash_sums).alias("content"))
    )
    return files.withColumn("table", lit(table))


def duplicate_files(extracts: Extracts) -> DataFrame:
    """Return each file with ``n_lines`` and ``n_twins``, the number of other files in its table with the same lines.

    ``first_qtr``, ``first_hub`` and ``first_report`` identify the earliest file in each duplicate group, which is
    probably the original. Each extract is scanned once, and only one row per file and task is shuffled.
    """
    fingerprints = materialise(
        union_all(
            _compute_file_fingerprints(extracts, table) for table in REPORTS_BY_TABLE
        )
    )
    duplicate_aggs = {"n_twins": count("*") - 1, "first": F.min(struct(*FILE_KEYS))}
    first_file_columns = [col("first")[key].alias(f"first_{key}") for key in FILE_KEYS]
    file_stats = with_group_stats(
        fingerprints, ["table", "n_lines", "content"], duplicate_aggs
    )
    return file_stats.select(*FILE_KEYS, "n_lines", "n_twins", *first_file_columns)
