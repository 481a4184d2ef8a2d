"""Running counts of accepted and rejected suggestions per code, updated as the listing arrives in micro-batches.

A line's code comes from a preceding heading, which may arrive in any batch, even a later one.
Since no heading can fall between consecutive line numbers, the state is stored as runs of consecutive
lines with their counts. These merge into one run per heading as the gaps fill, and the counts per code
are recomputed from the runs of the files that a batch affects.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from tallyward.functions.cells import coalesce_zero
from tallyward.functions.measures import sums
from tallyward.operators.fill import get_block_id
from tallyward.reports.suggestions.listing import (
    ACCEPTED,
    parse_code_heading,
    fill_code_headings,
)
from tallyward.storage.table import PartitionPredicate, StoredTable
from tallyward.streaming.live_table import LiveTable, publish_once

_COUNT_COLUMNS = ("n_suggestions", "n_accepted", "n_refused")
_CODE_KEY = ("qtr", "hub", "dx_px", "code")

# Target number of lines or runs for each task to sort or group in memory.
ROWS_PER_TASK = 200_000


def _get_num_partitions(df: DataFrame) -> int:
    """Return a partition count sized to ``df``. With the session's fixed count, partitions would grow with the listing."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(df.count() / ROWS_PER_TASK),
    )


def _aggregate_by_code(runs_df: DataFrame) -> DataFrame:
    num_partitions = _get_num_partitions(runs_df)
    return (
        fill_code_headings(
            runs_df.repartition(num_partitions, "qtr", "hub", get_block_id("line_no"))
        )
        .filter(col("n_suggestions") > 0)
        .repartition(num_partitions, *_CODE_KEY)
        .groupBy(*_CODE_KEY)
        .agg(*sums(*_COUNT_COLUMNS))
        .withColumn("accept_rate", col("n_accepted") / col("n_suggestions"))
        .hint("rebalance", num_partitions, "qtr", "hub")
    )


class CodeRejections(LiveTable):
    """Suggestion counts per quarter, hub and code. Runs are stored in ``table_dir``, counts in ``table_dir/counts``."""

    partition_by = ("qtr", "hub")

    @cached_property
    def counts(self) -> StoredTable:
        """The table of counts per code."""
        return StoredTable(self.spark, self.table.folder / "counts", self.partition_by)

    def arrivals(self) -> DataFrame:
        is_suggestion = col("visit_id").isNotNull()
        is_accepted = col("code_action") == ACCEPTED
        count_flags = (
            is_suggestion,
            is_suggestion & is_accepted,
            is_suggestion & ~is_accepted,
        )
        return self.inbox("suggestion_listing").select(
            "qtr",
            "hub",
            "line_no",
            col("line_no").alias("last_line_no"),
            parse_code_heading().alias("heading"),
            *[
                coalesce_zero(flag.cast("int")).alias(name)
                for name, flag in zip(_COUNT_COLUMNS, count_flags)
            ],
        )

    def combine(self, df: DataFrame) -> DataFrame:
        # Runs are split at block boundaries so that no task has to sort a whole file.
        block_keys = ["qtr", "hub", "block"]
        num_partitions = _get_num_partitions(df)
        window = Window.partitionBy(*block_keys).orderBy("line_no")
        continues_run = col("heading").isNull() & (
            lag("last_line_no").over(window) + 1
        ).eqNullSafe(col("line_no"))
        return (
            df.withColumn("block", get_block_id("line_no"))
            .repartition(num_partitions, *block_keys)
            .withColumn("start", when(~continues_run, col("line_no")))
            .withColumn(
                "line_no",
                F.max("start").over(window.rowsBetween(Window.unboundedPreceding, 0)),
            )
            .groupBy(*block_keys, "line_no")
            .agg(
                F.max("last_line_no").alias("last_line_no"),
                F.max("heading").alias("heading"),
                *sums(*_COUNT_COLUMNS),
            )
            .drop("block")
            # Rebalance to avoid every task writing a small file for every hub.
            .hint("rebalance", num_partitions, "qtr", "hub")
        )

    def update(
        self, batch_df: DataFrame, is_affected: PartitionPredicate, tag: str
    ) -> None:
        super().update(batch_df, is_affected, tag)
        publish_once(
            self.counts,
            _aggregate_by_code(self.table.read(is_affected)),
            is_affected,
            tag,
        )

    def read(self) -> DataFrame:
        return (
            self.counts.read()
            if self.counts.exists()
            else _aggregate_by_code(super().read())
        )
