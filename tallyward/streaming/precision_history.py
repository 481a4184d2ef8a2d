"""Coder precision metrics, updated as hub extracts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyward.functions.measures import CODE_COUNTS, sums
from tallyward.functions.periods import validate_periods
from tallyward.reports.precision.coders import (
    CODER_KEYS,
    CODER_STRATUM_KEYS,
    coder_rate_columns,
    lead_sort_key,
)
from tallyward.reports.precision.lines import get_detail_lines
from tallyward.sources.extracts import Extracts
from tallyward.streaming.live_table import LiveTable


class PrecisionHistory(LiveTable):
    """Each coder's counts, rates and lead facility for quarters from ``keep_thru`` onward, or all quarters if unset.

    A late-arriving hub file adds to a coder's counts and may change their lead facility. To support this,
    each row also stores the size of the coder's largest detail line so far.
    """

    partition_by = ("qtr",)

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        table_dir: str,
        max_files_per_batch: int | None = None,
        keep_thru: str | None = None,
    ):
        super().__init__(spark, inbox_dir, table_dir, max_files_per_batch)
        validate_periods(keep_thru)
        self.keep_thru = keep_thru or ""

    def arrivals(self) -> DataFrame:
        detail_df = get_detail_lines(Extracts(self.inbox)).filter(
            col("qtr") >= self.keep_thru
        )
        return detail_df.select(
            *CODER_STRATUM_KEYS, *CODE_COUNTS, lead_sort_key().alias("lead")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*CODER_STRATUM_KEYS)
            .agg(*sums(*CODE_COUNTS), F.min("lead").alias("lead"))
            .withColumn("lead", F.min("lead").over(Window.partitionBy(*CODER_KEYS)))
            .withColumns(
                {**coder_rate_columns(), "lead_facility": col("lead.facility")}
            )
        )

    def is_expired(self, partition: dict[str, str]) -> bool:
        return partition["qtr"] < self.keep_thru

    def read(self) -> DataFrame:
        return super().read().drop("lead")
