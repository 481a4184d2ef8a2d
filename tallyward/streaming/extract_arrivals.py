"""Delivery completion time and late file count for each hub and quarter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    struct,
    when,
)

from tallyward.functions.periods import periods_after
from tallyward.operators.reshape import union_all
from tallyward.sources.schemas import ALL_REPORTS, REPORTS_BY_TABLE
from tallyward.streaming.live_table import LiveTable

# Files are due in the quarter after their reporting quarter, so they are late from the second quarter after it.
LATE_AFTER_QUARTERS = 2


class ExtractArrivals(LiveTable):
    """Delivery status per quarter and hub. Each row also stores the arrival time of each of its files."""

    def arrivals(self) -> DataFrame:
        files_col = array(struct("report", "received_at")).alias("files")
        return union_all(
            self.inbox(table)
            .filter(col("report").isin(*reports))
            .select("qtr", "hub", files_col)
            for table, reports in REPORTS_BY_TABLE.items()
        )

    def combine(self, df: DataFrame) -> DataFrame:
        is_late = periods_after("qtr", "received_at") >= LATE_AFTER_QUARTERS
        return (
            df.select("qtr", "hub", inline("files"))
            .groupBy("qtr", "hub", "report")
            .agg(F.min("received_at").alias("received_at"))
            .groupBy("qtr", "hub")
            .agg(
                count("*").alias("n_files"),
                F.min("received_at").alias("first_arrival"),
                when(count("*") == len(ALL_REPORTS), F.max("received_at")).alias(
                    "completed_at"
                ),
                count_if(is_late).alias("n_late"),
                collect_list(struct("report", "received_at")).alias("files"),
            )
        )

    def read(self) -> DataFrame:
        return super().read().drop("files")
