"""Physician query counts per month and facility, updated as listings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyward.functions.cells import coalesce_unknown
from tallyward.functions.measures import sums
from tallyward.functions.periods import month_key
from tallyward.reports.physician_queries.volumes import AGREED, get_active_queries
from tallyward.sources.extracts import Extracts
from tallyward.streaming.live_table import LiveTable


class MonthlyQueries(LiveTable):
    """Total and agreed query counts by month of ``query_date``, regardless of the source file's quarter."""

    partition_by = ("period",)

    def arrivals(self) -> DataFrame:
        queries_df = get_active_queries(Extracts(self.inbox)).filter(
            col("query_date").isNotNull()
        )
        return queries_df.select(
            month_key("query_date").alias("period"),
            coalesce_unknown("facility").alias("facility"),
            lit(1).alias("n_queries"),
            (col("provider_response") == AGREED).cast("int").alias("n_agreed"),
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy("period", "facility").agg(*sums("n_queries", "n_agreed"))
