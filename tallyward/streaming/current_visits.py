"""The latest record for each visit, deduplicated across repeated and recoded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tallyward.functions.measures import sums
from tallyward.streaming.live_table import LiveTable

# The first two columns order a visit's versions. Patient name and number are not stored.
_VERSION_COLUMNS = (
    "qtr",
    "line_no",
    "disch_date",
    "los",
    "pri_drg",
    "pri_soi_rom",
    "sec_drg",
    "sec_soi_rom",
)


class CurrentVisits(LiveTable):
    """Each visit's last line in its latest quarter. A late file for an older quarter only increments ``n_versions``.

    A visit may be recoded at any time, so an upsert could touch any part of the table. Instead, each batch is stored as
    its own layer and compacted only with layers of similar or smaller size. Both the rewrites per row and the layers
    merged on read therefore grow logarithmically. A layer's partition value is its total number of input lines.
    """

    partition_by = ("layer",)

    def arrivals(self) -> DataFrame:
        visits_df = self.inbox("visit_listing").filter(col("visit_id").isNotNull())
        return visits_df.select(
            "hub", "visit_id", *_VERSION_COLUMNS, lit(1).alias("n_versions")
        )

    def combine(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("hub", "visit_id")
            .agg(F.max(struct(*_VERSION_COLUMNS)).alias("current"), *sums("n_versions"))
            .select("hub", "visit_id", "current.*", "n_versions")
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        layer_size, layers_to_merge = batch_df.count(), []
        for part in sorted(
            self.table.partitions(), key=lambda part: int(part["layer"])
        ):
            if int(part["layer"]).bit_length() <= layer_size.bit_length():
                layer_size += int(part["layer"])
                layers_to_merge.append(part)
        self.update(
            batch_df,
            lambda part: part in layers_to_merge,
            f"batch {batch_id}",
            {"layer": lit(layer_size).cast("bigint")},
        )

    def read(self) -> DataFrame:
        return self.combine(super().read())
