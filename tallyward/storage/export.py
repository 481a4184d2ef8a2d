"""CSV exports partitioned by quarter and hub, for consumers without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyward.sources.typed_csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from tallyward.storage.plain_table import PlainTable

# Keeps each file small enough to open in a spreadsheet and to read back in a single task.
ROWS_PER_FILE = 1_000_000


def export_by_hub(df: DataFrame, export_dir: str) -> str:
    """Overwrite ``export_dir`` with ``df``, partitioned as ``for_qtr=.../for_hub=...``, and return its path.

    The previous export is fully replaced, so consumers never read a stale partition of a withdrawn hub.
    """
    # Spark omits partition columns from the data files, so partition by copies of quarter and hub.
    partition_cols = {"for_qtr": df["qtr"], "for_hub": df["hub"]}
    options = {"maxRecordsPerFile": ROWS_PER_FILE, **CSV_WRITE_OPTIONS}
    # Rebalancing coalesces small hubs into few files while still splitting a large hub across many tasks.
    rebalanced_df = df.withColumns(partition_cols).hint("rebalance", *partition_cols)
    PlainTable(
        df.sparkSession, export_dir, list(partition_cols), "csv", **options
    ).replace_all(rebalanced_df)
    return export_dir


def read_export(export_dir: str, like: DataFrame) -> DataFrame:
    """Read an export using the schema of ``like``. Empty strings are read as null."""
    reader = like.sparkSession.read.schema(like.schema).options(**CSV_READ_OPTIONS)
    return reader.csv(export_dir, recursiveFileLookup=True)
