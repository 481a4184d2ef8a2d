"""Ingest a directory of delivered files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tallyward.plans.steps import side_by_side
from tallyward.sources.lookup_files import load_lookup, lookup_file
from tallyward.sources.report_files import load_report_files, report_files
from tallyward.sources.schemas import LOOKUP_KEYS, REPORTS_BY_TABLE


def load_delivery(spark: SparkSession, files_dir: str, data_dir: str) -> list[str]:
    """Load every extract and lookup table with files in ``files_dir``, and return the table names.

    Each table is loaded atomically. If a file is unreadable, fix it and rerun the load.
    """
    loaders = {
        table: load_report_files
        for table in REPORTS_BY_TABLE
        if report_files(spark, files_dir, table)
    }
    loaders |= {
        table: load_lookup
        for table in LOOKUP_KEYS
        if lookup_file(spark, files_dir, table)
    }
    if not loaders:
        raise FileNotFoundError(f"no report file or lookup table in {files_dir}")
    side_by_side(
        spark,
        [
            partial(loader, spark, files_dir, table, data_dir)
            for table, loader in loaders.items()
        ],
    )
    return list(loaders)
