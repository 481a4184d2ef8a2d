"""Inspect the shuffle files written by a local Spark session."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def list_shuffle_files(spark: SparkSession) -> set[str]:
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        name
        for root in local_dirs
        for *_, filenames in os.walk(root)
        for name in filenames
        if name.endswith(".data")
    }
