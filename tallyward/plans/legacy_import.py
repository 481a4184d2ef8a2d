"""Migrate a legacy history from a single CSV file so that later quarters can be loaded incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when
from pyspark.sql.types import DoubleType, StringType, StructField

from tallyward.functions.cells import quoted
from tallyward.functions.periods import PeriodError, validate_periods
from tallyward.operators.reshape import stack_variants
from tallyward.sources.untyped_csv import read_untyped_csv
from tallyward.storage.history import History
from tallyward.storage.scratch import ScratchScope


def import_history(
    spark: SparkSession, csv_path: str, period_column: str, history_path: str
) -> dict[str, str]:
    """Import the CSV as a history table partitioned by ``period_column``, and return the inferred column types.

    The period column remains a string and is stored as ``qtr``. Type inference is lossless (see ``untyped_csv``), and the
    first typed delivery overrides the inferred types. All rows are kept, including duplicates, and overwrite their
    quarters. The CSV is not modified. A missing or malformed period raises ``PeriodError``, and nothing is stored.
    """
    scratch = ScratchScope()
    try:
        with scratch:
            df = read_untyped_csv(spark, csv_path, [period_column]).withColumnRenamed(
                period_column, "qtr"
            )
        periods = [row.qtr for row in df.select("qtr").distinct().collect()]
        if None in periods:
            raise PeriodError(f"some rows of {csv_path} have no {period_column}")
        validate_periods(*periods)
        History(spark, history_path).replace_quarters(df)
    finally:
        scratch.release()
    return dict(df.dtypes)


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``n_null``, ``n_distinct`` and, for strings, ``min_text`` per quarter and column.

    Use these to reconcile against the legacy history. The last two reveal corrupted IDs.
    """

    def cast_to_string(field: StructField) -> Column:
        value = col(quoted(field.name))
        # Adding 0.0 normalises -0.0 to 0.0.
        return (value + 0.0 if field.dataType == DoubleType() else value).cast("string")

    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    unpivoted = stack_variants(
        df,
        "_column",
        {field.name: {"_value": cast_to_string(field)} for field in df.schema},
    )
    value_counts = unpivoted.groupBy(
        "qtr", col("_column").alias("column_name"), "_value"
    ).agg(count("*").alias("n"))
    return value_counts.groupBy("qtr", "column_name").agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(isnull("_value"), col("n")).otherwise(0)).alias("n_null"),
        count("_value").alias("n_distinct"),
        F.min(when(col("column_name").isin(string_columns), col("_value"))).alias(
            "min_text"
        ),
    )
