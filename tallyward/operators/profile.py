"""Column profiling: completeness, numeric distribution and string statistics for every column of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    stddev_samp,
    when,
)
from pyspark.sql.types import NumericType, StructField

from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import compute_exact_percentiles
from tallyward.operators.reshape import stack_variants, union_all

QUARTILES = {"p0": 0, "p25": 25, "p50": 50, "p75": 75, "p100": 100}


def _unpivot_cells(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot to one row per cell, with the value in ``_number`` or ``_text`` depending on the column's type."""
    null_number = lit(None).cast("double")
    null_text = lit(None).cast("string")

    def build_cell_columns(field: StructField) -> dict[str, Column]:
        value = df[f"`{field.name}`"]
        if isinstance(field.dataType, NumericType):
            return {
                "_is_text": lit(False),
                "_number": value.cast("double"),
                "_text": null_text,
            }
        return {
            "_is_text": lit(True),
            "_number": null_number,
            "_text": value.cast("string"),
        }

    cells = stack_variants(
        df,
        "_column",
        {
            field.name: build_cell_columns(field)
            for field in df.schema
            if field.name not in group_cols
        },
    )
    return cells.select(
        *group_cols, col("_column").alias("column_name"), "_is_text", "_number", "_text"
    )


def profile_tables(
    tables: Mapping[str, DataFrame],
    group_cols: Sequence[str],
    table_name_col: str = "table_name",
) -> DataFrame:
    """Profile each table's non-grouping columns by ``group_cols``; ``table_name_col`` holds its key in ``tables``.

    Numeric columns get a mean, sample standard deviation and exact quartiles; all others are profiled as strings.
    Each table is scanned twice.
    """
    cells = union_all(
        _unpivot_cells(df, group_cols).withColumn(table_name_col, lit(name))
        for name, df in tables.items()
    )
    keys = [table_name_col, *group_cols, "column_name"]
    n_complete = count("_number") + count("_text")
    summary = cells.groupBy(*keys, "_is_text").agg(
        (count("*") - n_complete).alias("n_missing"),
        n_complete.alias("n_complete"),
        avg("_number").alias("mean"),
        stddev_samp("_number").alias("sd"),
        F.min(length("_text")).alias("min_length"),
        F.max(length("_text")).alias("max_length"),
        when(col("_is_text"), count_if(col("_text") == "")).alias("n_empty"),
        when(col("_is_text"), count_distinct("_text")).alias("n_distinct"),
    )
    return null_safe_join(
        summary, compute_exact_percentiles(cells, keys, "_number", QUARTILES), keys
    ).select(
        *keys,
        "n_missing",
        "n_complete",
        "mean",
        "sd",
        *QUARTILES,
        "min_length",
        "max_length",
        "n_empty",
        "n_distinct",
    )
