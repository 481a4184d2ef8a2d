"""Union DataFrames and unpivot columns into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from tallyward.functions.cells import as_column


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame. Unlike ``createDataFrame([])``, this starts no Python workers."""
    return spark.range(0).select(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def stack_variants(
    df: DataFrame, variant_col: str, variants: Mapping[str, Mapping[str, Column | str]]
) -> DataFrame:
    """Explode each row into one row per variant, adding the variant's columns and its key in ``variant_col``.

    This lets several metrics or levels share one scan and one shuffle. Every variant must list the
    same columns in the same order.
    """
    variant_structs = [
        struct(
            lit(variant).alias(variant_col),
            *[as_column(source).alias(target) for target, source in columns.items()],
        )
        for variant, columns in variants.items()
    ]
    return df.select("*", inline(array(*variant_structs)))


def explode_levels(df: DataFrame, levels: Mapping[str, Column | str]) -> DataFrame:
    """Explode each row into one row per reporting level, adding ``level`` and a string ``level_value``."""
    variants = {
        level: {"level_value": as_column(key).cast("string")}
        for level, key in levels.items()
    }
    return stack_variants(df, "level", variants)
