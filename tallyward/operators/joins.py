"""Null-safe joins for enriching rows from a lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] | None = None,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on ``keys`` (default: all shared columns), treating null keys as equal.

    ``how`` is left, inner, semi or anti. Null-safe keys also give each side its own shuffle, even when
    ``lookup_df`` was just grouped by the same keys. Adaptive query execution requires that plan shape
    to split a skewed key across tasks. Whether ``lookup_df`` is broadcast instead depends on
    the session's ``spark.sql.autoBroadcastJoinThreshold``.
    """
    if keys is None:
        keys = [name for name in df.columns if name in lookup_df.columns]
    if not keys:
        raise ValueError("the tables have no key to be joined on")
    key_aliases = {key: f"_fact_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
