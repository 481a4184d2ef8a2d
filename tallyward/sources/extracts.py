"""Input tables for all reports: the hubs' extract tables and the lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyward.sources.schemas import LOOKUP_KEYS, SCHEMAS
from tallyward.storage.scratch import materialise
from tallyward.storage.table import StoredTable


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, ignoring extra columns in the files.

    Uses the versioned table ``<name>`` written by the folder loader, falling back to ``<name>.parquet``.
    """
    versioned_table = StoredTable(spark, f"{data_dir}/{name}")
    if versioned_table.exists():
        return versioned_table.read()
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no table {name} in {data_dir}") from error


class Extracts:
    """Input tables accessed by name, e.g. ``extracts["visit_listing"]``. Each is loaded lazily on first use."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Extracts:
        """Create extracts from the tables stored in ``data_dir``."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def of(cls, **tables: DataFrame) -> Extracts:
        """Create extracts from DataFrames. Only the tables read by the reports being run are required."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Extracts:
        """Return a copy of these extracts with the given tables overridden."""
        return Extracts(lambda name: tables[name] if name in tables else self[name])

    def for_quarters(self, quarters: Sequence[str]) -> Extracts:
        """Filter to the given quarters. The predicate is pushed down to the scans; lookup tables aren't filtered."""
        quarter_filter = col("qtr").isin(*quarters)
        return Extracts(
            lambda name: (
                self[name] if name in LOOKUP_KEYS else self[name].filter(quarter_filter)
            )
        )

    def derived(self, derive: Callable[..., DataFrame], *args) -> DataFrame:
        """Return ``derive(self, *args)``, a derived table shared by several reports."""
        return derive(self, *args)


class CachedExtracts(Extracts):
    """Extracts shared by concurrent reports. Each derived table is materialised once, on first request."""

    def __init__(self, extracts: Extracts):
        super().__init__(extracts.__getitem__)
        self._tables: dict[tuple, DataFrame] = {}
        self._locks: dict[tuple, Lock] = {}

    def derived(self, derive: Callable[..., DataFrame], *args) -> DataFrame:
        key = (derive, *args)
        with self._locks.setdefault(key, Lock()):
            if key not in self._tables:
                self._tables[key] = materialise(derive(self, *args))
        return self._tables[key]


Report = Callable[[Extracts], DataFrame]
