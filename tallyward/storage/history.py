"""Report history tables: each run adds a quarter, and quarters past the retention cutoff are dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.functions.periods import validate_periods
from tallyward.operators.joins import null_safe_join
from tallyward.operators.reshape import union_all
from tallyward.storage.evolution import (
    RenameError,
    check_lossless,
    conform_to_schema,
    evolve_schema,
    merge_matching_rows,
    rename_column,
)
from tallyward.storage.plain_table import PartitionChange, PlainTable, ValuePredicate


def list_quarters(df: DataFrame) -> list[str]:
    """Return the distinct quarters in ``df``, oldest first."""
    return sorted(row.qtr for row in df.select("qtr").distinct().collect())


class History(PlainTable):
    """The history table for one report, partitioned by quarter.

    ``keep_thru`` is the oldest quarter to retain. Every commit drops the stored quarters before it;
    incoming rows are never filtered.

    The incoming schema may differ from the stored one; see ``evolution`` for the rules. Any ``TypeClashError`` is
    raised before writing. When a column is added or changes type, the other quarters are rewritten in the same
    operation, without a shuffle, so that all files share one schema and any tool can still read the directory.
    """

    def __init__(self, spark: SparkSession, path: str, keep_thru: str | None = None):
        super().__init__(spark, path)
        validate_periods(keep_thru)
        self.keep_thru = keep_thru

    def _is_expired(self, qtr: str) -> bool:
        validate_periods(qtr, self.keep_thru)
        return self.keep_thru is not None and qtr < self.keep_thru

    def _expired_or(self, quarters: Sequence[str]) -> ValuePredicate:
        return lambda qtr: self._is_expired(qtr) or qtr in quarters

    def _schema_with(self, df: DataFrame) -> StructType:
        """Return the schema evolved to include ``df``, checking that stored and incoming values cast losslessly."""
        stored_schema = self.schema()
        schema = evolve_schema(stored_schema, df.schema)
        if any(
            field.dataType != schema[field.name].dataType for field in stored_schema
        ):
            check_lossless(self.read(lambda qtr: not self._is_expired(qtr)), schema)
        check_lossless(df, schema)
        return schema

    def _retained(
        self, predicate: ValuePredicate, schema: StructType
    ) -> list[DataFrame]:
        """Return the unexpired rows of matching quarters in a one-element list, or ``[]`` before the first write."""
        if not self.exists():
            return []
        return [
            conform_to_schema(
                self.read(lambda qtr: predicate(qtr) and not self._is_expired(qtr)),
                schema,
            )
        ]

    def _stage_as(
        self, schema: StructType, dfs: Sequence[DataFrame]
    ) -> PartitionChange:
        return replace(
            self.stage(union_all(conform_to_schema(df, schema) for df in dfs)),
            schema=schema.jsonValue(),
        )

    def _is_outgrown_by(self, schema: StructType) -> bool:
        stored_schema = self.schema()
        return bool(stored_schema) and [field.dataType for field in stored_schema] != [
            field.dataType for field in schema
        ]

    def _store(
        self, df: DataFrame, schema: StructType, quarters: Sequence[str] = ()
    ) -> None:
        retained_dfs = []
        if self._is_outgrown_by(schema):
            replaced_quarters = {*quarters, *list_quarters(df)}
            retained_dfs = self._retained(
                lambda qtr: qtr not in replaced_quarters, schema
            )
        self.commit(
            self._stage_as(schema, [df, *retained_dfs]), self._expired_or(quarters)
        )

    def _layout_columns(self) -> list[str]:
        """Return the columns that determine the file layout."""
        return self._partition_by

    def read_quarters(self, quarters: Sequence[str]) -> DataFrame:
        """Read the stored rows for the given quarters."""
        return self.read(lambda qtr: qtr in quarters)

    def replace_quarters(self, df: DataFrame, quarters: Sequence[str] = ()) -> None:
        """Overwrite the quarters in ``df``. Those in ``quarters`` are overwritten even if ``df`` has no rows for them."""
        self._store(df, self._schema_with(df), quarters)

    def expire(self) -> None:
        """Drop the quarters before ``keep_thru``, leaving everything else unchanged."""
        if any(
            self._is_expired(part.removeprefix("qtr="))
            for part in self.folder.glob("qtr=*")
        ):
            self.commit(PartitionChange(), self._is_expired, self.last_tag())

    def add_in_turn(self, df: DataFrame, quarters: Sequence[str], tag: str) -> None:
        """Stage ``df`` once, then commit ``quarters`` one at a time, as separate runs would. The last commit is tagged."""
        schema = self._schema_with(df)
        staged_change = self._stage_as(schema, [df])
        if self._is_outgrown_by(schema):
            schema_migration = self._stage_as(
                schema, self._retained(lambda qtr: True, schema)
            )
            self.commit(schema_migration, self._is_expired, self.last_tag())
        for qtr in quarters:
            self.commit(
                staged_change.only(qtr),
                self._expired_or([qtr]),
                tag if qtr == quarters[-1] else None,
            )

    def merge(self, incoming_df: DataFrame) -> None:
        """Merge incoming rows and drop exact duplicates. A corrected row is stored alongside the original.

        If the schemas differ, an incoming row is merged with every stored row that matches it on the shared columns.
        """
        schema = self._schema_with(incoming_df)
        quarters = list_quarters(incoming_df)
        df = conform_to_schema(incoming_df, schema)
        if stored_dfs := self._retained(lambda qtr: qtr in quarters, schema):
            df = merge_matching_rows(
                stored_dfs[0], self.schema().names, df, incoming_df.columns
            )
        self._store(df.distinct(), schema)

    def restate(self, files_df: DataFrame, df: DataFrame) -> None:
        """Replace the stored rows for each ``qtr`` and ``hub`` in ``files_df`` with ``df``, which may be empty."""
        schema = self._schema_with(df)
        keys_df = files_df.select("qtr", "hub").distinct()
        quarters = list_quarters(files_df)
        other_hub_dfs = [
            null_safe_join(stored_df, keys_df, how="anti")
            for stored_df in self._retained(lambda qtr: qtr in quarters, schema)
        ]
        self._store(
            union_all([*other_hub_dfs, conform_to_schema(df, schema)]), schema, quarters
        )

    def rename_columns(self, column_mapping: Mapping[str, str]) -> None:
        """Rename columns across all quarters, in mapping order and in one commit; see ``evolution.rename_column``.

        Use this when a report renames a column, before or after the first delivery under the new name. Rows are neither
        dropped nor merged, and an invalid rename raises before anything is written.
        """
        affected_columns = {
            name.lower() for pair in column_mapping.items() for name in pair
        }
        if protected_columns := [
            name for name in self._layout_columns() if name.lower() in affected_columns
        ]:
            raise RenameError(
                f"the history is stored by {protected_columns}, which can't take part in a renaming"
            )
        df = self.read(lambda qtr: not self._is_expired(qtr))
        for old_name, new_name in column_mapping.items():
            df = rename_column(df, old_name, new_name)
        self.commit(self.stage(df), self._is_expired, self.last_tag())
