"""Register history tables in the session catalog so they can be queried by name in SQL.

A published history is a regular history with an external table over its directory. No metastore is required: a new
session re-registers the tables with :meth:`Catalog.register_all`. With a metastore, they persist across sessions.

Tables that will be joined are bucketed and sorted by their join key, with the same bucket count. Spark can then join
and group them on that key without a shuffle.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.cells import quoted
from tallyward.storage.files import Folder
from tallyward.storage.history import History
from tallyward.storage.plain_table import WORK_DIR, PartitionChange, ValuePredicate

_NAMES_DIR = "_names"
_PUBLISHED_COMMENT = "published by tallyward"


class PublishedHistory(History):
    """A history whose commits are immediately visible in the table ``name``. Obtain one from a :class:`Catalog`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        match_on: Sequence[str],
        n_buckets: int,
        keep_thru: str | None,
    ):
        super().__init__(spark, path, keep_thru)
        self.name = name
        self._match_on = list(match_on)
        self._n_buckets = n_buckets

    def _layout_columns(self) -> list[str]:
        return [*super()._layout_columns(), *self._match_on]

    def _write(self, df: DataFrame, path: str) -> None:
        if not self._match_on:
            return super()._write(df, path)
        # Bucketed writes require saveAsTable. The staging table is external, so dropping it leaves its files in place.
        staging_table = f"{self.name}_{uuid.uuid4().hex}"
        keys = self._match_on
        writer = (
            df.repartition(self._n_buckets, *keys)
            .write.bucketBy(self._n_buckets, keys)
            .sortBy(keys)
        )
        writer.saveAsTable(staging_table, "parquet", partitionBy="qtr", path=path)
        self.spark.sql(f"DROP TABLE {staging_table}")

    def commit(
        self,
        change: PartitionChange,
        drop: ValuePredicate = lambda value: False,
        tag: str | None = None,
    ) -> None:
        super().commit(change, drop, tag)
        self.register()

    def check_name(self) -> None:
        """Raise ``ValueError`` if the name is taken by a table or view that tallyward didn't publish."""
        if self.spark.catalog.tableExists(self.name):
            table = self.spark.catalog.getTable(self.name)
            if (table.tableType, table.description) != ("EXTERNAL", _PUBLISHED_COMMENT):
                raise ValueError(
                    f"the name {self.name} is taken by a table that was not published from here"
                )

    def register(self) -> None:
        """Recreate the external table with the history's current schema and quarter partitions."""
        keys = ", ".join(map(quoted, self._match_on))
        bucket_clause = (
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._n_buckets} BUCKETS"
            if keys
            else ""
        )
        location = self.folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        self.check_name()
        self._finish(self._last())
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema().toDDL()}) USING parquet PARTITIONED BY (qtr) {bucket_clause} "
            f"COMMENT '{_PUBLISHED_COMMENT}' LOCATION '{location}'"
        )
        self.spark.catalog.recoverPartitions(self.name)


class Catalog:
    """The histories published in the directory ``store``, registered in ``database`` or the current database.

    All tables share ``n_buckets``, which is fixed by the first publish and defaults to the session's number of shuffle
    partitions. It also sets the number of tasks in a join, so choose it for the tables' eventual size.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        database: str | None = None,
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, store)
        self._database = database
        self._n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )

    def names(self) -> list[str]:
        """Return the unqualified names of the published tables."""
        return [
            entry.split("/")[1].removesuffix(".json")
            for entry in self._folder.glob(f"{_NAMES_DIR}/*.json")
        ]

    def _layout(self, name: str) -> dict:
        return json.loads(self._folder.read_text(f"{_NAMES_DIR}/{name}.json"))

    def _open(self, name: str, layout: dict, keep_thru: str | None) -> PublishedHistory:
        parts = [self._database, name] if self._database else [name]
        if not all(re.fullmatch(r"[a-z][a-z0-9_]*", part) for part in parts):
            raise ValueError(
                f"{'.'.join(parts)!r} is no name of small letters, digits and underscores"
            )
        if self._database:
            self._spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")
        return PublishedHistory(
            self._spark,
            self._folder / name,
            ".".join(parts),
            **layout,
            keep_thru=keep_thru,
        )

    def history(self, name: str, keep_thru: str | None = None) -> PublishedHistory:
        """Open a published history to merge, restate or expire its data."""
        return self._open(name, self._layout(name), keep_thru)

    def publish(
        self,
        name: str,
        df: DataFrame,
        match_on: Sequence[str] = (),
        quarters: Sequence[str] = (),
        keep_thru: str | None = None,
    ) -> None:
        """Write the quarters in ``df`` to the table ``name`` using :meth:`History.replace_quarters`.

        Other quarters aren't rewritten. ``match_on`` is the join key to bucket by, and is fixed by the first publish.
        """
        published = self.names()
        n_buckets = (
            self._layout(published[0])["n_buckets"] if published else self._n_buckets
        )
        layout = (
            self._layout(name)
            if name in published
            else {"match_on": list(match_on), "n_buckets": n_buckets}
        )
        if match_on and list(match_on) != layout["match_on"]:
            raise ValueError(
                f"{name} is stored for matching on {layout['match_on']}, not on {list(match_on)}"
            )
        if missing := [
            column
            for column in ("qtr", *layout["match_on"])
            if column not in df.columns
        ]:
            raise ValueError(f"the rows for {name} lack the columns {missing}")
        history = self._open(name, layout, keep_thru)
        history.check_name()
        if name not in published:
            if layout["match_on"] and self._folder.glob(f"{WORK_DIR}/{name}/changes"):
                raise ValueError(
                    f"the folder already has a history {name}, which is not stored in buckets"
                )
            self._folder.create_text(f"{_NAMES_DIR}/{name}.json", json.dumps(layout))
        history.replace_quarters(df, quarters)

    def register_all(self) -> list[str]:
        """Register all published tables in this session and return their names. No rows are read."""
        histories = [
            history for history in map(self.history, self.names()) if history.exists()
        ]
        for history in histories:
            history.register()
        return [history.name for history in histories]
