"""A partitioned Parquet table with atomic commits.

Overwriting partitions in place deletes the old files before the new ones exist, so a crash can
lose a quarter. Instead, each write goes to a new ``load=`` directory and becomes visible only once
a small version file references it::

    coder_war/load=v5f1c.../qtr=2018.1/part-00000.parquet
    coder_war/_versions/0000000002.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.operators.reshape import create_empty_df
from tallyward.storage.files import Folder

# Selects partitions by their string values, such as {"qtr": "2018.1"}.
PartitionPredicate = Callable[[dict[str, str]], bool]


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_partition_values(folder: str) -> dict[str, str]:
    return {
        name: unquote(value)
        for name, value in (segment.split("=", 1) for segment in folder.split("/")[1:])
    }


@dataclass(frozen=True)
class StagedLoad:
    """Data that has been written but is not yet visible to readers."""

    schema: StructType
    folders: list[str]


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict | None = None
    tag: str | None = None
    folders: list[str] = field(default_factory=list)


class StoredTable:
    """A table at ``path`` that supports a single writer and any number of concurrent readers."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("qtr",),
        compression: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = tuple(partition_by)
        self.compression = compression
        self._own_loads: set[str] = set()

    def _current(self) -> _TableVersion:
        latest_path = self.folder.last("_versions/*.json")
        return (
            _TableVersion(**json.loads(self.folder.read_text(latest_path)))
            if latest_path
            else _TableVersion()
        )

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.folder.last("_versions/*.json") is not None

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a restarted job check whether its write succeeded."""
        return self._current().tag

    def partitions(self) -> list[dict[str, str]]:
        """Return the partition column values of each committed partition."""
        return [_parse_partition_values(folder) for folder in self._current().folders]

    def read(self, predicate: PartitionPredicate | None = None) -> DataFrame:
        """Read the committed partitions matching ``predicate`` (default: all) with the stored schema."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        schema = StructType.fromJson(version.schema)
        paths = [
            self.folder / folder
            for folder in version.folders
            if predicate is None or predicate(_parse_partition_values(folder))
        ]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .to(schema)
        )

    def stage(self, df: DataFrame) -> StagedLoad:
        """Write ``df`` to a new load directory without affecting readers. It may be derived from this table."""
        load_id = f"load=v{uuid.uuid4().hex}"
        self._own_loads.add(load_id)
        df.write.partitionBy(*self.partition_by).parquet(
            self.folder / load_id, compression=self.compression
        )
        return StagedLoad(
            df.schema.toNullable(),
            self.folder.glob(load_id + "/*=*" * len(self.partition_by)),
        )

    def stage_in_turn(
        self, df_contexts: Iterable[AbstractContextManager[DataFrame]]
    ) -> StagedLoad:
        """:meth:`stage` one or more DataFrames as a single load, exiting each context before entering the next.

        On failure, everything written by this call is deleted.
        """
        previous_load_ids = set(self._own_loads)
        loads = []
        try:
            for df_context in df_contexts:
                with df_context as df:
                    loads.append(self.stage(df))
        except Exception:
            for load_id in self._own_loads - previous_load_ids:
                self.folder.remove(load_id)
            raise
        return StagedLoad(
            loads[0].schema, [folder for load in loads for folder in load.folders]
        )

    def commit(
        self,
        load: StagedLoad,
        drop: PartitionPredicate | None = None,
        tag: str | None = None,
    ) -> None:
        """Atomically remove the partitions matching ``drop`` and overwrite those present in ``load``."""
        previous = self._current()
        replaced = set(map(_parse_partition_path, load.folders))
        retained = [
            folder
            for folder in previous.folders
            if _parse_partition_path(folder) not in replaced
            and not (drop and drop(_parse_partition_values(folder)))
        ]
        new_version = _TableVersion(
            previous.number + 1, load.schema.jsonValue(), tag, retained + load.folders
        )
        self.folder.create_text(
            f"_versions/{new_version.number:010d}.json", json.dumps(asdict(new_version))
        )

    def publish(
        self,
        df: DataFrame,
        drop: PartitionPredicate | None = None,
        tag: str | None = None,
    ) -> None:
        """:meth:`stage` and :meth:`commit` ``df``. Other partitions are neither read nor rewritten."""
        self.commit(self.stage(df), drop, tag)

    def unused_folders(self) -> list[str]:
        """Return subdirectories with expired, replaced or uncommitted data, safe to delete when no writer is active."""
        in_use = self._current().folders
        depth_by_load = {_parse_load_id(folder): folder.count("/") for folder in in_use}
        partition_dirs = [
            part
            for load_id, depth in depth_by_load.items()
            for part in self.folder.glob(load_id + "/*=*" * depth)
        ]
        return sorted(
            {*self.folder.glob("load=*"), *partition_dirs} - {*depth_by_load, *in_use}
        )

    def sweep(self) -> None:
        """Delete unused directories written by this instance. Those from earlier runs are left to their owner."""
        for folder in self.unused_folders():
            if _parse_load_id(folder) in self._own_loads:
                self.folder.remove(folder)
