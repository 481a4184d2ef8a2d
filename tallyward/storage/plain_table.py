"""A partitioned table that any tool can read: its directory contains only the current data.

Data is staged outside the table, the change is logged, and then whole partitions are renamed into place::

    coder_war/qtr=2018.1/part-00000.parquet
    _tallyward/coder_war/changes/0000000002.json
    _tallyward/coder_war/retired/2/qtr=2018.1/part-00000.parquet

A failed write therefore changes nothing, and renames interrupted by a crash are completed by the next commit. Replaced
or dropped partitions are archived under ``retired``: deleting an earlier run's data is left to its owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyward.operators.reshape import create_empty_df, union_all
from tallyward.storage.files import Folder

WORK_DIR = "_tallyward"

# Selects partitions by the string value of the first partition column.
ValuePredicate = Callable[[str], bool]


def _parse_partition_value(partition: str) -> str:
    return unquote(partition.partition("=")[2])


@dataclass(frozen=True)
class PartitionChange:
    """A change that moves in the ``added`` partitions from ``staged`` and replaces or drops those in ``leaving``."""

    schema: dict | None = None
    staged: str = ""
    added: list[str] = field(default_factory=list)
    leaving: list[str] = field(default_factory=list)
    number: int = 0
    tag: str | None = None

    def only(self, value: str) -> PartitionChange:
        """Return a copy of this change that adds only the partition with the given value."""
        return replace(
            self,
            added=[
                part for part in self.added if _parse_partition_value(part) == value
            ],
        )


class PlainTable:
    """A single-writer table at ``path``. Reads that overlap with a commit may fail."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = ("qtr",),
        format: str = "parquet",
        **options,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._partition_by = list(partition_by)
        self._format = format
        self._options = options
        parent, _, self._name = self.folder.uri.rpartition("/")
        self._root, self._work = Folder(spark, parent), f"{WORK_DIR}/{self._name}"
        # Partitions written by this instance, as of its last commit. Only these are ever deleted.
        self._own_parts: set[str] = set()
        self._own_number = 0

    def _last(self) -> PartitionChange:
        latest_path = self._root.last(f"{self._work}/changes/*.json")
        return (
            PartitionChange(**json.loads(self._root.read_text(latest_path)))
            if latest_path
            else PartitionChange()
        )

    def _parts(self, folder: str) -> list[str]:
        return Folder(self.spark, self._root / folder).glob(
            f"{self._partition_by[0]}=*"
        )

    def _unfinished(self, change: PartitionChange) -> tuple[list[str], list[str]]:
        """Return the partitions still to be retired from the table and those still to be added."""
        to_add = [part for part in self._parts(change.staged) if part in change.added]
        preexisting = [
            part
            for part in self._parts(self._name)
            if part in to_add or part not in change.added
        ]
        return [part for part in preexisting if part in change.leaving], to_add

    def _finish(self, change: PartitionChange) -> None:
        to_retire, to_add = self._unfinished(change)
        for part in sorted({*to_retire, *to_add}):
            if part in to_retire:
                self._root.rename(
                    f"{self._name}/{part}",
                    f"{self._work}/retired/{change.number}/{part}",
                )
            if part in to_add:
                self._root.rename(f"{change.staged}/{part}", f"{self._name}/{part}")

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self._last().number > 0

    def schema(self) -> StructType:
        """Return the stored schema, which is empty before the first write."""
        return StructType.fromJson(self._last().schema or {"fields": []})

    def last_tag(self) -> str | None:
        """Return the latest commit's tag, which lets a restarted job check whether its write succeeded."""
        return self._last().tag

    def read(self, predicate: ValuePredicate = lambda value: True) -> DataFrame:
        """Read the partitions matching ``predicate`` (default: all) with the stored schema, as of the latest commit."""
        change = self._last()
        if change.schema is None:
            raise FileNotFoundError(
                f"no table has been published at {self.folder.path}"
            )
        (to_retire, to_add), schema = self._unfinished(change), StructType.fromJson(
            change.schema
        )
        parts_by_folder = {
            self._name: sorted(set(self._parts(self._name)) - set(to_retire)),
            change.staged: to_add,
        }
        reader = (
            self.spark.read.schema(schema).format(self._format).options(**self._options)
        )
        dfs = []
        for folder, parts in parts_by_folder.items():
            if paths := [
                self._root / f"{folder}/{part}"
                for part in parts
                if predicate(_parse_partition_value(part))
            ]:
                dfs.append(reader.load(paths, basePath=self._root / folder).to(schema))
        return union_all(dfs) if dfs else create_empty_df(self.spark, schema)

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.save(
            path, self._format, partitionBy=self._partition_by, **self._options
        )

    def stage(self, df: DataFrame) -> PartitionChange:
        """Write ``df`` to a staging directory without affecting readers. It may be derived from this table."""
        staging_dir = f"{self._work}/staged/{uuid.uuid4().hex}"
        self._write(df, self._root / staging_dir)
        return PartitionChange(
            df.schema.toNullable().jsonValue(), staging_dir, self._parts(staging_dir)
        )

    def commit(
        self,
        change: PartitionChange,
        drop: ValuePredicate = lambda value: False,
        tag: str | None = None,
    ) -> None:
        """Publish the staged partitions, replacing any with the same name, and remove those matching ``drop``."""
        previous = self._last()
        self._finish(previous)
        self._root.make(self._name)
        to_retire = [
            part
            for part in self._parts(self._name)
            if part in change.added or drop(_parse_partition_value(part))
        ]
        change = PartitionChange(
            change.schema or previous.schema,
            change.staged,
            change.added,
            to_retire,
            previous.number + 1,
            tag,
        )
        self._root.create_text(
            f"{self._work}/changes/{change.number:010d}.json",
            json.dumps(asdict(change)),
        )
        self._finish(change)

        owned_parts = self._own_parts if previous.number == self._own_number else set()
        for part in owned_parts.intersection(to_retire):
            self._root.remove(f"{self._work}/retired/{change.number}/{part}")
        self._own_parts, self._own_number = (
            owned_parts.union(change.added),
            change.number,
        )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.commit(self.stage(df), drop=lambda value: True)

    def unused_folders(self) -> list[str]:
        """Return the full paths of retired partitions and orphaned writes, safe to delete when no writer is active."""
        staging_dirs = {
            path.rpartition("/")[0]
            for path in self._root.glob(f"{self._work}/staged/*/*=*")
        }
        unused = [
            *self._root.glob(f"{self._work}/retired/*/*=*"),
            *sorted(staging_dirs - {self._last().staged}),
        ]
        return [self._root / folder for folder in unused]
