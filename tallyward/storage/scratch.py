"""Intermediate tables stored in the cluster's shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tallyward.session import get_checkpoint_dir
from tallyward.storage.files import Folder

# The scratch directory backing each DataFrame materialised in this run.
_scratch_dirs_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_current_scope: ContextVar[ScratchScope | None] = ContextVar("scope", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of this setting's previous values, one for each active releasing_shuffles block.
_saved_settings: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_settings_lock = Lock()


class ScratchScope:
    """Tracks scratch directories and tables created by a ``with`` block and its concurrent steps for bulk cleanup."""

    def __init__(self):
        self._made: list[tuple[Folder, str]] = []

    def __enter__(self) -> ScratchScope:
        self._token = _current_scope.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _current_scope.reset(self._token)

    def release(self) -> None:
        """Delete the tracked directories. Call this only after the block's results have been written elsewhere."""
        while self._made:
            folder, name = self._made.pop()
            folder.remove(name)


def _generate_unique_name(purpose: str) -> str:
    return f"tallyward-{purpose}-{uuid.uuid4().hex}"


def generate_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no configured output directory."""
    return f"{get_checkpoint_dir(spark)}/{_generate_unique_name(purpose)}"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = Folder(spark, get_checkpoint_dir(spark))
    name = _generate_unique_name("scratch")
    folder.make(name)
    folder.remove_on_exit(name)
    if scope := _current_scope.get():
        scope._made.append((folder, name))
    return folder / name


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete shuffle files as each query ends instead of at a later garbage collection.

    Blocks in concurrent steps may overlap. The last one to exit restores the session's setting.
    """
    with _settings_lock:
        saved_values = _saved_settings.setdefault(spark, [])
        saved_values.append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, saved_values.pop())


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back. The files last until the application exits.

    Use this for an aggregate of a large extract that several downstream steps read. Besides truncating
    the lineage, it lets Spark plan joins using the aggregate's actual size.
    """
    scratch_dir = create_scratch_dir(df.sparkSession)
    df.write.parquet(f"{scratch_dir}/rows")
    materialised_df = df.sparkSession.read.schema(df.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _scratch_dirs_by_df[materialised_df] = scratch_dir
    return materialised_df


def materialise_sequentially(
    spark: SparkSession, dfs: Iterable[DataFrame]
) -> DataFrame:
    """:func:`materialise` the union of one or more ``dfs``, with only one input's shuffle files on disk at a time."""
    scratch_dir = create_scratch_dir(spark)
    with releasing_shuffles(spark):
        for df in dfs:
            df.write.parquet(f"{scratch_dir}/rows", "append", compression="zstd")
    materialised_df = spark.read.schema(df.schema).parquet(f"{scratch_dir}/rows")
    _scratch_dirs_by_df[materialised_df] = scratch_dir
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialise` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if scratch_dir := _scratch_dirs_by_df.pop(df, None):
            Folder(df.sparkSession, scratch_dir).remove("rows")
