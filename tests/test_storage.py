"""Tests for history tables, exports and scratch tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error

from tallyward.functions.periods import PeriodError
from tallyward.session import get_checkpoint_dir
from tallyward.storage.export import export_by_hub, read_export
from tallyward.storage.files import Folder
from tallyward.storage.history import History
from tallyward.storage.scratch import materialise, release
from tallyward.storage.table import StoredTable
from tests.support.compare import rows_of
from tests.support.tables import make_df

STORED_ROWS = [
    ("2017.4", 1, 1),
    ("2018.1", 1, None),
    ("2018.1", 2, 2),
    ("2018.2", 1, 3),
]


@pytest.fixture
def rows(spark):
    return lambda *records: make_df(
        spark, "qtr string, hub bigint, n bigint", list(records)
    )


@pytest.fixture
def path(spark, rows, tmp_path) -> str:
    """Return the path of a history table populated by a previous run."""
    history_dir = str(tmp_path / "a history")
    History(spark, history_dir).merge(rows(*STORED_ROWS))
    return history_dir


def read_raw_rows(path: str) -> list[tuple]:
    """Read the directory as plain Parquet, as an external reader would."""
    return rows_of(pq.read_table(path), "qtr", "hub", "n")


def test_merge_expires_old_quarters_and_deduplicates_rows(spark, rows, path):
    history = History(spark, path, keep_thru="2018.1")
    for _ in range(2):
        history.merge(
            rows(
                ("2018.1", 1, None),
                ("2018.1", 2, 9),
                ("2018.1", 2, 9),
                ("2017.3", 1, 0),
            )
        )
        assert rows_of(history.read()) == [
            ("2017.3", 1, 0),
            *STORED_ROWS[1:3],
            ("2018.1", 2, 9),
            STORED_ROWS[3],
        ]


def test_restate_replaces_hub_quarter_without_rewriting_other_quarters(
    spark, rows, path
):
    history = History(spark, path)
    original_files = history.read_quarters(["2017.4"]).inputFiles()
    for _ in range(2):
        history.restate(
            rows(("2018.1", 2, 0), ("2018.2", 1, 0)), rows(("2018.1", 2, 7))
        )
        assert rows_of(history.read()) == [*STORED_ROWS[:2], ("2018.1", 2, 7)]
    assert history.read_quarters(["2017.4"]).inputFiles() == original_files


def test_failed_write_leaves_history_unchanged(spark, rows, path):
    failing_df = (
        rows(("2018.2", 1, 5))
        .repartition(2)
        .withColumn("n", raise_error(col("qtr")).cast("bigint"))
    )
    with pytest.raises(SparkRuntimeException):
        History(spark, path, keep_thru="2018.2").merge(failing_df)
    assert rows_of(History(spark, path).read()) == read_raw_rows(path) == STORED_ROWS


def test_staged_rows_are_hidden_until_commit_and_readers_keep_their_snapshot(
    spark, rows, tmp_path
):
    table = StoredTable(spark, str(tmp_path))
    table.publish(rows(*STORED_ROWS))
    staged_load = table.stage(rows(("2018.2", 4, 4)))
    snapshot_df = table.read()
    table.commit(staged_load)
    assert rows_of(snapshot_df) == STORED_ROWS
    assert rows_of(table.read()) == [*STORED_ROWS[:3], ("2018.2", 4, 4)]


def test_history_remains_readable_as_plain_parquet_across_runs(spark, rows, path):
    History(spark, path).replace_quarters(rows(("2018.1", 5, 5)), ["2018.1", "2018.2"])
    assert (
        rows_of(History(spark, path).read())
        == read_raw_rows(path)
        == [STORED_ROWS[0], ("2018.1", 5, 5)]
    )
    for _ in range(2):
        History(spark, path, keep_thru="2018.1").expire()
        assert (
            rows_of(History(spark, path).read())
            == read_raw_rows(path)
            == [("2018.1", 5, 5)]
        )
    assert [folder.name for folder in Path(path).iterdir()] == ["qtr=2018.1"]


@pytest.mark.parametrize("renames", range(4))
def test_crash_between_renames_causes_no_data_loss(
    spark, rows, path, monkeypatch, renames
):
    original_rename = Folder.rename
    allowed_renames = iter(range(renames))
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder,
            "rename",
            lambda *args: (next(allowed_renames), original_rename(*args)),
        )
        History(spark, path, keep_thru="2018.1").replace_quarters(
            rows(("2018.2", 4, 4))
        )
    expected = [*STORED_ROWS[1:3], ("2018.2", 4, 4)] if renames else STORED_ROWS
    assert rows_of(History(spark, path).read()) == expected
    History(spark, path).replace_quarters(rows())
    assert read_raw_rows(path) == expected


def test_only_files_written_by_current_run_are_deleted(spark, rows, path, tmp_path):
    original_files = {
        (file.parent.name, file.name) for file in Path(path).rglob("*.parquet")
    }
    history = History(spark, path, keep_thru="2018.1")
    for n in (1, 2):
        history.replace_quarters(rows(("2018.3", 1, n)))
    assert original_files < {
        (file.parent.name, file.name) for file in tmp_path.rglob("*.parquet")
    }
    assert len(list(tmp_path.rglob("qtr=2018.3"))) == 1
    assert [Path(folder).name for folder in history.unused_folders()] == ["qtr=2017.4"]


def test_monthly_keys_are_preserved_and_monthly_cutoff_is_rejected_for_quarters(
    spark, rows, path, tmp_path
):
    monthly_rows = [("2018.01", 1, 1), ("2018.10", 1, 2)]
    history = History(spark, str(tmp_path / "monthly"), keep_thru="2018.01")
    history.merge(rows(*monthly_rows))
    assert rows_of(history.read()) == monthly_rows
    with pytest.raises(PeriodError):
        History(spark, path, keep_thru="2018.10").merge(rows(*monthly_rows))


def test_missing_history_raises_and_empty_history_preserves_schema(
    spark, rows, tmp_path
):
    history = History(spark, str(tmp_path / "new"))
    with pytest.raises(FileNotFoundError):
        history.read()
    history.merge(rows())
    assert history.read().dtypes == rows().dtypes


def test_version_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_export_fully_replaces_previous_export(spark, rows, tmp_path):
    export_by_hub(rows(*STORED_ROWS), str(tmp_path / "export"))
    export_path = export_by_hub(rows(*STORED_ROWS[1:3]), str(tmp_path / "export"))
    assert sorted(
        str(hub_dir.relative_to(export_path))
        for hub_dir in Path(export_path).glob("*/*")
    ) == [
        "for_qtr=2018.1/for_hub=1",
        "for_qtr=2018.1/for_hub=2",
    ]
    assert rows_of(read_export(export_path, like=rows())) == STORED_ROWS[1:3]


def test_scratch_tables_are_written_to_checkpoint_dir(spark, rows):
    files = materialise(rows(*STORED_ROWS)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_release_deletes_only_tables_materialised_by_current_run(spark, rows, path):
    scratch_df = materialise(rows(*STORED_ROWS))
    history_df = History(spark, path).read()
    files = [Path(file.removeprefix("file://")) for file in scratch_df.inputFiles()]
    assert all(file.exists() for file in files)
    release(scratch_df, history_df)
    assert (
        not any(file.exists() for file in files) and read_raw_rows(path) == STORED_ROWS
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
