"""Check that live tables match their reference SQL regardless of micro-batch boundaries or crash timing."""

from __future__ import annotations

import os
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyward.sources.schemas import REPORTS_BY_TABLE
from tallyward.storage.table import StoredTable
from tallyward.streaming import (
    LIVE_TABLES,
    CodeRejections,
    CurrentVisits,
    MonthlyQueries,
    PrecisionHistory,
)
from tests.support.ahead import submit_test_jobs
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_tables_equal, rows_of, run_named_sql
from tests.support.tables import make_arrow_table

TABLE_FACTORIES = {
    **LIVE_TABLES,
    "precision_history": partial(PrecisionHistory, keep_thru="2018.1"),
}


def _write_to_inbox(folder: Path, name: str, **tables: list[dict]) -> None:
    for table, rows in tables.items():
        (folder / "inbox" / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), folder / "inbox" / table / f"{name}.parquet"
        )


def _inject_crash_after_write(live_table):
    """Patch the live table to fail after writing a batch, before the stream commits it to the checkpoint."""
    original_update = live_table.update

    def update_and_crash(*args):
        original_update(*args)
        raise OSError("made-up crash")

    live_table.update = update_and_crash
    return live_table


@pytest.fixture(scope="module")
def replayed(request, spark, tmp_path_factory):
    tables = generate_edge_case_tables(seed=1)
    root = tmp_path_factory.mktemp("streams")

    def replay(name: str):
        folder = root / name
        make_live_table = partial(
            TABLE_FACTORIES[name],
            spark,
            str(folder / "inbox"),
            str(folder / "table"),
            max_files_per_batch=1,
        )
        _write_to_inbox(
            folder, "first", **{table: tables[table][::3] for table in REPORTS_BY_TABLE}
        )
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            _inject_crash_after_write(make_live_table()).catch_up()
        for part in (1, 2):
            _write_to_inbox(
                folder,
                f"later-{part}",
                **{table: tables[table][part::3] for table in REPORTS_BY_TABLE},
            )
        make_live_table().catch_up()
        return make_live_table().read().toArrow()

    yield from submit_test_jobs(request, replay)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_matches_reference_sql_after_out_of_order_batches_and_crash(
    name, replayed, awkward_dir
):
    assert_tables_equal(replayed[name].result(), run_named_sql(name, awkward_dir))


def test_shuffle_partitions_scale_with_listing_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    original_stage = StoredTable.stage
    partition_counts = []
    session.conf.set("spark.sql.shuffle.partitions", 2)
    n_codes = 2 * spark.sparkContext.defaultParallelism
    header_rows = [
        {"line_no": 50_000 * n, "dx_proc": f"Dx: C{n:04d}-c"} for n in range(n_codes)
    ]
    detail_rows = [
        {"line_no": 50_000 * n + 40_000, "visit_id": "v", "code_action": "Accepted"}
        for n in range(n_codes)
    ]

    def stage_spy(table, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        partition_counts.append(
            set(
                re.findall(
                    r"hashpartitioning\(.*(?:block|line_no|code)#.*, (\d+)\), [A-Z]",
                    plan,
                )
            )
        )
        return original_stage(table, df)

    monkeypatch.setattr(
        "tallyward.streaming.code_rejections.ROWS_PER_TASK", 2, raising=False
    )
    monkeypatch.setattr(StoredTable, "stage", stage_spy)
    _write_to_inbox(tmp_path, "all", suggestion_listing=header_rows + detail_rows)
    live_table = CodeRejections(
        session, str(tmp_path / "inbox"), str(tmp_path / "table")
    )
    live_table.catch_up()
    assert rows_of(live_table.read(), "code", "n_accepted") == [
        (f"C{n:04d}", 1) for n in range(n_codes)
    ]
    assert partition_counts == [{str(n_codes)}] * 2


def test_late_arriving_header_reassigns_previously_counted_rows(spark, tmp_path):
    live_table = CodeRejections(spark, str(tmp_path / "inbox"), str(tmp_path / "table"))
    detail_rows = [
        {"line_no": line_no, "visit_id": "v", "code_action": "Rejected"}
        for line_no in (2, 3, 5, 6, 7)
    ]
    _write_to_inbox(
        tmp_path,
        "first",
        suggestion_listing=[{"line_no": 1, "dx_proc": "Dx: A-a"}, *detail_rows],
    )
    live_table.catch_up()
    assert rows_of(live_table.read(), "code", "n_refused") == [("A", 5)]

    _write_to_inbox(
        tmp_path, "late", suggestion_listing=[{"line_no": 4, "dx_proc": "Dx: B-b"}]
    )
    os.utime(tmp_path / "inbox/suggestion_listing/late.parquet", (1e9, 1e9))
    live_table.catch_up()
    assert rows_of(live_table.read(), "code", "n_refused") == [("A", 2), ("B", 3)]
    assert rows_of(live_table.table.read(), "line_no", "last_line_no") == [
        (1, 3),
        (4, 7),
    ]


@pytest.mark.parametrize(
    ("kind", "table", "most"),
    [(CurrentVisits, "visit_listing", 1), (CodeRejections, "suggestion_listing", 101)],
)
def test_single_row_update_has_bounded_write_amplification(
    spark, tmp_path, kind, table, most
):
    live_table = kind(spark, str(tmp_path / "inbox"), str(tmp_path / "table"))
    rows = [
        {"hub": n % 20, "visit_id": str(n), "dx_proc": f"Dx: {n}-x"}
        for n in range(1000)
    ]
    _write_to_inbox(tmp_path, "large", **{table: rows})
    live_table.catch_up()
    existing_files = set((tmp_path / "table").rglob("*.parquet"))
    _write_to_inbox(
        tmp_path, "small", **{table: [{"hub": 0, "line_no": 5000, "visit_id": "0"}]}
    )
    live_table.catch_up()
    new_files = set((tmp_path / "table").rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= most
    assert live_table.read().count() == 1000


def test_advancing_keep_thru_expires_stored_quarters(spark, tmp_path):
    row = {"coder": "A (a)", "facility": "North"}
    for qtr in ("2018.1", "2018.2"):
        _write_to_inbox(tmp_path, qtr, precision_extract=[{**row, "qtr": qtr}])
        live_table = PrecisionHistory(
            spark, str(tmp_path / "inbox"), str(tmp_path / "table"), keep_thru=qtr
        )
        live_table.catch_up()
        assert rows_of(live_table.read(), "qtr") == [(qtr,)]


def test_live_table_is_empty_before_data_arrives(spark, tmp_path):
    live_table = MonthlyQueries(spark, str(tmp_path / "inbox"), str(tmp_path / "table"))
    live_table.catch_up()
    assert live_table.read().columns == ["period", "facility", "n_queries", "n_agreed"]
    assert live_table.read().isEmpty()
