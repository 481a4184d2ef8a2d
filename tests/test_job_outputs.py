"""Tests for the files and tables that jobs write to their output directory."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql.functions import lit

from tallyward import jobs
from tallyward.cli import JOBS
from tallyward.plans.histories import update_history, write_history_reports
from tallyward.reports.physician_queries import coder_query_volume
from tallyward.reports.visits import visit_drg_wide
from tallyward.sources.extracts import Extracts
from tallyward.storage.export import read_export
from tallyward.storage.history import History
from tallyward.storage.table import StoredTable
from tests.support.compare import assert_tables_equal, rows_of, run_named_sql
from tests.support.tables import make_extracts


def test_job_rerun_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        history_df = jobs.coder_productivity(spark, small_dir, str(tmp_path))
        assert_tables_equal(history_df, run_named_sql("coder_productivity", small_dir))


def test_update_history_clears_quarter_with_no_remaining_rows(spark, tmp_path):
    for response, expected in [
        ("Agreed", [("2018.1",), ("2018.2",)]),
        ("Withdrawn/Not Applicable", [("2018.2",)]),
    ]:
        rows = [
            {"provider_response": response},
            {"qtr": "2018.2", "provider_response": "Agreed"},
        ]
        extracts = make_extracts(
            spark, query_listing=[{"visit_id": "v", **row} for row in rows]
        )
        assert (
            rows_of(
                update_history(
                    spark, coder_query_volume, extracts, f"{tmp_path}/volume"
                ),
                "qtr",
            )
            == expected
        )


def test_history_reports_match_reference_sql_and_flag_missing_values(
    spark, sample_dir, tmp_path
):
    for job in (
        jobs.coder_precision_recall,
        jobs.facility_precision_recall,
        jobs.coder_war,
    ):
        job(spark, sample_dir, f"{tmp_path}/store")
    for name, report_df in write_history_reports(
        spark, f"{tmp_path}/store", f"{tmp_path}/reports"
    ).items():
        assert_tables_equal(report_df, run_named_sql(name, sample_dir))

    history = History(spark, f"{tmp_path}/store/coder_precision_recall")
    history.replace_quarters(
        history.read_quarters(["2018.2"]).withColumn(
            "recall_rate", lit(None).cast("double")
        )
    )
    profile_df = write_history_reports(
        spark, f"{tmp_path}/store", f"{tmp_path}/reports"
    )["precision_history_profile"]
    assert rows_of(
        profile_df.filter("history = 'coder_precision_recall' and n_missing > 0"), "qtr"
    ) == [("2018.2",)]


def test_visit_export_is_complete_and_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        totals_df = jobs.hub_quarter_export(spark, small_dir, str(tmp_path))
    assert_tables_equal(totals_df, run_named_sql("hub_quarter_export", small_dir))
    exported_df = read_export(
        f"{tmp_path}/hub_quarter_export",
        like=visit_drg_wide(Extracts.in_folder(spark, small_dir)),
    )
    assert_tables_equal(exported_df, run_named_sql("visit_drg_wide", small_dir))


def test_scorecard_export_is_partitioned_by_quarter_and_hub(spark, small_dir, tmp_path):
    expected_keys = rows_of(
        jobs.coder_scorecard(spark, small_dir, str(tmp_path)), "qtr", "hub", "coder_id"
    )
    exported_keys = []
    for path in tmp_path.rglob("*.csv"):
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines()):
            assert path.parts[-3:-1] == (
                f"for_qtr={row['qtr']}",
                f"for_hub={row['hub']}",
            )
            exported_keys.append((row["qtr"], int(row["hub"]), row["coder_id"]))
    assert sorted(exported_keys) == expected_keys


def test_format_findings_identify_lines_without_patient_data(
    spark, awkward_dir, tmp_path
):
    counts = rows_of(
        jobs.extract_format_check(spark, awkward_dir, str(tmp_path)), "n_lines"
    )
    findings_df = StoredTable(spark, f"{tmp_path}/format_findings").read()
    assert findings_df.columns == ["qtr", "hub", "report", "line_no", "rule"]
    assert findings_df.distinct().count() == sum(n for n, in counts)


def test_every_job_is_documented():
    reports_doc = (Path(__file__).parent.parent / "docs" / "reports.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in JOBS if f"`{name}`" not in reports_doc] == []
