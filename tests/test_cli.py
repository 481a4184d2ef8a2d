"""End-to-end CLI tests, from hub input files to stored histories."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tallyward.cli import JOBS, main
from tests.support.compare import assert_tables_equal, run_named_sql
from tests.support.tables import make_arrow_table


def test_report_writes_to_output_path(spark, small_dir, tmp_path):
    assert (
        main(
            [
                "report",
                "visit_lines",
                "--data",
                small_dir,
                "--to",
                f"{tmp_path}/out",
                "--format",
                "parquet",
            ]
        )
        == 0
    )
    assert_tables_equal(
        pq.read_table(tmp_path / "out"), run_named_sql("visit_lines", small_dir)
    )


def test_quarter_partitions_are_stored_expired_and_listed_as_unused(
    spark, small_dir, tmp_path, capsys
):
    for qtr in ("2017.4", "2018.1"):
        assert (
            main(
                [
                    "report",
                    "coder_productivity",
                    "--data",
                    small_dir,
                    "--store",
                    str(tmp_path),
                    "--qtr",
                    qtr,
                ]
            )
            == 0
        )
    assert main(["expire", "2018.1", "--output", str(tmp_path)]) == 0
    assert [
        partition.name for partition in (tmp_path / "coder_productivity").iterdir()
    ] == ["qtr=2018.1"]
    capsys.readouterr()
    assert main(["unused", str(tmp_path)]) == 0
    assert [
        line.rpartition("/")[2] for line in capsys.readouterr().out.splitlines()
    ] == ["qtr=2017.4"]


def test_report_warns_without_store_and_rejects_unsupported_qtr_option(
    spark, small_dir, capsys
):
    assert main(["report", "coder_productivity", "--data", small_dir]) == 0
    assert "name a folder with --store" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="takes no qtr"):
        main(["report", "visit_lines", "--data", small_dir, "--qtr", "2018.1"])


def test_report_can_be_filtered_and_sorted(spark, small_dir, capsys):
    options = ["--where", "hub IS NULL", "--largest-first", "qtr"]
    assert main(["report", "hub_overview", "--data", small_dir, *options]) == 0
    printed_quarters = [
        line.split("|")[1]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|20")
    ]
    assert printed_quarters == sorted(
        set(run_named_sql("hub_overview", small_dir)["qtr"].to_pylist()), reverse=True
    )


def test_completeness_check_fails_and_reports_missing_files(spark, awkward_dir, capsys):
    assert main(["check", "2018.1", "--data", awkward_dir]) == 0
    assert main(["check", "2018.4", "--data", awkward_dir]) == 1
    assert "quarter 2018.4 is incomplete: hub " in capsys.readouterr().err


def test_invalid_input_directory_fails_without_writing(spark, tmp_path, capsys):
    assert main(["load", f"{tmp_path}/nowhere", "--data", str(tmp_path)]) == 1
    assert main(["report", "visit_lines", "--data", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert (
        "no report file or lookup table in" in stderr
        and "no table visit_listing in" in stderr
    )
    assert not list(tmp_path.iterdir())


def test_follow_prints_live_table_and_retains_previous_version(spark, tmp_path, capsys):
    (tmp_path / "visit_listing").mkdir()
    for visit_id in ("00123", "00124"):
        listing = make_arrow_table("visit_listing", [{"visit_id": visit_id}])
        pq.write_table(listing, tmp_path / "visit_listing" / f"{visit_id}.parquet")
        assert (
            main(
                [
                    "follow",
                    "current_visits",
                    "--inbox",
                    str(tmp_path),
                    "--output",
                    f"{tmp_path}/output",
                ]
            )
            == 0
        )
        assert visit_id in capsys.readouterr().out
    assert main(["unused", f"{tmp_path}/output"]) == 0
    [unused_path] = capsys.readouterr().out.splitlines()
    assert pq.read_table(unused_path)["visit_id"].to_pylist() == ["00123"]


def test_list_describes_every_job_and_unknown_jobs_are_rejected(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == JOBS.keys() and all(
        text.endswith(".") for text in descriptions.values()
    )
    with pytest.raises(SystemExit):
        main(["report", "no_such_job", "--data", "anywhere"])
