"""Tests for the query plan properties required to scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from tallyward import jobs
from tallyward.operators.fill import forward_fill
from tallyward.operators.group_stats import with_group_stats
from tallyward.operators.joins import null_safe_join
from tallyward.plans.quarterly import HistoryConsolidator
from tallyward.reports.codes import coder_code_detail
from tallyward.reports.suggestions import low_precision_accounts
from tallyward.reports.visits import visit_facility, visit_lines
from tallyward.sources.extracts import Extracts
from tests.support.tables import make_extracts


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition, with all columns evaluated."""
    counts = (
        df.groupBy(spark_partition_id())
        .agg(count("*").alias("n"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row.n for row in counts) / sum(row.n for row in counts)


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with thresholds low enough that small tables are planned like large ones."""
    session = spark.newSession()
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module")
def one_big_file(cluster):
    """Simulate a single skewed file in which one coder has a third of the rows."""
    line_no = col("id")
    return cluster.range(300_000, numPartitions=16).select(
        lit("2018.1").alias("qtr"),
        lit(1).alias("hub"),
        line_no.alias("line_no"),
        when(line_no % 3 == 0, -1).otherwise(line_no % 1000).alias("coder_id"),
        when(line_no % 50_000 == 0, line_no).alias("heading"),
    )


def test_forward_fill_distributes_single_file_across_partitions(one_big_file):
    assert (
        _max_partition_fraction(forward_fill(one_big_file, ["heading"], block_bits=10))
        < 0.1
    )


def test_group_stats_are_lazy_and_avoid_partition_skew(one_big_file):
    with_group_stats(
        one_big_file.filter(raise_error("started").isNull()),
        ["coder_id"],
        {"n": F.sum("line_no")},
    )
    assert (
        _max_partition_fraction(
            with_group_stats(one_big_file, ["coder_id"], {"n": F.sum("line_no")})
        )
        < 0.1
    )


@pytest.mark.parametrize(
    "report", [coder_code_detail, low_precision_accounts, visit_facility]
)
def test_reports_avoid_partition_skew_without_broadcast(cluster, one_big_file, report):
    key = format_string("%03d", col("coder_id") + 1)
    line_no = col("line_no")
    label = format_string("Dx: %s-x", key)
    columns_by_table = {
        "code_extract": {
            "report": when(line_no % 2 == 0, "CAC003_ip_cdr").otherwise(
                "CAC003_ip_fac"
            ),
            "coder": format_string("(%s)", key),
            "dx_proc": label,
            "all_suggested": lit(30),
        },
        "suggestion_listing": {
            "dx_proc": label,
            "visit_id": key,
            "line_no": line_no * 64,
        },
        "visit_listing": {"visit_id": concat(key, line_no)},
    }
    extracts = make_extracts(
        cluster,
        facilities=[
            {
                "facility": "Big",
                "hub": 1,
                "id_field": "visit_id",
                "id_prefixes": ["000"],
            }
        ],
        precision_extract=[{"coder": "(000)", "facility": "Big"}],
        code_book=[{"code": "000"}],
    )
    skewed_tables = {
        name: one_big_file.withColumns(columns)
        .unionByName(extracts[name], True)
        .select(extracts[name].columns)
        for name, columns in columns_by_table.items()
    }
    report_df = report(extracts.replacing(**skewed_tables))
    assert (
        "Broadcast" not in _get_physical_plan(report_df)
        and _max_partition_fraction(report_df) < 0.1
    )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table written during the test."""
    plans = []

    def wrap_write(write):
        return lambda writer, *args, **options: (
            plans.append(_get_physical_plan(writer._df)),
            write(writer, *args, **options),
        )

    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
        )
    return plans


def test_quarterly_reports_share_source_scans(
    cluster, small_dir, tmp_path, written_plans
):
    session = cluster.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    HistoryConsolidator(
        session, Extracts.in_folder(session, small_dir), str(tmp_path)
    ).run("2018.1")
    scan_counts = {
        name: "".join(written_plans).count(f"/{name}.parquet")
        for name in ("code_extract", "precision_extract")
    }
    assert scan_counts == {"code_extract": 3, "precision_extract": 2}


def test_box_score_forward_fills_listing_once(cluster, small_dir, written_plans):
    plans = [
        _get_physical_plan(jobs.coder_box_score(cluster, small_dir)),
        *written_plans,
    ]
    assert "".join(plans).count("/visit_listing.parquet") == 2


def test_join_to_unmaterialised_aggregate_splits_skewed_key(one_big_file):
    agg_df = one_big_file.groupBy("coder_id").agg(F.max("line_no").alias("last"))
    assert _max_partition_fraction(null_safe_join(one_big_file, agg_df)) < 0.1


def test_broadcast_joins_respect_session_threshold(spark, cluster, sample_dir):
    assert "BroadcastHashJoin" in _get_physical_plan(
        jobs.physician_query_lines(spark, sample_dir)
    )
    assert "BroadcastHashJoin" not in _get_physical_plan(
        jobs.physician_query_lines(cluster, sample_dir)
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.precision_lines,
        jobs.visit_drgs,
        jobs.physician_query_lines,
        jobs.visit_facility,
    ],
)
def test_row_level_reports_do_not_shuffle(spark, sample_dir, job):
    assert "Exchange hashpartitioning" not in _get_physical_plan(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job", [jobs.visit_drg_wide, jobs.suggested_code_accounts, jobs.coder_query_context]
)
def test_patient_details_are_never_read(cluster, sample_dir, job):
    assert not re.search(
        r"\b(mrn|patient_name|remarks)\b", _get_physical_plan(job(cluster, sample_dir))
    )


def test_quarter_filter_is_pushed_down_to_every_scan(cluster, sample_dir):
    plan = _get_physical_plan(
        visit_lines(Extracts.in_folder(cluster, sample_dir).for_quarters(["2018.1"]))
    )
    filters = re.findall(r"PushedFilters: \[(.*?)], ReadSchema", plan)
    assert filters and all(
        "EqualTo(qtr,2018.1)" in scan_filters for scan_filters in filters
    )


def test_top_n_limit_is_applied_before_shuffle(cluster, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        _get_physical_plan(jobs.top_coder_codes(cluster, sample_dir)),
    )
