"""Tests for publishing histories as Spark SQL catalog tables."""

from __future__ import annotations

import pytest

from tallyward.cli import main
from tallyward.plans.publishing import MATCHED_VISITS_SQL, visit_overview
from tallyward.storage.catalog import Catalog
from tests.support.compare import assert_tables_equal, rows_of, run_named_sql
from tests.support.tables import make_df


def test_published_visit_tables_join_without_shuffle(spark, small_dir, tmp_path):
    assert (
        main(["publish", "--data", small_dir, "--catalog", f"{tmp_path}/published"])
        == 0
    )
    expected = run_named_sql("apr_cases", small_dir)
    assert_tables_equal(
        spark.table("apr_cases_all").select(expected.column_names), expected
    )
    assert_tables_equal(
        visit_overview(spark), run_named_sql("visit_overview", small_dir)
    )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 2000)
    for query in (
        MATCHED_VISITS_SQL,
        "SELECT * FROM apr_cases_all JOIN ms_cases_all USING (hub, visit_id)",
    ):
        plan = session.sql(query)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_catalog_table_reflects_updates_and_can_be_reregistered(spark, tmp_path):
    def make_catalog() -> Catalog:
        return Catalog(spark, f"{tmp_path}/our tables", "analysts", n_buckets=2)

    make_catalog().publish(
        "stays", make_df(spark, "id string, qtr string", [("a", "2018.09")]), ["id"]
    )
    original_files = set(tmp_path.rglob("qtr=2018.09/*"))
    for _ in range(2):
        make_catalog().publish(
            "stays", make_df(spark, "id string, qtr string", [("b", "2018.10")])
        )
    assert rows_of(spark.table("analysts.stays")) == [
        ("a", "2018.09"),
        ("b", "2018.10"),
    ]
    assert set(tmp_path.rglob("qtr=2018.09/*")) == original_files

    make_catalog().history("stays", "2018.10").merge(
        make_df(spark, "id string, qtr string, los int", [("b", "2018.10", 3)])
    )
    spark.sql("DROP DATABASE analysts CASCADE")
    assert make_catalog().register_all() == ["analysts.stays"]
    assert rows_of(spark.sql("SELECT qtr, los FROM analysts.stays WHERE id = 'b'")) == [
        ("2018.10", 3)
    ]


def test_publish_rejects_conflicting_or_invalid_table_names(spark, tmp_path):
    df = make_df(spark, "id string, qtr string", [("a", "2018.1")])
    df.write.saveAsTable("theirs")
    for name, message in [("theirs", "is taken"), ("x; drop", "is no name")]:
        with pytest.raises(ValueError, match=message):
            Catalog(spark, str(tmp_path)).publish(name, df.limit(0))
    assert spark.table("theirs").count() == 1 and not list(tmp_path.iterdir())
