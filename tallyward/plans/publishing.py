"""Publish the visit-level tables for analysts, and provide an example SQL query over them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.periods import validate_periods
from tallyward.plans.steps import side_by_side
from tallyward.reports.precision import coder_lead_facility
from tallyward.reports.visits import apr_cases, ms_cases, visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.storage.catalog import Catalog

VISIT_KEY = ("hub", "visit_id")
VISIT_REPORTS = (visit_lines, apr_cases, ms_cases, coder_lead_facility)

# Join each visit's latest line to its cases. The three tables are bucketed identically, so no shuffle is needed.
MATCHED_VISITS_SQL = """
    WITH lines AS (
        SELECT hub, visit_id, count(*) AS n_lines, max(struct(qtr, line_no, coder_id)) AS latest
        FROM visit_lines_all
        GROUP BY hub, visit_id
    ),
    apr AS (SELECT hub, visit_id, count(*) AS n, max(soi) AS max_soi FROM apr_cases_all GROUP BY hub, visit_id),
    ms AS (SELECT hub, visit_id, count(*) AS n FROM ms_cases_all GROUP BY hub, visit_id)
    SELECT
        hub, visit_id, n_lines, coalesce(apr.n, 0) AS n_apr_cases, coalesce(ms.n, 0) AS n_ms_cases, max_soi,
        latest.qtr AS last_qtr, latest.coder_id
    FROM lines
    LEFT JOIN apr USING (hub, visit_id)
    LEFT JOIN ms USING (hub, visit_id)
"""
VISIT_OVERVIEW_SQL = f"""
    SELECT visits.*, coalesce(lead_facility, '0') AS lead_facility
    FROM ({MATCHED_VISITS_SQL}) AS visits
    LEFT JOIN coder_lead_facility_all AS homes ON homes.qtr = last_qtr AND homes.coder_id = visits.coder_id
"""


def publish_history(
    catalog: Catalog,
    name: str,
    rows: DataFrame,
    quarters: Sequence[str] = (),
    keep_thru: str | None = None,
) -> None:
    """Publish a report's rows as ``<name>_all``. Visit-level rows are bucketed by the visit join key."""
    bucket_keys = VISIT_KEY if set(VISIT_KEY) <= set(rows.columns) else ()
    catalog.publish(f"{name}_all", rows, bucket_keys, quarters, keep_thru)


def publish_visit_tables(
    spark: SparkSession,
    catalog: Catalog,
    extracts: Extracts,
    qtr: str | None = None,
    keep_thru: str | None = None,
) -> None:
    """Publish ``VISIT_REPORTS`` for one quarter, or for all quarters in the extracts."""
    validate_periods(qtr, keep_thru)
    quarters, selected_extracts = (
        ([qtr], extracts.for_quarters([qtr])) if qtr else ([], extracts)
    )
    publish = partial(publish_history, catalog, quarters=quarters, keep_thru=keep_thru)
    side_by_side(
        spark,
        [
            partial(publish, report.__name__, report(selected_extracts))
            for report in VISIT_REPORTS
        ],
    )


def visit_overview(spark: SparkSession) -> DataFrame:
    """Query the published tables for each visit's line and case counts across all quarters, and its latest coder."""
    return spark.sql(VISIT_OVERVIEW_SQL)
