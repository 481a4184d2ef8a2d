"""Update, expire and report on the history tables outside a quarterly run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward.functions.periods import validate_periods
from tallyward.operators.reshape import union_all
from tallyward.plans.quarterly import HISTORY_NAMES
from tallyward.reports.precision.coders import (
    find_low_precision_streaks,
    compute_quarter_trend,
)
from tallyward.reports.precision.facilities import precision_profile
from tallyward.reports.severity.scores import war_chart
from tallyward.sources.extracts import Extracts, Report
from tallyward.sources.schemas import REPORTS_BY_TABLE
from tallyward.storage.history import History, list_quarters
from tallyward.storage.plain_table import PlainTable


def update_history(
    spark: SparkSession,
    report: Report,
    extracts: Extracts,
    path: str,
    qtr: str | None = None,
    keep_thru: str | None = None,
) -> DataFrame:
    """Run a report for ``qtr``, or for every quarter in its source extracts, and return its full history.

    Each of those quarters is overwritten, even if it now has no rows.
    """
    validate_periods(qtr, keep_thru)
    history = History(spark, path, keep_thru)
    source_quarters = []

    def read_and_track_table(name: str) -> DataFrame:
        if name in REPORTS_BY_TABLE:
            source_quarters.append(extracts[name].select("qtr"))
        return extracts[name]

    if qtr:
        history.replace_quarters(report(extracts.for_quarters([qtr])), [qtr])
    else:
        report_df = report(Extracts(read_and_track_table))
        history.replace_quarters(
            report_df,
            list_quarters(union_all(source_quarters)) if history.exists() else [],
        )
    return history.read()


def expire_histories(spark: SparkSession, history_dir: str, keep_thru: str) -> None:
    """Expire quarters before ``keep_thru`` from all sixteen history tables. Their files are retired, not deleted."""
    for name in HISTORY_NAMES:
        History(spark, f"{history_dir}/{name}", keep_thru).expire()


def write_history_reports(
    spark: SparkSession, history_dir: str, output_dir: str
) -> dict[str, DataFrame]:
    """Write the profile, chart and trend reports using only the history tables, and return the written tables.

    Past extracts are not required. Histories are read as is, so data lost in a faulty load is not recomputed.
    """
    coders, facilities, war = (
        History(spark, f"{history_dir}/{name}").read()
        for name in ("coder_precision_recall", "facility_precision_recall", "coder_war")
    )
    reports = {
        "precision_history_profile": precision_profile(coders, facilities),
        "war_chart_data": war_chart(war),
        "coder_quarter_trend": compute_quarter_trend(coders),
        "persistent_low_precision": find_low_precision_streaks(coders),
    }
    outputs = {}
    for name, df in reports.items():
        table = PlainTable(
            spark,
            f"{output_dir}/{name}",
            ["qtr" if "qtr" in df.columns else "last_qtr"],
        )
        table.replace_all(df)
        outputs[name] = table.read()
    return outputs
