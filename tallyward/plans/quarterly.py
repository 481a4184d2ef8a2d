"""Consolidate every hub's quarterly extracts into sixteen report history tables.

A run rejects an incomplete quarter before writing anything. Each history table is then updated
atomically, so an interrupted run can be resumed or safely rerun.
"""

from __future__ import annotations

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from tallyward.functions.periods import validate_periods
from tallyward.operators.reshape import create_empty_df, union_all
from tallyward.plans.steps import side_by_side
from tallyward.reports import (
    casemix,
    codes,
    entry,
    physician_queries,
    precision,
    productivity,
    severity,
)
from tallyward.reports.quality.completeness import (
    IncompleteQuarterError,
    missing_files,
    require_complete,
)
from tallyward.sources.extracts import Extracts, Report, CachedExtracts
from tallyward.storage.files import Folder
from tallyward.storage.history import History
from tallyward.storage.scratch import releasing_shuffles

log = logging.getLogger(__name__)

# Each history table is named after its report. Reports run concurrently and start in this order, slowest first.
HISTORY_REPORTS = (
    severity.coder_war,
    codes.coder_code_rank,
    precision.facility_precision_recall,
    precision.coder_precision_recall,
    precision.coder_lead_facility,
    physician_queries.coder_query_volume,
    physician_queries.facility_query_volume,
    entry.coder_entry_mix,
    entry.facility_entry_mix,
    codes.facility_code_precision,
    codes.hub_code_precision,
    codes.ccmcc_code_precision,
    casemix.coder_hac_rates,
    casemix.coder_case_mix_by_class,
    casemix.coder_case_mix,
    productivity.coder_productivity,
)
HISTORY_NAMES = tuple(report.__name__ for report in HISTORY_REPORTS)


class ReportFailedError(RuntimeError):
    """Raised when ``report`` fails and aborts the run. The original exception is chained as the cause."""

    def __init__(self, report: str, quarters: list[str]):
        super().__init__(f"report {report} failed for {', '.join(quarters)}")
        self.report = report


class HistoryConsolidator:
    """Loads quarters of ``extracts`` into the history tables in ``output_dir``, retaining ``keep_thru`` and later."""

    def __init__(
        self,
        spark: SparkSession,
        extracts: Extracts,
        output_dir: str,
        keep_thru: str | None = None,
    ):
        self.spark = spark
        self.extracts = extracts
        self.keep_thru = keep_thru
        self.histories = {
            name: History(spark, f"{output_dir}/{name}", keep_thru)
            for name in HISTORY_NAMES
        }
        self._attempts = Folder(spark, f"{output_dir}/_attempts")

    @cached_property
    def _missing(self) -> dict[str, dict[int, list[str]]]:
        return missing_files(self.extracts)

    def complete_quarters(self) -> list[str]:
        """Return the quarters that every hub has delivered in full, oldest first."""
        return [qtr for qtr, missing in self._missing.items() if not missing]

    def run(self, qtr: str, resume: bool = False) -> None:
        """Consolidate one quarter, overwriting any previous results for it.

        With ``resume``, skip the history tables that the quarter's last attempt completed.
        Raises :class:`IncompleteQuarterError` or :class:`ReportFailedError`.
        """
        validate_periods(qtr, self.keep_thru)
        require_complete(self._missing, qtr)
        self._consolidate([qtr], resume)

    def backfill(self, resume: bool = False) -> list[IncompleteQuarterError]:
        """Consolidate every complete quarter in the extracts, oldest first, and return errors for the incomplete ones.

        Reports have no cross-quarter dependencies, so each is computed for all complete quarters in one pass.
        """
        errors = [
            IncompleteQuarterError(qtr, missing)
            for qtr, missing in self._missing.items()
            if missing
        ]
        for error in errors:
            log.warning("%s", error)
        if quarters := self.complete_quarters():
            validate_periods(*quarters, self.keep_thru)
            self._consolidate(quarters, resume)
        return errors

    def stored_counts(self) -> DataFrame:
        """Return ``n_rows`` per ``history`` and ``qtr``, counted from the stored tables."""
        tables = [
            history.read().select(lit(name).alias("history"), "qtr")
            for name, history in self.histories.items()
            if history.exists()
        ]
        df = (
            union_all(tables)
            if tables
            else create_empty_df(
                self.spark, StructType.fromDDL("history string, qtr string")
            )
        )
        return df.groupBy("history", "qtr").agg(count("*").alias("n_rows"))

    def _attempt(self, quarters: list[str], resume: bool) -> str:
        """Return the attempt ID used to tag writes: the latest for these quarters if resuming, otherwise a new one."""
        run_key = f"{quarters[0]}-{quarters[-1]}-{len(quarters)}"
        previous_attempts = self._attempts.glob(f"{run_key}/*.started")
        if resume and previous_attempts:
            return previous_attempts[-1]
        attempt_id = f"{run_key}/{len(previous_attempts) + 1:06d}.started"
        self._attempts.create_text(attempt_id, "")
        return attempt_id

    def _consolidate(self, quarters: list[str], resume: bool) -> None:
        attempt_id = self._attempt(quarters, resume)
        extracts = CachedExtracts(self.extracts.for_quarters(quarters))
        steps = [
            partial(self._store, report, extracts, quarters, attempt_id)
            for report in HISTORY_REPORTS
        ]
        with releasing_shuffles(self.spark):
            side_by_side(self.spark, steps)

    def _store(
        self, report: Report, extracts: Extracts, quarters: list[str], attempt_id: str
    ) -> None:
        name = report.__name__
        history = self.histories[report.__name__]
        try:
            if history.last_tag() == attempt_id:
                log.info("%s was finished before the restart", name)
                return
            history.add_in_turn(report(extracts), quarters, attempt_id)
            log.info("stored %s for %s", name, ", ".join(quarters))
        except Exception as error:
            raise ReportFailedError(name, quarters) from error


def run_quarter(
    spark: SparkSession,
    qtr: str,
    keep_thru: str | None,
    input_dir: str,
    output_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Consolidate one quarter of the extracts in ``input_dir`` and return the row counts of all history tables."""
    consolidator = HistoryConsolidator(
        spark, Extracts.in_folder(spark, input_dir), output_dir, keep_thru
    )
    consolidator.run(qtr, resume)
    return consolidator.stored_counts()
