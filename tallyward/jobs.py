"""Job entry points for all reports: ``job(spark, data_dir)`` reads a folder of extract tables and returns a DataFrame.

Jobs that accept an ``output_dir`` also write output there, in a subfolder named after the report. Most of
those write the report's quarters to its history table, overwriting earlier runs of the same quarters, and
return the history; they also accept a single ``qtr`` to run, and ``keep_thru``. Without an ``output_dir`` they
use a temporary folder under ``spark.checkpoint.dir``, which is deleted when the application ends.

Each report's business rules are documented on its function in :mod:`tallyward.reports` or :mod:`tallyward.models`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyward import models
from tallyward.plans.histories import update_history
from tallyward.plans.quarterly import HistoryConsolidator
from tallyward.reports import (
    casemix,
    codes,
    entry,
    physician_queries,
    precision,
    productivity,
    quality,
    scorecards,
    severity,
    suggestions,
    visits,
    volumes,
)
from tallyward.sources.extracts import Extracts, Report
from tallyward.storage.export import export_by_hub
from tallyward.storage.plain_table import PlainTable
from tallyward.storage.scratch import create_scratch_dir
from tallyward.storage.table import StoredTable

# Default retention cutoff: the oldest quarter kept in history tables.
KEEP_THRU = "2018.1"


def _resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    return f"{output_dir or create_scratch_dir(spark)}/{name}"


def _add_to_history(
    report: Report, spark: SparkSession, data_dir: str, output_dir: str | None, **run
) -> DataFrame:
    path = _resolve_output_folder(spark, output_dir, report.__name__)
    return update_history(
        spark, report, Extracts.in_folder(spark, data_dir), path, **run
    )


def quarterly_batch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_thru: str = KEEP_THRU,
) -> DataFrame:
    """Backfill every complete quarter into the sixteen history tables and return the stored row counts."""
    extracts = Extracts.in_folder(spark, data_dir)
    consolidator = HistoryConsolidator(
        spark, extracts, output_dir or create_scratch_dir(spark), keep_thru
    )
    consolidator.backfill()
    return consolidator.stored_counts()


# Precision and recall of suggested codes


def precision_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the four precision extracts from all hubs into one cleaned table."""
    return precision.precision_lines(Extracts.in_folder(spark, data_dir))


def coder_lead_facility(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Assign one lead facility per coder and quarter."""
    return _add_to_history(
        precision.coder_lead_facility, spark, data_dir, output_dir, **run
    )


def coder_precision_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's precision (share of suggestions accepted) and recall (share of their coding covered)."""
    return _add_to_history(
        precision.coder_precision_recall, spark, data_dir, output_dir, **run
    )


def coder_quarter_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coder's precision, recall and volume with the previous quarter."""
    return precision.coder_quarter_trend(Extracts.in_folder(spark, data_dir))


def persistent_low_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coders whose precision stays low for consecutive quarters."""
    return precision.persistent_low_precision(Extracts.in_folder(spark, data_dir))


def facility_precision_recall(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each facility's precision and recall, with the spread among coders at five aggregation levels."""
    return _add_to_history(
        precision.facility_precision_recall, spark, data_dir, output_dir, **run
    )


def precision_level_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up precision and recall by facility, hub, size class, region and company."""
    return precision.precision_level_rollup(Extracts.in_folder(spark, data_dir))


def precision_history_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of the two precision history tables per quarter."""
    return precision.precision_history_profile(Extracts.in_folder(spark, data_dir))


def coder_goal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coder's gap to the goal, with facility and hub statistics."""
    return precision.coder_goal_distance(Extracts.in_folder(spark, data_dir))


def facility_goal_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's gap to the goal and the range among its coders."""
    return precision.facility_goal_distance(Extracts.in_folder(spark, data_dir))


def top_coders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's top five coders by precision and by recall."""
    return precision.top_coders(Extracts.in_folder(spark, data_dir))


def low_coders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coders with low precision or recall, with their facility's mean and maximum."""
    return precision.low_coders(Extracts.in_folder(spark, data_dir))


# Code-level reports


def facility_code_precision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute precision and recall per facility and code."""
    return _add_to_history(
        codes.facility_code_precision, spark, data_dir, output_dir, **run
    )


def hub_code_precision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute precision and recall per hub and code."""
    return _add_to_history(codes.hub_code_precision, spark, data_dir, output_dir, **run)


def ccmcc_code_precision(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute hub-wide precision and recall of inpatient complication (CC/MCC) codes."""
    return _add_to_history(
        codes.ccmcc_code_precision, spark, data_dir, output_dir, **run
    )


def coder_code_rank(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute precision and recall per coder and code, ranking the least accepted first."""
    return _add_to_history(codes.coder_code_rank, spark, data_dir, output_dir, **run)


def code_category_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide precision and recall per clinical category."""
    return codes.code_category_precision(Extracts.in_folder(spark, data_dir))


def coder_code_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every coder-code row with its description, complication flag and lead facility."""
    return codes.coder_code_detail(Extracts.in_folder(spark, data_dir))


def coder_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coder's share of unspecified, chronic and complication codes."""
    return codes.coder_code_patterns(Extracts.in_folder(spark, data_dir))


def facility_code_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's share of unspecified, chronic and complication codes."""
    return codes.facility_code_patterns(Extracts.in_folder(spark, data_dir))


def code_refusal_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rarely accepted codes as needing engine tuning or coder coaching."""
    return codes.code_refusal_cause(Extracts.in_folder(spark, data_dir))


def top_coder_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's top ten coder-code rows by volume."""
    return codes.top_coder_codes(Extracts.in_folder(spark, data_dir))


def top_facility_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's top ten complication codes and facility diagnoses by volume."""
    return codes.top_facility_codes(Extracts.in_folder(spark, data_dir))


# Entry methods


def entry_method_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the entry-method sheets into one long-format table with standardised method names."""
    return entry.entry_method_counts(Extracts.in_folder(spark, data_dir))


def entry_method_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sheet row's codes by entry-method family."""
    return entry.entry_method_families(Extracts.in_folder(spark, data_dir))


def coder_entry_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's mix of assisted and manual code entry."""
    return _add_to_history(entry.coder_entry_mix, spark, data_dir, output_dir, **run)


def facility_entry_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each facility's mix of assisted and manual code entry."""
    return _add_to_history(entry.facility_entry_mix, spark, data_dir, output_dir, **run)


# Case mix and hospital-acquired conditions


def coder_case_mix_by_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's case mix by grouper and financial class."""
    return _add_to_history(
        casemix.coder_case_mix_by_class, spark, data_dir, output_dir, **run
    )


def coder_case_mix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's case mix per grouper across all financial classes."""
    return _add_to_history(casemix.coder_case_mix, spark, data_dir, output_dir, **run)


def coder_hac_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's rate of hospital-acquired conditions and their payment impact."""
    return _add_to_history(casemix.coder_hac_rates, spark, data_dir, output_dir, **run)


def hac_reporting_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and expected hospital-acquired conditions per coder."""
    return casemix.hac_reporting_variance(Extracts.in_folder(spark, data_dir))


# Productivity


def coder_productivity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Combine the productivity extracts from all hubs into one table."""
    return _add_to_history(
        productivity.coder_productivity, spark, data_dir, output_dir, **run
    )


def facility_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate coders' minutes per visit by lead facility."""
    return productivity.facility_productivity(Extracts.in_folder(spark, data_dir))


def coder_drg_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coder's minutes per patient day with their region's for the same DRGs."""
    return productivity.coder_drg_pace(Extracts.in_folder(spark, data_dir))


def coder_normalised_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise inpatient coding minutes by patient days, DRG weight and expected length of stay."""
    return productivity.coder_normalised_productivity(
        Extracts.in_folder(spark, data_dir)
    )


# Visits and DRGs


def visit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per coded visit, without patient names or numbers."""
    return visits.visit_lines(Extracts.in_folder(spark, data_dir))


def visit_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each visit's facility using its hub's prefix rules."""
    return visits.visit_facility(Extracts.in_folder(spark, data_dir))


def facility_prefix_discovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each hub's prefix rules from visits with a known facility, and write the rules and their exceptions."""
    proposal = visits.discover_prefixes(Extracts.in_folder(spark, data_dir))
    rules_table, exceptions_table = (
        PlainTable(spark, _resolve_output_folder(spark, output_dir, name), ["hub"])
        for name in ("proposed_prefixes", "prefix_exceptions")
    )
    rules_table.replace_all(proposal.rules)
    exceptions_table.replace_all(proposal.exceptions)
    return rules_table.read()


def visit_drgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine primary and secondary DRGs into one long-format table."""
    return visits.visit_drgs(Extracts.in_folder(spark, data_dir))


def apr_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every APR case with its severity, mortality risk and weight above replacement."""
    return visits.apr_cases(Extracts.in_folder(spark, data_dir))


def ms_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every MS case with its weight and expected lengths of stay."""
    return visits.ms_cases(Extracts.in_folder(spark, data_dir))


def visit_drg_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's APR and MS results in wide format."""
    return visits.visit_drg_wide(Extracts.in_folder(spark, data_dir))


def missing_grouper_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits that are missing an APR or an MS result."""
    return visits.missing_grouper_audit(Extracts.in_folder(spark, data_dir))


def coder_ms_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coder's cases per MS DRG."""
    return visits.coder_ms_mix(Extracts.in_folder(spark, data_dir))


def facility_drg_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's DRG mix with mean weight and length of stay."""
    return visits.facility_drg_patterns(Extracts.in_folder(spark, data_dir))


def coder_drg_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each coder's severity per APR DRG with that of all coders."""
    return visits.coder_drg_severity(Extracts.in_folder(spark, data_dir))


def coder_adjusted_case_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coder's case mix with and without births."""
    return visits.coder_adjusted_case_mix(Extracts.in_folder(spark, data_dir))


def approx_stay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile length of stay per APR DRG and severity, with approximate quartiles."""
    return visits.approx_stay_profile(Extracts.in_folder(spark, data_dir))


def hub_quarter_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the visits' DRGs as CSV per quarter and hub, and return control totals."""
    export_dir = _resolve_output_folder(spark, output_dir, "hub_quarter_export")
    return visits.hub_quarter_export(Extracts.in_folder(spark, data_dir), export_dir)


# Severity capture


def coder_war(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's weight above replacement (WAR) on medical and surgical cases."""
    return _add_to_history(severity.coder_war, spark, data_dir, output_dir, **run)


def coder_severity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coder's mean severity and mortality risk."""
    return severity.coder_severity_means(Extracts.in_folder(spark, data_dir))


def coder_severity_slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coder's severity slugging score."""
    return severity.coder_severity_slugging(Extracts.in_folder(spark, data_dir))


def coder_apr_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all of a coder's severity scores into one row."""
    return severity.coder_apr_stats(Extracts.in_folder(spark, data_dir))


def war_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points and mean lines for the weight-above-replacement chart."""
    return severity.war_chart_data(Extracts.in_folder(spark, data_dir))


def visit_outcome_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every APR case an outcome grade, from "out" (lowest) to "home run" (highest)."""
    return severity.visit_outcome_ladder(Extracts.in_folder(spark, data_dir))


def outcome_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcome grades by coder, facility, region and company."""
    return severity.outcome_standings(Extracts.in_folder(spark, data_dir))


# Physician queries


def physician_query_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the query listing with ids for all persons, without patient names or numbers."""
    return physician_queries.physician_query_lines(Extracts.in_folder(spark, data_dir))


def coder_query_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each coder's query count and share."""
    return _add_to_history(
        physician_queries.coder_query_volume, spark, data_dir, output_dir, **run
    )


def facility_query_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **run
) -> DataFrame:
    """Compute each facility's query count and share."""
    return _add_to_history(
        physician_queries.facility_query_volume, spark, data_dir, output_dir, **run
    )


def provider_query_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often each physician is queried and how they respond."""
    return physician_queries.provider_query_patterns(
        Extracts.in_folder(spark, data_dir)
    )


def coder_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queries per account for every coder, including those with no queries."""
    return physician_queries.coder_query_rate(Extracts.in_folder(spark, data_dir))


def facility_query_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute queries per account for every facility."""
    return physician_queries.facility_query_rate(Extracts.in_folder(spark, data_dir))


def local_query_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify who has the lowest query rates within each facility and each hub."""
    return physician_queries.local_query_standings(Extracts.in_folder(spark, data_dir))


def facility_query_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the spread of query rates among each facility's coders."""
    return physician_queries.facility_query_spread(Extracts.in_folder(spark, data_dir))


def coder_query_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each coder's query rate with their severity, precision and speed."""
    return physician_queries.coder_query_context(Extracts.in_folder(spark, data_dir))


def query_rate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate query rates with severity, precision and speed."""
    return physician_queries.query_rate_correlations(
        Extracts.in_folder(spark, data_dir)
    )


def query_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate intervals for query rates, their spread and their correlations, to assess statistical significance."""
    return physician_queries.query_rate_intervals(Extracts.in_folder(spark, data_dir))


def coder_tradeoff_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the coders on the Pareto frontier of severity, speed and precision."""
    return physician_queries.coder_tradeoff_frontier(
        Extracts.in_folder(spark, data_dir)
    )


def facility_query_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether a facility's low query rate is explained by its documentation team's queries."""
    return physician_queries.facility_query_context(Extracts.in_folder(spark, data_dir))


def facility_query_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate facility query rates, with and without documentation team queries, with severity and precision."""
    return physician_queries.facility_query_correlations(
        Extracts.in_folder(spark, data_dir)
    )


def query_severity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each coder's queries raise a visit's severity or mortality risk."""
    return physician_queries.query_severity_impact(Extracts.in_folder(spark, data_dir))


# Suggestions by visit


def suggested_code_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per suggestion, with the number of codes on its visit."""
    return suggestions.suggested_code_accounts(Extracts.in_folder(spark, data_dir))


def approx_code_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of visits and coders per suggested code."""
    return suggestions.approx_code_reach(Extracts.in_folder(spark, data_dir))


def low_precision_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts associated with each hub's low-precision codes."""
    return suggestions.low_precision_accounts(Extracts.in_folder(spark, data_dir))


def coder_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten rejected suggestions per coder for chart review."""
    return suggestions.coder_review_sample(Extracts.in_folder(spark, data_dir))


def facility_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten rejected suggestions per facility for chart review."""
    return suggestions.facility_review_sample(Extracts.in_folder(spark, data_dir))


# Scorecards


def coder_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each coder's inpatient scorecard and export it as CSV per quarter and hub."""
    scorecard_df = scorecards.coder_scorecard(Extracts.in_folder(spark, data_dir))
    export_by_hub(
        scorecard_df, _resolve_output_folder(spark, output_dir, "coder_scorecard")
    )
    return scorecard_df


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each facility's inpatient precision and entry methods."""
    return scorecards.facility_scorecard(Extracts.in_folder(spark, data_dir))


def coder_box_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each coder's outcome grades, coding speed and use of evidence."""
    return scorecards.coder_box_score(Extracts.in_folder(spark, data_dir))


# Volumes


def coder_body_of_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each coder's codes across all hubs and skills, and flag whether they ever accept a suggestion."""
    return volumes.coder_body_of_work(Extracts.in_folder(spark, data_dir))


def facility_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's accounts, patient days and share of the company's accounts."""
    return volumes.facility_volumes(Extracts.in_folder(spark, data_dir))


def hub_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count coders, accounts, queries and codes per hub and company-wide."""
    return volumes.hub_overview(Extracts.in_folder(spark, data_dir))


# Data quality


def extract_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing report files for each hub and quarter."""
    return quality.extract_completeness(Extracts.in_folder(spark, data_dir))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report files whose rows duplicate a file from another quarter, hub or report."""
    return quality.duplicate_files(Extracts.in_folder(spark, data_dir))


def extract_format_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a finding for every row that fails format validation, and return counts per file and rule."""
    findings_table = StoredTable(
        spark, _resolve_output_folder(spark, output_dir, "format_findings")
    )
    findings_table.publish(
        quality.format_findings(Extracts.in_folder(spark, data_dir)),
        drop=lambda partition: True,
    )
    return quality.findings_per_file(findings_table.read())


def subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coders whose reported totals do not match their facility rows."""
    return quality.subtotal_check(Extracts.in_folder(spark, data_dir))


def volume_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inpatient accounts in the visit listing against the productivity report."""
    return quality.volume_reconciliation(Extracts.in_folder(spark, data_dir))


def visit_activity_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each visit's rows across the three visit-level listings."""
    return quality.visit_activity_match(Extracts.in_folder(spark, data_dir))


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities, codes and DRGs that are in use but missing from the lookup tables."""
    return quality.lookup_gaps(Extracts.in_folder(spark, data_dir))


def grouper_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every grouper name in use with its classification: APR, MS or unclassified."""
    return quality.grouper_inventory(Extracts.in_folder(spark, data_dir))


# Models


def coder_severity_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each coder's severity capture, adjusted for their DRG mix."""
    return models.coder_severity_effects(Extracts.in_folder(spark, data_dir))


def severity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress severity capture on query rate, precision and coding time."""
    return models.severity_regression(Extracts.in_folder(spark, data_dir))


def suggestion_refusal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability of each suggestion in the latest quarter."""
    return models.suggestion_refusal_model(Extracts.in_folder(spark, data_dir))


def coder_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster coders into four peer groups with similar behaviour."""
    return models.coder_peer_groups(Extracts.in_folder(spark, data_dir))


def improvement_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of raising query rate or precision on severity and speed."""
    return models.improvement_effect(Extracts.in_folder(spark, data_dir))
