"""Compare coders and facilities with the goal and with their peers, excluding the lowest-volume lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp

from tallyward.functions.cells import UNKNOWN
from tallyward.functions.measures import (
    CODE_COUNTS,
    TARGET_PRECISION_PERCENT,
    LOW_PRECISION_PERCENT,
    acceptance_percents,
    alias_columns,
    sums,
)
from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import compute_exact_percentiles, top_n_with_ties
from tallyward.operators.reshape import stack_variants
from tallyward.reports.precision.coders import coder_lead_facility, with_lead_facility
from tallyward.reports.precision.lines import (
    SOURCE_FILE_KEYS,
    TOTAL_LABEL,
    precision_lines,
    get_reported_lines,
)
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Lines at or below these volume percentiles within their source file are excluded.
GOAL_TRIM_PERCENT = 10
RANKING_TRIM_PERCENT = 25

_METRICS = ("precision", "recall")
_STAT_FUNCTIONS = {"mean": avg, "min": F.min, "max": F.max, "sd": stddev_samp}
_CANDIDATE_COLUMNS = (
    *SOURCE_FILE_KEYS,
    "metric",
    "line_no",
    "coder_id",
    "fac",
    "volume",
    "rate",
)


def _with_volume_cutoff(
    lines: DataFrame, volume_column: str, percentile: int
) -> DataFrame:
    """Add ``cut``, the given percentile of ``volume_column`` within each source file."""
    return null_safe_join(
        lines,
        materialise(
            compute_exact_percentiles(
                lines, SOURCE_FILE_KEYS, volume_column, {"cut": percentile}
            )
        ),
        SOURCE_FILE_KEYS,
    )


def _percent_stat_columns(*stats: str) -> dict[str, Column]:
    return {
        f"{metric}_{stat}": _STAT_FUNCTIONS[stat](f"{metric}_pct")
        for metric in _METRICS
        for stat in stats
    }


def _goal_gap_columns(goal: float) -> dict[str, Column]:
    return {f"{metric}_from_goal": col(f"{metric}_pct") - goal for metric in _METRICS}


def coder_goal_distance(
    extracts: Extracts, goal: float = TARGET_PRECISION_PERCENT
) -> DataFrame:
    """Return each line's gap to the goal, with the mean, max and standard deviation for its facility and source file."""
    trimmed_lines = (
        _with_volume_cutoff(
            get_reported_lines(extracts), "suggested", GOAL_TRIM_PERCENT
        )
        .filter(col("suggested") > col("cut"))
        .select(
            *SOURCE_FILE_KEYS,
            "line_no",
            "coder_id",
            "facility",
            "precision_pct",
            "recall_pct",
        )
        .withColumns(_goal_gap_columns(goal))
    )
    aggs = _percent_stat_columns("mean", "max", "sd")
    facility_keys = (*SOURCE_FILE_KEYS, "facility")
    # Aggregate both levels in one pass. Input lines always have a facility, so a null marks a file-level row.
    stats = materialise(
        trimmed_lines.groupingSets(
            [facility_keys, SOURCE_FILE_KEYS], *facility_keys
        ).agg(*alias_columns(aggs))
    )
    levels = {
        "fac": (facility_keys, col("facility").isNotNull()),
        "hub": (SOURCE_FILE_KEYS, col("facility").isNull()),
    }
    for suffix, (keys, is_level) in levels.items():
        level_stats = stats.filter(is_level).select(
            *keys, *[col(name).alias(f"{name}_{suffix}") for name in aggs]
        )
        trimmed_lines = null_safe_join(trimmed_lines, level_stats, keys)
    return trimmed_lines


def facility_goal_distance(
    extracts: Extracts, goal: float = TARGET_PRECISION_PERCENT
) -> DataFrame:
    """Return each facility's percentages per source file, their gap to the goal and the spread across its coders."""
    spread_aggs = _percent_stat_columns("min", "max", "sd")
    goal_gaps = _goal_gap_columns(goal)
    return (
        _with_volume_cutoff(get_reported_lines(extracts), "accepted", GOAL_TRIM_PERCENT)
        .filter((col("facility") != TOTAL_LABEL) & (col("accepted") > col("cut")))
        .groupBy(*SOURCE_FILE_KEYS, "facility")
        .agg(*sums(*CODE_COUNTS), *alias_columns(spread_aggs))
        .withColumns(acceptance_percents())
        .select(
            *SOURCE_FILE_KEYS,
            "facility",
            *CODE_COUNTS,
            "precision_pct",
            "recall_pct",
            *alias_columns(goal_gaps),
            *spread_aggs,
        )
    )


def _get_ranking_candidates(extracts: Extracts) -> DataFrame:
    """Return deduplicated coder subtotals above the volume cutoff, unpivoted to one row per metric."""
    totals = (
        _with_volume_cutoff(
            precision_lines(extracts), "suggested", RANKING_TRIM_PERCENT
        )
        .filter(col("facility") == TOTAL_LABEL)
        .groupBy(
            *SOURCE_FILE_KEYS,
            "cut",
            "coder_id",
            *CODE_COUNTS,
            "precision_rate",
            "recall_rate",
        )
        .agg(F.min("line_no").alias("line_no"))
    )
    metrics = {
        "precision": {"volume": "suggested", "rate": "precision_rate"},
        "recall": {"volume": "coded", "rate": "recall_rate"},
    }
    return stack_variants(totals, "metric", metrics).filter(col("volume") > col("cut"))


def top_coders(extracts: Extracts, top_n: int = 5) -> DataFrame:
    """Return the top coders in each source file by precision and by recall. Ties share a rank and are all included."""
    top_ranked = top_n_with_ties(
        _get_ranking_candidates(extracts), [*SOURCE_FILE_KEYS, "metric"], "rate", top_n
    )
    return with_lead_facility(
        top_ranked, coder_lead_facility(extracts), ["fac"]
    ).select(*_CANDIDATE_COLUMNS, "place")


def low_coders(
    extracts: Extracts, threshold_percent: float = LOW_PRECISION_PERCENT
) -> DataFrame:
    """Return coders with low precision or recall, with the mean and max across their lead facility's coders."""
    candidates = with_lead_facility(
        _get_ranking_candidates(extracts), coder_lead_facility(extracts), ["fac"]
    )
    matched = materialise(
        candidates.filter(col("fac") != UNKNOWN).select(*_CANDIDATE_COLUMNS)
    )
    peer_keys = [*SOURCE_FILE_KEYS, "metric", "fac"]
    benchmarks = matched.groupBy(*peer_keys).agg(
        avg("rate").alias("fac_mean"), F.max("rate").alias("fac_max")
    )
    return null_safe_join(
        matched.filter(col("rate") <= threshold_percent / 100), benchmarks, peer_keys
    )
