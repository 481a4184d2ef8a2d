"""Detail, pattern and top-N reports on code lines enriched with code book attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, try_divide, when

from tallyward.functions.labels import DIAGNOSIS, INPATIENT
from tallyward.functions.measures import (
    CODE_COUNTS,
    acceptance_rates,
    rounded_percent,
    sums,
)
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.reshape import stack_variants
from tallyward.reports.codes.lines import (
    LINE_KEYS,
    get_coder_code_lines,
    get_facility_code_lines,
)
from tallyward.reports.lookups import with_code_attributes
from tallyward.reports.precision.coders import get_lead_facilities, with_lead_facility
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Diagnosis categories, each flagged by an ``is_<pattern>`` column in the code book.
PATTERNS = ("unspecified", "chronic", "ccmcc")
COMPLICATION = "ccmcc"
OTHER_DIAGNOSIS = "other_dx"
TOP_CODES = 10

_TOP_LIST_KEYS = ("qtr", "hub", "code_class", "ranked_by")


def coder_code_detail(extracts: Extracts) -> DataFrame:
    """Return every coder-code line with the code's description and complication flag and the coder's lead facility."""
    lines = with_lead_facility(
        get_coder_code_lines(extracts, min_suggested=0),
        materialise(get_lead_facilities(extracts)),
    )
    return with_code_attributes(lines, extracts, ["description", "is_ccmcc"]).select(
        *LINE_KEYS,
        "coder_id",
        "dx_px",
        "code",
        "description",
        "is_ccmcc",
        "lead_facility",
        *CODE_COUNTS,
        "precision_pct",
        "recall_pct",
    )


def _aggregate_code_patterns(
    lines: DataFrame, extracts: Extracts, group_keys: Sequence[str]
) -> DataFrame:
    """Return one row per group and pattern. Aggregate in wide format and unpivot last, when the data is smallest."""
    codes = (
        lines.filter(col("dx_px") == DIAGNOSIS)
        .groupBy(*group_keys, "code")
        .agg(*sums(*CODE_COUNTS))
    )
    flagged = with_code_attributes(
        codes, extracts, [f"is_{pattern}" for pattern in PATTERNS]
    )
    measures = {"n_codes": lit(1), **{name: col(name) for name in CODE_COUNTS}}
    totals = flagged.groupBy(*group_keys).agg(
        F.sum("coded").alias("all_coded"),
        *[
            F.sum(when(col(f"is_{pattern}"), value).otherwise(0)).alias(
                f"{pattern}_{name}"
            )
            for pattern in PATTERNS
            for name, value in measures.items()
        ],
    )
    return (
        stack_variants(
            totals,
            "pattern",
            {
                pattern: {name: f"{pattern}_{name}" for name in measures}
                for pattern in PATTERNS
            },
        )
        .withColumns(
            {**acceptance_rates(), "coded_share": try_divide("coded", "all_coded")}
        )
        .select(
            *group_keys,
            "pattern",
            *measures,
            "precision_rate",
            "recall_rate",
            "coded_share",
        )
    )


def coder_code_patterns(extracts: Extracts) -> DataFrame:
    """Return the share of unspecified, chronic and complication codes in each coder's diagnosis coding."""
    return _aggregate_code_patterns(
        get_coder_code_lines(extracts, min_suggested=0), extracts, ["qtr", "coder_id"]
    )


def facility_code_patterns(extracts: Extracts) -> DataFrame:
    """Return pattern shares per facility, where many unspecified codes indicate a documentation issue, not a coder issue."""
    return _aggregate_code_patterns(
        get_facility_code_lines(extracts, min_suggested=0),
        extracts,
        ["qtr", "facility"],
    )


def _classify_inpatient_lines(extracts: Extracts) -> DataFrame:
    """Return inpatient coder lines for complication codes and other diagnoses, labelled with ``code_class``."""
    lines = get_coder_code_lines(extracts, min_suggested=0).filter(
        (col("ip_op") == INPATIENT) & col("code").isNotNull()
    )
    return (
        with_code_attributes(lines, extracts, ["is_ccmcc"])
        .filter(col("is_ccmcc") | (col("dx_px") == DIAGNOSIS))
        .withColumn(
            "code_class", when(col("is_ccmcc"), COMPLICATION).otherwise(OTHER_DIAGNOSIS)
        )
    )


def get_top_coder_lines(extracts: Extracts, top_n: int = TOP_CODES) -> DataFrame:
    """Return the ranked lines for :func:`top_coder_codes`, before the description and facility lookups."""
    rankings = {
        "suggested": {"volume": "suggested", "pct": "precision_pct"},
        "coded": {"volume": "coded", "pct": "recall_pct"},
    }
    candidates = stack_variants(
        _classify_inpatient_lines(extracts), "ranked_by", rankings
    )
    return top_n_per_group(
        candidates, _TOP_LIST_KEYS, [desc("volume"), "line_no"], top_n
    )


def top_coder_codes(extracts: Extracts, top_n: int = TOP_CODES) -> DataFrame:
    """Return each hub's top coder-code lines for complications and other diagnoses, by suggested and by coded volume."""
    top_lines = with_lead_facility(
        get_top_coder_lines(extracts, top_n), get_lead_facilities(extracts)
    )
    return with_code_attributes(top_lines, extracts, ["description"]).select(
        *_TOP_LIST_KEYS,
        "place",
        "coder_id",
        "lead_facility",
        "code",
        "description",
        "volume",
        "accepted",
        "pct",
    )


def top_facility_codes(
    extracts: Extracts, top_n: int = TOP_CODES, leads: DataFrame | None = None
) -> DataFrame:
    """Return each hub's top complication codes and top (lead facility, other diagnosis) pairs by volume.

    Pass ``leads`` to reuse a precomputed result of ``get_lead_facilities``.
    """
    leads = materialise(get_lead_facilities(extracts)) if leads is None else leads
    lines = with_lead_facility(_classify_inpatient_lines(extracts), leads)
    facility = when(col("code_class") == COMPLICATION, "All").otherwise(
        col("lead_facility")
    )
    totals = lines.groupBy(
        "qtr", "hub", "code_class", facility.alias("facility"), "code"
    ).agg(*sums(*CODE_COUNTS))
    candidates = stack_variants(
        totals, "ranked_by", {name: {"volume": name} for name in ("suggested", "coded")}
    )
    top_codes = top_n_per_group(
        candidates, _TOP_LIST_KEYS, [desc("volume"), "code", "facility"], top_n
    )
    return (
        with_code_attributes(top_codes, extracts, ["description"])
        .select(
            *_TOP_LIST_KEYS,
            "place",
            "facility",
            "code",
            "description",
            "volume",
            "accepted",
        )
        .withColumn("pct", rounded_percent("accepted", "volume"))
    )
