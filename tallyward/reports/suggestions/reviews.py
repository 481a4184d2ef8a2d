"""Select accounts for chart review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyward.functions.measures import LOW_PRECISION_PERCENT, precision_at_most
from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import sample_per_group
from tallyward.reports.codes.detail import (
    OTHER_DIAGNOSIS,
    get_top_coder_lines,
    top_facility_codes,
)
from tallyward.reports.codes.rates import hub_code_totals
from tallyward.reports.precision.coders import get_lead_facilities, with_lead_facility
from tallyward.reports.suggestions.listing import is_refused, get_suggestions
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

SAMPLE_SIZE = 10
DEFAULT_SEED = 1

_HUB_CODE_KEYS = ("qtr", "hub", "code")


def low_precision_accounts(
    extracts: Extracts, low_percent: int = LOW_PRECISION_PERCENT
) -> DataFrame:
    """Return all suggestions for codes with low inpatient or outpatient precision on their hub."""
    low_precision_codes = hub_code_totals(extracts).filter(
        col("code").isNotNull() & precision_at_most(low_percent)
    )
    return null_safe_join(
        get_suggestions(extracts),
        materialise(low_precision_codes.select(*_HUB_CODE_KEYS)),
        _HUB_CODE_KEYS,
        "semi",
    ).drop("pt_type")


def _sample_candidates(
    candidates: DataFrame,
    group_keys: list[str],
    detail_columns: list[str],
    size: int,
    seed: int,
) -> DataFrame:
    materialised = materialise(
        candidates.select(*group_keys, "line_no", *detail_columns)
    )
    sampled = sample_per_group(materialised, group_keys, ["line_no"], size, seed)
    return sampled.select(
        *group_keys, "draw_no", "n_candidates", "line_no", *detail_columns
    )


def get_coder_review_candidates(extracts: Extracts) -> DataFrame:
    """Return refused suggestions for the hub's top coder/code pairs by suggestion count, with their ``code_class``."""
    join_keys = [*_HUB_CODE_KEYS, "coder_id"]
    top_codes = get_top_coder_lines(extracts).filter(col("ranked_by") == "suggested")
    targets = materialise(top_codes.select(*join_keys, "code_class").distinct())
    return null_safe_join(
        get_suggestions(extracts, is_refused()), targets, join_keys, "inner"
    )


def coder_review_sample(
    extracts: Extracts, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of :func:`get_coder_review_candidates` per hub, code class and coder."""
    group_keys = ["qtr", "hub", "code_class", "coder_id"]
    detail_columns = ["visit_id", "disch_date", "code", "code_action"]
    return _sample_candidates(
        get_coder_review_candidates(extracts), group_keys, detail_columns, size, seed
    )


def get_facility_review_candidates(extracts: Extracts) -> DataFrame:
    """Return refused suggestions matching the hub's most suggested diagnoses on code and coder's lead ``facility``."""
    lead_facilities = materialise(get_lead_facilities(extracts))
    top_codes = top_facility_codes(extracts, leads=lead_facilities).filter(
        (col("code_class") == OTHER_DIAGNOSIS) & (col("ranked_by") == "suggested")
    )
    targets = materialise(top_codes.select(*_HUB_CODE_KEYS, "facility"))
    # Filter to the target codes first so that most suggestions skip the lead facility join.
    target_suggestions = null_safe_join(
        get_suggestions(extracts, is_refused()), targets, _HUB_CODE_KEYS, "semi"
    )
    enriched = with_lead_facility(
        target_suggestions, lead_facilities
    ).withColumnRenamed("lead_facility", "facility")
    return null_safe_join(enriched, targets, [*_HUB_CODE_KEYS, "facility"], "semi")


def facility_review_sample(
    extracts: Extracts, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of :func:`get_facility_review_candidates` per hub and facility."""
    group_keys = ["qtr", "hub", "facility"]
    detail_columns = ["visit_id", "coder_id", "disch_date", "code", "code_action"]
    return _sample_candidates(
        get_facility_review_candidates(extracts), group_keys, detail_columns, size, seed
    )
