"""Propose prefix rules for the facility lookup table from visits with a known facility.

The visit listing has no facility column, so the facility is taken from physician queries for the same visit.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, desc, lit

from tallyward.functions.labels import patient_subtype
from tallyward.operators.joins import null_safe_join
from tallyward.operators.prefixes import (
    MIN_EXAMPLES,
    PURITY_PERCENT,
    match_prefixes,
    find_pure_prefixes,
)
from tallyward.operators.ranking import top_n_per_group
from tallyward.operators.reshape import stack_variants, union_all
from tallyward.reports.visits.facility import ID_FIELDS
from tallyward.reports.visits.listing import get_raw_visits
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

_FIELD_KEYS = ("hub", "id_field")
_EXAMPLE_COLUMNS = ("hub", "visit_id", "ptype", "label")


class PrefixMap(NamedTuple):
    """Proposed ``rules`` and their ``exceptions``: examples that conflict with their rule or match no rule."""

    rules: DataFrame
    exceptions: DataFrame


def _build_labelled_examples(visits: DataFrame, extracts: Extracts) -> DataFrame:
    """Join each visit to every known facility in its physician queries from any quarter, as ``label``."""
    queries = union_all([extracts["query_listing"], extracts["team_queries"]]).select(
        "hub", "visit_id", "facility"
    )
    labels = queries.join(extracts["facilities"], "facility", "semi").distinct()
    return null_safe_join(
        visits,
        labels.withColumnRenamed("facility", "label"),
        ["hub", "visit_id"],
        "inner",
    )


def _unpivot_id_fields(visits: DataFrame) -> DataFrame:
    return stack_variants(
        visits, "id_field", {field: {"text": field} for field in ID_FIELDS}
    )


def _filter_to_best_field(rules: DataFrame) -> DataFrame:
    support = rules.groupBy(*_FIELD_KEYS).agg(F.sum("n_support").alias("n"))
    order_by = [desc("n"), array_position(lit(list(ID_FIELDS)), col("id_field"))]
    return null_safe_join(
        rules, top_n_per_group(support, ["hub"], order_by, 1), _FIELD_KEYS, "semi"
    )


def discover_prefixes(
    extracts: Extracts,
    min_examples: int = MIN_EXAMPLES,
    purity_percent: int = PURITY_PERCENT,
) -> PrefixMap:
    """Find each hub's shortest prefixes that identify a single facility, ignoring the lookup table's existing rules.

    Each hub uses the ``id_field`` whose rules have the most support; ties go to the visit id. Each rule includes its
    counts of supporting and conflicting examples (``n_support``, ``n_conflicts``) and of matching accounts in the
    listing (``n_visits``). Each exception includes its ``facility``, plus ``prefix`` and ``rule_facility`` if it
    matched a rule.
    """
    visits = (
        get_raw_visits(extracts)
        .select("hub", "visit_id", patient_subtype("pt_type").alias("ptype"))
        .distinct()
    )
    examples = materialise(_build_labelled_examples(visits, extracts))
    candidates = materialise(
        find_pure_prefixes(
            _unpivot_id_fields(examples), _FIELD_KEYS, min_examples, purity_percent
        )
    )
    rules = materialise(
        _filter_to_best_field(candidates).withColumnRenamed("label", "facility")
    )

    matched_visits = match_prefixes(
        _unpivot_id_fields(visits), rules.select(*_FIELD_KEYS, "prefix"), _FIELD_KEYS
    )
    coverage = matched_visits.groupBy(*_FIELD_KEYS, "prefix").agg(
        count_distinct("visit_id").alias("n_visits")
    )

    matched_examples = match_prefixes(_unpivot_id_fields(examples), rules, _FIELD_KEYS)
    predictions = matched_examples.select(
        *_EXAMPLE_COLUMNS, "id_field", "prefix", col("facility").alias("rule_facility")
    )
    exceptions = null_safe_join(examples, predictions, _EXAMPLE_COLUMNS).filter(
        ~col("rule_facility").eqNullSafe(col("label"))
    )
    return PrefixMap(
        null_safe_join(rules, coverage),
        exceptions.withColumnRenamed("label", "facility"),
    )
