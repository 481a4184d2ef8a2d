"""Derive each visit's facility, which the listing omits, from the prefix rules in the facility lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    struct,
    substring,
    when,
)

from tallyward.functions.labels import patient_subtype
from tallyward.functions.measures import alias_columns
from tallyward.operators.joins import null_safe_join
from tallyward.reports.visits.listing import LINE_KEYS, get_raw_visits
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Fields that a prefix rule can match on: the visit id, or the second component of the patient type.
ID_FIELDS = ("visit_id", "ptype")
# If no rule matches, the facility's short code falls back to this many leading characters of the visit id.
FAC_LENGTH = 3

_RULE_KEYS = ("hub", "id_field", "prefix")
_FACILITY_COLUMNS = ("facility", "fac", "fac_group")


def _build_prefix_rules(extracts: Extracts) -> DataFrame:
    """Build one rule per hub, field and prefix. ``claim`` is a sortable facility struct; the lowest takes precedence."""
    candidate = struct((-length("prefix")).alias("minus_length"), *_FACILITY_COLUMNS)
    return (
        extracts["facilities"]
        .withColumn("prefix", explode("id_prefixes"))
        .filter(col("id_field").isin(*ID_FIELDS) & (col("prefix") != ""))
        .groupBy(*_RULE_KEYS)
        .agg(F.min(candidate).alias("claim"))
    )


def _match_stems_to_facilities(
    stems: DataFrame, rules: DataFrame, prefix_lengths: dict[str, list[int]]
) -> DataFrame:
    """Match each stem against the rules at every prefix length in use. Unmatched stems are dropped."""
    prefixes = [
        struct(lit(field), substring(f"{field}_stem", 1, n))
        for field in prefix_lengths
        for n in prefix_lengths[field]
    ]
    stem_prefixes = stems.select(
        "*",
        inline(
            array(*prefixes).cast("array<struct<id_field: string, prefix: string>>")
        ),
    )
    matches_by_stem = null_safe_join(stem_prefixes, rules, _RULE_KEYS, "inner").groupBy(
        *stems.columns
    )
    return matches_by_stem.agg(
        *[F.min("claim")[name].alias(name) for name in _FACILITY_COLUMNS]
    )


def with_visit_facility(visits: DataFrame, extracts: Extracts) -> DataFrame:
    """Add ``facility``, ``fac`` and ``fac_group`` to rows that carry the raw columns of visits in ``extracts``.

    Uses the longest prefix match within the visit's hub, breaking ties by facility name. To avoid comparing
    each visit with all of its hub's rules, visits are reduced to their distinct stems (the leading characters
    up to the longest rule prefix), and each stem's facility is joined back.
    """
    rules = _build_prefix_rules(extracts)
    prefix_lengths = dict(
        rules.groupBy("id_field").agg(collect_set(length("prefix"))).collect()
    )
    id_columns = {"visit_id": col("visit_id"), "ptype": patient_subtype("pt_type")}
    stem_columns = {
        f"{field}_stem": substring(id_columns[field], 1, max(prefix_lengths[field]))
        for field in prefix_lengths
    }

    distinct_stems = (
        get_raw_visits(extracts).select("hub", *alias_columns(stem_columns)).distinct()
    )
    facilities = materialise(
        _match_stems_to_facilities(distinct_stems, rules, prefix_lengths)
    )
    facility_code = when(
        col("facility").isNull(), substring("visit_id", 1, FAC_LENGTH)
    ).otherwise(col("fac"))
    return (
        null_safe_join(
            visits.withColumns(stem_columns), facilities, ["hub", *stem_columns]
        )
        .withColumn("fac", facility_code)
        .drop(*stem_columns)
    )


def visit_facility(extracts: Extracts) -> DataFrame:
    """Return the facility of every visit line. A new hub or facility only needs a row in the facility lookup table."""
    visits = with_visit_facility(get_raw_visits(extracts), extracts)
    return visits.select(*LINE_KEYS, "visit_id", *_FACILITY_COLUMNS)
