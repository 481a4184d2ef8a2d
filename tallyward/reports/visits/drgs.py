"""Parse each visit's DRGs. A line has a primary and a secondary slot, and either may hold the APR or the MS result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    coalesce,
    col,
    explode_outer,
    lit,
    size,
    struct,
    when,
)

from tallyward.functions.cells import (
    UNKNOWN,
    text_in_parentheses,
    number,
    coalesce_unknown,
)
from tallyward.functions.labels import (
    APR,
    APR_LABEL_MARKERS,
    MS,
    extract_drg_number,
    classify_grouper,
    mortality_risk,
    severity,
)
from tallyward.operators.joins import null_safe_join
from tallyward.reports.lookups import drg_weights
from tallyward.reports.visits.listing import (
    LINE_KEYS,
    get_raw_visits,
    fill_coder_headings,
    parse_visit_columns,
)
from tallyward.sources.extracts import Extracts

PRIMARY = "primary"
SECONDARY = "secondary"
MEDICAL = "M"
SURGICAL = "P"
# Major diagnostic categories for deliveries and newborns, whose low weights don't reflect coder performance.
BIRTH_CATEGORIES = ("14", "15")

CASE_COLUMNS = (*LINE_KEYS, "slot", "visit_id", "coder_id")

_WEIGHT_LOOKUP_COLUMNS = ("mdc", "med_proc", "war")
_SLOT_COLUMNS = ("drg", "wgt", "soi_rom", "alos", "glos")
_NUMERIC_COLUMNS = ("wgt", "alos", "glos")


def _with_groupers(lines: DataFrame) -> DataFrame:
    """Add the ``grouper_text`` and ``grouper`` of both slots, as ``pri_`` and ``sec_`` columns.

    Every visit has a primary result, whose nulls are filled with 0. A secondary slot that is empty or
    duplicates the primary is ignored: ``has_secondary`` is false and it has no grouper.
    """
    primary_columns, secondary_columns = (
        [f"{slot}_{name}" for name in _SLOT_COLUMNS] for slot in ("pri", "sec")
    )
    grouper_texts = {
        "pri_grouper_text": coalesce_unknown(text_in_parentheses("pri_drg")),
        "sec_grouper_text": when(col("has_secondary"), text_in_parentheses("sec_drg")),
    }
    return (
        lines.withColumn(
            "has_secondary",
            col("sec_drg").isNotNull()
            & (struct(secondary_columns) != struct(primary_columns)),
        )
        .fillna(UNKNOWN, primary_columns)
        .withColumns(grouper_texts)
        .withColumns(
            {
                name.removesuffix("_text"): classify_grouper(name, APR_LABEL_MARKERS)
                for name in grouper_texts
            }
        )
    )


def _select_slot_columns(
    is_primary: Column, is_secondary: Column, names: tuple[str, ...], prefix: str = ""
) -> dict[str, Column]:
    """Select the columns of the matching slot. Selecting first avoids parsing the unused slot."""
    return {
        prefix
        + name: when(is_primary, col(f"pri_{name}")).when(
            is_secondary, col(f"sec_{name}")
        )
        for name in names
    }


def _parse_numeric_columns(prefix: str = "") -> dict[str, Column]:
    return {
        f"{prefix}drg": extract_drg_number(f"{prefix}drg"),
        **{prefix + name: number(prefix + name) for name in _NUMERIC_COLUMNS},
    }


def _parse_soi_rom(soi_rom: str) -> dict[str, Column]:
    return {"soi": severity(soi_rom), "rom": mortality_risk(soi_rom)}


def _explode_results(lines: DataFrame, grouper: str | None) -> DataFrame:
    """Explode lines into one row per result of ``grouper`` (any if None); lines without one get a null ``slot``."""
    in_primary = col("pri_grouper") == grouper if grouper else lit(True)
    in_secondary = col("sec_grouper") == grouper if grouper else col("has_secondary")
    slots = (
        when(in_primary & in_secondary, lit([PRIMARY, SECONDARY]))
        .when(in_primary, lit([PRIMARY]))
        .when(in_secondary, lit([SECONDARY]))
    )
    slot = col("slot")
    return (
        _with_groupers(lines)
        .withColumn("slot", explode_outer(slots))
        .withColumns(
            _select_slot_columns(
                slot == PRIMARY,
                slot == SECONDARY,
                (*_SLOT_COLUMNS, "grouper_text", "grouper"),
            )
        )
        .withColumns({**_parse_numeric_columns(), **_parse_soi_rom("soi_rom")})
    )


def get_drg_results(
    extracts: Extracts, grouper: str | None = None, keep_visits_without: bool = False
) -> DataFrame:
    """Return one row per visit line and DRG result, optionally filtered to one ``grouper``.

    With ``keep_visits_without``, a visit line with no matching result is kept as one row with a null slot and DRG.
    """
    results = _explode_results(get_raw_visits(extracts), grouper)
    return results if keep_visits_without else results.filter(col("slot").isNotNull())


def get_drg_results_with_coder(
    extracts: Extracts, grouper: str, keep_visits_without: bool = False
) -> DataFrame:
    """Return :func:`get_drg_results` with ``coder_id`` added, which requires a shuffle."""
    is_selected = col("slot").isNotNull() | keep_visits_without
    # Filter before the shuffle: Spark can't push down the later filter without dropping the heading lines.
    results = _explode_results(extracts["visit_listing"], grouper).filter(
        is_selected | col("coder").isNotNull()
    )
    return fill_coder_headings(results, extracts).filter(is_selected)


def visit_drgs(extracts: Extracts) -> DataFrame:
    """Return each visit line's primary and secondary DRGs in long format, with the grouper classified as APR or MS."""
    return get_drg_results(extracts).select(
        *LINE_KEYS,
        "slot",
        "visit_id",
        "drg",
        "grouper_text",
        "grouper",
        "wgt",
        "soi_rom",
        "alos",
        "glos",
    )


def with_apr_weights(results: DataFrame, extracts: Extracts) -> DataFrame:
    """Enrich APR results with the weight lookup and derived columns described in :func:`apr_cases`."""
    weights = drg_weights(extracts, APR).select("drg", "soi", *_WEIGHT_LOOKUP_COLUMNS)
    mdc = col("mdc")
    is_scored = col("med_proc").isin(MEDICAL, SURGICAL) & (
        mdc.isNull() | ~mdc.isin(*BIRTH_CATEGORIES)
    )
    return null_safe_join(results, weights, ["drg", "soi"]).withColumns(
        {
            "soi_rom_sum": col("soi") + col("rom"),
            "scored": coalesce(is_scored, lit(False)),
        }
    )


def apr_cases(extracts: Extracts) -> DataFrame:
    """Return every APR result with its severity, mortality risk and weight lookup columns.

    ``war`` (weight above replacement) is the weight gained over the same DRG at the lowest severity.
    ``scored`` flags the cases that coders are scored on: medical or surgical, excluding births.
    """
    return with_apr_weights(get_drg_results_with_coder(extracts, APR), extracts).select(
        *CASE_COLUMNS,
        "drg",
        "soi",
        "rom",
        "soi_rom_sum",
        "los",
        *_NUMERIC_COLUMNS,
        *_WEIGHT_LOOKUP_COLUMNS,
        "scored",
    )


def ms_cases(extracts: Extracts) -> DataFrame:
    """Return every MS result with its weight and expected lengths of stay."""
    return get_drg_results_with_coder(extracts, MS).select(
        *CASE_COLUMNS, "drg", "los", *_NUMERIC_COLUMNS
    )


def visit_drg_wide(extracts: Extracts) -> DataFrame:
    """Return each visit line's APR and MS results in wide format, preferring the primary slot if both slots match."""

    def select_grouper_columns(grouper: str, prefix: str) -> dict[str, Column]:
        return _select_slot_columns(
            col("pri_grouper") == grouper,
            col("sec_grouper") == grouper,
            _SLOT_COLUMNS,
            prefix,
        )

    parsed = (
        _with_groupers(extracts["visit_listing"])
        .withColumns(
            {
                **select_grouper_columns(APR, "apr_"),
                **select_grouper_columns(MS, "ms_"),
                **parse_visit_columns(),
            }
        )
        .withColumns(
            {
                **_parse_numeric_columns("apr_"),
                **_parse_soi_rom("apr_soi_rom"),
                **_parse_numeric_columns("ms_"),
            }
        )
    )
    return fill_coder_headings(parsed, extracts).select(
        *LINE_KEYS,
        *("visit_id", "coder_id", "ip_op", "dx", "px", "disch_date", "los"),
        *("apr_drg", "soi", "rom", "apr_wgt", "apr_alos", "apr_glos"),
        *("ms_drg", "ms_wgt", "ms_alos", "ms_glos"),
    )


def missing_grouper_audit(extracts: Extracts) -> DataFrame:
    """Find visit lines missing an APR or an MS result, along with any unmapped grouper names."""

    def get_unmapped_grouper(column_name: str) -> Column:
        return when(~col(column_name).isin(APR, MS, UNKNOWN), col(column_name))

    groupers = array("pri_grouper", "sec_grouper")
    return (
        _with_groupers(get_raw_visits(extracts))
        .filter(size(array_intersect(groupers, lit([APR, MS]))) < 2)
        .select(
            *LINE_KEYS,
            "visit_id",
            array_contains(groupers, APR).eqNullSafe(True).alias("has_apr"),
            array_contains(groupers, MS).eqNullSafe(True).alias("has_ms"),
            get_unmapped_grouper("pri_grouper").alias("unmapped_primary"),
            get_unmapped_grouper("sec_grouper").alias("unmapped_secondary"),
        )
    )
