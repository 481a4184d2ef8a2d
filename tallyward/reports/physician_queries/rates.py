"""Query rates (queries per coded account) and the measures that correlate with them.

Rates are based on the visit listing, because the query listing omits coders and facilities with no queries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    stddev_samp,
    try_divide,
    when,
)

from tallyward.functions.cells import UNKNOWN, coalesce_zero
from tallyward.functions.labels import APR, DIAGNOSIS, INPATIENT
from tallyward.functions.measures import correlation, alias_columns, sums
from tallyward.operators.group_stats import with_quarter_stats
from tallyward.operators.joins import null_safe_join
from tallyward.operators.ranking import with_ascending_rank
from tallyward.operators.reshape import explode_levels, stack_variants
from tallyward.reports.entry.mix import chosen_codes
from tallyward.reports.entry.sheets import entry_method_families
from tallyward.reports.physician_queries.volumes import (
    WITHDRAWN,
    count_queries,
    get_active_queries,
)
from tallyward.reports.precision.coders import (
    CODER_KEYS,
    get_lead_facilities,
    with_lead_facility,
)
from tallyward.reports.precision.lines import get_detail_lines
from tallyward.reports.productivity.minutes import compute_inpatient_pace
from tallyward.reports.visits.drgs import (
    get_drg_results_with_coder,
    get_drg_results,
    with_apr_weights,
)
from tallyward.reports.visits.facility import visit_facility, with_visit_facility
from tallyward.reports.visits.listing import fill_coder_headings, visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.storage.scratch import materialise

# Pairs of coder measures to correlate.
COMPARISONS = {
    "severity": ("query_rate", "mean_severity"),
    "precision": ("query_rate", "precision_rate"),
    "minutes": ("query_rate", "minutes_per_visit"),
    "volume": ("n_queries", "n_accounts"),
}
# Counts used to derive a coder's context measures. They are additive across coders.
CONTEXT_COUNT_COLUMNS = (
    "n_accounts",
    "n_queries",
    "severity_sum",
    "n_severities",
    "suggested",
    "accepted",
    "total_visits",
    "total_minutes",
)


def _with_query_counts(
    accounts: DataFrame, extracts: Extracts, group_key: str
) -> DataFrame:
    joined = accounts.join(
        count_queries(extracts, group_key), ["qtr", group_key], "left"
    )
    return joined.withColumn("n_queries", coalesce_zero("n_queries"))


def _compute_query_rates(
    visits: DataFrame, extracts: Extracts, group_key: str
) -> DataFrame:
    accounts = visits.groupBy("qtr", group_key).agg(
        count_distinct("hub", "visit_id").alias("n_accounts")
    )
    return _with_query_counts(accounts, extracts, group_key).withColumn(
        "query_rate", col("n_queries") / col("n_accounts")
    )


def _with_query_rate_rank(rates: DataFrame) -> DataFrame:
    return with_ascending_rank(materialise(rates), ["qtr"], "query_rate", "low_rank")


def coder_query_rate(extracts: Extracts) -> DataFrame:
    """Return queries per distinct account for each coder with visits. Coders with no queries tie at ``low_rank`` 1."""
    return _with_query_rate_rank(
        _compute_query_rates(visit_lines(extracts), extracts, "coder_id")
    )


def facility_query_rate(extracts: Extracts) -> DataFrame:
    """Return queries per distinct account for each facility with visits, ranked in ascending order."""
    return _with_query_rate_rank(
        _compute_query_rates(
            visit_facility(extracts).filter(col("facility").isNotNull()),
            extracts,
            "facility",
        )
    )


def facility_query_spread(extracts: Extracts) -> DataFrame:
    """Summarise the distribution of coder query rates per lead facility, and count the coders with no queries."""
    rates = _compute_query_rates(visit_lines(extracts), extracts, "coder_id")
    return (
        with_lead_facility(rates, get_lead_facilities(extracts))
        .groupBy("qtr", "lead_facility")
        .agg(
            count("*").alias("n_coders"),
            count_if(col("n_queries") == 0).alias("n_silent"),
            avg("query_rate").alias("mean_rate"),
            F.min("query_rate").alias("min_rate"),
            F.max("query_rate").alias("max_rate"),
            stddev_samp("query_rate").alias("sd_rate"),
        )
    )


def _compute_context_counts(
    apr_results: DataFrame, extracts: Extracts, group_key: str
) -> DataFrame:
    """Aggregate accounts, queries, severities and inpatient diagnosis suggestions by quarter and ``group_key``.

    ``apr_results`` includes visits with no APR result, so accounts and severities are counted in a single pass.
    """
    severity = when(col("scored"), col("soi_rom_sum"))
    visits = (
        with_apr_weights(apr_results, extracts)
        .groupBy("qtr", group_key)
        .agg(
            count_distinct("hub", "visit_id").alias("n_accounts"),
            F.sum(severity).alias("severity_sum"),
            count(severity).alias("n_severities"),
        )
    )
    diagnoses = (
        get_detail_lines(extracts)
        .filter((col("ip_op") == INPATIENT) & (col("dx_px") == DIAGNOSIS))
        .groupBy("qtr", group_key)
        .agg(*sums("suggested", "accepted"))
    )
    return _with_query_counts(visits, extracts, group_key).join(
        diagnoses, ["qtr", group_key], "left"
    )


def _context_rate_columns() -> dict[str, Column]:
    return {
        "query_rate": col("n_queries") / col("n_accounts"),
        "mean_severity": try_divide("severity_sum", "n_severities"),
        "precision_rate": try_divide("accepted", "suggested"),
    }


def compute_coder_context_counts(extracts: Extracts) -> DataFrame:
    """Compute ``CONTEXT_COUNT_COLUMNS`` for each coder with visits."""
    counts = _compute_context_counts(
        get_drg_results_with_coder(extracts, APR, keep_visits_without=True),
        extracts,
        "coder_id",
    )
    return counts.join(
        compute_inpatient_pace(extracts, CODER_KEYS), list(CODER_KEYS), "left"
    ).select(*CODER_KEYS, *CONTEXT_COUNT_COLUMNS)


def compute_context_measures(counts: DataFrame) -> DataFrame:
    """Derive query rate, mean severity, precision and pace from ``CONTEXT_COUNT_COLUMNS``, preserving other columns."""
    return counts.select(
        *[name for name in counts.columns if name not in CONTEXT_COUNT_COLUMNS],
        "n_accounts",
        "n_queries",
        *alias_columns(_context_rate_columns()),
        try_divide("total_minutes", "total_visits").alias("minutes_per_visit"),
    )


def coder_query_context(extracts: Extracts) -> DataFrame:
    """Return each coder's query rate, mean severity plus mortality risk, inpatient diagnosis precision and pace."""
    return compute_context_measures(compute_coder_context_counts(extracts))


def _compute_facility_rates(extracts: Extracts) -> DataFrame:
    """Compute facility counts and rates. Like coder queries, team queries must have a visit and not be withdrawn."""
    apr_results = with_visit_facility(
        get_drg_results(extracts, APR, keep_visits_without=True), extracts
    )
    is_active = col("visit_id").isNotNull() & (col("provider_response") != WITHDRAWN)
    team_counts = (
        extracts["team_queries"].filter(is_active).groupBy("qtr", "facility").count()
    )
    return (
        _compute_context_counts(
            apr_results.dropna(subset="facility"), extracts, "facility"
        )
        .join(team_counts, ["qtr", "facility"], "left")
        .withColumns(
            {"n_team_queries": coalesce_zero("count"), **_context_rate_columns()}
        )
        .withColumn(
            "combined_rate",
            (col("n_queries") + col("n_team_queries")) / col("n_accounts"),
        )
    )


def facility_query_context(extracts: Extracts) -> DataFrame:
    """Return each facility's query rate, with and without documentation team (CDI) queries, plus severity and precision.

    A low rate may reflect coder practice, or queries that CDI has already raised. ``reading`` is ``queries`` if the
    coders meet the company rate, ``covered_by_cdi`` if they don't but the facility meets the company's combined rate,
    and ``rarely_queries`` otherwise. ``cdi_share`` is the share of diagnoses entered by CDI.
    """
    cdi_shares = (
        entry_method_families(extracts, ["CAC007_ip_dx_fac"])
        .groupBy("qtr", col("owner").alias("facility"))
        .agg(try_divide(F.sum("n_cdi"), F.sum(chosen_codes())).alias("cdi_share"))
    )
    company_aggs = {
        "company_rate": F.sum("n_queries") / F.sum("n_accounts"),
        "company_combined": (F.sum("n_queries") + F.sum("n_team_queries"))
        / F.sum("n_accounts"),
    }
    classification = (
        when(
            (col("n_queries") > 0) & (col("query_rate") >= col("company_rate")),
            "queries",
        )
        .when(
            (col("n_team_queries") > 0)
            & (col("combined_rate") >= col("company_combined")),
            "covered_by_cdi",
        )
        .otherwise("rarely_queries")
    )
    facilities = materialise(
        _compute_facility_rates(extracts).join(cdi_shares, ["qtr", "facility"], "left")
    )
    measures = [
        "n_accounts",
        "n_queries",
        *_context_rate_columns(),
        "n_team_queries",
        "combined_rate",
        "cdi_share",
    ]
    return with_quarter_stats(facilities, company_aggs).select(
        "qtr", "facility", *measures, classification.alias("reading")
    )


def _compute_correlations(
    df: DataFrame,
    comparisons: Mapping[str, tuple[str, str]],
    count_column: str,
    *keys: str,
) -> DataFrame:
    """Compute correlations by quarter, ``keys`` and comparison (``versus``), over rows where both values are non-null."""
    pairs = {}
    for versus, (x, y) in comparisons.items():
        both_present = col(x).isNotNull() & col(y).isNotNull()
        pairs[versus] = {
            "x": when(both_present, col(x).cast("double")),
            "y": when(both_present, col(y).cast("double")),
        }
    return (
        stack_variants(df, "versus", pairs)
        .groupBy("qtr", *keys, "versus")
        .agg(
            count("x").alias(count_column),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
            correlation("x", "y").alias("correlation"),
        )
    )


def query_rate_correlations(extracts: Extracts) -> DataFrame:
    """Correlate each pair in ``COMPARISONS`` per quarter, across coders with both values."""
    return _compute_correlations(coder_query_context(extracts), COMPARISONS, "n_coders")


def facility_query_correlations(extracts: Extracts) -> DataFrame:
    """Correlate facility query rates with severity and precision, per quarter.

    ``rate`` is ``coders`` for coder queries only, or ``combined`` when documentation team queries are included. Both
    rates are defined as in :func:`facility_query_context`.
    """
    variants = {
        "coders": {"asked": "query_rate"},
        "combined": {"asked": "combined_rate"},
    }
    rates = stack_variants(_compute_facility_rates(extracts), "rate", variants)
    comparisons = {
        "severity": ("asked", "mean_severity"),
        "precision": ("asked", "precision_rate"),
    }
    return _compute_correlations(rates, comparisons, "n_facilities", "rate")


def local_query_standings(extracts: Extracts) -> DataFrame:
    """Rank coders by ascending query rate within each hub and facility where they coded.

    Only that location's accounts and queries are counted. ``peer_rate`` is the pooled rate of all its coders.
    """
    location_keys = ["qtr", "level", "level_value"]
    levels = {"hub": "hub", "facility": "facility"}
    visits = with_visit_facility(
        fill_coder_headings(extracts["visit_listing"], extracts), extracts
    )
    accounts = (
        explode_levels(visits, levels)
        .dropna(subset="level_value")
        .groupBy(*location_keys, "coder_id")
        .agg(count_distinct("hub", "visit_id").alias("n_accounts"))
    )
    queries = explode_levels(
        get_active_queries(extracts).fillna(UNKNOWN, "facility"), levels
    )
    query_counts = queries.groupBy(*location_keys, "coder_id").count()
    counts = (
        null_safe_join(accounts, query_counts)
        .withColumn("n_queries", coalesce_zero("count"))
        .drop("count")
    )
    rates = materialise(
        counts.withColumn("query_rate", col("n_queries") / col("n_accounts"))
    )
    peer_aggs = {
        "n_coders": count("*"),
        "peer_rate": F.sum("n_queries") / F.sum("n_accounts"),
    }
    ranked = with_ascending_rank(rates, location_keys, "query_rate", "low_rank")
    return null_safe_join(
        ranked,
        rates.groupBy(*location_keys).agg(*alias_columns(peer_aggs)),
        location_keys,
    ).select(*rates.columns, *peer_aggs, "low_rank")
