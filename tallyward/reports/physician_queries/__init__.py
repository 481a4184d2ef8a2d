"""Reports on the queries that coders send to physicians to clarify documentation."""

from tallyward.reports.physician_queries.comparisons import (
    coder_tradeoff_frontier,
    query_rate_intervals,
)
from tallyward.reports.physician_queries.rates import (
    coder_query_context,
    coder_query_rate,
    facility_query_context,
    facility_query_correlations,
    facility_query_rate,
    facility_query_spread,
    local_query_standings,
    query_rate_correlations,
)
from tallyward.reports.physician_queries.volumes import (
    coder_query_volume,
    facility_query_volume,
    physician_query_lines,
    provider_query_patterns,
    query_severity_impact,
)

__all__ = [
    "coder_query_context",
    "coder_query_rate",
    "coder_query_volume",
    "coder_tradeoff_frontier",
    "facility_query_context",
    "facility_query_correlations",
    "facility_query_rate",
    "facility_query_spread",
    "facility_query_volume",
    "local_query_standings",
    "physician_query_lines",
    "provider_query_patterns",
    "query_rate_correlations",
    "query_rate_intervals",
    "query_severity_impact",
]
