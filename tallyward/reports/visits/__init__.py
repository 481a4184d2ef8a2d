"""Reports on the visit listing: one row per coded visit, with its facility and DRGs."""

from tallyward.reports.visits.drgs import (
    apr_cases,
    missing_grouper_audit,
    ms_cases,
    visit_drg_wide,
    visit_drgs,
)
from tallyward.reports.visits.export import hub_quarter_export
from tallyward.reports.visits.facility import visit_facility
from tallyward.reports.visits.listing import visit_lines
from tallyward.reports.visits.mix import (
    approx_stay_profile,
    coder_adjusted_case_mix,
    coder_drg_severity,
    coder_ms_mix,
    facility_drg_patterns,
)
from tallyward.reports.visits.prefix_map import discover_prefixes

__all__ = [
    "approx_stay_profile",
    "apr_cases",
    "coder_adjusted_case_mix",
    "coder_drg_severity",
    "coder_ms_mix",
    "discover_prefixes",
    "facility_drg_patterns",
    "hub_quarter_export",
    "missing_grouper_audit",
    "ms_cases",
    "visit_drg_wide",
    "visit_drgs",
    "visit_facility",
    "visit_lines",
]
