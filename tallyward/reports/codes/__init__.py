"""Code-level precision and recall by coder, facility, hub and clinical category."""

from tallyward.reports.codes.causes import code_refusal_cause
from tallyward.reports.codes.detail import (
    coder_code_detail,
    coder_code_patterns,
    facility_code_patterns,
    top_coder_codes,
    top_facility_codes,
)

__all__ = [
    "code_refusal_cause",
    "coder_code_detail",
    "coder_code_patterns",
    "facility_code_patterns",
    "top_coder_codes",
    "top_facility_codes",
]
