"""Reports on the listing of suggested codes by visit, the largest extract, run separately from the quarterly job."""

from tallyward.reports.suggestions.listing import (
    approx_code_reach,
    suggested_code_accounts,
)
from tallyward.reports.suggestions.reviews import (
    coder_review_sample,
    facility_review_sample,
    low_precision_accounts,
)

__all__ = [
    "approx_code_reach",
    "coder_review_sample",
    "facility_review_sample",
    "low_precision_accounts",
    "suggested_code_accounts",
]
