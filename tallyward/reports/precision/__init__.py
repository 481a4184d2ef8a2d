"""Precision (accepted / suggested) and recall (accepted / coded) of suggested codes, by coder and facility."""

from tallyward.reports.precision.coders import (
    coder_lead_facility,
    coder_precision_recall,
    coder_quarter_trend,
    persistent_low_precision,
)
from tallyward.reports.precision.lines import precision_lines
from tallyward.reports.precision.outliers import (
    coder_goal_distance,
    facility_goal_distance,
    low_coders,
    top_coders,
)

__all__ = [
    "coder_goal_distance",
    "coder_lead_facility",
    "coder_precision_recall",
    "coder_quarter_trend",
    "facility_goal_distance",
    "low_coders",
    "persistent_low_precision",
    "precision_lines",
    "top_coders",
]
