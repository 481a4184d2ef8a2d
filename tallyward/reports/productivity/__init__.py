"""Coding time per coder and facility."""

from tallyward.reports.productivity.minutes import (
    coder_drg_pace,
    coder_normalised_productivity,
    coder_productivity,
    facility_productivity,
)

__all__ = [
    "coder_drg_pace",
    "coder_normalised_productivity",
    "coder_productivity",
    "facility_productivity",
]
