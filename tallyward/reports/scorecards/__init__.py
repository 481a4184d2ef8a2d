"""Inpatient diagnosis coding scorecards per coder and facility, evaluated against the goals."""

from tallyward.reports.scorecards.box_score import coder_box_score
from tallyward.reports.scorecards.inpatient import coder_scorecard, facility_scorecard

__all__ = ["coder_box_score", "coder_scorecard", "facility_scorecard"]
