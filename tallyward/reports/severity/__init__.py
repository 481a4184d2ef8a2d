"""Reports on the severity that coders capture on their APR cases."""

from tallyward.reports.severity.outcomes import outcome_standings, visit_outcome_ladder

__all__ = [
    "outcome_standings",
    "visit_outcome_ladder",
]
