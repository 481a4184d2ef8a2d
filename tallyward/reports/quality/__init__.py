"""Data quality checks that the extracts are complete, well formed, and consistent with each other and the lookups."""

from tallyward.reports.quality.duplicates import duplicate_files
from tallyward.reports.quality.format_check import findings_per_file, format_findings
from tallyward.reports.quality.reconcile import (
    grouper_inventory,
    lookup_gaps,
    subtotal_check,
    visit_activity_match,
    volume_reconciliation,
)

__all__ = [
    "duplicate_files",
    "findings_per_file",
    "format_findings",
    "grouper_inventory",
    "lookup_gaps",
    "subtotal_check",
    "visit_activity_match",
    "volume_reconciliation",
]
