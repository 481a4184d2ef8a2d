"""Workload volume reports by coder, facility and hub."""

from tallyward.reports.volumes.workload import (
    coder_body_of_work,
    facility_volumes,
    hub_overview,
)

__all__ = ["coder_body_of_work", "facility_volumes", "hub_overview"]
