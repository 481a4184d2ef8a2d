"""Export the visit-level DRG table as CSV for the hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tallyward.functions.cells import coalesce_zero
from tallyward.reports.visits.drgs import visit_drg_wide
from tallyward.sources.extracts import Extracts
from tallyward.storage.export import export_by_hub, read_export


def hub_quarter_export(extracts: Extracts, export_dir: str) -> DataFrame:
    """Export ``visit_drg_wide`` per quarter and hub, and return control totals computed from the written files."""
    visits = visit_drg_wide(extracts)
    exported = read_export(export_by_hub(visits, export_dir), like=visits)
    return exported.groupBy("qtr", "hub").agg(
        count("*").alias("n_rows"),
        # Coder ids are never null, so a null here is an empty string that was read back from CSV as null.
        count_distinct(coalesce("coder_id", lit(""))).alias("n_coders"),
        count("apr_drg").alias("n_with_apr"),
        count("ms_drg").alias("n_with_ms"),
        F.sum(coalesce_zero("los")).alias("total_los"),
    )
