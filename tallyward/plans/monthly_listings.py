"""Combine monthly and full-quarter visit listings.

A hub whose quarter is too large to export sends ``{qtr}_{hub}_IP004_1.csv`` to ``_3.csv`` instead of
``{qtr}_{hub}_IP004.csv``, which is treated as part 0.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from tallyward.functions.cells import split_first, coalesce_zero, split_second
from tallyward.functions.periods import PERIOD_PATTERN
from tallyward.operators.fill import get_block_id
from tallyward.operators.joins import null_safe_join
from tallyward.reports.visits.listing import visit_lines
from tallyward.sources.extracts import Extracts
from tallyward.sources.layouts import LAYOUTS
from tallyward.sources.printed_tables import printed_rows, refuse
from tallyward.sources.schemas import SCHEMAS
from tallyward.storage.files import Folder
from tallyward.storage.scratch import materialise
from tallyward.storage.table import StoredTable

MONTHS = (1, 2, 3)
_FILE_STEM_GLOB = "[^._~]*_IP004*"
_FILE_NAME_PATTERN = re.compile(
    rf"({PERIOD_PATTERN})_0*(-?[0-9]+)_IP004(?:_([1-3]))?\.csv"
)


def _find_listing_parts(
    spark: SparkSession, files_dir: str
) -> dict[tuple[str, str], dict[int, str]]:
    """Return each part's file name by quarter and hub. A listing needs one full-quarter file or all monthly files."""
    listings: dict[tuple[str, str], dict[int, str]] = defaultdict(dict)
    for name in Folder(spark, files_dir).glob(f"{_FILE_STEM_GLOB}.csv"):
        if not (match := _FILE_NAME_PATTERN.fullmatch(name)):
            refuse([name], "not named {qtr}_{hub}_IP004 or {qtr}_{hub}_IP004_{month}")
        if listings[match[1], match[2]].setdefault(int(match[3] or 0), name) != name:
            refuse([name], "more than one file for the same part")
    for (qtr, hub), parts in listings.items():
        if 0 not in parts:
            refuse(
                (
                    f"{qtr}_{hub}_IP004_{month}.csv"
                    for month in MONTHS
                    if month not in parts
                ),
                "this part is missing",
            )
        elif len(parts) > 1:
            refuse(parts.values(), "the listing was sent both whole and in parts")
    return listings


def _with_row_numbers(visits: DataFrame) -> DataFrame:
    """Add ``row_no`` within quarter and hub, using per-block offsets to avoid sorting a whole listing in one task."""
    keys = ["qtr", "hub", "part", "block"]
    visits = visits.withColumn("block", get_block_id("line_no"))
    offset_window = (
        Window.partitionBy("qtr", "hub")
        .orderBy("part", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        visits.groupBy(*keys)
        .count()
        .select(
            *keys, coalesce_zero(F.sum("count").over(offset_window)).alias("before")
        )
    )
    numbered = visits.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy("line_no"))
    )
    row_no = (col("before") + col("place")).alias("row_no")
    return null_safe_join(numbered, offsets, keys).select(
        "qtr", "hub", row_no, "part", *visits.drop(*keys, "line_no").columns
    )


def load_monthly_listings(
    spark: SparkSession, files_dir: str, table_dir: str
) -> DataFrame:
    """Clean and store all listings in ``files_dir``, partitioned by quarter and hub, and return the full table.

    ``visit_lines`` cleans each part separately, so headings are not forward-filled across months. ``row_no`` numbers
    a listing's visits by part and position. If a part is missing or unreadable, ``UnreadableFileError`` is raised with
    its name and nothing is stored.
    """
    listings = _find_listing_parts(spark, files_dir)
    # Temporarily append the part number to the quarter so that each part is cleaned as a separate listing.
    file_metadata = {
        name: {"qtr": f"{qtr}/{part}", "hub": hub, "report": "IP004"}
        for (qtr, hub), parts in listings.items()
        for part, name in parts.items()
    }
    with printed_rows(
        spark,
        files_dir,
        file_metadata,
        LAYOUTS["visit_listing"],
        SCHEMAS["visit_listing"],
    ) as lines:
        visits = visit_lines(
            Extracts.of(visit_listing=materialise(lines.drop("mrn", "patient_name")))
        )
    keys = {
        "part": split_second("qtr", "/").cast("int"),
        "qtr": split_first("qtr", "/"),
    }
    table = StoredTable(spark, table_dir, ("qtr", "hub"))
    table.publish(
        _with_row_numbers(visits.withColumns(keys)),
        drop=lambda spec: (spec["qtr"], spec["hub"]) in listings,
    )
    return table.read()
