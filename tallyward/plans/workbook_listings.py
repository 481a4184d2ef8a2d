"""Load visit listings that hubs sent as Excel workbooks, named ``{qtr}_{hub}_IP004.xlsx``, into one typed table."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_extract,
    row_number,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tallyward.functions.cells import number
from tallyward.functions.periods import PERIOD_PATTERN
from tallyward.operators.joins import null_safe_join
from tallyward.sources.layouts import LAYOUTS
from tallyward.sources.schemas import SCHEMAS
from tallyward.sources.sheet_cells import BLOCK_BYTES, sheet_cells, sheet_date
from tallyward.storage.files import Folder
from tallyward.storage.scratch import materialise
from tallyward.storage.table import StoredTable

log = logging.getLogger(__name__)

_LAYOUT = LAYOUTS["visit_listing"]
# Exclude hidden files and spreadsheet lock files.
_FILE_GLOB = "[^._~]*_IP004.xlsx"
_FILE_NAME_PATTERN = rf"^({PERIOD_PATTERN})_(0|-?[1-9][0-9]{{0,17}})_IP004\.xlsx$"
_COLUMN_TYPES = {
    name: "string" for name in _LAYOUT.headings if name not in ("mrn", "patient_name")
} | {
    "total_visits": "bigint",
    "admit_date": "date",
    "disch_date": "date",
    "los": "int",
    **{
        f"{prefix}_{measure}": "double"
        for prefix in ("sec", "pri")
        for measure in ("wgt", "alos", "glos")
    },
}


class WorkbookLoadResult(NamedTuple):
    """The full stored table and a mapping of skipped files to their error messages."""

    lines: DataFrame
    unreadable: dict[str, str]


def _resolve_column_names(header_cells: DataFrame) -> DataFrame:
    """Map each known header's ``file`` and ``place`` to a column ``name``. Duplicate headers are resolved by order."""
    columns_by_header: dict[str, list[str]] = {}
    for name, header in _LAYOUT.headings.items():
        columns_by_header.setdefault(header, []).append(name)
    header_map = create_map(
        *[lit(item) for entry in columns_by_header.items() for item in entry]
    )
    occurrence = row_number().over(Window.partitionBy("file", "text").orderBy("place"))
    name = try_element_at(try_element_at(header_map, "text"), occurrence)
    return header_cells.select("file", "place", name.alias("name")).filter(
        "name is not null"
    )


def _cast_cell(text: Column, is_number: Column, dtype: str) -> Column:
    """Cast a cell to ``dtype``, returning null if it has no valid value of that type."""
    numeric_value = when(is_number, text.try_cast("double")).otherwise(number(text))
    if dtype == "string":
        integer_text = when(
            is_number & (numeric_value % 1 == 0),
            text.try_cast("decimal(38, 0)").cast("string"),
        )
        return coalesce(integer_text, text)
    if dtype == "date":
        return when(is_number, sheet_date(numeric_value, col("from_1904")))
    return (
        numeric_value
        if dtype == "double"
        else when(numeric_value % 1 == 0, numeric_value.try_cast(dtype))
    )


def _parse_lines(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Pivot cells into typed columns and any ``fault`` per ``file`` and sheet ``row``, excluding patient names and MRNs."""
    casts = {
        dtype: _cast_cell(col("text"), col("is_number"), dtype)
        for dtype in set(_COLUMN_TYPES.values())
    }
    columns = [
        F.max(when(col("name") == name, casts[dtype])).alias(name)
        for name, dtype in _COLUMN_TYPES.items()
    ]
    return (
        null_safe_join(cells, headers, ["file", "place"])
        .groupBy("file", "row")
        .agg(*columns, F.max("fault").alias("fault"))
    )


def _find_unreadable_files(
    files: list[str], headers: DataFrame, lines: DataFrame
) -> dict[str, str]:
    listing_files = {row.file for row in headers.select("file").distinct().collect()}
    parse_errors = dict(
        lines.filter("fault is not null").groupBy("file").agg(F.max("fault")).collect()
    )
    header_errors = {
        file: f"row {_LAYOUT.heading_line} has no known heading"
        for file in files
        if file not in listing_files
    }
    return dict(sorted((header_errors | parse_errors).items()))


def load_workbook_listings(
    spark: SparkSession, files_dir: str, table_dir: str, block_bytes: int = BLOCK_BYTES
) -> WorkbookLoadResult:
    """Load all non-empty rows below the header of each workbook in ``files_dir``, partitioned by quarter and hub.

    ``row_no`` is the offset from the header row; heading, total and duplicate rows are kept. Columns are matched by
    exact header text, and missing columns are null. Patient names and MRNs are not stored.

    Each workbook overwrites the partition for its quarter and hub. Files that are corrupt, misnamed or not visit
    listings are logged by name and skipped, while the others still load.
    """
    files = Folder(spark, files_dir).glob(_FILE_GLOB)
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _FILE_GLOB)
        .load(files_dir)
    )
    workbooks = binary_files.select(
        substring_index("path", "/", -1).alias("file"), "content"
    )
    headers = materialise(
        _resolve_column_names(sheet_cells(workbooks, _LAYOUT.heading_line, block_bytes))
    )
    lines = materialise(
        _parse_lines(sheet_cells(workbooks, block_bytes=block_bytes), headers)
    )
    file_name_error = when(
        ~col("file").rlike(_FILE_NAME_PATTERN), "not named {qtr}_{hub}_IP004.xlsx"
    )
    unreadable = _find_unreadable_files(
        files, headers, lines.withColumn("fault", coalesce(file_name_error, "fault"))
    )
    for file, reason in unreadable.items():
        log.warning("%s can't be read: %s", file, reason)

    qtr, hub = (regexp_extract("file", _FILE_NAME_PATTERN, group) for group in (1, 2))
    row_no = col("row") - _LAYOUT.heading_line
    valid_lines = lines.filter((row_no > 0) & ~col("file").isin(list(unreadable)))
    valid_files = set(files) - unreadable.keys()
    table = StoredTable(spark, table_dir, ("qtr", "hub"))
    output_df = valid_lines.select(
        qtr.alias("qtr"),
        hub.cast("long").alias("hub"),
        row_no.alias("row_no"),
        *_COLUMN_TYPES,
    )
    rebalanced = output_df.hint("rebalance", "qtr", "hub")
    table.publish(
        rebalanced,
        drop=lambda spec: "{qtr}_{hub}_IP004.xlsx".format(**spec) in valid_files,
    )
    return WorkbookLoadResult(table.read(), unreadable)


def as_visit_listing(lines: DataFrame) -> DataFrame:
    """Convert loaded lines to the ``visit_listing`` extract schema for the reports. Columns not stored are null."""
    double_columns = [
        name for name, dtype in _COLUMN_TYPES.items() if dtype == "double"
    ]
    formatted = {
        name: col(name).try_cast("decimal(38, 20)").try_cast("string")
        for name in double_columns
    }
    nulls = dict.fromkeys(("received_at", "mrn", "patient_name"), lit(None))
    metadata = {"report": lit("IP004"), "line_no": col("row_no") + _LAYOUT.heading_line}
    schema = StructType.fromDDL(SCHEMAS["visit_listing"])
    return lines.withColumns(formatted | nulls | metadata).select(
        [col(field.name).cast(field.dataType) for field in schema]
    )
