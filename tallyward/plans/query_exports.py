"""Load the raw physician query listings exported by the hubs.

Each export starts with a summary whose length depends on the number of coders and facilities, so the header row's
position varies by file. The header is detected by its content, so the files need no manual trimming.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from tallyward.storage.table import StoredTable

_EXPORT_SCHEMA = """qtr string, hub bigint, heading_row bigint, visit_id string, query_date date, query_author string,
    facility string, queried_provider string, responding_provider string, provider_response string,
    soi_rom_before string, soi_rom_after string, remarks string"""
