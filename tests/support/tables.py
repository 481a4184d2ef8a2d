"""Build input tables from dictionaries that specify only the columns a test needs."""

from __future__ import annotations

from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyward.sources.extracts import Extracts
from tallyward.sources.schemas import REPORTS_BY_TABLE, SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULT_RECEIVED_AT = datetime(2018, 4, 9, tzinfo=timezone.utc)


def _schema(ddl: str) -> pa.Schema:
    return pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, ddl.split(","))}
    )


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with a DDL schema such as ``"qtr string, n bigint"``."""
    schema = _schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table. Extract rows default to consecutive lines of hub 1's file for 2018.1."""
    file_defaults = (
        {
            "hub": 1,
            "qtr": "2018.1",
            "report": REPORTS_BY_TABLE[name][0],
            "received_at": _DEFAULT_RECEIVED_AT,
        }
        if name in REPORTS_BY_TABLE
        else {}
    )
    records = [
        {**file_defaults, "line_no": line_no, **row}
        for line_no, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(records, _schema(SCHEMAS[name]))


def make_extracts(spark: SparkSession, **tables: list[dict]) -> Extracts:
    """Build in-memory extracts. Omitted tables are empty."""
    return Extracts(
        lambda name: spark.createDataFrame(make_arrow_table(name, tables.get(name, [])))
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
