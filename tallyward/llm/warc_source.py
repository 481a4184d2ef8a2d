"""The ``warc`` data source: web archives as a table with one row per record.

Columns map to headers by name (e.g. ``target_uri`` to ``WARC-Target-URI``), so a schema can select any header.
``payload``, ``headers`` and ``path`` hold the decoded body, all headers, and the file path. Filters on header columns are
pushed down and evaluated before a block is read, and no block is decoded unless the schema includes ``payload``.
"""

from __future__ import annotations

import io
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyward.llm.task_files import (
    make_staging_name,
    get_committed_name,
    resolve_filesystem,
)
from tallyward.llm.warc_records import (
    MAX_INFLATED_BYTES,
    WarcRecord,
    format_payload_digest,
    read_records,
    serialise_record,
)

DEFAULT_SCHEMA = """record_type string, record_id string, target_uri string, date string, content_type string,
    content_length long, payload_digest string, refers_to string, headers map<string, string>, path string,
    payload binary"""
PARTITION_BYTES = 128 * 1024 * 1024
FILE_BYTES = 256 * 1024 * 1024
GZIP_LEVEL = 1
_BATCH_BYTES = 4 * 1024 * 1024
_BATCH_ROWS = 4096

_NON_HEADER_COLUMNS = ("payload", "headers", "path")
_IRREGULAR_HEADERS = {
    "record_type": "WARC-Type",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}

# Evaluates a filter against a record's headers using SQL three-valued logic: true, false or unknown (None).
HeaderPredicate = Callable[[dict[str, str]], "bool | None"]


def get_header_name(column: str) -> str:
    """Return the WARC header name for a column."""
    parts = [
        part.upper() if part in ("id", "ip", "uri") else part.capitalize()
        for part in column.split("_")
    ]
    return _IRREGULAR_HEADERS.get(column, "-".join(["WARC", *parts]))


def _make_header_getter(
    column: StructField,
) -> Callable[[dict[str, str]], str | int | None]:
    """Build a function that reads a column from headers, returning null for a missing header or invalid number."""
    name = get_header_name(column.name).lower()
    if column.dataType == StringType():
        return lambda headers: headers.get(name)
    if column.dataType != LongType():
        raise ValueError(f"the header column {column.name} must be a string or a long")

    def parse_long(headers: dict[str, str]) -> int | None:
        text = headers.get(name, "")
        is_number = len(text) <= 20 and text.removeprefix("-").isdecimal()
        return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None

    return parse_long


def _make_header_predicate(
    condition: ds.Filter, schema: StructType
) -> HeaderPredicate | None:
    """Convert a filter to a header predicate, or return None if it can't be pushed down."""
    if isinstance(condition, ds.Not):
        child_predicate = _make_header_predicate(condition.child, schema)
        return child_predicate and (
            lambda headers: (
                None if (result := child_predicate(headers)) is None else not result
            )
        )
    if len(condition.attribute) != 1 or condition.attribute[0] in _NON_HEADER_COLUMNS:
        return None
    get_value = _make_header_getter(schema[condition.attribute[0]])
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return lambda headers: (get_value(headers) is None) == isinstance(
            condition, ds.IsNull
        )
    if isinstance(condition, ds.EqualNullSafe):
        return lambda headers: get_value(headers) == condition.value
    compare = _FILTER_OPERATORS.get(type(condition))
    return compare and (
        lambda headers: (
            None
            if (value := get_value(headers)) is None
            else compare(value, condition.value)
        )
    )


@dataclass
class FileGroup(ds.InputPartition, ds.WriterCommitMessage):
    """The files read or written by one task."""

    paths: list[str]


class WarcReader(ds.DataSourceReader):
    """Options: ``partition_bytes`` and ``min_partitions`` for partition planning, ``verify`` and ``max_inflated_bytes``.

    Filter pushdown requires ``push_filters``, which ``read_warc`` sets along with the barrier that makes it safe.
    """

    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema, self._options = schema, options
        self._tests: list[HeaderPredicate] = []

    def _is_set(self, option: str) -> bool:
        return self._options.get(option, "false").lower() == "true"

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        if not self._is_set("push_filters"):
            return filters
        predicates = [
            _make_header_predicate(condition, self._schema) for condition in filters
        ]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def _archives(self) -> list[FileInfo]:
        fs, path = resolve_filesystem(self._options["path"])
        if (file_info := fs.get_file_info(path)).type == FileType.File:
            return [file_info]
        entries = fs.get_file_info(FileSelector(path, recursive=True))
        visible_files = [
            file
            for file in entries
            if file.is_file and not file.base_name.startswith((".", "_"))
        ]
        return [
            file
            for file in visible_files
            if file.base_name.endswith((".warc", ".warc.gz"))
        ]

    def partitions(self) -> list[FileGroup]:
        """Bin-pack files into partitions, largest first. Files must be read from the start, so they aren't splittable."""
        archives = sorted(
            (file for file in self._archives() if file.size),
            key=lambda file: (-file.size, file.path),
        )
        avg_partition_bytes = sum(file.size for file in archives) / int(
            self._options.get("min_partitions", 1)
        )
        target_bytes = min(
            int(self._options.get("partition_bytes", PARTITION_BYTES)),
            avg_partition_bytes,
        )
        file_groups, remaining_bytes = [], 0
        for file in archives:
            if file.size > remaining_bytes:
                file_groups.append(FileGroup([]))
                remaining_bytes = target_bytes
            file_groups[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return file_groups or [FileGroup([])]

    def _cell(self, column: StructField, path: str) -> Callable[[WarcRecord], object]:
        if column.name not in _NON_HEADER_COLUMNS:
            get_value = _make_header_getter(column)
            return lambda record: get_value(record.headers)
        verify = self._is_set("verify")
        max_inflated_bytes = int(
            self._options.get("max_inflated_bytes", MAX_INFLATED_BYTES)
        )
        return {
            "payload": lambda record: record.payload(verify, max_inflated_bytes),
            "headers": lambda record: list(record.headers.items()),
            "path": lambda _: path,
        }[column.name]

    def _rows(self, path: str) -> Iterator[tuple]:
        fs = resolve_filesystem(self._options["path"])[0]
        getters = [self._cell(column, path) for column in self._schema]
        try:
            with (
                fs.open_input_stream(path)
                if path.endswith(".gz")
                else fs.open_input_file(path)
            ) as raw:
                for record in read_records(io.BufferedReader(raw, 1 << 16)):
                    if all(predicate(record.headers) for predicate in self._tests):
                        yield tuple(getter(record) for getter in getters)
        except (OSError, ValueError) as error:
            raise ValueError(f"{path} can't be read: {error}") from error

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        row_type = pa.struct(to_arrow_schema(self._schema))
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, bytes)
            )
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows of header columns and a binary ``block``; a binary ``payload_digest`` is a raw SHA-1 hash.

    Options: ``gzip_level`` (``none`` for no compression) and ``file_bytes``, the size at which a task rolls to a new file.
    """

    def __init__(self, options: dict[str, str]):
        level = options.get("gzip_level", GZIP_LEVEL)
        self._uri = options["path"]
        self._level = None if level == "none" else int(level)
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def _records(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        columns = batch.to_pydict()
        blocks = columns.pop("block")
        header_names = [get_header_name(name) for name in columns]
        for block, *values in zip(blocks, *columns.values()):
            header_values = [
                format_payload_digest(value) if isinstance(value, bytes) else value
                for value in values
            ]
            yield serialise_record(
                dict(zip(header_names, header_values)), block or b"", self._level
            )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileGroup:
        (fs, folder), staging_names = resolve_filesystem(self._uri), []
        fs.create_dir(folder)
        records = chain.from_iterable(map(self._records, iterator))
        for first_record in records:
            staging_names.append(
                make_staging_name(".warc" if self._level is None else ".warc.gz")
            )
            with fs.open_output_stream(
                f"{folder}/{staging_names[-1]}", compression=None, buffer_size=1 << 20
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= self._file_bytes:
                        break
        return FileGroup(staging_names)

    def commit(self, messages: list[FileGroup | None]) -> None:
        fs, folder = resolve_filesystem(self._uri)
        fs.create_dir(folder)
        for staging_name in chain.from_iterable(
            message.paths for message in messages if message
        ):
            fs.move(
                f"{folder}/{staging_name}",
                f"{folder}/{get_committed_name(staging_name)}",
            )


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        return WarcWriter(self.options)
