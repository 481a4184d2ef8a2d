from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StructType

from tallyward.llm import jobs
from tallyward.llm.warc import (
    HTTP_RESPONSE_CONTENT_TYPE,
    archive_pages,
    list_captures,
    read_warc,
)
from tallyward.llm.warc_records import WarcRecord, read_records, serialise_record
from tallyward.llm.warc_source import WarcReader
from tests.support.compare import rows_of
from tests.support.tables import make_df

# The sites and their traffic are synthetic test data.
_GZIPPED_BODY = gzip.compress(b"unzipped")
_CHUNKED_BODY = b"%x\r\n%s\r\n0\r\n\r\n" % (len(_GZIPPED_BODY), _GZIPPED_BODY)
RECORDS = [
    ("warcinfo", None, "text/plain", b"software: test"),
    (
        "request",
        "http://a.example/",
        "application/http; msgtype=request",
        b"GET / HTTP/1.1\r\n\r\n",
    ),
    (
        "response",
        "http://a.example/",
        HTTP_RESPONSE_CONTENT_TYPE,
        b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\nWARC/1.1\r\n",
    ),
    (
        "response",
        "https://b.example/",
        HTTP_RESPONSE_CONTENT_TYPE,
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n"
        b"Content-Encoding: gzip\r\n\r\n" + _CHUNKED_BODY,
    ),
]
SCHEMA = (
    StructType()
    .add("record_type", "string")
    .add("target_uri", "string")
    .add("payload", "binary")
)


def build_archive(gzip_level=None) -> bytes:
    header_names = "WARC-Type", "WARC-Target-URI", "Content-Type"
    return b"".join(
        serialise_record(dict(zip(header_names, header_values)), block, gzip_level)
        for *header_values, block in RECORDS
    )


def read_payloads(path, *filters, **options) -> list[bytes]:
    reader = WarcReader(SCHEMA, {"path": str(path), "push_filters": "true", **options})
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [payload for batch in batches for payload in batch["payload"].to_pylist()]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(("name", "level"), [("a.warc", None), ("a.warc.gz", 6)])
def test_decodes_only_payloads_matching_pushed_filters(
    tmp_path, monkeypatch, name, level
):
    (tmp_path / name).write_bytes(build_archive(level))
    assert read_payloads(tmp_path) == [
        b"software: test",
        b"",
        b"body\r\n\r\nWARC/1.1\r\n",
        b"unzipped",
    ]
    decode, decoded_records = WarcRecord.payload, []
    monkeypatch.setattr(
        WarcRecord,
        "payload",
        lambda record, *limits: decoded_records.append(record)
        or decode(record, *limits),
    )
    filters = ds.EqualTo(("record_type",), "response"), ds.Not(
        ds.StringStartsWith(("target_uri",), "http:")
    )
    assert (
        read_payloads(tmp_path, *filters) == [b"unzipped"] and len(decoded_records) == 1
    )
    assert read_payloads(
        tmp_path, ds.Not(ds.EqualTo(("target_uri",), "http://a.example/"))
    ) == [b"unzipped"]
    assert (
        read_payloads(tmp_path, ds.Not(ds.In(("record_type",), ("request", None))))
        == []
    )
    assert read_payloads(tmp_path, ds.IsNull(("target_uri",))) == [b"software: test"]


@pytest.mark.parametrize(
    ("header", "body", "expected"),
    [
        (
            b"Content-Encoding: gzip",
            gzip.compress(b"one ") + gzip.compress(b"two"),
            b"one two",
        ),
        (b"Content-Encoding: gzip", _GZIPPED_BODY + b"\r\n", b"unzipped"),
        (b"Content-Encoding: deflate", zlib.compress(b"wrapped"), b"wrapped"),
        (b"Content-Encoding: deflate", zlib.compress(b"bare")[2:-4], b"bare"),
        # The remaining bodies are intentionally corrupted and must be returned unchanged.
        (b"Content-Encoding: gzip", _GZIPPED_BODY[:-9], None),
        (b"Content-Encoding: gzip", _GZIPPED_BODY + _GZIPPED_BODY[:-9], None),
        (b"Content-Encoding: deflate", b"<p>plain</p>", None),
        (b"Transfer-Encoding: chunked", b"3\r\nlonger\r\n0\r\n\r\n", None),
    ],
    ids=[
        "members",
        "padded",
        "zlib",
        "raw deflate",
        "cut",
        "second member cut",
        "mislabelled",
        "wrong chunk size",
    ],
)
def test_body_is_fully_decoded_or_returned_unchanged(tmp_path, header, body, expected):
    block = b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s" % (header, body)
    (tmp_path / "a.warc").write_bytes(
        serialise_record({"Content-Type": HTTP_RESPONSE_CONTENT_TYPE}, block, None)
    )
    assert read_payloads(tmp_path) == [expected or body]


def test_partitioning_packs_small_files_and_skips_temp_files(tmp_path):
    sizes = {
        "a.warc": 250,
        "b.warc": 60,
        "c.warc.gz": 40,
        "d.warc": 30,
        ".draft.warc": 5,
        "e.txt": 5,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        SCHEMA, {"path": str(tmp_path), "partition_bytes": "100"}
    ).partitions()
    assert [
        [path.rpartition("/")[2][0] for path in partition.paths]
        for partition in partitions
    ] == [["a"], ["b", "c"], ["d"]]


@pytest.mark.parametrize(
    "damaged",
    [
        build_archive()[:-20],
        b"not an archive",
        serialise_record({"WARC-Payload-Digest": f"sha1:{digest('a')}"}, b"b", None),
    ],
    ids=["cut", "foreign", "altered"],
)
def test_corrupt_file_raises_with_file_name(tmp_path, damaged):
    # The files are intentionally corrupted.
    (tmp_path / "bad.warc").write_bytes(damaged)
    with pytest.raises(ValueError, match="bad.warc can't be read"):
        read_payloads(tmp_path, verify="true")


def test_spark_pushes_down_header_filters_and_applies_residual_filters(spark, tmp_path):
    # This record is intentionally corrupted, so decoding it would fail the read.
    corrupt_record = serialise_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{digest('a')}"}, b"b", 1
    )
    (tmp_path / "a.warc.gz").write_bytes(build_archive(1) + corrupt_record)
    predicate = (
        "record_type = 'response' and content_length > 10 and length(payload) = 8"
    )
    rows = read_warc(spark, str(tmp_path), where=predicate, verify=True).collect()
    assert [(row.target_uri, row.headers["warc-type"]) for row in rows] == [
        ("https://b.example/", "response")
    ]


def test_filters_do_not_leak_between_queries_on_same_dataframe(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(build_archive())
    for records_df in (
        read_warc(spark, str(tmp_path)),
        spark.read.format("warc").load(str(tmp_path)),
    ):
        assert (
            records_df.filter("record_type = 'request'")
            .union(records_df.filter("record_type = 'response'"))
            .count()
            == 3
        )
        assert records_df.count() == 4


def test_long_header_is_not_truncated():
    uri = "http://a.example/" + "x:" * 1_000_000
    (record,) = read_records(
        io.BytesIO(serialise_record({"WARC-Target-URI": uri}, b"", None))
    )
    assert record.headers == {"warc-target-uri": uri, "content-length": "0"}


def test_exceeding_decompression_limit_raises_with_record_id(tmp_path):
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n"
        + gzip.compress(bytes(500)) * 2
    )
    headers = {
        "WARC-Record-ID": "<urn:big>",
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    (tmp_path / "a.warc").write_bytes(serialise_record(headers, block, None))
    assert read_payloads(tmp_path, max_inflated_bytes="1000") == [bytes(1000)]
    with pytest.raises(
        ValueError,
        match="a.warc can't be read: the payload of <urn:big> inflates to over 999",
    ):
        read_payloads(tmp_path, max_inflated_bytes="999")


def test_job_matches_brute_force(spark, sample_dir):
    pages = rows_of(pq.read_table(f"{sample_dir}/pages.parquet"), "page_id", "html")
    last_id_by_html = {html: page_id for page_id, html in pages}
    captures = {
        page_id: (
            ("response", None)
            if last_id_by_html[html] == page_id
            else ("revisit", last_id_by_html[html])
        )
        for page_id, html in pages
    }
    expected = [
        (page_id, len(html.encode()), digest(html), *captures[page_id])
        for page_id, html in pages
    ]
    assert rows_of(jobs.archived_pages(spark, sample_dir)) == expected


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    delimiter_html = "é\r\n\r\nWARC/1.1\r\n"
    long_html = "<p>long</p>" * 500_000
    pages = [
        (1, "http://a.example/", delimiter_html),
        (9, "http://a.example/\r\nWARC-Type: revisit", delimiter_html),
        (9, "http://a.example/\r\nWARC-Type: revisit", delimiter_html),
        (None, None, delimiter_html),
        (2, None, None),
        (3, "http://b.example/", ""),
        (4, "http://c.example/", long_html),
    ]
    pages_df = make_df(
        spark,
        "page_id bigint, url string, html string, sha1 string",
        [(*page, "mine") for page in pages],
    )
    archive_pages(
        pages_df.coalesce(2),
        str(tmp_path),
        min_bytes,
        file_bytes=600,
        gzip_level="none" if min_bytes else 1,
    )
    assert len(list(tmp_path.glob("part-*"))) > 2
    assert rows_of(list_captures(spark, str(tmp_path))) == [
        (None, 16, digest(delimiter_html), "revisit", 9),
        (1, 16, digest(delimiter_html), "revisit", 9),
        (2, 0, digest(""), *(("response", None) if min_bytes else ("revisit", 3))),
        (3, 0, digest(""), "response", None),
        (4, len(long_html), digest(long_html), "response", None),
        *[(9, 16, digest(delimiter_html), "response", None)] * 2,
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    archive_pages(spark.createDataFrame(schema.empty_table()), str(tmp_path / "new"))
    assert list_captures(spark, str(tmp_path / "new")).count() == 0
