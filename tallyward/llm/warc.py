"""Read web archives, and write pages to them with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    struct,
    substring_index,
    unhex,
    when,
)

from tallyward.functions.measures import alias_columns
from tallyward.llm.frames import stored
from tallyward.llm.warc_source import DEFAULT_SCHEMA, WarcSource
from tallyward.operators.joins import null_safe_join
from tallyward.storage.files import Folder

# Values defined by the WARC specification for identical-payload revisits and HTTP response blocks.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = DEFAULT_SCHEMA,
    where: Column | str = "true",
    **options,
) -> DataFrame:
    """Read the records matching ``where`` from one file or from all ``.warc`` and ``.warc.gz`` files under a folder.

    See ``warc_source`` for columns and options. Missing headers are null, an empty file or folder yields no rows, and a
    corrupt file raises an error that names the file.

    Only ``where`` is pushed down. Spark 4.1 shares one reader across all queries on a loaded Python data source, so a
    filter pushed down by one query would silently apply to the others too.
    """
    _register_data_source(spark)
    options = {
        "min_partitions": spark.sparkContext.defaultParallelism,
        "push_filters": True,
        **options,
    }
    records = (
        spark.read.format("warc")
        .schema(columns)
        .options(**options)
        .load(Folder(spark, path).uri)
    )
    # Pushdown barrier: always true, but Spark treats it as non-deterministic and won't push later filters past it.
    return records.filter(where).filter(spark_partition_id() >= 0)


def _make_record_id(page: Column, date: str) -> Column:
    """Build a name-based UUID for a capture, so a revisit can reference a response that hasn't been written yet."""
    digest = md5(concat_ws(" ", lit(date), page["page_id"], page["url"], F.hex("sha1")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Append one record per row (``page_id``, ``url``, ``html``) to the archives in the folder ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id (ties broken by
    highest url) becomes the response, and the others become revisits. The id is written to the ``WARC-Page-ID`` header,
    which is omitted for a null id. Null html becomes an empty payload, and a null url becomes ``about:blank``. Rows
    equal in all three columns count as the same capture, but each is still written. Pages are never split across
    records. Other columns are ignored, and empty input produces an empty folder.
    """
    date = f"{(captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce("html", lit("")).cast("binary")
    url = coalesce("url", lit("about:blank"))
    page = struct(col("page_id").cast("long").alias("page_id"), url.alias("url"))
    captures = pages.select(
        page.alias("page"), payload.alias("payload"), unhex(sha1(payload)).alias("sha1")
    )
    digest_groups = captures.filter(length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    originals = (
        digest_groups.agg(F.max("page").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )

    page, original = col("page"), col("original")
    is_revisit = original.isNotNull() & (original != page)
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload"), lit("\r\n\r\n")
    ).cast("binary")
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "record_id": _make_record_id(page, date),
        "date": lit(date),
        "target_uri": page["url"],
        "page_id": page["page_id"],
        "payload_digest": col("sha1"),
        "profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": when(is_revisit, _make_record_id(original, date)),
        "refers_to_target_uri": when(is_revisit, original["url"]),
        "refers_to_date": when(is_revisit, date),
        "content_type": lit(HTTP_RESPONSE_CONTENT_TYPE),
        "block": when(is_revisit, http_header).otherwise(
            concat(http_header, "payload")
        ),
    }
    records = null_safe_join(captures, stored(originals), ["sha1"]).select(
        *alias_columns(columns)
    )
    _register_data_source(pages.sparkSession)
    records.write.format("warc").mode("append").options(**options).save(
        Folder(pages.sparkSession, path).uri
    )


def list_captures(spark: SparkSession, path: str) -> DataFrame:
    """Read the captures written by :func:`archive_pages`, verifying every payload against its digest.

    Returns one row per response or revisit: ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload,
    ``record_type``, and ``refers_to``, the id of the page that a revisit duplicates. If the referenced response is
    missing, the fields derived from it are null.
    """
    columns = """page_id long, record_type string, record_id string, refers_to string, payload_digest string,
        payload binary"""
    records = read_warc(
        spark,
        path,
        columns,
        col("record_type").isin("response", "revisit"),
        verify=True,
    )
    records = stored(
        records.withColumn("payload_bytes", length("payload").cast("long")).drop(
            "payload"
        )
    )
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id as refers_to", "page_id as original", "payload_bytes"
    )
    resolved = null_safe_join(
        revisits.drop("payload_bytes"), originals.distinct(), ["refers_to"]
    )
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    captures = responses.unionByName(resolved, allowMissingColumns=True)
    return captures.select(
        "page_id",
        "payload_bytes",
        digest,
        "record_type",
        col("original").alias("refers_to"),
    )
