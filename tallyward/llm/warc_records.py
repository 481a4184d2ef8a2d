"""Serialise and parse WARC records (ISO 28500). Headers are parsed eagerly and content blocks are read lazily."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

MAX_INFLATED_BYTES = 128 * 1024 * 1024
_SKIP_BYTES = 1 << 20
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_OR_ZLIB_WBITS = 32 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def format_payload_digest(sha1: bytes) -> str:
    """Format a raw SHA-1 hash as a WARC digest header value."""
    return "sha1:" + base64.b32encode(sha1).decode()


def serialise_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialise one record, as a separate gzip member if ``gzip_level`` is given. Null headers are omitted.

    Control characters in header values are percent-encoded to prevent header injection.
    """
    values = {name: str(value) for name, value in headers.items() if value is not None}
    values["Content-Length"] = str(len(block))
    lines = [
        f"{name}: {_CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), value)}\r\n"
        for name, value in values.items()
    ]
    record = b"".join(
        [b"WARC/1.1\r\n", "".join(lines).encode(), b"\r\n", block, b"\r\n\r\n"]
    )
    if gzip_level is None:
        return record
    compressor = zlib.compressobj(gzip_level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line, keyed by lowercase name. Duplicate headers keep the last value."""
    headers, name = {}, None
    while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
        if name and line[0] in " \t":
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    return headers


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = io.BytesIO(body), []
    while size := int(stream.readline().partition(b";")[0], 16):
        chunks.append(stream.read(size))
        if stream.readline().strip():
            raise ValueError("a chunk is longer than it says")
    return b"".join(chunks)


def _decompress_body(body: bytes, remaining_bytes: int) -> bytes | None:
    """Decompress all members of a gzip body, a zlib stream, or the raw deflate data that some servers send.

    Returns None as soon as the output exceeds ``remaining_bytes``.
    """
    is_zlib = (
        len(body) > 1
        and body[0] % 16 == zlib.DEFLATED
        and int.from_bytes(body[:2], "big") % 31 == 0
    )
    is_raw_deflate = not (is_zlib or body.startswith(_GZIP_MAGIC))
    parts = []
    while not parts or body.startswith(_GZIP_MAGIC):
        decompressor = zlib.decompressobj(
            -zlib.MAX_WBITS if is_raw_deflate else _GZIP_OR_ZLIB_WBITS
        )
        parts.append(decompressor.decompress(body, remaining_bytes + 1))
        if (remaining_bytes := remaining_bytes - len(parts[-1])) < 0:
            return None
        body = decompressor.unused_data
        # Raw deflate has no checksum, so the only evidence of compression is that the stream ends where the body does.
        if not decompressor.eof or (is_raw_deflate and body):
            raise ValueError("the body is not a whole compressed stream")
    return b"".join(parts)


class WarcRecord:
    """A record whose headers have been read, and whose block is still in the stream."""

    def __init__(self, headers: dict[str, str], stream: BinaryIO):
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.headers = headers
        self._stream = stream
        self._unread = int(headers["content-length"])

    def _read(self, size: int) -> bytes:
        data = self._stream.read(size)
        if len(data) < size:
            raise ValueError("the file ends within a record")
        self._unread -= size
        return data

    def skip(self) -> None:
        """Skip the block without decoding it: seek past it, or read and discard chunks if the file is compressed."""
        if self._unread > 1 and self._stream.seekable():
            self._stream.seek(self._unread - 1, io.SEEK_CUR)
            self._unread = 1
        while self._unread:
            self._read(min(self._unread, _SKIP_BYTES))

    def payload(
        self, verify: bool, max_inflated_bytes: int = MAX_INFLATED_BYTES
    ) -> bytes:
        """Return the block, or the dechunked and decompressed body if the block is an HTTP message.

        A body that can't be decoded is returned as is. Raises ``ValueError`` if ``verify`` is set and the body doesn't
        match the record's SHA-1 digest, or if it decompresses to more than ``max_inflated_bytes``; it is never truncated.
        """
        block, http_headers = self._read(self._unread), {}
        if self.headers.get("content-type", "").startswith("application/http"):
            raw_headers, block = (_BLANK_LINE_PATTERN.split(block, maxsplit=1) + [b""])[
                :2
            ]
            http_headers = _read_headers(
                io.BytesIO(raw_headers.lower().partition(b"\n")[2])
            )
        decoding_stages = [block]
        try:
            if "chunked" in http_headers.get("transfer-encoding", ""):
                decoding_stages.append(_decode_chunked(block))
            if http_headers.get("content-encoding") in ("gzip", "x-gzip", "deflate"):
                decoding_stages.append(
                    _decompress_body(decoding_stages[-1], max_inflated_bytes)
                )
        except (ValueError, OverflowError, zlib.error):
            pass
        record_id = self.headers.get("warc-record-id")
        if decoding_stages[-1] is None:
            raise ValueError(
                f"the payload of {record_id} inflates to over {max_inflated_bytes} bytes"
            )
        expected_digest = self.headers.get("warc-payload-digest", "")
        if (
            verify
            and expected_digest.startswith("sha1:")
            and self.headers.get("warc-type") != "revisit"
        ):
            if not any(
                format_payload_digest(hashlib.sha1(body).digest()) == expected_digest
                for body in decoding_stages
            ):
                raise ValueError(f"the payload of {record_id} doesn't match its digest")
        return decoding_stages[-1]


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an uncompressed stream, skipping any block that the caller doesn't read."""
    while prefix := stream.readline(len(b"WARC/")):
        if prefix.strip():
            if prefix != b"WARC/":
                raise ValueError("a record doesn't start with WARC/")
            stream.readline()
            record = WarcRecord(_read_headers(stream), stream)
            yield record
            record.skip()
