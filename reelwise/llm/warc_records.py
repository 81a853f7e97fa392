"""Encode and parse WARC 1.1 records (ISO 28500), with one gzip member per record.

Encoding never uses the system clock or random numbers, so identical pages produce identical bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark.sql.types import BinaryType

from reelwise.sources.schemas import LONG, TEXT, make_struct_type

RECORDS = make_struct_type(
    page_id=LONG,
    url=TEXT,
    date=TEXT,
    record_type=TEXT,
    record_id=TEXT,
    refers_to=LONG,
    refers_to_record=TEXT,
    payload=BinaryType(),
    payload_bytes=LONG,
    payload_digest=TEXT,
)

_VERSION = "WARC/1.1"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ALGORITHM = "sha256:"
_COMPRESSION_LEVEL = 6


class Capture(NamedTuple):
    """Fields that identify a record. `repeat` counts earlier rows with the same id and payload."""

    page_id: int | None
    url: str | None
    digest: str
    repeat: int = 0

    @property
    def record_id(self) -> str:
        return _record_id(f"{self.page_id} {self.digest} {self.repeat}")

    @property
    def target(self) -> str:
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def info_record(name: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name),
        "WARC-Date": date,
    }
    block = _encode_fields({"software": "reelwise", "format": "WARC File Format 1.1"})
    return _build_gzip_member(
        headers | {"Content-Type": "application/warc-fields"}, block
    )


def page_record(
    page: Capture,
    date: str,
    payload_size: int,
    payload: bytes,
    original: Capture | None = None,
) -> bytes:
    """Encode a response record or, if `original` is given, a revisit record that omits the payload but keeps its size."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": _ALGORITHM + page.digest,
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Truncated": "length",
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    http_header = _encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_size},
    )
    return _build_gzip_member(
        headers, http_header if original else http_header + payload
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield responses and revisits from an uncompressed archive as `RECORDS` rows, raising on corrupt records."""
    while version_line := stream.readline():
        if version_line.rstrip() != _VERSION.encode():
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        headers = _parse_fields(iter(lambda: stream.readline().rstrip(_LINE_END), b""))
        block = stream.read(int(headers["Content-Length"]))
        if (
            _digest(block) != headers["WARC-Block-Digest"]
            or stream.read(len(_BLANK_LINE)) != _BLANK_LINE
        ):
            raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
        if headers["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(headers, block)


def _parse_page(headers: Mapping[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_BLANK_LINE)
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "record_type": headers["WARC-Type"],
        "record_id": headers["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": payload if headers["WARC-Type"] == "response" else None,
        "payload_bytes": int(
            _parse_fields(iter(http_header.split(_LINE_END)[1:]))["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix(_ALGORITHM),
    }


def _build_gzip_member(headers: dict, block: bytes) -> bytes:
    warc_header = _encode_header(
        _VERSION,
        headers | {"WARC-Block-Digest": _digest(block), "Content-Length": len(block)},
    )
    return gzip.compress(warc_header + block + _BLANK_LINE, _COMPRESSION_LEVEL, mtime=0)


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return start_line.encode() + _LINE_END + _encode_fields(fields) + _LINE_END


def _encode_fields(fields: Mapping[str, object]) -> bytes:
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ).encode()


def _parse_fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _digest(content: bytes) -> str:
    return _ALGORITHM + hashlib.sha256(content).hexdigest()


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
