"""Build and parse WARC 1.1 records. Each is a separate gzip member, which allows random access by offset."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
PAGE_ID_FIELD = "Page-ID"

# Values defined by the WARC specification.
_WARC_VERSION = "WARC/1.1"
_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 1 << 16


def labelled_sha1_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that a URL cannot corrupt a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _build_gzip_member(
    record_type: str,
    record_id: str,
    date: str,
    fields: Mapping[str, object],
    block: bytes,
    level: int,
) -> bytes:
    all_fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **fields,
    }
    all_fields |= {
        "WARC-Block-Digest": labelled_sha1_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            _WARC_VERSION,
            *(
                f"{name}: {value}"
                for name, value in all_fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, level, _GZIP_WBITS
    )


def build_warcinfo_record(record_id: str, date: str, file_name: str) -> bytes:
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    return _build_gzip_member(
        "warcinfo", record_id, date, fields, b"format: WARC File Format 1.1\r\n", 1
    )


def build_page_record(
    page: Mapping, payload_digest: str, date: str, level: int
) -> bytes:
    """Build a response record with the page's `payload`, or a revisit record without it if the page has an `original`."""
    payload = page["payload"]
    original = page["original"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": payload_digest,
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        PAGE_ID_FIELD: page["page_id"],
    }
    if original is None:
        return _build_gzip_member(
            RESPONSE,
            page["record_id"],
            date,
            fields,
            http_header.encode() + payload,
            level,
        )
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return _build_gzip_member(
        REVISIT, page["record_id"], date, fields, http_header.encode(), level
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a decompressed record into header fields, keyed by lowercase name, and its payload without HTTP headers."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"not one whole WARC record: {record[:60]!r}")
    is_http = fields.get("content-type", "").startswith("application/http")
    return fields, body[:length].partition(_BLANK_LINE)[2] if is_http else body[:length]


def decompress_member(member: bytes | memoryview) -> bytes:
    """Decompress one gzip member and verify its checksum."""
    return zlib.decompress(member, _GZIP_WBITS)


def members(file: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or file.read(_READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length
