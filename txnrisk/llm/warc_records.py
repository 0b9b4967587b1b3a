"""Encode and decode WARC 1.1 records. Each is a separate gzip member to allow random access by offset."""

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Maps column names to WARC headers. The two X- headers are extensions, which other readers ignore.
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "url": "WARC-Target-URI",
    "refers_to_record": "WARC-Refers-To",
    "page_id": "X-Page-ID",
    "refers_to": "X-Refers-To-Page-ID",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_NO_URL = "about:invalid"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 1 << 16


def _encode_gzip_member(headers: Mapping[str, object], content_block: bytes) -> bytes:
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_bytes = (
        f"WARC/1.1\r\n{fields}Content-Length: {len(content_block)}\r\n\r\n".encode()
    )
    return zlib.compress(
        header_bytes + content_block + _BLANK_LINE, _COMPRESSION_LEVEL, _GZIP
    )


def encode_header_url(url: str | None) -> str:
    """Percent-encode spaces, control characters and non-ASCII characters so the URL is safe in a header."""
    return quote(url, safe=punctuation) if url else _NO_URL


def encode_warcinfo(record_id: str, date: str) -> bytes:
    """Encode the warcinfo record written at the start of each file."""
    headers = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id, "WARC-Date": date}
    return _encode_gzip_member(
        headers | {"Content-Type": "application/warc-fields"},
        b"format: WARC File Format 1.1\r\n",
    )


def encode_record(record: Mapping, date: str) -> bytes:
    """Encode a response record with its payload, or a revisit record with only the HTTP headers."""
    is_revisit = record["record_type"] == REVISIT
    headers = {header: record[column] for column, header in _HEADERS.items()} | {
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
    }
    return _encode_gzip_member(
        headers,
        _HTTP_HEAD.format(len(record["payload"])).encode()
        + (b"" if is_revisit else record["payload"]),
    )


def decode_record(member: bytes) -> dict:
    """Decode a record into column values. A revisit has no payload, and its digest is kept only if it is hex SHA-256."""
    header_bytes, _, body = zlib.decompress(member, _GZIP).partition(_BLANK_LINE)
    version, *lines = header_bytes.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or len(body) < int(headers["content-length"]):
        raise ValueError("not a whole WARC record")
    record = {
        column: headers.get(header.lower()) for column, header in _HEADERS.items()
    }
    record |= {
        column: int(record[column])
        for column in ("page_id", "refers_to")
        if record[column]
    }
    if record["record_type"] == REVISIT:
        algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
        is_hex_sha256 = algorithm == "sha256" and len(digest) == 64
        return record | {
            "payload": None,
            "payload_digest": digest if is_hex_sha256 else None,
        }
    payload = body[: int(headers["content-length"])]
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(_BLANK_LINE)[2]
    return record | {
        "payload": payload,
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }


def split_gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """Yield the compressed bytes of each gzip member in the stream."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        member = bytearray()
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError("the file ends inside a WARC record")
            decompressor.decompress(buffer)
            member += buffer[: len(buffer) - len(decompressor.unused_data)]
            buffer = decompressor.unused_data
        yield bytes(member)
