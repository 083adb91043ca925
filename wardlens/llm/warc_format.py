"""Record serialization and parsing for the Web ARChive (WARC) format, version 1.1 (ISO 28500:2017)."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WINDOW = 31
_URI_CHARACTERS = "".join(set(string.punctuation) - set('<>"'))


def format_digest(sha256: bytes) -> str:
    return "sha256:" + base64.b32encode(sha256).decode()


def digest_to_hex(labelled_digest: str) -> str:
    """Convert an ``algorithm:base32`` digest to lower-case hex."""
    return base64.b32decode(labelled_digest.partition(":")[2]).hex()


def escape_header_uri(url: str | None) -> str:
    """Percent-encode characters that are not allowed in a header. A null or empty URL becomes ``about:blank``."""
    return quote(url, safe=_URI_CHARACTERS) if url else "about:blank"


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    return {
        name.lower(): value.strip()
        for name, _, value in (line.decode().partition(":") for line in lines)
    }


def split_http(block: bytes) -> tuple[dict[str, str], bytes]:
    """Split an HTTP message into its headers, keyed by lower-case name, and its body."""
    raw_headers, _, body = block.partition(_BLANK_LINE)
    return _fields(raw_headers.splitlines()[1:]), body


def compress_record(headers: dict[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member with no timestamp. Headers whose value is None are omitted."""
    digest = format_digest(hashlib.sha256(block).digest())
    headers = headers | {"WARC-Block-Digest": digest, "Content-Length": len(block)}
    header_text = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    return zlib.compress(
        b"".join([_VERSION, header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        _GZIP_WINDOW,
    )


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers, keyed by lower-case name, and the content block of each record in an uncompressed stream.

    Raises ValueError if a record is corrupt.
    """
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        headers = _fields(list(iter(lambda: stream.readline().rstrip(b"\r\n"), b"")))
        block = stream.read(int(headers["content-length"]))
        digest_matches = headers["warc-block-digest"] == format_digest(
            hashlib.sha256(block).digest()
        )
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE or not digest_matches:
            raise ValueError(f"record {headers['warc-record-id']} is damaged")
        yield headers, block
