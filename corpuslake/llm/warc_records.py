"""Serialize and parse WARC 1.1 records (ISO 28500). Each is a separate gzip member to allow byte-range reads."""

from __future__ import annotations

import string
import uuid
import zlib
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_VERSION = b"WARC/1.1"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


def target_uri(url: str | None) -> str:
    """Return a header-safe URL by percent-encoding whitespace, control and non-ASCII characters."""
    return quote(url, safe=string.punctuation) if url else _PLACEHOLDER_URL


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    fields = fields | {"Content-Length": len(block)}
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        _VERSION + header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each archive."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        fields, b"software: corpuslake\r\nformat: WARC File Format 1.1\r\n"
    )


@dataclass(frozen=True)
class PageRecord:
    """A response record with its payload, or a revisit record that references a page with an identical payload."""

    page_id: int | None
    url: str
    payload_digest: str
    refers_to: int | None
    payload: bytes

    @property
    def record_type(self) -> str:
        """The WARC record type: ``response`` or ``revisit``."""
        return RESPONSE if self.refers_to is None else REVISIT

    def to_member(self, date: str) -> bytes:
        """Serialize the record as a gzip member."""
        fields = {
            "WARC-Type": self.record_type,
            "WARC-Record-ID": _record_id(self.page_id, self.payload_digest),
            "WARC-Date": date,
            "WARC-Target-URI": self.url,
            "WARC-Payload-Digest": f"sha256:{self.payload_digest}",
            "Page-ID": self.page_id,
            "Content-Type": "application/http;msgtype=response",
        }
        http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
        if self.record_type == RESPONSE:
            return _build_gzip_member(
                fields,
                b"%b\r\nContent-Length: %d\r\n\r\n%b"
                % (http_header, len(self.payload), self.payload),
            )
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(self.refers_to, self.payload_digest),
            "Refers-To-Page-ID": self.refers_to,
        }
        return _build_gzip_member(fields, http_header + _BLANK_LINE)

    @classmethod
    def from_member(cls, member: bytes | memoryview) -> PageRecord:
        """Parse a record from a gzip member, raising ``ValueError`` if it is corrupt or truncated."""
        try:
            header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(
                _BLANK_LINE
            )
        except zlib.error as error:
            raise ValueError(f"not a whole gzip member: {error}") from error
        version, *lines = header.split(b"\r\n")
        fields = dict(line.decode().split(": ", 1) for line in lines)
        if version != _VERSION or body[int(fields["Content-Length"]) :] != _BLANK_LINE:
            raise ValueError("not a whole WARC 1.1 record")
        page_id, refers_to = (
            value and int(value)
            for value in map(fields.get, ("Page-ID", "Refers-To-Page-ID"))
        )
        payload = body[body.index(_BLANK_LINE) + len(_BLANK_LINE) : -len(_BLANK_LINE)]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return cls(page_id, fields["WARC-Target-URI"], digest, refers_to, payload)
