"""Serialize and parse WARC 1.1 response and revisit records (ISO 28500). Two extension fields store page ids."""

from __future__ import annotations

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7F]")
_CRLF_TERMINATOR = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A parsed WARC record. The size and digest describe the full payload, even for a revisit, which omits it."""

    page_id: int | None
    url: str
    record_id: str
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[str, bytes]:
    """Return a page's record id and serialized record, a revisit if it ``refers_to`` a page with the same payload."""
    digest = _digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
        + _CRLF_TERMINATOR
    )
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _derive_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URL_CHARS.sub(
            lambda match: quote(match[0]), url or _PLACEHOLDER_URL
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
    }
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _derive_record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return (
        fields["WARC-Record-ID"],
        header.encode() + _CRLF_TERMINATOR + block + _CRLF_TERMINATOR,
    )


def parse_record(content: bytes, offset: int) -> tuple[WarcRecord, int]:
    """Return the record at ``offset`` and the next record's offset. Raise ``ValueError`` on a digest mismatch."""
    fields, block_start = _parse_headers(content, offset)
    http_fields, payload_start = _parse_headers(content, block_start)
    block_end = block_start + int(fields["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        content[payload_start:block_end] if fields["WARC-Type"] == "response" else None
    )
    if payload is not None and _digest(payload) != digest:
        raise ValueError(
            f"The payload of record {fields['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    metadata = (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Record-ID"],
        fields["WARC-Type"],
        refers_to,
    )
    return WarcRecord(
        *metadata, int(http_fields["Content-Length"]), digest, payload
    ), block_end + len(_CRLF_TERMINATOR)


def _parse_headers(content: bytes, offset: int) -> tuple[dict[str, str], int]:
    """Return the header fields after a WARC or HTTP version line, and the offset at which the body starts."""
    end = content.index(_CRLF_TERMINATOR, offset)
    return dict(
        line.split(": ", 1) for line in content[offset:end].decode().split("\r\n")[1:]
    ), end + len(_CRLF_TERMINATOR)


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _derive_record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so a revisit can reference its response without coordination between tasks."""
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
