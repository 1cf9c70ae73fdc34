"""Parse and serialise individual WARC 1.1 records (ISO 28500)."""

import base64
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Custom header fields, as permitted by the spec: the record's page ID and, for a revisit, the original page's ID.
PAGE_ID = "page-id"
REFERS_TO_PAGE_ID = "refers-to-page-id"

_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_MAX_LINE_BYTES = 1 << 24
_READ_BYTES = 1 << 24


class Record(NamedTuple):
    """A WARC record: its raw header, header fields keyed by lowercase name, and content block."""

    header: bytes
    fields: dict[str, str]
    block: bytes

    def to_bytes(self) -> bytes:
        return self.header + self.block + b"\r\n\r\n"

    def payload(self) -> tuple[bytes | None, int | None]:
        """Return the payload and its size. For a revisit, return None and the size from the HTTP header."""
        http_header, body = b"", self.block
        if self.fields.get("content-type", "").startswith("application/http"):
            http_header, _, body = self.block.partition(b"\r\n\r\n")
        if self.fields.get("warc-type") == "revisit":
            return None, parse_int64(
                _parse_header_fields(http_header.splitlines()[1:]).get("content-length")
            )
        return body, len(body)

    def digest(self) -> str | None:
        """Return the SHA-1 payload digest declared in the header, as a hex string."""
        algorithm, _, value = (
            self.fields.get("warc-payload-digest", "").lower().partition(":")
        )
        if algorithm != "sha1":
            return None
        try:
            return (
                base64.b32decode(value, casefold=True)
                if len(value) == 32
                else bytes.fromhex(value)
            ).hex()
        except ValueError:
            return None


def parse_int64(text: str | None) -> int | None:
    digits = (text or "").removeprefix("-")
    return (
        int(text)
        if digits.isdecimal() and len(digits) < 20 and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def format_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes | None,
    payload_bytes: int,
    digest: str,
    original: dict | None,
) -> bytes:
    """Serialise a response record or, if ``original`` is set, a revisit record with an HTTP header but no payload."""
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )
    block += payload or b""
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        PAGE_ID.title(): page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD,
            "WARC-Refers-To": _record_id(
                date, original["page_id"], original["url"], digest
            ),
            "WARC-Refers-To-Target-URI": _format_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID.title(): original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return Record(f"WARC/1.1\r\n{lines}\r\n".encode(), {}, block).to_bytes()


def _format_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URI_CHARACTERS)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def read_stream(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from a decompressed stream. Raise ``ValueError`` on a malformed or truncated record."""
    while version := stream.readline(_MAX_LINE_BYTES):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not the start of a record")
        lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip(b"\r\n"):
            lines.append(line)
        fields = _parse_header_fields(lines)
        remaining_bytes = parse_int64(fields.get("content-length"))
        if not line or remaining_bytes is None or remaining_bytes < 0:
            raise ValueError("incomplete header")
        chunks = []
        while remaining_bytes and (
            chunk := stream.read(min(remaining_bytes, _READ_BYTES))
        ):
            chunks.append(chunk)
            remaining_bytes -= len(chunk)
        if remaining_bytes:
            raise ValueError("truncated record")
        yield Record(b"".join([version, *lines, line]), fields, b"".join(chunks))


def _parse_header_fields(lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, None
    for line in lines:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields
