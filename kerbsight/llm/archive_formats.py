"""Parse and serialise web archive records: ARC versions 1 and 2, and WARC (ISO 28500)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

# ARC record header patterns, by version. Old crawlers left spaces in URLs and content types.
_ARC_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*?) "
)
_ARC_HEADERS = {
    1: re.compile(_ARC_HEADER_PREFIX + rb"(?P<length>\d{1,18})\r?\n"),
    2: re.compile(
        _ARC_HEADER_PREFIX
        + rb"(?P<status>\d+|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+) "
        rb"(?P<length>\d{1,18})\r?\n"
    ),
}
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")
_PRINTABLE = bytes(range(0x21, 0x7F))
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_CHUNK_BYTES = 1 << 24


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed or truncated and cannot be read any further."""


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP headers (including the blank line) and payload. A non-HTTP block is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _HTTP_HEAD_END.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def warc_digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length fails on missing data instead of exhausting memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise CorruptArchiveError(f"a record lacks {length} of its declared bytes")
    return b"".join(chunks)


def _read_next_line(stream: BinaryIO) -> bytes:
    while (line := stream.readline(_READ_CHUNK_BYTES)) in (b"\n", b"\r\n"):
        continue
    return line


@dataclass
class ArcRecord:
    """An ARC record, with accessors for its equivalent WARC URL, type and record ID."""

    fields: dict[str, bytes]
    date: str
    block: bytes

    @property
    def url(self) -> str:
        """The URL, with spaces and non-ASCII bytes percent-encoded."""
        return quote(self.fields["url"], _PRINTABLE)

    @property
    def warc_type(self) -> str:
        """The WARC type: ``warcinfo`` for a version block, ``response`` for HTTP or DNS, otherwise ``resource``."""
        if self.fields["url"].startswith(b"filedesc:"):
            return "warcinfo"
        return (
            "response"
            if self.block.startswith(b"HTTP/") or self.fields["url"].startswith(b"dns:")
            else "resource"
        )

    def record_id(self, archive: str, record_number: int) -> str:
        """Return a deterministic UUIDv5 URN, so reconverting an archive produces the same record IDs."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive} {record_number} {self.date} {self.url}')}>"


def _to_iso_date(digits: bytes) -> str:
    timestamp = digits.decode().ljust(14, "0")
    try:
        return (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}").isoformat() + "Z"
        )
    except ValueError as error:
        raise CorruptArchiveError(f"{timestamp} is no date") from error


def read_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield records from one or more concatenated ARC files. Each version block sets the format of later headers."""
    version = None
    while line := _read_next_line(stream):
        is_version_block = line.startswith(b"filedesc:")
        candidate_versions = (
            [2, 1] if is_version_block else [version] if version else []
        )
        header = next(
            filter(
                None,
                (
                    _ARC_HEADERS[candidate].fullmatch(line)
                    for candidate in candidate_versions
                ),
            ),
            None,
        )
        if not header:
            raise CorruptArchiveError(f"expected an ARC header, found {line[:80]!r}")
        block = _read_exactly(stream, int(header["length"]))
        if is_version_block:
            version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            if not version:
                raise CorruptArchiveError(f"unknown ARC version {block[:8]!r}")
        elif stream.read(1) not in b"\r\n":
            raise CorruptArchiveError("a record goes on beyond its declared length")
        yield ArcRecord(header.groupdict(), _to_iso_date(header["date"]), block)


def to_warc_record(
    record: ArcRecord, record_id: str, warcinfo_id: str, original: dict | None = None
) -> bytes:
    """Serialise an ARC record as one WARC gzip member. If ``original`` is given, emit a revisit with no payload."""
    http_headers, payload = split_http(record.block)
    arc_fields = {
        name: value.decode(errors="replace")
        for name, value in record.fields.items()
        if value not in (b"-", b"")
    }
    block = http_headers if original else record.block
    fields = {
        "WARC-Type": record.warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": record.date,
    }
    if record.warc_type != "warcinfo":
        fields |= {
            "WARC-Target-URI": record.url,
            "WARC-Warcinfo-ID": warcinfo_id,
            "WARC-IP-Address": (
                arc_fields.get("ip") if arc_fields.get("ip") != "0.0.0.0" else None
            ),
            "WARC-Payload-Digest": warc_digest(payload),
            "ARC-Checksum": arc_fields.get("checksum"),
            "ARC-Location": arc_fields.get("location"),
        }
    if original:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "WARC-Block-Digest": warc_digest(block),
        "Content-Type": (
            "application/http;msgtype=response"
            if http_headers
            else arc_fields.get("content_type")
        ),
        "Content-Length": str(len(block)),
    }
    warc_header = "".join(
        f"{name}: {_CONTROL_CHARS.sub(' ', value)}\r\n"
        for name, value in fields.items()
        if value
    )
    return zlib.compress(
        b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (warc_header.encode(), block),
        level=1,
        wbits=31,
    )


def read_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield a ``(header fields, block)`` pair for each WARC record, with field names in lower case."""
    while line := _read_next_line(stream):
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"expected a WARC record, found {line[:80]!r}")
        fields, name = {}, ""
        while (
            header_line := stream.readline(_READ_CHUNK_BYTES)
            .decode(errors="replace")
            .rstrip("\r\n")
        ):
            if header_line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {header_line.strip()}"
            else:
                name = header_line.partition(":")[0].lower()
                fields[name] = header_line.partition(":")[2].strip()
        if not re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")):
            raise CorruptArchiveError("a record declares no length")
        yield fields, _read_exactly(stream, int(fields["content-length"]))
