"""ARC files convert to equivalent WARC files. The captures and their corruption are synthetic."""

import gzip
import io
from datetime import datetime

import pytest

from kerbsight.llm import archive_formats as formats
from kerbsight.llm.web_archives import convert_arc_to_warc, read_warc
from tests.comparing import collect_dicts, collect_sorted_tuples

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
# The payload contains bytes that look like ARC and WARC record delimiters and headers.
LARGE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nhttp://x.invalid/ 0.0.0.0 19990101000000 text/html 5\n\xff\x00".ljust(
    1000, b"."
)


def arc_record(
    version: int, url: str, block: bytes, date: str = "19961104142103"
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 old.arc " if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.7 {date} text/html {v2_fields}{len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(version: int, *captures: tuple) -> list[bytes]:
    file_header = (
        "filedesc://old.arc",
        f"{version} 0 Example\nURL IP-address Archive-date\n".encode(),
    )
    return [arc_record(version, *capture) for capture in (file_header, *captures)]


@pytest.mark.parametrize("version", [1, 2])
def test_record_conversion_preserves_content_and_metadata(version):
    data = b"".join(
        arc_file(
            version, ("http://a.invalid/é b", HTTP_HEADER + b"hello", "199611041421")
        )
    )
    file_header, capture = formats.read_arc_records(io.BytesIO(data))
    warc_bytes = gzip.decompress(formats.to_warc_record(capture, "<urn:a>", "<urn:b>"))
    [(fields, block)] = formats.read_warc_records(io.BytesIO(warc_bytes))
    assert (file_header.warc_type, block) == (
        "warcinfo",
        HTTP_HEADER + b"hello",
    ) and warc_bytes.endswith(b"hello\r\n\r\n")
    assert fields.items() >= {
        ("warc-type", "response"),
        ("warc-date", "1996-11-04T14:21:00Z"),
        ("warc-target-uri", "http://a.invalid/%C3%A9%20b"),
        ("warc-ip-address", "192.0.2.7"),
        ("warc-payload-digest", "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N"),
        ("content-type", "application/http;msgtype=response"),
    }
    assert ("arc-checksum" in fields) == (version == 2)


def test_concatenated_files_switch_versions_and_record_type_depends_on_protocol():
    data = b"".join(
        arc_file(2, ("dns:a.invalid", b"192.0.2.7"))
        + arc_file(1, ("ftp://a.invalid/x", b""))
    )
    types = [record.warc_type for record in formats.read_arc_records(io.BytesIO(data))]
    assert types == ["warcinfo", "response", "warcinfo", "resource"]


@pytest.mark.parametrize(
    ("old", "new"),
    [
        (b"l 5\n", b"l 4\n"),
        (b"l 5\n", b"l 99999999999\n"),
        (b"1996", b"0000"),
        (b"1 0 ", b"3 0 "),
        (b"filedesc", b"x"),
    ],
    ids=["too short", "too long", "no date", "unknown version", "no version"],
)
def test_corrupt_archive_raises_error(old, new):
    with pytest.raises(formats.CorruptArchiveError):
        list(
            formats.read_arc_records(
                io.BytesIO(
                    b"".join(arc_file(1, ("http://a.invalid/", b"hello"))).replace(
                        old, new
                    )
                )
            )
        )


def test_conversion_deduplicates_large_payloads_and_is_idempotent(spark, tmp_path):
    arc_dir = tmp_path / "old crawl"
    warc_dir = tmp_path / "new crawl"
    (arc_dir / "more").mkdir(parents=True)
    small = ("http://small.invalid/", HTTP_HEADER + LARGE_PAYLOAD[:999])
    (arc_dir / "a.arc").write_bytes(
        b"".join(
            arc_file(
                1, ("http://late.invalid/", HTTP_HEADER + LARGE_PAYLOAD), small, small
            )
        )
    )
    earliest = ("http://early.invalid/", HTTP_HEADER + LARGE_PAYLOAD, "19950101000000")
    members = arc_file(
        2, earliest, ("http://cut.invalid/", HTTP_HEADER + LARGE_PAYLOAD)
    )
    (arc_dir / "more" / "a.arc.gz").write_bytes(
        b"".join(map(gzip.compress, members))[:-60]
    )

    snapshots = []
    for _ in range(2):
        report = convert_arc_to_warc(spark, str(arc_dir), str(warc_dir))
        snapshots.append({path.name: path.read_bytes() for path in warc_dir.iterdir()})
    assert snapshots[0] == snapshots[1] and len(snapshots[0]) == 2
    assert collect_sorted_tuples(
        report.selectExpr("records", "revisits", "damage IS NULL")
    ) == [(2, 0, False), (4, 1, True)]

    records = collect_dicts(read_warc(spark, str(warc_dir)))
    assert len({record["record_id"] for record in records}) == 6 and all(
        record["intact"] for record in records
    )
    early, late, *others = sorted(
        (record for record in records if record["url"]),
        key=lambda record: record["url"],
    )
    assert (early["record_type"], early["payload"], early["date"]) == (
        "response",
        LARGE_PAYLOAD,
        datetime(1995, 1, 1),
    )
    assert (late["record_type"], late["payload"], late["http_head"]) == (
        "revisit",
        b"",
        HTTP_HEADER.decode(),
    )
    assert (late["refers_to"], late["payload_digest"]) == (
        early["record_id"],
        early["payload_digest"],
    )
    assert [(record["record_type"], record["payload"]) for record in others] == [
        ("response", LARGE_PAYLOAD[:999])
    ] * 2


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert convert_arc_to_warc(spark, str(tmp_path), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
