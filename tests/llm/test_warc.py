"""Tests for WARC reading and writing. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesflow.llm.warc import read_archives, resolve_revisits, write_archives
from seriesflow.llm.warc_format import (
    WarcFormatError,
    chunked,
    parse_records,
    decode_chunked,
)
from tests.llm.samples import (
    sort_rows,
    generate_text,
    table,
    collect_sorted,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTTP_CONTENT_TYPE_HEADER = "Content-Type: application/http; msgtype=response"
CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding:\r\n Chunked\r\n\r\n"
CHUNKED_RESPONSE_HEADERS += (
    b"3;x=y\r\nabc\r\nA\r\n0\r\n\r\n12345\r\n0\r\nTrailer: t\r\n\r\n"
)
PAYLOAD = b"abc0\r\n\r\n12345"


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert decode_chunked(chunked(payload, chunk_bytes)) == payload


@pytest.mark.parametrize(
    "body",
    [b"", b"3\r\nabc\r\n", b"3\r\nabcd\r\n0\r\n\r\n", b"x\r\n", b"f" * 30 + b"\r\na"],
)
def test_malformed_chunks_raise_format_error(body):
    with pytest.raises(WarcFormatError):
        decode_chunked(body)


def test_pages_round_trip_across_segments_and_files(spark, tmp_path, no_broadcasts):
    adversarial_html = (
        "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n\x00" * 20
    )
    rows = [(n, f"http://a.example/{n}", adversarial_html) for n in range(30)] + [
        (29, "http://a.example/29", adversarial_html)
    ]
    rows += [
        (40, None, None),
        (41, "http://b.example/é\r\nX: y", ""),
        (None, "u", "alone"),
        (None, "v", ""),
    ]
    rows += [(-(2**63), "w", generate_text(20_000, 1))]
    archive_dir = tmp_path / "archives"
    pages = with_conflicting_columns(table(spark, PAGES_SCHEMA, rows))
    write_archives(pages, str(archive_dir), 301, chunk_bytes=50, file_bytes=30_100)
    records = resolve_revisits(read_archives(spark, str(archive_dir)))

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    digests = {
        data: base64.b32encode(hashlib.sha1(data).digest()).decode()
        for _, data in payloads
    }
    expected = sort_rows(
        (n, data, len(data), digests[data], "ok") for n, data in payloads
    )
    assert (
        collect_sorted(
            records.select(
                "page_id", "payload", "payload_bytes", "payload_digest", "status"
            )
        )
        == expected
    )
    revisits = [(n, 29) for n in range(30)] + [(40, 41), (None, 41)]
    assert collect_sorted(
        records.filter("record_type = 'revisit'").select("page_id", "refers_to")
    ) == sort_rows(revisits)
    urls = collect_sorted(records.filter("page_id IN (40, 41)").select("url"))
    assert urls == [("about:blank",), ("http://b.example/%C3%A9%0D%0AX:%20y",)]

    files = [path.read_bytes() for path in archive_dir.glob("part-*")]
    record_ids = [
        fields["warc-record-id"]
        for content in files
        for fields, _ in parse_records(content)
    ]
    assert len(files) > 5 and len(set(record_ids)) == len(record_ids) > 500
    assert all(gzip.decompress(content)[-4:] in (b"", b"\r\n\r\n") for content in files)


def test_oversized_page_and_revisit_preserve_length_and_digest(spark, tmp_path):
    html = generate_text(30_000, 1)
    archive_dir = str(tmp_path / "archives")
    write_archives(
        table(spark, PAGES_SCHEMA, [(1, "u", html), (2, "v", html)]),
        archive_dir,
        301,
        chunk_bytes=100_000,
    )
    result = resolve_revisits(read_archives(spark, archive_dir, max_record_bytes=1000))
    expected_fields = (
        len(html),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        "too_large",
        None,
    )
    result = result.select(
        "page_id", "refers_to", "payload_bytes", "payload_digest", "status", "payload"
    )
    assert collect_sorted(result) == [
        (1, 2, *expected_fields),
        (2, None, *expected_fields),
    ]


def test_empty_table_round_trips(spark, tmp_path):
    write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path / "archives"))
    assert (
        resolve_revisits(read_archives(spark, str(tmp_path / "archives"))).collect()
        == []
    )


def build_warc_record(block: bytes, *fields: str) -> bytes:
    return (
        "\r\n".join(
            ["WARC/1.0", *fields, f"content-length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def response(record_id: str, block: bytes, *fields: str) -> bytes:
    return build_warc_record(
        block,
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        HTTP_CONTENT_TYPE_HEADER,
        *fields,
    )


def build_segmented_records(
    record_id: str, message: bytes = CHUNKED_RESPONSE_HEADERS, surplus: int = 0
) -> list[bytes]:
    continuation_fields = [
        "WARC-Type: continuation",
        "WARC-Record-ID: other",
        f"WARC-Segment-Origin-ID: {record_id}",
    ]
    total_length_field = f"WARC-Segment-Total-Length: {len(message) + surplus}"
    return [
        response(record_id, message[:20], "WARC-Segment-Number: 1"),
        build_warc_record(
            message[20:55], *continuation_fields, "WARC-Segment-Number: 2"
        ),
        build_warc_record(
            message[55:],
            *continuation_fields,
            "WARC-Segment-Number: 3",
            total_length_field,
        ),
    ]


def test_oversized_records_are_still_validated(spark, tmp_path):
    records = [
        *build_segmented_records("no last")[:2],
        *build_segmented_records("length", surplus=1),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            records + build_segmented_records("chunks", CHUNKED_RESPONSE_HEADERS[:-25])
        )
    )
    result = read_archives(spark, str(tmp_path), max_record_bytes=10).select(
        "record_id", "status"
    )
    assert collect_sorted(result) == [
        ("chunks", "bad_chunks"),
        ("length", "wrong_length"),
        ("no last", "missing_segment"),
    ]


def test_reports_every_error_status_in_external_archives(spark, tmp_path):
    records = [
        *build_segmented_records("backwards")[::-1],
        *build_segmented_records("twice") * 2,
        *build_segmented_records("no first")[1:],
        *build_segmented_records("no middle")[::2],
        *build_segmented_records("no last")[:2],
        *build_segmented_records("length", surplus=1),
        *build_segmented_records("conflict"),
        build_segmented_records("conflict", CHUNKED_RESPONSE_HEADERS.upper())[1],
        *build_segmented_records("large", CHUNKED_RESPONSE_HEADERS + b" " * 1000),
        response("whole", CHUNKED_RESPONSE_HEADERS),
        response("chunks", CHUNKED_RESPONSE_HEADERS[:-25]),
        response("http", b"no head"),
        response(
            "digest", CHUNKED_RESPONSE_HEADERS, "WARC-Payload-Digest: sha1:" + "A" * 32
        ),
        build_warc_record(PAYLOAD, "WARC-Type: resource", "WARC-Record-ID: resource"),
        build_warc_record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: revisit",
            "WARC-Refers-To: backwards",
        ),
        build_warc_record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: orphan",
            "WARC-Refers-To: length",
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]) + b"junk\r\n")
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [*records[1::2], response("cut", CHUNKED_RESPONSE_HEADERS)],
            )
        )[:-40]
    )
    result = resolve_revisits(
        read_archives(spark, str(tmp_path), max_record_bytes=1000)
    )

    valid_rows = [
        (record_id, "ok", PAYLOAD)
        for record_id in ("backwards", "twice", "whole", "resource", "revisit")
    ]
    errors = [
        (record_id, "missing_segment")
        for record_id in ("no first", "no middle", "no last")
    ]
    errors += [
        ("length", "wrong_length"),
        ("conflict", "conflicting_segment"),
        ("large", "too_large"),
    ]
    errors += [
        ("chunks", "bad_chunks"),
        ("http", "bad_http"),
        ("digest", "wrong_digest"),
    ]
    errors += [
        ("orphan", "missing_original"),
        (None, "bad_header"),
        (None, "truncated"),
    ]
    expected = sort_rows(valid_rows + [(*error, None) for error in errors])
    assert collect_sorted(result.select("record_id", "status", "payload")) == expected
