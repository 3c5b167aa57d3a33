"""Write pages to WARC web archives and read them back, reassembling segmented records.

All I/O goes through Spark's built-in readers and writers, so any file system that Spark supports can be used,
and task retries do not produce duplicate output.
"""

import hashlib
import math
import uuid
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import attrgetter
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesflow.llm.batches import map_rows
from seriesflow.llm.warc_format import (
    RECORD_END,
    WarcFormatError,
    chunked,
    format_digest,
    encode_header,
    iter_http_payload,
    parse_records,
    encode_record,
    parse_int64,
)
from seriesflow.runtime import materialize, utc_now

# Profile URI defined by the WARC standard for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

OK, TOO_LARGE = "ok", "too_large"
SEGMENT_SCHEMA = (
    "origin string, number long, file string, fields map<string, string>, block binary"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, url string, refers_to_id string, file string, "
    "segments int, status string, payload binary, payload_bytes long, payload_digest string"
)


class _Capture(NamedTuple):
    """A page to write. A revisit has ``row_no`` and ``original`` instead of a payload."""

    sha1: str
    page_id: int | None
    url: bytes | None
    payload: bytes | None
    row_no: int | None
    original: dict | None


class _ArchiveFile(NamedTuple):
    path: str
    content: bytes


class _Segment(NamedTuple):
    """One segment of a segmented WARC record, matching ``SEGMENT_SCHEMA``."""

    origin: str
    number: int | None
    file: str
    fields: list[tuple[str, str]]
    block: bytes


def write_archives(
    pages: DataFrame,
    output_dir: str,
    segment_bytes: int = 2**14,
    chunk_bytes: int = 2**12,
    file_bytes: int = 2**27,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new directory of gzipped WARC files.

    The payload is the UTF-8 HTML, wrapped in an HTTP response with chunks of ``chunk_bytes``. A response longer than
    ``segment_bytes`` is split into continuation records, possibly across files, so a file's blocks never
    exceed ``file_bytes``. Payloads are deduplicated: the row with the largest ``page_id`` becomes the response and
    the others become revisit records. Exactly one response is written even for tied or duplicate rows.

    Null HTML is written as empty, a null URL as ``about:blank``, and null ids sort first. Other columns are ignored.
    ``captured_at`` is in UTC and defaults to now. Spark names the files ``part-*.txt.gz``.
    """
    if min(segment_bytes, chunk_bytes) < 1 or file_bytes < segment_bytes:
        raise ValueError("Sizes must be positive, and a file must hold a segment")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads_df = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("binary"), payload
    )
    payloads_df = payloads_df.withColumn("sha1", F.sha1("payload"))
    canonical_page = F.max_by(
        F.struct("page_id", "url", "payload"), F.struct("page_id", "url")
    )
    responses = (
        payloads_df.groupBy("sha1")
        .agg(canonical_page.alias("best"))
        .select("sha1", "best.*")
    )
    captures = responses.unionByName(
        _find_revisits(payloads_df), allowMissingColumns=True
    )

    date = (captured_at or utc_now()).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    encoded_df = map_rows(
        captures,
        _Capture,
        partial(_encode_captures, date, segment_bytes, chunk_bytes),
        "value binary",
    )
    writer = encoded_df.select(F.col("value").cast("string")).write
    writer.option("maxRecordsPerFile", file_bytes // segment_bytes).text(
        output_dir, "gzip", RECORD_END
    )


def _find_revisits(payloads_df: DataFrame) -> DataFrame:
    """Return the rows that duplicate another row's payload. The join excludes payloads and can be split on skew."""
    page_metadata = materialize(
        payloads_df.drop("payload").withColumn(
            "row_no", F.monotonically_increasing_id()
        ),
        "pages",
    )
    original = F.max(F.struct("page_id", "url", "row_no")).alias("original")
    duplicate_groups = (
        page_metadata.groupBy("sha1")
        .agg(original, F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return page_metadata.join(
        materialize(duplicate_groups, "originals"), "sha1"
    ).filter("row_no != original.row_no")


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_uri(url: bytes | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _encode_captures(
    date: str, segment_bytes: int, chunk_bytes: int, captures: Iterator[_Capture]
) -> Iterator[tuple[bytes]]:
    http_header = encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
    )
    for sha1, page_id, url, payload, row_no, original in captures:
        fields = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _record_id(date, sha1, page_id, row_no),
            "WARC-Date": date,
            "WARC-Target-URI": _encode_uri(url),
            "WARC-Payload-Digest": f"sha1:{format_digest(bytes.fromhex(sha1))}",
            "Page-ID": page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            fields["WARC-Profile"] = REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(date, sha1, original["page_id"], None)
            fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
            fields["WARC-Refers-To-Date"] = date
            yield (encode_record(fields, http_header),)
        else:
            yield from zip(
                _encode_segments(
                    fields, http_header + chunked(payload, chunk_bytes), segment_bytes
                )
            )


def _encode_segments(fields: dict, block: bytes, segment_bytes: int) -> Iterator[bytes]:
    """Encode a response as a single record, or as a first segment followed by continuation records."""
    if len(block) <= segment_bytes:
        yield encode_record(fields, block)
        return
    yield encode_record({**fields, "WARC-Segment-Number": 1}, block[:segment_bytes])
    for number, start in enumerate(range(segment_bytes, len(block), segment_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(fields["WARC-Record-ID"], number),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield encode_record(continuation, block[start : start + segment_bytes])


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = 2**28
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one ``RECORD_SCHEMA`` row per logical record.

    Segments may be spread across files in any order. They are grouped by origin, sorted by number and validated
    against the declared total length; unsegmented records are not shuffled. Chunked transfer encoding is then decoded,
    and the payload digest is verified. A task holds one compressed file (at most 2 GB) and one record at a time.

    No records are dropped. An invalid record has a null payload and one of these ``status`` values instead of ``ok``:
    ``missing_segment``, ``conflicting_segment``, ``wrong_length``, ``bad_http``, ``bad_chunks`` or ``wrong_digest``.
    A corrupt file yields the records before the error, plus one row with status ``bad_header`` or ``truncated``.
    Segments are deduplicated, but unsegmented records are not. Revisits have no payload; see
    ``resolve_revisits``.

    Segments are streamed, so a record of any size is validated and gets its exact length and digest. If a valid
    record's segments exceed ``max_record_bytes``, only its ``payload`` is null, and its status is ``too_large``.
    """
    files = spark.read.format("binaryFile").load(path)
    segments = materialize(
        map_rows(files, _ArchiveFile, _read_segments, SEGMENT_SCHEMA), "segments"
    )
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number", "file"
    )
    reassembled_df = map_rows(
        sorted_segments,
        _Segment,
        partial(_reassemble_segments, max_record_bytes),
        RECORD_SCHEMA,
    )
    return map_rows(
        files, _ArchiveFile, _read_unsegmented_records, RECORD_SCHEMA
    ).union(reassembled_df)


def _segment_origin_id(fields: dict[str, str]) -> str | None:
    """Return the id of the logical record that a segment belongs to, or None for an unsegmented record."""
    if (
        "warc-segment-number" not in fields
        and fields.get("warc-type") != "continuation"
    ):
        return None
    return fields.get("warc-segment-origin-id") or fields.get("warc-record-id", "")


def _read_unsegmented_records(files: Iterator[_ArchiveFile]) -> Iterator[tuple]:
    for path, content in files:
        try:
            for fields, block in parse_records(content):
                if _segment_origin_id(fields) is None:
                    yield _decode_record(fields, path, [block])
        except WarcFormatError as error:
            yield *_record_metadata({}, path), None, str(error), None, None, None


def _read_segments(files: Iterator[_ArchiveFile]) -> Iterator[tuple]:
    """Yield the deduplicated segments in a task's files. ``_read_unsegmented_records`` reports corrupt files."""
    seen = set()
    for path, content in files:
        with suppress(WarcFormatError):
            for fields, block in parse_records(content):
                origin, number = _segment_origin_id(fields), parse_int64(
                    fields.get("warc-segment-number")
                )
                if (
                    origin is not None
                    and (key := (origin, number, xxhash.xxh3_128_digest(block)))
                    not in seen
                ):
                    seen.add(key)
                    yield origin, number, path, list(fields.items()), block


def _reassemble_segments(
    max_record_bytes: int, pieces: Iterator[_Segment]
) -> Iterator[tuple]:
    for origin, segments in groupby(pieces, attrgetter("origin")):
        first = next(segments)
        fields = {**dict(first.fields), "warc-record-id": origin}
        yield _decode_record(
            fields,
            first.file,
            _iter_validated_blocks(chain([first], segments)),
            max_record_bytes,
        )


def _iter_validated_blocks(pieces: Iterable[_Segment]) -> Iterator[bytes]:
    """Validate one record's segments and yield their blocks. The input must be sorted by segment number."""
    last_segment, total_length = None, 0
    for segment in pieces:
        if last_segment and segment.number == last_segment.number:
            if segment.block != last_segment.block:
                raise WarcFormatError("conflicting_segment")
            continue
        if segment.number != (last_segment.number + 1 if last_segment else 1):
            raise WarcFormatError("missing_segment")
        last_segment = segment
        total_length = total_length + len(segment.block)
        yield segment.block
    declared_length = dict(last_segment.fields).get("warc-segment-total-length")
    if parse_int64(declared_length) != total_length:
        raise WarcFormatError(
            "missing_segment" if declared_length is None else "wrong_length"
        )


def _record_metadata(fields: dict[str, str], path: str) -> tuple:
    record_id, record_type, url = map(
        fields.get, ("warc-record-id", "warc-type", "warc-target-uri")
    )
    return (
        record_id,
        record_type,
        parse_int64(fields.get("page-id")),
        url,
        fields.get("warc-refers-to"),
        path,
    )


def _decode_record(
    fields: dict[str, str],
    path: str,
    blocks: Iterable[bytes],
    max_bytes: float = math.inf,
) -> tuple:
    """Decode blocks into a ``RECORD_SCHEMA`` row. Past ``max_bytes``, keep only the payload's length and digest."""
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    declared_digest = (
        declared_digest if algorithm == "SHA1" and len(declared_digest) == 32 else None
    )
    is_revisit = fields.get("warc-type") == "revisit"
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    num_segments, block_bytes, payload_bytes, sha1, payload_parts = (
        0,
        0,
        0,
        hashlib.sha1(),
        [],
    )

    def iter_counted_blocks() -> Iterator[bytes]:
        nonlocal num_segments, block_bytes
        for block in blocks:
            num_segments, block_bytes = num_segments + 1, block_bytes + len(block)
            yield block

    block_iter = iter_counted_blocks()
    try:
        try:
            for part in (
                iter_http_payload(block_iter)
                if is_http and not is_revisit
                else block_iter
            ):
                sha1.update(part)
                payload_bytes += len(part)
                payload_parts.append(part)
                if block_bytes > max_bytes:
                    payload_parts.clear()
        finally:
            # Drain the iterator to validate the remaining segments. Their errors take precedence over framing errors.
            deque(block_iter, maxlen=0)
        if is_revisit:
            return (
                *_record_metadata(fields, path),
                num_segments,
                OK,
                None,
                None,
                declared_digest,
            )
        digest = format_digest(sha1.digest())
        if declared_digest not in (None, digest):
            raise WarcFormatError("wrong_digest")
        status, payload = (
            (TOO_LARGE, None)
            if block_bytes > max_bytes
            else (OK, b"".join(payload_parts))
        )
        return (
            *_record_metadata(fields, path),
            num_segments,
            status,
            payload,
            payload_bytes,
            digest,
        )
    except WarcFormatError as error:
        return *_record_metadata(fields, path), None, str(error), None, None, None


def resolve_revisits(
    records: DataFrame, columns_to_copy: Sequence[str] = ("payload", "payload_bytes")
) -> DataFrame:
    """Fill each revisit's ``columns_to_copy`` from its original response, and add that page's id as ``refers_to``.

    A revisit whose response is missing or invalid gets the status ``missing_original``, and one whose response is
    ``too_large`` inherits that status. The records are materialized so that the archives are parsed only once and
    Spark can split a join that is skewed by a frequently revisited response.
    """
    records = materialize(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit)
    originals = (
        records.filter(~is_revisit & F.col("status").isin(OK, TOO_LARGE))
        .select(
            F.col("record_id").alias("refers_to_id"),
            F.struct("page_id", "status", *columns_to_copy).alias("original"),
        )
        .join(revisits.select("refers_to_id").distinct(), "refers_to_id", "left_semi")
        .dropDuplicates(["refers_to_id"])
    )
    resolved_df = revisits.join(
        materialize(originals, "revisited"), "refers_to_id", "left"
    ).withColumns(
        {
            **{name: F.col("original")[name] for name in columns_to_copy},
            "refers_to": F.col("original.page_id"),
            "status": F.when(F.col("original").isNull(), "missing_original")
            .when(F.col("status") == OK, F.col("original.status"))
            .otherwise(F.col("status")),
        }
    )
    return records.filter(~is_revisit).unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )
