"""Encode and parse individual WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator, Mapping

WARC_VERSION = "WARC/1.1"
RECORD_END = "\r\n\r\n"

CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
LINE_END_PATTERN = re.compile(rb"\r?\n")

# Maximum bytes per read when decoding a payload, regardless of the HTTP chunk size.
READ_BUFFER_BYTES = 2**16


class WarcFormatError(ValueError):
    """Raised for malformed WARC or HTTP data. The message is the status to report."""


class _BlockStream(io.RawIOBase):
    """Readable stream over an iterable of byte blocks, holding one block at a time."""

    def __init__(self, blocks: Iterable[bytes]):
        self.blocks = filter(None, blocks)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        block = self.rest or memoryview(next(self.blocks, b""))
        size = min(len(buffer), len(block))
        buffer[:size], self.rest = block[:size], block[size:]
        return size


def format_digest(sha1: bytes) -> str:
    """Encode a SHA-1 digest as uppercase base32, following the WARC convention."""
    return base64.b32encode(sha1).decode()


def encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode a WARC or HTTP header, omitting fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return f"{start_line}\r\n{''.join(lines)}\r\n".encode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a WARC record without the trailing ``RECORD_END`` separator."""
    return encode_header(WARC_VERSION, {**fields, "Content-Length": len(block)}) + block


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields up to the first blank line, lowercasing names and unfolding continuation lines."""
    fields, name = {}, None
    for raw_line in lines:
        line = raw_line.decode(errors="replace")
        if not line.strip():
            break
        if line[0] in " \t" and name:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if the text is missing, invalid or out of range."""
    return (
        int(text)
        if text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(2**63) <= int(text) < 2**63
        else None
    )


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a plain or gzipped file, decompressing lazily."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            fields = _parse_header_fields(stream)
            length = parse_int64(fields.get("content-length"))
            if (
                not line.startswith(b"WARC/")
                or length is None
                or not 0 <= length < 2**31
            ):
                raise WarcFormatError("bad_header")
            block = stream.read(length)
            if len(block) < length:
                raise WarcFormatError("truncated")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise WarcFormatError("truncated") from error


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def _iter_chunk_data(body: io.BufferedIOBase) -> Iterator[bytes]:
    while size_match := CHUNK_SIZE_PATTERN.match(body.readline()):
        remaining_bytes = int(size_match[1], 16)
        if remaining_bytes == 0:
            return
        while data := body.read(min(remaining_bytes, READ_BUFFER_BYTES)):
            remaining_bytes -= len(data)
            yield data
        if not LINE_END_PATTERN.match(body.readline(2)):
            break
    raise WarcFormatError("bad_chunks")


def decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, skipping chunk extensions and trailers."""
    return b"".join(_iter_chunk_data(io.BytesIO(body)))


def iter_http_payload(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Stream an HTTP message body, decoding it if chunked. Input blocks may be split at any byte offset."""
    message = io.BufferedReader(_BlockStream(blocks))
    lines = [message.readline()]
    while not LINE_END_PATTERN.match(line := message.readline()):
        if not line:
            raise WarcFormatError("bad_http")
        lines.append(line)
    if (
        _parse_header_fields(lines[1:])
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    ):
        yield from _iter_chunk_data(message)
    else:
        yield from iter(lambda: message.read(READ_BUFFER_BYTES), b"")
