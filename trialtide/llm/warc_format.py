"""Serialize and parse WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Files are split on a delimiter that falls inside a blank line. A record's block is therefore read
# in full even if the file is truncated right after it, and its final line feed is read only if the
# file is not truncated there.
SPLIT_DELIMITER = b"\n\r"

_RECORD_END = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(
    rb"^transfer-encoding:(?:.*,)?[ \t]*chunked[ \t]*\r?$", re.I | re.M
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")


class Record(NamedTuple):
    """A parsed record: header fields keyed by lowercase name, content block and any error code."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


def sha1_base32(payload: bytes) -> str:
    """Return the Base32 SHA-1 digest used in web archives, without the `sha1:` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_int_field(text: str | None) -> int | None:
    """Parse a non-negative integer field, returning None if it is missing or invalid."""
    return (
        int(text)
        if text and text.isascii() and text.isdigit() and len(text) < 19
        else None
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _RECORD_END
    )


def format_segments(
    fields: Mapping[str, object], block: bytes, max_bytes: int
) -> Iterator[bytes]:
    """Serialize a record, as a first segment and continuations if its block exceeds `max_bytes`."""
    if len(block) <= max_bytes:
        yield format_record(fields, block)
        return
    origin_id = fields["WARC-Record-ID"]
    yield format_record({**fields, "WARC-Segment-Number": 1}, block[:max_bytes])
    for number, start in enumerate(range(max_bytes, len(block), max_bytes), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{origin_id[:-1]}#{number}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": (
                len(block) if start + max_bytes >= len(block) else None
            ),
        }
        yield format_record(continuation, block[start : start + max_bytes])


class _SplitReader(io.RawIOBase):
    """A stream that rejoins a file split on `SPLIT_DELIMITER`, buffering one split at a time."""

    def __init__(self, splits: Iterable[bytes]) -> None:
        self._pieces = iter(splits)
        self._unread = memoryview(next(self._pieces, b""))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._unread and (split := next(self._pieces, None)) is not None:
            self._unread = memoryview(SPLIT_DELIMITER + split)
        size = min(len(buffer), len(self._unread))
        buffer[:size], self._unread = self._unread[:size], self._unread[size:]
        return size


def parse_records(splits: Iterable[bytes]) -> Iterator[Record]:
    """Parse records from a file's splits, resuming at the next record after a malformed one."""
    stream = io.BufferedReader(_SplitReader(splits))
    error_reported = False
    for line in stream:
        if line.startswith(b"WARC/"):
            fields, block, terminator = _parse_record(stream)
            error_reported = not (terminator and _RECORD_END.startswith(terminator))
            yield Record(fields, block, "malformed_record" if error_reported else None)
            if terminator is not None and len(terminator) < len(_RECORD_END):
                yield Record({}, b"", "unreadable_file")
        elif line.strip() and not error_reported:
            error_reported = True
            yield Record({}, line, "malformed_record")


def _parse_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes | None]:
    """Return the header fields, block and terminator bytes (None if no valid Content-Length)."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip(" \t")
    remaining = parse_int_field(fields.get("content-length"))
    parts = []
    while remaining and (part := stream.read(min(remaining, _READ_BYTES))):
        parts.append(part)
        remaining -= len(part)
    return (
        fields,
        b"".join(parts),
        None if remaining is None else stream.read(len(_RECORD_END)),
    )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload with HTTP/1.1 chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return (
        b"".join(b"%X\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\n\r\n"
    )


def decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, discarding extensions and trailers. Return None if it is malformed."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        start = size_line.end()
        stop = start + int(size_line[1], 16)
        if stop == start:
            return b"".join(chunks)
        if stop > len(body) or not (line_end := _LINE_END.match(body, stop)):
            break
        chunks.append(body[start:stop])
        offset = line_end.end()
    return None


def http_payload(message: bytes) -> bytes | None:
    """Return an HTTP message's body with any chunked encoding removed, or None if malformed."""
    header_end = _HEADER_END.search(message)
    if not header_end:
        return None
    body = message[header_end.end() :]
    return (
        decode_chunked(body) if _CHUNKED.search(message, 0, header_end.end()) else body
    )
