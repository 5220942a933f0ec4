"""Encode and parse WARC 1.1 records, with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**16
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """A parsed record. Header names are lowercase; ``problem`` is ``None`` for a valid record."""

    headers: Mapping[str, str]
    http_headers: Mapping[str, str]
    payload: bytes | None
    problem: str | None


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a base32 WARC header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def encode_header_block(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Encode the start line, all fields that are not ``None``, and a terminating blank line."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def encode_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest headers."""
    framing_fields = {
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    record = (
        encode_header_block("WARC/1.1", {**fields, **framing_fields})
        + block
        + _BLANK_LINE
    )
    return zlib.compress(record, level, _GZIP_WBITS)


def read_records(stream: BinaryIO) -> Iterator[tuple[int, WarcRecord]]:
    """Yield each record with the offset of its gzip member, holding one in memory at a time.

    A byte range that cannot be decompressed is reported once; reading resumes at the next member.
    """
    offset, buffer, in_corrupt_range = 0, b"", False
    while buffer or (buffer := stream.read(_READ_BYTES)):
        try:
            member, buffer = _decompress_member(stream, buffer)
        except zlib.error:
            if not in_corrupt_range:
                yield offset, WarcRecord({}, {}, None, "broken gzip member")
            buffer, in_corrupt_range = _skip_to_next_member(stream, offset + 1), True
        else:
            yield offset, _parse_record(member)
            in_corrupt_range = False
        offset = stream.tell() - len(buffer)


def _decompress_member(stream: BinaryIO, buffer: bytes) -> tuple[bytes, bytes]:
    """Return the next gzip member's decompressed content and any bytes read past its end."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = [decompressor.decompress(buffer)]
    while not decompressor.eof:
        if not (buffer := stream.read(_READ_BYTES)):
            raise zlib.error("The archive ends inside a member")
        chunks.append(decompressor.decompress(buffer))
    return b"".join(chunks), decompressor.unused_data


def _skip_to_next_member(stream: BinaryIO, offset: int) -> bytes:
    stream.seek(offset)
    buffer = b""
    while chunk := stream.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (start := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[start:]
    return b""


def _parse_record(member: bytes) -> WarcRecord:
    headers, body = _split_headers(member)
    if not member.startswith(b"WARC/"):
        return WarcRecord({}, {}, None, "not a WARC record")
    length = headers.get("content-length", "")
    if not (
        length.isdecimal() and len(length) < 20 and body[int(length) :] == _BLANK_LINE
    ):
        return WarcRecord(headers, {}, None, "wrong content length")
    block = body[: int(length)]
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    error = _check_digest(headers, "block", block)
    # A revisit's payload is stored in the referenced record, so its digest cannot be checked here.
    if headers.get("warc-type") != "revisit":
        error = error or _check_digest(headers, "payload", payload)
    return WarcRecord(headers, http_headers, payload, error)


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


def _check_digest(headers: Mapping[str, str], part: str, content: bytes) -> str | None:
    if (digest_header := headers.get(f"warc-{part}-digest")) is None:
        return None
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return f"unknown {part} digest"
    digest = hashlib.new(algorithm, content).digest()
    encoded_digests = (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
    return None if expected.rstrip("=") in encoded_digests else f"wrong {part} digest"
