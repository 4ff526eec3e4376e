"""Serialize and parse WARC 1.1 records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

READ_BYTES = 1 << 14
# Larger records would not fit in a row, so they are reported as errors and discarded while reading.
MAX_RECORD_BYTES = 1 << 30
COMPRESSION_LEVEL = 6

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record as one gzip member, adding the block's digest and length to the header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE,
        COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield an archive's records in order, holding one in memory at a time. Corrupt records have ``error`` set."""
    for offset, member in _iter_gzip_members(archive):
        yield {
            "offset": offset,
            **(
                _parse_record(member)
                if isinstance(member, bytes)
                else {"error": member}
            ),
        }


def _iter_gzip_members(archive: BinaryIO) -> Iterator[tuple[int, bytes | str]]:
    """Yield each gzip member's offset with its decompressed content or an error message.

    After corrupt data, reading resumes at the next gzip magic number.
    """
    offset, pending, is_resyncing = 0, b"", False
    while pending := pending or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        bytes_consumed = 0
        size = 0
        try:
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                if (size := size + len(chunks[-1])) > MAX_RECORD_BYTES:
                    chunks.clear()
                bytes_consumed += len(pending) - len(decompressor.unused_data)
                pending = (
                    decompressor.unused_data
                    if decompressor.eof
                    else archive.read(READ_BYTES)
                )
        except zlib.error:
            chunks.clear()
        if decompressor.eof:
            yield offset, (
                b"".join(chunks) if size <= MAX_RECORD_BYTES else "record too large"
            )
            offset = offset + bytes_consumed
            is_resyncing = False
        else:
            if not is_resyncing:
                yield offset, "damaged gzip member"
            offset = _seek_gzip_magic(archive, offset + 1)
            pending = b""
            is_resyncing = True


def _seek_gzip_magic(archive: BinaryIO, position: int) -> int:
    """Seek to the first gzip magic number at or after ``position``, or to EOF, and return the new offset."""
    while True:
        archive.seek(position)
        chunk = archive.read(READ_BYTES)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index >= 0 or len(chunk) < READ_BYTES:
            return archive.seek(
                position + (magic_index if magic_index >= 0 else len(chunk))
            )
        position += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_record(member: bytes) -> dict[str, Any]:
    header, _, body = member.partition(_BLANK_LINE)
    if not header.startswith(b"WARC/"):
        return {"error": "not a WARC record"}
    fields = _parse_header_fields(header)
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    content_length = _parse_content_length(fields)
    if content_length is None or body[content_length:] != _BLANK_LINE:
        return {**record, "error": "wrong content length"}

    block = body[:content_length]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    declared_digest = fields.get("warc-payload-digest")
    if record["record_type"] == "revisit":
        record["payload_bytes"] = _parse_content_length(
            _parse_header_fields(http_header)
        )
        record["payload_digest"] = (
            declared_digest and declared_digest.rpartition(":")[2].upper()
        )
    else:
        record |= {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": sha1_base32(payload),
        }
        if (
            declared_digest != f"sha1:{record['payload_digest']}"
            and not _digest_matches(declared_digest, payload)
        ):
            record["error"] = "wrong payload digest"
    if not _digest_matches(fields.get("warc-block-digest"), block):
        record["error"] = "wrong block digest"
    return record


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name, joining folded lines."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse_content_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return (
        int(raw_length)
        if raw_length.isascii() and raw_length.isdigit() and len(raw_length) < 19
        else None
    )


def _digest_matches(declared_digest: str | None, content: bytes) -> bool:
    """Check an ``algorithm:value`` digest, in base32 or hex, against ``content``.

    A missing digest or an unsupported algorithm counts as a match.
    """
    algorithm, _, value = (declared_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
