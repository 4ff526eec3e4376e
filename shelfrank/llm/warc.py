"""Write web pages to WARC archives with payload deduplication, and read archives back."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import arrow_schema_from_ddl, deduplicate_by_id, sanitize_utf8
from shelfrank.llm.warc_records import compress_record, read_records, sha1_base32
from shelfrank.operators.skew import join_dimension
from shelfrank.sources.files import resolve_hadoop_path
from shelfrank.sources.workspace import materialize, scratch_scope

ARCHIVE_BYTES = 256 << 20
RECORD_SCHEMA = (
    "archive string, offset long, record_id string, record_type string, target_uri string, date string, "
    "refers_to string, payload_bytes long, payload_digest string, payload binary, error string"
)

_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1024
_RECORD_ID_TEMPLATE = "<urn:shelfrank:page:{}>"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Hadoop URI schemes that support streaming reads and writes in tasks, mapped to their Arrow equivalents.
_STREAMED_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfss": "abfss",
}


def parse_page_id(record_id: str) -> Column:
    """Extract the page_id from a record id generated by ``write_archives``; return null for any other id."""
    return F.regexp_extract(
        record_id, _RECORD_ID_TEMPLATE.format("(-?[0-9]+)"), 1
    ).try_cast("long")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to a new ``folder`` and return one row per archive: archive, records, bytes.

    The payload is the UTF-8 encoded html, or empty if it is null, and is never truncated. Among identical payloads
    of at least ``min_revisit_bytes``, the page with the largest page_id becomes the response record and the others
    become revisit records that refer to it. A missing url is written as ``about:blank``. Rows with a null page_id
    are skipped, pages are deduplicated by id, and empty input produces an empty folder.

    Each archive is written to a temporary file and renamed once complete. Task retries are idempotent.
    """
    hadoop_fs, path = resolve_hadoop_path(pages.sparkSession, folder)
    if hadoop_fs.exists(path):
        raise FileExistsError(f"{folder} exists already.")
    output_uri = hadoop_fs.makeQualified(path).toString()
    if output_uri.partition(":")[0] not in _STREAMED_SCHEMES:
        raise ValueError(
            f"Archives can be written to these schemes only: {', '.join(_STREAMED_SCHEMES)}."
        )
    hadoop_fs.mkdirs(path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_build_page_record(page, captured_at) for page in _rows(batches))
        prefix = f"{output_uri}/part-{TaskContext.get().partitionId():05d}"
        for archive_index, first_member in enumerate(members):
            yield _write_archive(
                f"{prefix}-{archive_index:03d}.warc.gz",
                first_member,
                members,
                archive_bytes,
            )

    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b"")).alias(
        "payload"
    )
    records = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    records = records.select(
        F.col("page_id").cast("long"), sanitize_utf8("url"), payload
    )
    with scratch_scope():
        with_revisits = records.join(
            materialize(_find_revisits(records, min_revisit_bytes)), "page_id", "left"
        )
        archives = with_revisits.sortWithinPartitions("page_id").mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
        return materialize(archives, outlive_scope=True)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.warc.gz`` under ``folder`` recursively, returning one ``RECORD_SCHEMA`` row per record.

    Each archive is decompressed sequentially by a single task. The content length, block digest and payload
    digest are validated; on failure, ``error`` gives the reason and reading continues with the next record. A
    revisit record has the size and digest of the payload it refers to, but no payload. On file systems that
    tasks cannot stream from, Spark loads each archive into memory in full.
    """
    hadoop_fs, path = resolve_hadoop_path(spark, folder)
    is_streamable = (
        hadoop_fs.makeQualified(path).toUri().getScheme() in _STREAMED_SCHEMES
    )
    files = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    schema = arrow_schema_from_ddl(RECORD_SCHEMA)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for file in _rows(batches):
            with (
                _open_input_file(file["path"])
                if is_streamable
                else io.BytesIO(file["content"])
            ) as archive:
                yield from (
                    {"archive": file["path"], **record}
                    for record in read_records(archive)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in iter_records(batches):
            buffer.append(record)
            buffered_bytes += len(record.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.select("path", *([] if is_streamable else ["content"])).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _find_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Return page_id and original for pages whose payload is stored by another page. Only digests are shuffled."""
    candidates = records.filter(F.octet_length("payload") >= min_bytes)
    digests = materialize(
        candidates.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    originals = digests.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = join_dimension(
        digests, originals.filter(F.col("pages") > 1), "digest", "inner"
    )
    return duplicates.filter(F.col("page_id") != F.col("original")).select(
        "page_id", "original"
    )


def _build_page_record(page: dict[str, Any], captured_at: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID_TEMPLATE.format(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _RECORD_ID_TEMPLATE.format(page["original"]),
        }
    return compress_record(
        fields, http_header.encode() + (b"" if is_revisit else payload)
    )


def _write_archive(
    uri: str, first_member: bytes, remaining_members: Iterator[bytes], max_bytes: int
) -> pa.RecordBatch:
    """Write ``first_member``, then consume ``remaining_members`` until the archive reaches ``max_bytes``."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.open"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as archive:
        num_records, bytes_written = 1, archive.write(first_member)
        while bytes_written < max_bytes and (member := next(remaining_members, None)):
            num_records, bytes_written = num_records + 1, bytes_written + archive.write(
                member
            )
    filesystem.move(temp_path, path)
    return pa.record_batch(
        {"archive": [uri], "records": [num_records], "bytes": [bytes_written]}
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop path. Hadoop paths are not percent-encoded."""
    scheme, authority, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups("")
    return fs.FileSystem.from_uri(
        f"{_STREAMED_SCHEMES[scheme]}://{authority}{quote(path)}"
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()
