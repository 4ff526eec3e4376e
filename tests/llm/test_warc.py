import base64
import gzip
import hashlib
import io
from random import Random

import pytest

from shelfrank.llm import queries, warc, warc_records
from shelfrank.llm.warc_records import compress_record, read_records, sha1_base32
from shelfrank.sources.tables import read_table, create_local_dataframe, write_table
from tests.llm.support import with_clashing_columns
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (-1, None, None),
    (-2, "http://a.example/é x\r\nWARC-Type: fake", ""),
    (-3, "", "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"),
    (-4, "http://a.example/long", Random(0).randbytes(1_500_000).hex()),
    *((-n, "http://a.example/copy", "<p>copy</p>") for n in range(5, 200)),
]


def record(payload, **headers):
    default_headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
    }
    return compress_record(default_headers | headers, payload)


def test_warc_round_trip_query_returns_metadata_for_every_page(
    spark, data_dir, tmp_path
):
    pages = [
        *EDGE_CASE_PAGES,
        *rows(read_table(spark, data_dir, "pages"), "page_id", "url", "html"),
    ]
    pages_df = create_local_dataframe(
        spark, [*pages, pages[0], (None, "u", "h")], PAGES_SCHEMA
    )
    write_table(with_clashing_columns(pages_df), str(tmp_path), "pages")
    payloads = {page_id: (html or "").encode() for page_id, _, html in sorted(pages)}
    max_id_by_payload = {payload: page_id for page_id, payload in payloads.items()}
    expected = []
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if max_id_by_payload[payload] == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *type_and_reference,
                True,
            )
        )
    assert rows(queries.warc_round_trip(spark, str(tmp_path))) == expected


def test_archives_are_valid_gzip_and_payloads_round_trip(spark, tmp_path, monkeypatch):
    archive_dir = tmp_path / "crawl 100%"
    pages_df = create_local_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
    manifest_df = warc.write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=20, archive_bytes=4000
    )
    archive_paths = list(archive_dir.iterdir())
    assert len(archive_paths) == manifest_df.count() > 10
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"\r\nWARC-Type: ")
        for path in archive_paths
    ) == len(EDGE_CASE_PAGES)

    def read_payloads():
        return rows(
            warc.read_archives(spark, str(archive_dir)).select(
                warc.parse_page_id("record_id"), "payload", "error"
            )
        )

    assert read_payloads() == sorted(
        (page_id, (html or "").encode(), None) for page_id, _, html in EDGE_CASE_PAGES
    )
    streamed_payloads = read_payloads()
    monkeypatch.setattr(warc, "_STREAMED_SCHEMES", {})
    assert read_payloads() == streamed_payloads
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(archive_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        rows(
            warc.write_archives(
                create_local_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "none")
            )
        )
        == []
    )
    assert rows(warc.read_archives(spark, str(tmp_path / "none"))) == []


def make_modified_record(old, new):
    return gzip.compress(gzip.decompress(record(b"payload")).replace(old, new))


# Intentionally corrupted records.
@pytest.mark.parametrize(
    "damaged, error",
    [
        (make_modified_record(b"\npayload", b"\nPAYLOAD"), "wrong block digest"),
        (
            record(b"payload", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "wrong payload digest",
        ),
        (make_modified_record(b"Length: 7", b"Length: 5"), "wrong content length"),
        (make_modified_record(b"Length: 7", b"Length: x"), "wrong content length"),
        (gzip.compress(b"hello"), "not a WARC record"),
        (record(b"payload")[:-9], "damaged gzip member"),
        (b"junk" * 20_000, "damaged gzip member"),
        (record(bytes(300_000)), "record too large"),
        (
            record(
                b"payload",
                **{
                    "WARC-Payload-Digest": "SHA-256:"
                    + hashlib.sha256(b"payload").hexdigest()
                },
            ),
            None,
        ),
    ],
    ids=range(9),
)
def test_reader_reports_corrupt_record_and_continues(monkeypatch, damaged, error):
    monkeypatch.setattr(warc_records, "MAX_RECORD_BYTES", 200_000)
    first = record(b"first")
    last = record(Random(1).randbytes(100_000))
    parsed_records = list(read_records(io.BytesIO(first + damaged + last + last[:50])))
    assert [parsed.get("error") for parsed in parsed_records] == [
        None,
        error,
        None,
        "damaged gzip member",
    ]
    assert [parsed["offset"] for parsed in parsed_records[:3]] == [
        0,
        len(first),
        len(first + damaged),
    ]
