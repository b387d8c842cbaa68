"""Exact round-trip tests for WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from starsift.llm import queries, warc
from tests.llm.corpus import NO_BROADCAST_SETTINGS, documents
from tests.support import assert_same_rows, write_parquet_file

PAGES_SCHEMA = "page_id bigint, url string, html string"

ROWS = [
    (1, "http://a.example/é", "<p>héllo</p>"),
    (7, "http://a.example/ \r\nWARC-Type: revisit", "<p>héllo</p>"),
    (None, None, "<p>héllo</p>"),
    (2, "", None),
    (3, None, ""),
    (4, "http://b.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"),
    (5, "http://c.example/", "long " * 600_000),
    (6, "http://d.example/", "twice"),
    (6, "http://d.example/", "twice"),
    (None, "http://e.example/", "nameless"),
    *((100 + i, f"http://f.example/{i}", "a third of all pages") for i in range(9)),
]


def expected_records(rows, min_revisit_bytes=0):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same_payload_ids = [
            i for i, _, other in rows if (other or "") == (html or "") and i is not None
        ]
        canonical_id = (
            max(same_payload_ids)
            if same_payload_ids and len(payload) >= min_revisit_bytes
            else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def make_external_record(record_number):
    block = f"note {record_number} ".encode() * 50
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n  resource\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_archived_pages_returns_one_record_per_page(spark, tmp_path, rows):
    write_parquet_file(tmp_path / "pages.parquet", rows, PAGES_SCHEMA)
    assert_same_rows(
        queries.archived_pages(spark, str(tmp_path)), expected_records(rows)
    )


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, configure, tmp_path
):
    configure(NO_BROADCAST_SETTINGS)
    pages_df = documents(spark, ROWS, PAGES_SCHEMA)
    folder = str(tmp_path / "seekable 100%")
    warc.normalise_archives(
        warc.write_archives(pages_df, str(tmp_path / "whole"), min_revisit_bytes=1),
        folder,
    )
    index_df = warc.read_index(spark, folder)
    records = warc.read_records(index_df).collect()
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert_same_rows(
        [[row[column] for column in columns] for row in records],
        expected_records(ROWS, 1),
    )
    payloads = {
        bytes(r.payload).decode() for r in records if r.record_type == "response"
    }
    assert payloads == {html or "" for *_, html in ROWS}
    assert (
        warc.read_records(index_df.filter("url = 'http://a.example/é'"))
        .first()
        .refers_to
        == 7
    )


def test_normalise_writes_one_gzip_member_per_record_and_reports_corruption(
    spark, tmp_path
):
    records = [make_external_record(i) for i in range(30)]
    single_member = gzip.compress(b"".join(records))
    # All but the first two are corrupted on purpose.
    sources = {
        "whole": (single_member, 30),
        "members": (b"".join(map(gzip.compress, records)), 30),
        "short": (gzip.compress(b"".join(records)[:-20]), 29),
        "cut": (gzip.compress(records[0]) + single_member[:15], 1),
        "noise": (b"no gzip at all", 0),
    }
    for name, (content, _) in sources.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    folder = tmp_path / "out"
    report = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path / "in")), str(folder)
    ).collect()
    index = sorted(warc.read_index(spark, str(folder)).collect())
    assert len(report) == len(sources)
    for row in report:
        name, data = Path(row.source).parent.name, (folder / row.archive).read_bytes()
        assert row.n_records == sources[name][1] and (row.damage is None) == (
            row.n_records == 30
        )
        archive_entries = [
            entry for entry in index if entry.archive.endswith(row.archive)
        ]
        members = [
            data[entry.offset : entry.offset + entry.length]
            for entry in archive_entries
        ]
        assert b"".join(members) == data and all(
            entry.record_type == "resource" for entry in archive_entries
        )
        assert [gzip.decompress(member) for member in members] == records[
            : row.n_records
        ]
