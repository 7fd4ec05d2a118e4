from __future__ import annotations

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from deckmill.llm import jobs
from deckmill.llm.warc import READ_BYTES, WarcArchive, coalesce_ranges
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_dataframe,
    prose,
    write_corpus_tables,
)
from tests.support import assert_rows_equal

# The last two pages are crafted to mimic WARC record headers and delimiters.
PAGES = [
    (5, "https://a.test/5", "<p>same</p>"),
    (3, "https://a.test/3", "<p>same</p>"),
    (3, "https://a.test/3", "<p>same</p>"),
    (None, "https://a.test/none", "<p>same</p>"),
    (8, None, None),
    (9, "", ""),
    (10, "https://a.test/long", prose(1, 100_000)),
    (11, "https://a.test/é x\r\nWARC-Type: revisit", "naïve 🙂 \x00"),
    (12, "https://a.test/12", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
]
EXPECTED_REFERS_TO = [3, None, 3, 3, None, 8, None, None, None]


def digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = WarcArchive(
        spark, str(tmp_path_factory.mktemp("warc") / "the ärchive")
    )
    pages = create_dataframe(spark, PAGES, "pages", extra=CONFLICTING_COLUMNS)
    warc_archive.write(
        pages, captured_at=datetime(2026, 1, 2, tzinfo=UTC), file_bytes=800
    )
    return warc_archive


def test_round_trip_preserves_all_pages(spark, tmp_path):
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for (page_id, _, html), refers_to in zip(PAGES, EXPECTED_REFERS_TO)
    ]
    result = jobs.warc_round_trip(spark, write_corpus_tables(tmp_path, pages=PAGES))
    assert_rows_equal(result.drop("url"), expected)


def test_index_entries_point_to_complete_records(archive):
    index = archive.index().collect()
    assert sorted(map(repr, ((row.page_id, row.url) for row in index))) == sorted(
        repr(page[:2]) for page in PAGES
    )
    assert len({row.record_id for row in index}) == len(PAGES)
    assert len({row.file for row in index}) > 2
    for row in index:
        data = (Path(archive.folder) / "records" / row.file).read_bytes()
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        header, _, block = gzip.decompress(data[row.offset :][: row.length]).partition(
            b"\r\n\r\n"
        )
        version, *lines = header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and headers["WARC-Type"] == row.record_type
        assert headers["WARC-Date"] == "2026-01-02T00:00:00Z"
        assert headers["WARC-Payload-Digest"] == f"sha1:{row.payload_digest}"
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"


def test_revisit_resolves_payload_from_filtered_out_response(archive):
    pages = archive.read_pages("page_id IN (5, 11, 12)")
    expected = [(page_id, html) for page_id, _, html in PAGES if page_id in (5, 11, 12)]
    assert_rows_equal(pages.selectExpr("page_id", "string(payload)"), expected)


def test_write_to_existing_archive_raises(spark, archive):
    with pytest.raises(AnalysisException):
        archive.write(create_dataframe(spark, PAGES[:1], "pages"))


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archive = WarcArchive(spark, f"file://{tmp_path}")
    archive.write(
        create_dataframe(spark, PAGES[:6] + PAGES[4:6], "pages"), min_revisit_bytes=11
    )
    type_counts = archive.read_records(archive.index()).groupBy("record_type").count()
    assert_rows_equal(type_counts, [("response", 5), ("revisit", 3)])


def test_payload_digest_mismatch_raises(spark, archive, tmp_path):
    entry = archive.index().filter("page_id = 3 AND record_type = 'response'").first()
    data = (Path(archive.folder) / "records" / entry.file).read_bytes()
    record = gzip.decompress(data[entry.offset :][: entry.length])
    # Deliberately corrupt the record.
    corrupted = gzip.compress(record.replace(b"same", b"some"))
    (tmp_path / "records").mkdir()
    (tmp_path / "records" / "forged").write_bytes(corrupted)
    ranges = spark.createDataFrame(
        [("forged", 0, len(corrupted))], ["file", "offset", "length"]
    )
    with pytest.raises(PythonException, match="does not fit its digest"):
        WarcArchive(spark, str(tmp_path)).read_records(ranges).collect()


def test_coalesces_nearby_byte_ranges():
    ranges = [(0, 10), (10, 5), (20, 5), (31, READ_BYTES), (31 + READ_BYTES, 1)]
    batches = coalesce_ranges(
        [{"offset": offset, "length": length} for offset, length in ranges], max_gap=5
    )
    assert [len(batch) for batch in batches] == [3, 1, 1]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        jobs.warc_round_trip(spark, write_corpus_tables(tmp_path, pages=[])).collect()
        == []
    )
