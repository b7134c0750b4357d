import gzip
import hashlib
import json
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tallymart.llm import sql, warc
from tallymart.llm.queries import archive_round_trip
from tests.compare import assert_tables_equal, run_sql
from tests.llm.corpus import with_conflicting_columns

PAGE_COLUMNS = "page_id long, url string, html string"


def record(record_type: str, block: bytes) -> bytes:
    return b"WARC/1.0\r\nwarc-type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        record_type.encode(),
        len(block),
        block,
    )


def test_sample_records_match_sql(spark, sample):
    assert_tables_equal(
        archive_round_trip(spark, sample), run_sql(sql.ARCHIVED_RECORDS_SQL, sample)
    )


def test_edge_case_pages_round_trip(spark, nothing_fits, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "y" * 3_000_000
    # Crafted to look like the end of a header and the start of another record.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (1, "u1", large_html),
        (7, "u7", large_html),
        (7, "u7", large_html),
        (None, None, large_html),
        (2, "u", small_html),
        (3, "u", small_html),
    ]
    rows += [
        (4, fake_boundary, fake_boundary),
        (5, None, None),
        (6, "", ""),
        (-8, "u", huge_html),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGE_COLUMNS))
    archives = warc.write_archives(
        pages, str(tmp_path / "raw files"), archive_bytes=1000
    )
    records = warc.read_records(
        warc.normalise_archives(archives), bytes_per_read=500
    ).collect()

    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 7
        type_fields = (
            ("revisit", 7, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_fields

    actual = (
        (
            r.page_id,
            r.payload_bytes,
            r.payload_digest,
            r.record_type,
            r.refers_to,
            r.payload,
        )
        for r in records
    )
    assert Counter(actual) == Counter(build_expected_record(*row) for row in rows)


def test_normalising_writes_one_gzip_member_and_index_entry_per_record(spark, tmp_path):
    records = [
        record("warcinfo", b"software: test"),
        record("resource", b""),
        record("resource", b"\r\n" * 700_000),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    manifest = warc.normalise_archives(
        warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
    )
    assert manifest.first().n_records == 3

    archive_path, index_path = sorted((tmp_path / "out").iterdir())
    content = archive_path.read_bytes()
    entries = list(map(json.loads, index_path.read_text().splitlines()))
    assert [
        gzip.decompress(content[entry["offset"] :][: entry["length"]])
        for entry in entries
    ] == records
    assert gzip.decompress(content) == b"".join(records)
    assert sorted(
        row.payload_bytes for row in warc.read_records(manifest).collect()
    ) == [0, 14, 1_400_000]


def test_revisit_record_references_original_response(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a/", "x" * 1000), (2, "http://b/", "x" * 1000)], PAGE_COLUMNS
    )
    archives = warc.write_archives(
        pages, str(tmp_path), captured_at=datetime(2020, 1, 2, tzinfo=UTC)
    )
    response = (
        warc.read_records(warc.normalise_archives(archives))
        .where("page_id = 2")
        .first()
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    ).decode()
    assert (
        f"WARC-Refers-To: {response.record_id}\r\nWARC-Refers-To-Target-URI: http://b/\r\n"
        in content
    )
    assert content.count("WARC-Date: 2020-01-02T00:00:00Z") == 2
    assert content.count("x" * 1000) == 1


# Archives deliberately corrupted for the test.
@pytest.mark.parametrize(
    "content", [record("resource", b"0123456789")[:-9], b"not an archive\r\n\r\n"]
)
def test_corrupt_archive_raises_and_leaves_no_output(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="broken.warc.gz"):
        warc.normalise_archives(
            warc.list_archives(spark, str(tmp_path)), str(tmp_path / "out")
        )
    assert list((tmp_path / "out").iterdir()) == []


def test_handles_empty_input(spark):
    archives = warc.write_archives(spark.createDataFrame([], PAGE_COLUMNS))
    assert warc.read_records(warc.normalise_archives(archives)).collect() == []
