"""Test WARC archives with exact round trips and by reading them without the index. All pages are synthetic."""

import gzip
import hashlib
import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from deedworth.llm import queries, queries_sql
from deedworth.llm.warc import WarcArchive, coalesce_ranges
from deedworth.sources.local import create_local_df
from tests import awkward_tables
from tests.compare import assert_same_table, rows, run_sql
from tests.llm.corpus import make_text

PAGE_SCHEMA = "page_id bigint, url string, html string, digest string, refers_to bigint"
LARGE, SMALL = "é" * 50, "s" * 99
RECORD_TERMINATOR = b"\r\n\r\n"
# The last field is the page ID that each revisit record is expected to refer to.
PAGES = [
    (7, "http://example.com/copy", LARGE, "extra", 3),
    (3, "http://example.com/first", LARGE, "extra", None),
    (3, "http://example.com/first", LARGE, "extra", None),
    (None, None, LARGE, "extra", 3),
    (4, "http://example.com/small", SMALL, "extra", None),
    (5, "http://example.com/small", SMALL, "extra", None),
    (8, "", None, "extra", None),
    (
        9,
        "http://example.com/ü\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\n\r\n",
        "extra",
        None,
    ),
    (10, "http://example.org/long", make_text(0, 200_000), "extra", None),
]


@pytest.fixture
def archive(spark, tmp_path) -> WarcArchive:
    return WarcArchive.write(
        create_local_df(spark, PAGES, PAGE_SCHEMA).coalesce(1),
        str(tmp_path),
        file_bytes=1_500,
    )


def list_archive_files(archive: WarcArchive) -> list[Path]:
    return sorted(Path(archive.folder, "records").glob("*.warc.gz"))


def test_all_pages_round_trip_without_broadcast_joins(spark, no_broadcasts, archive):
    actual = archive.read(archive.index()).select("page_id", "payload", "refers_to")
    expected = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, _, refers_to in PAGES
    ]
    assert rows(actual) == rows(create_local_df(spark, expected, actual.schema))


def test_filtered_read_resolves_revisit_to_response_payload(archive):
    actual = replace(archive, gap_bytes=0).read(
        archive.index().where("url LIKE '%/copy' OR page_id = 5")
    )
    assert rows(actual.select("page_id", "record_type", "payload")) == [
        (5, "response", SMALL.encode()),
        (7, "revisit", LARGE.encode()),
    ]


def test_writes_valid_warc_files_and_detects_corruption(archive):
    headers = []
    for path in list_archive_files(archive):
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, _, remaining = remaining.partition(b"\r\n\r\n")
            assert header.startswith(b"WARC/1.1\r\n")
            headers.append(
                dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode("ascii")))
            )
            remaining = remaining[int(headers[-1]["Content-Length"]) + 4 :]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert len(headers) == len(PAGES) > len(list_archive_files(archive)) > 1
    assert [
        header["WARC-Refers-To"] in response_ids
        for header in headers
        if "WARC-Profile" in header
    ] == [True, True]

    # Simulate corruption by zeroing the end of the last file.
    path.write_bytes(path.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="decompressing"):
        archive.fetch(archive.index()).collect()


def test_scanning_files_rebuilds_index(spark, archive, tmp_path):
    scanned = WarcArchive.index_files(
        spark, f"{archive.folder}/records", str(tmp_path / "scanned")
    )
    assert rows(scanned.index().drop("file", "url")) == rows(
        archive.index().drop("file", "url")
    )


def make_warc_record(
    record_type: str, host: str, block: bytes, *extra_headers: str
) -> bytes:
    """Build a synthetic gzipped WARC record in the style of third-party crawlers."""
    header = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        "WARC-Record-ID: <urn:x>",
        f"WARC-Target-URI: <http://{host}>",
    ]
    return gzip.compress(
        "\r\n".join([*header, *extra_headers, f"Content-Length: {len(block)}"]).encode()
        + RECORD_TERMINATOR
        + block
        + RECORD_TERMINATOR
    )


def test_indexes_and_reads_third_party_archives(spark, tmp_path):
    content_type = "Content-Type: application/http"
    http_headers = b"HTTP/1.1 200 OK\r\nServer: \xff" + RECORD_TERMINATOR
    long_payload = make_text(0, 50_000).encode()
    digest_header = "WARC-Payload-Digest: sha1:MADEUP"
    first_records = [
        make_warc_record("warcinfo", "", b"format: WARC"),
        make_warc_record(
            "response", "a.example", http_headers + b"same", content_type, digest_header
        ),
    ]
    second_records = [
        make_warc_record(
            "request", "b.example", b"GET / HTTP/1.1" + RECORD_TERMINATOR, content_type
        ),
        make_warc_record(
            "response", "b.example", http_headers + long_payload, content_type
        ),
        make_warc_record(
            "revisit", "c.example", http_headers, content_type, digest_header
        ),
        make_warc_record(
            "revisit", "d.example", b"", "WARC-Payload-Digest: sha1:ELSEWHERE"
        ),
    ]
    crawl_dir = tmp_path / "a 100% crawl"
    (crawl_dir / "later").mkdir(parents=True)
    (crawl_dir / "first.warc.gz").write_bytes(b"".join(first_records))
    (crawl_dir / "later" / "sécond").write_bytes(b"".join(second_records))

    archive = WarcArchive.index_files(spark, str(crawl_dir), str(tmp_path / "indexed"))
    assert rows(
        archive.read(archive.index()).select("target_uri", "digest", "payload")
    ) == [
        ("http://a.example", "sha1:MADEUP", b"same"),
        ("http://b.example", hashlib.sha256(long_payload).hexdigest(), long_payload),
        ("http://c.example", "sha1:MADEUP", b"same"),
        ("http://d.example", "sha1:ELSEWHERE", None),
    ]

    # Simulate corruption by writing a truncated file.
    (crawl_dir / "short.warc.gz").write_bytes(b"".join(first_records)[:-5])
    with pytest.raises(
        PythonException, match=r"short\.warc\.gz is no sound archive: .* cut off"
    ):
        WarcArchive.index_files(spark, str(crawl_dir), str(tmp_path / "damaged"))


def test_coalesce_ranges_respects_gap_and_size_limits():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (36, 40), (40, 200), (200, 210)]
    assert list(coalesce_ranges(ranges, 5, 100)) == [
        ranges[:3],
        ranges[3:5],
        ranges[5:6],
        ranges[6:],
    ]


def test_empty_input_produces_empty_archive(spark, tmp_path):
    empty_archive = WarcArchive.write(
        create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path)
    )
    assert rows(empty_archive.read(empty_archive.index())) == []


def test_archive_job_matches_sql_reference(spark, small_dir, tmp_path):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    duplicates = pages.where("page_id % 3 = 0").selectExpr(
        "page_id + 1000000", "url", "html"
    )
    awkward_tables.write_table(tmp_path, "pages", pages.union(duplicates).toArrow())
    actual = queries.archived_pages(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_sql(str(tmp_path), queries_sql.ARCHIVED_PAGES))
