"""The pages, injected header and corrupted file in these tests are synthetic."""

import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from ledgerward.llm.warc import coalesce_ranges, read_pages, read_records, write_archive
from ledgerward.session import create_local_df
from tests.helpers import assert_same_rows, to_tuples
from tests.llm.corpora import generate_text, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
# Pairs of (page, ID of the page its revisit record should refer to, or None for a response record).
PAGES = [
    *(((page_id, f"http://a.invalid/{page_id}", LARGE), 40) for page_id in range(40)),
    *[((40, "http://a.invalid/ü b", LARGE), None)] * 2,
    ((None, "http://a.invalid/", LARGE), None),
    ((41, None, SMALL), None),
    ((42, "", SMALL), None),
    ((43, "http://a.invalid/\r\nWARC-Type: revisit", None), None),
    ((44, "http://b.invalid/", ""), None),
    ((45, "http://b.invalid/", "\r\n\r\nWARC/1.1\r\n\0"), None),
    ((46, "http://b.invalid/", generate_text(1, 200_000)), None),
]


@pytest.fixture
def index(spark, tmp_path):
    pages_df = create_local_df(
        spark, [page for page, _ in PAGES], "page_id bigint, url string, html string"
    )
    return write_archive(
        with_conflicting_columns(pages_df).coalesce(2),
        f"{tmp_path}/an archive",
        file_bytes=4000,
    )


def test_pages_round_trip_as_response_or_revisit_records(spark, index, tmp_path):
    expected = []
    for (page_id, _, html), refers_to in PAGES:
        payload = (html or "").encode()
        record_type, body = ("revisit", None) if refers_to else ("response", payload)
        expected.append(
            (
                page_id,
                record_type,
                hashlib.sha1(payload).hexdigest(),
                refers_to,
                len(payload),
                body,
            )
        )
    assert_same_rows(
        read_records(spark, f"{tmp_path}/an archive").drop("target_uri").toArrow(),
        expected,
    )
    assert_same_rows(index.select("page_id", "url"), [page[:2] for page, _ in PAGES])

    files = {path.name: path.read_bytes() for path in tmp_path.glob("*/records/*")}
    assert len(files) > 2 and all(
        b"WARC-Type: warcinfo" in gzip.decompress(data) for data in files.values()
    )
    for file, offset, length in to_tuples(index.select("file", "offset", "length")):
        header, _, block = gzip.decompress(
            files[file][offset : offset + length]
        ).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )


def test_reads_only_selected_records(spark, index, tmp_path):
    corrupted_record = index.filter("page_id = 46").first()
    with (tmp_path / "an archive/records" / corrupted_record.file).open("r+b") as file:
        file.seek(corrupted_record.offset + 500)
        file.write(b"damage")
    selected_df = read_records(
        spark, f"{tmp_path}/an archive", "page_id IN (40, 41)"
    ).select("target_uri")
    assert_same_rows(
        selected_df, [("http://a.invalid/%C3%BC%20b",)] * 2 + [("about:blank",)]
    )
    with pytest.raises(
        PythonException, match=f"damaged record at byte {corrupted_record.offset}"
    ):
        read_records(spark, f"{tmp_path}/an archive", "page_id = 46").collect()


def test_selected_revisits_resolve_to_response_payload(spark, index, tmp_path):
    pages_df = read_pages(spark, f"{tmp_path}/an archive", "NOT page_id <=> 40")
    assert_same_rows(
        pages_df, [(*page[:2], page[2] or "") for page, _ in PAGES if page[0] != 40]
    )


def test_coalesces_nearby_ranges_in_same_file_up_to_max_read():
    locations = [
        ("a", 0),
        ("a", 10),
        ("a", 25),
        ("a", 41),
        ("a", 51),
        ("a", 61),
        ("a", 71),
        ("b", 81),
    ]
    rows = [
        {"file": file, "offset": offset, "length": 10} for file, offset in locations
    ]
    reads = [
        [row["offset"] for row in read]
        for read in coalesce_ranges(rows, max_gap=5, max_read=35)
    ]
    assert reads == [[0, 10, 25], [41, 51, 61], [71], [81]]
