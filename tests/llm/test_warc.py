"""Tests for WARC archives of synthetic pages: exact round trip and file contents."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest

from lapsewise.llm.warc import read_archives, resolve_revisits, write_archives
from lapsewise.sources.literals import create_small_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.made_up import add_conflicting_columns

DUPLICATE_HTML = "<p>é" * 20
WARC_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", DUPLICATE_HTML)
        for page_id in range(100, 3, -1)
    ),
    *((page_id, "http://example.org/short", "x" * 99) for page_id in (200, 201)),
    *((page_id, None, None) for page_id in (202, 203)),
    *(
        (page_id, "http://example.org/é\r\nInjected: 1", WARC_LIKE_PAYLOAD)
        for page_id in (204, 204, 205, 205)
    ),
    (206, "", "long " * 2_000_000),
]
ORIGINAL_ID_BY_DUPLICATE = {**dict.fromkeys(range(5, 101), 4), 205: 204}


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


def make_paths_df(spark, *paths):
    return create_small_dataframe(
        spark, [(str(path),) for path in paths], "path string"
    )


@pytest.mark.usefixtures("either_path")
def test_round_trip_restores_all_payloads_and_stores_duplicates_once(spark, tmp_path):
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    archives_df = write_archives(
        make_pages_df(spark, [*PAGES, (None, "", DUPLICATE_HTML)]),
        str(tmp_path),
        captured_at,
    )
    records_df = resolve_revisits(read_archives(archives_df))
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in ORIGINAL_ID_BY_DUPLICATE else "response"
        expected.append(
            (
                page_id,
                record_type,
                ORIGINAL_ID_BY_DUPLICATE.get(page_id),
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                payload,
            )
        )
    assert_rows_equal(
        records_df.select(
            "page_id",
            "record_type",
            "refers_to",
            "payload_bytes",
            "payload_digest",
            "payload",
        ),
        expected,
    )

    compressed_files = [path.read_bytes() for path in tmp_path.iterdir()]
    content = b"".join(map(gzip.decompress, compressed_files))
    assert content.count(DUPLICATE_HTML.encode()) == 1 and b"\nInjected" not in content
    assert set(re.findall(rb"WARC-Date: (\S+)", content)) == {b"2024-05-06T00:00:00Z"}
    assert content.count(b"WARC-Refers-To-Target-URI: http://example.org/4\r\n") == 96
    first_member = zlib.decompressobj(wbits=31).decompress(compressed_files[0])
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        and first_member.count(b"WARC/1.1") == 1
    )


def test_empty_input_returns_no_records_and_non_empty_output_directory_raises(
    spark, tmp_path
):
    assert resolve_revisits(
        read_archives(write_archives(make_pages_df(spark, []), str(tmp_path)))
    ).isEmpty()
    (tmp_path / "mine.txt").touch()
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, []), str(tmp_path))


def test_reads_third_party_archive_and_rejects_truncated_archive(spark, tmp_path):
    response = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    orphan_revisit = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    (tmp_path / "whole.warc").write_bytes(response + orphan_revisit)
    # Deliberately truncate the record to simulate a corrupt archive.
    (tmp_path / "cut.warc").write_bytes(response[:-5])
    records_df = resolve_revisits(
        read_archives(make_paths_df(spark, tmp_path / "whole.warc"))
    )
    assert_rows_equal(
        records_df.select("record_type", "payload"),
        [("response", b"hi"), ("revisit", None)],
    )
    with pytest.raises(Exception, match="cut short"):
        read_archives(make_paths_df(spark, tmp_path / "cut.warc")).collect()
