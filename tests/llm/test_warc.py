"""Tests for lossless WARC round trips and binary compatibility with other readers."""

import random
import struct
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from placekin.llm import warc_format
from placekin.llm.queries import archive_round_trip
from placekin.llm.statements import ARCHIVED_RECORDS_SQL
from placekin.llm.warc import read_archives, write_archives
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    PAGE_SCHEMA,
    assert_matches_sql,
    make_df,
    generate_text,
    with_clashing_columns,
    write_table,
)


def make_edge_case_pages():
    rng = random.Random(0)
    template = f"<html><head><style>{generate_text(rng, 150)}</style></head><body>{{}}</body></html>"
    pages = [
        (n, f"https://example.org/{n}", template.format(generate_text(rng, 40, "fr")))
        for n in range(60)
    ]
    return pages + [
        (100, None, None),
        (101, "", ""),
        (
            102,
            "http://example.org/a b\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\n\r\n\0",
        ),
        (103, "http://example.org/é", generate_text(rng, 500_000)),
        *[
            (page_id, "http://example.org/", "é" * 500)
            for page_id in (110, None, 112, 112, -1)
        ],
        *[(page_id, "http://example.org/", "x" * 999) for page_id in (120, 121)],
        *[(page_id, "http://example.org/", "z" * 1000) for page_id in (-7, 0)],
        *[(None, None, "y" * 1000)] * 2,
    ]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archives"
    pages_df = with_clashing_columns(
        make_df(spark, make_edge_case_pages(), PAGE_SCHEMA)
    )
    write_archives(
        pages_df,
        str(archive_dir),
        datetime(2024, 3, 1, tzinfo=UTC),
        dictionary_bytes=4_096,
        archive_bytes=5_000,
    )
    return archive_dir, read_archives(spark, str(archive_dir)).collect()


def test_payloads_round_trip_via_response_or_revisit_records(archived):
    _, records = archived
    payloads = {
        record.record_id: record.payload
        for record in records
        if record.record_type == "response"
    }
    actual = [
        (record.page_id, payloads[record.refers_to_record or record.record_id].decode())
        for record in records
    ]
    assert_same_rows(
        actual, [(page_id, html or "") for page_id, _, html in make_edge_case_pages()]
    )
    urls = {record.page_id: record.url for record in records}
    assert (urls[100], urls[102]) == (
        "about:blank",
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
    )


def test_records_decompress_independently_with_archive_dictionary(archived):
    archive_dir, records = archived
    assert len(list(archive_dir.glob("*.warc.zst"))) > 3 and not list(
        archive_dir.glob("*.txt")
    )
    for record in (record for record in records if record.page_id in range(1, 60)):
        archive = (archive_dir / Path(record.archive).name).read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        record_frame = archive[record.offset : record.offset + record.length]
        content = zstandard.ZstdDecompressor(dictionary).decompress(
            record_frame, allow_extra_data=False
        )
        assert (magic, zstandard.get_frame_parameters(record_frame).dict_id) == (
            0x184D2A5D,
            dictionary.dict_id(),
        )
        assert (
            content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
            and b"Date: 2024-03-01T00:00:00Z" in content
        )
        assert record.length < 0.5 * len(zstandard.compress(content))


def test_rejects_truncated_archive_and_digest_mismatch():
    page = {
        "page_id": 1,
        "url": None,
        "payload": b"a",
        "payload_bytes": 1,
        "payload_digest": "0",
        "original": None,
    }
    record = warc_format.format_record(page, "2024-03-01T00:00:00Z")
    (archive,) = warc_format.pack_archives([record], b"", 3, 1_000)
    with pytest.raises(ValueError, match="ends inside a frame"):
        list(warc_format.unpack_archive(memoryview(archive[:-3])))
    with pytest.raises(ValueError, match="does not match its digest"):
        warc_format.parse_record(record)


@pytest.mark.parametrize(
    "pages",
    [make_edge_case_pages(), [(1, None, None)], []],
    ids=["odd", "single", "empty"],
)
def test_query_matches_reference_sql_on_edge_cases(spark, tmp_path, pages):
    data_dir = write_table(tmp_path, "pages", pages, PAGE_SCHEMA)
    assert_matches_sql(
        archive_round_trip(spark, data_dir), ARCHIVED_RECORDS_SQL, data_dir, "pages"
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        archive_round_trip(spark, sample_dir), ARCHIVED_RECORDS_SQL, sample_dir, "pages"
    )
