"""Tests for lossless WARC round trips and capture assembly across files. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from random import Random

import pytest

from closebook.llm.warc import (
    assemble_captures,
    read_records,
    resolve_revisits,
    write_archives,
)
from closebook.llm.warc_format import GzipMemberReader
from closebook.scaling.scratch import materialize
from tests.llm.corpus import create_documents_df
from tests.support.tables import sort_rows, collect_sorted_rows

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
RECORD_LIKE_CONTENT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\n\nđ\x00"


def make_warc_record(record_type, record_id, *concurrent_to, block=b""):
    link_headers = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{link_headers}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_all_pages(spark, tmp_path):
    rows = [
        (1, "https://example.org/a?b=c#d", "<p>same</p>"),
        (3, "https://example.org/đ x\r\nWARC-Type: forged", "<p>same</p>"),
        (None, None, "<p>same</p>"),
        *[
            (4, "", None),
            (5, "no scheme", ""),
            (6, "http://example.org", RECORD_LIKE_CONTENT),
        ],
        *[
            (7, "http://example.org/long", "<b>long</b>" * 900_000),
            *[(8, "http://example.org/8", "twice")] * 2,
        ],
    ]
    archive_dir = str(tmp_path / "my 100% crawl")
    manifest = write_archives(
        create_documents_df(spark, rows, PAGE_SCHEMA), archive_dir, min_revisit_bytes=1
    )
    assert sum(
        capture_count for _, capture_count in collect_sorted_rows(manifest)
    ) == len(rows)

    def get_page_id(capture):
        return int(capture.metadata[0].fields.get("page-id", 0)) or None

    actual, record_types = [], []
    for capture in resolve_revisits(
        assemble_captures(materialize(read_records(spark, archive_dir)))
    ).collect():
        response = (capture.original or capture).response
        assert (
            response.payload_digest
            == base64.b32encode(hashlib.sha1(response.payload).digest()).decode()
        )
        assert [request.http_head[:5] for request in capture.requests] == ["GET /"]
        actual.append((get_page_id(capture), response.payload.decode()))
        record_types.append(
            (
                get_page_id(capture),
                capture.response.record_type,
                capture.original and get_page_id(capture.original),
            )
        )
    assert sort_rows(actual) == sort_rows((row[0], row[2] or "") for row in rows)
    assert sort_rows(
        entry for entry in record_types if entry[1:] != ("response", None)
    ) == [
        (None, "revisit", 3),
        (1, "revisit", 3),
        (8, "revisit", 8),
    ]

    first_member = zlib.decompressobj(31).decompress(
        next((tmp_path / "my 100% crawl").glob("*.warc.gz")).read_bytes()
    )
    assert (
        first_member.startswith(b"WARC/1.1\r\nWARC-Type: request\r\n")
        and first_member.count(b"WARC/1.1") == 1
    )
    with pytest.raises(FileExistsError):
        write_archives(create_documents_df(spark, rows, PAGE_SCHEMA), archive_dir)


def test_assembles_captures_across_files_and_reports_corruption(spark, tmp_path):
    # The first two files are valid; the rest are intentionally corrupt.
    files = {
        "one.warc": make_warc_record("warcinfo", "info")
        + make_warc_record("response", "A", "a1")
        + make_warc_record("request", "b1", "B") * 2,
        "two.warc.gz": gzip.compress(
            make_warc_record("request", "a1")
            + make_warc_record("metadata", "a2", "a1")
            + make_warc_record("revisit", "B")
        ),
        "cut.warc": make_warc_record("metadata", "b2", "B", "b1")
        + make_warc_record("response", "C", block=b"0123456789")[:-9],
        "cut.warc.gz": gzip.compress(make_warc_record("request", "lost", "C"))
        + gzip.compress(make_warc_record("request", "x"))[:20],
        "notes.txt": b"no archive",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = materialize(read_records(spark, str(tmp_path)))
    corrupt_files = collect_sorted_rows(
        records.filter("error IS NOT NULL").selectExpr(
            "substring_index(archive, '/', -1)"
        )
    )
    assert corrupt_files == [("cut.warc",), ("cut.warc.gz",), ("notes.txt",)]
    select_exprs = (
        "capture_id",
        "response.record_type",
        "requests.record_id AS requests",
        "metadata.record_id AS metadata",
    )
    assert collect_sorted_rows(
        assemble_captures(records).selectExpr(*select_exprs)
    ) == [
        ("<A>", "response", ["<a1>"], ["<a2>"]),
        ("<B>", "revisit", ["<b1>"], ["<b2>"]),
        ("<lost>", None, ["<lost>"], []),
    ]


def test_links_resolve_transitively_even_with_missing_response(spark, tmp_path):
    metadata_ids = [f"m{index:02}" for index in range(12)]
    chain = [
        make_warc_record("metadata", record_id, previous_id)
        for previous_id, record_id in zip(["a", *metadata_ids], metadata_ids)
    ]
    orphans = [
        make_warc_record("request", "r", "gone"),
        make_warc_record("metadata", "s", "gone"),
        make_warc_record("request", "alone"),
    ]
    (tmp_path / "one.warc").write_bytes(
        b"".join([*chain[::2], *orphans, make_warc_record("request", "a", "A")])
    )
    (tmp_path / "two.warc").write_bytes(
        b"".join([*chain[1::2], chain[-1], make_warc_record("response", "A")])
    )
    captures = assemble_captures(materialize(read_records(spark, str(tmp_path))))
    assert collect_sorted_rows(
        captures.selectExpr(
            "capture_id", "requests.record_id AS asked", "metadata.record_id AS noted"
        )
    ) == [
        ("<A>", ["<a>"], [f"<{record_id}>" for record_id in metadata_ids]),
        ("<alone>", ["<alone>"], []),
        ("<r>", ["<r>"], ["<s>"]),
    ]


def test_reads_concatenated_gzip_members_of_varying_sizes():
    rng = Random(0)
    chunks = [
        rng.randbytes(rng.choice([0, 1, 900, 8170, 50_000])) * rng.choice([1, 30])
        for _ in range(60)
    ]
    stream = io.BytesIO(b"".join(gzip.compress(chunk, 1) for chunk in chunks))
    assert io.BufferedReader(GzipMemberReader(stream)).read() == b"".join(chunks)


def test_empty_input_produces_no_archives_or_captures(spark, tmp_path):
    assert write_archives(
        create_documents_df(spark, [], PAGE_SCHEMA), str(tmp_path / "new")
    ).isEmpty()
    assert assemble_captures(read_records(spark, str(tmp_path / "new"))).isEmpty()
