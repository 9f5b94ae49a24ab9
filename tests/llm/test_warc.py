"""Tests for the WARC record format, deterministic output and commit protocol."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime

import pytest

from matricula.llm.shards import PendingFile
from matricula.llm.warc import read_warc, write_warc
from matricula.llm.warc_records import Capture, build_page_record, read_pages
from matricula.sources.scratch import create_literal_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_edge_case_rows, generate_text, with_clashing_columns

CAPTURED_AT = datetime(2024, 5, 6, 7, 8, 9)
SMALL_FILE_SETTINGS = {"max_file_bytes": 8_000, "range_bytes": 40_000}


def pages(spark, rows, partitions=3):
    pages_df = create_literal_table(
        spark, rows, "page_id long, url string, html string"
    )
    return with_clashing_columns(pages_df).repartition(partitions)


def make_page_rows():
    rows = [
        (n, f"https://example.org/{n}", f"<p>{generate_text(n % 90, 120)}</p>")
        for n in range(150)
    ]
    # Simulate an attempt to inject a header and a record into the archive.
    rows.append(
        (200, "https://example.org/é x\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n")
    )
    return rows + [
        (page_id, source, text) for page_id, text, _, source in make_edge_case_rows()
    ]


def test_duplicate_payload_is_stored_under_largest_page_id(spark, tmp_path):
    rows = [
        (1, "a", "same"),
        (3, "b", "same"),
        (0, "c", "same"),
        (4, "d", "é"),
        (5, "e", "é"),
    ]
    write_warc(pages(spark, rows), str(tmp_path), CAPTURED_AT, min_revisit_bytes=3)
    records_df = read_warc(spark, str(tmp_path))
    assert_same_rows(
        records_df.select("page_id", "payload_bytes", "record_type", "refers_to"),
        [(0, 4, "revisit", 3), (1, 4, "revisit", 3)]
        + [
            (3, 4, "response", None),
            (4, 2, "response", None),
            (5, 2, "response", None),
        ],
    )


def test_edge_case_pages_round_trip_in_order_with_bounded_file_size(spark, tmp_path):
    rows = make_page_rows()
    manifest = write_warc(
        pages(spark, rows), str(tmp_path), CAPTURED_AT, **SMALL_FILE_SETTINGS
    ).collect()
    records = sorted(
        read_warc(spark, str(tmp_path)).collect(), key=lambda record: record.file
    )

    payloads = {record.record_id: record.payload for record in records}
    restored = [
        (r.page_id, bytes(payloads[r.refers_to_record or r.record_id])) for r in records
    ]
    assert_same_rows(
        restored, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )
    for record, (_, payload) in zip(records, restored):
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), digest)
    assert len(payloads) == len(rows) == sum(entry.n_records for entry in manifest)
    assert sum(r.record_type == "response" for r in records) == len(
        {row[2] or "" for row in rows}
    )
    sort_keys = [(record.page_id is None, record.page_id or 0) for record in records]
    assert sort_keys == sorted(sort_keys) and len(manifest) > 10
    for entry in manifest:
        assert entry.bytes <= 8_000 or entry.n_records == 1
        assert (
            entry.sha256
            == hashlib.sha256((tmp_path / entry.file).read_bytes()).hexdigest()
        )


def test_output_bytes_are_independent_of_row_order_and_partitioning(spark, tmp_path):
    def write_and_read_bytes(dir_name, pages_df):
        write_warc(
            pages_df, str(tmp_path / dir_name), CAPTURED_AT, **SMALL_FILE_SETTINGS
        )
        return {
            path.name: path.read_bytes() for path in (tmp_path / dir_name).glob("*.*")
        }

    first_output = write_and_read_bytes("first", pages(spark, make_page_rows()))
    assert first_output == write_and_read_bytes(
        "second try", pages(spark, make_page_rows()[::-1], partitions=7)
    )


def test_files_are_visible_only_when_listed_in_manifest(spark, tmp_path):
    with pytest.raises(RuntimeError), PendingFile(f"file:{tmp_path}") as pending_file:
        pending_file.write(b"half")
        raise RuntimeError("the task fails")
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with PendingFile(f"file:{tmp_path}") as pending_file:
            pending_file.write(b"left by a run that never finished")
            pending_file.commit("pages-00000-00000", ".warc.gz")
    assert len(list(tmp_path.iterdir())) == 1
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))

    write_warc(pages(spark, [(1, "a", "x")]), str(tmp_path), CAPTURED_AT)
    assert read_warc(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_warc(pages(spark, []), str(tmp_path), CAPTURED_AT)


def test_record_is_single_gzip_member_with_digests_verified_on_read():
    record = build_page_record(
        Capture("key", 7, None), b"hello", "2024-05-06T07:08:09Z", None
    )
    header, _, body = zlib.decompress(record, 31).partition(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert header.endswith(b"Content-Length: %d" % (len(body) - 4))
    assert body.startswith(b"HTTP/1.1 200 OK\r\n") and body.endswith(
        b"\r\n\r\nhello\r\n\r\n"
    )
    # Corrupt the payload to trigger a digest mismatch.
    corrupted_record = gzip.compress(
        gzip.decompress(record).replace(b"hello", b"jello")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_pages(io.BytesIO(corrupted_record)))
    with pytest.raises(ValueError, match="ends inside"):
        list(read_pages(io.BytesIO(record + record[:-1])))


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path), CAPTURED_AT).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
