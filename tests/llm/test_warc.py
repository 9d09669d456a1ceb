"""Tests that normalised WARC files preserve content, with one gzip member per record at its sidecar index offset."""

import gzip
import json
import random

import pytest
from pyspark.sql import functions as F

from remitlake.llm import queries, queries_sql, warc
from tests.llm.corpus import assert_equals_sql, table

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, block: bytes, extra_headers: bytes = b"") -> bytes:
    header = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:%d>\r\n"
        % record_id
    )
    return (
        header
        + extra_headers
        + b"content-length: %d\r\n\r\n" % len(block)
        + block
        + b"\r\n\r\n"
    )


def test_normalise_makes_archives_seekable_and_reports_corrupt_files(spark, tmp_path):
    blocks = [
        b"",
        make_warc_record(9, b"a record within a record"),
        random.Random(0).randbytes(3_000_000),
        b"last",
    ]
    records = [
        make_warc_record(i, block, b"X-Note: folded\r\n over lines\r\n")
        for i, block in enumerate(blocks)
    ]
    stream = b"".join(records)
    # The last four files are deliberately corrupt.
    contents = {
        "whole file": gzip.compress(stream, 1),
        "empty": gzip.compress(b""),
        "cut-stream": gzip.compress(stream, 1)[:-5000],
        "cut-record": gzip.compress(stream[:-7], 1),
        "not-warc": gzip.compress(b"<html>"),
        "not-gzip": stream[:50],
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    paths = [(f"file://{tmp_path}/{name}",) for name in contents]
    output_dir = tmp_path / "normalised"

    results = warc.normalise(
        table(spark, [*paths, paths[0], (None,)], "path string"), str(output_dir)
    ).collect()
    valid_archives = {
        row.source.rpartition("/")[2]: row for row in results if row.error is None
    }
    assert len(results) == 6 and {
        name: row.records for name, row in valid_archives.items()
    } == {"whole file": 4, "empty": 0}
    assert len(list(output_dir.iterdir())) == 4

    archive = (output_dir / valid_archives["whole file"].file).read_bytes()
    index_entries = map(
        json.loads,
        (output_dir / f"{valid_archives['whole file'].file}.index.jsonl")
        .read_text()
        .splitlines(),
    )
    assert gzip.decompress(archive) == stream
    assert [
        gzip.decompress(archive[entry["offset"] :][: entry["length"]])
        for entry in index_entries
    ] == records

    filtered_index_df = warc.read_index(spark, str(output_dir)).filter(
        "record_id != 'urn:test:2'"
    )
    actual = (
        warc.read_records(filtered_index_df).select("record_id", "payload").collect()
    )
    assert sorted(actual) == [(f"urn:test:{i}", blocks[i]) for i in (0, 1, 3)]


def test_extracts_http_payload_regardless_of_header_line_endings(spark, tmp_path):
    payload = b"one\r\n\r\ntwo\n\nthree"
    content_type_header = b"Content-Type: application/http; msgtype=response\r\n"
    blocks = [
        b"HTTP/1.0 200 OK" + separator + payload
        for separator in (b"\r\n\r\n", b"\n\n", b"\n\r\n")
    ] + [b"HTTP/1.0 204\r\n"]
    stream = b"".join(
        make_warc_record(i, block, content_type_header)
        for i, block in enumerate(blocks)
    )
    (tmp_path / "crawl").write_bytes(gzip.compress(stream))
    warc.normalise(
        table(spark, [(f"{tmp_path}/crawl",)], "path string"), f"{tmp_path}/normalised"
    )
    actual = (
        warc.read_records(warc.read_index(spark, f"{tmp_path}/normalised"))
        .orderBy("record_id")
        .collect()
    )
    assert [row.payload for row in actual] == [payload, payload, payload, b""]


def test_normalise_reports_missing_archive(spark, tmp_path):
    (result,) = warc.normalise(
        table(spark, [(f"{tmp_path}/gone",)], "path string"), f"{tmp_path}/new"
    ).collect()
    assert (result.file, result.records) == (None, 0) and "gone" in result.error


@pytest.mark.parametrize("filled", [True, False])
def test_edge_case_pages_round_trip_with_revisit_records(spark, tmp_path, filled):
    html_bodies = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        "é" * 50,
        "\r\n\r\nWARC/1.1\r\n" * 9,
        "long " * 600_000,
    ]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: forged",
        "https://ü.example/a b",
    ] * 3
    rows = [
        (4 - i, url, html) for i, (url, html) in enumerate(zip(urls, html_bodies))
    ] * filled
    table(spark, rows, PAGES_SCHEMA).withColumn("payload", F.lit(1)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_equals_sql(
        queries.warc_round_trip(spark, str(tmp_path)),
        queries_sql.ARCHIVED_PAGES,
        tmp_path,
        "pages",
    )


def test_write_pages_deduplicates_by_id_and_drops_null_ids(spark, tmp_path):
    rows = [
        (1, "u", "second"),
        (1, "u", "first"),
        (1, "u", "first"),
        (None, "u", "no id"),
    ]
    (archive,) = warc.write_pages(
        table(spark, rows, PAGES_SCHEMA), str(tmp_path)
    ).collect()
    assert archive.records == 1
    assert gzip.decompress(next(tmp_path.glob("*.warc.gz")).read_bytes()).endswith(
        b"\r\n\r\nfirst\r\n\r\n"
    )


def test_query_matches_sql_on_full_table(spark, extracts_folder):
    archived_df = queries.warc_round_trip(spark, extracts_folder)
    assert_equals_sql(archived_df, queries_sql.ARCHIVED_PAGES, extracts_folder, "pages")
