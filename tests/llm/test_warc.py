"""WARC reader and writer tests. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest

from tabloop.llm import warc_reader, zip_directory
from tabloop.llm.warc_reader import (
    index_packages,
    list_packages,
    read_records,
    resolve_revisits,
)
from tabloop.llm.warc_writer import write_packages
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import frame, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(url, body):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n {url}\r\nContent-Length: {len(body)}\r\n\r\n"
    return header.encode() + body + b"\r\n\r\n"


def make_index_line(filename, offset, length):
    return f"key 20250301 {json.dumps({'filename': filename, 'offset': str(offset), 'length': length})}\n".encode()


@pytest.mark.parametrize("is_zip64", [False, True])
def test_reads_central_directory_written_by_zipfile(monkeypatch, is_zip64):
    contents = {
        "archive/été.warc": b"stored " * 99,
        "empty": b"",
        "indexes/big": bytes(3_000_000),
    }
    if is_zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06" + bytes(30)
        for name, content in contents.items():
            package.writestr(
                name,
                content,
                zipfile.ZIP_DEFLATED if "big" in name else zipfile.ZIP_STORED,
            )
    assert (b"PK\x06\x06" in buffer.getvalue()) == is_zip64
    file = pa.BufferReader(buffer.getvalue())
    actual = {
        m.name: b"".join(zip_directory.iter_member_chunks(file, m))
        for m in zip_directory.list_members(file)
    }
    assert actual == contents


def test_payloads_round_trip_and_duplicates_become_revisits_of_max_page_id(
    spark, tmp_path
):
    payloads = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        "long é " * 400_000,
        *["same"] * 6,
    ]
    rows = [
        (n, f"http://example.com/{n} \r\nWARC-Type: x", html)
        for n, html in enumerate(payloads)
    ]
    rows += [rows[-1], (None, None, "same"), (99, "!", "alone")]
    pages_df = with_conflicting_columns(
        frame(spark, rows, PAGES_SCHEMA), "payload", "original", "content"
    ).coalesce(1)
    packages_df = write_packages(
        pages_df, f"file://{tmp_path}/with space", package_bytes=1_500
    )
    assert packages_df.count() > 2
    records = resolve_revisits(
        read_records(index_packages(packages_df)).checkpoint(), ["page_id", "payload"]
    ).collect()
    actual = [
        (
            r.page_id,
            (r.original or r).payload,
            r.original and r.original.page_id,
            r.error,
        )
        for r in records
    ]

    max_id_by_html = {
        html or "": page_id for page_id, _, html in rows if page_id is not None
    }
    original_ids = (
        (
            None
            if max_id_by_html[html or ""] == page_id
            else str(max_id_by_html[html or ""])
        )
        for page_id, _, html in rows
    )
    expected = [
        (
            None if page_id is None else str(page_id),
            (html or "").encode(),
            original_id,
            None,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {(r.record_type, r.payload) for r in records if r.original} == {
        ("revisit", b"")
    }


def test_package_is_readable_by_stdlib_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages_df = frame(
        spark,
        [(1, "http://b.example.com/", "tiny"), (2, "http://a.example.com/", "tiny")],
        PAGES_SCHEMA,
    )
    [[path, n_records]] = write_packages(
        pages_df.coalesce(1), str(tmp_path), min_revisit_bytes=5
    ).collect()
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert (
            gzip.decompress(package.read("archive/data.warc.gz")).count(
                b"WARC-Type: response"
            )
            == n_records
            == 2
        )
        assert package.read("indexes/index.cdxj").startswith(b"com,example,a)/ ")
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
            )
    filtered_index_df = index_packages(list_packages(spark, str(tmp_path))).where(
        "url like '%//b.%'"
    )
    assert collect_sorted_tuples(
        read_records(filtered_index_df), "page_id", "payload"
    ) == [("1", b"tiny")]


def test_reads_third_party_layouts_and_reports_corruption_per_row(spark, tmp_path):
    plain = make_resource_record("urn:a", b"first")
    gzipped = gzip.compress(make_resource_record("urn:b", b"second"))
    with zipfile.ZipFile(tmp_path / "foreign.wacz", "w") as package:
        package.writestr("archive/a.warc", plain)
        package.writestr("archive/b.warc.gz", gzipped)
        package.writestr("archive/c.warc", plain, zipfile.ZIP_DEFLATED)
        index_blocks = [
            b"!meta\n" + make_index_line("a.warc", 0, len(plain)),
            make_index_line("b.warc.gz", 0, len(gzipped)),
        ]
        package.writestr(
            "indexes/good.cdx.gz", b"".join(map(gzip.compress, index_blocks))
        )
        invalid_lines = [
            make_index_line("c.warc", 0, 9),
            make_index_line("a.warc", 5, 999),
            make_index_line("b.warc.gz", 0, 30),
            b"junk",
        ]
        package.writestr("indexes/bad.cdxj", b"".join(invalid_lines))
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "foreign.wacz").read_bytes()[:-9])
    records_df = read_records(index_packages(list_packages(spark, str(tmp_path))))
    assert collect_sorted_tuples(records_df, "error", "url", "payload") == [
        (None, "urn:a", b"first"),
        (None, "urn:b", b"second"),
        ("c.warc is absent or not stored as it is", None, None),
        ("compressed data are cut short", None, None),
        ("no end of a central directory", None, None),
        ("the record lies outside a.warc", None, None),
        ("unreadable index line", None, None),
    ]


def test_coalesces_only_nearby_byte_ranges():
    offsets = [0, 100, 200 + warc_reader.MAX_GAP_BYTES, 10**9]
    spans = warc_reader._coalesce_ranges(
        {"offset": offset, "length": 100} for offset in offsets
    )
    assert list(map(len, spans)) == [3, 1]


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_packages(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        read_records(index_packages(packages_df)).collect()
        == list(tmp_path.iterdir())
        == []
    )
