"""Archive web pages as ZIP packages (WACZ) of WARC records, deduplicating identical payloads."""

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import map_to_rows, rows_of, text_or_empty
from tabloop.llm.warc_reader import resolve_path
from tabloop.llm.zip_directory import GZIP, READ_BYTES
from tabloop.operators.frames import checkpoint_as_table
from tabloop.operators.joins import LookupTable

# WARC 1.1 profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
WARC_NAME = "data.warc.gz"
INDEX_PATH = "indexes/index.cdxj"
PACKAGE_SCHEMA = pa.schema({"package": pa.string(), "n_records": pa.int64()})


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``, the page with the largest ID among those sharing a payload of at least ``min_revisit_bytes``."""
    pages = pages.withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    ).where("n > 1")
    return LookupTable.of(duplicates.drop("n")).join(pages, ["content"]).drop("content")


def _escape_header_value(value: object) -> str:
    return re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), str(value))


def _record_id_and_uri(page: dict, digest: str) -> tuple[str, str]:
    """Return a page's WARC record ID and target URI."""
    url = _escape_header_value(page["url"] or "about:blank")
    record_uuid = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {page['page_id']} {digest}")
    return f"<{record_uuid.urn}>", url


def _to_surt_key(url: str) -> str:
    """Convert a URL to a SURT key, reversing the host so that pages from the same site sort together."""
    host, path = re.match(r"(?:[^:/?#]+://)?([^/?#]*)([^#]*)", url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path or '/'}".lstrip("!")


def _record(page: dict, date: str) -> tuple[bytes, dict]:
    """Return a page's serialized WARC record and its index entry."""
    payload = page["payload"]
    original = page["original"]
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    record_id, url = _record_id_and_uri(page, digest)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["page_id"] is not None:
        headers["WARC-Page-ID"] = _escape_header_value(page["page_id"])
    if is_revisit:
        headers["WARC-Refers-To"], headers["WARC-Refers-To-Target-URI"] = (
            _record_id_and_uri(original, digest)
        )
        headers |= {"WARC-Refers-To-Date": date, "WARC-Profile": REVISIT_PROFILE}
    header_block = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    entry = {
        "url": url,
        "mime": "warc/revisit" if is_revisit else "text/html",
        "status": 200,
        "digest": digest,
    }
    return f"WARC/1.1\r\n{header_block}\r\n".encode() + block + b"\r\n\r\n", entry


def _build_resource_entry(path: str, size: int, sha256: str) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "bytes": size,
        "hash": f"sha256:{sha256}",
    }


def _fill_package(
    package: zipfile.ZipFile,
    pages: Iterator[dict],
    date: str,
    max_bytes: int,
    gzip_level: int,
) -> int:
    """Write pages until the WARC file reaches ``max_bytes``, and return the number of records written."""
    index_lines = []
    size = 0
    checksum = hashlib.sha256()
    timestamp = re.sub(r"\D", "", date)
    with package.open(f"archive/{WARC_NAME}", "w", force_zip64=True) as warc:
        for page in pages:
            record, entry = _record(page, date)
            record = zlib.compress(record, gzip_level, GZIP)
            entry |= {"filename": WARC_NAME, "offset": size, "length": len(record)}
            index_lines.append(
                f"{_to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n".encode()
            )
            warc.write(record)
            checksum.update(record)
            size += len(record)
            if size >= max_bytes:
                break
    index = b"".join(sorted(index_lines))
    package.writestr(INDEX_PATH, index, zipfile.ZIP_DEFLATED, gzip_level)
    resources = [
        _build_resource_entry(f"archive/{WARC_NAME}", size, checksum.hexdigest()),
        _build_resource_entry(
            INDEX_PATH, len(index), hashlib.sha256(index).hexdigest()
        ),
    ]
    manifest = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(manifest))
    return len(index_lines)


def write_packages(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    package_bytes: int = 128 * 1024 * 1024,
    gzip_level: int = 1,
) -> DataFrame:
    """Write one WARC record per page to ``folder`` and return one ``PACKAGE_SCHEMA`` row per package.

    Among pages with an identical payload of at least ``min_revisit_bytes``, the one with the largest ID is written
    as a response and the others as revisits of it. ``folder`` must be shared by all executors. Each task attempt
    writes its own files and only successful tasks are listed, so rely on the returned list: after an executor
    failure the folder may contain orphaned files.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. A null ID is omitted from its record and sorts lowest. Duplicate rows produce duplicate
    records. Payloads are never truncated, other columns are ignored, and empty input produces no packages.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        remaining = rows_of(batches)
        for first_page in remaining:
            location = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            filesystem, path = resolve_path(location)
            filesystem.create_dir(path.rpartition("/")[0])
            with filesystem.open_output_stream(
                path, None, READ_BYTES
            ) as file, zipfile.ZipFile(file, "w") as package:
                n_records = _fill_package(
                    package,
                    chain([first_page], remaining),
                    date,
                    package_bytes,
                    gzip_level,
                )
            yield {"package": location, "n_records": n_records}

    pages = pages.select(
        F.col(quoted(id_col)).alias("page_id"),
        F.make_valid_utf8(text_or_empty(url_col)).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    return checkpoint_as_table(
        map_to_rows(
            _with_originals(pages, min_revisit_bytes), write_partition, PACKAGE_SCHEMA
        )
    )
