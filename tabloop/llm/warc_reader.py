"""Read WARC records from ZIP packages (WACZ) without extracting them.

A package holds WARC files as stored (uncompressed) members under ``archive/``, and CDXJ indexes under ``indexes/``.
``index_packages`` parses the indexes into a DataFrame of byte ranges, which can be filtered or joined like
any other. ``read_records`` then fetches only those ranges, distributing a large package across many tasks.

Executors open packages through PyArrow: mounted folders, ``file://``, ``s3://``, ``gs://`` or ``hdfs://``.
"""

import json
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.columns import quoted
from tabloop.llm.batches import map_to_rows, rows_of
from tabloop.llm.zip_directory import (
    GZIP,
    STORED,
    CorruptArchiveError,
    get_data_offset,
    decompress_chunks,
    list_members,
    iter_member_chunks,
)
from tabloop.operators.joins import LookupTable
from tabloop.session import get_shuffle_partitions

INDEX_NAME_PATTERN = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
SPAN_BYTES = 4 * 1024 * 1024
MAX_GAP_BYTES = 64 * 1024

_LOCATION_FIELDS = {
    "package": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
    "url": pa.string(),
}
INDEX_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(["timestamp", "mime", "digest", "error"], pa.string())
)
RECORD_SCHEMA = pa.schema(
    _LOCATION_FIELDS
    | dict.fromkeys(
        ["record_type", "record_id", "refers_to", "page_id", "date", "http_head"],
        pa.string(),
    )
    | {"payload": pa.binary(), "error": pa.string()}
)
# Maps each output column to its source WARC header.
WARC_HEADERS_BY_COLUMN = {
    "url": "warc-target-uri",
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "page_id": "warc-page-id",
    "date": "warc-date",
}


def resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow file system and path."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", location):
        return fs.LocalFileSystem(), local_match[1]
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.wacz"
) -> DataFrame:
    """Recursively list the ``package`` paths under a folder without reading file contents."""
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.selectExpr("path as package")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_entry(line: bytes, warc_ranges: dict[str, range]) -> dict:
    try:
        _, timestamp, json_block = line.decode().split(" ", 2)
        fields = json.loads(json_block)
        name = str(fields["filename"])
        offset = int(fields["offset"])
        length = int(fields["length"])
    except (ValueError, KeyError, TypeError):
        return {"error": "unreadable index line"}
    entry = {
        key: fields[key]
        for key in ("url", "mime", "digest")
        if isinstance(fields.get(key), str)
    }
    if name not in warc_ranges:
        return entry | {"error": f"{name} is absent or not stored as it is"}
    if offset < 0 or length <= 0 or offset + length > len(warc_ranges[name]):
        return entry | {"error": f"the record lies outside {name}"}
    return entry | {
        "timestamp": timestamp,
        "offset": warc_ranges[name].start + offset,
        "length": length,
    }


def _read_package_index(file: pa.NativeFile) -> Iterator[dict]:
    members = list(list_members(file))
    warc_ranges = {}
    for member in members:
        if (
            member.name.startswith("archive/")
            and member.method == STORED
            and not member.is_encrypted
        ):
            start = get_data_offset(file, member)
            warc_ranges[member.name.removeprefix("archive/")] = range(
                start, min(start + member.stored_size, file.size())
            )
    index_members = [
        member for member in members if INDEX_NAME_PATTERN.fullmatch(member.name)
    ]
    if not index_members:
        raise CorruptArchiveError("no CDXJ index")
    for member in index_members:
        chunks = iter_member_chunks(file, member)
        for line in _iter_lines(
            decompress_chunks(chunks, GZIP) if member.name.endswith(".gz") else chunks
        ):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_entry(line, warc_ranges)


def _iter_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for row in rows_of(batches):
        filesystem, path = resolve_path(row["package"])
        with filesystem.open_input_file(path) as file:
            try:
                yield from (row | entry for entry in _read_package_index(file))
            except CorruptArchiveError as error:
                yield row | {"error": str(error)}


def index_packages(packages: DataFrame, path_col: str = "package") -> DataFrame:
    """Return one ``INDEX_SCHEMA`` row per indexed record, with ``offset`` relative to the start of the package.

    A corrupt package or index line yields a row with an ``error`` and no offset. I/O errors fail the
    task so that Spark retries it. Paths are deduplicated; null paths and other columns are ignored.
    """
    paths = packages.select(F.col(quoted(path_col)).alias("package")).dropna()
    paths = paths.repartition(
        get_shuffle_partitions(packages.sparkSession), "package"
    ).distinct()
    return map_to_rows(paths, _iter_index_rows, INDEX_SCHEMA)


def parse_record(data: bytes) -> dict:
    """Parse a plain or gzipped WARC record into columns. The payload is the raw content after any HTTP headers."""
    if data.startswith(b"\x1f\x8b"):
        data = b"".join(decompress_chunks([data], GZIP))
    header_block, _, body = data.partition(b"\r\n\r\n")
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_block.decode(errors="replace")
    ).split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(body)
    ):
        raise CorruptArchiveError("not a whole WARC record")
    record = {
        column: headers.get(name) for column, name in WARC_HEADERS_BY_COLUMN.items()
    } | {"payload": body[: int(content_length)]}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, record["payload"] = record["payload"].partition(b"\r\n\r\n")
        record["http_head"] = http_head.decode("latin-1")
    return record


def _coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group sorted entries into spans of nearby byte ranges that can be fetched in a single request."""
    span, stop = [], 0
    for entry in entries:
        if span and entry["offset"] > min(
            stop + MAX_GAP_BYTES, span[0]["offset"] + SPAN_BYTES
        ):
            yield span
            span = []
        span.append(entry)
        stop = entry["offset"] + entry["length"]
    if span:
        yield span


def _read_span_records(file: pa.NativeFile, span: list[dict]) -> Iterator[dict]:
    start = span[0]["offset"]
    data = file.read_at(
        max(entry["offset"] + entry["length"] for entry in span) - start, start
    )
    for entry in span:
        relative_offset = entry["offset"] - start
        try:
            yield entry | parse_record(
                data[relative_offset : relative_offset + entry["length"]]
            )
        except CorruptArchiveError as error:
            yield entry | {"error": str(error)}


def _iter_record_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for (package, error), entries in groupby(
        rows_of(batches), itemgetter("package", "error")
    ):
        if error:
            yield from entries
            continue
        filesystem, path = resolve_path(package)
        with filesystem.open_input_file(path) as file:
            for span in _coalesce_ranges(entries):
                yield from _read_span_records(file, span)


def read_records(index: DataFrame) -> DataFrame:
    """Return one ``RECORD_SCHEMA`` row per index row, including duplicates. Only the index is shuffled.

    A corrupt record yields a row with an ``error`` and no payload, and index errors are propagated. Revisit
    records have an empty payload; see ``resolve_revisits``. An empty index returns an empty DataFrame.
    """
    entries = index.select(*_LOCATION_FIELDS, "error")
    partitioned_df = entries.repartition(
        get_shuffle_partitions(index.sparkSession),
        "package",
        F.expr(f"offset div {SPAN_BYTES}"),
    )
    return map_to_rows(
        partitioned_df.sortWithinPartitions("package", "offset"),
        _iter_record_rows,
        RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record each revisit refers to, or null if it is missing.

    ``records`` is scanned more than once, so materialize it first. A record can have any number of revisits.
    """
    referenced_ids = records.selectExpr("refers_to as record_id").distinct()
    originals = records.join(referenced_ids, "record_id", "left_semi").groupBy(
        "record_id"
    )
    originals = originals.agg(F.first(F.struct(*map(quoted, columns)))).toDF(
        "refers_to", "original"
    )
    return LookupTable.of(originals).join(records.drop("original"), ["refers_to"])
