"""List and read ZIP members using range reads, with ZIP64 support for large files and many members."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

# Signatures and struct layouts of the ZIP records; unused fields are skipped.
END_OF_CENTRAL_DIR = b"PK\x05\x06", "<10xHIIH"
ZIP64_LOCATOR = b"PK\x06\x07", "<8xQ4x"
ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", "<32xQQQ"
CENTRAL_ENTRY = b"PK\x01\x02", "<8xHH8xIIHHH8xI"
LOCAL_HEADER = b"PK\x03\x04", "<26xHH"
ZIP64_EXTRA_ID = 1
SEE_ZIP64 = 0xFFFFFFFF
MAX_COMMENT = 0xFFFF
ENCRYPTED_FLAG, UTF8_FLAG = 0x1, 0x800
STORED, DEFLATED = 0, 8
RAW_DEFLATE, GZIP = -15, 31

READ_BYTES = 1024 * 1024


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed. Unlike an I/O error, this is not retryable."""


class ZipMember(NamedTuple):
    name: str
    method: int
    stored_size: int
    header_offset: int
    is_encrypted: bool


def _size(record: tuple[bytes, str]) -> int:
    return struct.calcsize(record[1])


def _unpack_fields(
    record: tuple[bytes, str], data: bytes, offset: int = 0
) -> tuple[int, ...]:
    signature, layout = record
    if not data.startswith(signature, offset) or len(data) < offset + _size(record):
        raise CorruptArchiveError(f"expected a ZIP record {signature!r}")
    return struct.unpack_from(layout, data, offset)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    if min(offset, length) < 0 or offset + length > file.size():
        raise CorruptArchiveError(f"{length} bytes at {offset} lie outside the file")
    return file.read_at(length, offset)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(
        file.size(), _size(ZIP64_LOCATOR) + _size(END_OF_CENTRAL_DIR) + MAX_COMMENT
    )
    tail = read_range(file, file.size() - tail_size, tail_size)
    # The archive comment may also contain the signature. The real record is the one whose comment ends at EOF.
    pos = max(len(tail) - _size(END_OF_CENTRAL_DIR) + len(END_OF_CENTRAL_DIR[0]), 0)
    while (pos := tail.rfind(END_OF_CENTRAL_DIR[0], 0, pos)) >= 0:
        *directory_info, comment_size = _unpack_fields(END_OF_CENTRAL_DIR, tail, pos)
        if pos + _size(END_OF_CENTRAL_DIR) + comment_size == len(tail):
            locator_pos = pos - _size(ZIP64_LOCATOR)
            if locator_pos < 0 or not tail.startswith(ZIP64_LOCATOR[0], locator_pos):
                return tuple(directory_info)
            [offset] = _unpack_fields(ZIP64_LOCATOR, tail, locator_pos)
            return _unpack_fields(
                ZIP64_END_OF_CENTRAL_DIR,
                read_range(file, offset, _size(ZIP64_END_OF_CENTRAL_DIR)),
            )
    raise CorruptArchiveError("no end of a central directory")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Return the file size, stored size and header offset, reading overflowed values from the ZIP64 extra field."""
    n_overflowed = values.count(SEE_ZIP64)
    while n_overflowed and len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        field = extra[4 : 4 + size]
        extra = extra[4 + size :]
        if field_id == ZIP64_EXTRA_ID and len(field) >= 8 * n_overflowed:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", field))
            return [
                next(zip64_values) if value == SEE_ZIP64 else value for value in values
            ]
    return values


def list_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the entries of the central directory."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(n_entries):
        (
            flags,
            method,
            stored_size,
            file_size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_fields(CENTRAL_ENTRY, directory, pos)
        pos += _size(CENTRAL_ENTRY)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & UTF8_FLAG else "cp437", "replace"
        )
        _, stored_size, header_offset = _apply_zip64_extra(
            [file_size, stored_size, header_offset],
            directory[pos + name_len : pos + name_len + extra_len],
        )
        yield ZipMember(
            name, method, stored_size, header_offset, bool(flags & ENCRYPTED_FLAG)
        )
        pos += name_len + extra_len + comment_len


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Where a member's bytes start. Its local header may differ in length from its central entry."""
    name_len, extra_len = _unpack_fields(
        LOCAL_HEADER, read_range(file, member.header_offset, _size(LOCAL_HEADER))
    )
    return member.header_offset + _size(LOCAL_HEADER) + name_len + extra_len


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated ``RAW_DEFLATE`` or ``GZIP`` streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            try:
                yield decompressor.decompress(chunk, READ_BYTES)
            except zlib.error as error:
                raise CorruptArchiveError(str(error)) from error
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise CorruptArchiveError("compressed data are cut short")


def iter_member_chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the content of a stored or deflated member in chunks."""
    if member.is_encrypted or member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} is encrypted or compressed by an unknown method"
        )
    start = get_data_offset(file, member)
    stop = start + member.stored_size
    chunks = (
        read_range(file, offset, min(READ_BYTES, stop - offset))
        for offset in range(start, stop, READ_BYTES)
    )
    return chunks if member.method == STORED else decompress_chunks(chunks, RAW_DEFLATE)
