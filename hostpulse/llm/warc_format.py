"""Serialize and parse WARC 1.1 records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from itertools import islice
from typing import BinaryIO

RECORD_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
SECTION_END = b"\r\n\r\n"

_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INFLATE_STEP_BYTES = 1 << 13
# Far larger than any real header. Without a limit, a crafted payload could make every candidate scan all the others.
_MAX_HEADER_LINES = 256
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD = re.compile(rb"([!#$%&'*+.^`|~\w-]+):(.*)\r\n")

# Header fields keyed by lowercase name.
Fields = dict[str, str]


def format_record(
    fields: Mapping[str, object], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record, omitting ``fields`` that are None. Return a gzip member if ``gzip_level`` is given."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), SECTION_END, block, SECTION_END])
    return (
        record
        if gzip_level is None
        else zlib.compress(record, gzip_level, _GZIP_FORMAT)
    )


def _read_header(file: BinaryIO) -> Fields | None:
    if file.read(len(_VERSION_LINES[0])) not in _VERSION_LINES:
        return None
    fields, name = {}, None
    for line in islice(file, _MAX_HEADER_LINES):
        if line == b"\r\n":
            return (
                fields
                if re.fullmatch(r"[0-9]{1,18}", fields.get("content-length", ""))
                else None
            )
        if match := _FIELD.fullmatch(line):
            name = match[1].decode().lower()
            fields[name] = match[2].strip().decode(errors="replace")
        elif name and line.startswith((b" ", b"\t")):
            fields[name] += " " + line.strip().decode(errors="replace")
        else:
            break
    return None


def _inflate_member(file: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position and advance past it. Return empty bytes if it is invalid."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    parts = []
    try:
        while not decompressor.eof and (chunk := file.read(_INFLATE_STEP_BYTES)):
            parts.append(decompressor.decompress(chunk))
    except zlib.error:
        return b""
    file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return b"".join(parts) if decompressor.eof else b""


def next_record_offset(
    file: BinaryIO, offset: int, file_size: int, gzipped: bool
) -> int | None:
    """Return the next record's offset, or None if no complete, well-formed record starts at ``offset``."""
    file.seek(offset)
    if gzipped:
        record = _inflate_member(file)
        return (
            file.tell()
            if next_record_offset(io.BytesIO(record), 0, len(record), gzipped=False)
            == len(record)
            else None
        )
    fields = _read_header(file)
    if fields is None or file.tell() + int(fields["content-length"]) >= file_size:
        return None
    file.seek(int(fields["content-length"]), io.SEEK_CUR)
    return file.tell() if file.read(len(SECTION_END)) == SECTION_END else None


def read_record(file: BinaryIO, gzipped: bool) -> tuple[Fields, bytes]:
    """Consume the already validated record at the current position and return its header fields and content block."""
    stream = io.BytesIO(_inflate_member(file)) if gzipped else file
    fields = _read_header(stream)
    block = stream.read(int(fields["content-length"]))
    stream.read(len(SECTION_END))
    return fields, block
