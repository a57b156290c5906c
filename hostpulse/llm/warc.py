"""Write web pages as WARC archives and read archives of any size in parallel.

A WARC file has no index, and a payload may contain bytes that look like records, so a task that starts mid-file
cannot identify record boundaries. Each task therefore emits every *candidate* record in its split, along with the
offset of its successor. The real records are those reachable from the start of the file by following successors.
Pointer jumping finds them in a logarithmic number of steps, first within each split and then across splits.

Tasks open files through ``pyarrow.fs``, so the files must be on a mounted file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostpulse.llm.arrays import Batches, split_batches
from hostpulse.llm.tables import salted_join, materialize, text_or_empty
from hostpulse.llm.warc_format import (
    GZIP_MAGIC,
    RECORD_MAGIC,
    SECTION_END,
    Fields,
    format_record,
    read_record,
    next_record_offset,
)
from hostpulse.session import ddl_to_arrow_schema
from hostpulse.storage import list_folder, make_folder, qualify_path

UNREADABLE = "unreadable"
RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, page_id long, refers_to long, url string, "
    "payload_bytes long, payload_digest string, payload binary, fields map<string, string>"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
    + SECTION_END
)
_HTTP_LENGTH = re.compile(rb"\r\ncontent-length: *([0-9]{1,18})", re.IGNORECASE)
_BLOCK_BYTES = 4 << 20
_BLOCK_RECORDS = 2_048


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, not percent-encoded) to a file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def _open(path: str) -> BinaryIO:
    file_system, file_path = _resolve_path(path)
    return io.BufferedReader(file_system.open_input_file(file_path), 1 << 18)


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _format_page_record(
    page: dict[str, Any], date: str, gzip_level: int | None
) -> bytes:
    digest = base64.b32encode(page["sha1"]).decode()
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    return format_record(
        fields,
        _HTTP_HEADER % page["payload_bytes"] + (page["payload"] or b""),
        gzip_level,
    )


def _write_partition(
    batches: Batches, folder: str, date: str, gzip_level: int | None
) -> Batches:
    """Write one archive to a hidden temporary file and rename it, so a retried task overwrites its own output."""
    pages = (
        page
        for batch in split_batches(batches, "payload", _BLOCK_BYTES)
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"part-{TaskContext.get().partitionId():05d}.warc{'' if gzip_level is None else '.gz'}"
    file_system, output_dir = _resolve_path(folder)
    temp_path = f"{output_dir}/_{uuid.uuid4().hex}-{file_name}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for page in chain([first_page], pages):
            file.write(_format_page_record(page, date, gzip_level))
            record_count += 1
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    yield pa.record_batch(
        {"path": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page into a new or empty ``folder``, and return each archive's ``path`` and ``records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest ``page_id`` becomes a response record and the rest become revisit records
    that refer to it. Null ids sort lowest, and rows tied for the largest id are all written as responses.
    A missing URL is written as ``about:blank``. Empty input produces no files.
    """
    spark = pages.sparkSession
    if list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    is_revisit = "original IS NOT NULL AND NOT original.page_id <=> page_id"
    records = salted_join(
        hashed_pages,
        materialize(originals),
        ["content"],
        "copies",
        ["page_id", "url"],
        "left",
    ).selectExpr(
        "page_id",
        "url",
        "unhex(sha1(payload)) AS sha1",
        "length(payload) AS payload_bytes",
        f"if({is_revisit}, original, NULL) AS original",
        f"if({is_revisit}, X'', payload) AS payload",
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        date=date,
        gzip_level=gzip_level,
    )
    return materialize(records.mapInArrow(write_partition, "path string, records long"))


def _find_candidates(batches: Batches) -> Batches:
    """Yield each candidate record's ``offset`` and ``exit``, the offset where its chain leaves the split or breaks."""
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        gzipped = split["path"].endswith(".gz")
        magic = GZIP_MAGIC if gzipped else RECORD_MAGIC
        with _open(split["path"]) as file:
            file.seek(split["start"])
            content = file.read(split["end"] - split["start"] + len(magic) - 1)
            magic_offsets = [
                split["start"] + match.start()
                for match in re.finditer(re.escape(magic), content)
            ]
            links = [
                (start, end)
                for start in magic_offsets
                if (end := next_record_offset(file, start, split["size"], gzipped))
            ]
        offsets, exits = np.array(links, np.int64).reshape(-1, 2).T
        while (in_split := np.isin(exits, offsets)).any():
            exits[in_split] = exits[np.searchsorted(offsets, exits[in_split])]
        yield pa.record_batch(
            {
                "path": pa.repeat(split["path"], len(offsets)),
                "offset": offsets,
                "exit": exits,
            }
        )


def _find_reachable_ranges(candidates: DataFrame, max_splits: int) -> DataFrame:
    """Return the first candidate in each split that is reachable from the start of its file."""
    reachable = candidates.filter("offset = 0")
    if max_splits <= 1:
        return reachable

    def select_exit_offsets(links: DataFrame) -> DataFrame:
        return links.selectExpr("path", "exit AS offset")

    keys = ["path", "offset"]
    entry_points = materialize(
        candidates.join(
            select_exit_offsets(candidates).union(reachable.select(keys)).distinct(),
            keys,
            "semi",
        )
    )
    jumps = entry_points
    for iteration in range((max_splits - 1).bit_length()):
        if iteration:
            next_jumps = jumps.selectExpr("path", "offset AS exit", "exit AS beyond")
            jumps = materialize(
                jumps.join(next_jumps, ["path", "exit"]).selectExpr(
                    *keys, "beyond AS exit"
                )
            )
        jump_targets = select_exit_offsets(jumps.join(reachable.select(keys), keys))
        reachable = materialize(
            reachable.unionByName(entry_points.join(jump_targets, keys))
        )
    return reachable


def _parse_optional_id(fields: Fields, name: str) -> int | None:
    value = fields.get(name, "")
    return (
        int(value)
        if re.fullmatch(r"-?[0-9]{1,19}", value) and -(1 << 63) <= int(value) < 1 << 63
        else None
    )


def _record_to_row(fields: Fields, block: bytes) -> dict[str, Any]:
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(SECTION_END)
    if fields.get("warc-type") == "revisit":
        length_match = _HTTP_LENGTH.search(http_header)
        payload = None
        size = length_match and int(length_match[1])
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_type": fields.get("warc-type"),
        "page_id": _parse_optional_id(fields, "page-id"),
        "refers_to": _parse_optional_id(fields, "refers-to-page-id"),
        "url": fields.get("warc-target-uri"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
        "fields": fields,
    }


def _records_between(path: str, start: int, end: int) -> Iterator[dict[str, Any]]:
    with _open(path) as file:
        file.seek(start)
        while start < end:
            record, next_offset = (
                _record_to_row(*read_record(file, path.endswith(".gz"))),
                file.tell(),
            )
            yield record | {
                "path": path,
                "offset": start,
                "length": next_offset - start,
            }
            start = next_offset


def _read_ranges(batches: Batches, layout: pa.Schema) -> Batches:
    records, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _records_between(
            byte_range["path"], byte_range["offset"], byte_range["exit"]
        ):
            records.append(record)
            buffered_bytes += len(record["payload"] or b"")
            if buffered_bytes >= _BLOCK_BYTES or len(records) >= _BLOCK_RECORDS:
                yield pa.RecordBatch.from_pylist(records, layout)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, layout)


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` files at ``path`` as ``RECORD_SCHEMA`` rows.

    ``payload`` is the raw content block after any HTTP header, and ``payload_digest`` is its base32-encoded SHA-1.
    Revisit records have a null payload and report their declared size and digest. In a corrupt file, everything from
    the first invalid record onward is returned as one ``unreadable`` row. Empty files and folders produce no rows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(path)
    )
    files = materialize(listing.selectExpr("path", "length AS size").filter("size > 0"))
    split_count = F.ceil(F.col("size") / split_bytes)
    num_partitions, max_splits = (
        count or 1
        for count in files.agg(F.sum(split_count), F.max(split_count)).first()
    )
    splits = files.selectExpr(
        "*", f"explode(sequence(0L, size - 1, {split_bytes}L)) AS start"
    )
    splits = splits.withColumn(
        "end", F.least(F.col("start") + split_bytes, "size")
    ).repartition(num_partitions)
    candidates = materialize(
        splits.mapInArrow(_find_candidates, "path string, offset long, exit long")
    )

    ranges = _find_reachable_ranges(candidates, max_splits)
    records = ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, layout=ddl_to_arrow_schema(RECORD_SCHEMA)), RECORD_SCHEMA
    )
    corrupt_records = (
        files.join(
            ranges.groupBy("path").agg(F.max("exit").alias("offset")), "path", "left"
        )
        .fillna({"offset": 0})
        .filter("offset < size")
        .selectExpr(
            "path",
            "offset",
            "size - offset AS length",
            f"'{UNREADABLE}' AS record_type",
        )
    )
    return records.unionByName(corrupt_records, allowMissingColumns=True)
