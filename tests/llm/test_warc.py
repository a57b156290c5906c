"""Tests for WARC archives, covering round trips and synthetic payloads that look like records."""

import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest

from hostpulse.llm.warc import read_warc, write_warc
from hostpulse.llm.warc_format import format_record
from tests.llm.corpus import pages, generate_text

EMBEDDED_RECORD = format_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"inside a payload", None
)


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_write_read_round_trip(spark, folder, gzip_level):
    rows = [
        (1, "http://a.example/ü ber\r\nInjected: x", "<p>same é</p>"),
        (3, "http://a.example/3", "<p>same é</p>"),
        (3, "http://a.example/3", "<p>same é</p>"),
        (None, None, "<p>same é</p>"),
        (4, "", None),
        (5, "http://a.example/5", ""),
        (6, "http://a.example/6", "\r\n\r\n" + EMBEDDED_RECORD.decode() * 300),
        (-(2**63), "http://a.example/" + "x" * 70_000, generate_text(1, 20_000)),
    ]
    written_files = write_warc(
        pages(spark, rows), f"{folder}/a b%20c", gzip_level=gzip_level
    ).collect()
    records = read_warc(spark, f"{folder}/a b%20c", split_bytes=60_000).collect()
    refers_to = {1: 3, None: 3, 4: 5}
    assert sum(file.records for file in written_files) == len(rows)
    payloads = [(n, (html or "").encode()) for n, _, html in rows]
    assert Counter(
        (r.page_id, r.refers_to, r.payload_bytes, r.payload_digest, r.payload)
        for r in records
    ) == Counter(
        (n, refers_to.get(n), len(data), digest(data), None if n in refers_to else data)
        for n, data in payloads
    )
    responses = {
        r.fields["warc-record-id"]: r.page_id
        for r in records
        if r.record_type == "response"
    }
    revisits = [r for r in records if r.record_type == "revisit"]
    assert {
        r.page_id: responses[r.fields["warc-refers-to"]] for r in revisits
    } == refers_to
    assert not any("injected" in record.fields for record in records)


@pytest.mark.parametrize(
    ("name", "gzip_level"), [("nested.warc", None), ("nested.warc.gz", 0)]
)
def test_records_embedded_in_payloads_are_not_parsed(spark, folder, name, gzip_level):
    # The uncompressed embedded records omit their final CRLFs so that they chain into the next real record.
    embedded = (
        (EMBEDDED_RECORD * 9)[:-4]
        if gzip_level is None
        else gzip.compress(EMBEDDED_RECORD) * 9
    )
    records = [
        format_record(
            {"WARC-Type": "resource", "Page-ID": n}, embedded * (n % 3), gzip_level
        )
        for n in range(7)
    ]
    Path(folder, name).write_bytes(b"".join(records))
    actual = read_warc(spark, folder, split_bytes=450).orderBy("offset").collect()
    expected = [
        (n, len(record), embedded * (n % 3)) for n, record in enumerate(records)
    ]
    assert [(r.page_id, r.length, r.payload) for r in actual] == expected


def test_corrupt_records_are_reported_as_unreadable(spark, folder):
    # Deliberately corrupted archives.
    Path(folder, "cut.warc").write_bytes((EMBEDDED_RECORD * 3)[:-9])
    Path(folder, "noise.warc.gz").write_bytes(b"noise" + gzip.compress(EMBEDDED_RECORD))
    Path(folder, "empty.warc").touch()
    actual = {
        (Path(row.path).name, row.offset, row.record_type)
        for row in read_warc(spark, folder).collect()
    }
    assert actual == {
        ("cut.warc", 0, "response"),
        ("cut.warc", len(EMBEDDED_RECORD), "response"),
        ("cut.warc", 2 * len(EMBEDDED_RECORD), "unreadable"),
        ("noise.warc.gz", 0, "unreadable"),
    }


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, folder):
    pages_df = pages(
        spark,
        [(1, "u", "tiny"), (2, "u", "tiny"), (3, "u", "large"), (4, "u", "large")],
        partitions=1,
    )
    [file] = write_warc(pages_df, folder, min_revisit_bytes=5).collect()
    assert (
        gzip.decompress(Path(folder, Path(file.path).name).read_bytes()).count(
            b"WARC-Type: revisit\r\n"
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, folder)


def test_empty_input_produces_no_records(spark, folder):
    assert (
        write_warc(pages(spark, []), folder).collect()
        == []
        == read_warc(spark, folder).collect()
    )
