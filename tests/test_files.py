"""Tests for exports, external log files and uploads. All malformed file contents are synthetic."""

import gzip
import json
import math
from pathlib import Path

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from hostpulse.plans.archive import export_log_table
from hostpulse.schemas import LOG_SCHEMA
from hostpulse.sources.files import (
    FORMATS,
    read_folder,
    read_logs,
    summarize_log_files,
    write_folder,
)
from hostpulse.sources.uploads import (
    parse_file_records,
    parse_records_with_batch_id,
    get_rejected_files,
)
from tests import support
from tests.support import assert_same_rows, timestamp_at, column, make_df, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '""',
    '"',
    "a,b",
    "a\r\nb\n",
    "\r",
    "\\",
    '\\"',
    "#a",
    "null",
    " узел ",
    "\0",
    "\ufeff",
]


@settings(
    max_examples=2,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.text(), st.floats(allow_nan=False, allow_infinity=False)),
        min_size=40,
    )
)
@example([(text, 0.1 + 0.2) for text in EDGE_CASE_TEXTS])
def test_export_round_trip_is_lossless(spark, tmp_path_factory, pairs):
    rows = [
        {
            "row_id": n,
            "source": text,
            "cpu_usage": x,
            "log_timestamp": timestamp_at(n / 7),
        }
        for n, (text, x) in enumerate(pairs)
    ]
    logs_df = make_df(spark, "metric_logs", rows)
    folder = tmp_path_factory.mktemp("export")
    for fmt in FORMATS:
        write_folder(logs_df.coalesce(2), f"{folder}/{fmt}", fmt.upper())
        assert records(
            read_folder(spark, f"{folder}/{fmt}", fmt, LOG_SCHEMA).orderBy("row_id")
        ) == records(logs_df)


def test_gzip_archive_export_overwrites_uncompressed_export(spark, tmp_path):
    rows = [
        {"row_id": n, "source": text, "log_timestamp": timestamp_at(n / 7)}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    data_dir = support.write_tables(tmp_path, metric_logs=rows)
    export_dir = tmp_path / "exported"
    export_log_table(spark, data_dir, str(export_dir), gzip=False)
    uncompressed = {
        fmt: [file.read_bytes() for file in sorted(export_dir.rglob(f"*.{fmt}"))]
        for fmt in ("csv", "json")
    }
    result_df = export_log_table(spark, data_dir, str(export_dir)).select(
        "file_format", *rows[0]
    )
    assert_same_rows(
        result_df, [{"file_format": fmt, **row} for fmt in FORMATS for row in rows]
    )
    for fmt, contents in uncompressed.items():
        gzip_files = sorted(export_dir.rglob(f"*.{fmt}.gz"))
        assert (
            contents
            and [gzip.decompress(file.read_bytes()) for file in gzip_files] == contents
        )


@pytest.mark.parametrize("name", FORMATS)
def test_summarize_log_files_reads_exports_and_overwrites_output(spark, folder, name):
    rows = [
        {"row_id": 1, "source": "", "cpu_usage": 3.0},
        {"row_id": 2, "source": "", "cpu_usage": math.inf},
        {"row_id": 3},
    ]
    for logs in (rows[:1], rows):
        write_folder(make_df(spark, "metric_logs", logs), f"{folder}/logs", name)
        summary_df = summarize_log_files(
            spark, f"{folder}/logs", f"{folder}/summary", name.title()
        )
    expected = [
        {"source": "", "total_records": 2, "max_cpu": 3.0},
        {"source": None, "total_records": 1, "max_cpu": None},
    ]
    assert_same_rows(summary_df.select(*expected[0]), expected)


def test_read_logs_normalizes_external_schemas(spark, tmp_path):
    (tmp_path / "csv").write_text(
        "is_anomaly,extra,timestamp,cpu_usage,disk_io\r\n1,x,2026-03-02 00:01:00,2.5,n/a\r\n"
    )
    record = {
        "timestamp": "2026-03-02T00:01:00.000",
        "cpu_usage": 2.5,
        "disk_io": "n/a",
        "is_anomaly": 1,
    }
    (tmp_path / "json").write_text(json.dumps([record]))
    ntz_query = "SELECT TIMESTAMP_NTZ'2026-03-02 00:01:00' AS timestamp, 2.5F AS cpu_usage, 1L AS is_anomaly"
    spark.sql(ntz_query).write.parquet(str(tmp_path / "parquet"))
    expected_df = make_df(
        spark,
        "metric_logs",
        [{"log_timestamp": timestamp_at(60), "cpu_usage": 2.5, "is_anomaly": 1}],
    )
    for fmt in FORMATS:
        assert_same_rows(read_logs(spark, str(tmp_path / fmt), fmt), expected_df)


def test_large_csv_is_split_across_partitions_unless_multiline(spark, tmp_path):
    (tmp_path / "large").write_text(
        "row_id,source\n" + "".join(f'{n},"a, ""b"""\n' for n in range(9_000))
    )
    (tmp_path / "broken").write_text('row_id,source\n1,"a\nb"\n')
    with support.settings(spark, {"spark.sql.files.maxPartitionBytes": 30_000}):
        rows = records(
            read_logs(spark, str(tmp_path / "large"), "csv").selectExpr(
                "*", "spark_partition_id() AS task"
            )
        )
    assert sorted(column(rows, "row_id")) == list(range(9_000)) and set(
        column(rows, "source")
    ) == {'a, "b"'}
    assert len(set(column(rows, "task"))) > 3
    assert column(
        records(read_logs(spark, str(tmp_path / "broken"), "csv", multiline=True)),
        "source",
    ) == ["a\nb"]


def test_write_folder_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_folder(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def make_export_files_df(spark, *files):
    rows = [
        {"file_id": 10 * index, "file_format": fmt, "file_text": text}
        for index, (fmt, text) in enumerate(files)
    ]
    return make_df(spark, "export_files", rows)


def parse_file_contents(spark, fmt, text):
    rows = records(
        parse_file_records(make_export_files_df(spark, (fmt, text))).orderBy(
            "record_no"
        )
    )
    assert column(rows, "record_no") == list(range(len(rows)))
    return [(row["source"], row["cpu_usage"], row["is_anomaly"]) for row in rows]


def test_parses_csv_uploads(spark):
    lines = [
        '\ufeffsource,extra,"cpu_usage",is_anomaly',
        '"a, ""b""",x,1.5,1',
        "",
        ",,n/a,0.5",
        ' b ,"",inf,0,surplus',
        '"",,"2",',
        "c,,3d",
        '"cut, of',
    ]
    expected = [
        ('a, "b"', 1.5, 1),
        (None, None, None),
        (" b ", None, 0),
        (None, 2, None),
        ("c", None, None),
        ("cut, of", None, None),
    ]
    assert parse_file_contents(spark, "CSV", "\r\n".join(lines)) == expected


def test_parses_json_uploads(spark):
    parseable_lines = [
        '{"source": "a", "cpu_usage": NaN, "is_anomaly": 1}',
        " ",
        "[]",
        ' [{"cpu_usage": "n/a", "source": "b"}, {"cpu_usage": 2, "source": 5}]',
        '[{"source":"c","cpu_usage":"n/a"},{"source":"d","x":1,"x":2}]',
    ]
    malformed_lines = [
        '[{"source": "a"}, 1]',
        '[{"source": "a"}, null]',
        '[[{"source": "a"}]]',
        '{"source": "a"},{}',
        "12",
        '[{"source": "a"}, {"sou',
        '[{"source":"b","cpu_usage":2}],"x":1',
        '[{"source":"b"}],"x":[{}]',
        '[{"source":"b"},]',
    ]
    expected = [
        ("a", None, 1),
        ("b", None, None),
        (None, 2, None),
        ("c", None, None),
        ("d", None, None),
    ]
    expected += [(None, None, None)] * len(malformed_lines)
    assert (
        parse_file_contents(spark, "Json", "\n".join(parseable_lines + malformed_lines))
        == expected
    )


def test_empty_files_consume_batch_ids_and_unsupported_formats_are_rejected(spark):
    files_df = make_export_files_df(
        spark,
        ("csv", None),
        ("xml", "<logs/>"),
        ("csv", "source\n"),
        (None, "{}"),
        ("json", ""),
        ("json", "{}"),
    )
    assert [
        (row["file_id"], row["batch_id"])
        for row in records(parse_records_with_batch_id(files_df))
    ] == [(50, 3)]
    assert sorted(column(records(get_rejected_files(files_df)), "file_id")) == [10, 30]
