"""Tests for both CSV readers. All payment records and malformed files are synthetic."""

import csv
import hashlib
import io

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.entities import PAYMENTS
from courselake.sources import csv_files, text_files
from courselake.sources.csv_files import (
    CsvError,
    format_errors,
    inspect_export,
    read_csv,
)
from courselake.sources.deliveries import extract_file_records, parse_files
from tests.samples import PAYMENTS_HEADER
from tests.support import make_df, batch_settings, physical_plan, collect_sorted

COLUMNS = ["a", "b", "c"]
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EDGE_CASE_RECORDS = [
    ('say "hi"', "x,y", "two\nlines"),
    (" padded ", "back\\slash\\", "cr\r\nlf"),
    ('"', '""', '\\"'),
    ("#no comment", "", "é\tア"),
    ("", "", ""),
]
table_strategy = st.lists(
    st.tuples(*[st.text('x ,"\r\n\\é', max_size=5)] * 3), min_size=40, max_size=40
)


def to_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([COLUMNS, *records])
    return buffer.getvalue()


def expected_records(records):
    return [
        (row_no, *(value or None for value in row))
        for row_no, row in enumerate(records, 1)
    ]


def parse_contents(spark, contents, columns=COLUMNS):
    return parse_files(
        make_df(spark, "file_id long, content string", enumerate(contents)), columns
    )


def read_csv_rows(spark, path):
    export = inspect_export(spark, str(path))
    with format_errors(export):
        return collect_sorted(read_csv(export, COLUMNS))


def session_with_block_size(spark, block_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    return session


@pytest.fixture(params=["whole", "split and large"])
def reader(request, spark, monkeypatch):
    """Return a session that reads files whole or uses tiny splits and the large-file code path."""
    if request.param == "whole":
        return spark
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 1)
    monkeypatch.setattr(csv_files, "_MAX_BROADCAST_BLOCKS", 0)
    session = session_with_block_size(spark, 5)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@batch_settings
@given(records=table_strategy)
@example(records=EDGE_CASE_RECORDS)
def test_round_trip_preserves_arbitrary_text(
    spark, tmp_path_factory, line_end, records
):
    content = to_csv(records, lineterminator=line_end)
    parsed_df = extract_file_records(parse_contents(spark, [content]), COLUMNS).drop(
        "file_id"
    )
    assert collect_sorted(parsed_df) == expected_records(records)

    path = tmp_path_factory.mktemp("csv") / "table.csv"
    path.write_bytes(content.encode())
    assert read_csv_rows(session_with_block_size(spark, 100), path) == expected_records(
        records
    )


@pytest.mark.parametrize(
    "content, records",
    [
        ("a,b,c", []),
        (f'{BOM}"a","b","c"\r\n1,2,3', [("1", "2", "3")]),
        (f"{BOM}a,b,c\n1,2,3\n", [("1", "2", "3")]),
        ("c,a,b\n3,1,2\n", [("1", "2", "3")]),
        ("\na,b,c\n\n1,2,3\n\n\n4,5,6\n\n", [("1", "2", "3"), ("4", "5", "6")]),
        ("a,b,c\n1\n2,3\n4,5,6", [("1", "", ""), ("2", "3", ""), ("4", "5", "6")]),
        ('a,b,c\n5" disk, "x",3\n', [('5" disk', ' "x"', "3")]),
        ("a,b,c\r\n1,2,x\n2,3,y\n", [("1", "2", "x"), ("2", "3", "y")]),
        ("a,b,c\n1,a\rb,x\r\n  \r\n", [("1", "a\rb", "x"), ("  ", "", "")]),
        (
            'a,b,c\n"\n\n\n\n\n\n""\r\n","\n"\r\n\n1',
            [('\n\n\n\n\n\n"\r\n', "\n", ""), ("1", "", "")],
        ),
    ],
)
def test_both_readers_accept_supported_csv_variants(
    spark, reader, tmp_path, content, records
):
    parsed_df = extract_file_records(parse_contents(spark, [content]), COLUMNS).drop(
        "file_id"
    )
    assert collect_sorted(parsed_df) == expected_records(records)
    (tmp_path / "with space.csv").write_bytes(content.encode())
    assert read_csv_rows(reader, tmp_path / "with space.csv") == expected_records(
        records
    )


@pytest.mark.parametrize(
    "content, problem, error",
    [
        ("", "no header", "header"),
        ("a,b\n1,2\n", "unexpected header", "header"),
        ("a,b,c,d\n1,2,3,4\n", "unexpected header", "header"),
        ("a,b,b\n1,2,3\n", "unexpected header", "header"),
        ("a,b,c\n1,2,3\n4,5,6,\n", "too many fields", "too many fields"),
        (
            'a,b,c\n1,2,3\n4,5,"cut off',
            "a quoted field never closes",
            "inside a quoted field",
        ),
        ('a,b,c\n1,2,"x""\n', "a quoted field never closes", "inside a quoted field"),
        (
            'a,b,c\n1,"2,3\n4,5,6\n7,8,9\n',
            "a quoted field never closes",
            "inside a quoted field",
        ),
    ],
)
def test_both_readers_reject_entire_malformed_file(
    spark, reader, tmp_path, content, problem, error
):
    files = parse_contents(spark, [content, "a,b,c\n7,8,9", None])
    assert collect_sorted(files, "file_id", "status", "row_count", "problem") == [
        (0, "failed", None, problem),
        (1, "loaded", 1, None),
        (2, "failed", None, "unreadable file"),
    ]
    assert collect_sorted(extract_file_records(files, COLUMNS)) == [
        (1, 1, "7", "8", "9")
    ]
    (tmp_path / "table.csv").write_bytes(content.encode())
    with pytest.raises(CsvError, match=error):
        read_csv_rows(reader, tmp_path / "table.csv")


def test_parse_files_accepts_mixed_line_endings_and_text_after_closing_quote(spark):
    records = extract_file_records(
        parse_contents(spark, ['a,b,c\n1,2,3\r\n"4"x"y,5\r5,6\n']), COLUMNS
    )
    assert collect_sorted(records) == [
        (0, 1, "1", "2", "3"),
        (0, 2, '4x"y', "5\r5", "6"),
    ]


def test_extract_file_records_normalizes_null_tokens_and_dates(spark):
    content = f'{PAYMENTS_HEADER}\n 1,"NA",n/a,"",1/2/2026,NA \n'
    records = extract_file_records(
        parse_contents(spark, [content], PAYMENTS.columns), PAYMENTS.columns
    )
    assert collect_sorted(records) == [
        (0, 1, " 1", None, None, None, "2026-01-02", "NA ")
    ]


def test_long_files_and_fields_are_not_truncated(spark):
    records = [('"' * 100_000, "x" * 100_000, "\n" * 100_000)] + [
        ("1", 'a"b', "3")
    ] * 20_000
    result = extract_file_records(
        parse_contents(spark, [to_csv(records)]), COLUMNS
    ).drop("file_id")
    assert collect_sorted(result) == expected_records(records)


@pytest.mark.parametrize(
    "text", ["b,b", 'b\n"b'], ids=["single lines", "quoted line breaks"]
)
def test_parallel_read_preserves_record_order_across_part_files(spark, tmp_path, text):
    records = [(str(i), text, "c") for i in range(3000)]
    parts = [(0, 10, "\n"), (10, 10, "\n"), (10, 2500, "\r\n"), (2500, 3000, "\n")]
    for part, (start, stop, line_end) in enumerate(parts):
        content = to_csv(records[start:stop], lineterminator=line_end)
        (tmp_path / f"part-{part}.csv").write_bytes(content.encode())
    session = session_with_block_size(spark, 2000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    export = inspect_export(session, str(tmp_path))

    assert collect_sorted(read_csv(export, COLUMNS)) == expected_records(records)
    largest_part = export.lines.filter("file LIKE '%part-2.csv'")
    for df in (largest_part, read_csv(export, COLUMNS)):
        assert df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize(
    "text", ['b,"b"', "b\nb"], ids=["single lines", "quoted line breaks"]
)
def test_field_splitting_avoids_interpreted_lambdas(spark, tmp_path, text):
    records = [("1", text, ""), ("2", "plain", "c")]
    (tmp_path / "table.csv").write_bytes(to_csv(records).encode())
    result = read_csv(inspect_export(spark, str(tmp_path / "table.csv")), COLUMNS)
    assert "lambdafunction" not in physical_plan(result)
    assert collect_sorted(result) == expected_records(records)


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b,c\n1,2,3")
    (tmp_path / "2.csv").write_text("b,a,c\n2,1,3")
    with pytest.raises(CsvError, match="differ in their headers"):
        read_csv_rows(spark, tmp_path)


def test_checksums_match_md5_of_raw_bytes_for_small_and_large_files(
    spark, tmp_path, monkeypatch
):
    contents = [f"{BOM}a,b,c\r\né,2,3\r\n".encode() * copies for copies in (1, 100_000)]
    contents += [contents[1][3:], contents[1][:-1], b"\n\xff\r" * 100]
    for i, content in enumerate(contents):
        (tmp_path / f"part {i}.csv").write_bytes(content)
    monkeypatch.setattr(text_files, "WHOLE_FILE_BYTES", 100)
    checksums = text_files.compute_file_checksums(
        session_with_block_size(spark, 1000), str(tmp_path)
    )
    assert [row[1] for row in collect_sorted(checksums)] == [
        hashlib.md5(c).hexdigest() for c in contents
    ]


def test_export_checksum_depends_on_content_and_order_not_file_names(spark, tmp_path):
    def write_and_checksum(name, *contents):
        (tmp_path / name).mkdir()
        for i, content in enumerate(contents):
            (tmp_path / name / f"{name}-{i}.csv").write_bytes(content)
        return inspect_export(spark, str(tmp_path / name)).checksum

    part_a, part_b = b"a\n1\n", b"a\n2\n"
    assert write_and_checksum("single", part_a) == hashlib.md5(part_a).hexdigest()
    baseline = write_and_checksum("first", part_a, part_b)
    assert (
        write_and_checksum("again", part_a, part_b)
        == baseline
        != write_and_checksum("turned", part_b, part_a)
    )
