"""Tests that CSV parsing returns the same rows, row indexes and errors for any source type or split size.

All files are synthetic, and some are intentionally malformed.
"""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_readers
from tests.builders import make_csv, make_files_df
from tests.support import assert_same_rows, physical_plan, spark_conf, sorted_tuples
from tieout.layouts import Layout
from tieout.sources import records
from tieout.sources.blocks import bind_to_layout
from tieout.sources.delimited import (
    SPLIT_BYTES_SETTING,
    read_csv_blocks,
    read_csv_headers,
    get_csv_shapes,
)
from tieout.sources.files import read_delivery
from tieout.sources.staging import StagingArea

LAYOUT = Layout({"a": "A", "b": "B"})
PLAIN_CSV = make_csv([["A", "B"], *([number, "é" * number] for number in range(40))])
FILES = {
    "north 100%/quoted line breaks": make_csv(
        [["A", "B"], *([n, 'one\n"two",\r\n' * n] for n in range(40))]
    ),
    "carriage returns": PLAIN_CSV.replace(b"\n", b"\r"),
    "marked, with blank lines": b"\xef\xbb\xbf"
    + b"\n" * 30
    + PLAIN_CSV.replace(b"\n", b"\r\n\r\n").rstrip(),
    "unclosed quote": PLAIN_CSV.replace(b"\n2,", b'\n2,"'),
    "stray quote before a quoted field": PLAIN_CSV.replace(b"\n2,", b'\n2,"').replace(
        b"\n30,", b'\n"30",'
    ),
    "not text at the end": PLAIN_CSV + b"\xff",
    "no B": PLAIN_CSV.replace(b"B", b"b"),
    "blank": b"\n" * 99,
    "empty": b"",
}


def parse_csv_files(files_df):
    return bind_to_layout(read_csv_blocks(files_df, ","), LAYOUT).stored()


def test_unmatched_quote_rejects_only_its_own_line(spark):
    result = parse_csv_files(make_files_df(spark, FILES))
    assert result.accepted.filter(F.col("row_idx") != F.col("a")).isEmpty()
    assert [
        count
        for _, count in sorted_tuples(result.accepted.groupBy("file_path").count())
    ] == [40, 40, 40, 39, 39]
    assert sorted_tuples(result.problems) == [
        ("blank", None, "unreadable", "no header"),
        ("empty", None, "unreadable", "no header"),
        ("no B", None, "missing_columns", "B"),
        ("not text at the end", None, "unreadable", "not UTF-8 text"),
        ("stray quote before a quoted field", 2, "malformed_record", '2,"éé'),
        ("unclosed quote", 2, "malformed_record", '2,"éé'),
    ]


@pytest.mark.parametrize("piece_bytes", [13, 500, 1_000_000])
def test_folder_and_table_sources_return_same_results(spark, tmp_path, piece_bytes):
    for name, content in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    table_df = make_files_df(spark, FILES)
    folder_df = read_delivery(spark, str(tmp_path))
    expected_rows = parse_csv_files(table_df).rows
    expected_shapes = get_csv_shapes(table_df, ",").toArrow()
    with spark_conf(spark, {SPLIT_BYTES_SETTING: str(piece_bytes)}):
        assert_same_rows(parse_csv_files(table_df).rows, expected_rows)
        assert_same_rows(parse_csv_files(folder_df).rows, expected_rows)
        assert_same_rows(get_csv_shapes(folder_df, ","), expected_shapes)
        assert_same_rows(
            read_csv_headers(folder_df, ","), read_csv_headers(table_df, ",")
        )


def test_staged_file_is_split_across_tasks_without_loading_full_content(
    spark, tmp_path
):
    (tmp_path / "gl.csv").write_bytes(PLAIN_CSV)
    files_df = StagingArea(
        spark, str(tmp_path), make_files_df(spark, {"archived.csv": b"A,B"})
    ).files()
    with spark_conf(spark, {SPLIT_BYTES_SETTING: "100"}):
        blocks_df = read_csv_blocks(files_df, ",")
    scans = [
        line
        for line in physical_plan(blocks_df).splitlines()
        if "FileScan binaryFile" in line
    ]
    assert scans and not any("content" in scan for scan in scans)
    num_tasks = (
        blocks_df.filter("file_path = 'gl.csv'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_tasks >= min(spark.sparkContext.defaultParallelism, 4)


@settings(max_examples=1500, deadline=None)
@given(st.text(',""\r\n\nx', max_size=30), st.integers(1, 12))
def test_records_match_reference_reader_for_any_split_size(text, split_bytes):
    actual, is_continued = [], False
    for start in range(0, len(text), split_bytes):
        file = pa.BufferReader(text.encode())
        split_records, is_continued = records.read_records(
            file, start, start + split_bytes, ",", is_continued
        )
        actual += split_records
    assert [record.decode() for record in actual] == plain_readers.split_csv_records(
        text
    )


@pytest.mark.parametrize("piece_bytes", [8, 20])
def test_quote_open_beyond_max_field_length_is_treated_as_unmatched(
    monkeypatch, piece_bytes
):
    monkeypatch.setattr(records, "LONGEST_FIELD", 50)
    file = pa.BufferReader(b'1,"stray\n' + b"2,plain\n" * 20 + b'3,inch"\n')
    actual, is_continued = records.read_records(file, 0, piece_bytes, ",")
    assert actual[0] == b'1,"stray' and not is_continued
