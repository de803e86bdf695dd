"""Tests for the source file readers. The malformed files are intentional synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_readers
from tests.builders import (
    RawCell,
    make_csv,
    make_files_df,
    make_package_file,
    make_workbook,
)
from tests.support import physical_plan, spark_conf, sorted_tuples
from tieout.controls.ledger_checks import check_layouts
from tieout.layouts import LEDGER, NULL_MARKERS, Layout
from tieout.sources import delimited
from tieout.sources.blocks import bind_to_layout
from tieout.sources.readers import read_packages
from tieout.sources.workbooks import read_workbook_blocks

LAYOUT = Layout({"a": "A", "b": "B", "c": "C"}, optional=("c",))


def read_csv(spark, files):
    return bind_to_layout(
        delimited.read_csv_blocks(make_files_df(spark, files), ","), LAYOUT
    )


def read_workbooks(spark, files):
    return bind_to_layout(read_workbook_blocks(make_files_df(spark, files)), LAYOUT)


@pytest.fixture(params=["whole files", "blocks of two records"])
def any_block_size(request, spark, monkeypatch):
    if request.param != "whole files":
        monkeypatch.setattr(delimited, "RECORDS_PER_BLOCK", 2)
    with spark_conf(
        spark,
        {} if request.param == "whole files" else {delimited.SPLIT_BYTES_SETTING: "11"},
    ):
        yield


def test_columns_are_mapped_by_header_in_any_order(spark, any_block_size):
    files = {
        "1": b'\xef\xbb\xbf"A",B,C\r\n007, x ,NA\r\n\r\n"1,""2""","l1\r\nl2",""\r\n',
        "2": b",B,Extra,A,A\n0,#N/A,e,na,second",
    }
    assert sorted_tuples(read_csv(spark, files).accepted) == [
        ("1", 0, "007", " x ", None),
        ("1", 1, '1,"2"', "l1\r\nl2", None),
        ("2", 0, "na", None, ""),
    ]


def test_bad_files_and_records_are_reported_once(spark, any_block_size):
    files = {
        "empty": b"",
        "header only": b"A,B\n",
        "latin-1": b"A,B\n1,2\n3,\xe9\n",
        "no B": b"A,b\n" + b"1,2\n" * 5,
        "ragged": b'A,B\n1\n2,2\n3,3,3\n4,"cut off\n5,5\n',
    }
    parsed = read_csv(spark, files)
    assert sorted_tuples(parsed.accepted) == [
        ("ragged", 1, "2", "2", ""),
        ("ragged", 4, "5", "5", ""),
    ]
    assert sorted_tuples(parsed.problems) == [
        ("empty", None, "unreadable", "no header"),
        ("latin-1", None, "unreadable", "not UTF-8 text"),
        ("no B", None, "missing_columns", "B"),
        ("ragged", 0, "malformed_record", "1"),
        ("ragged", 2, "malformed_record", "3,3,3"),
        ("ragged", 3, "malformed_record", '4,"cut off'),
    ]
    assert sorted_tuples(
        delimited.get_csv_shapes(make_files_df(spark, files), ",")
    ) == [
        ("empty", None, None),
        ("header only", 0, 2),
        ("latin-1", None, None),
        ("no B", 5, 2),
        ("ragged", 5, 2),
    ]


@settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    st.lists(
        st.text(',,""\r\n\n x\\é\U0001f600', max_size=40), min_size=60, max_size=60
    )
)
def test_parsing_matches_csv_module_for_arbitrary_text(spark, any_block_size, bodies):
    def parse_fields(record):
        """Return the record's fields, or an empty list if an unclosed quote would consume the next record."""
        first, *rest = plain_readers.csv_records(f"{record}\nnext".encode()).values()
        return first if rest else []

    texts = {str(i): f"A,B\n{body}\nend,end" for i, body in enumerate(bodies)}
    records = {
        path: dict(
            enumerate(
                map(parse_fields, plain_readers.split_csv_records(texts[path])),
                start=-1,
            )
        )
        for path in texts
    }
    expected = [
        row
        for path in texts
        for row in plain_readers.bind_records(path, records[path], LAYOUT)
    ]
    files = {path: text.encode() for path, text in texts.items()}
    assert sorted_tuples(read_csv(spark, files).accepted) == sorted(
        tuple(row.values()) for row in expected
    )


def test_large_file_is_parsed_in_parallel_and_preserves_row_indexes(spark):
    long_text = 'many "quotes",\n' * 100_000
    records = [
        ["A", "B"],
        [0, long_text],
        *([i, "two\nlines"] for i in range(1, 40_000)),
    ]
    rows = (
        read_csv(spark, {"large": make_csv(records)})
        .accepted.withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted((row.row_idx, int(row.a), row.b) for row in rows) == [
        (a, a, b) for a, b in records[1:]
    ]
    assert (
        len({row.task for row in rows}) > 1
        or spark.sparkContext.defaultParallelism == 1
    )


def test_records_are_not_parsed_before_shuffle(spark):
    pre_shuffle_plan = physical_plan(
        read_csv(spark, {"1": b"A,B\n1,2"}).accepted
    ).partition("Exchange")[2]
    assert pre_shuffle_plan and "regexp_extract_all" not in pre_shuffle_plan


def test_supports_custom_null_markers(spark):
    files = make_files_df(
        spark,
        {
            "pk 1M.csv": make_package_file(
                [{"d_ru": "n/a", "d_ac": "NA", "p_amount": "<NA>"}]
            )
        },
    )
    assert sorted_tuples(read_packages(files).problems, "problem") == [("bad_amount",)]
    lines = read_packages(files, null_marks=(*NULL_MARKERS, "n/a", "<NA>")).accepted
    assert sorted_tuples(lines, "d_ru", "d_ac", "p_amount") == [(None, None, None)]


def test_read_packages_selects_files_and_quarantines_invalid_amounts(spark):
    def make_file(*amounts):
        return make_package_file(
            [
                {"d_ru": "03001", "d_pe": "2020-01-01", "p_amount": amount}
                for amount in amounts
            ]
        )

    files = {
        "a/pk 010M.csv": make_file("1.5", "1,5", "NA"),
        "a/pk 10M.csv": make_file("2"),
        "b/pk 10M.csv": make_file("3"),
        "b/notes": make_file("4"),
    }
    parsed = read_packages(make_files_df(spark, files))
    assert sorted_tuples(parsed.accepted, "file_month", "d_ru", "p_amount") == [
        (10, "03001", amount) for amount in (None, Decimal("1.5"), 3)
    ]
    ((path, row_idx, problem, line),) = sorted_tuples(parsed.problems)
    assert (
        (path, row_idx, problem) == ("a/pk 010M.csv", 1, "bad_amount")
        and '"1,5"' in line
        and '"03001"' in line
    )


@pytest.mark.parametrize("options", [{}, {"shared_strings": False, "from_1904": True}])
def test_parses_workbook_cell_types(spark, options):
    records = [
        ["B", None, "A", "Extra"],
        [3005001, "unnamed", " 007\n"],
        [],
        [date(2020, 2, 29), None, -1234.5],
        [RawCell('t="e"><v>#DIV/0!</v>'), None, "N/A"],
        [None, None, None, "only an extra column"],
        [RawCell('s="1">'), None, ""],
        [
            RawCell(
                f's="1"><v>{42432.75 if options.get("from_1904") else 43894.75}</v>'
            ),
            None,
            RawCell('t="str"><f>A1</f><v>formula</v>'),
        ],
        [
            RawCell(
                't="inlineStr"><is><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>hint</t></rPh></is>'
            ),
            None,
            RawCell('t="b"><v>1</v>'),
        ],
    ]
    assert sorted_tuples(
        read_workbooks(spark, {"w": make_workbook(records, **options)}).accepted,
        "row_idx",
        "a",
        "b",
        "c",
    ) == [
        (0, " 007\n", "3005001", ""),
        (2, "-1234.5", "2020-02-29", ""),
        (3, None, None, ""),
        (4, None, None, ""),
        (6, "formula", "2020-03-04", ""),
        (7, "TRUE", "rich\r", ""),
    ]


def test_truncated_or_invalid_workbooks_yield_no_rows(spark):
    records = [["A", "B"], *([i, i] for i in range(4500))]
    files = {
        "cut sheet": make_workbook(records, damage=lambda sheet: sheet[:-200]),
        "cut zip": make_workbook(records)[:5000],
        "headers in row 2": make_workbook([[], *records]),
        "not a workbook": b"A,B\n",
        "whole": make_workbook(records),
    }
    parsed = read_workbooks(spark, files).stored()
    assert sorted_tuples(parsed.accepted, "file_path", "row_idx", "a") == [
        ("whole", i, str(i)) for i in range(4500)
    ]
    assert sorted_tuples(parsed.problems, "file_path", "problem") == [
        ("cut sheet", "unreadable"),
        ("cut zip", "unreadable"),
        ("headers in row 2", "missing_columns"),
        ("not a workbook", "unreadable"),
    ]


def test_layout_check(spark):
    complete_headers = list(reversed(LEDGER.headers.values()))
    drifted_headers = [
        header for header in complete_headers if header not in ("Text", "Order", "Item")
    ] + [
        "text",
        "Order ",
        "text",
        "",
    ]
    workbooks = make_files_df(
        spark,
        {
            "a.xlsx": make_workbook([complete_headers]),
            "b.xlsx": make_workbook([drifted_headers]),
            "c.xlsx": b"PK",
        },
    )
    header = make_csv([["", *LEDGER.required_headers]])
    staged = {
        "a.csv": header,
        "b.csv": b"",
        "c.csv": header + b"caf\xe9\n",
        "d.csv": b"\xe9" + header,
    }
    staged = make_files_df(spark, staged | {"csv/notes.log": b"x"})
    assert sorted_tuples(check_layouts(workbooks, staged)) == [
        ("staged", "a.csv", "ok", [], sorted(LEDGER.optional_headers), []),
        ("staged", "b.csv", "unreadable", None, None, None),
        ("staged", "c.csv", "ok", [], sorted(LEDGER.optional_headers), []),
        ("staged", "d.csv", "unreadable", None, None, None),
        ("workbook", "a.xlsx", "ok", [], [], []),
        (
            "workbook",
            "b.xlsx",
            "incomplete",
            ["Order", "Text"],
            ["Item"],
            ["Order ", "text"],
        ),
        ("workbook", "c.xlsx", "unreadable", None, None, None),
    ]
