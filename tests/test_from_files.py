"""Tests for file ingestion jobs against the pure-Python reference readers that feed the SQL definitions."""

import csv
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import plain_readers as plain
from tests.builders import (
    make_csv,
    file_row,
    make_records,
    ledger_line,
    make_ledger_workbook,
    make_package_file,
    snapshot_row,
    make_table,
    make_workbook,
    write_tables,
)
from tests.support import assert_same_rows, read_folder_contents, sorted_tuples
from tests.test_close import EXAMPLE_TABLES, EXPECTED_PACKAGE
from tieout import cli
from tieout.layouts import ACCOUNT_MAP, LEDGER, SCOPE
from tieout.plans import from_files, steps
from tieout.settings import Settings
from tieout.sources.delimited import DEFAULT_SPLIT_BYTES
from tieout.sources.tables import table_path
from tieout.streaming.jobs import stream_stage_workbooks


def all_staged_lines(data_dir):
    return with_source_file(
        plain.staged_lines(data_dir) + plain.workbook_lines(data_dir, only_new=True)
    )


def with_source_file(lines):
    return [
        {**line, "source_file": line["file_path"].replace(".xlsx", ".csv")}
        for line in lines
    ]


READERS = {
    from_files.read_package_files: plain.package_rows,
    from_files.read_scope_workbooks: plain.scope_rows,
    from_files.read_ledger_workbooks: plain.workbook_lines,
    from_files.read_staged_ledger: plain.staged_lines,
    from_files.read_account_map: plain.account_map_rows,
    from_files.ingest_workbooks: all_staged_lines,
    steps.scan_package: plain.package_rows,
    steps.scan_scope: plain.scope_rows,
    steps.scan_ledger: lambda data_dir: with_source_file(plain.staged_lines(data_dir)),
    steps.append_batches: lambda data_dir: plain.workbook_lines(data_dir)
    + plain.staged_lines(data_dir),
    stream_stage_workbooks: partial(plain.workbook_lines, only_new=True),
}


@pytest.mark.parametrize("job", READERS)
def test_job_matches_reference_reader(spark, medium_dir, job):
    actual = job(spark, medium_dir).toArrow()
    assert actual.num_rows > 0
    assert_same_rows(
        actual, pa.Table.from_pylist(READERS[job](medium_dir), actual.schema)
    )


def test_staging_reports_status_and_shape_per_workbook(spark, medium_dir):
    staged = plain.files(medium_dir, "staged_files")
    expected = []
    for path, content in sorted(plain.files(medium_dir, "ledger_workbooks").items()):
        target = path[:-4] + "csv"
        records = plain.sheet_records(content)
        if target in staged or records is None:
            expected.append(
                (
                    path,
                    target,
                    "skipped" if target in staged else "unreadable",
                    None,
                    None,
                )
            )
        else:
            expected.append(
                (path, target, "staged", len(records) - 1, sum(map(bool, records[-1])))
            )
    assert sorted_tuples(from_files.stage_new_workbooks(spark, medium_dir)) == expected


def test_restaging_reports_status_and_row_counts_per_file(spark, medium_dir):
    def read_input_table(name):
        return pq.read_table(table_path(medium_dir, name)).to_pylist()

    staged = {
        file["file_path"]: file
        for file in read_input_table("staged_files")
        if "csv" in file["file_path"]
    }
    old_counts = {
        path: len(plain.csv_records(file["content"])) - 1
        for path, file in staged.items()
    }
    expected = {
        path: (path, "kept", count, count) for path, count in old_counts.items()
    }
    for file in read_input_table("ledger_workbooks"):
        path, records = file["file_path"][:-4] + "csv", plain.sheet_records(
            file["content"]
        )
        if records and (
            path not in staged or file["modified_at"] > staged[path]["modified_at"]
        ):
            expected[path] = (
                path,
                "replaced" if path in staged else "added",
                old_counts.get(path),
                len(records) - 1,
            )
    assert sorted_tuples(
        from_files.restage_changed_workbooks(spark, medium_dir)
    ) == sorted(expected.values())


def test_reports_problems_for_every_input_type(spark, tmp_path):
    # These files are synthetic and intentionally malformed.
    data_dir = write_tables(
        tmp_path / "data",
        package_files=[
            file_row("d/pk 1M.csv", make_package_file([{"p_amount": "12.5-"}]))
        ],
        scope_workbooks=[file_row("d/scope 2M.xlsx", b"")],
        ledger_workbooks=[file_row("d/new.xlsx", b"PK")],
        staged_files=[
            file_row(
                "d/old.csv",
                make_csv(make_records(LEDGER, [ledger_line()], without=["item_no"]))
                + b"short",
            )
        ],
        map_files=[file_row("map.csv", b"SAP_Local\n600\n")],
    )
    assert sorted_tuples(
        from_files.file_problems(spark, data_dir, Settings(last_month=1)).drop("detail")
    ) == [
        ("account_map", "map.csv", None, "missing_columns"),
        ("ledger_lines", "d/new.xlsx", None, "unreadable"),
        ("ledger_lines", "d/old.csv", 1, "malformed_record"),
        ("package_lines", "d/pk 1M.csv", 0, "bad_amount"),
        ("scope_rows", "d", None, "missing_file"),
    ]
    conformed_df = steps.conform_ledger(spark, data_dir)
    assert sorted_tuples(conformed_df, "row_idx", "gl_account", "problem") == [
        (0, "600", None),
        (1, None, "malformed_record"),
    ]

    assert sorted_tuples(
        from_files.read_staged_ledger(spark, data_dir, str(tmp_path / "out")), "item_no"
    ) == [("",)]
    assert pq.read_table(tmp_path / "out/file_problems")["detail"].to_pylist() == [
        "short"
    ]


@pytest.fixture
def command(spark, tmp_path):
    """Write the hand-calculated example as input files, plus some invalid ones, and return the CLI arguments."""
    files = {
        "ledger/gl 2020.xlsx": make_ledger_workbook(
            EXAMPLE_TABLES["ledger_lines"], without=["item_no"]
        ),
        "ledger/no account.xlsx": make_ledger_workbook(
            EXAMPLE_TABLES["ledger_lines"], without=["gl_account"]
        ),
        "ledger/cut off.xlsx": b"PK",
        "ledger/empty.xlsx": b"",
        "ledger/_SUCCESS": b"",
        "packages/pk 02M_draft.csv": b"",
        "map.csv": make_csv(make_records(ACCOUNT_MAP, EXAMPLE_TABLES["account_map"])),
    }
    for month in (1, 2, 3):
        package_lines, scope_rows = (
            [row for row in EXAMPLE_TABLES[name] if row["file_month"] == month]
            for name in ("package_lines", "scope_rows")
        )
        files |= {
            f"packages/pk 0{month}M.csv": make_package_file(package_lines),
            f"scopes/scope {month}M.xlsx": make_workbook(
                make_records(SCOPE, scope_rows)
            ),
        }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    path_options = {
        "package-files": "packages",
        "scope-workbooks": "scopes",
        "ledger-workbooks": "ledger",
        "map-files": "map.csv",
        "staging": "staging",
        "output": "output",
    }
    return [
        "close",
        "--alias=GRP-N=N",
        "--alias=GRP-S=S",
        *(f"--{option}={tmp_path / name}" for option, name in path_options.items()),
    ]


def read_published_rows(folder):
    return [
        row
        for part in folder.glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines(keepends=True))
    ]


def problems(output_dir):
    return sorted(
        (row["file_path"], row["problem"])
        for row in pq.read_table(output_dir / "file_problems_2020").to_pylist()
    )


def test_cli_close_from_folders_is_idempotent(command, tmp_path, capsys):
    for _ in range(2):
        staged_mtimes = {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("staging/*")
        }
        assert cli.main([*command, "--last-month=3"]) == 0
        assert "warning: 4 rows in file_problems" in capsys.readouterr().err
        assert all(
            path.stat().st_mtime_ns == mtime for path, mtime in staged_mtimes.items()
        )

        package = read_published_rows(tmp_path / "output/monthly_package_2020")
        assert sorted(
            (row["PE"], row["RU"], row["T1"], row["Scope"], float(row["P_AMOUNT"]))
            for row in package
        ) == [
            (str(pe), ru, t1, scope, amount)
            for pe, ru, _, _, t1, scope, amount in EXPECTED_PACKAGE
        ]
        assert len(read_published_rows(tmp_path / "output/reconciliation_2020")) == 13
        assert problems(tmp_path / "output") == [
            ("cut off.xlsx", "unreadable"),
            ("empty.xlsx", "unreadable"),
            ("no account.csv", "missing_columns"),
            ("pk 02M.csv", "duplicate_file"),
        ]
    assert sorted(read_folder_contents(tmp_path / "staging")) == [
        "gl 2020.csv",
        "no account.csv",
    ]


def test_cli_reads_snapshot_larger_than_split_size(command, tmp_path):
    rows = [
        snapshot_row(
            2, "3777", "R1", "F99", "n/a", "1", d_oru="a note\nof many lines; " * 90
        )
    ] * 17_000
    content = make_package_file(rows)
    assert len(content) > DEFAULT_SPLIT_BYTES
    (tmp_path / "packages/pk 02M.csv").write_bytes(content + b"cut off")
    assert (
        cli.main([*command, "--mode=1", "--last-month=2", "--null-marks=n/a,<NA>"]) == 0
    )
    package = read_published_rows(tmp_path / "output/monthly_package_2020")
    assert [(row["RU"], row["T1"], float(row["P_AMOUNT"])) for row in package] == [
        ("3777", "S9999", -17_000)
    ]
    assert pq.read_table(tmp_path / "output/file_problems_2020")[
        "row_idx"
    ].drop_null().to_pylist() == [17_000]


def test_close_with_output_folder_cleans_up_scratch_tables(command, scratch_root):
    assert cli.main([*command, "--last-month=3"]) == 0
    assert scratch_root.exists() and not list(scratch_root.iterdir())


def test_cli_fails_on_month_with_missing_files(command, tmp_path, capsys):
    assert cli.main([*command, "--mode=1", "--last-month=4"]) == 1
    assert "no package rows for month 4" in capsys.readouterr().err
    assert problems(tmp_path / "output").count(("", "missing_file")) == 2
    assert not (tmp_path / "output/monthly_package_2020").exists()


def test_cli_runs_and_lists_jobs(spark, small_dir, tmp_path, capsys):
    assert (
        cli.main(
            [
                "run",
                "control_totals",
                f"--tables={small_dir}",
                f"--output={tmp_path}",
                "--last-month=5",
            ]
        )
        == 0
    )
    assert pq.read_table(tmp_path / "control_totals_result").num_rows == 5
    assert cli.main(["jobs"]) == 0
    assert "unit_peer_groups" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["close", f"--output={tmp_path}"])
