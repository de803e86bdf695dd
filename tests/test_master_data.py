"""CLI tests for master data corrections and loading large exports. All rows and files are synthetic."""

from datetime import date

import pytest

from tests.builders import make_csv, make_records, ledger_line, scope_row, write_tables
from tests.support import SimulatedCrash, assert_same_rows, failing_once, sorted_tuples
from tieout import Books, cli
from tieout.layouts import ENRICHED_LEDGER_COLUMNS, LEDGER
from tieout.storage.stored_table import StoredTable


def test_restate_is_resumable_and_idempotent_without_raw_lines(spark, tmp_path):
    original_dir = write_tables(
        tmp_path / "tables",
        ledger_lines=[
            ledger_line(amount="5"),
            ledger_line(amount="5"),
            ledger_line("3002", "700", "3003", amount="7"),
        ],
        account_map=[{"sap_local": "600", "sap_cons": "R1"}] * 2,
        scope_rows=[scope_row(2, "3001")],
    )
    corrected_dir = write_tables(
        tmp_path / "corrected",
        account_map=[{"sap_local": "600", "sap_cons": "R1"}],
        scope_rows=[scope_row(2, "3001"), scope_row(2, "3003", method="Equity")],
    )
    command = [
        "restate",
        corrected_dir,
        f"--store={tmp_path}/store",
        f"--output={tmp_path}/out",
    ]
    with failing_once(StoredTable, "merge"), pytest.raises(SimulatedCrash):
        cli.main([*command, f"--tables={original_dir}"])

    changed_totals = [
        ("3001", "R1", "N", "Full", "External", date(2020, 2, 1), 4, 2, 20, 10),
        ("3002", None, "OTHER", None, "Equity", date(2020, 2, 1), 0, 1, 0, 7),
        ("3002", None, "OTHER", None, "External", date(2020, 2, 1), 1, 0, 7, 0),
    ]
    for expected in (changed_totals, []):
        assert cli.main(command) == 0
        assert (
            sorted_tuples(spark.read.parquet(f"{tmp_path}/out/moved_figures"))
            == expected
        )
    recomputed = Books.open(spark, corrected_dir).replacing(
        ledger_lines=Books.open(spark, original_dir).input("ledger_lines")
    )
    stored_df = StoredTable(spark, f"{tmp_path}/store/enriched_ledger").read()
    assert_same_rows(
        stored_df.select(*ENRICHED_LEDGER_COLUMNS), recomputed.enriched_ledger
    )


def test_load_ledger_overwrites_stored_lines_and_preserves_rejected_row_indexes(
    spark, tmp_path, capsys
):
    header, *records = make_records(
        LEDGER, [ledger_line(line_text=text) for text in ("<NA>", "two\r\nlines", "NA")]
    )
    (tmp_path / "export").mkdir()
    (tmp_path / "export/year.csv").write_bytes(
        make_csv([header, records[0], ["cut off"], *records[1:]])
    )
    for _ in range(2):
        assert (
            cli.main(
                [
                    "load-ledger",
                    f"{tmp_path}/export",
                    f"--store={tmp_path}/store",
                    "--null-marks=<NA>",
                ]
            )
            == 0
        )
        assert "1 rows in file_problems" in capsys.readouterr().err
    stored_df = StoredTable(spark, f"{tmp_path}/store/ledger_lines").read()
    assert sorted_tuples(stored_df, "row_idx", "line_text") == [
        (0, None),
        (2, "two\r\nlines"),
        (3, None),
    ]
    problems_df = spark.read.parquet(f"{tmp_path}/store/file_problems")
    assert sorted_tuples(problems_df) == [
        ("year.csv", 1, "malformed_record", "cut off")
    ]
