"""Tests for the staging area. The malformed files are intentional synthetic test data."""

from datetime import UTC, datetime, timedelta

from tests.builders import RECEIVED_AT, file_row, make_files_df, make_workbook
from tests.support import read_folder_contents, sorted_tuples
from tieout.sources.staging import StagingArea

TWO_ROWS = make_workbook(
    [
        ["Code", None, "Text"],
        ["007", None, 'a,"b"\nc'],
        [],
        [1, None, None, "beyond the headers"],
    ]
)
TWO_ROWS_AS_CSV = b'Code,,Text,\r\n007,,"a,""b""\nc",\r\n1,,,beyond the headers\r\n'


def test_new_workbooks_are_staged_once(spark, tmp_path):
    (tmp_path / "earlier.csv").write_bytes(b"Code\n1\n")
    (tmp_path / "_left-by-a-stopped-run.part").write_bytes(b"Co")
    before = read_folder_contents(tmp_path)
    names = [
        "d/gl 1.xlsm",
        "d/gl 1.xlsx",
        "earlier.xlsx",
        "Earlier.xlsx",
        "archived.xlsx",
    ]
    workbooks = make_files_df(
        spark,
        {
            **dict.fromkeys(names, TWO_ROWS),
            "broken.xlsx": TWO_ROWS[:99],
            "blank.xlsx": make_workbook([]),
        },
    )
    staging = StagingArea(
        spark, str(tmp_path), archive=make_files_df(spark, {"archived.csv": b"Code\n"})
    )

    assert sorted_tuples(staging.stage_and_report(workbooks)) == [
        ("Earlier.xlsx", "Earlier.csv", "staged", 2, 2),
        ("archived.xlsx", "archived.csv", "skipped", None, None),
        ("blank.xlsx", "blank.csv", "staged", 0, 0),
        ("broken.xlsx", "broken.csv", "unreadable", None, None),
        ("d/gl 1.xlsm", "d/gl 1.csv", "staged", 2, 2),
        ("d/gl 1.xlsx", "d/gl 1.csv", "skipped", None, None),
        ("earlier.xlsx", "earlier.csv", "skipped", None, None),
    ]
    after = read_folder_contents(tmp_path)
    assert after == before | {
        "Earlier.csv": TWO_ROWS_AS_CSV,
        "d/gl 1.csv": TWO_ROWS_AS_CSV,
        "blank.csv": b'""\r\n',
    }
    assert sorted_tuples(staging.stage_new(workbooks), "file_path") == [
        ("broken.xlsx",)
    ]
    assert read_folder_contents(tmp_path) == after


def test_interrupted_run_resumes_with_unstaged_workbooks(spark, tmp_path):
    workbooks = make_files_df(spark, {f"{name}.xlsx": TWO_ROWS for name in "abc"})
    StagingArea(spark, str(tmp_path)).stage_new(
        workbooks.filter("file_path = 'b.xlsx'")
    )
    assert sorted_tuples(
        StagingArea(spark, str(tmp_path)).stage_new(workbooks), "file_path"
    ) == [("a.xlsx",), ("c.xlsx",)]
    assert read_folder_contents(tmp_path) == {
        f"{name}.csv": TWO_ROWS_AS_CSV for name in "abc"
    }


def test_stages_arbitrary_paths_without_path_traversal(spark, tmp_path):
    paths = [
        "../out.xlsx",
        f"{tmp_path}/absolute.xlsx",
        "a/../../out.xlsx",
        "_hidden.xlsx",
        "c: 1+1%.xlsx",
        "[1]*.xlsx",
    ]
    staging = StagingArea(spark, str(tmp_path / "staging"))
    staging.stage_new(make_files_df(spark, dict.fromkeys(paths, TWO_ROWS)))
    assert sorted_tuples(staging.files(), "file_path") == sorted(
        (path.replace(".xlsx", ".csv"),) for path in paths
    )
    assert all(name.startswith("staging/") for name in read_folder_contents(tmp_path))


def test_restage_reprocesses_only_newer_readable_workbooks(spark, tmp_path):
    updated_at = RECEIVED_AT + timedelta(seconds=1)
    old_csv = b'Code\n"1\n1"\n\n'
    archive = dict.fromkeys(
        ["changed.csv", "tie.csv", "broken.csv", "orphan.csv", "notes.log"], old_csv
    ) | {"binary.csv": b"\xff"}
    workbooks = [
        file_row("changed.xlsx", TWO_ROWS, updated_at),
        file_row("tie.xlsx", TWO_ROWS),
        file_row("broken.xlsx", b"", updated_at),
        file_row("new.xlsx", TWO_ROWS),
        file_row("new and broken.xlsx", b""),
    ]
    staging = StagingArea(spark, str(tmp_path), make_files_df(spark, archive))

    assert sorted_tuples(staging.restage(make_files_df(spark, workbooks))) == [
        ("binary.csv", "kept", None, None),
        ("broken.csv", "kept", 1, 1),
        ("changed.csv", "replaced", 1, 2),
        ("new.csv", "added", None, 2),
        ("orphan.csv", "kept", 1, 1),
        ("tie.csv", "kept", 1, 1),
    ]
    written_files = dict.fromkeys(["changed.csv", "new.csv"], TWO_ROWS_AS_CSV)
    assert (
        dict(sorted_tuples(staging.files(), "file_path", "content"))
        == archive | written_files
    )
    assert set(
        sorted_tuples(staging.restage(make_files_df(spark, workbooks)), "outcome")
    ) == {("kept",)}
    assert read_folder_contents(tmp_path) == written_files


def test_restage_fully_overwrites_existing_file(spark, tmp_path):
    (tmp_path / "gl.csv").write_bytes(b"Code\n" + b"an old line\n" * 50)
    workbooks = make_files_df(
        spark, [file_row("gl.xlsx", TWO_ROWS, datetime.now(UTC) + timedelta(days=1))]
    )
    assert sorted_tuples(StagingArea(spark, str(tmp_path)).restage(workbooks)) == [
        ("gl.csv", "replaced", 50, 2)
    ]
    assert read_folder_contents(tmp_path) == {"gl.csv": TWO_ROWS_AS_CSV}
