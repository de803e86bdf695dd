"""Readers for each type of input file. Bad files and records are reported without failing the read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import layouts
from tieout.functions.amounts import AMOUNT_TYPE, is_plain_number
from tieout.layouts import NULL_MARKERS
from tieout.settings import MONTHS
from tieout.sources.blocks import Decoded, bind_to_layout
from tieout.sources.delimited import read_csv_blocks
from tieout.sources.files import filter_csv_files
from tieout.sources.periods import select_monthly_files, file_month
from tieout.sources.workbooks import read_workbook_blocks

# Field separators: semicolon for reporting packages, comma for the staged ledger and the account map.
PACKAGE_SEPARATOR = ";"
COMMA = ","


def read_packages(
    files: DataFrame,
    months: Sequence[int] = MONTHS,
    null_marks: Sequence[str] = NULL_MARKERS,
) -> Decoded:
    """Read the selected monthly snapshot files. Codes remain strings, and the month always comes from the file name."""
    df = bind_to_layout(
        read_csv_blocks(select_monthly_files(files, months), PACKAGE_SEPARATOR),
        layouts.PACKAGE,
        null_marks,
    ).rows
    has_bad_amount = F.isnull("problem") & ~is_plain_number(F.col("p_amount"))
    record_json = F.to_json(F.struct(*layouts.PACKAGE.columns))
    column_updates = {
        "file_month": file_month(),
        "problem": F.when(has_bad_amount, "bad_amount").otherwise(F.col("problem")),
        "detail": F.when(has_bad_amount, record_json).otherwise(F.col("detail")),
        "p_amount": F.col("p_amount").try_cast(AMOUNT_TYPE),
    }
    return Decoded(df.withColumns(column_updates))


def read_scopes(
    files: DataFrame,
    months: Sequence[int] = MONTHS,
    null_marks: Sequence[str] = NULL_MARKERS,
) -> Decoded:
    """Read the selected monthly unit-master workbooks, keeping each row's index in its sheet."""
    df = bind_to_layout(
        read_workbook_blocks(select_monthly_files(files, months)),
        layouts.SCOPE,
        null_marks,
    ).rows
    return Decoded(df.withColumn("file_month", file_month()))


def read_ledger_workbooks(
    files: DataFrame, null_marks: Sequence[str] = NULL_MARKERS
) -> Decoded:
    """Read ledger exports from workbooks as string columns."""
    return bind_to_layout(read_workbook_blocks(files), layouts.LEDGER, null_marks)


def read_staged_ledger(
    files: DataFrame, null_marks: Sequence[str] = NULL_MARKERS
) -> Decoded:
    """Read ledger exports from the CSV files in a staging folder as string columns."""
    return bind_to_layout(
        read_csv_blocks(filter_csv_files(files), COMMA), layouts.LEDGER, null_marks
    )


def read_account_map(
    files: DataFrame, null_marks: Sequence[str] = NULL_MARKERS
) -> Decoded:
    """Read the local-to-group account mapping, preserving leading zeros and duplicate rows."""
    return bind_to_layout(
        read_csv_blocks(files, COMMA), layouts.ACCOUNT_MAP, null_marks
    )
