"""Record blocks, the intermediate format for decoded CSV files and workbooks, and their mapping to a layout.

Each block includes its file's header, so blocks are self-contained and files with different column
orders can be mapped in a single query plan.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.layouts import NULL_MARKERS, Layout
from tieout.storage.scratch import materialize

RECORDS_PER_BLOCK = 2_000

# An unreadable file produces a single block with an ``error``. A record that does not match the header
# keeps its raw text in ``malformed``.
_RECORDS_TYPE = (
    "array<struct<row_idx: bigint, cells: array<string>, malformed: string>>"
)
BLOCKS_SCHEMA = f"file_path string, is_first boolean, error string, header array<string>, records {_RECORDS_TYPE}"

PROBLEM_COLUMNS = ("file_path", "row_idx", "problem", "detail")


@dataclass(frozen=True)
class Decoded:
    """Reader output: valid rows, plus error rows with ``problem`` and ``detail`` set."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.isnull("problem")).drop("problem", "detail")

    @property
    def problems(self) -> DataFrame:
        """Rejected records and file-level errors. ``row_idx`` is null for file-level errors."""
        return self.rows.filter(F.isnotnull("problem")).select(*PROBLEM_COLUMNS)

    def stored(self) -> "Decoded":
        """Materialize the rows so that repeated reads do not decode the files again."""
        return Decoded(materialize(self.rows, "decoded"))


def bind_to_layout(
    blocks: DataFrame, layout: Layout, null_marks: Sequence[str] = NULL_MARKERS
) -> Decoded:
    """Extract the layout's columns as strings, matching on exact header names.

    Null markers become null, and missing optional columns default to the empty string. A file that is
    missing a required column produces only an error row.
    """
    header = F.col("header")
    missing_headers = F.array_except(F.lit(layout.required_headers), header)
    file_problem = F.when(F.isnotnull("error"), "unreadable").when(
        F.size(missing_headers) > 0, "missing_columns"
    )
    with_positions = blocks.select(
        "file_path",
        F.when(F.col("is_first"), file_problem).alias("problem"),
        F.coalesce("error", F.array_join(missing_headers, "; ")).alias("detail"),
        F.transform(
            F.lit(list(layout.headers.values())),
            lambda name: F.array_position(header, name),
        ).alias("at"),
        F.when(file_problem.isNull(), F.col("records")).alias("records"),
    )
    # With a plain inline, Spark would push an empty-block filter below the shuffle and parse every file there.
    records = with_positions.select(
        "file_path", "problem", "detail", "at", F.inline_outer("records")
    )
    records = records.filter(F.isnotnull("row_idx") | F.isnotnull("problem"))

    def get_cell(position: Column) -> Column:
        value = F.get("cells", position.cast("int") - 1)
        return F.when(position == 0, "").when(~value.isin(*null_marks), value)

    mapped = records.withColumns(
        {
            "cells": F.transform("at", get_cell),
            "problem": F.coalesce(
                "problem", F.when(F.isnotnull("malformed"), "malformed_record")
            ),
            "detail": F.when(F.isnotnull("problem"), F.col("detail")).otherwise(
                F.col("malformed")
            ),
        }
    )
    column_exprs = (
        f"cells[{index}] AS {column}" for index, column in enumerate(layout.columns)
    )
    return Decoded(
        mapped.selectExpr("file_path", "row_idx", *column_exprs, "problem", "detail")
    )


def non_empty_headers(header_column: str = "header") -> Column:
    """Return the non-empty names in a header array."""
    return F.filter(header_column, lambda name: name != "")
