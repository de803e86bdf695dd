"""Decode workbooks into blocks of records on the executors.

A workbook is a single compressed stream and is not splittable, so the unit of parallelism is the file. The
format limits a sheet to 1,048,576 rows, which bounds the work and memory per file.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.session import register_module_by_value
from tieout.sources.blocks import BLOCKS_SCHEMA, RECORDS_PER_BLOCK
from tieout.sources.files import iter_rows
from tieout.sources.xlsx import WORKBOOK_READ_ERRORS, FirstSheetReader
from tieout.storage.sizes import repartition_for_decoding

register_module_by_value(__package__)

Row = tuple[int, list[str | None]]

_CELLS_TYPE = pa.list_(pa.string())
_RECORDS_TYPE = pa.list_(
    pa.struct({"row_idx": pa.int64(), "cells": _CELLS_TYPE, "malformed": pa.string()})
)
_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_first": pa.bool_(),
        "error": pa.string(),
        "header": _CELLS_TYPE,
        "records": _RECORDS_TYPE,
    }
)


def read_workbook_blocks(files_df: DataFrame) -> DataFrame:
    """Read the data rows of each file's first sheet as blocks. ``row_idx`` is 0 for the row after the header."""
    return _decode_workbooks(files_df, with_rows=True)


def read_workbook_headers(files_df: DataFrame) -> DataFrame:
    """Read each file's ``header`` (null if unreadable) without decoding its data rows."""
    return _decode_workbooks(files_df, with_rows=False).select("file_path", "header")


def read_header_and_rows(content: bytes) -> tuple[list[str | None], Iterator[Row]]:
    """Return the header (row 1) of a workbook's first sheet and an iterator over the remaining numbered rows."""
    rows = FirstSheetReader(content).rows()
    row_number, cells = next(rows, (1, []))
    return (
        (cells, rows) if row_number == 1 else ([], chain([(row_number, cells)], rows))
    )


def format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _decode_workbooks(files_df: DataFrame, with_rows: bool) -> DataFrame:
    def decode_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in iter_rows(batches):
            yield from _read_record_batches(path, content, with_rows)

    return repartition_for_decoding(
        files_df.select("file_path", "content"), "file_path"
    ).mapInArrow(decode_files, BLOCKS_SCHEMA)


def _read_record_batches(
    path: str, content: bytes, with_rows: bool
) -> list[pa.RecordBatch]:
    """Return all blocks of one file. They are buffered so that a read that fails partway produces no rows."""

    def build_block(
        block_idx: int,
        header: list | None,
        rows: Iterable[Row] = (),
        error: str | None = None,
    ) -> pa.RecordBatch:
        records = [(row_number - 2, cells, None) for row_number, cells in rows]
        return pa.record_batch(
            [[path], [block_idx == 0], [error], [header], [records]],
            schema=_BLOCK_SCHEMA,
        )

    try:
        header, rows = read_header_and_rows(content)
        chunks = enumerate(batched(rows if with_rows else (), RECORDS_PER_BLOCK))
        return [
            build_block(block_idx, header, chunk) for block_idx, chunk in chunks
        ] or [build_block(0, header)]
    except WORKBOOK_READ_ERRORS as error:
        return [build_block(0, None, error=format_error(error))]
