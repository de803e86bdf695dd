"""Staging area that stores each ledger workbook as a CSV file so that it is decoded only once."""

import csv
import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.sources.delimited import get_csv_shapes
from tieout.sources.files import (
    filter_csv_files,
    iter_rows,
    open_file_system,
    read_folder,
)
from tieout.sources.readers import COMMA
from tieout.sources.workbooks import format_error, read_header_and_rows
from tieout.sources.xlsx import WORKBOOK_READ_ERRORS
from tieout.storage.folders import Folder
from tieout.storage.scratch import materialize, create_scratch_folder
from tieout.storage.sizes import repartition_for_decoding

_CONVERSION_RESULT_SCHEMA = pa.schema(
    {"file_path": pa.string(), "staged_path": pa.string(), "error": pa.string()}
)

# Paths that would escape the staging folder, or that Spark's file listing would skip, are percent-encoded on disk.
_ENCODED_PREFIX = "%encoded/="
_NEEDS_ENCODING_PATTERN = re.compile(rf"(?:\A|/)[/._]|[:\0]|\A{_ENCODED_PREFIX}")


def staged_path() -> Column:
    """Return a workbook's staged path: its file path with the last four characters replaced by ``csv``."""
    return F.concat(F.left("file_path", F.length("file_path") - 4), F.lit("csv")).alias(
        "staged_path"
    )


class StagingArea:
    """A staging folder with an optional archive table of previously staged files.

    The files themselves are the only state. Each is written to a hidden temporary file and renamed when
    complete, so a run can be safely retried after an interruption or executor loss.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        archive: DataFrame | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, path or create_scratch_folder(spark, "staging"))
        self._folder.create()
        self._archive = archive

    def files(self) -> DataFrame:
        """Return the currently staged files. A file in the folder overrides an archived file with the same path."""
        folder_df = self._folder_files()
        if self._archive is None:
            return folder_df
        archived_df = lookup_join(
            self._archive, folder_df.select("file_path"), ["file_path"], "left_anti"
        )
        return folder_df.unionByName(archived_df, allowMissingColumns=True)

    def new_workbooks(self, workbooks_df: DataFrame) -> DataFrame:
        """Return the paths of workbooks that are not staged yet, matching on path only."""
        staged_paths_df = self.files().select(F.col("file_path").alias("staged_path"))
        return (
            _deduplicate_by_staged_path(workbooks_df)
            .join(staged_paths_df, "staged_path", "left_anti")
            .select("file_path", "staged_path")
        )

    def stage_new(self, workbooks_df: DataFrame) -> DataFrame:
        """Stage new workbooks and return one row for each, with ``error`` set if it is unreadable."""
        return self._convert(workbooks_df, self.new_workbooks(workbooks_df))

    def stage_and_report(self, workbooks_df: DataFrame) -> DataFrame:
        """Stage new workbooks and return every workbook's status, with the shape of each CSV file written."""
        status = F.when(F.isnull("error"), "staged").otherwise("unreadable")
        attempted_df = self.stage_new(workbooks_df).withColumn("status", status)
        results_df = attempted_df.join(
            self._read_back(attempted_df), "staged_path", "left"
        ).drop("staged_path", "error")
        paths_df = workbooks_df.select("file_path", staged_path())
        return paths_df.join(results_df, "file_path", "left").fillna(
            {"status": "skipped"}
        )

    def restage(self, workbooks_df: DataFrame) -> DataFrame:
        """Stage new workbooks and restage those modified since they were last staged.

        Returns every staged file with its outcome (added, replaced or kept) and its row counts before and after.
        """
        staged_df = filter_csv_files(self.files())
        shapes_df = staged_df.select("file_path", "modified_at").join(
            get_csv_shapes(staged_df, COMMA), "file_path"
        )
        before_df = materialize(
            shapes_df.selectExpr(
                "file_path AS staged_path",
                "modified_at AS staged_at",
                "row_count AS rows_before",
            ),
            "staged-before",
        )
        is_new = F.isnull("staged_at")
        candidates_df = _deduplicate_by_staged_path(workbooks_df).join(
            before_df, "staged_path", "left"
        )
        pending_df = candidates_df.filter(
            is_new | (F.col("modified_at") > F.col("staged_at"))
        )
        written_df = self._read_back(
            self._convert(workbooks_df, pending_df)
        ).withColumn("is_written", F.lit(True))

        is_kept = F.isnull("is_written")
        return before_df.join(written_df, "staged_path", "full").select(
            "staged_path",
            F.when(is_kept, "kept")
            .when(is_new, "added")
            .otherwise("replaced")
            .alias("outcome"),
            "rows_before",
            F.when(is_kept, F.col("rows_before"))
            .otherwise(F.col("row_count"))
            .alias("rows_after"),
        )

    def _folder_files(self) -> DataFrame:
        path = F.col("file_path")
        decoded_path = F.when(
            path.startswith(_ENCODED_PREFIX),
            F.url_decode(F.substr(path, F.lit(len(_ENCODED_PREFIX) + 1))),
        )
        return read_folder(self._spark, self._folder.uri).withColumn(
            "file_path", decoded_path.otherwise(path)
        )

    def _convert(self, workbooks_df: DataFrame, pending_df: DataFrame) -> DataFrame:
        folder_uri = self._folder.uri

        def convert_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, folder = open_file_system(folder_uri)
            for path, target, content in iter_rows(batches):
                error = _convert_workbook(content, file_system, folder, target)
                yield pa.record_batch(
                    [[path], [target], [error]], schema=_CONVERSION_RESULT_SCHEMA
                )

        selected_df = lookup_join(
            workbooks_df, pending_df.select("file_path"), ["file_path"], "left_semi"
        )
        repartitioned_df = repartition_for_decoding(
            selected_df.select("file_path", staged_path(), "content"), "file_path"
        )
        results_df = repartitioned_df.mapInArrow(
            convert_files, "file_path string, staged_path string, error string"
        )
        # Materialize the results so that downstream actions do not rerun the conversion.
        return materialize(results_df, "staged")

    def _read_back(self, converted_df: DataFrame) -> DataFrame:
        paths_df = converted_df.filter(F.isnull("error")).select(
            F.col("staged_path").alias("file_path")
        )
        written_df = lookup_join(
            self._folder_files(), paths_df, ["file_path"], "left_semi"
        )
        return get_csv_shapes(written_df, COMMA).withColumnRenamed(
            "file_path", "staged_path"
        )


def _deduplicate_by_staged_path(workbooks_df: DataFrame) -> DataFrame:
    """Return one workbook per staged path, keeping the one with the smallest file path."""
    deduplicated_df = workbooks_df.groupBy(staged_path()).agg(
        F.min(F.struct("file_path", "modified_at")).alias("owner")
    )
    return deduplicated_df.select("staged_path", "owner.*")


def _convert_workbook(
    content: bytes, file_system: FileSystem, folder: str, target: str
) -> str | None:
    """Write a workbook's first sheet as CSV, or return the read error message. Write errors fail the task."""
    path = posixpath.join(
        folder,
        (
            _ENCODED_PREFIX + quote(target, safe="")
            if _NEEDS_ENCODING_PATTERN.search(target)
            else target
        ),
    )
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}.part")
    errors = []

    def iter_records() -> Iterator[list[str | None]]:
        try:
            header, rows = read_header_and_rows(content)
            yield header or [None]
            yield from (cells for _, cells in rows)
        except WORKBOOK_READ_ERRORS as error:
            errors.append(format_error(error))

    def write_csv(width: int = 0) -> None:
        """Stream rows to the file, padded to the header width. Rewrite it at the maximum width if any row is wider."""
        max_width = 0
        with io.TextIOWrapper(
            file_system.open_output_stream(temp_path), encoding="utf-8", newline=""
        ) as stream:
            writer = csv.writer(stream)
            for cells in iter_records():
                width, max_width = width or len(cells), max(max_width, len(cells))
                writer.writerow(cells + [None] * (width - len(cells)))
        if max_width > width and not errors:
            write_csv(max_width)

    file_system.create_dir(posixpath.dirname(path))
    write_csv()
    if errors:
        file_system.delete_file(temp_path)
        return errors[0]
    file_system.move(temp_path, path)
    return None
