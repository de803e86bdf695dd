"""Stateless streaming jobs. Spark's file sink guarantees exactly-once appends."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tieout.layouts import ENRICHED_LEDGER_COLUMNS, LINE_ID
from tieout.operators.skew import lookup_join
from tieout.plans.books import Books
from tieout.sources.blocks import Decoded
from tieout.sources.readers import read_ledger_workbooks
from tieout.sources.staging import staged_path
from tieout.streaming.base import StreamingJob


class _ParquetAppendJob(StreamingJob):
    """A job that appends each of its ``outputs`` to a Parquet table of the same name."""

    outputs: dict[str, DataFrame]

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            name: df.writeStream.format("parquet").option(
                "path", f"{self.folder}/{name}"
            )
            for name, df in self.outputs.items()
        }

    def stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(self.outputs[name].schema).parquet(
            f"{self.folder}/{name}"
        )


class WorkbookStaging(_ParquetAppendJob):
    """Decodes incoming ledger workbooks into a table, skipping those that already have a staged file."""

    def __init__(self, workbooks: DataFrame, folder: str, staged_files: DataFrame):
        super().__init__(workbooks, folder)
        self._staged_files = staged_files

    @cached_property
    def outputs(self) -> dict[str, DataFrame]:
        staged_df = self._staged_files.select(F.col("file_path").alias("staged_path"))
        unstaged_df = lookup_join(
            self.source.select("*", staged_path()),
            staged_df,
            ["staged_path"],
            "left_anti",
            ["file_path"],
        )
        return {"lines": read_ledger_workbooks(unstaged_df).rows}

    def result(self) -> DataFrame:
        return Decoded(self.stored("lines")).accepted

    def problems(self) -> DataFrame:
        """Return the rejected workbooks with their failure reasons."""
        return Decoded(self.stored("lines")).problems


class LedgerEnrichment(_ParquetAppendJob):
    """Cleans ledger lines and enriches them with master data as of their posting month, even if they arrive late."""

    def __init__(self, ledger_lines: DataFrame, folder: str, books: Books):
        super().__init__(ledger_lines, folder)
        self._books = books.replacing(ledger_lines=ledger_lines)

    @cached_property
    def outputs(self) -> dict[str, DataFrame]:
        enriched_df = self._books.enriched_postings.select(
            *LINE_ID, *ENRICHED_LEDGER_COLUMNS
        )
        return {
            "enriched_ledger": enriched_df,
            "ledger_rejects": self._books.ledger_rejects,
        }

    def result(self) -> DataFrame:
        return self.stored("enriched_ledger")

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their rejection reasons."""
        return self.stored("ledger_rejects")
