"""Streaming jobs that maintain running aggregates per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tieout.functions.amounts import total
from tieout.functions.dates import days_after_month_end, utc_day
from tieout.incremental.differences import differences_table, merge_batch
from tieout.incremental.package import package_table
from tieout.layouts import MONTHLY_PACKAGE_COLUMNS
from tieout.operators import reconcile
from tieout.operators.ledger import CLEANED_COLUMNS, validate_ledger_lines
from tieout.operators.package import round_amounts
from tieout.plans.books import Books
from tieout.storage.scratch import materialize
from tieout.storage.stored_table import StoredTable
from tieout.streaming.base import StreamingJob, for_each_batch


class MonthlyPackageAggregation(StreamingJob):
    """Incrementally aggregates the monthly package from snapshot rows that may arrive out of order.

    A movement is a plain sum over snapshot rows, so a total row can arrive before or after its partner rows.
    The state store holds unrounded sums; the output table holds rounded sums and excludes zero amounts.
    """

    def __init__(self, package_lines: DataFrame, folder: str, books: Books):
        super().__init__(package_lines, folder)
        self._books = books.replacing(package_lines=package_lines)
        self._package = package_table(self.spark, f"{folder}/monthly_package")

    def writers(self) -> dict[str, DataStreamWriter]:
        movements_df = round_amounts(self._books.movements).select(
            *MONTHLY_PACKAGE_COLUMNS
        )
        self._package.start_empty(movements_df.schema)
        return {
            "monthly_package": for_each_batch(movements_df, self._store).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        return self._package.read()

    def _store(self, updates_df: DataFrame, _batch_name: str) -> None:
        self._package.merge(
            materialize(updates_df, "batch"), delete_if=F.col("p_amount") == 0
        )


class LedgerReconciliation(StreamingJob):
    """Reconciles incoming ledger lines against a static package, by key and month."""

    reads = (*CLEANED_COLUMNS, "gl_account")

    def __init__(self, ledger_lines: DataFrame, folder: str, books: Books):
        super().__init__(ledger_lines, folder)
        self._books = books.replacing(ledger_lines=ledger_lines)
        self._differences = differences_table(
            self.spark, f"{folder}/monthly_differences"
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        package_totals_df = reconcile.aggregate_sides(
            reconcile.prepare_package_side(self._books.monthly_package)
        )
        self._differences.start_with(reconcile.classify_differences(package_totals_df))
        postings_df = reconcile.prepare_ledger_side(
            self._books.scoped_postings, "month"
        )
        return {"monthly_differences": for_each_batch(postings_df, self._store)}

    def result(self) -> DataFrame:
        return self._differences.read()

    def _store(self, postings_df: DataFrame, batch_name: str) -> None:
        merge_batch(self._differences, postings_df, batch_name)


class DeliveryMonitor(StreamingJob):
    """Counts delivered files, total lines, rejected lines and late-arriving lines per UTC day."""

    reads = (*CLEANED_COLUMNS, "received_at")

    def __init__(self, ledger_lines: DataFrame, folder: str, grace_days: int = 20):
        super().__init__(ledger_lines, folder)
        self._grace_days = grace_days
        self._files = StoredTable(
            self.spark,
            f"{folder}/files",
            F.month("received_on"),
            ("received_on", "source_file"),
        )
        self._days = StoredTable(
            self.spark, f"{folder}/days", F.month("received_on"), ("received_on",)
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        is_valid = F.col("is_valid")
        is_late = days_after_month_end("received_on", "pe") > self._grace_days
        # Structured Streaming does not support distinct counts, so aggregate per file and roll up by day afterwards.
        file_metrics_df = (
            validate_ledger_lines(self.source)
            .withColumn("received_on", utc_day("received_at"))
            .groupBy("received_on", "source_file")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if(~is_valid).alias("rejected_lines"),
                F.count_if(is_valid & is_late).alias("late_lines"),
                total("p_amount", is_valid).alias("amount"),
            )
        )
        self._days.start_empty(_aggregate_by_day(file_metrics_df).schema)
        return {
            "deliveries": for_each_batch(file_metrics_df, self._store).outputMode(
                "update"
            )
        }

    def result(self) -> DataFrame:
        return self._days.read()

    def _store(self, updates_df: DataFrame, _batch_name: str) -> None:
        updates_df = materialize(updates_df, "batch")
        self._files.merge(updates_df)
        daily_metrics_df = _aggregate_by_day(self._files.matching(updates_df, parts=1))
        self._days.append(
            daily_metrics_df, retiring=updates_df.select(self._days.key())
        )


def _aggregate_by_day(file_metrics_df: DataFrame) -> DataFrame:
    line_count, *other_sums = (
        F.sum(name).alias(name)
        for name in ("line_count", "rejected_lines", "late_lines", "amount")
    )
    return file_metrics_df.groupBy("received_on").agg(
        line_count, F.count("*").alias("file_count"), *other_sums
    )
