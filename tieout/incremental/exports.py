"""Full load of a year's ledger from CSV exports of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import parse_date
from tieout.layouts import NULL_MARKERS
from tieout.plans.deliveries import FILE_PROBLEMS
from tieout.sources.files import read_delivery
from tieout.sources.readers import read_staged_ledger
from tieout.storage.outputs import OutputFolder
from tieout.storage.scratch import scratch_scope
from tieout.storage.stored_table import StoredTable

LEDGER_LINES = "ledger_lines"


def load_export(
    spark: SparkSession,
    export_dir: str,
    store_dir: str,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> dict[str, DataFrame]:
    """Overwrite ``ledger_lines`` with the records from a directory of CSV files and return the stored tables.

    Values remain strings, and each line keeps its source file and position. Rejected records and unusable
    files are reported in ``file_problems`` next to the table.
    """
    table = StoredTable(
        spark, f"{store_dir}/{LEDGER_LINES}", F.month(parse_date(F.col("posting_date")))
    )
    with scratch_scope():
        decoded = read_staged_ledger(
            read_delivery(spark, export_dir), null_markers
        ).stored()
        problems = OutputFolder(spark, store_dir).publish_table(
            FILE_PROBLEMS, decoded.problems
        )
        table.replace(decoded.accepted.withColumnRenamed("file_path", "source_file"))
    return {LEDGER_LINES: table.read(), FILE_PROBLEMS: problems}
