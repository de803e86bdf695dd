"""Jobs that process source files archived in the tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tieout import layouts
from tieout.plans.close import ENRICHED_LEDGER, MONTHLY_PACKAGE, RECONCILIATION, Mode
from tieout.plans.deliveries import FILE_PROBLEMS, Deliveries
from tieout.settings import THROUGH_NOVEMBER, Settings
from tieout.sources import readers
from tieout.sources.blocks import Decoded
from tieout.sources.periods import build_file_inventory
from tieout.sources.tables import read_table
from tieout.storage.outputs import OutputFolder


def monthly_package_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = THROUGH_NOVEMBER,
    output_dir: str | None = None,
) -> DataFrame:
    """Run mode 1 from CSV snapshots and unit-master workbooks."""
    return Deliveries.archived(spark, data_dir).close(
        Mode.PACKAGE, settings, output_dir
    )[MONTHLY_PACKAGE]


def enriched_ledger_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = THROUGH_NOVEMBER,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run mode 2 from ledger workbooks, staged ledger files and the account map CSV file."""
    return Deliveries.archived(spark, data_dir, staging_dir).close(
        Mode.LEDGER, settings, output_dir
    )[ENRICHED_LEDGER]


def reconciliation_from_files(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = THROUGH_NOVEMBER,
    output_dir: str | None = None,
    staging_dir: str | None = None,
) -> DataFrame:
    """Run the full close (mode 0) from raw files and publish all three outputs."""
    return Deliveries.archived(spark, data_dir, staging_dir).close(
        Mode.FULL, settings, output_dir
    )[RECONCILIATION]


def stage_new_workbooks(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Convert ledger workbooks that are not yet staged, and return the staging status of every workbook."""
    deliveries = Deliveries.archived(spark, data_dir, staging_dir)
    return deliveries.staging.stage_and_report(deliveries.input("ledger_workbooks"))


def restage_changed_workbooks(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage new and changed workbooks, then list the contents of the staging folder."""
    deliveries = Deliveries.archived(spark, data_dir, staging_dir)
    return deliveries.staging.restage(deliveries.input("ledger_workbooks"))


def list_new_workbooks(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """List the workbooks that the next run would stage, without opening any files."""
    deliveries = Deliveries.archived(spark, data_dir, staging_dir)
    return deliveries.staging.new_workbooks(deliveries.input("ledger_workbooks"))


def ingest_workbooks(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage new workbooks, then return the raw ledger lines from all staged files."""
    lines = Deliveries.archived(spark, data_dir, staging_dir).ledger_lines().rows
    return lines.select(*layouts.LINE_ID, *layouts.LEDGER.columns)


def select_period_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the package and scope file for each folder and month, flagging missing and duplicate files."""
    table_by_kind = {"package": "package_files", "scope": "scope_workbooks"}
    return build_file_inventory(
        {
            kind: read_table(spark, data_dir, table)
            for kind, table in table_by_kind.items()
        }
    )


def file_problems(
    spark: SparkSession, data_dir: str, settings: Settings = THROUGH_NOVEMBER
) -> DataFrame:
    """Report every file and record that a full close would exclude, without running the close."""
    return Deliveries.archived(spark, data_dir).decode(Mode.FULL, settings)[1]


def read_package_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the selected CSV snapshots into one typed DataFrame."""
    decoded = readers.read_packages(read_table(spark, data_dir, "package_files"))
    return _publish_file_problems(decoded, output_dir).select(
        "file_path", "file_month", *layouts.PACKAGE.columns
    )


def read_scope_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the selected unit-master workbooks into one DataFrame."""
    decoded = readers.read_scopes(read_table(spark, data_dir, "scope_workbooks"))
    return _publish_file_problems(decoded, output_dir).select(
        "file_path", "file_month", "row_idx", *layouts.SCOPE.columns
    )


def read_ledger_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all ledger workbooks into one DataFrame, keeping values as strings."""
    decoded = readers.read_ledger_workbooks(
        read_table(spark, data_dir, "ledger_workbooks")
    )
    return _publish_file_problems(decoded, output_dir)


def read_staged_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read all staged ledger files, regardless of layout, into one DataFrame, keeping values as strings."""
    return _publish_file_problems(
        readers.read_staged_ledger(read_table(spark, data_dir, "staged_files")),
        output_dir,
    )


def read_account_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the account map from its CSV file."""
    decoded = readers.read_account_map(read_table(spark, data_dir, "map_files"))
    return _publish_file_problems(decoded, output_dir).select(
        *layouts.ACCOUNT_MAP.columns
    )


def _publish_file_problems(decoded: Decoded, output_dir: str | None) -> DataFrame:
    """Publish unusable files and rejected records as ``file_problems``, and return the accepted rows."""
    decoded = decoded.stored()
    OutputFolder(decoded.rows.sparkSession, output_dir).publish_table(
        FILE_PROBLEMS, decoded.problems
    )
    return decoded.accepted
