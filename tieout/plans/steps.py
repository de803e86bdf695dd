"""Standalone jobs for each step of the close, for tracing how a figure was derived.

The jobs apply the same operators as the close to the full tables of a data folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import parse_date
from tieout.layouts import (
    DIMENSIONS,
    LEDGER,
    LEDGER_AMOUNTS,
    LINE_ID,
    PACKAGE,
    SCOPE,
    UNIT_ATTRIBUTES,
)
from tieout.operators import ledger, package
from tieout.plans.books import Books
from tieout.plans.close import ENRICHED_LEDGER, MONTHLY_PACKAGE, RECONCILIATION
from tieout.settings import FULL_YEAR, THIRD_QUARTER, Settings
from tieout.sources import readers
from tieout.sources.tables import conform_to_schema, read_table
from tieout.storage.outputs import OutputFolder

_UNIT_MASTER_COLUMNS = ("file_month", "row_idx", *SCOPE.columns, "scope_code")


def scan_package(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Read the valid lines of the run's snapshot files, using the ``package_lines`` schema."""
    decoded = readers.read_packages(
        read_table(spark, data_dir, "package_files"), settings.months
    )
    return decoded.accepted.select("file_month", *PACKAGE.columns)


def scan_scope(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Read the rows of the run's unit-master workbooks, with their month and sheet row index."""
    return readers.read_scopes(
        read_table(spark, data_dir, "scope_workbooks"), settings.months
    ).accepted


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid records of the staged ledger files, using the ``ledger_lines`` schema."""
    decoded = readers.read_staged_ledger(read_table(spark, data_dir, "staged_files"))
    return decoded.accepted.withColumnRenamed("file_path", "source_file")


def filter_client_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop client-level and product-level detail rows from the package."""
    return package.apply_rules(_package_lines(spark, data_dir), "client_product")


def filter_account_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep package rows for asset, liability and result accounts."""
    return package.apply_rules(_package_lines(spark, data_dir), "account_class")


def filter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep package rows with non-analytical flows."""
    return package.apply_rules(_package_lines(spark, data_dir), "flow")


def drop_reported_third_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the third-party package rows reported by units, since the close recomputes them."""
    return package.apply_rules(_package_lines(spark, data_dir), "third_party")


def filter_breakdown_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop detail rows for the seven other breakdowns from the package."""
    return package.apply_rules(_package_lines(spark, data_dir), "breakdown")


def exclude_account_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop package rows whose flow is not reportable for their account."""
    return package.apply_rules(_package_lines(spark, data_dir), "account_flow")


def filter_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep package rows for units inside the reporting perimeter."""
    return package.apply_rules(_package_lines(spark, data_dir), "unit")


def cast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast package codes to strings and parse each row's reported period as a date."""
    return conform_to_schema(
        _package_lines(spark, data_dir), "package_lines"
    ).withColumn("d_pe", parse_date(F.col("d_pe")))


def project_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the package columns used by the close."""
    return package.project(_package_lines(spark, data_dir))


def normalize_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negate package amounts on liability and result accounts."""
    return package.normalize_signs(project_package(spark, data_dir))


def recode_result_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the result flow to package rows on result accounts."""
    return package.recode_result_flow(project_package(spark, data_dir))


def drop_zero_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep package rows with a non-zero amount."""
    return package.drop_zero_amounts(project_package(spark, data_dir))


def third_party_residual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the third-party residual of each reportable total."""
    return package.compute_third_party_residual(
        package.filter_reportable(_package_lines(spark, data_dir))
    )


def split_by_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reportable rows with each total replaced by its third-party residual."""
    return package.split_by_partner(
        package.filter_reportable(_package_lines(spark, data_dir))
    )


def attach_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the normalized snapshots with each unit's scope for the month."""
    books = Books.open(spark, data_dir)
    scoped = package.attach_scope(books.snapshots, books.unit_master)
    return scoped.select("file_month", *DIMENSIONS, "p_amount", "scope_code")


def zero_opening_period(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Set normalized snapshot amounts to zero for ``settings.zeroed_month``."""
    return package.zero_month(
        Books.open(spark, data_dir).snapshots, settings.zeroed_month
    )


def stamp_period(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Add a period date in the reporting year to the normalized snapshots."""
    return package.stamp_period(Books.open(spark, data_dir).snapshots, settings.year)


def ytd_to_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Convert year-to-date snapshots to unrounded monthly movements."""
    return Books.open(spark, data_dir, settings).movements


def round_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Round monthly movements to cents, keeping zero amounts."""
    return package.round_amounts(ytd_to_monthly(spark, data_dir, settings))


def alias_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unit master with each scope's reporting alias."""
    return Books.open(spark, data_dir).unit_master.select(*_UNIT_MASTER_COLUMNS)


def dedupe_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the unit master, keeping the first row per unit and month."""
    return Books.open(spark, data_dir).unit_entries.select(*_UNIT_MASTER_COLUMNS)


def conform_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform staged records to the ledger schema, keeping rejected records with their reject reason."""
    return readers.read_staged_ledger(read_table(spark, data_dir, "staged_files")).rows


def append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the lines of all ledger workbooks and staged files without deduplicating."""
    from_workbooks = readers.read_ledger_workbooks(
        read_table(spark, data_dir, "ledger_workbooks")
    ).accepted
    from_staging = readers.read_staged_ledger(
        read_table(spark, data_dir, "staged_files")
    ).accepted
    return from_workbooks.unionByName(from_staging)


def parse_posting_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger line's posting and entry dates, returning null for invalid values."""
    return ledger.parse_dates(_read_ledger_lines(spark, data_dir)).select(
        *LINE_ID, "posting_date", "entered_on"
    )


def parse_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three amount columns of each valid ledger line as numbers."""
    return ledger.parse_amounts(
        ledger.filter_valid_lines(_read_ledger_lines(spark, data_dir))
    ).select(*LINE_ID, *LEDGER_AMOUNTS)


def clean_partner_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned partner code of each ledger line."""
    return ledger.clean_partners(_read_ledger_lines(spark, data_dir)).select(
        *LINE_ID, "trading_partner", "named_partner"
    )


def default_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger line's partner, defaulting to third party when it is missing."""
    return ledger.default_partners(clean_partner_code(spark, data_dir)).drop(
        "named_partner"
    )


def align_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename ledger columns to match the package, and add the audit ID and flow."""
    return ledger.align_with_package(
        _read_ledger_lines(spark, data_dir).select(*LINE_ID, *LEDGER.columns)
    )


def filter_posting_months(
    spark: SparkSession, data_dir: str, settings: Settings = THIRD_QUARTER
) -> DataFrame:
    """Keep postings up to and including ``settings.last_month``."""
    postings = ledger.filter_through_month(
        Books.open(spark, data_dir).postings, settings.last_month
    )
    return postings.select(*LINE_ID, "ru", "pe", "p_amount")


def map_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Map each posting to its group accounts."""
    return Books.open(spark, data_dir, settings).mapped_postings.select(
        *LINE_ID, "gl_account", "ac", "p_amount"
    )


def attach_unit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with its unit's attributes from the posting month's unit master."""
    books = Books.open(spark, data_dir)
    enriched = ledger.attach_unit_attributes(books.postings, books.unit_entries)
    return enriched.select(*LINE_ID, "ru", "pe", *UNIT_ATTRIBUTES)


def attach_partner_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each posting with its partner's consolidation method for the posting month."""
    books = Books.open(spark, data_dir)
    return ledger.attach_partner_method(books.postings, books.unit_entries).select(
        *LINE_ID, "t1", "pe", "t1_method"
    )


def reconcile_differences(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Return the difference rows of the reconciliation."""
    return Books.open(spark, data_dir, settings).difference_rows


def union_with_source(
    spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
) -> DataFrame:
    """Union ledger lines and difference rows without publishing anything."""
    return Books.open(spark, data_dir, settings).reconciliation


def write_package(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish only the monthly package, and read it back from its CSV files."""
    books = Books.open(spark, data_dir, settings)
    books.require_package_months()
    return OutputFolder(spark, output_dir, settings.year).publish_csv(
        MONTHLY_PACKAGE, books.monthly_package
    )


def write_ledger(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish only the enriched ledger, and read it back from its CSV files."""
    books = Books.open(spark, data_dir, settings)
    books.require_ledger_months()
    return OutputFolder(spark, output_dir, settings.year).publish_csv(
        ENRICHED_LEDGER, books.enriched_ledger
    )


def write_reconciliation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FULL_YEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish only the reconciliation, and read it back from its CSV files."""
    books = Books.open(spark, data_dir, settings)
    books.require_package_months()
    return OutputFolder(spark, output_dir, settings.year).publish_csv(
        RECONCILIATION, books.reconciliation
    )


def _package_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "package_lines")


def _read_ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_lines")
