"""Named DataFrames for every dataset derived during a financial close."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.errors import MissingMonthsError
from tieout.layouts import ENRICHED_LEDGER_COLUMNS, LINE_ID
from tieout.operators import ledger, package, reconcile, scope
from tieout.settings import FULL_YEAR, Settings
from tieout.sources.tables import conform_to_schema, read_table
from tieout.storage.sizes import repartition_small_table


class Books:
    """Input and derived DataFrames for one reporting year, through the configured last month.

    The inputs are ``package_lines``, ``ledger_lines``, ``scope_rows``, ``account_map`` and
    ``scope_aliases``. They are loaded lazily, so a job only requires the inputs it reads.
    """

    def __init__(
        self, loader: Callable[[str], DataFrame], settings: Settings = FULL_YEAR
    ):
        self.input = cache(loader)
        self.settings = settings

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = FULL_YEAR
    ) -> "Books":
        """Create an instance backed by the Parquet tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir), settings)

    @classmethod
    def of(cls, settings: Settings = FULL_YEAR, **inputs: DataFrame) -> "Books":
        """Create an instance from DataFrames keyed by input name, casting each to its input schema."""
        return cls(lambda name: conform_to_schema(inputs[name], name), settings)

    def replacing(
        self, settings: Settings | None = None, **overrides: DataFrame
    ) -> "Books":
        """Return a copy with the given settings or inputs overridden."""
        return Books(
            lambda name: overrides[name] if name in overrides else self.input(name),
            settings or self.settings,
        )

    @cached_property
    def unit_master(self) -> DataFrame:
        """All monthly unit master rows, with their reporting scope codes."""
        return scope.alias_scopes(self.input("scope_rows"), self.input("scope_aliases"))

    @cached_property
    def unit_entries(self) -> DataFrame:
        """The unit master, deduplicated to one row per month and unit."""
        return scope.deduplicate_unit_entries(self.unit_master)

    @cached_property
    def snapshots(self) -> DataFrame:
        """Signed year-to-date amounts by partner, for all twelve months."""
        return package.normalize(self.input("package_lines"))

    @cached_property
    def movements(self) -> DataFrame:
        """Unrounded monthly movements, including zero amounts."""
        return package.movements(
            self.input("package_lines"), self.unit_master, self.settings
        )

    @cached_property
    def monthly_package(self) -> DataFrame:
        return package.round_and_drop_zeros(self.movements)

    @cached_property
    def raw_lines(self) -> DataFrame:
        """Raw ledger lines, partitioned for parsing."""
        return repartition_small_table(self.input("ledger_lines"), *LINE_ID)

    @cached_property
    def postings(self) -> DataFrame:
        """Valid ledger lines for all months, parsed into typed postings."""
        return ledger.clean_ledger_lines(self.raw_lines)

    @cached_property
    def ledger_rejects(self) -> DataFrame:
        return ledger.filter_rejected_lines(self.input("ledger_lines"))

    @cached_property
    def mapped_postings(self) -> DataFrame:
        """Postings through the configured last month, with their group account."""
        ytd_postings = ledger.filter_through_month(
            self.postings, self.settings.last_month
        )
        return ledger.map_accounts(ytd_postings, self.input("account_map"))

    @cached_property
    def scoped_postings(self) -> DataFrame:
        """Mapped postings with unit attributes, which is sufficient for reconciliation."""
        return ledger.attach_unit_attributes(self.mapped_postings, self.unit_entries)

    @cached_property
    def enriched_postings(self) -> DataFrame:
        """Mapped postings with all master data, retaining the source file and line columns."""
        ytd_postings = ledger.filter_through_month(
            self.postings, self.settings.last_month
        )
        return ledger.enrich_postings(
            ytd_postings, self.input("account_map"), self.unit_entries
        )

    @cached_property
    def ledger_and_rejects(self) -> DataFrame:
        """The enriched ledger, plus one row per invalid line with its raw data in a ``reject`` struct."""
        parsed = ledger.clean_keeping_rejects(self.raw_lines, self.settings.last_month)
        enriched = ledger.enrich_postings(
            parsed, self.input("account_map"), self.unit_entries
        )
        return enriched.select(*ENRICHED_LEDGER_COLUMNS, "reject")

    @cached_property
    def enriched_ledger(self) -> DataFrame:
        return self.enriched_postings.select(*ENRICHED_LEDGER_COLUMNS)

    @cached_property
    def difference_rows(self) -> DataFrame:
        """Reconciliation differences (package minus ledger) per key and period."""
        return reconcile.compute_differences(
            self.monthly_package, self.scoped_postings, self.settings.grain
        )

    @cached_property
    def reconciliation(self) -> DataFrame:
        return reconcile.union_ledger_and_differences(
            self.enriched_ledger, self.difference_rows
        )

    @cached_property
    def monthly_totals(self) -> DataFrame:
        """Package and ledger amounts and row counts per key and month."""
        return reconcile.compute_side_totals(
            self.monthly_package, self.scoped_postings, "month"
        )

    @cached_property
    def monthly_differences(self) -> DataFrame:
        return reconcile.classify_differences(self.monthly_totals)

    def require_package_months(self, months: Sequence[int] | None = None) -> None:
        """Raise ``MissingMonthsError`` if any of ``months`` (default: the run's months) lacks package or scope rows.

        A missing snapshot would be misread as a reversal of every balance, and a missing unit master as
        every unit moving to the OTHER scope.
        """
        inputs = {
            "package": self.input("package_lines"),
            "scope": self.input("scope_rows"),
        }
        missing = _find_missing_months(inputs, months or self.settings.months)
        if missing:
            raise MissingMonthsError(missing)

    def require_ledger_months(self) -> None:
        """Raise ``MissingMonthsError`` if a month of the run, up to the latest posting month, lacks scope rows."""
        missing = _find_missing_months(
            {"scope": self.input("scope_rows")}, self.settings.months
        ).get("scope")
        if not missing:
            return
        latest_month = self.postings.agg(F.max(F.month("pe"))).first()[0] or 0
        missing_required = [month for month in missing if month <= latest_month]
        if missing_required:
            raise MissingMonthsError({"scope": missing_required})


def _find_missing_months(
    inputs: Mapping[str, DataFrame], months: Sequence[int]
) -> dict[str, list[int]]:
    tagged = (rows.select(F.lit(name), "file_month") for name, rows in inputs.items())
    input_months = reduce(DataFrame.union, tagged).filter(
        F.col("file_month").isin(*months)
    )
    present = set(map(tuple, input_months.distinct().collect()))
    missing_by_input = {
        name: [month for month in months if (name, month) not in present]
        for name in inputs
    }
    return {name: missing for name, missing in missing_by_input.items() if missing}
