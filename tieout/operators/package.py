"""Convert raw year-to-date (YTD) snapshots to monthly movements.

The month stays a column throughout, so a single query plan processes all months.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions import codes
from tieout.functions.amounts import TOTAL_TYPE, to_cents, total
from tieout.functions.dates import period_start
from tieout.layouts import (
    CLIENT_PRODUCT_BREAKDOWNS,
    DIMENSIONS,
    KEY,
    MONTHLY_PACKAGE_COLUMNS,
    OTHER_BREAKDOWNS,
)
from tieout.operators.scope import default_scope
from tieout.operators.skew import lookup_join
from tieout.settings import MONTHS, Settings

# Grouping key shared by a total row and its partner rows.
TOTAL_KEY = ("file_month", "d_ca", "d_dp", "d_pe", "ru", "ac", "fl", "au")


def reporting_rules() -> dict[str, Column]:
    """Return the predicates a raw row must satisfy to be reported, keyed by what each one filters out.

    A snapshot contains most amounts several times; these rules prevent double counting.
    """
    account, flow = F.col("d_ac"), F.col("d_fl")
    is_result = codes.is_result_account("d_ac")
    is_closing = flow == chart.CLOSING_FLOW
    is_duplicate_result = (account == chart.RESULT_IN_EQUITY) & (
        flow == chart.RESULT_FLOW
    )
    return {
        "client_product": codes.all_null(CLIENT_PRODUCT_BREAKDOWNS),
        "account_class": codes.is_balance_account("d_ac") | is_result,
        "flow": codes.is_reported_flow("d_fl"),
        "third_party": ~codes.is_third_party("d_t1"),
        "breakdown": codes.all_null(OTHER_BREAKDOWNS),
        # Result accounts are reported by their closing balance, all others by their movements.
        "account_flow": (is_result == is_closing) & ~is_duplicate_result,
        "unit": F.col("d_ru").startswith(chart.UNIT_PREFIX),
    }


def apply_rules(package_lines: DataFrame, *names: str) -> DataFrame:
    """Filter raw rows by the named reporting rules, or by all rules if no names are given."""
    rules = reporting_rules()
    return package_lines.filter(reduce(and_, (rules[name] for name in names or rules)))


def rename_dimensions(package_lines: DataFrame) -> DataFrame:
    """Rename the unit, account, flow, audit ID and partner columns to their reporting names."""
    return package_lines.withColumnsRenamed({f"d_{name}": name for name in DIMENSIONS})


def project(package_lines: DataFrame) -> DataFrame:
    """Rename the dimensions and select the columns needed for the financial close."""
    return rename_dimensions(package_lines).select(*TOTAL_KEY, "t1", "p_amount")


def normalize_signs(rows: DataFrame) -> DataFrame:
    """Negate liability and result amounts to match the ledger's sign convention, where credits are negative."""
    amount = F.col("p_amount")
    is_credit = codes.starts_with_any("ac", (chart.LIABILITY, chart.RESULT))
    return rows.withColumn("p_amount", F.when(is_credit, -amount).otherwise(amount))


def recode_result_flow(rows: DataFrame) -> DataFrame:
    """Assign the result flow to result accounts so they match the ledger postings."""
    return rows.withColumn(
        "fl",
        F.when(codes.is_result_account(), chart.RESULT_FLOW).otherwise(F.col("fl")),
    )


def filter_reportable(
    package_lines: DataFrame, months: Sequence[int] = MONTHS
) -> DataFrame:
    """Return the signed totals (null ``t1``) and named-partner amounts for the given snapshot months."""
    snapshots = package_lines.filter(F.col("file_month").isin(*months))
    return (
        snapshots.transform(apply_rules)
        .transform(project)
        .transform(normalize_signs)
        .transform(recode_result_flow)
    )


def compute_third_party_residual(rows: DataFrame) -> DataFrame:
    """Subtract the named-partner amounts from each total, treating a missing total as zero."""
    groups = rows.filter(codes.none_null(TOTAL_KEY)).groupBy(*TOTAL_KEY)
    return groups.agg(
        F.lit(chart.THIRD_PARTY).alias("t1"),
        total(_third_party_share()).alias("p_amount"),
    )


def split_by_partner(rows: DataFrame) -> DataFrame:
    """Replace totals with their third-party residuals, leaving named-partner rows unchanged."""
    return rows.filter(F.isnotnull("t1")).unionByName(
        compute_third_party_residual(rows)
    )


def drop_zero_amounts(rows: DataFrame) -> DataFrame:
    """Drop rows with a zero amount. Rows with a null amount are kept."""
    return rows.filter(~F.col("p_amount").eqNullSafe(0))


def normalize(package_lines: DataFrame) -> DataFrame:
    """Return signed YTD amounts per named partner, plus the computed third-party residuals."""
    partner_amounts = (
        filter_reportable(package_lines)
        .transform(split_by_partner)
        .transform(drop_zero_amounts)
    )
    return partner_amounts.select("file_month", *DIMENSIONS, "p_amount")


def partner_shares(rows: DataFrame) -> DataFrame:
    """Return the same amounts as ``split_by_partner`` without aggregating the residuals.

    A total is assigned to third parties; a named-partner row is emitted along with an offsetting third-party row.
    Jobs that aggregate downstream use this form to avoid a shuffle and a second scan.
    """
    partner_entry = F.struct("t1", "p_amount")
    residual_entry = F.struct(
        F.when(codes.none_null(TOTAL_KEY), chart.THIRD_PARTY).alias("t1"),
        _third_party_share().alias("p_amount"),
    )
    other_columns = rows.drop("t1", "p_amount").columns
    return rows.select(
        *other_columns, F.inline(F.array(partner_entry, residual_entry))
    ).filter(F.isnotnull("t1"))


def attach_scope(rows: DataFrame, unit_master: DataFrame) -> DataFrame:
    """Add the unit's scope as of each row's month, defaulting to OTHER for unmatched units.

    A unit listed twice counts twice. Amounts are multiplied by the entry count instead of duplicating rows,
    so duplicates in the unit master cannot cause join fan-out.
    """
    entry_counts = unit_master.groupBy(
        "file_month", F.col("unit_code").alias("ru"), "scope_code"
    ).agg(F.count("*").alias("_listings"))
    joined = lookup_join(rows, entry_counts, ["file_month", "ru"])
    amount = (F.col("p_amount") * F.coalesce("_listings", F.lit(1))).cast(TOTAL_TYPE)
    return (
        joined.withColumn("p_amount", amount).drop("_listings").transform(default_scope)
    )


def zero_month(rows: DataFrame, month: int | None) -> DataFrame:
    """Set the amounts of the given snapshot month to zero. No-op if ``month`` is None."""
    if month is None:
        return rows
    return rows.withColumn(
        "p_amount", F.when(F.col("file_month") == month, 0).otherwise(F.col("p_amount"))
    )


def ytd_to_monthly(
    rows: DataFrame, keys: Sequence[str], months: Sequence[int]
) -> DataFrame:
    """Compute the month-over-month change in the YTD amount for each key and requested month.

    Each amount is emitted for its own month and reversed in the next. Unlike a ``lag`` window, this also
    reverses keys that are missing from the next snapshot, and allows partial aggregation before the shuffle.
    """
    month = F.col("file_month")
    amount = F.col("p_amount")
    current_entry = F.struct(month, amount)
    reversal_entry = F.struct(
        (month + 1).alias("file_month"), (-amount).alias("p_amount")
    )
    entries = rows.select(
        *keys, F.inline(F.array(current_entry, reversal_entry))
    ).filter(month.isin(*months))
    return entries.groupBy(*keys, "file_month").agg(total(amount).alias("p_amount"))


def stamp_period(rows: DataFrame, year: int) -> DataFrame:
    """Replace ``file_month`` with ``pe``, the first day of that month in the reporting year."""
    return rows.withColumn("pe", period_start(year, "file_month")).drop("file_month")


def round_amounts(rows: DataFrame) -> DataFrame:
    """Round amounts to cents using half-even rounding."""
    return rows.withColumn("p_amount", to_cents("p_amount"))


def get_required_snapshot_months(months: Sequence[int]) -> list[int]:
    """Return the snapshot months needed to compute movements for the given months."""
    return [month for month in MONTHS if month in months or month + 1 in months]


def movements(
    package_lines: DataFrame,
    unit_master: DataFrame,
    settings: Settings,
    months: Sequence[int] | None = None,
) -> DataFrame:
    """Compute unrounded movements per key and period for ``months``, which defaults to ``settings.months``.

    Scope is part of the key, so a scope change transfers the unit's full YTD amount to the new scope. The plan
    uses one scan and one aggregation, so it also supports streaming snapshot rows.
    """
    months = settings.months if months is None else months
    return (
        filter_reportable(package_lines, get_required_snapshot_months(months))
        .filter(F.isnotnull("au"))
        .transform(attach_scope, unit_master)
        .transform(zero_month, settings.zeroed_month)
        .transform(partner_shares)
        .transform(ytd_to_monthly, KEY, months)
        .transform(stamp_period, settings.year)
    )


def round_and_drop_zeros(unrounded_movements: DataFrame) -> DataFrame:
    """Round movements to cents, drop zero amounts and select the monthly package columns."""
    return (
        unrounded_movements.transform(round_amounts)
        .transform(drop_zero_amounts)
        .select(*MONTHLY_PACKAGE_COLUMNS)
    )


def _third_party_share() -> Column:
    amount = F.col("p_amount")
    return F.when(F.isnull("t1"), amount).otherwise(-amount)
