"""Data quality checks on the reporting packages.

The consistency checks cover all units and use the signs as stored, because they validate the
submitted data rather than the output of the close.
"""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions import codes
from tieout.functions.amounts import zero_if_null, to_cents, total
from tieout.functions.dates import period_start
from tieout.layouts import BREAKDOWNS, DIMENSIONS
from tieout.operators.package import rename_dimensions, reporting_rules
from tieout.operators.skew import with_group_totals
from tieout.settings import Settings

_CELL_KEY = ("file_month", "ru", "ac", "fl", "au")


def control_totals(movements: DataFrame, settings: Settings) -> DataFrame:
    """Return monthly totals before and after rounding, with zeros for months without movements."""
    months = movements.sparkSession.range(1, settings.last_month + 1, numPartitions=1)
    month_spine = months.select(
        period_start(settings.year, F.col("id").cast("int")).alias("pe")
    )
    rounded = to_cents("p_amount")
    return (
        movements.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("pe")
        .agg(
            total("p_amount").alias("total_unrounded"),
            total(rounded).alias("total_rounded"),
            (total(rounded) - total("p_amount")).alias("rounding_gap"),
            F.count_if(rounded != 0).alias("row_count"),
        )
    )


def filter_funnel(package_lines: DataFrame) -> DataFrame:
    """Return monthly row counts and amounts by first failed reporting rule, or ``kept`` if all rules pass."""
    failed_rules = (
        F.when(~rule.eqNullSafe(True), name) for name, rule in reporting_rules().items()
    )
    outcome = F.coalesce(*failed_rules, F.lit("kept")).alias("outcome")
    return package_lines.groupBy("file_month", outcome).agg(
        F.count("*").alias("row_count"), total("p_amount").alias("amount")
    )


def check_third_party_amounts(package_lines: DataFrame) -> DataFrame:
    """Return cells with partner rows but no total, or whose third-party amount differs from the computed remainder."""
    is_total = F.isnull("t1")
    is_third_party = codes.is_third_party()
    total_amount = total("p_amount", is_total)
    reported_amount = total("p_amount", is_third_party)
    partner_amount = total("p_amount", ~is_total & ~is_third_party)
    gap = reported_amount - (total_amount - partner_amount)
    finding = F.when(~F.bool_or(is_total), "no_total").when(
        F.bool_or(is_third_party) & (gap != 0), "third_party_differs"
    )
    return (
        rename_dimensions(package_lines)
        .filter(codes.all_null(BREAKDOWNS) & codes.none_null(_CELL_KEY))
        .groupBy(*_CELL_KEY)
        .agg(
            total_amount.alias("total_amount"),
            partner_amount.alias("partner_amount"),
            reported_amount.alias("reported_amount"),
            gap.alias("gap"),
            finding.alias("finding"),
        )
        .filter(F.isnotnull("finding"))
    )


def find_breakdown_mismatches(package_lines: DataFrame) -> DataFrame:
    """Return single-dimension breakdowns whose detail rows do not sum to their total."""
    non_null_count = reduce(
        add, (F.isnotnull(column).cast("int") for column in BREAKDOWNS)
    )
    breakdown = F.coalesce(
        *(F.when(F.isnotnull(column), column) for column in BREAKDOWNS)
    )
    breakdown_totals = (
        rename_dimensions(package_lines)
        .filter(F.isnull("t1") & codes.none_null(_CELL_KEY) & (non_null_count <= 1))
        .groupBy(*_CELL_KEY, breakdown.alias("breakdown"))
        .agg(
            F.count_distinct(F.coalesce(*BREAKDOWNS)).alias("members"),
            total("p_amount").alias("detail_amount"),
        )
    )
    # Each cell now has at most one row per breakdown, plus a total row with a null breakdown.
    cell_total = F.max(F.when(F.isnull("breakdown"), F.col("detail_amount"))).over(
        Window.partitionBy(*_CELL_KEY)
    )
    return (
        breakdown_totals.withColumn("total_amount", zero_if_null(cell_total))
        .withColumn("gap", F.col("detail_amount") - F.col("total_amount"))
        .filter(F.isnotnull("breakdown") & (F.col("gap") != 0))
    )


def find_rollforward_mismatches(package_lines: DataFrame) -> DataFrame:
    """Return balance sheet accounts whose opening balance plus movements differs from the closing balance."""
    flow = F.col("fl")
    return (
        _select_total_rows(package_lines)
        .filter(codes.is_balance_account() & codes.is_reported_flow())
        .groupBy("file_month", "ru", "ac")
        .agg(
            total("p_amount", flow == chart.OPENING_FLOW).alias("opening"),
            total("p_amount", ~flow.isin(chart.OPENING_FLOW, chart.CLOSING_FLOW)).alias(
                "movements"
            ),
            total("p_amount", flow == chart.CLOSING_FLOW).alias("closing"),
        )
        .withColumn("gap", F.col("closing") - F.col("opening") - F.col("movements"))
        .filter(F.col("gap") != 0)
    )


def check_balance_sheets(package_lines: DataFrame) -> DataFrame:
    """Check per unit and month that assets match liabilities and net result matches equity result, to the cent."""
    account, flow = F.col("ac"), F.col("fl")
    assets, liabilities, net_result = (
        total("p_amount", account.startswith(prefix) & (flow == chart.CLOSING_FLOW))
        for prefix in (chart.ASSET, chart.LIABILITY, chart.RESULT)
    )
    equity_result = total(
        "p_amount", (account == chart.RESULT_IN_EQUITY) & (flow == chart.RESULT_FLOW)
    )
    tolerance = F.lit("0.01").cast("decimal(3,2)")
    return (
        _select_total_rows(package_lines)
        .groupBy("file_month", "ru")
        .agg(
            assets.alias("assets"),
            liabilities.alias("liabilities"),
            net_result.alias("net_result"),
            equity_result.alias("equity_result"),
            (F.abs(assets - liabilities) < tolerance).alias("balanced"),
            (F.abs(net_result - equity_result) < tolerance).alias("result_agrees"),
        )
    )


def find_dropped_balances(snapshots: DataFrame) -> DataFrame:
    """Return each month a key disappears from the snapshots, with its last YTD amount and the month it reappears."""
    month = F.col("file_month")
    next_present_month = F.lead(month).over(
        Window.partitionBy(*DIMENSIONS).orderBy(month)
    )
    balances = (
        snapshots.filter(F.isnotnull("au"))
        .groupBy(*DIMENSIONS, month)
        .agg(total("p_amount").alias("last_ytd"))
        .withColumns({"gone_month": month + 1, "return_month": next_present_month})
    )
    # Bit m is set if the unit has any key in month m.
    with_month_mask = with_group_totals(
        balances, ["ru"], {"unit_months": F.bit_or(F.expr("shiftleft(1, file_month)"))}
    )
    is_dropped = (F.col("gone_month") <= 12) & ~F.col("return_month").eqNullSafe(
        F.col("gone_month")
    )
    is_unit_missing = F.bit_get("unit_months", "gone_month") == 0
    return with_month_mask.filter(is_dropped).select(
        *DIMENSIONS,
        "gone_month",
        "last_ytd",
        "return_month",
        is_unit_missing.alias("whole_unit")
    )


def _select_total_rows(package_lines: DataFrame) -> DataFrame:
    return rename_dimensions(package_lines).filter(
        codes.all_null(["t1", *BREAKDOWNS]) & F.isnotnull("ru")
    )
