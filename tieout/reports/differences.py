"""Analysis of reconciliation differences between the package and the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.errors import OutOfBalanceError
from tieout.functions import codes
from tieout.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, prorate, total
from tieout.functions.dates import month_start
from tieout.functions.series import cumulative_sums, monthly_sums
from tieout.layouts import PERIOD_KEY
from tieout.operators import reconcile
from tieout.operators.runs import group_by_consecutive_months
from tieout.operators.skew import with_group_totals
from tieout.settings import MONTHS
from tieout.storage.scratch import materialize

UNASSIGNED = "UNASSIGNED"


def verify_reconciliation(
    package: DataFrame, ledger: DataFrame, difference_rows: DataFrame
) -> DataFrame:
    """Compute and validate independent package, ledger and difference control totals per scope and month.

    Raises:
        OutOfBalanceError: Ledger plus differences, excluding lines with a null key, does not equal the package.
    """
    group_keys = ("scope_code", month_start("pe").alias("pe"))
    amount = F.col("p_amount")
    has_no_key = (~codes.none_null(["ru", "ac"])).alias("has_no_key")
    combined = (
        package.select(*group_keys, amount.alias("package"))
        .unionByName(
            ledger.select(*group_keys, amount.alias("ledger"), has_no_key),
            allowMissingColumns=True,
        )
        .unionByName(
            difference_rows.select(*group_keys, amount.alias("difference")),
            allowMissingColumns=True,
        )
    )
    totals = combined.groupBy("scope_code", "pe").agg(
        total("package").alias("package_amount"),
        total("ledger").alias("ledger_amount"),
        total("ledger", F.col("has_no_key")).alias("unoffset_amount"),
        F.count_if("has_no_key").alias("unoffset_rows"),
        total("difference").alias("difference_amount"),
        total(F.abs("difference")).alias("gross_difference"),
        F.count("difference").alias("difference_rows"),
    )
    totals = materialize(totals, "proof")
    gap = (
        F.col("ledger_amount")
        + F.col("difference_amount")
        - F.col("unoffset_amount")
        - F.col("package_amount")
    )
    mismatch = (
        totals.filter(gap != 0)
        .select("scope_code", "pe", gap.alias("gap"))
        .orderBy("pe", "scope_code")
        .first()
    )
    if mismatch:
        raise OutOfBalanceError(
            f"scope {mismatch.scope_code} is out of balance by {mismatch.gap} in {mismatch.pe:%Y-%m}"
        )
    return totals


def get_largest_differences(differences: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N unit and result account pairs by absolute difference for each scope and month."""
    amount_columns = ("package_amount", "ledger_amount", "difference")
    by_account = (
        differences.filter(codes.is_result_account())
        .groupBy("scope_code", "pe", "ru", "ac")
        .agg(*(total(name).alias(name) for name in amount_columns))
        .filter(F.col("difference") != 0)
    )
    by_account = materialize(by_account, "differences")
    abs_difference = F.abs("difference")
    # Compute only the rank over this window so Spark can apply the top-N limit per task before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("scope_code", "pe").orderBy(
            abs_difference.desc(), "ru", "ac"
        )
    )
    top_rows = by_account.withColumn("rank_no", rank).filter(F.col("rank_no") <= top_n)
    gross_totals = by_account.groupBy("scope_code", "pe").agg(
        total(abs_difference).alias("gross")
    )
    gross_share = abs_difference.cast("double") / F.col("gross").cast("double")
    return top_rows.join(gross_totals, ["scope_code", "pe"]).select(
        "scope_code",
        "pe",
        "rank_no",
        "ru",
        "ac",
        *amount_columns,
        gross_share.alias("gross_share"),
    )


def compute_ageing(
    differences: DataFrame, year: int, threshold: Decimal = Decimal(1)
) -> DataFrame:
    """Find spans of consecutive months with an open cumulative difference per unit, result account and partner."""
    series = (
        differences.filter(codes.is_result_account() & (F.year("pe") == year))
        .groupBy("ru", "ac", "t1")
        .agg(monthly_sums("difference", MONTHS).alias("amounts"))
    )
    open_months = (
        series.select(
            "ru",
            "ac",
            "t1",
            F.posexplode(cumulative_sums("amounts")).alias("position", "balance"),
        )
        .withColumn("month", F.col("position") + 1)
        .filter(F.abs("balance") >= threshold)
    )
    open_periods = group_by_consecutive_months(
        open_months, ["ru", "ac", "t1"], "month"
    ).agg(
        F.min("month").alias("from_month"),
        F.count("*").cast("int").alias("months_open"),
        F.when(F.max("month") < 12, F.max("month") + 1).alias("cleared_month"),
        F.max(F.abs("balance")).alias("peak_amount"),
        F.max_by("balance", "month").alias("last_amount"),
    )
    return open_periods.drop("run")


def find_explaining_amounts(package: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find single ledger amounts, or pairs of amounts, whose removal would clear a key's monthly difference.

    Solves the two-sum problem without enumerating pairs. An amount can pair only with its complement
    (``-difference - amount``), so both are grouped by the smaller of the two, and the number of
    combinations is derived from their line counts.
    """
    combined = reconcile.prepare_package_side(package).unionByName(
        reconcile.prepare_ledger_side(ledger, "month")
    )
    by_amount = combined.groupBy(
        *PERIOD_KEY, F.col("ledger_amount").alias("amount")
    ).agg(
        F.sum("ledger_rows").alias("lines"),
        F.sum("package_rows").alias("package_rows"),
        (total("package_amount") - total("ledger_amount")).alias("share"),
    )
    key_aggs = {
        "difference": F.sum("share"),
        "is_reported": F.bool_or(F.col("package_rows") > 0),
    }
    amount = F.col("amount")
    difference = F.col("difference")
    candidates = with_group_totals(by_amount, PERIOD_KEY, key_aggs).filter(
        F.col("is_reported") & (difference != 0) & (amount != 0)
    )
    amount_pairs = candidates.groupBy(
        *PERIOD_KEY, "difference", F.least(amount, -difference - amount)
    ).agg(
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
        F.min("lines").alias("few"),
        F.max("lines").alias("many"),
    )
    low, high, min_lines, max_lines = map(F.col, ("low", "high", "few", "many"))
    is_single_match = low == -difference
    pair_count = F.when(low < high, min_lines * max_lines).otherwise(
        F.shiftright(max_lines * (max_lines - 1), 1)
    )
    match_count = F.when(is_single_match, max_lines).when(
        low + high == -difference, pair_count
    )
    return amount_pairs.select(
        *PERIOD_KEY,
        "difference",
        low.cast(AMOUNT_TYPE).alias("amount_1"),
        F.when(~is_single_match, high).cast(AMOUNT_TYPE).alias("amount_2"),
        match_count.alias("ways"),
    ).filter(F.col("ways") > 0)


def allocate_to_profit_centers(package: DataFrame, ledger: DataFrame) -> DataFrame:
    """Allocate each result account's monthly difference to profit centers, weighted by gross postings.

    Allocations are truncated to cents. The remainder goes to the profit center with the largest weight,
    so they sum exactly to the difference.
    """
    group_keys = ["ru", "ac", "pe"]
    unassigned = F.lit(UNASSIGNED)
    reported = package.select(
        *group_keys,
        unassigned.alias("profit_center"),
        F.col("p_amount").alias("reported"),
    )
    posted = ledger.withColumn("pe", month_start("pe")).select(
        *group_keys,
        F.coalesce("profit_center", unassigned).alias("profit_center"),
        F.col("p_amount").alias("posted"),
    )
    by_profit_center = (
        reported.unionByName(posted, allowMissingColumns=True)
        .filter(F.isnotnull("ru") & codes.is_result_account())
        .groupBy(*group_keys, "profit_center")
        .agg(
            F.bool_or(F.isnull("reported")).alias("has_postings"),
            total("reported").alias("reported"),
            total("posted").alias("ledger_amount"),
            total(F.abs("posted")).alias("weight"),
        )
    )
    weight_sort_key = F.when(
        F.col("has_postings"),
        F.struct((-F.col("weight")).alias("lightness"), "profit_center"),
    )
    group_aggs = {
        "difference": F.sum(F.col("reported") - F.col("ledger_amount")),
        "total_weight": F.sum("weight"),
        "heaviest": F.min(weight_sort_key),
    }
    is_largest_center = F.col("profit_center") == F.coalesce(
        "heaviest.profit_center", unassigned
    )
    allocations = (
        with_group_totals(by_profit_center, group_keys, group_aggs)
        .filter(F.col("has_postings") | is_largest_center)
        .withColumn(
            "share",
            prorate(F.col("difference"), F.col("weight"), F.col("total_weight")),
        )
    )
    remainder = F.when(
        is_largest_center, F.col("difference") - F.col("shared")
    ).otherwise(0)
    return (
        with_group_totals(allocations, group_keys, {"shared": F.sum("share")})
        .select(
            *group_keys,
            "profit_center",
            "ledger_amount",
            (F.col("share") + remainder).cast(TOTAL_TYPE).alias("allocated"),
        )
        .withColumn("reported_amount", F.col("ledger_amount") + F.col("allocated"))
    )
