"""Financial statements built from the monthly package and the ledger, without currency conversion."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions import codes
from tieout.functions.amounts import TOTAL_TYPE, total
from tieout.functions.dates import month_start
from tieout.functions.series import cumulative_sums, monthly_sums
from tieout.operators.skew import lookup_join
from tieout.settings import MONTHS

_PERCENTAGE_PATTERN = r"\A([0-9]{1,3}(?:\.[0-9]{1,2})?)%?\z"
_RATE_TYPE = "decimal(5,4)"
_SHARE_TYPE = "decimal(13,12)"


def roll_up_package(package: DataFrame) -> DataFrame:
    """Aggregate monthly and year-to-date amounts per account at unit, scope and group level."""
    amounts = {
        "third_party": total("p_amount", codes.is_third_party()),
        "intercompany": total("p_amount", ~codes.is_third_party()),
        "total": total("p_amount"),
    }
    levels = [
        ["scope_code", "ru", "ac", "pe"],
        ["scope_code", "ac", "pe"],
        ["ac", "pe"],
    ]
    level = (
        F.when(F.grouping("ru") == 0, "unit")
        .when(F.grouping("scope_code") == 0, "scope")
        .otherwise("group")
    )
    totals = package.groupingSets(levels, *levels[0]).agg(
        level.alias("rollup_level"),
        *(amount.alias(name) for name, amount in amounts.items()),
    )
    year_to_date = F.sum("total").over(
        Window.partitionBy("scope_code", "ru", "ac").orderBy("pe")
    )
    return totals.select(
        "rollup_level", *levels[0], *amounts, year_to_date.alias("ytd_total")
    )


def pivot_result_by_month(package: DataFrame) -> DataFrame:
    """Pivot each unit's result (P&L) accounts to one column per month."""
    month_columns = (
        total("p_amount", F.month("pe") == month).alias(f"m{month:02d}")
        for month in MONTHS
    )
    by_account = package.filter(codes.is_result_account()).groupBy(
        "scope_code", "ru", "ac"
    )
    return by_account.agg(*month_columns, total("p_amount").alias("year_total"))


def consolidate_result(package: DataFrame, unit_entries: DataFrame) -> DataFrame:
    """Compute each scope's result, weighted by consolidation rate and net of intercompany eliminations.

    Transactions between units of the same scope are eliminated at the lower of their two rates. Rates apply per month.
    """

    def rate_columns(key: str) -> list[Column]:
        return [
            F.col("file_month"),
            F.col("unit_code").alias(key),
            _parse_rate("conso_pct").alias(f"{key}_rate"),
        ]

    results = package.filter(codes.is_result_account()).withColumn(
        "file_month", F.month("pe")
    )
    with_unit_rate = lookup_join(
        results, unit_entries.select(*rate_columns("ru")), ["file_month", "ru"]
    )
    joined = lookup_join(
        with_unit_rate,
        unit_entries.select(*rate_columns("t1"), "scope_alias"),
        ["file_month", "t1"],
    )

    unit_rate = _rate_or_zero("ru_rate")
    partner_rate = _rate_or_zero("t1_rate")
    weighted = total(F.col("p_amount") * unit_rate)
    eliminated = total(
        F.col("p_amount") * F.least(unit_rate, partner_rate),
        F.col("scope_alias") == F.col("scope_code"),
    )
    return joined.groupBy("scope_code", "ac", "pe").agg(
        total("p_amount").alias("reported"),
        weighted.alias("weighted"),
        eliminated.alias("eliminated"),
        (weighted - eliminated).alias("consolidated"),
    )


def split_result_by_owner(package: DataFrame, unit_entries: DataFrame) -> DataFrame:
    """Allocate each scope's monthly result between the owners of the parent and minority interests.

    The allocation depends on the unit's consolidation method. Line-by-line units are included at their
    consolidation rate (100% by default for full consolidation), and the excess over the financial interest goes
    to minorities. Equity-method units are included at their financial interest. The remainder is ``outside`` the
    group. A unit is ``unrated`` if it is missing from the unit master, has an unknown method or lacks a required
    percentage. Owners, minorities, outside and unrated therefore sum to ``reported``.
    """
    method = F.col("conso_method")
    interest = _parse_share("fin_pct")
    rate = F.when((method == chart.FULL_METHOD) & F.isnull("conso_pct"), 1).otherwise(
        _parse_share("conso_pct")
    )
    shares = unit_entries.select(
        "file_month",
        F.col("unit_code").alias("ru"),
        (method == chart.EQUITY_METHOD).alias("is_at_equity"),
        F.when(method.isin(*chart.LINE_BY_LINE_METHODS), rate)
        .when(method.isin(chart.EQUITY_METHOD, chart.EXCLUDED_METHOD), 0)
        .alias("rate"),
        F.when(method == chart.EXCLUDED_METHOD, 0)
        .otherwise(interest)
        .alias("interest"),
    )
    results = package.filter(codes.is_result_account()).withColumn(
        "file_month", F.month("pe")
    )
    unit_totals = results.groupBy("scope_code", "pe", "file_month", "ru").agg(
        total("p_amount").alias("result")
    )
    has_rates = codes.none_null(["rate", "interest"])

    def weighted_total(share_column: str, condition: Column = has_rates) -> Column:
        return total(
            F.col("result").cast("decimal(24,2)")
            * F.col(share_column).cast(_SHARE_TYPE),
            condition,
        )

    totals = (
        lookup_join(unit_totals, shares, ["file_month", "ru"])
        .groupBy("scope_code", "pe")
        .agg(
            total("result").alias("reported"),
            weighted_total("rate").alias("consolidated_units"),
            weighted_total("interest", has_rates & F.col("is_at_equity")).alias(
                "at_equity"
            ),
            weighted_total("interest").alias("owners"),
            total("result", ~has_rates).alias("unrated"),
        )
    )
    return totals.selectExpr(
        *totals.columns[:-1],
        "consolidated_units + at_equity - owners AS minorities",
        "reported - unrated - consolidated_units - at_equity AS outside",
        "unrated",
    )


def aggregate_volume_by_method(ledger: DataFrame) -> DataFrame:
    """Aggregate ledger volume by scope, month and the consolidation methods of unit and partner."""
    group_keys = ("scope_code", "pe", "conso_method", "t1_method")
    aggregates = {
        "row_count": F.count("*"),
        "debit_amount": total("p_amount", F.col("p_amount") > 0),
        "credit_amount": total("p_amount", F.col("p_amount") < 0),
    }
    by_pair = ledger.withColumn("pe", month_start("pe")).groupBy(
        *group_keys, "ru", "t1"
    )
    return (
        by_pair.agg(*(aggregates[name].alias(name) for name in aggregates))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            F.count_distinct("ru").alias("unit_count"),
            F.count_distinct(F.when(~codes.is_third_party(), F.col("t1"))).alias(
                "partner_count"
            ),
        )
    )


def build_snapshots_from_ledger(ledger: DataFrame, year: int) -> DataFrame:
    """Build the year-to-date snapshots that units would submit if they reported exactly what they posted.

    As in a package, income is positive and each account has a total row with a null partner. Each series
    starts in the month of its first posting.
    """
    results = ledger.filter(
        codes.is_result_account() & F.isnotnull("ru") & (F.year("pe") == year)
    )
    series = (
        results.withColumn("t1", F.explode(F.array("t1", F.lit(None))))
        .groupBy("ru", "ac", "t1")
        .agg(
            F.min(F.month("pe")).alias("first_month"),
            monthly_sums("p_amount", MONTHS).alias("amounts"),
        )
    )
    return (
        series.select(
            "*", F.posexplode(cumulative_sums("amounts")).alias("position", "ytd")
        )
        .filter(F.col("position") + 1 >= F.col("first_month"))
        .select(
            (F.col("position") + 1).alias("file_month"),
            F.col("ru").alias("d_ru"),
            F.col("ac").alias("d_ac"),
            F.lit(chart.CLOSING_FLOW).alias("d_fl"),
            F.lit(chart.LEDGER_AUDIT_ID).alias("d_au"),
            F.col("t1").alias("d_t1"),
            (-F.col("ytd")).cast(TOTAL_TYPE).alias("p_amount"),
        )
    )


def _parse_rate(pct_column: str) -> Column:
    return (
        F.regexp_extract(pct_column, _PERCENTAGE_PATTERN, 1).try_cast("decimal(5,2)")
        / 100
    ).cast(_RATE_TYPE)


def _parse_share(pct_column: str) -> Column:
    """Parse a percentage with any number of decimals into a fraction, or null if it is invalid or above 100."""
    percent = F.regexp_extract(pct_column, r"\A([0-9]+(?:\.[0-9]+)?)%?\z", 1).try_cast(
        "decimal(13,10)"
    )
    return F.when(percent <= 100, percent * Decimal("0.01")).cast(_SHARE_TYPE)


def _rate_or_zero(rate_column: str) -> Column:
    """Default the rate to 0 for units that are missing from the unit master or have an unparseable percentage."""
    return F.coalesce(rate_column, F.lit(0).cast(_RATE_TYPE))
