"""Currency translation from the units' local currencies to euros at monthly exchange rates.

A unit's currency comes from that month's unit master. Missing, null or zero rates are forward-filled from
the latest earlier rate, independently for the average and closing rates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions import codes
from tieout.functions.amounts import RATE_TYPE, zero_if_null, to_cents, total
from tieout.functions.dates import period_start
from tieout.operators.skew import lookup_join
from tieout.settings import MONTHS

_RATE_COLUMNS = ("average_rate", "closing_rate", "opening_rate")


def get_monthly_rates(exchange_rates: DataFrame, year: int) -> DataFrame:
    """Return effective rates per ``currency`` and ``file_month``. The opening rate is the prior month's closing rate."""
    month = F.col("file_month")
    rate_month = F.col("rate_month")

    def latest_rate(rate_column: str, lag_months: int = 0) -> Column:
        is_applicable = (F.col(rate_column) > 0) & (
            rate_month <= F.add_months(period_start(year, month), -lag_months)
        )
        return F.max(
            F.when(is_applicable, F.struct(rate_month, "rate_id", rate_column))
        )[rate_column]

    by_month = exchange_rates.withColumn(
        "file_month", F.explode(F.lit(list(MONTHS)))
    ).groupBy("currency", month)
    rates = by_month.agg(
        latest_rate("average_rate"),
        latest_rate("closing_rate"),
        latest_rate("closing_rate", 1),
    )
    return rates.toDF("currency", "file_month", *_RATE_COLUMNS)


def with_rates(df: DataFrame, unit_entries: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the unit's ``currency`` and exchange rates for the month of ``pe``, or nulls if there is no match."""
    currencies = unit_entries.selectExpr(
        "file_month", "unit_code AS ru", "d_cu AS currency"
    )
    unit_rates = lookup_join(
        currencies, rates, ["currency", "file_month"], spread_by=["ru"]
    )
    is_in_euros = F.col("currency") == chart.GROUP_CURRENCY
    unit_rates = unit_rates.withColumns(
        {name: F.when(is_in_euros, 1).otherwise(F.col(name)) for name in _RATE_COLUMNS}
    )
    return lookup_join(
        df.withColumn("file_month", F.month("pe")), unit_rates, ["file_month", "ru"]
    ).drop("file_month")


def get_results_with_rates(
    package: DataFrame, unit_entries: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate result accounts by unit and month, adding ``row_count``, exchange rates and a ``translatable`` flag."""
    by_unit = package.filter(codes.is_result_account()).groupBy(
        "scope_code", "ru", "ac", "pe"
    )
    totals = by_unit.agg(
        total("p_amount").alias("p_amount"), F.count("*").alias("row_count")
    )
    return with_rates(totals, unit_entries, rates).withColumn(
        "translatable", codes.none_null(_RATE_COLUMNS[:2])
    )


def translate_result(results: DataFrame) -> DataFrame:
    """Translate results per scope, account and month at average and closing rates, with a year-to-date total.

    Amounts are rounded only after aggregation.
    """

    def translated_total(rate_column: str) -> Column:
        return zero_if_null(
            to_cents(
                F.sum(
                    F.when(
                        F.col("translatable"),
                        _convert_to_euros(F.col("p_amount"), rate_column),
                    )
                )
            )
        )

    totals = results.groupBy("scope_code", "ac", "pe").agg(
        translated_total("average_rate").alias("at_average"),
        translated_total("closing_rate").alias("at_closing"),
        F.sum(F.when(F.col("translatable"), 0).otherwise(F.col("row_count"))).alias(
            "untranslated_rows"
        ),
    )
    return totals.select(
        *totals.columns[:-1],
        (F.col("at_closing") - F.col("at_average")).alias("rate_difference"),
        F.sum("at_average")
        .over(Window.partitionBy("scope_code", "ac").orderBy("pe"))
        .alias("ytd_at_average"),
        "untranslated_rows",
    )


def find_untranslated_units(results: DataFrame) -> DataFrame:
    """Return the units and months that lack a currency or exchange rate, with the excluded row count and amount."""
    untranslated = results.filter(~F.col("translatable")).groupBy(
        "ru", "pe", "currency"
    )
    reason = (
        F.when(F.isnull("currency"), "no_currency").otherwise("no_rate").alias("reason")
    )
    return untranslated.agg(
        reason,
        F.sum("row_count").alias("row_count"),
        total("p_amount").alias("local_amount"),
    )


def translate_balance_sheet(
    snapshots: DataFrame, unit_entries: DataFrame, rates: DataFrame, year: int
) -> DataFrame:
    """Roll each unit's balance-sheet accounts forward in euros through all twelve months.

    Balances are translated at closing rates and movements at the average rate. The residual between opening
    and closing is the ``exchange_effect``, and its running total is the translation ``reserve``.
    """
    month = F.col("file_month")
    opening_balance = total(
        "p_amount", (month == 1) & (F.col("fl") == chart.OPENING_FLOW)
    )
    aggregates = [
        opening_balance,
        *(total("p_amount", month == month_number) for month_number in MONTHS),
    ]
    by_account = snapshots.filter(codes.is_balance_account()).groupBy("ru", "ac")
    balances = by_account.agg(F.array(*map(to_cents, aggregates)).alias("balances"))
    monthly_balances = balances.withColumn(
        "file_month", F.explode(F.lit(list(MONTHS)))
    ).select(
        "ru",
        "ac",
        period_start(year, month).alias("pe"),
        F.get("balances", month - 1).alias("previous"),
        F.get("balances", month).alias("local_balance"),
    )

    previous = F.col("previous")
    balance = F.col("local_balance")
    opening = to_cents(_convert_to_euros(previous, "opening_rate"))
    closing = to_cents(_convert_to_euros(balance, "closing_rate"))
    movement = to_cents(_convert_to_euros(balance - previous, "average_rate"))
    roll_forward = with_rates(monthly_balances, unit_entries, rates).select(
        "ru",
        "ac",
        "pe",
        "currency",
        balance,
        opening.alias("opening"),
        movement.alias("movement"),
        (closing - opening - movement).alias("exchange_effect"),
        closing.alias("closing"),
    )
    ytd_window = Window.partitionBy("ru", "ac").orderBy("pe")
    return roll_forward.withColumn(
        "reserve", zero_if_null(F.sum("exchange_effect").over(ytd_window))
    )


def _convert_to_euros(amount: Column, rate_column: str) -> Column:
    """Multiply an amount by an exchange rate. To stay exact, the combined decimal precision must fit in 38 digits."""
    return amount.cast("decimal(25,2)") * F.col(rate_column).cast(RATE_TYPE)
