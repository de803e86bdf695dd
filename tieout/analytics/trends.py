"""Monthly time series analysis per unit and P&L account. Excludes a zeroed month and the month after it."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import to_cents
from tieout.functions.codes import is_result_account
from tieout.functions.dates import period_start
from tieout.functions.series import median, monthly_sums
from tieout.settings import Settings


def find_outliers(
    package: DataFrame, settings: Settings, mad_threshold: int = 10
) -> DataFrame:
    """Find movements more than ``mad_threshold`` median absolute deviations (MAD) from their series median.

    A series with a MAD of 0 has no outliers.
    """
    months = _require_months(settings, at_least=1)

    def abs_deviation(amount: Column) -> Column:
        return F.abs(amount - F.col("median_amount"))

    mad = F.col("median_deviation")
    return (
        _build_monthly_series(package, months)
        .withColumn("median_amount", median("amounts", len(months)))
        .withColumn(
            "median_deviation",
            median(F.transform("amounts", abs_deviation), len(months)),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(months), "amounts")).alias(
                "month", "amount"
            ),
        )
        .filter(
            abs_deviation(F.col("amount")) > F.nullif(mad, F.lit(0)) * mad_threshold
        )
        .select(
            "ru",
            "ac",
            period_start(settings.year, "month").alias("pe"),
            "amount",
            "median_amount",
            mad,
        )
    )


def forecast_next_month(package: DataFrame, settings: Settings) -> DataFrame:
    """Fit a least-squares line to each series and forecast the month after ``settings.last_month``.

    The month numbers are fixed, so the mean, slope and forecast are each a weighted sum of the amounts
    divided by an integer. This keeps them exact until they are rounded to cents.
    """
    months = _require_months(settings, at_least=2)
    n, month_sum = len(months), sum(months)
    centered = [n * month - month_sum for month in months]
    scaled_var = n * sum(month * month for month in months) - month_sum**2
    centered_next = n * (settings.last_month + 1) - month_sum

    def weighted_sum(weights: Sequence[int], divisor: int) -> Column:
        terms = (
            F.col("amounts")[index] * weight for index, weight in enumerate(weights)
        )
        # Amounts are whole cents; casting to a narrower type gives the quotient ten decimal places before rounding.
        return to_cents(reduce(add, terms).cast("decimal(30,2)") / divisor)

    return _build_monthly_series(package, months).select(
        "ru",
        "ac",
        F.bit_count("month_bits").alias("active_months"),
        weighted_sum([1] * n, n).alias("mean_amount"),
        weighted_sum(centered, scaled_var).alias("slope"),
        weighted_sum(
            [scaled_var + centered_next * weight for weight in centered], n * scaled_var
        ).alias("forecast"),
    )


def _require_months(settings: Settings, at_least: int) -> list[int]:
    months = settings.comparable_months
    if len(months) < at_least:
        raise ValueError(
            f"{at_least} comparable months are needed, but the run has {len(months)}"
        )
    return months


def _build_monthly_series(package: DataFrame, months: Sequence[int]) -> DataFrame:
    pnl_rows = package.filter(is_result_account() & F.month("pe").isin(*months))
    return pnl_rows.groupBy("ru", "ac").agg(
        monthly_sums("p_amount", months).alias("amounts"),
        F.bit_or(F.expr("shiftleft(1, month(pe))")).alias("month_bits"),
    )
