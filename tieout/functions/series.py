"""Array expressions for a key's monthly amounts. The arrays stay small, with at most twelve elements."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, zero_if_null, total


def monthly_sums(amount: str, months: Sequence[int], period: str = "pe") -> Column:
    """Aggregate function: return an array of sums in ``months`` order, with 0 for months without rows."""
    return F.array(*(total(amount, F.month(period) == month) for month in months))


def cumulative_sums(amounts: Column | str) -> Column:
    """Return the running totals of an array of amounts."""

    def append_running_total(acc: Column, amount: Column) -> Column:
        return F.array_append(
            acc, zero_if_null(F.try_element_at(acc, F.lit(-1))) + amount
        )

    return F.aggregate(
        amounts, F.array().cast(f"array<{TOTAL_TYPE}>"), append_running_total
    )


def median(amounts: Column | str, length: int) -> Column:
    """Return the median of an array of amounts with a known length."""
    sorted_amounts = F.sort_array(amounts)
    return ((sorted_amounts[(length - 1) // 2] + sorted_amounts[length // 2]) / 2).cast(
        TOTAL_TYPE
    )
