"""Predicates and normalization for account, flow and partner codes. Codes are always compared exactly."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout import chart


def starts_with_any(column: str, prefixes: Iterable[str]) -> Column:
    return reduce(or_, (F.col(column).startswith(prefix) for prefix in prefixes))


def all_null(columns: Iterable[str]) -> Column:
    return reduce(and_, (F.isnull(column) for column in columns))


def none_null(columns: Iterable[str]) -> Column:
    return reduce(and_, (F.isnotnull(column) for column in columns))


def is_result_account(column: str = "ac") -> Column:
    return F.col(column).startswith(chart.RESULT)


def is_balance_account(column: str = "ac") -> Column:
    return starts_with_any(column, (chart.ASSET, chart.LIABILITY))


def is_reported_flow(column: str = "fl") -> Column:
    return F.col(column).startswith(chart.FLOW_PREFIX) & ~starts_with_any(
        column, chart.ANALYTICAL_FLOW_PREFIXES
    )


def is_third_party(column: str = "t1") -> Column:
    """Return whether the partner is the third-party code. Null-safe: a null partner returns false."""
    return F.col(column).eqNullSafe(chart.THIRD_PARTY)


def partner_code(text: Column) -> Column:
    """Normalize a code that a spreadsheet parsed as a number: strip a trailing ``.0`` and map ``nan`` to null."""
    code = F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)
    return F.nullif(code, F.lit("nan"))
