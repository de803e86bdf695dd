"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for single amounts and for sums. Spark can silently reduce the scale when mixing wider
# decimals, so every computed amount is cast back to one of these.
AMOUNT_TYPE = "decimal(24,6)"
TOTAL_TYPE = "decimal(38,6)"

# Decimal type for exchange rates.
RATE_TYPE = "decimal(12,6)"

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]{1,6})?\z"
_INTEGRAL_TYPE = "decimal(38,0)"
_MILLION = 1_000_000


def is_plain_number(text: Column) -> Column:
    """Return whether the string is a number that fits AMOUNT_TYPE without rounding, or null for null input."""
    return text.rlike(_PLAIN_NUMBER_PATTERN)


def strip_thousands_separators(text: Column) -> Column:
    """Remove thousands separators. Every comma is treated as a separator."""
    return F.replace(text, F.lit(","))


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Aggregate function: sum the amounts that match the optional condition, returning 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return zero_if_null(F.sum(amount if where is None else F.when(where, amount)))


def zero_if_null(amount: Column | str) -> Column:
    """Replace null with 0 and cast to TOTAL_TYPE."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Round to two decimal places using half-even (banker's) rounding."""
    return F.bround(amount, 2).cast(TOTAL_TYPE)


def prorate(amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return ``amount * weight / total_weight`` truncated toward zero to cents, or 0 if the total weight is 0.

    Uses integer division only, because decimal division can round across a cent boundary.
    """
    abs_amount = F.abs(amount)
    product = abs_amount.cast("decimal(18,6)") * weight.cast("decimal(18,6)")
    cents = F.when(
        F.greatest(abs_amount, total_weight) < 10**12,
        integer_divide(product, total_weight.cast("decimal(18,6)") / 100),
    ).otherwise(F.floor(_long_division(abs_amount, weight, total_weight) / 10_000))
    return zero_if_null(
        F.when(total_weight != 0, cents / F.when(amount < 0, -100).otherwise(100))
    )


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient without intermediate rounding."""
    return F.call_function("div", dividend, divisor)


def _long_division(abs_amount: Column, weight: Column, total_weight: Column) -> Column:
    """Return the prorated amount in whole millionths.

    Processes six digits at a time to support products that exceed the 38-digit decimal precision limit.
    """
    digit_groups = F.regexp_extract_all(
        F.lpad(_to_millionths(abs_amount).cast("string"), 42, "0"), F.lit("[0-9]{6}"), 0
    )
    numerator = _to_millionths(weight)
    denominator = _to_millionths(total_weight)

    def divide_step(acc: Column, digit_group: Column) -> Column:
        dividend = acc["remainder"] * _MILLION + digit_group.cast("int") * numerator
        return _divmod_struct(
            acc["quotient"] * _MILLION + integer_divide(dividend, denominator),
            dividend % denominator,
        )

    return F.aggregate(
        digit_groups,
        _divmod_struct(F.lit(0), F.lit(0)),
        divide_step,
        lambda acc: acc["quotient"],
    )


def _to_millionths(amount: Column) -> Column:
    return F.replace(amount.cast(TOTAL_TYPE).cast("string"), F.lit(".")).cast(
        _INTEGRAL_TYPE
    )


def _divmod_struct(quotient: Column, remainder: Column) -> Column:
    return F.struct(
        quotient.cast(_INTEGRAL_TYPE).alias("quotient"),
        remainder.cast(_INTEGRAL_TYPE).alias("remainder"),
    )
