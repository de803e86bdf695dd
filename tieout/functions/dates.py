"""Date and reporting period expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = "(?:19|[2-9][0-9])[0-9]{2}"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}([/-])[0-9]{{1,2}}\1[0-9]{{1,2}}\z"
_DAY_FIRST_PATTERN = rf"\A[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}\z"
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a y/m/d, y-m-d or d/m/y date from 1900 onward, returning null for any other input.

    The format is validated first because a plain cast would also accept padding, time components and
    spreadsheet serial numbers such as 43894.
    """
    from_year_first = F.replace(text, F.lit("/"), F.lit("-"))
    from_day_first = F.concat_ws("-", F.reverse(F.split(text, "/")))
    return (
        F.when(text.rlike(_YEAR_FIRST_PATTERN), from_year_first)
        .when(text.rlike(_DAY_FIRST_PATTERN), from_day_first)
        .try_cast("date")
    )


def period_start(year: int, month: Column | str) -> Column:
    """Return the first day of the given month in the reporting year."""
    return F.make_date(F.lit(year), month, F.lit(1))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def days_after_month_end(date: Column | str, period: Column | str) -> Column:
    """Return the number of days from the period's month end to the date."""
    return F.datediff(date, F.last_day(period))


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
