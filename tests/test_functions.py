"""Tests for column expressions, using explicit cases and exact Python arithmetic as a reference."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, prorate, to_cents
from tieout.functions.codes import partner_code
from tieout.functions.dates import parse_date, utc_day
from tieout.functions.series import cumulative_sums, median


def assert_cases(spark, column_fn, input_type, cases):
    df = spark.createDataFrame([(value,) for value in cases], f"value {input_type}")
    assert [row[0] for row in df.select(column_fn(F.col("value"))).collect()] == list(
        cases.values()
    )


def test_parse_date(spark):
    valid = {
        "2020/03/05": date(2020, 3, 5),
        "5/3/2020": date(2020, 3, 5),
        "2000-2-29": date(2000, 2, 29),
    }
    invalid = [
        None,
        "",
        "43894",
        "2020",
        "1900/2/29",
        "1899-12-31",
        "2020/0/1",
        "5-3-2020",
        "5/3/20",
        "2020-03-05 00:00",
    ]
    assert_cases(spark, parse_date, "string", valid | dict.fromkeys(invalid))


def test_partner_code_removes_only_float_suffix_and_exact_null_marker(spark):
    cases = {
        "3001.0": "3001",
        "3001.0.0": "3001.0",
        "3.05": "3.05",
        "finance": "finance",
        "nan": None,
        "nan.0": None,
    }
    assert_cases(spark, partner_code, "string", cases)


def test_to_cents_rounds_half_to_even(spark):
    cases = {
        "0.005": "0",
        "0.015": "0.02",
        "0.125": "0.12",
        "-0.125": "-0.12",
        "0.125001": "0.13",
    }
    assert_cases(
        spark,
        to_cents,
        TOTAL_TYPE,
        {Decimal(value): Decimal(expected) for value, expected in cases.items()},
    )


def test_utc_day_before_and_after_epoch(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2020, 3, 1, tzinfo=UTC),
    ]
    assert_cases(spark, utc_day, "timestamp", {ts: ts.date() for ts in timestamps})


def test_cumulative_sums_and_median(spark):
    amounts = F.lit([4, -1, 0, 9]).cast(f"array<{TOTAL_TYPE}>")
    row = (
        spark.range(1)
        .select(
            cumulative_sums(amounts),
            median(amounts, 4),
            median(F.slice(amounts, 1, 3), 3),
        )
        .first()
    )
    assert tuple(row) == ([4, 3, 3, 12], 2, 0)


MILLIONTHS = st.integers(0, 29).flatmap(lambda digits: st.integers(0, 10**digits))


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(MILLIONTHS, st.sampled_from([1, -1]), MILLIONTHS, MILLIONTHS),
        min_size=50,
        max_size=200,
    )
)
@example(
    [
        (10**6, 1, 10**17 - 1, 1),
        (10**6, -1, 10**28 - 1, 1),
        (10**18 - 1, 1, 1, 0),
        (10**6, 1, 0, 0),
    ]
)
def test_prorate_is_exact_at_any_magnitude(spark, cases):
    inputs = [
        (sign * magnitude, weight, weight + other_weight)
        for magnitude, sign, weight, other_weight in cases
    ]
    rows = [tuple(Decimal(f"{value}e-6") for value in operands) for operands in inputs]
    df = spark.createDataFrame(
        rows, f"amount {TOTAL_TYPE}, weight {TOTAL_TYPE}, total {TOTAL_TYPE}"
    )
    shares = df.select(prorate(*map(F.col, df.columns))).collect()
    expected = [
        Fraction(int(Fraction(a * w, t * 10**4)), 100) if t else 0 for a, w, t in inputs
    ]
    assert [Fraction(row[0]) for row in shares] == expected
