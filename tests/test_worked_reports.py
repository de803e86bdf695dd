"""Test reports and controls against hand-calculated figures. All units and amounts are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    ledger_line,
    scope_row,
    snapshot_row,
    make_table,
    write_tables,
)
from tests.support import sorted_tuples
from tieout import Books, Settings
from tieout.controls.ledger_checks import find_number_gaps, find_rate_outliers
from tieout.operators.ledger import clean_ledger_lines
from tieout.reports.jobs import (
    minority_interests,
    translated_balance_sheet,
    translated_result,
)
from tieout.reports.statements import split_result_by_owner

PARTS = ("owners", "minorities", "outside", "unrated")


def test_splits_result_by_consolidation_method_and_interest(spark):
    # Input: (method, consolidation rate, financial interest). Expected: (owners, minorities, outside, unrated, at_equity).
    cases = [
        (("Full", "100", "66.667"), (Decimal("666.67"), Decimal("333.33"), 0, 0, 0)),
        (("Full", None, "80%"), (800, 200, 0, 0, 0)),
        (("Proportional", "50", "45"), (450, 50, 500, 0, 0)),
        (("Equity", None, "25"), (250, 0, 750, 0, 250)),
        (("Not consolidated", "0", "80"), (0, 0, 1000, 0, 0)),
        (("Full", "100", "most"), (0, 0, 0, 1000, 0)),
        (("Full", "100", "120"), (0, 0, 0, 1000, 0)),
        (("Proportional", None, "45"), (0, 0, 0, 1000, 0)),
        ((None, "100", "100"), (0, 0, 0, 1000, 0)),
        (None, (0, 0, 0, 1000, 0)),
    ]
    package_df = spark.createDataFrame(
        [
            (str(unit), str(unit), "R1", date(2020, 3, 1), Decimal(1000))
            for unit in range(len(cases))
        ],
        "scope_code string, ru string, ac string, pe date, p_amount decimal(38,6)",
    )
    scope_rows = [
        scope_row(3, str(unit), method=scope[0], conso_pct=scope[1], fin_pct=scope[2])
        for unit, (scope, _) in enumerate(cases)
        if scope
    ]
    split_df = split_result_by_owner(
        package_df, spark.createDataFrame(make_table("scope_rows", scope_rows))
    )
    assert [
        row[1:] for row in sorted_tuples(split_df, "scope_code", *PARTS, "at_equity")
    ] == [parts for _, parts in cases]


def test_ownership_shares_sum_to_package_result(spark, medium_dir):
    grouped_results = (
        Books.open(spark, medium_dir)
        .monthly_package.filter("ac LIKE 'R%'")
        .groupBy("scope_code", "pe")
    )
    share_totals_df = minority_interests(spark, medium_dir).selectExpr(
        "scope_code", "pe", " + ".join(PARTS)
    )
    assert sorted_tuples(share_totals_df) == sorted_tuples(
        grouped_results.sum("p_amount")
    )


def test_translates_result_and_balance_sheet_to_euros(spark, tmp_path):
    def rate(rate_id, month, average, closing):
        rates = {"average_rate": Decimal(average), "closing_rate": Decimal(closing)}
        return {"rate_id": rate_id, "currency": "USD", "rate_month": month, **rates}

    december = date(2020, 12, 1)
    january = date(2021, 1, 1)
    february = date(2021, 2, 1)
    data_dir = write_tables(
        tmp_path / "data",
        package_lines=[
            *(
                snapshot_row(month, ru, "R1", "F99", None, 100 * month)
                for month in (1, 2)
                for ru in ("3001", "3002")
            ),
            *(snapshot_row(month, "3001", "A1", "F00", None, 1000) for month in (1, 2)),
            snapshot_row(2, "3001", "A1", "F20", None, 100),
        ],
        scope_rows=[scope_row(1, "3001", d_cu="USD"), scope_row(2, "3001", d_cu="USD")]
        + [scope_row(1, "3002", d_cu="CHF"), scope_row(2, "3002", d_cu="EUR")],
        exchange_rates=[
            rate(1, december, "1", "0.8"),
            rate(2, january, "9", "9"),
            rate(3, january, "0.85", "0.9"),
        ]
        + [rate(4, february, "0", "0.7")],
    )
    settings = Settings(year=2021, last_month=2)
    assert sorted_tuples(
        translated_result(spark, data_dir, settings, str(tmp_path))
    ) == [
        ("N", "R1", january, -85, -90, -5, -85, 1),
        ("N", "R1", february, -185, -170, 15, -270, 0),
    ]
    untranslated_df = spark.read.parquet(f"{tmp_path}/untranslated_units_2021")
    assert sorted_tuples(untranslated_df) == [
        ("3002", january, "CHF", "no_rate", 1, -100)
    ]
    assert sorted_tuples(translated_balance_sheet(spark, data_dir, settings)) == [
        ("3001", "A1", january, "USD", 1000, 800, 0, 100, 900, 100),
        ("3001", "A1", february, "USD", 1100, 900, 85, -215, 770, -115),
    ]


@pytest.mark.parametrize(
    ("yearly", "gaps"),
    [(False, [("3001", None, 6, 8, 3)]), (True, [("3001", 2020, 2, 2, 1)])],
)
def test_finds_gaps_in_continuous_or_yearly_numbering(spark, yearly, gaps):
    numbers_by_day = {
        "2020/5/1": ["1", "3", "004", "5", "5", "x7"],
        "2021/1/9": ["1", "2"],
        "no date": ["9"],
    }
    lines = [
        ledger_line(day=day, document_number=number)
        for day in numbers_by_day
        for number in numbers_by_day[day]
    ]
    lines += [
        ledger_line("3002", document_number="2"),
        ledger_line(None, document_number="7"),
    ]
    assert (
        sorted_tuples(
            find_number_gaps(
                spark.createDataFrame(make_table("ledger_lines", lines)), yearly
            )
        )
        == gaps
    )


def test_detects_rate_outliers_against_monthly_median(spark):
    def line(currency, local_amount, doc_amount, day="2020/3/5"):
        return ledger_line(
            day=day,
            amount=local_amount,
            amount_doc=doc_amount,
            document_currency=currency,
            local_currency="EUR",
        )

    lines = [
        line("USD", "88", "100"),
        line("USD", "-90", "-100"),
        line("USD", "91", "100"),
        line("USD", "150", "100"),
        line("USD", "150", "100", day="2020/4/5"),
        line("USD", "5", "0.5"),
        line("EUR", "12,50", "12.50"),
        line("EUR", "105", "100"),
    ]
    outliers_df = find_rate_outliers(
        clean_ledger_lines(spark.createDataFrame(make_table("ledger_lines", lines)))
    )
    assert sorted_tuples(outliers_df, "row_idx", "rate", "usual_rate") == [
        (3, 1.5, 0.9),
        (6, 100.0, 1.0),
    ]
