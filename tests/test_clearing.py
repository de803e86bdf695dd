"""Tests for group clearing of intercompany lines."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tests.builders import ledger_line, write_tables
from tests.support import run_sql, sorted_tuples
from tieout.definitions import load_definition
from tieout.intercompany.jobs import intercompany_group_clearing


def clear(spark, data_dir, cases):
    """Run group clearing on synthetic lines between two units and assert the expected rule for each line."""
    partner_by_unit = {"3001": "3002", "3002": "3001"}
    lines = [
        ledger_line(
            unit, "600", partner_by_unit[unit], day, amount, reference_no=invoice
        )
        for unit, amount, invoice, day, _ in cases
    ]
    cleared_df = intercompany_group_clearing(
        spark, write_tables(data_dir, ledger_lines=lines)
    )
    assert sorted_tuples(cleared_df, "row_idx", "rule") == [
        (n, case[-1]) for n, case in enumerate(cases) if case[-1] != "matched"
    ]
    return cleared_df


def test_each_rule_clears_expected_lines(spark, tmp_path):
    cases = [
        # One-to-one matches are excluded from the output.
        ("3001", "-50", "A", "2020/1/5", "matched"),
        ("3002", "50", "A", "2020/1/6", "matched"),
        # An invoice booked in two parts, less a cash discount.
        ("3001", "-1000", "B", "2020/2/5", "invoice"),
        ("3002", "600", "B", "2020/2/9", "invoice"),
        ("3002", "370", "B", "2020/3/9", "invoice"),
        # A missing invoice number.
        ("3001", "-77", "C", "2020/4/1", "amount"),
        ("3002", "77", None, "2020/5/1", "amount"),
        # Several invoices booked as one, on the same day or later in the month.
        ("3001", "-10", "D", "2020/6/1", "day"),
        ("3001", "-20", "E", "2020/6/1", "day"),
        ("3002", "30.50", None, "2020/6/1", "day"),
        ("3001", "-400", "F", "2020/7/1", "month"),
        ("3001", "-500", "G", "2020/7/2", "month"),
        ("3002", "900", None, "2020/7/31", "month"),
        # A reversal within one unit, and an invoice that the partner never booked.
        ("3001", "-5", "H", "2020/8/1", None),
        ("3001", "5", "H", "2020/8/1", None),
        ("3001", "-9000", "I", "2020/9/1", None),
        # Lines that net to exactly zero, with an unrelated line on the same day.
        ("3001", "-11", "J", "2020/10/1", "subtotal"),
        ("3001", "-505", "K", "2020/10/1", None),
        ("3001", "-22", "L", "2020/10/1", "subtotal"),
        ("3002", "33", None, "2020/10/1", "subtotal"),
        # A recurring fee that the partner has booked only once.
        ("3001", "-8", None, "2020/11/1", "amount"),
        ("3001", "-8", None, "2020/12/1", None),
        ("3002", "8", None, "2020/11/3", "amount"),
    ]
    cleared_df = clear(spark, tmp_path, cases)
    assert sorted_tuples(
        cleared_df.select("rule", "group_lines", "residual").distinct()
    ) == [
        (None, None, None),
        ("amount", 2, 0),
        ("day", 3, Decimal("0.5")),
        ("invoice", 3, -30),
        ("month", 3, 0),
        ("subtotal", 3, 0),
    ]


def test_year_rule_clears_offsetting_open_lines(spark, tmp_path):
    cases = [
        ("3001", "-600", "A", "2020/1/5"),
        ("3001", "-400", "B", "2020/5/5"),
        ("3002", "1000.4", "Z", "2020/12/5"),
    ]
    clear(
        spark,
        tmp_path,
        [*((*case, "year") for case in cases), ("3002", "7", None, "2021/1/5", None)],
    )


def test_percentage_tolerance_applies_only_within_an_invoice(spark, tmp_path):
    clear(
        spark,
        tmp_path,
        [
            ("3001", "-1000000", "A", "2020/1/5", None),
            ("3002", "951000", "Z", "2020/12/5", None),
        ],
    )


def test_overlapping_subtotals_prefer_smaller_group(spark, tmp_path, as_if_large):
    rule_by_amount = {
        "-10": "subtotal",
        "-20": "subtotal",
        "-45": None,
        "-500": None,
        "30": "subtotal",
        "75": None,
    }
    cases = [
        ("3001" if "-" in amount else "3002", amount, None, "2020/6/1", rule)
        for amount, rule in rule_by_amount.items()
    ]
    clear(spark, tmp_path, cases)


def test_subset_rule_clears_lines_separated_by_many_unrelated_lines(spark, tmp_path):
    unrelated_cases = [
        ("3001", str(-500 - n), f"U{n}", "2020/6/1", None) for n in range(300)
    ]
    first, second = (
        ("3001", amount, amount, "2020/6/1", "subset") for amount in ("-11", "-22")
    )
    partner_cases = [
        ("3002", "33", None, "2020/6/1", "subset"),
        ("3002", "9000000", None, "2020/6/1", None),
    ]
    clear(spark, tmp_path, [first, *unrelated_cases, second, *partner_cases])


def test_subset_rule_clears_many_to_many_groups_across_months(
    spark, tmp_path, as_if_large
):
    two_to_two = [(amount, "2020/6/1", "subset") for amount in (-10, -25, 14, 21)]
    credit_lines = [(-1000 * 2**n, f"2020/{n + 1}/2", "subset") for n in range(7)]
    debit_lines = [
        (amount, "2020/12/3", "subset") for amount in (40_100, 41_200, 45_700)
    ]
    lines = [*two_to_two, (-777_777, "2020/6/1", None), *credit_lines, *debit_lines]
    cases = [
        ("3001" if amount < 0 else "3002", str(amount), None, day, rule)
        for amount, day, rule in lines
    ]
    groups_df = (
        clear(spark, tmp_path, cases)
        .filter("rule IS NOT NULL")
        .dropDuplicates(["group_id"])
    )
    assert sorted_tuples(groups_df, "group_lines", "residual") == [(4, 0), (10, 0)]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_unmatched_lines_appear_once_and_groups_balance_within_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    unmatched_sql = f"""
        SELECT source_file, row_idx FROM ({load_definition("postings")})
        WHERE t1 NOT IN ('S9999', ru) AND amount_doc <> 0 AND document_currency IS NOT NULL
        EXCEPT
        SELECT match_file, match_row_idx FROM ({load_definition("intercompany_line_matching")})"""
    rows = intercompany_group_clearing(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        tuple(row.values()) for row in run_sql(unmatched_sql, data_dir).to_pylist()
    )

    groups = defaultdict(list)
    for row in rows:
        groups[row.group_id].append(row)
    assert {row.rule for row in groups.pop(None)} == {None} and groups
    for lines in groups.values():
        amounts = [line.amount_doc for line in lines]
        larger_side_total = (sum(map(abs, amounts)) + abs(sum(amounts))) / 2
        assert {(line.group_lines, line.residual) for line in lines} == {
            (len(lines), sum(amounts))
        }
        assert abs(sum(amounts)) <= max(
            1, larger_side_total / 20 if lines[0].rule == "invoice" else 0
        )
        assert {(line.ru, line.t1) for line in lines} == {
            (lines[0].ru, lines[0].t1),
            (lines[0].t1, lines[0].ru),
        }
        assert len({line.document_currency for line in lines}) == 1
