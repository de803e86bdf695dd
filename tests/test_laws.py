"""Tests for accounting invariants that must hold for any input."""

import pytest
from pyspark.sql import functions as F

from tests.awkward import write_edge_case_tables
from tests.support import assert_same_rows
from tieout import Books, Settings
from tieout.functions.codes import none_null
from tieout.layouts import KEY, PERIOD_KEY
from tieout.operators import package
from tieout.reports import differences, scopes, statements


@pytest.fixture(scope="module", params=[11, 12])
def books(request, spark, tmp_path_factory):
    data_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("laws"), seed=request.param
    )
    return Books.open(spark, data_dir, Settings(zeroed_period=None))


def sum_by_key(df, *keys, amount="p_amount"):
    result = (
        df.groupBy(*keys).agg(F.sum(amount).alias("sum")).filter("sum != 0").toArrow()
    )
    assert result.num_rows > 0
    return result


def test_partner_and_third_party_amounts_sum_to_total(books):
    lines_df = package.filter_reportable(books.input("package_lines")).filter(
        none_null(package.TOTAL_KEY)
    )
    split_df = package.split_by_partner(lines_df)
    assert_same_rows(
        sum_by_key(split_df, *package.TOTAL_KEY),
        sum_by_key(lines_df.filter("t1 IS NULL"), *package.TOTAL_KEY),
    )


def test_movements_sum_to_year_to_date(books):
    july_df = package.attach_scope(books.snapshots, books.unit_master).filter(
        "file_month = 7 AND au IS NOT NULL"
    )
    assert_same_rows(
        sum_by_key(books.movements.filter("month(pe) <= 7"), *KEY),
        sum_by_key(july_df, *KEY),
    )


def test_ledger_lines_and_differences_sum_to_package(books):
    non_null_keys_df = books.reconciliation.filter(none_null(PERIOD_KEY))
    assert_same_rows(
        sum_by_key(non_null_keys_df, *PERIOD_KEY),
        sum_by_key(books.monthly_package, *PERIOD_KEY),
    )


def test_validation_and_enrichment_preserve_row_counts(books):
    assert (
        books.postings.count() + books.ledger_rejects.count()
        == books.input("ledger_lines").count()
    )
    assert books.enriched_ledger.count() == books.mapped_postings.count()


def test_package_built_from_ledger_matches_ledger_movements(books):
    snapshots_df = statements.build_snapshots_from_ledger(books.mapped_postings, 2020)
    empty_df = books.input("package_lines").filter(F.lit(False))
    lines_df = empty_df.unionByName(snapshots_df, allowMissingColumns=True).fillna(
        "any", ["d_ca", "d_dp", "d_pe"]
    )
    movements_df = package.movements(lines_df, books.unit_entries, books.settings)

    postings_df = books.mapped_postings.filter(
        "year(pe) = 2020 AND ru LIKE '3%' AND ac LIKE 'R%'"
    )
    group_keys = ("ru", "ac", "t1", F.month("pe"))
    assert_same_rows(
        sum_by_key(movements_df, *group_keys), sum_by_key(postings_df, *group_keys)
    )


def test_profit_center_allocations_sum_to_package(books):
    allocated_df = differences.allocate_to_profit_centers(
        books.monthly_package, books.mapped_postings
    )
    reported_df = books.monthly_package.filter("ac LIKE 'R%'")
    assert_same_rows(
        sum_by_key(allocated_df, "ru", "ac", "pe", amount="reported_amount"),
        sum_by_key(reported_df, "ru", "ac", "pe"),
    )


def test_scope_bridge_reconciles_opening_to_closing_balance(books):
    bridge_rows = scopes.build_change_bridge(
        books.snapshots, books.unit_entries
    ).collect()
    assert any(row.moved_in for row in bridge_rows)
    assert all(
        row.opening + row.moved_in - row.moved_out + row.activity == row.closing
        for row in bridge_rows
    )
