"""Clear intercompany lines that have no one-to-one match by grouping lines whose amounts net to zero.

Rules run from strongest to weakest evidence, each on the lines that are still open. All lines in a group
share the same unit pair and currency, and each group includes lines from both units.

========  ==================================================================================================
invoice   All lines with the same invoice number. Only this rule allows a residual of a few percent, to
          account for discounts or fees.
amount    Two lines with exactly opposite amounts. Lines with equal amounts are paired by row number.
day       All lines with the same posting date, then by ``month`` and ``year``. Allows a rounding difference.
subtotal  One line or invoice that exactly offsets lines the other unit posted close together in the same
          month. This finds groups that are interleaved with unrelated lines.
subset    Any lines of one unit that exactly offset any lines of the other, regardless of count or distance.
          This is the weakest evidence: chance matches are common when both units have many open lines.
========  ==================================================================================================

Every rule except ``subset`` aggregates its candidates and joins the few cleared groups back to the lines, so its
cost is linear. ``subset`` searches the remaining lines of each unit pair and currency in one task; see ``subsets``.
"""

from decimal import Decimal
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import TOTAL_TYPE, total
from tieout.functions.dates import month_start
from tieout.intercompany.balances import with_unit_pair
from tieout.intercompany.lines import TRADE_LINE_COLUMNS, match_one_to_one
from tieout.intercompany.subsets import Entry, find_zero_sum_subsets
from tieout.layouts import BOOK_ORDER, LINE_ID
from tieout.operators.skew import lookup_join, with_row_number
from tieout.storage.scratch import frees_scratch, materialize

_RELATION_KEY = ("unit_a", "unit_b", "document_currency")
_GROUP_COLUMNS = ("rule", "group_id", "group_lines", "residual")


@frees_scratch
def clear_in_groups(
    lines: DataFrame,
    tolerance: Decimal = Decimal(1),
    invoice_tolerance: Decimal = Decimal("0.05"),
    reach: int = 5,
) -> DataFrame:
    """Return the trade lines that have no one-to-one match, each with its clearing group, if any.

    Each line belongs to at most one group. Lines that remain open have null ``rule``, ``group_id``,
    ``group_lines`` and ``residual``.

    Args:
        tolerance: Absolute residual allowed for any group.
        invoice_tolerance: Residual allowed for an invoice, as a fraction of its larger side.
        reach: Size of the sliding window of open lines that a subtotal can combine. Combinations that span more
            lines are left to the ``subset`` rule.
    """
    unmatched = (
        match_one_to_one(lines)
        .filter(F.isnull("match_file"))
        .select(*TRADE_LINE_COLUMNS)
    )
    open_lines = with_unit_pair(unmatched.union(lines.filter(F.isnull("reference_no"))))
    rules = (
        partial(_clear_by_invoice, tolerance=tolerance, share=invoice_tolerance),
        _clear_by_amount,
        partial(_clear_by_period, tolerance=tolerance),
        partial(_clear_by_subtotal, reach=reach),
        _clear_by_subset,
    )
    open_lines = materialize(open_lines, "open-lines")
    cleared_dfs = []
    for rule in rules:
        rule_result = materialize(
            rule(open_lines).select(*open_lines.columns, *_GROUP_COLUMNS), "clearing"
        )
        cleared_dfs.append(rule_result.filter(F.isnotnull("rule")))
        open_lines = rule_result.filter(F.isnull("rule")).drop(*_GROUP_COLUMNS)
    all_lines = reduce(DataFrame.union, cleared_dfs).unionByName(
        open_lines, allowMissingColumns=True
    )
    return all_lines.select(*TRADE_LINE_COLUMNS, *_GROUP_COLUMNS)


def _clear_by_invoice(
    lines: DataFrame, tolerance: Decimal, share: Decimal
) -> DataFrame:
    key = [*_RELATION_KEY, "reference_no"]
    residual = F.abs("residual")
    invoices = lines.groupBy(*key).agg(
        *_group_aggregates(), total(F.abs("amount_doc")).alias("gross")
    )
    within_tolerance = (residual <= tolerance) | (
        residual * 2 <= (F.col("gross") + residual) * share
    )
    groups = invoices.filter(_has_both_units() & within_tolerance).select(
        *key, *_build_group_columns(F.lit("invoice"), *key)
    )
    return lookup_join(lines, groups, key, spread_by=LINE_ID)


def _clear_by_amount(lines: DataFrame) -> DataFrame:
    match_key = [*_RELATION_KEY, "amount_of_a", "position"]
    signed_lines = lines.withColumn("amount_of_a", _signed_for_unit_a("amount_doc"))
    numbered = with_row_number(
        signed_lines, [*_RELATION_KEY, "amount_of_a", "ru"], BOOK_ORDER, "position"
    )
    group_size = F.count("*").over(Window.partitionBy(*match_key))
    counted = numbered.withColumns({"group_lines": group_size, "residual": F.lit(0)})
    return counted.select(
        *lines.columns,
        *_build_group_columns(F.when(F.col("group_lines") == 2, "amount"), *match_key),
    )


def _clear_by_period(lines: DataFrame, tolerance: Decimal) -> DataFrame:
    """Clear lines by day, then month, then year, using daily aggregates to keep the window partitions small."""
    daily_totals = (
        lines.groupBy(*_RELATION_KEY, "pe")
        .agg(*_group_aggregates())
        .select(*_RELATION_KEY, "pe", F.struct("*").alias("own"))
    )
    daily_totals = daily_totals.withColumn("found", F.lit(None))
    for rule, period in {
        "day": F.col("pe"),
        "month": month_start("pe"),
        "year": F.trunc("pe", "year"),
    }.items():
        period_window = Window.partitionBy(*_RELATION_KEY, period)
        sum_columns = ("group_lines", "lines_of_a", "residual")
        open_totals = F.when(F.isnull("found"), F.col("own"))
        daily_totals = daily_totals.withColumns(
            {name: F.sum(open_totals[name]).over(period_window) for name in sum_columns}
        )
        is_cleared = _has_both_units() & (F.abs("residual") <= tolerance)
        group = F.struct(*_build_group_columns(F.lit(rule), *_RELATION_KEY, period))
        daily_totals = daily_totals.withColumn(
            "found", F.coalesce("found", F.when(is_cleared, group))
        )
    groups = daily_totals.filter(F.isnotnull("found")).select(
        *_RELATION_KEY, "pe", "found.*"
    )
    return lookup_join(lines, groups, [*_RELATION_KEY, "pe"], spread_by=LINE_ID)


def _clear_by_subtotal(lines: DataFrame, reach: int) -> DataFrame:
    """Clear single items against subtotals of nearby items from the other unit.

    An item is an invoice, or a line with no invoice number. Each item is a candidate both on its own and in
    combination with its neighbours.
    """
    side_key = [*_RELATION_KEY, "month", "ru"]
    item_id = F.md5(
        F.to_json(
            F.struct(
                *side_key,
                "reference_no",
                F.when(F.isnull("reference_no"), F.struct(*LINE_ID)),
            )
        )
    )
    item_lines = lines.withColumn("month", month_start("pe")).withColumn(
        "item", item_id
    )
    items = item_lines.groupBy(*side_key, "item").agg(
        F.min(F.struct(*BOOK_ORDER)).alias("first_line"),
        total("amount_doc").alias("amount"),
        F.count("*").alias("lines"),
    )
    numbered_items = with_row_number(items, side_key, ["first_line"], "place")
    item_windows = (
        numbered_items.withColumn(
            "start",
            F.explode(
                F.sequence(F.greatest(F.col("place") - reach + 1, F.lit(1)), "place")
            ),
        )
        .groupBy(*side_key, "start")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "item", "amount", "lines"))
            ).alias("near")
        )
    )
    # Odd bitmasks select the subsets that include the window's first item, so each subset is generated only once.
    masks = F.explode(F.expr("sequence(1, shiftleft(1, size(near)) - 1, 2)"))
    subsets = item_windows.withColumn("mask", masks).selectExpr(
        *side_key,
        "start",
        "mask",
        "filter(near, (item, n) -> bit_get(mask, n) = 1) AS chosen",
        f"aggregate(chosen.amount, CAST(0 AS {TOTAL_TYPE}), (so_far, amount) -> so_far + amount) AS subtotal",
    )
    subsets = subsets.filter(F.col("subtotal") != 0).withColumn(
        "amount_of_a", _signed_for_unit_a("subtotal")
    )

    # Rank each unit's subsets with the same subtotal, smallest first, and pair them across units by rank.
    match_key = [*_RELATION_KEY, "month", "amount_of_a", "position"]
    subsets = subsets.withColumn("size", F.size("chosen"))
    candidate_groups = (
        with_row_number(
            subsets, [*side_key, "amount_of_a"], ["size", "start", "mask"], "position"
        )
        .groupBy(*match_key)
        .agg(
            F.flatten(F.collect_list("chosen")).alias("chosen"),
            F.count("*").alias("sides"),
            F.min("size").alias("least"),
            F.sum("size").alias("size"),
        )
        .filter((F.col("sides") == 2) & (F.col("least") == 1))
        .selectExpr(
            "*",
            "aggregate(chosen.lines, 0L, (so_far, more) -> so_far + more) AS group_lines",
            "0 AS residual",
        )
        .select(
            F.struct(
                "size", *_build_group_columns(F.lit("subtotal"), *match_key)
            ).alias("proposal"),
            "chosen.item",
        )
    )

    # Resolve overlaps: assign each item to its smallest candidate group, and clear only fully assigned groups.
    assignments = (
        candidate_groups.withColumn("item", F.explode("item"))
        .groupBy("item")
        .agg(F.min("proposal").alias("proposal"))
    )
    counted = assignments.withColumn(
        "takers", F.count("*").over(Window.partitionBy("proposal.group_id"))
    )
    groups = (
        counted.filter(F.col("takers") == F.col("proposal.size"))
        .select("item", "proposal.*")
        .drop("size")
    )
    return lookup_join(item_lines, groups, ["item"], spread_by=LINE_ID)


def _clear_by_subset(lines: DataFrame) -> DataFrame:
    """Clear zero-sum subsets of lines.

    Each cleared subset changes which lines remain available, so each unit pair and currency is searched in one task.
    """

    def assign_subsets(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in BOOK_ORDER])
        amounts = [
            int(amount.scaleb(table["amount_doc"].type.scale))
            for amount in table["amount_doc"].to_pylist()
        ]
        rows = zip(amounts, table["is_of_a"].to_pylist(), table["month"].to_pylist())
        entries = [
            Entry(i, amount, amount * is_unit_a, month)
            for i, (amount, is_unit_a, month) in enumerate(rows)
        ]
        subset_ids = [0] * len(table)
        subset_sizes = [0] * len(table)
        for subset_id, subset in enumerate(find_zero_sum_subsets(entries)):
            for entry in subset:
                subset_ids[entry.place], subset_sizes[entry.place] = subset_id, len(
                    subset
                )
        return pa.table(
            {name: table[name] for name in key_columns}
            | {"number": subset_ids, "group_lines": subset_sizes}
        )

    key_columns = [*_RELATION_KEY, *LINE_ID]
    two_sided_pairs = (
        lines.groupBy(*_RELATION_KEY)
        .agg(*_group_aggregates())
        .filter(_has_both_units())
    )
    candidates = lookup_join(
        lines, two_sided_pairs, _RELATION_KEY, "left_semi", spread_by=LINE_ID
    ).withColumns(
        {
            "is_of_a": F.col("ru") == F.col("unit_a"),
            "month": F.unix_date(month_start("pe")),
        }
    )
    schema = lines.selectExpr(*key_columns, "0L AS number", "0L AS group_lines").schema
    matched = (
        candidates.groupBy(*_RELATION_KEY)
        .applyInArrow(assign_subsets, schema)
        .filter(F.col("group_lines") > 0)
    )
    groups = matched.withColumn("residual", F.lit(0)).select(
        *LINE_ID, *_build_group_columns(F.lit("subset"), *_RELATION_KEY, "number")
    )
    return lookup_join(lines, groups, LINE_ID, spread_by=LINE_ID)


def _group_aggregates() -> list[Column]:
    unit_a_count = F.count_if(F.col("ru") == F.col("unit_a"))
    return [
        F.count("*").alias("group_lines"),
        unit_a_count.alias("lines_of_a"),
        total("amount_doc").alias("residual"),
    ]


def _has_both_units() -> Column:
    return F.col("lines_of_a").between(1, F.col("group_lines") - 1)


def _signed_for_unit_a(amount_col: str) -> Column:
    return F.when(F.col("ru") == F.col("unit_a"), F.col(amount_col)).otherwise(
        -F.col(amount_col)
    )


def _build_group_columns(rule: Column, *key_columns: Column | str) -> list[Column]:
    group_id = F.md5(F.to_json(F.struct(rule, *key_columns)))
    values = (rule, group_id, F.col("group_lines"), F.col("residual").cast(TOTAL_TYPE))
    return [value.alias(name) for value, name in zip(values, _GROUP_COLUMNS)]
