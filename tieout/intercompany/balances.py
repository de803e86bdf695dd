"""Intercompany amounts as reported in the units' packages."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout import chart
from tieout.functions.amounts import total
from tieout.functions.codes import is_result_account
from tieout.operators.graph import connected_components
from tieout.operators.skew import lookup_join, with_group_totals
from tieout.storage.scratch import materialize


def with_unit_pair(rows: DataFrame) -> DataFrame:
    """Add the unit and partner in sorted order as ``unit_a`` and ``unit_b``, so both sides share the same key."""
    return rows.withColumns(
        {"unit_a": F.least("ru", "t1"), "unit_b": F.greatest("ru", "t1")}
    )


def find_mismatches(snapshots: DataFrame, tolerance: Decimal = Decimal(1)) -> DataFrame:
    """Reconcile each unit pair's intercompany amounts per snapshot, separately for results and balances."""
    is_unit_a = F.col("ru") == F.col("unit_a")
    gap = total("p_amount")
    is_one_sided = F.min(is_unit_a) == F.max(is_unit_a)
    status = (
        F.when(is_one_sided, "one_sided")
        .when(F.abs(gap) < tolerance, "matched")
        .otherwise("differs")
    )
    statement_kind = F.when(is_result_account(), "result").otherwise("balance")
    return (
        snapshots.filter(
            F.col("t1").startswith(chart.UNIT_PREFIX) & (F.col("t1") != F.col("ru"))
        )
        .transform(with_unit_pair)
        .groupBy(
            "file_month", "unit_a", "unit_b", statement_kind.alias("statement_kind")
        )
        .agg(
            total("p_amount", is_unit_a).alias("amount_a"),
            total("p_amount", ~is_unit_a).alias("amount_b"),
            gap.alias("gap"),
            status.alias("status"),
        )
    )


def find_networks(snapshots: DataFrame) -> DataFrame:
    """Return each unit with its trading network: the connected component of its direct and indirect partners."""
    unit_partners = materialize(snapshots.select("ru", "t1").distinct(), "mentions")
    units = unit_partners.select("ru").distinct()
    intercompany_pairs = lookup_join(
        unit_partners.filter(F.col("ru") != F.col("t1")),
        units.toDF("t1"),
        ["t1"],
        "left_semi",
    )
    edges = with_unit_pair(intercompany_pairs).select("unit_a", "unit_b").distinct()
    partner_counts = (
        edges.select(F.explode(F.array("unit_a", "unit_b")).alias("ru"))
        .groupBy("ru")
        .count()
    )

    network_members = (
        units.join(
            connected_components(edges).withColumnRenamed("node", "ru"), "ru", "left"
        )
        .join(partner_counts, "ru", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "ru"),
                "partner_count": F.coalesce("count", F.lit(0)),
            }
        )
    )
    unit_networks = with_group_totals(
        network_members,
        ["component"],
        {"network_id": F.min("ru"), "network_size": F.count("*")},
    )
    return unit_networks.select("ru", "network_id", "network_size", "partner_count")
