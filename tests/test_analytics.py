"""Tests that compare estimates with exact results, and models with brute-force results or held-out labels."""

import math
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import ledger_line, write_tables
from tests.support import assert_same_rows, run_sql, sorted_tuples
from tieout import Books, Settings
from tieout.analytics import jobs, trends
from tieout.analytics.account_suggestions import suggest_accounts
from tieout.analytics.peers import peer_groups
from tieout.definitions import load_definition


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(strftime(pe, '%Y-%m'), 'ALL'), count(*), count(DISTINCT ru),
               count(DISTINCT (ru, document_number)) FILTER (ru || document_number IS NOT NULL),
               count(DISTINCT order_no), count(DISTINCT vendor_no)
        FROM ({load_definition("postings")}) GROUP BY ROLLUP (strftime(pe, '%Y-%m')) ORDER BY 1"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    estimated = sorted_tuples(jobs.approx_ledger_profile(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_quantiles_handle_maximum_amount(spark, tmp_path):
    max_amount = "9" * 18 + ".999999"
    quantiles_df = jobs.approx_amount_quantiles(
        spark,
        write_tables(tmp_path, ledger_lines=[ledger_line(amount=f"-{max_amount}")]),
    )
    assert sorted_tuples(quantiles_df) == [(None, None, 1, *[Decimal(max_amount)] * 4)]


def make_package_df(spark, rows):
    typed_rows = [
        (ru, ac, date(2021, month, 1), Decimal(amount))
        for ru, ac, month, amount in rows
    ]
    return spark.createDataFrame(
        typed_rows, "ru string, ac string, pe date, p_amount decimal(38,6)"
    )


def test_forecast_uses_configured_months(spark):
    package_df = make_package_df(
        spark, [("3001", "R1", month, 10 * month) for month in range(1, 5)]
    )
    assert sorted_tuples(
        trends.forecast_next_month(package_df, Settings(year=2021, last_month=4))
    ) == [("3001", "R1", 4, 25, 10, 50)]
    with pytest.raises(ValueError, match="comparable months"):
        trends.forecast_next_month(package_df, Settings(last_month=3))


def best_kmeans_cost(points, num_clusters, num_restarts=300):
    rng = np.random.default_rng(0)
    best_cost = math.inf
    for _ in range(num_restarts):
        centroids = points[rng.choice(len(points), num_clusters, replace=False)]
        for _ in range(25):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = squared_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_proportional_units_share_peer_group_and_group_count_is_capped_by_distinct_profiles(
    spark,
):
    profiles = {
        "a": ("0.1", "0.2"),
        "b": ("0.7", "-1.4"),
        "c": ("3", "6"),
        "d": ("5", "1"),
    }
    package_df = make_package_df(
        spark,
        [
            (unit, f"R{n}", 3, amount)
            for unit, profile in profiles.items()
            for n, amount in enumerate(profile)
        ],
    )
    groups = dict(sorted_tuples(peer_groups(package_df), "ru", "peer_group"))
    assert groups["a"] == groups["b"] == groups["c"] == 1 - groups["d"]
    assert sorted_tuples(peer_groups(package_df.filter("ru = 'd'"))) == [
        ("d", 6, 0, 0.0)
    ]


def test_slowly_converging_profiles_are_assigned_to_nearest_centroid(spark):
    amounts = np.round(999_999 * np.linspace(0.1, 1, 3000) ** 4).astype(int).tolist()
    profiles = [
        (f"{unit:04}", {"R1": amount, "R2": 1_000_000 - amount})
        for unit, amount in enumerate(amounts)
    ]
    package_df = make_package_df(
        spark,
        [
            (unit, ac, 3, amount)
            for unit, profile in profiles
            for ac, amount in profile.items()
        ],
    )
    groups = np.array(
        [
            group
            for _, group in sorted_tuples(
                peer_groups(package_df, groups=12, restarts=1), "ru", "peer_group"
            )
        ]
    )
    shares = np.array(amounts) / 1_000_000
    centroids = np.array([shares[groups == group].mean() for group in range(12)])
    assert (np.abs(shares[:, None] - centroids).argmin(axis=1) != groups).sum() == 0


def test_suggestion_accuracy_on_held_out_accounts(spark, medium_dir):
    rows = jobs.suggest_group_account(spark, medium_dir).collect()
    known_accounts = {row.known_ac for row in rows} - {None}
    assert all(
        row.suggested_ac in known_accounts and 0 <= row.confidence <= 1 for row in rows
    )
    correct = [
        row.suggested_ac == row.known_ac
        for row in rows
        if row.known_ac and row.line_count >= 30
    ]
    assert len(correct) > 100 and sum(correct) / len(correct) >= 0.9


def test_suggestions_ignore_own_account_mapping_and_text_case(spark, small_dir):
    books = Books.open(spark, small_dir)
    postings_df = books.postings
    account_map_df = books.input("account_map")
    baseline_df = suggest_accounts(postings_df, account_map_df).cache()
    assert_same_rows(
        suggest_accounts(
            postings_df.withColumn("line_text", F.upper("line_text")).repartition(5),
            account_map_df,
        ),
        baseline_df,
    )

    top_account = (
        baseline_df.filter("known_ac IS NOT NULL").orderBy(F.desc("line_count")).first()
    )
    corrupted_target = F.when(
        F.col("sap_local") == top_account.gl_account, "R-WRONG"
    ).otherwise(F.col("sap_cons"))
    mislabeled = (
        suggest_accounts(
            postings_df, account_map_df.withColumn("sap_cons", corrupted_target)
        )
        .filter("known_ac = 'R-WRONG'")
        .first()
    )
    assert (mislabeled.suggested_ac, mislabeled.confidence) == (
        top_account.suggested_ac,
        top_account.confidence,
    )


@pytest.mark.parametrize(
    ("targets", "expected"),
    [
        ([], [("1", 2, None, None), ("2", 1, None, None)]),
        (
            [("1", "R1"), ("1", None), ("2", "R1"), ("2", "R2")],
            [("1", 2, "R1", None), ("2", 1, None, "R1")],
        ),
        (
            [("1", "R1"), ("2", "R2"), ("unused", "R3")],
            [("1", 2, "R1", "R2"), ("2", 1, "R2", "R1")],
        ),
    ],
)
def test_suggestions_with_minimal_training_data(spark, tmp_path, targets, expected):
    lines = [
        ledger_line(account=account, amount=None) for account in ("1", "1", "2", None)
    ]
    data_dir = write_tables(
        tmp_path,
        ledger_lines=lines,
        account_map=[{"sap_local": a, "sap_cons": b} for a, b in targets],
    )
    assert (
        sorted_tuples(jobs.suggest_group_account(spark, data_dir).drop("confidence"))
        == expected
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark, tmp_path):
    rng = random.Random(1)

    def make_typical_line(**overrides):
        line = ledger_line(
            day="2020/03/03",
            amount=str(rng.randint(100, 999)),
            user_name="CLERK",
            entry_date="2020/03/04",
        )
        return line | overrides

    anomalies = {
        "account": make_typical_line(gl_account="unmapped"),
        "amount": make_typical_line(amount_local="-9,000,000"),
        "user": make_typical_line(user_name=None),
        "timing": make_typical_line(entry_date="2020/08/02"),
    }
    # Values that are anomalous for the first unit are normal for the second.
    other_unit_lines = [
        make_typical_line(
            company_code="3002", amount_local="-9,000,000", user_name=None
        )
        for _ in range(20)
    ]
    lines = [
        *anomalies.values(),
        *(make_typical_line() for _ in range(200)),
        *other_unit_lines,
    ]
    data_dir = write_tables(
        tmp_path,
        ledger_lines=lines,
        account_map=[{"sap_local": "600", "sap_cons": "R1"}] * 2,
    )

    scores_df = jobs.posting_anomaly_scores(spark, data_dir)
    assert sorted_tuples(
        scores_df.filter("ru = '3001' AND rank_no <= 4"), "row_idx", "reason"
    ) == list(enumerate(anomalies))
    assert sorted_tuples(scores_df.filter("ru = '3002'"), "score") == [(0.0,)] * 20


def test_anomaly_scores_cover_all_postings_and_match_per_unit_frequencies(
    spark, awkward_dir
):
    rows = jobs.posting_anomaly_scores(spark, awkward_dir).collect()
    postings = run_sql(
        f"FROM ({load_definition('postings')}) WHERE ru IS NOT NULL", awkward_dir
    )
    assert sorted(row.row_idx for row in rows) == sorted(
        postings["row_idx"].to_pylist()
    )
    for unit in {row.ru for row in rows}:
        ranked = sorted(
            (row for row in rows if row.ru == unit),
            key=lambda row: (-row.score, row.source_file, row.row_idx),
        )
        account_counts = Counter(row.ac for row in ranked)
        user_counts = Counter(row.user_name for row in ranked)
        assert [row.rank_no for row in ranked] == list(range(1, len(ranked) + 1))
        for row in ranked:
            assert row.account_bits == pytest.approx(
                math.log2(len(ranked) / account_counts[row.ac])
            )
            assert row.user_bits == pytest.approx(
                math.log2(len(ranked) / user_counts[row.user_name])
            )
