"""Tests for the zero-sum subset search, verified against brute force."""

import random
from itertools import combinations

import pytest

from tieout.intercompany import subsets
from tieout.intercompany.subsets import Entry, find_zero_sum_subsets


def cancels(entries):
    return (
        sum(entry.amount for entry in entries) == 0
        and sum(entry.of_a for entry in entries) != 0
    )


@pytest.mark.parametrize("little_memory", [False, True])
def test_subsets_are_disjoint_and_remainder_has_no_match(monkeypatch, little_memory):
    if little_memory:
        monkeypatch.setattr(subsets, "_SUMS_IN_MEMORY", 2)
        monkeypatch.setattr(subsets, "_TABLED_ENTRIES", 2)
    rng = random.Random(0)
    for _ in range(600):
        max_amount = rng.choice([4, 40, 400])
        amounts = [
            rng.choice([-1, 1]) * rng.randint(1, max_amount)
            for _ in range(rng.randint(0, 11))
        ]
        entries = [
            Entry(n, amount, rng.choice([0, amount]), rng.randint(1, 3))
            for n, amount in enumerate(amounts)
        ]
        matches = list(find_zero_sum_subsets(entries))
        unmatched = set(entries).difference(*matches)
        assert all(map(cancels, matches)) and len(unmatched) + sum(
            map(len, matches)
        ) == len(entries)
        assert not any(
            cancels(subset)
            for size in range(len(unmatched))
            for subset in combinations(unmatched, size + 1)
        )


def test_one_payment_clears_a_hundred_invoices():
    amounts = random.Random(0).sample(range(10_000, 1_000_000), 100)
    entries = [
        *(Entry(n, -amount, -amount, 1) for n, amount in enumerate(amounts)),
        Entry(100, sum(amounts), 0, 2),
    ]
    assert [
        sorted(subset)
        for subset in find_zero_sum_subsets([*entries, Entry(101, 7, 0, 2)])
    ] == [entries]
