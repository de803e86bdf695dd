"""Find subsets of two units' amounts that sum to exactly zero, regardless of size or distance between lines.

This is the subset-sum problem: the search is exhaustive and takes exponential time in the worst case.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, combinations, compress
from math import comb, gcd
from typing import NamedTuple

from tieout.session import register_module_by_value

register_module_by_value(__name__)

# Size limits for the in-memory lookup tables. The search is exhaustive regardless of their values.
_SUMS_IN_MEMORY = 1 << 19
_TABLED_ENTRIES = 17


class Entry(NamedTuple):
    """A line's index in book order (``place``) and integer ``amount``. ``of_a`` is the amount for unit A, else 0."""

    place: int
    amount: int
    of_a: int
    month: Hashable


def find_zero_sum_subsets(entries: Sequence[Entry]) -> Iterator[tuple[Entry, ...]]:
    """Yield disjoint subsets in which the two units have opposite, non-zero subtotals, until none remain.

    Smaller subsets are less likely to sum to zero by chance, so they come first, with single-month subsets preferred
    at each size. Once a size has too many combinations to enumerate, the rest are yielded in discovery order.
    """
    remaining, size = dict.fromkeys(entries), 1

    def pop_subset(subset: tuple[Entry, ...]) -> tuple[Entry, ...]:
        for entry in subset:
            del remaining[entry]
        return subset

    while fallback_subset := _find_any_subset(
        candidates := _prune_entries(list(remaining))
    ):
        if comb(len(candidates), (size + 1) // 2) > _SUMS_IN_MEMORY and size >= 3:
            yield pop_subset(fallback_subset)
            continue
        size, by_month = size + 1, defaultdict(list)
        for entry in candidates:
            by_month[entry.month].append(entry)
        for scope in (
            [*by_month.values(), candidates] if len(by_month) > 1 else [candidates]
        ):
            yield from map(
                pop_subset,
                _find_subsets_of_size(
                    _prune_entries([entry for entry in scope if entry in remaining]),
                    size,
                ),
            )


def _prune_entries(entries: list[Entry]) -> list[Entry]:
    """Drop entries too large to be offset by all opposite-sign entries. Return an empty list unless both units remain."""
    while True:
        debits, credits = (
            sum(clamp(entry.amount, 0) for entry in entries) for clamp in (max, min)
        )
        feasible = [entry for entry in entries if -debits <= entry.amount <= -credits]
        if len(feasible) == len(entries):
            return (
                feasible if len({bool(entry.of_a) for entry in feasible}) == 2 else []
            )
        entries = feasible


def _find_subsets_of_size(
    entries: list[Entry], size: int
) -> Iterator[tuple[Entry, ...]]:
    """Yield disjoint zero-sum subsets of ``size`` entries by pairing halves with opposite sums (meet in the middle)."""

    def iter_sums(count: int, sign: int) -> Iterator[int]:
        return map(sum, combinations([sign * entry.amount for entry in entries], count))

    def iter_candidate_halves(count: int, sign: int) -> Iterator[tuple[Entry, ...]]:
        return compress(
            combinations(entries, count),
            map(common_sums.__contains__, iter_sums(count, sign)),
        )

    left_size = size // 2
    right_size = size - size // 2
    if not (
        common_sums := set(iter_sums(left_size, 1)).intersection(
            iter_sums(right_size, -1)
        )
    ):
        return
    halves_by_sum = defaultdict(lambda: defaultdict(list))
    used = set()
    for half in iter_candidate_halves(left_size, 1):
        halves_by_sum[sum(entry.amount for entry in half)][
            sum(entry.of_a for entry in half)
        ].append(half)
    for half in filter(used.isdisjoint, iter_candidate_halves(right_size, -1)):
        unit_a_sum, by_subtotal = (
            sum(entry.of_a for entry in half),
            halves_by_sum[-sum(entry.amount for entry in half)],
        )
        complements = (
            other_half
            for subtotal, halves in by_subtotal.items()
            if unit_a_sum + subtotal
            for other_half in halves
        )
        if other_half := next(
            filter(set(half).isdisjoint, filter(used.isdisjoint, complements)), None
        ):
            used.update(half + other_half)
            yield half + other_half


def _find_any_subset(entries: list[Entry]) -> tuple[Entry, ...]:
    """Return any zero-sum subset with non-zero unit subtotals, or an empty tuple if there is none.

    Subset sums of the smallest entries are precomputed, and the other entries are searched depth first, largest first.
    Tracking two distinct unit A subtotals per sum is enough, since at most one can lead to a final subtotal of zero.
    """
    if not entries:
        return ()
    entries = sorted(entries, key=lambda entry: abs(entry.amount))
    num_precomputed = min(len(entries) // 2, _TABLED_ENTRIES)
    subsets_by_sum = {0: ((0, 0),)}
    for bit, entry in enumerate(entries[:num_precomputed]):
        for partial_sum, subsets in list(subsets_by_sum.items()):
            for unit_a_sum, mask in subsets:
                existing = subsets_by_sum.get(partial_sum + entry.amount, ())
                if not existing or (
                    len(existing) == 1 and existing[0][0] != unit_a_sum + entry.of_a
                ):
                    subsets_by_sum[partial_sum + entry.amount] = (
                        *existing,
                        (unit_a_sum + entry.of_a, mask | 1 << bit),
                    )

    debits, credits = (
        [0, *accumulate(clamp(entry.amount, 0) for entry in entries)]
        for clamp in (max, min)
    )
    prefix_gcds = [0, *accumulate((abs(entry.amount) for entry in entries), gcd)]
    stack, visited = [(len(entries), 0, 0, 0)], {}
    while stack:
        num_remaining, partial_sum, unit_a_sum, mask = stack.pop()
        if (
            not credits[num_remaining] <= -partial_sum <= debits[num_remaining]
            or partial_sum % prefix_gcds[num_remaining]
        ):
            continue
        if num_remaining == num_precomputed:
            for other_unit_a_sum, other_mask in subsets_by_sum.get(-partial_sum, ()):
                if unit_a_sum + other_unit_a_sum:
                    return tuple(
                        entry
                        for bit, entry in enumerate(entries)
                        if (mask | other_mask) >> bit & 1
                    )
        elif (
            len(existing := visited.get((num_remaining, partial_sum), ())) < 2
            and unit_a_sum not in existing
        ):
            if len(visited) >= _SUMS_IN_MEMORY:
                visited.clear()
            visited[num_remaining, partial_sum] = (*existing, unit_a_sum)
            entry = entries[bit := num_remaining - 1]
            stack.append(
                (
                    bit,
                    partial_sum + entry.amount,
                    unit_a_sum + entry.of_a,
                    mask | 1 << bit,
                )
            )
            stack.append((bit, partial_sum, unit_a_sum, mask))
    return ()
