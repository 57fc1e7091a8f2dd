"""Bin packing by bin completion (Korf, 2002), which branches on complete bins rather than individual items."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[list[int]]:
    """Assign each item, largest first, to the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_free_space: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(bins_by_free_space, (size, 0))
        if position == len(bins_by_free_space):
            bins_by_free_space.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_idx = bins_by_free_space.pop(position)
        bins[bin_idx].append(size)
        insort(bins_by_free_space, (free_space - size, bin_idx))
    return bins


def compute_bin_lower_bound(sizes: Iterable[int], capacity: int) -> int:
    """Return a lower bound on the number of bins, based on total size plus unavoidable waste.

    Space left by an item larger than half a bin counts as waste unless there are enough small items to fill it.
    """
    sorted_sizes = sorted(sizes)
    waste = carry = n_used = 0
    for free_space in (
        capacity - size for size in reversed(sorted_sizes) if 2 * size > capacity
    ):
        n_fitting = bisect_left(sorted_sizes, free_space + 1)
        carry += sum(sorted_sizes[n_used:n_fitting]) - free_space
        waste = waste + max(-carry, 0)
        carry = max(carry, 0)
        n_used = n_fitting
    return -(-(sum(sorted_sizes) + waste) // capacity)


def solve_bin_packing(
    sizes: Sequence[int], capacity: int, max_steps: int
) -> list[list[int]]:
    """Pack items into bins using branch and bound. The result is optimal unless ``max_steps`` is exhausted.

    The best-fit packing is the initial incumbent. The search completes one bin at a time around the largest
    remaining item, and backtracks as soon as the cumulative waste rules out beating the incumbent. If it stops
    early, its deepest branch is completed with best fit, so every item is always assigned.
    """
    best, lower_bound, total = (
        best_fit_decreasing(sizes, capacity),
        compute_bin_lower_bound(sizes, capacity),
        sum(sizes),
    )
    remaining = _RemainingItems(sizes, capacity, max_steps)
    path: list[list[int]] = []
    cumulative_waste, deepest_path = [0], []

    def get_waste_budget() -> int:
        return (len(best) - 1) * capacity - total - cumulative_waste[-1]

    branches = [remaining.fillings(get_waste_budget())]
    while branches and len(best) > lower_bound:
        completion = next(branches[-1], None)
        if completion is None:
            if len(path) > len(deepest_path):
                deepest_path = path.copy()
            del branches[-1], cumulative_waste[-1], path[-1:]
        elif capacity - sum(completion) > get_waste_budget():
            continue
        elif remaining.present:
            path.append(completion)
            cumulative_waste.append(cumulative_waste[-1] + capacity - sum(completion))
            branches.append(remaining.fillings(get_waste_budget()))
        else:
            best = [*path, completion]
    if len(best) == lower_bound:
        return best
    unassigned = Counter(sizes) - Counter(chain.from_iterable(deepest_path))
    return min(
        best,
        deepest_path + best_fit_decreasing(unassigned.elements(), capacity),
        key=len,
    )


class _RemainingItems:
    """Items not yet assigned to a bin, stored as a count per size and a bitmask of available sizes.

    While one of the generator methods is suspended, the items it just yielded are unavailable.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.counts = Counter(sizes)
        self.capacity = capacity
        self.steps = max_steps
        self.present = sum(1 << size for size in self.counts)

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield undominated bin completions containing the largest item, ordered by least waste, then fewest items."""
        largest = self.present.bit_length() - 1
        self._change(largest, -1)
        free_space = self.capacity - largest
        smallest = (
            (self.present & -self.present).bit_length() - 1
            if self.present
            else self.capacity
        )
        if smallest > free_space and free_space <= max_waste:
            yield [largest]
        for total in range(free_space, max(free_space - max_waste, smallest) - 1, -1):
            if self.steps <= 0:
                break
            for n_items in range(-(-total // largest), total // smallest + 1):
                for subset in self._subsets(total, n_items, smallest, largest):
                    if not self._is_dominated(subset, free_space - total):
                        yield [largest, *subset]
        self._change(largest, 1)

    def _subsets(
        self, total: int, n_items: int, min_size: int, max_size: int
    ) -> Iterator[list[int]]:
        """Yield subsets of ``n_items`` items that sum to ``total``, with sizes from ``min_size`` to ``max_size``."""
        self.steps -= 1
        size = min(max_size, total - (n_items - 1) * min_size) + 1
        while size > 1 and self.steps > 0:
            size = (self.present & ((1 << size) - 1)).bit_length() - 1
            if size * n_items < total:
                return
            for n_copies in range(
                min(self.counts[size], n_items, total // size), 0, -1
            ):
                remainder = total - n_copies * size
                self._change(size, -n_copies)
                if n_copies == n_items:
                    yield [size] * n_copies
                elif remainder:
                    for subset in self._subsets(
                        remainder, n_items - n_copies, min_size, size - 1
                    ):
                        yield [size] * n_copies + subset
                self._change(size, n_copies)

    def _is_dominated(self, items: list[int], waste: int) -> bool:
        """Check if a remaining item could be added, replace a smaller item, or replace several of no greater sum."""
        subset_sums = 0
        dominating_sizes = 1 << 1 if waste else 0
        multi_item_sums = 0
        for size in items:
            multi_item_sums |= subset_sums << size
            subset_sums |= (subset_sums | 1) << size
        if waste:
            dominating_sizes = dominating_sizes | subset_sums << 1
            covered_waste = 1
            while covered_waste < waste:
                shift = min(covered_waste, waste - covered_waste)
                dominating_sizes = dominating_sizes | dominating_sizes << shift
                covered_waste = covered_waste + shift
        return bool((multi_item_sums | dominating_sizes) & self.present)

    def _change(self, size: int, delta: int) -> None:
        old_count = self.counts[size]
        self.counts[size] = old_count + delta
        if not old_count or not old_count + delta:
            self.present ^= 1 << size
