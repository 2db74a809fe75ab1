"""Plan a bin packing from a histogram of item lengths, so that the cost does not grow with the number of items."""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``number`` identical bins, whose ``contents`` are ordered (length, count) pairs."""

    number: int
    contents: tuple[tuple[int, int], ...]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Fix the bins guaranteed to be in some optimal packing, then pack the remaining items by best-fit decreasing."""
    fixed_bins, remaining = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return bins of up to three items that dominate all other bins for one of their items, and the remaining counts.

    See Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin Packing Problem" (1990). Removing items
    preserves dominance, so each set is fixed as many times as its item counts allow. Passes repeat until no new bin
    is fixed.
    """
    remaining = _RemainingItems(counts)
    fixed_bins = []
    while True:
        n_before = len(fixed_bins)
        for length in remaining.lengths[::-1]:
            while remaining.counts[length] and (
                items := _dominant_set(remaining, length, capacity)
            ):
                contents = tuple(Counter(items).items())
                fixed_bins.append(
                    BinGroup(
                        min(
                            remaining.counts[item] // count for item, count in contents
                        ),
                        contents,
                    )
                )
                remaining.take(fixed_bins[-1])
        if len(fixed_bins) == n_before:
            return fixed_bins, {
                length: remaining.counts[length] for length in remaining.lengths
            }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Place each item, longest first, in the fullest bin it fits. Identical items and bins are processed in bulk."""
    bins_by_residual: dict[int, list[BinGroup]] = defaultdict(list)
    residuals: list[int] = []

    def add_bins(residual: int, bins: BinGroup) -> None:
        if bins.number:
            if not bins_by_residual[residual]:
                insort(residuals, residual)
            bins_by_residual[residual].append(bins)

    for length, n_unpacked in sorted(counts.items(), reverse=True):
        while n_unpacked:
            if (best_fit_index := bisect_left(residuals, length)) < len(residuals):
                residual = residuals[best_fit_index]
                bins = bins_by_residual[residual].pop()
                if not bins_by_residual[residual]:
                    del residuals[best_fit_index]
            else:
                residual, bins = capacity, BinGroup(n_unpacked, ())
            # After taking an item, a bin remains the best fit for items of that length until no more fit.
            items_per_bin = min(residual // length, n_unpacked)
            n_bins_used = min(bins.number, n_unpacked // items_per_bin)
            add_bins(
                residual - items_per_bin * length,
                BinGroup(n_bins_used, (*bins.contents, (length, items_per_bin))),
            )
            if bins.contents:
                add_bins(residual, BinGroup(bins.number - n_bins_used, bins.contents))
            n_unpacked -= n_bins_used * items_per_bin
    return [bins for residual in residuals for bins in bins_by_residual[residual]]


class _RemainingItems:
    """Items not yet assigned to a fixed bin."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def shortest(
        self, n_items: int, exclude: list[int], longer_than: int = 0
    ) -> list[int]:
        indices = range(bisect_right(self.lengths, longer_than), len(self.lengths))
        return list(islice(self._items(indices, exclude), n_items))

    def longest(self, max_length: int, exclude: list[int]) -> int:
        """Return the longest available item length up to ``max_length``, or zero if there is none."""
        return next(
            self._items(
                range(bisect_right(self.lengths, max_length) - 1, -1, -1), exclude
            ),
            0,
        )

    def take(self, bins: BinGroup) -> None:
        for length, count in bins.contents:
            self.counts[length] -= bins.number * count
            if not self.counts[length]:
                self.lengths.remove(length)

    def _items(self, indices: range, exclude: list[int]) -> Iterator[int]:
        for index in indices:
            length = self.lengths[index]
            yield from repeat(length, self.counts[length] - exclude.count(length))


def _dominant_set(
    remaining: _RemainingItems, length: int, capacity: int
) -> list[int] | None:
    """Return a feasible set with an item of this length that dominates all other such sets, or None if not found."""
    residual = capacity - length

    def can_fit(n_items: int, longer_than: int = 0) -> bool:
        items = remaining.shortest(n_items, [length], longer_than)
        return len(items) == n_items and sum(items) <= residual

    if not (second := remaining.longest(residual, [length])):
        return [length]
    if second == residual or not can_fit(2):
        return [length, second]
    if can_fit(3):
        return None
    if third := remaining.longest(residual - second, [length, second]):
        return None if can_fit(2, longer_than=third) else [length, second, third]
    for candidate in remaining.lengths[
        : bisect_right(remaining.lengths, residual // 2)
    ]:
        if (
            remaining.counts[candidate] > (candidate == length)
            and candidate + remaining.longest(residual - candidate, [length, candidate])
            > second
        ):
            return None
    return [length, second]
