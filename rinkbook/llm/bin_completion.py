"""Bin completion (Korf, 2002 and 2003): branch and bound over whole bins, for the items of a single task.

A bin is a list of item sizes. Sets of sizes are bitmasks, where bit ``s`` represents size ``s``.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = list[int]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, placing each in the fullest bin that fits it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total item size plus unavoidable waste in large items' bins."""
    small_sizes = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_sizes and small_sizes[-1] <= residual:
            carry += small_sizes.pop()
        waste += max(0, residual - carry)
        carry = max(0, carry - residual)
    return -(-(sum(sizes) + waste) // capacity)


class SearchState:
    """The unpacked items and the remaining step budget of a search."""

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int):
        self.capacity, self.steps = capacity, steps
        self.counts = Counter()
        self.present = 0
        self.volume = 0
        self.put_back(sizes)

    def take(self, sizes: Sequence[int]) -> None:
        self.volume -= sum(sizes)
        for size in sizes:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.present ^= 1 << size

    def put_back(self, sizes: Sequence[int]) -> None:
        self.volume += sum(sizes)
        for size in sizes:
            self.counts[size] += 1
            self.present |= 1 << size

    def completions(self, max_waste: int) -> Iterator[Bin]:
        """Yield undominated bins that contain the largest item and waste at most ``max_waste``, fullest first.

        Bins are generated lazily, so the search state must be restored before the generator is resumed.
        """
        largest = self.present.bit_length() - 1
        underfilled = []
        for completion in self._fillings([largest], self.capacity - largest, largest):
            waste = self.capacity - sum(completion)
            if waste <= max_waste and not self._dominated(completion, waste):
                if waste:
                    underfilled.append(completion)
                else:
                    yield completion
        yield from sorted(underfilled, key=sum, reverse=True)

    def _fillings(
        self, partial_bin: Bin, residual: int, max_size: int
    ) -> Iterator[Bin]:
        """Yield each way to extend ``partial_bin`` with items up to ``max_size`` until no smaller item fits."""
        feasible_mask = self.present & ((2 << min(residual, max_size)) - 1)
        if self.counts[partial_bin[0]] == 1:
            feasible_mask &= ~(1 << partial_bin[0])
        if not feasible_mask:
            yield partial_bin
        while feasible_mask and self.steps > 0:
            size = feasible_mask.bit_length() - 1
            feasible_mask ^= 1 << size
            for count in range(
                min(self.counts[size] - (size == partial_bin[0]), residual // size),
                0,
                -1,
            ):
                self.steps -= 1
                yield from self._fillings(
                    partial_bin + [size] * count, residual - size * count, size - 1
                )

    def _dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an excluded item could be added, or replace several items or a smaller one, without more waste."""
        excluded_mask = self.present
        for size, count in Counter(completion).items():
            if count == self.counts[size]:
                excluded_mask ^= 1 << size
        subset_sums, multi_item_sums = 1, 0
        for size in completion[1:]:
            multi_item_sums |= (subset_sums ^ 1) << size
            subset_sums |= subset_sums << size
        return bool(multi_item_sums & excluded_mask) or any(
            subset_sums << gap & excluded_mask for gap in range(1, waste + 1)
        )


def complete_bins(sizes: Sequence[int], capacity: int, steps: int) -> list[Bin]:
    """Pack items of size 1 to ``capacity`` into the fewest bins found within a search budget of ``steps``.

    Best-fit decreasing gives the initial incumbent. A branch is pruned as soon as it wastes more capacity than
    a packing with one fewer bin allows. The result contains every item, and is optimal unless the budget runs
    out. In that case best-fit decreasing completes the current branch, which may still beat the incumbent.
    """
    incumbent, lower_bound = best_fit_decreasing(
        sizes, capacity
    ), bin_count_lower_bound(sizes, capacity)
    state = SearchState(sizes, capacity, steps)
    packed = []

    def get_waste_budget() -> int:
        return (len(incumbent) - 1 - len(packed)) * capacity - state.volume

    branches = [state.completions(get_waste_budget())]
    while branches and len(incumbent) > lower_bound and state.steps > 0:
        if len(packed) == len(branches):
            state.put_back(packed.pop())
        completion = next(branches[-1], None)
        if completion is None or capacity - sum(completion) > get_waste_budget():
            branches.pop()
            continue
        state.take(completion)
        packed.append(completion)
        if state.present:
            branches.append(state.completions(get_waste_budget()))
        else:
            incumbent = list(packed)
    if state.steps > 0:
        return incumbent
    return min(
        incumbent,
        packed + best_fit_decreasing(list(state.counts.elements()), capacity),
        key=len,
    )
