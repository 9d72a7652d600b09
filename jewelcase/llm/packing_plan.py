"""Compute sequence packing patterns and their repeat counts from a length histogram.

The cost depends only on the sequence length, not on the number of pieces. See Krell et al.,
"Efficient sequence packing without cross-contamination" (2021). For the non-negative least squares
(NNLS) solver, see Lawson and Hanson, "Solving least squares problems" (1974).
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np

_REMAINING_CAPACITY = attrgetter("room")


@dataclass(frozen=True)
class Layout:
    """``count`` sequences with identical ``(length, repeats)`` runs and free capacity ``room``."""

    count: int
    room: int
    runs: tuple[tuple[int, int], ...] = ()

    def holding(self, length: int, repeats: int, count: int) -> "Layout":
        """Return ``count`` of these sequences, each with ``repeats`` more pieces of ``length``."""
        return Layout(
            count, self.room - length * repeats, (*self.runs, (length, repeats))
        )


def plan_layouts(
    histogram: np.ndarray, depth: int = 3, max_buckets: int = 512
) -> list[Layout]:
    """Return layouts that pack exactly ``histogram[n]`` pieces of each length n.

    The histogram's last index is the sequence capacity. Lengths are rounded up into at most
    ``max_buckets`` buckets. All patterns of up to ``depth`` buckets that fill a sequence are
    enumerated, and their repeat counts are fitted to the histogram and rounded. Remaining pieces
    are packed using best-fit decreasing.
    """
    capacity = len(histogram) - 1
    width = -(-capacity // max_buckets)
    n_buckets = capacity // width
    demand = np.append(
        0, histogram[1 : n_buckets * width + 1].reshape(n_buckets, width).sum(axis=1)
    )
    patterns = np.array([*_generate_patterns(n_buckets, depth, n_buckets)])
    patterns = patterns[((demand[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = np.rint(
        fit_repeats(patterns, demand, np.arange(n_buckets + 1) / n_buckets)
    ).astype(np.int64)

    remaining = histogram.copy()
    layouts = [
        layout
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
        for layout in _allocate_pieces(patterns[i], int(repeats[i]), width, remaining)
    ]
    return best_fit(layouts, remaining)


def fit_repeats(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts to ``demand`` using weighted non-negative least squares.

    Each pattern is a row of length buckets, padded with bucket 0, which has weight 0. The
    active-set method uses no more patterns than there are buckets, so rounding affects few pieces.
    """
    target = demand * weights
    active = _ActiveSet(target)
    solution = np.zeros(0)
    for _ in range(20 * len(demand) if len(patterns) else 0):
        gains = (weights * (target - solution @ active.columns))[patterns].sum(axis=1)
        best = int(gains.argmax())
        column = np.bincount(patterns[best], minlength=len(demand)) * weights
        if gains[best] <= 1e-9 * target.max() or not active.add(best, column):
            break
        solution = np.append(solution, 0.0)
        while (negative := (candidate := active.solve()) < 0).any():
            steps = np.where(negative, solution, np.inf) / np.where(
                negative, solution - candidate, 1
            )
            blocking = int(steps.argmin())
            solution = np.delete(
                solution + steps[blocking] * (candidate - solution), blocking
            ).clip(0)
            active.remove(blocking)
        solution = candidate
    repeats = np.zeros(len(patterns))
    repeats[active.members] = solution
    return repeats


def best_fit(layouts: list[Layout], histogram: np.ndarray) -> list[Layout]:
    """Add the pieces in ``histogram`` to ``layouts`` using batched best-fit decreasing."""
    by_capacity = sorted(layouts, key=_REMAINING_CAPACITY)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            index = bisect_left(by_capacity, length, key=_REMAINING_CAPACITY)
            is_new = index == len(by_capacity)
            layout = (
                Layout(remaining, len(histogram) - 1)
                if is_new
                else by_capacity.pop(index)
            )
            repeats = min(layout.room // length, remaining)
            count = min(layout.count, remaining // repeats)
            insort(
                by_capacity,
                layout.holding(length, repeats, count),
                key=_REMAINING_CAPACITY,
            )
            if count < layout.count and not is_new:
                insort(
                    by_capacity,
                    Layout(layout.count - count, layout.room, layout.runs),
                    key=_REMAINING_CAPACITY,
                )
            remaining -= count * repeats
    return by_capacity


def _generate_patterns(
    total: int, n_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into ``n_parts`` non-increasing ints in ``[0, max_part]``."""
    if n_parts == 1:
        yield (total,)
        return
    for first in range(-(-total // n_parts), min(total, max_part) + 1):
        for rest in _generate_patterns(total - first, n_parts - 1, first):
            yield first, *rest


def _allocate_pieces(
    pattern: np.ndarray, n_copies: int, width: int, remaining: np.ndarray
) -> Iterator[Layout]:
    """Allocate up to ``n_copies`` complete copies of a pattern, updating ``remaining`` in place.

    The last piece may exceed its bucket's upper bound by using capacity the other pieces left free.
    """
    upper_bounds = (pattern[pattern > 0] * width).tolist()
    while n_copies:
        lengths: list[int] = []
        for i, upper in enumerate(upper_bounds, 1):
            max_length = (
                upper if i < len(upper_bounds) else len(remaining) - 1 - sum(lengths)
            )
            candidates = [
                n
                for n in range(max_length, upper - width, -1)
                if remaining[n] > lengths.count(n)
            ]
            if not candidates:
                return
            lengths.append(candidates[0])
        count = min(n_copies, *(int(remaining[n]) // lengths.count(n) for n in lengths))
        np.subtract.at(remaining, lengths, count)
        n_copies -= count
        yield Layout(
            count, len(remaining) - 1 - sum(lengths), tuple((n, 1) for n in lengths)
        )


class _ActiveSet:
    """A least squares solver that updates its inverse Gram matrix as columns are added or removed."""

    def __init__(self, target: np.ndarray):
        self._target = target
        self._inverse = np.zeros((0, 0))
        self.members: list[int] = []
        self.columns = np.zeros((0, len(target)))

    def add(self, member: int, column: np.ndarray) -> bool:
        """Add a column if it is linearly independent of the others; return whether it was added."""
        dot_products = self.columns @ column
        coefficients = self._inverse @ dot_products
        schur_complement = column @ column - dot_products @ coefficients
        if schur_complement <= 1e-12:
            return False
        update = np.append(-coefficients, 1.0)
        self._inverse = np.pad(self._inverse, (0, 1)) + np.outer(
            update, update / schur_complement
        )
        self.members.append(member)
        self.columns = np.vstack([self.columns, column])
        return True

    def remove(self, index: int) -> None:
        row = self._inverse[index]
        reduced = self._inverse - np.outer(row, row / row[index])
        self._inverse = np.delete(np.delete(reduced, index, 0), index, 1)
        del self.members[index]
        self.columns = np.delete(self.columns, index, 0)

    def solve(self) -> np.ndarray:
        return self._inverse @ (self.columns @ self._target)
