"""Plan sequence packing using only the histogram of piece lengths.

A pattern is a combination of a few lengths that fills a sequence. Non-negative least squares finds
the repeat count of each pattern that best matches the histogram (Krell et al., 2021). The counts are
rounded, and leftover pieces are packed with best-fit decreasing. Time and memory depend on the
sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A layout shared by `repeats` sequences, with `(length, count)` pairs in `slots` and `free` unused tokens each."""

    free: int
    slots: tuple[tuple[int, int], ...]
    repeats: int

    def adding(self, length: int, count: int, repeats: int) -> "Layout":
        return Layout(
            self.free - length * count, (*self.slots, (length, count)), repeats
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    max_pieces: int = 3,
    max_buckets: int = 512,
) -> list[Layout]:
    """Plan layouts with exactly one slot per piece. `histogram` maps lengths from 1 to `capacity` to piece counts.

    A pattern has up to `max_pieces` pieces. To limit the number of patterns, lengths are rounded up into
    at most `max_buckets` buckets. The resulting slack goes to a pattern's last piece or to leftover pieces.
    """
    bucket_width = -(-capacity // max_buckets)
    num_buckets = capacity // bucket_width
    remaining = Counter(histogram)
    demand = np.zeros(num_buckets + 2)
    for length, count in histogram.items():
        demand[-(-length // bucket_width)] += count
    patterns = enumerate_patterns(num_buckets, max_pieces)
    patterns = patterns[((demand[patterns] > 0) | (patterns == 0)).all(axis=1)]
    repeats = fit_repeats(patterns, demand[: num_buckets + 1])
    layouts = []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        length_ranges = [
            range(size * bucket_width, (size - 1) * bucket_width, -1)
            for size in patterns[index].tolist()
            if size
        ]
        layouts += _fill_pattern(
            length_ranges, int(repeats[index] + 1e-6), remaining, capacity
        )
    return _pack_leftovers(layouts, remaining, capacity)


def enumerate_patterns(total: int, max_pieces: int) -> np.ndarray:
    """Return all integer partitions of `total` into at most `max_pieces` parts, in descending order and zero-padded."""

    def iter_partitions(
        remainder: int, num_parts: int, max_part: int
    ) -> Iterator[tuple[int, ...]]:
        if num_parts == 1:
            yield (remainder,)
            return
        for first in range(
            min(remainder, max_part), -(-remainder // num_parts) - 1, -1
        ):
            yield from (
                (first, *rest)
                for rest in iter_partitions(remainder - first, num_parts - 1, first)
            )

    return np.array(list(iter_partitions(total, max_pieces, total)))


def fit_repeats(patterns: np.ndarray, demand: np.ndarray) -> np.ndarray:
    """Fit repeat counts for `patterns` to the `demand` for each size by non-negative least squares.

    Uses the Lawson-Hanson active-set method. The solution uses no more patterns than there are
    sizes, so rounding the repeat counts introduces little error.
    """
    repeats = np.zeros(len(patterns))
    active = np.empty(0, int)
    gram_inverse = np.empty((0, 0))
    tolerance = 1e-7 * max(demand.max(), 1)

    def compute_usage(pattern_indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
        usage = np.bincount(
            patterns[pattern_indices].ravel(),
            np.repeat(counts, patterns.shape[1]),
            len(demand),
        )
        return np.append(0, usage[1:])

    for _ in range(6 * len(demand) if len(patterns) else 0):
        gains = (demand - compute_usage(active, repeats[active]))[patterns.T].sum(
            axis=0
        )
        gains[active] = 0
        if gains[entering := gains.argmax()] <= tolerance:
            break
        column = compute_usage(np.array([entering]), np.ones(1))
        gram_inverse = _expand_inverse(
            gram_inverse, column[patterns[active]].sum(axis=1), column @ column
        )
        active = np.append(active, entering)
        while True:
            step = gram_inverse @ (demand - compute_usage(active, repeats[active]))[
                patterns[active]
            ].sum(axis=1)
            step_limits = np.divide(
                repeats[active], -step, out=np.full(len(active), np.inf), where=step < 0
            )
            repeats[active] += min(step_limits.min(), 1) * step
            if step_limits.min() >= 1:
                break
            leaving = step_limits.argmin()
            repeats[active[leaving]] = 0
            gram_inverse = _shrink_inverse(gram_inverse, leaving)
            active = np.delete(active, leaving)
    return repeats.clip(0)


def _expand_inverse(
    inverse: np.ndarray, new_column: np.ndarray, new_diagonal: float
) -> np.ndarray:
    """Update the inverse of a symmetric matrix after appending one row and column."""
    direction = np.append(inverse @ new_column, -1)
    expanded = np.outer(
        direction, direction / max(new_diagonal - new_column @ direction[:-1], 1e-12)
    )
    expanded[:-1, :-1] += inverse
    return expanded


def _shrink_inverse(inverse: np.ndarray, index: int) -> np.ndarray:
    """Update the inverse of a symmetric matrix after removing the row and column at `index`."""
    reduced = inverse - np.outer(inverse[index], inverse[index] / inverse[index, index])
    return np.delete(np.delete(reduced, index, axis=0), index, axis=1)


def _fill_pattern(
    length_ranges: list[range], repeats: int, remaining: Counter, capacity: int
) -> list[Layout]:
    """Consume pieces from `remaining` to fill up to `repeats` sequences with one piece per length range.

    The last piece may exceed its range by the slack that the other pieces leave in theirs.
    """
    layouts = []
    while repeats:
        selected = Counter()
        for candidates in length_ranges:
            if selected.total() == len(length_ranges) - 1:
                candidates = range(
                    capacity - sum(selected.elements()), candidates.stop, -1
                )
            length = next(
                (
                    length
                    for length in candidates
                    if remaining[length] > selected[length]
                ),
                None,
            )
            if length is None:
                return layouts
            selected[length] += 1
        num_sequences = min(
            repeats, *(remaining[length] // count for length, count in selected.items())
        )
        remaining.subtract(
            {length: count * num_sequences for length, count in selected.items()}
        )
        layouts.append(
            Layout(
                capacity - sum(selected.elements()),
                tuple(selected.items()),
                num_sequences,
            )
        )
        repeats -= num_sequences
    return layouts


def _pack_leftovers(
    layouts: list[Layout], remaining: Counter, capacity: int
) -> list[Layout]:
    """Pack the remaining pieces with best-fit decreasing, batching pieces by length and sequences by layout."""
    layouts = sorted(layouts)
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            best_fit_index = bisect_left(
                layouts, length, key=lambda layout: layout.free
            )
            layout = (
                layouts.pop(best_fit_index)
                if best_fit_index < len(layouts)
                else Layout(capacity, (), count)
            )
            pieces_per_sequence = min(layout.free // length, count)
            num_sequences = min(layout.repeats, count // pieces_per_sequence)
            insort(layouts, layout.adding(length, pieces_per_sequence, num_sequences))
            if layout.slots and num_sequences < layout.repeats:
                insort(layouts, layout._replace(repeats=layout.repeats - num_sequences))
            count -= pieces_per_sequence * num_sequences
    return layouts
