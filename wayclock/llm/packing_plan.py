"""Plan sequence packing patterns and their repeat counts from a histogram of piece lengths.

Implements the histogram packing of Krell et al. (2021). Its cost depends on the sequence length, not on the
number of pieces.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

from wayclock.llm.least_squares import non_negative_least_squares

# The ordered piece lengths of one sequence.
Pattern = tuple[int, ...]


def plan_patterns(
    histogram: Mapping[int, int], seq_len: int, depth: int = 4, n_classes: int = 256
) -> Counter[Pattern]:
    """Return patterns and repeat counts that cover every piece in the histogram exactly once.

    Lengths are rounded up into at most ``n_classes`` size classes, and every combination of up to ``depth``
    classes that fills a sequence is a candidate. Repeat counts are solved by non-negative least squares and
    rounded. Any remaining pieces are packed greedily.
    """
    remaining_counts = +Counter(histogram)
    patterns = Counter()
    class_width = -(-seq_len // n_classes)
    for classes, repeats in solve_repeat_counts(
        remaining_counts, seq_len, depth, class_width
    ):
        _fill_slots(
            remaining_counts,
            [
                range(size * class_width, (size - 1) * class_width, -1)
                for size in classes
            ],
            repeats,
            patterns,
        )
    return _pack_best_fit_decreasing(remaining_counts, patterns, seq_len)


def solve_repeat_counts(
    histogram: Mapping[int, int], seq_len: int, depth: int, class_width: int
) -> list[tuple[Pattern, int]]:
    """Return size class combinations with their rounded repeat counts, most frequent first."""
    max_class = seq_len // class_width
    target = np.zeros(max_class + 2)
    for length, count in histogram.items():
        target[-(-length // class_width)] += count
    candidates = list(iter_integer_partitions(max_class, depth, max_class))
    padded_candidates = np.array(
        [classes + (0,) * (depth - len(classes)) for classes in candidates]
    )
    # Weight by length: a long leftover piece wastes more space than a short one and is harder to place.
    repeats = np.rint(
        non_negative_least_squares(
            padded_candidates, target[:-1], np.arange(max_class + 1) / max_class
        )
    ).astype(np.int64)
    selected_indices = sorted(
        np.flatnonzero(repeats), key=lambda index: -repeats[index]
    )
    return [(candidates[index], int(repeats[index])) for index in selected_indices]


def iter_integer_partitions(total: int, depth: int, max_part: int) -> Iterator[Pattern]:
    """Yield every partition of ``total`` into at most ``depth`` non-increasing parts, none above ``max_part``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_part), -(-total // depth) - 1, -1):
        for rest in iter_integer_partitions(total - first, depth - 1, first):
            yield first, *rest


def _fill_slots(
    remaining_counts: Counter[int],
    slots: list[range],
    repeats: int,
    patterns: Counter[Pattern],
) -> None:
    """Assign actual lengths to a combination's slots ``repeats`` times, or until a size class is exhausted."""
    while repeats:
        required_counts = Counter()
        for lengths in slots:
            length = next(
                (
                    length
                    for length in lengths
                    if remaining_counts[length] > required_counts[length]
                ),
                None,
            )
            if length is None:
                return
            required_counts[length] += 1
        n_sequences = min(
            repeats,
            *(remaining_counts[length] // n for length, n in required_counts.items()),
        )
        remaining_counts.subtract(
            {length: n * n_sequences for length, n in required_counts.items()}
        )
        patterns[tuple(required_counts.elements())] += n_sequences
        repeats -= n_sequences


def _pack_best_fit_decreasing(
    remaining_counts: Counter[int], patterns: Counter[Pattern], seq_len: int
) -> Counter[Pattern]:
    """Pack the remaining pieces, longest first, into the tightest-fitting sequences, adding new ones as needed."""
    patterns_by_capacity: dict[int, Counter[Pattern]] = defaultdict(Counter)
    free_capacities: list[int] = []

    def add_pattern(pattern: Pattern, repeats: int) -> None:
        if repeats and pattern:
            free_capacity = seq_len - sum(pattern)
            if not patterns_by_capacity[free_capacity]:
                bisect.insort(free_capacities, free_capacity)
            patterns_by_capacity[free_capacity][pattern] += repeats

    for pattern, repeats in patterns.items():
        add_pattern(pattern, repeats)
    for length, n_remaining in sorted((+remaining_counts).items(), reverse=True):
        while n_remaining:
            if (index := bisect.bisect_left(free_capacities, length)) < len(
                free_capacities
            ):
                pattern, repeats = patterns_by_capacity[
                    free_capacities[index]
                ].popitem()
                if not patterns_by_capacity[free_capacities[index]]:
                    del free_capacities[index]
            else:
                pattern, repeats = (), n_remaining
            pieces_per_sequence = min((seq_len - sum(pattern)) // length, n_remaining)
            n_sequences = min(repeats, n_remaining // pieces_per_sequence)
            add_pattern(pattern + (length,) * pieces_per_sequence, n_sequences)
            add_pattern(pattern, repeats - n_sequences)
            n_remaining -= pieces_per_sequence * n_sequences
    return Counter(
        {
            pattern: repeats
            for group in patterns_by_capacity.values()
            for pattern, repeats in group.items()
        }
    )
