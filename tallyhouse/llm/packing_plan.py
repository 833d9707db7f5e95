"""Plan sequence packing from a length histogram using non-negative least squares (NNLS).

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021).
Its cost depends on the window size, not on the number of documents.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

PackingPattern = tuple[int, ...]


def plan_packing(
    histogram: Mapping[int, int], capacity: int, depth: int = 3
) -> Counter[PackingPattern]:
    """Return the number of windows per packing pattern, so that every item is packed exactly once.

    ``histogram`` counts the items of each size from 1 to ``capacity``. Patterns of up to ``depth``
    items that fill a window exactly are allocated according to the rounded least-squares solution.
    The remaining items are packed greedily.
    """
    remaining = Counter({size: count for size, count in histogram.items() if count})
    plan: Counter[PackingPattern] = Counter()

    def allocate(pattern: PackingPattern, max_repeats: float) -> None:
        required = Counter(pattern)
        if repeats := min(
            max_repeats, *(remaining[size] // count for size, count in required.items())
        ):
            plan[pattern] += repeats
            remaining.subtract(
                {size: count * repeats for size, count in required.items()}
            )

    allocate((capacity,), np.inf)
    patterns = list(
        exact_fit_patterns(sorted(+remaining, reverse=True), capacity, depth)
    )
    if patterns:
        slots = np.array(
            [pattern + (0,) * (depth - len(pattern)) for pattern in patterns]
        )
        target = np.array([remaining[size] for size in range(capacity + 1)], float)
        repeats = solve_pattern_counts(slots, target)
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            allocate(patterns[index], round(repeats[index]))
    while remaining := +remaining:
        allocate(_greedy_pattern(remaining, capacity), np.inf)
    return plan


def exact_fit_patterns(
    sizes: list[int], capacity: int, depth: int
) -> Iterator[PackingPattern]:
    """Enumerate all combinations of at most ``depth`` sizes that sum to ``capacity``.

    ``sizes`` must be in descending order. A size can appear more than once in a pattern.
    """
    available = set(sizes)

    def generate_patterns(
        start: int, capacity: int, depth: int
    ) -> Iterator[PackingPattern]:
        if capacity in available and capacity <= sizes[start]:
            yield (capacity,)
        for index in range(start, len(sizes) if depth > 1 else start):
            if sizes[index] * depth < capacity:
                break
            if sizes[index] < capacity:
                for suffix in generate_patterns(
                    index, capacity - sizes[index], depth - 1
                ):
                    yield (sizes[index], *suffix)

    return generate_patterns(0, capacity, depth)


def solve_pattern_counts(slots: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve for the non-negative pattern counts that best fit the ``target`` histogram.

    Uses the Lawson-Hanson active-set method. Each row of ``slots`` is a pattern, with size 0 for an
    unused slot. The inverse Gram matrix of the active patterns is updated incrementally rather than
    recomputed.
    """
    active = np.zeros(0, np.int64)
    repeats = np.zeros(0)
    gram_inv = np.zeros((0, 0))
    tolerance = 1e-7 * target.max()

    def build_histogram(pattern_idx: np.ndarray, counts: np.ndarray) -> np.ndarray:
        histogram = np.bincount(
            slots[pattern_idx].ravel(), counts.repeat(slots.shape[1]), len(target)
        )
        return histogram * (np.arange(len(target)) > 0)

    for _ in range(4 * len(target)):
        gains = sum(map((target - build_histogram(active, repeats)).take, slots.T))
        gains[active] = 0
        entering_idx = gains.argmax(keepdims=True)
        column = build_histogram(entering_idx, np.ones(1))
        gram_column = column[slots[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if gains.max() <= tolerance or schur_complement < 1e-9:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering_idx)
        repeats = np.append(repeats, 0)
        while (trial := gram_inv @ target[slots[active]].sum(axis=1)).min() < 0:
            negative_idx = np.flatnonzero(trial < 0)
            step_sizes = repeats[negative_idx] / (
                repeats[negative_idx] - trial[negative_idx]
            )
            leaving_idx = negative_idx[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != leaving_idx
            gram_inv -= np.outer(
                gram_inv[leaving_idx],
                gram_inv[leaving_idx] / gram_inv[leaving_idx, leaving_idx],
            )
            repeats = (repeats + step_sizes.min() * (trial - repeats)).clip(0)
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        repeats = trial
    return np.bincount(active, repeats, len(slots))


def _greedy_pattern(remaining: Counter[int], capacity: int) -> PackingPattern:
    """Fill one window by repeatedly taking the largest item that still fits."""
    pattern, free_space = [], capacity
    for size in sorted(remaining, reverse=True):
        count = min(remaining[size], free_space // size)
        pattern += [size] * count
        free_space -= size * count
    return tuple(pattern)
