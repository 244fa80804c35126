"""Plan sequence packing from a length histogram, so the cost is independent of corpus size.

Uses non-negative least-squares histogram packing (Krell, Kosec, Perez and Fitzgibbon, 2021). A
pattern lists the lengths packed into one sequence, and a plan maps each pattern to its repeat
count.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

FIT_STEPS = 120
FIT_ROUNDS = 3
# Each round holds back some documents of every length, since short ones help to pack the residual.
TAKEN_SHARE = 0.95


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly.

    The histogram covers lengths from 0 to the capacity. Each column of the result is a pattern,
    sorted longest first and padded with zeros.
    """
    capacity = len(histogram) - 1
    is_usable = np.concatenate([[True], histogram[1:] > 0])
    patterns = []
    for shortest in np.flatnonzero(is_usable[: capacity // 3 + 1]):
        middle = np.arange(shortest, (capacity - shortest) // 2 + 1)
        middle = middle[is_usable[middle] & is_usable[capacity - shortest - middle]]
        patterns.append(
            [capacity - shortest - middle, middle, np.full_like(middle, shortest)]
        )
    return np.concatenate(patterns, axis=1)


def _demand(patterns: np.ndarray, repeats: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the length histogram that the patterns consume at the given repeat counts."""
    return sum(np.bincount(lengths, repeats, n_bins) for lengths in patterns)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each length's squared error is divided by its count. The multiplicative updates of
    Daube-Witherspoon and Muehllehner (1986) are matrix-free and reduce the loss at every step.
    """
    weights = np.concatenate([[0], 1 / np.maximum(histogram[1:], 1)])
    target = (weights * histogram)[patterns].sum(axis=0)
    repeats = np.ones(patterns.shape[1])
    for _ in range(steps):
        weighted_demand = weights * _demand(patterns, repeats, len(histogram))
        repeats *= target / sum(weighted_demand[lengths] for lengths in patterns)
    return repeats


def _allocate_rounded_repeats(
    patterns: np.ndarray, repeats: np.ndarray, remaining: list[int]
) -> PackingPlan:
    """Round repeats cumulatively and allocate what `remaining` allows, decrementing it in place."""
    rounded = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
    selected = np.flatnonzero(rounded)
    selected = selected[np.argsort(-patterns[0, selected], kind="stable")]
    plan = PackingPlan()
    for padded_pattern, requested in zip(
        patterns.T[selected].tolist(), rounded[selected].tolist()
    ):
        pattern = tuple(filter(None, padded_pattern))
        if n_sequences := min(
            requested,
            *(remaining[length] // pattern.count(length) for length in pattern),
        ):
            plan[pattern] = n_sequences
            for length in pattern:
                remaining[length] -= n_sequences
    return plan


def best_fit_decreasing(histogram: list[int]) -> PackingPlan:
    """Run best-fit decreasing bin packing, updating identical sequences in bulk."""
    capacity = len(histogram) - 1
    by_free_space, free_spaces = defaultdict(list), []

    def add_sequences(
        pattern: tuple[int, ...], free_space: int, n_sequences: int
    ) -> None:
        if pattern and n_sequences:
            by_free_space[free_space].append((pattern, n_sequences))
            insort(free_spaces, free_space)

    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_fit = bisect_left(free_spaces, length)
            free_space = (
                free_spaces.pop(best_fit) if best_fit < len(free_spaces) else capacity
            )
            pattern, n_sequences = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else ((), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            add_sequences(
                pattern + (length,) * per_sequence,
                free_space - length * per_sequence,
                n_filled,
            )
            add_sequences(pattern, free_space, n_sequences - n_filled)
            remaining -= n_filled * per_sequence
    plan = PackingPlan()
    for sequences in by_free_space.values():
        for pattern, n_sequences in sequences:
            plan[pattern] += n_sequences
    return plan


def plan_packing(
    histogram: np.ndarray, rounds: int = FIT_ROUNDS
) -> tuple[PackingPlan, PackingPlan]:
    """Return the fitted and residual plans, which together cover the histogram exactly.

    Each round refits the unallocated remainder. The result with the fewest sequences is returned.
    """
    remaining = histogram.tolist()
    fitted_plan = PackingPlan()
    candidates = []
    for _ in range(rounds):
        patterns = enumerate_exact_patterns(np.array(remaining))
        repeats = fit_repeats(patterns, np.array(remaining))
        fitted_plan = fitted_plan + _allocate_rounded_repeats(
            patterns, TAKEN_SHARE * repeats, remaining
        )
        candidates.append((fitted_plan, best_fit_decreasing(remaining)))
    return min(
        reversed(candidates), key=lambda plans: plans[0].total() + plans[1].total()
    )
