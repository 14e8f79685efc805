"""Plan sequence packing from the length histogram alone, so the cost depends only on the sequence length.

Implements the least-squares histogram packing of Krell et al., "Efficient Sequence Packing without
Cross-contamination" (2021). A *pattern* is a multiset of lengths packed into one sequence. All patterns of up to
three lengths that fill a sequence exactly are enumerated, their repeat counts are fitted to the histogram by
non-negative least squares and rounded, and the remaining pieces are packed with best-fit decreasing.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# A pattern is a tuple of (length, piece count) pairs, ordered by position in the sequence.
Pattern = tuple[tuple[int, int], ...]

PRICING_PASSES = 40
GRADIENT_STEPS = 80


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern needed to pack exactly ``histogram[n]`` pieces of each length n.

    The sequence length is the histogram's last index, and ``histogram[0]`` must be 0.
    """
    capacity = len(histogram) - 1
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    plan = _build_rounded_plan(patterns, repeats, histogram)
    # Exact fits may consume short pieces that could pad long leftovers, so lower repeat counts can save sequences.
    while plan.total() * capacity - histogram @ np.arange(capacity + 1) >= capacity:
        repeats = np.floor(repeats * 0.7)
        if (
            candidate_plan := _build_rounded_plan(patterns, repeats, histogram)
        ).total() >= plan.total():
            break
        plan = candidate_plan
    return plan


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all triples ``a >= b >= c`` of observed lengths that fill a sequence exactly; 0 means no piece."""
    capacity = len(histogram) - 1
    is_present = histogram > 0
    is_present[0] = True
    lengths = np.flatnonzero(is_present)
    triples = [np.empty((0, 3), np.int64)]
    for longest in lengths[3 * lengths >= capacity]:
        remaining = capacity - longest
        middle = lengths[
            (2 * lengths >= remaining) & (lengths <= min(longest, remaining))
        ]
        middle = middle[is_present[remaining - middle]]
        triples.append(
            np.column_stack([np.full(len(middle), longest), middle, remaining - middle])
        )
    return np.concatenate(triples)


def fit_repeat_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by weighted non-negative least squares.

    Each length is weighted by its inverse frequency, so a very common length does not dominate the loss. The
    solver uses an active set: each pass adds the pattern with the steepest descent for each longest length,
    optimizes over the set, and drops the patterns whose count reached zero.
    """
    weights = np.where(histogram > 0, 1 / np.maximum(histogram, 1), 0)
    repeat_bounds = np.where(patterns > 0, histogram[patterns], np.inf).min(axis=1)
    # Random jitter breaks ties between equally steep patterns, spreading the selection over many partner lengths.
    priority = np.sqrt(repeat_bounds) * np.random.default_rng(0).uniform(
        0.5, 1, len(patterns)
    )
    repeats = np.zeros(len(patterns))
    for _ in range(PRICING_PASSES):
        active = repeats > 0
        residual = (
            histogram
            - _count_pieces_by_length(patterns[active], repeats[active], len(histogram))
        ) * (weights > 0)
        if np.abs(residual).max() < 0.1:
            break
        descent = (weights * residual)[patterns].sum(axis=1) * priority
        max_descent = np.zeros(len(histogram))
        np.maximum.at(max_descent, patterns[:, 0], descent)
        active |= (descent > 0) & (descent == max_descent[patterns[:, 0]])
        repeats[active] = _projected_gradient_descent(
            patterns[active], repeats[active], histogram, weights
        )
    return repeats


def _count_pieces_by_length(
    patterns: np.ndarray, repeats: np.ndarray, histogram_size: int
) -> np.ndarray:
    return sum(np.bincount(lengths, repeats, histogram_size) for lengths in patterns.T)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated gradient descent, clipped at zero. A pattern's step size is one over its Hessian row sum."""
    columns = np.ascontiguousarray(patterns.T)
    curvature = (
        weights
        * _count_pieces_by_length(patterns, np.ones(len(patterns)), len(histogram))
    )[columns].sum(axis=0)
    lookahead = repeats
    for step in range(GRADIENT_STEPS):
        weighted_residual = weights * (
            histogram - _count_pieces_by_length(columns.T, lookahead, len(histogram))
        )
        updated = np.maximum(
            lookahead + weighted_residual[columns].sum(axis=0) / curvature, 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _build_rounded_plan(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> Counter[Pattern]:
    """Round the repeat counts, cap them by the available pieces, and pack the remainder with best-fit decreasing."""
    remaining, plan = histogram.tolist(), Counter()
    selected = np.flatnonzero(repeats >= 0.5)
    for index in selected[np.argsort(-repeats[selected], kind="stable")]:
        pattern = tuple(
            Counter(length for length in patterns[index].tolist() if length).items()
        )
        n_sequences = min(
            round(repeats[index]),
            *(remaining[length] // n_pieces for length, n_pieces in pattern),
        )
        plan[pattern] += n_sequences
        for length, n_pieces in pattern:
            remaining[length] -= n_sequences * n_pieces
    return plan + best_fit_decreasing(remaining)


def best_fit_decreasing(histogram: list[int]) -> Counter[Pattern]:
    """Assign pieces, longest first, to the tightest sequence that fits. Identical sequences are handled as a group."""
    capacity = len(histogram) - 1
    groups: list[tuple[int, Pattern, int]] = []
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            best_index = bisect_left(groups, (length,))
            free_space, pattern, n_sequences = (
                groups.pop(best_index)
                if best_index < len(groups)
                else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    (*pattern, (length, per_sequence)),
                    n_filled,
                ),
            )
            if pattern and n_filled < n_sequences:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            remaining -= per_sequence * n_filled
    plan = Counter()
    for _, pattern, n_sequences in groups:
        plan[pattern] += n_sequences
    return plan
