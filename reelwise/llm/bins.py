"""Bin packing within one partition: best-fit decreasing, and lower bounds that can prove it optimal."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np

_NUM_STEP_FUNCTIONS = 32


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin ID, placing items longest first into the fullest bin that fits them."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r units of free space.
    free_space_mask = num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    assignments = []
    for length in lengths[order].tolist():
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << free_space - length
        assignments.append(bin_id)
    bins = np.empty(len(lengths), np.int64)
    bins[order] = assignments
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins required by any packing.

    A dual-feasible function rescales items so that any set that fits in a bin still fits. The rescaled
    total then bounds the bin count. Each function is combined with every threshold t (Martello and Toth,
    1990): items shorter than t are ignored, and items that leave less than t free count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    num_longer = len(lengths) - np.cumsum(counts)
    threshold = np.arange(capacity // 2 + 1)
    best_bound = 0
    for rescaled in _dual_feasible_functions(capacity):
        bin_size = rescaled[capacity]
        prefix_sums = np.concatenate([[0], np.cumsum(counts * rescaled)])
        totals = (
            num_longer[capacity - threshold] * bin_size
            + prefix_sums[capacity - threshold + 1]
            - prefix_sums[threshold]
        )
        best_bound = max(best_bound, int(-(-totals.max() // bin_size)))
    return best_bound


def _dual_feasible_functions(capacity: int) -> Iterator[np.ndarray]:
    """Yield integer lookup tables by length: the identity and the step functions of Fekete and Schepers (2001)."""
    length = np.arange(capacity + 1)
    yield length
    for k in range(1, _NUM_STEP_FUNCTIONS + 1):
        steps, remainder = np.divmod((k + 1) * length, capacity)
        yield np.where(remainder == 0, length * k, steps * capacity)
