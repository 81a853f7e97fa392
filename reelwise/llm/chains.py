"""Batched forward-backward algorithm for linear-chain CRFs (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from reelwise.llm.arrays import expand_runs, lengths_to_offsets


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position and the expected transition counts.

    `emissions` holds the concatenated label scores of chains with the given `lengths`. Positions are
    reordered time-major, longest chain first, so each step across all chains is one contiguous slice.
    """
    chain, step = expand_runs(lengths)
    step_offsets = lengths_to_offsets(np.bincount(step))
    packed_idx = step_offsets[step] + np.argsort(np.argsort(-lengths))[chain]
    step_slices = [slice(*bounds) for bounds in pairwise(step_offsets.tolist())]
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(step_slices)
    ]

    exp_transitions = np.exp(transitions - transitions.max())
    exp_emissions = np.empty_like(emissions)
    exp_emissions[packed_idx] = np.exp(emissions - emissions.max(axis=1, keepdims=True))

    scale = exp_emissions.sum(axis=1, keepdims=True)
    forward = exp_emissions / scale
    for prev, curr in step_pairs:
        unnormalized = forward[prev] @ exp_transitions * exp_emissions[curr]
        scale[curr] = total = unnormalized.sum(axis=1, keepdims=True)
        forward[curr] = unnormalized / total

    backward = np.ones_like(forward)
    weighted_backward = exp_emissions / scale
    for prev, curr in reversed(step_pairs):
        weighted_backward[curr] *= backward[curr]
        backward[prev] = weighted_backward[curr] @ exp_transitions.T

    next_idx = np.flatnonzero(step)
    expected_transitions = exp_transitions * (
        forward[packed_idx[next_idx - 1]].T @ weighted_backward[packed_idx[next_idx]]
    )
    return (forward * backward)[packed_idx], expected_transitions
