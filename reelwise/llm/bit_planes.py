"""Hamming search over 64-bit codes in a bit-sliced layout.

Codes are split into blocks of 64, and plane b of a block is one word that holds bit b of each of its
codes. One XOR then compares a bit of a probe with 64 codes, and carry-save adders accumulate the 64
distances in a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelwise.llm.arrays import bounded_slices, expand_runs

BITS = LANES = 64

_ALL_LANES = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_PROBE_BATCH_SIZE = 1 << 16


def to_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the bits along the last axis, least significant first, into 64-bit words."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        "<u8"
    )[..., 0]


def find_hamming_pairs(
    codes: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of codes that are in the same run of `offsets` and differ in at most `radius` bits.

    Each code probes the blocks that hold the rest of its run. Low bits are compared first, so
    they should be those that vary most.
    """
    planes = from_bits(
        to_bits(np.pad(codes, (0, -len(codes) % LANES)))
        .reshape(-1, LANES, BITS)
        .transpose(2, 0, 1)
    )
    first = np.arange(1, len(codes) + 1)
    last = np.repeat(offsets[1:], np.diff(offsets)) - 1
    block_counts = np.where(first <= last, last // LANES - first // LANES + 1, 0)
    for batch_slice in bounded_slices(block_counts, _PROBE_BATCH_SIZE):
        probe_idx, block_offset = expand_runs(block_counts[batch_slice])
        probe_idx += batch_slice.start
        block = first[probe_idx] // LANES + block_offset
        lane_mask = _lane_range_mask(
            first[probe_idx] - block * LANES, last[probe_idx] - block * LANES
        )
        pair_idx, lane_mask = _probe_within_radius(
            planes, block, codes[probe_idx], lane_mask, radius
        )
        match_idx, lane = np.nonzero(to_bits(lane_mask))
        yield probe_idx[pair_idx[match_idx]], block[pair_idx[match_idx]] * LANES + lane


def _lane_range_mask(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    skip_low = np.maximum(first, 0).astype(np.uint64)
    skip_high = np.maximum(LANES - 1 - last, 0).astype(np.uint64)
    return (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)


def _probe_within_radius(
    planes: np.ndarray,
    block: np.ndarray,
    probe: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (probe, block) pairs with a match within `radius`, and masks of the matching lanes."""
    # Initialize the counters so that they overflow exactly when a distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(block), _ALL_LANES if bias >> digit & 1 else 0, np.uint64)
        for digit in range(width)
    ]
    pair_idx = np.arange(len(block))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[plane][block] ^ -(probe >> plane & 1) for plane in (bit, bit + 1)
        )
        partial_sum = counters[0] ^ low_diff
        carry, counters[0] = (
            counters[0] & low_diff | partial_sum & high_diff,
            partial_sum ^ high_diff,
        )
        for digit in range(1, width):
            carry, counters[digit] = counters[digit] & carry, counters[digit] ^ carry
        lane_mask = lane_mask & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_mask)
            pair_idx, block, probe, lane_mask, *counters = (
                x[active] for x in (pair_idx, block, probe, lane_mask, *counters)
            )
    return pair_idx, lane_mask
