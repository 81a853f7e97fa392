"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A unit vector passes a filter if its inner product with the filter's direction exceeds the cap height.
The directions of a code are all concatenations of one short random codeword per block of the randomly
rotated space. This structure allows a vector's filters to be listed without an exhaustive search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from reelwise.llm.vectors import normalize_rows

_MAX_WORDS_PER_BLOCK = 256
_MIN_BLOCK_WIDTH = 8
_MIN_FILTERS_PER_CODE = 1_024
_PASSES_PER_CODE = 2
_VECTORS_PER_FILTER = 16
_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class ProductCode:
    """A product code in which `rotation` maps a vector to its blocks and `words[b]` is the codebook for block b."""

    rotation: np.ndarray
    words: np.ndarray

    @classmethod
    def random(
        cls, width: int, blocks: int, choices: int, rng: np.random.Generator
    ) -> ProductCode:
        block_width = _block_width(width, blocks)
        rotation, _ = np.linalg.qr(rng.standard_normal((blocks * block_width, width)))
        words = normalize_rows(
            rng.standard_normal((blocks * choices, block_width))
        ) / math.sqrt(blocks)
        return cls(rotation.T, words.reshape(blocks, choices, block_width))

    def decode(
        self, unit_vectors: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and direction IDs of all pairs whose inner product exceeds `height`.

        A prefix is pruned unless the best codewords of the remaining blocks would raise its score above
        the height. Every remaining prefix leads to a match, so the cost scales with the number of matches.
        """
        blocks, choices, _ = self.words.shape
        subvectors = np.hsplit(unit_vectors @ self.rotation, blocks)
        scores = [
            subvector @ words.T
            for subvector, words in zip(subvectors, self.words, strict=True)
        ]
        max_scores = np.array([block_scores.max(axis=1) for block_scores in scores])
        row = np.arange(len(unit_vectors))
        direction = np.zeros(len(unit_vectors), np.int64)
        deficit = np.full(len(unit_vectors), height)
        for block_idx, block_scores in enumerate(scores):
            prefix, word = np.nonzero(
                block_scores[row]
                > (deficit - max_scores[block_idx + 1 :].sum(axis=0)[row])[:, None]
            )
            row = row[prefix]
            direction = direction[prefix] * choices + word
            deficit = deficit[prefix] - block_scores[row, word]
        return row, direction


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of the same shape, which every task builds from the same seed."""

    width: int
    blocks: int
    choices: int
    height: float
    codes: int
    seed: int

    @classmethod
    def design(
        cls, num_vectors: int, width: int, cosine: float, recall: float, seed: int
    ) -> CapFilters:
        """Size the filters so that a pair at exactly `cosine` similarity collides with probability `recall`.

        Code size scales with `num_vectors` to keep the number of vectors per filter roughly constant.
        Codes are randomly rotated, so the collision probability can be estimated without reading the data.
        """
        num_filters = max(
            _MIN_FILTERS_PER_CODE, num_vectors * _PASSES_PER_CODE / _VECTORS_PER_FILTER
        )
        blocks = math.ceil(math.log(num_filters, _MAX_WORDS_PER_BLOCK))
        choices = math.ceil(num_filters ** (1 / blocks))
        padded_width = blocks * _block_width(width, blocks)
        height = cap_height(padded_width, _PASSES_PER_CODE / choices**blocks)
        rng = np.random.default_rng(seed)
        collision_prob = _estimate_collision_probability(
            ProductCode.random(padded_width, blocks, choices, rng), height, cosine, rng
        )
        return cls(
            width,
            blocks,
            choices,
            height,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
            seed,
        )

    def passing(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter ID for every filter that each vector passes, sorted by row."""
        row, filter_ids = map(
            np.concatenate, zip(*self._decoded(unit_vectors), strict=True)
        )
        order = np.argsort(row, kind="stable")
        return row[order], filter_ids[order]

    def _decoded(
        self, unit_vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for code_idx, code in enumerate(self._codes):
            row, direction = code.decode(unit_vectors, self.height)
            yield row, code_idx * self.choices**self.blocks + direction

    @cached_property
    def _codes(self) -> list[ProductCode]:
        rngs = np.random.default_rng(self.seed).spawn(self.codes)
        return [
            ProductCode.random(self.width, self.blocks, self.choices, rng)
            for rng in rngs
        ]


def cap_height(width: int, fraction: float) -> float:
    """Return the height above which `fraction` of the unit sphere in `width` dimensions lies."""
    heights = np.linspace(1, -1, 200_001)
    area = np.cumsum((1 - heights**2) ** ((width - 3) / 2))
    return float(heights[np.searchsorted(area, fraction * area[-1])])


def _block_width(width: int, blocks: int) -> int:
    return max(_MIN_BLOCK_WIDTH, math.ceil(width / blocks))


def _estimate_collision_probability(
    code: ProductCode, height: float, cosine: float, rng: np.random.Generator
) -> float:
    """Estimate the probability that two vectors at `cosine` similarity share a filter, minus two standard errors."""
    anchors, noise = (
        normalize_rows(rng.standard_normal((_TRIAL_PAIRS, len(code.rotation))))
        for _ in range(2)
    )
    orthogonal = normalize_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    decoded = (
        code.decode(vectors, height)
        for vectors in (
            anchors,
            cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal,
        )
    )
    shared_keys = np.intersect1d(
        *(direction * _TRIAL_PAIRS + row for row, direction in decoded)
    )
    num_collisions = len(np.unique(shared_keys % _TRIAL_PAIRS))
    return max(num_collisions - 2 * math.sqrt(num_collisions), 1) / _TRIAL_PAIRS
