"""NumPy helpers for ragged arrays and sparse features, plus the optimizer shared by the classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs in which all `keys` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding each slice's first item, is below `limit`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(np.cumsum(sizes, dtype=np.int64) // limit).tolist()
        )
    )


def build_list_array(
    row_indices: np.ndarray, n_rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array of `n_rows` lists of structs. Items must be sorted by `row_indices`."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=n_rows))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), build_struct_array(**fields)
    )


def build_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


@dataclass(frozen=True)
class Incidence:
    """Sparse count matrix in coordinate (COO) format, with one (row, column) entry per occurrence."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of_keys(
        cls, rows: np.ndarray, keys: np.ndarray, n_rows: int, vocabulary: np.ndarray
    ) -> Incidence:
        """Build a matrix with `n_rows` rows and one column per `vocabulary` key, ignoring unknown keys."""
        columns = (
            pc.index_in(pa.array(keys), pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocabulary = columns >= 0
        return cls(
            rows[in_vocabulary],
            columns[in_vocabulary].astype(np.intp),
            (n_rows, len(vocabulary)),
        )

    @property
    def transposed(self) -> Incidence:
        return Incidence(self.columns, self.rows, self.shape[::-1])

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.column_stack(
                [self @ column for column in np.ascontiguousarray(dense.T)]
            )
        return np.bincount(self.rows, dense[self.columns], self.shape[0]).astype(
            float, copy=False
        )


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    rate: float,
    floor: float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015), decaying `rate` linearly toward 0 and clipping weights below `floor`."""
    weights = initial_weights
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        gradient = gradient_fn(weights)
        first_moment = 0.8 * first_moment + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        direction = (
            first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
        weights = np.maximum(
            weights - rate * (1 - (step - 1) / steps) * direction, floor
        )
    return weights
