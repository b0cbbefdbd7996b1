"""Vectorised operations on list columns."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists stored in one flat ``values`` array."""

    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Build a ragged array from an Arrow list column, which must not contain nulls."""
        return cls(
            pc.list_flatten(column).to_numpy(),
            pc.list_value_length(column).to_numpy().astype(np.int64),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offset of each list in ``values``."""
        return np.cumsum(self.sizes) - self.sizes

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each element of ``values``."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select the lists at the given row indices."""
        sizes = self.sizes[indices]
        return RaggedArray(
            self.values[concat_ranges(self.starts[indices], sizes)], sizes
        )

    def common(self, other: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Intersect two columns of integer sets row by row.

        Returns the indices of the shared elements in each side's ``values``, ordered by row and value.
        """
        stride = np.ptp(np.concatenate([self.values, other.values, [0]])) + 1
        left_keys = self.rows * stride + self.values
        right_keys = other.rows * stride + other.values
        return np.intersect1d(
            left_keys, right_keys, assume_unique=True, return_indices=True
        )[1:]
