"""Binary encodings of sparse vectors, for comparing them across a join.

A packed vector is copied as raw bytes through shuffles, sorts and Parquet I/O, and its dot
products are computed one Arrow batch at a time. Spark SQL has no sparse dot product, and one built
from maps and higher-order functions more than doubles the cost of comparing pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from citeweave.functions.columns import ColumnOrName
from citeweave.kernels.lists import RaggedArray, concat_ranges

# Small enough to fit in the CPU cache, and to pack a row number and a 53-bit index into 63 bits.
ROWS_PER_BATCH = 1024


class SparseVectorCodec:
    """Codec for ``(index, value)`` entries with the given NumPy types, in ascending index order."""

    def __init__(self, index_type: str, value_type: str) -> None:
        self._entry = np.dtype(
            [("index", index_type), ("value", value_type)]
        ).newbyteorder("little")

    def pack(self, indices: ColumnOrName, values: ColumnOrName) -> Column:
        """Pack equal-length index and value arrays into a binary column. Neither may be null."""

        @F.arrow_udf(BinaryType())
        def pack_vector(index_lists: pa.Array, value_lists: pa.Array) -> pa.Array:
            return self.encode(
                RaggedArray.of(index_lists), RaggedArray.of(value_lists).values
            )

        return pack_vector(indices, values)

    def indices(self, vector: ColumnOrName) -> Column:
        """Return the indices of a packed vector as an array."""

        @F.arrow_udf(ArrayType(LongType()))
        def vector_indices(vectors: pa.Array) -> pa.Array:
            lists, _ = self.decode(vectors)
            return pa.ListArray.from_arrays(
                np.append(lists.starts, len(lists.values)),
                lists.values.astype(np.int64),
            )

        return vector_indices(vector)

    def dot(
        self,
        vector_a: ColumnOrName,
        vector_b: ColumnOrName,
        scale: np.ndarray | Callable | None = None,
    ) -> Column:
        """Compute the dot product, optionally multiplying each term by ``scale``.

        ``scale`` is an array of per-index weights or a function of the indices. A null vector is treated
        as empty. Terms are summed in ascending index order, so the result is exactly symmetric.
        """

        @F.arrow_udf(DoubleType())
        def dot_product(vectors_a: pa.Array, vectors_b: pa.Array) -> pa.Array:
            products = np.zeros(len(vectors_a))
            for start in range(0, len(products), ROWS_PER_BATCH):
                batch = slice(start, start + ROWS_PER_BATCH)
                (a, values_a), (b, values_b) = self.decode(
                    vectors_a[batch]
                ), self.decode(vectors_b[batch])
                matches_a, matches_b = a.common(b)
                terms = values_a[matches_a].astype(float) * values_b[matches_b]
                if scale is not None:
                    terms *= (
                        scale(a.values[matches_a])
                        if callable(scale)
                        else scale[a.values[matches_a]]
                    )
                products[batch] = np.bincount(a.rows[matches_a], terms, len(a.sizes))
            return pa.array(products)

        return dot_product(vector_a, vector_b)

    def encode(self, indices: RaggedArray, values: np.ndarray) -> pa.Array:
        """Encode a batch of vectors as an Arrow binary array inside a task."""
        data = np.rec.fromarrays([indices.values, values], self._entry).tobytes()
        return _split_buffer(data, np.cumsum(indices.sizes * self._entry.itemsize))

    def decode(self, vectors: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        """Decode the output of :meth:`encode` into indices and values."""
        data, lengths = _concat_buffers(vectors)
        entries = np.frombuffer(data, self._entry)
        return (
            RaggedArray(entries["index"], lengths // self._entry.itemsize),
            entries["value"],
        )


class CountVectorCodec(SparseVectorCodec):
    """Delta and varint codec for integer counts, using just over a byte per entry when indices are close.

    Each index is stored as ``2 * delta`` from the previous index. A count other than 1 follows as ``2 * count + 1``.
    Varints hold seven bits per byte, least significant first, with the high bit set on every byte except the first.
    """

    def __init__(self) -> None:
        super().__init__("int64", "int64")

    def encode(self, indices: RaggedArray, values: np.ndarray) -> pa.Array:
        deltas = np.diff(indices.values.astype(np.int64), prepend=0)
        row_starts = indices.starts[indices.sizes > 0]
        deltas[row_starts] = indices.values[row_starts]
        write_mask = np.column_stack([np.ones(len(deltas), bool), values != 1])
        numbers = np.column_stack([2 * deltas, 2 * values.astype(np.int64) + 1])[
            write_mask
        ]
        byte_widths = np.searchsorted(1 << np.arange(7, 63, 7), numbers, "right") + 1
        byte_index = concat_ranges(np.zeros_like(byte_widths), byte_widths)
        data = (
            (np.repeat(numbers, byte_widths) >> (7 * byte_index)) % 128
            + 128 * (byte_index > 0)
        ).astype(np.uint8)
        entry_starts = np.append(np.flatnonzero((data & 129) == 0), len(data))
        return _split_buffer(data.tobytes(), entry_starts[np.cumsum(indices.sizes)])

    def decode(self, vectors: pa.Array) -> tuple[RaggedArray, np.ndarray]:
        buffer, lengths = _concat_buffers(vectors)
        data = np.frombuffer(buffer, np.uint8)
        starts = np.flatnonzero(data < 128)
        continuations = np.flatnonzero(data >= 128)
        numbers = data[starts].astype(np.int64)
        varint_ids = continuations - np.arange(len(continuations)) - 1
        np.add.at(
            numbers,
            varint_ids,
            (data[continuations].astype(np.int64) - 128)
            << (7 * (continuations - starts[varint_ids])),
        )

        is_count = (numbers & 1).astype(bool)
        deltas = numbers[~is_count] >> 1
        count_positions = np.flatnonzero(is_count)
        counts = np.ones(len(deltas), np.int64)
        counts[count_positions - np.arange(len(count_positions)) - 1] = (
            numbers[count_positions] >> 1
        )
        ends = np.searchsorted(starts[~is_count], np.cumsum(lengths))
        sizes = np.diff(ends, prepend=0)
        prefix_sums = np.append(0, np.cumsum(deltas))
        return (
            RaggedArray(
                prefix_sums[1:] - np.repeat(prefix_sums[ends - sizes], sizes), sizes
            ),
            counts,
        )


def _split_buffer(data: bytes, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in pairwise([0, *ends.tolist()])], pa.binary()
    )


def _concat_buffers(vectors: pa.Array) -> tuple[bytes, np.ndarray]:
    vectors = vectors.fill_null(b"")
    return (
        b"".join(vectors.to_numpy(zero_copy_only=False)),
        pc.binary_length(vectors).to_numpy(),
    )
