"""Tests for the compact count vector encoding used by abstract search."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from citeweave.functions.packed import CountVectorCodec
from citeweave.kernels.lists import RaggedArray


@pytest.mark.parametrize(
    "vectors",
    [[], [{}], [{}, {0: 1, 63: 2, 127: 64, 1 << 52: 1 << 40}, {}, {0: 3}, {5: 1}, {}]],
)
def test_count_vector_codec_round_trip(vectors):
    indices, counts = (
        [entry[field] for vector in vectors for entry in vector.items()]
        for field in (0, 1)
    )
    sizes = [len(vector) for vector in vectors]
    encoded = CountVectorCodec().encode(
        RaggedArray(np.array(indices, int), np.array(sizes, int)),
        np.array(counts, float),
    )
    decoded_indices, decoded_counts = CountVectorCodec().decode(
        pa.concat_arrays([encoded, pa.nulls(1, pa.binary())])
    )
    assert (
        decoded_indices.values.tolist(),
        decoded_indices.sizes.tolist(),
        decoded_counts.tolist(),
    ) == (indices, [*sizes, 0], counts)
