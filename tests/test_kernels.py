"""The NumPy inner loops against plain Python, on generated sets."""

from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citeweave.kernels import sets as kernel

TILE_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "terms": pa.list_(pa.int32()),
        "position": pa.int32(),
        "depth": pa.int32(),
        "key": pa.int64(),
    }
)

# Few enough terms for sets to overlap; some share a parity bit, and some lie at the ends of the range.
TERMS = st.sampled_from([*range(-3, 10), 64, 65, 128, -(2**31), 2**31 - 1])
SETS = st.lists(st.frozensets(TERMS, min_size=1), max_size=25)
deterministic_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def index_sets_by_all_keys(sets, longest):
    """Keys have between one and ``longest`` terms, depending on their first one."""
    rows = []
    for group, terms in enumerate(map(sorted, sets)):
        extended = [*terms, 2**40, 2**41]
        for first, term in enumerate(terms):
            depth = 1 + term % longest
            for later in combinations(range(first + 1, len(extended)), depth - 1):
                key = zlib.crc32(
                    repr([term, *(extended[position] for position in later)]).encode()
                )
                rows.append(
                    dict(
                        zip(
                            TILE_SCHEMA.names,
                            (group, terms, (first, *later)[-1], depth, key),
                        )
                    )
                )
    return pa.Table.from_pylist(rows, TILE_SCHEMA)


@pytest.mark.parametrize("longest", [1, 3])
@deterministic_settings
@given(
    SETS,
    SETS,
    st.integers(0, 9),
    st.booleans(),
    st.sampled_from([1e-9, 1, 1e9]),
    st.sampled_from([50, 1_000_000]),
)
def test_each_similar_pair_is_found_once_however_far_guesses_extend(
    longest, sets_a, sets_b, tenths, ordered, cost, step
):
    sets_b = sets_a if ordered else sets_b
    left = index_sets_by_all_keys(sets_a, longest)
    right = index_sets_by_all_keys(sets_b, longest)
    bound, found = Fraction(tenths, 10), []
    with patch.multiple(kernel, GUESS_COST=cost, TERMS_PER_STEP=step):
        for a, b, shared, combined in kernel.find_similar_sets(
            left, right, bound, ordered
        ):
            found += zip(
                left["group"].to_numpy()[a],
                right["group"].to_numpy()[b],
                shared,
                combined,
            )

    assert sorted(found) == [
        (i, j, len(x & y), len(x | y))
        for (i, x), (j, y) in product(enumerate(sets_a), enumerate(sets_b))
        if Fraction(len(x & y), len(x | y)) > bound
        and (not ordered or (len(x), i) < (len(y), j))
    ]


@deterministic_settings
@given(SETS)
def test_overlaps_are_counted_per_unordered_pair(sets):
    sample = pa.table({"terms": pa.array(map(sorted, sets), pa.list_(pa.int32()))})
    counts = {
        (row["shared"], row["combined"]): row["pairs"]
        for row in kernel.overlap_counts(sample).to_pylist()
    }
    assert counts == Counter(
        (len(x & y), len(x | y)) for x, y in combinations(sets, 2) if x & y
    )
