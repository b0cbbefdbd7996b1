"""Test that hot join keys of diverse sets are extended within a task, avoiding another shuffle."""

from __future__ import annotations

import random

import numpy as np
import pytest

from citeweave.functions.sets import similarity_bound
from citeweave.kernels import sets as kernel
from citeweave.operators import set_join
from citeweave.runtime import materialize
from tests.helpers import shuffles
from tests.test_similarity import (
    compute_expected_similar_pairs,
    make_sets_df,
    generate_random_sets,
)


def test_diverse_sets_are_shuffled_once_per_prefix_term_despite_hot_keys(
    spark, monkeypatch
):
    monkeypatch.setattr(set_join, "MAX_TERMS_PER_SIDE", 600)
    rng = random.Random(0)
    sets = {str(i): rng.sample(range(200), 10) for i in range(4000)}
    with shuffles(spark) as shuffle_metrics:
        pair_counts_df = materialize(
            set_join.count_similar_rows(make_sets_df(spark, sets), 0.7)
        )
    assert max(count for count, _ in shuffle_metrics) < 1.1 * 7 * len(sets)

    term_matrix = np.zeros((len(sets), 200), np.float32)
    np.put_along_axis(term_matrix, np.array(list(sets.values())), 1, axis=1)
    assert pair_counts_df.count() == np.triu(term_matrix @ term_matrix.T >= 5, 1).sum()


@pytest.mark.parametrize("ordered", [True, False])
@pytest.mark.parametrize("max_distance", [0.1, 0.7, 1.0])
def test_batched_key_extension_within_tile_matches_brute_force(
    spark, monkeypatch, max_distance, ordered
):
    monkeypatch.setattr(kernel, "_is_crowded", lambda *sides: True)
    monkeypatch.setattr(kernel, "TERMS_PER_PART", 5000)
    sets = [terms for terms in generate_random_sets(3).values() if 0 < len(terms) <= 30]
    threshold = similarity_bound(max_distance)
    sets_df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "group long, terms array<int>"
    )
    tile = set_join._explode_prefix_keys(
        sets_df, [], set_join.exact_prefix_length(threshold)
    ).toArrow()
    group_ids = tile["group"].to_numpy()
    batches = kernel.find_similar_sets(tile, tile, threshold, ordered)
    actual = [
        pair
        for a, b, *sizes in batches
        for pair in zip(group_ids[a], group_ids[b], *sizes)
    ]

    indexed = list(enumerate(sets))
    candidates = [
        (a, b)
        for a in indexed
        for b in indexed
        if not ordered or (len(a[1]), a[0]) < (len(b[1]), b[0])
    ]
    assert sorted(actual) == compute_expected_similar_pairs(candidates, max_distance)
