"""Tests that source mixing meets per-source targets and produces unbiased shards."""

from __future__ import annotations

from collections import Counter
from itertools import compress, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from citeweave.llm.mixing import (
    mix_sources,
    nearest_subset,
    plan_mix,
    source_targets,
    split_quotas,
)
from citeweave.llm.queries import source_mix
from tests.helpers import settings
from tests.llm.corpora import to_multiset, make_df, generate_text, read_rows, words_of


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def test_each_source_is_within_half_a_document_of_target(spark, corpus):
    documents = [
        (doc_id, len(words_of(text)), source)
        for doc_id, text, source in read_rows(corpus)
    ]
    sizes = {
        source: sum(size for _, size, other in documents if other == source)
        for _, _, source in documents
    }
    mix = source_mix(spark, corpus).collect()
    assert to_multiset(row[:3] for row in mix) == to_multiset(
        (doc_id, size, sizes[source]) for doc_id, size, source in documents
    )
    for source, target in compute_redistributed_targets(sizes).items():
        rows = [row for row in mix if row.source_size == sizes[source]]
        copy_counts = {row.taken / row.size for row in rows if row.size}
        assert all(row.target == pytest.approx(target) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1
        )
        assert copy_counts <= {0, 1, 2, 3} and max(copy_counts) - min(copy_counts) <= 1


@pytest.mark.parametrize("budget_share", [0.3, 1.8])
def test_short_documents_fill_budget_when_long_document_crosses_cutoff(
    spark, budget_share
):
    sizes = [1000, *range(1, 45), 5, 5]
    docs_df = make_df(
        spark,
        [
            (size, generate_text(size, size), source)
            for source in ("web", None)
            for size in sizes
        ],
    )
    plan_df = plan_mix(docs_df, {"web": 1, None: 1}, budget_share=budget_share)
    assert dict(plan_df.groupBy("source").sum("taken").collect()) == dict.fromkeys(
        ("web", None), 2000 * budget_share
    )


@given(st.lists(st.integers(1, 60), max_size=8), st.floats(0, 1))
def test_nearest_subset_matches_brute_force(sizes, fraction):
    target = round(fraction * sum(sizes))
    sums = {
        sum(compress(sizes, mask)) for mask in product((False, True), repeat=len(sizes))
    }
    assert sum(compress(sizes, nearest_subset(sizes, target))) == min(
        sums, key=lambda size: (abs(size - target), size)
    )


def test_redistributes_budget_from_unweighted_and_exhausted_sources():
    sizes = {"big": 1000, "small": 10, "empty": 0, "unwanted": 90}
    weights = {"big": 1, "small": 5, "empty": 5}
    assert source_targets(sizes, weights, 0.5, 2) == {
        "big": 530,
        "small": 20,
        "empty": 0,
        "unwanted": 0,
    }
    assert source_targets(sizes, weights, 9, 2)["big"] == 2000


def test_split_quotas_preserves_totals_and_is_hypergeometric():
    quotas = np.array([300, 0, 101, 600])
    rng = np.random.default_rng(0)
    allocations = np.array([split_quotas(quotas, 7, rng) for _ in range(2000)])
    assert (allocations.sum(axis=1) == quotas).all() and (
        allocations.sum(axis=2) == 143
    ).all()
    fraction = 300 / 1001
    assert allocations[:, :, 0].mean(axis=0) == pytest.approx(143 * fraction, rel=0.02)
    assert allocations[:, :, 0].var(axis=0) == pytest.approx(
        143 * fraction * (1 - fraction) * 858 / 1000, rel=0.12
    )
    assert sorted(split_quotas(np.array([2, 1]), 5, rng).sum(axis=1)) == [0, 0, 1, 1, 1]


def test_shards_are_balanced_shuffled_and_deterministic(spark):
    docs_df = make_df(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), "web" if doc_id % 5 else None)
            for doc_id in range(2000)
        ],
    )
    options = {"weights": {"web": 1, None: 1}, "shards": 4, "block_words": 50}
    mixed = mix_sources(docs_df, **options).collect()
    assert Counter(row.source for row in mixed) == {"web": 1000, None: 1000}
    assert len({(row.doc_id, row.epoch) for row in mixed}) == 2000
    for shard in range(4):
        rows = [row for row in mixed if row.shard == shard]
        assert len(rows) == 500 and 180 < sum(row.source is None for row in rows) < 320
        assert [row.shuffle_key for row in rows] == sorted(
            row.shuffle_key for row in rows
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "19"}):
        assert to_multiset(
            mix_sources(docs_df.repartition(3), **options)
        ) == to_multiset(mixed)
    assert to_multiset(mix_sources(docs_df, seed=1, **options)) != to_multiset(mixed)


def test_raises_when_too_many_sources_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        plan_mix(
            make_df(spark, [(1, "a", "x"), (2, "b", "y"), (3, "c", "z")]),
            {},
            shards=2_000_000,
        )
