"""Tests that SimHash fingerprints, Hamming links and connected components match brute-force results."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from citeweave.llm.queries import simhash_components
from citeweave.llm.simhash import drop_near_duplicates, hamming_links
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    make_df,
    generate_text,
    read_rows,
    get_ngrams,
    words_of,
)


def compute_expected_simhash(text):
    words = words_of(text, lower=True)
    shingles = get_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def cluster_by_brute_force(documents):
    doc_hashes = [
        (doc_id, compute_expected_simhash(text)) for doc_id, text, *_ in documents
    ]
    components = {simhash: {simhash} for _, simhash in doc_hashes}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= 2:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    for doc_id, simhash in doc_hashes:
        member_ids = (
            other_id
            for other_id, other_hash in doc_hashes
            if other_hash in components[simhash] and other_id is not None
        )
        yield doc_id, f"{simhash:016x}", min(member_ids, default=None)


def test_components_match_brute_force(spark, corpus):
    assert to_multiset(simhash_components(spark, corpus)) == to_multiset(
        cluster_by_brute_force(read_rows(corpus))
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 128), (1, 128), (2, 1000), (2, 2), (5, 20)]
)
def test_hamming_links_finds_all_pairs_in_dense_cluster(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    base_hash = rng.getrandbits(64)
    weighted_bits = [*range(64), *[0, 1, 2, 3, 31, 32, 62, 63] * 12]
    cluster = {
        base_hash
        ^ sum({1 << bit for bit in rng.choices(weighted_bits, k=rng.randrange(7))})
        for _ in range(700)
    }
    signed_hashes = sorted(np.array(list(cluster), np.uint64).view(np.int64).tolist())
    expected = [
        (a, b)
        for a, b in combinations(signed_hashes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(simhash,) for simhash in signed_hashes], "fingerprint long"
    )
    assert to_multiset(
        hamming_links(fingerprints_df, max_distance, max_bucket)
    ) == to_multiset(expected)


def test_keeps_exactly_one_row_per_component(spark):
    near_duplicates = [
        (doc_id, generate_text(1, 3000 + 4 * doc_id), "web") for doc_id in range(30)
    ]
    documents = [
        *near_duplicates,
        *EDGE_CASE_DOCUMENTS,
        (None, generate_text(2, 60), "web"),
    ]
    assignments = list(cluster_by_brute_force(documents))
    assert len({simhash for _, simhash, component in assignments if component == 0}) > 2
    deduped_rows = drop_near_duplicates(make_df(spark, documents)).collect()
    assert to_multiset(deduped_rows) <= to_multiset(documents)
    assert (
        len(deduped_rows) == len({component for _, _, component in assignments}) + 1
    ), "two classes are led by the id 908"
    assert {row.doc_id for row in deduped_rows} == {
        component for _, _, component in assignments
    }
