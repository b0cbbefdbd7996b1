"""Test set similarity joins, MinHash and pair-count estimates against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.ml.feature import MinHashLSH
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from citeweave.operators import minhash, set_join
from citeweave.operators.set_join import (
    SetIndex,
    count_similar_rows,
    find_matching_rows,
    find_similar_rows,
)
from citeweave.operators.titles import estimate_pair_counts, nearest_titles
from citeweave.plans import discovery, discovery_sql
from citeweave.plans.shared_sql import title_overlaps
from tests.helpers import assert_matches_sql, fetch_sql_rows, write_catalog

SCHEMA = "paper_id string, terms array<int>"


def generate_random_sets(seed, count=150):
    """Generate term sets ranging from empty to very large, including exact and near duplicates."""
    rng = random.Random(seed)
    sets = []
    for _ in range(count):
        if sets and rng.random() < 0.5:
            keep_probability = rng.choice([1, 0.9, 0.6, 0.35])
            sets.append(
                {term for term in rng.choice(sets) if rng.random() <= keep_probability}
            )
        else:
            size = rng.choice([0, 1, 2, 3, 4, 5, 7, 10, 12, 30, 140, 220])
            sets.append(set(rng.sample(range(max(16, 2 * size)), size)))
    return {f"p{i}": terms for i, terms in enumerate(sets)}


def make_sets_df(spark, sets):
    return spark.createDataFrame(
        [(paper_id, sorted(terms)) for paper_id, terms in sets.items()], SCHEMA
    )


def compute_expected_similar_pairs(candidates, max_distance):
    overlaps = ((a, b, len(x & y), len(x | y)) for (a, x), (b, y) in candidates)
    return sorted(
        row
        for row in overlaps
        if row[2] and 1 - Fraction(row[2], row[3]) < Fraction(str(max_distance))
    )


def collect_sorted_pairs(pairs_df):
    return sorted(
        map(
            tuple,
            pairs_df.select("paper_id_a", "paper_id_b", "shared", "combined").collect(),
        )
    )


@pytest.fixture(params=["whole keys", "tiles"])
def tiling(request, monkeypatch):
    if request.param == "tiles":
        monkeypatch.setattr(set_join, "MAX_TERMS_PER_SIDE", 300)


@pytest.mark.usefixtures("tiling")
@pytest.mark.parametrize("max_distance", [0.1, 0.5, 0.7, 0.85, 1.0])
def test_self_join_matches_brute_force(spark, max_distance):
    sets = generate_random_sets(int(max_distance * 100))
    expected = compute_expected_similar_pairs(
        combinations(sorted(sets.items()), 2), max_distance
    )
    assert (
        collect_sorted_pairs(find_similar_rows(make_sets_df(spark, sets), max_distance))
        == expected
    )


@pytest.mark.usefixtures("tiling")
@pytest.mark.parametrize("broadcast_limit", [set_join.MAX_BROADCAST_TERMS, 0])
def test_two_table_join_matches_brute_force(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(set_join, "MAX_BROADCAST_TERMS", broadcast_limit)
    right = generate_random_sets(1)
    left = dict(list(right.items())[::4]) | {
        f"new{key}": terms for key, terms in generate_random_sets(2, 30).items()
    }
    pairs_df = find_matching_rows(
        SetIndex(make_sets_df(spark, left)), SetIndex(make_sets_df(spark, right)), 0.7
    )
    assert collect_sorted_pairs(pairs_df) == compute_expected_similar_pairs(
        product(left.items(), right.items()), 0.7
    )


def test_counts_pairs_in_large_duplicate_group_without_enumerating_them(spark):
    sets_df = spark.range(300_000).selectExpr(
        "string(id) AS paper_id", "array(1, 2, 3 + int(id % 2)) AS terms"
    )
    assert (
        count_similar_rows(sets_df, 0.7).agg(F.sum("pairs")).first()[0]
        == 300_000 * 299_999 // 2
    )


def test_evaluates_links_in_large_duplicate_group_without_enumerating_them(
    spark, tmp_path
):
    papers = [(str(i), 2000 + i % 2, "erratum") for i in range(300_000)] + [
        ("x", 2000, "other")
    ]
    citations = [("1", "0")] * 5000 + [("2", "0"), ("0", "1"), ("x", "0")]
    catalog_dir = write_catalog(tmp_path, papers=papers, citations=citations)
    assert discovery.link_counts(spark, catalog_dir).collect() == [
        (300_000 * 299_999, 5003, 10_001)
    ]
    assert Counter(discovery.match_ground_truth(spark, catalog_dir).collect()) == {
        ("1", "0"): 10_000,
        ("2", "0"): 1,
    }


def test_longer_join_keys_shuffle_fewer_rows_than_tiling_alone(spark, monkeypatch):
    monkeypatch.setattr(set_join, "MAX_TERMS_PER_SIDE", 150)
    rng = random.Random(5)
    sets_df = make_sets_df(
        spark, {str(i): rng.sample(range(200), 10) for i in range(12_000)}
    )
    original_cut_into_tiles = set_join._cut_into_tiles
    shuffle_row_counts = []

    def cut_into_tiles_spy(keyed_df):
        shuffle_row_counts.append(original_cut_into_tiles(keyed_df).count())
        return original_cut_into_tiles(keyed_df)

    monkeypatch.setattr(set_join, "_cut_into_tiles", cut_into_tiles_spy)
    for max_key_terms in (set_join.MAX_KEY_TERMS, 1):
        monkeypatch.setattr(set_join, "MAX_KEY_TERMS", max_key_terms)
        count_similar_rows(sets_df, 0.7)
    assert shuffle_row_counts[0] < shuffle_row_counts[1] / 4


def test_near_duplicate_group_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(set_join, "MAX_TERMS_PER_SIDE", 600)
    df = spark.range(1500).selectExpr(
        "string(id) AS paper_id", "array(int(id), 5000, 5001, 5002) AS terms"
    )
    counts = [
        row["count"]
        for row in count_similar_rows(df, 0.7)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(counts) == 1500 * 1499 // 2
    assert max(counts) < sum(counts) / 3


def test_nearest_titles_handles_large_duplicate_group(spark):
    papers_df = spark.range(100_000, 160_000).selectExpr(
        "string(id) paper_id", "2000 pub_year", "'erratum' title"
    )
    papers_df = papers_df.union(spark.sql("SELECT 'x', 2000, 'another title'"))
    neighbour_counts = dict(
        nearest_titles(papers_df).groupBy("neighbour_id").count().collect()
    )
    assert neighbour_counts == {f"10000{digit}": 59_999 for digit in range(5)} | {
        "100005": 5
    }


def test_ignores_bucket_present_in_every_title(spark, tmp_path):
    titles = ["note", "note", "note gauge", "note gauge", "note string"]
    catalog_dir = write_catalog(
        tmp_path, papers=[(str(i), 2000, title) for i, title in enumerate(titles)]
    )
    pairs_df = discovery.similar_titles(spark, catalog_dir)
    assert pairs_df.collect() == [("2", "3", 1, 1, 0.0)]
    assert_matches_sql(pairs_df, discovery_sql.SIMILAR_TITLES, catalog_dir)


def test_signatures_match_mllib_and_hash_formula(spark):
    sets = {
        paper_id: sorted(terms)
        for paper_id, terms in generate_random_sets(3, 20).items()
    }
    vectors = [
        (paper_id, Vectors.sparse(1000, terms, [1] * len(terms)))
        for paper_id, terms in sets.items()
        if terms
    ]
    vectors = spark.createDataFrame(vectors, ["paper_id", "vector"])
    lsh_model = MinHashLSH(
        inputCol="vector", outputCol="hashes", numHashTables=45, seed=minhash.SEED
    ).fit(vectors)
    expected = {
        (row.paper_id, slot): int(value[0])
        for row in lsh_model.transform(vectors).collect()
        for slot, value in enumerate(row.hashes)
    }
    zero_vector_df = spark.createDataFrame(
        [("zero", Vectors.sparse(1000, [5], [0]))], vectors.schema
    )
    actual = minhash.compute_signatures(
        vectors.union(zero_vector_df), "vector"
    ).collect()
    assert {(row.paper_id, row.slot): row.min_hash for row in actual} == expected
    for paper_id, _, coef_a, coef_b, min_hash in actual:
        assert min_hash == min(
            ((1 + bucket) * coef_a + coef_b) % minhash.PRIME
            for bucket in sets[paper_id]
        )


def test_signatures_estimate_title_similarity(spark, medium_catalog):
    signatures = discovery.minhash_signatures(spark, medium_catalog).collect()
    min_hashes = {(row.paper_id, row.slot): row.min_hash for row in signatures}
    errors = [
        abs(
            sum(min_hashes[a, slot] == min_hashes[b, slot] for slot in range(45)) / 45
            - intersection_size / union_size
        )
        for a, b, intersection_size, union_size, _ in fetch_sql_rows(
            discovery_sql.SIMILAR_TITLES, medium_catalog
        )
    ]
    assert sum(errors) / len(errors) <= 0.1


def test_approximate_join_has_no_false_positives_and_high_recall(spark, catalog):
    exact = {
        (a, b, distance)
        for a, b, _, _, distance in fetch_sql_rows(
            discovery_sql.SIMILAR_TITLES, catalog
        )
    }
    approximate = [
        tuple(row) for row in discovery.similar_titles_approx(spark, catalog).collect()
    ]
    false_negatives = exact - set(approximate)
    assert len(approximate) == len(exact) - len(false_negatives)
    assert len(false_negatives) <= 0.05 * len(exact) and all(
        distance > 0 for *_, distance in false_negatives
    )


def test_minhash_has_high_recall_for_large_sets_at_threshold(spark):
    """Each 60-term set is paired with a 19-term subset, the smallest that still meets the distance threshold."""
    rng = random.Random(4)
    supersets = [rng.sample(range(1_000_000), 60) for _ in range(1000)]
    sets = {
        f"{size}-{i}": superset[:size]
        for i, superset in enumerate(supersets)
        for size in (19, 60)
    }
    pair_count = find_similar_rows(
        make_sets_df(spark, sets), 0.7, join=minhash.likely_similar_groups
    ).count()
    assert 1000 * (1 - minhash.FALSE_NEGATIVE_RATE) <= pair_count <= 1000


def test_pair_count_estimates_on_titles(spark, catalog):
    overlaps = f"SELECT shared, combined, count(*) FROM {title_overlaps('papers')} WHERE id_a < id_b GROUP BY ALL"
    overlaps = fetch_sql_rows(overlaps, catalog)
    report = discovery.estimate_similar_pair_count(spark, catalog).collect()
    assert sorted(row.tenths for row in report) == [5, 6, 7, 8]
    for tenths, paper_count, estimate in report:
        exact = sum(
            pairs
            for shared, combined, pairs in overlaps
            if 10 * (combined - shared) < tenths * combined
        )
        assert estimate == pytest.approx(exact, rel=0.2, abs=paper_count / 10)


def test_pair_count_estimates_on_clustered_sets(spark):
    """A third of the sets are exact duplicates, and the rest form clusters of eight."""
    terms_sql = "if(id % 3 = 0, array(0), array(id div 12 + 1, id div 12 + 5000, id div 6 + 10000, id + 20000))"
    titles_df = spark.range(15_000).selectExpr(
        "string(id) AS paper_id", f"cast({terms_sql} AS array<int>) AS terms"
    )
    report = (
        estimate_pair_counts(titles_df.withColumn("buckets", F.col("terms")), [5, 7])
        .orderBy("tenths")
        .collect()
    )
    for row in report:
        exact = (
            count_similar_rows(titles_df, row.tenths / 10)
            .agg(F.sum("pairs"))
            .first()[0]
        )
        assert (row.paper_count, row.estimated_pairs) == (
            15_000,
            pytest.approx(exact, rel=0.05),
        )
    assert report[1].estimated_pairs - report[0].estimated_pairs == pytest.approx(
        1250 * 16, rel=0.1
    )
