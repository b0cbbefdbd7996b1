"""Test every ML query on a small synthetic catalog with known ground-truth links."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from citeweave.plans import classification, discovery, network, pairs, updates
from tests.helpers import assert_same_rows, write_catalog

NUM_SUBJECTS = 6
PAPER_IDS = [str(number) for number in range(120)]
# Synthetic edge cases: papers without usable fields, and pairs with null, unknown or zero-padded IDs.
EDGE_CASE_PAPERS = [("bare",), ("blank", None, " ", ",", "", "the")]
INVALID_PAIRS = [(None, "1"), ("1", None), (None, None), ("01", "7"), ("1", "nobody")]


def is_linked(src, dst):
    return int(
        src in PAPER_IDS
        and dst in PAPER_IDS
        and int(src) % NUM_SUBJECTS == int(dst) % NUM_SUBJECTS
    )


def generate_balanced_pairs():
    rng = random.Random(6)
    positives = [pair for pair in combinations(PAPER_IDS, 2) if is_linked(*pair)]
    negatives = rng.sample(
        [pair for pair in combinations(PAPER_IDS, 2) if not is_linked(*pair)],
        len(positives),
    )
    return rng.sample(positives + negatives, 2 * len(positives))


ALL_PAIRS = generate_balanced_pairs()
TEST_PAIRS = [*ALL_PAIRS[:300], *ALL_PAIRS[:5], ("blank", "3")]
TRAIN_PAIRS = [*ALL_PAIRS[300:], *ALL_PAIRS[-5:], ("bare", "2")]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    rng = random.Random(7)

    def generate_text(paper_id, num_words):
        return " ".join(
            f"s{int(paper_id) % NUM_SUBJECTS}w{rng.randrange(8)}"
            for _ in range(num_words)
        )

    papers = [
        (
            paper_id,
            1993 + int(paper_id) % 11,
            generate_text(paper_id, 9),
            None,
            "J",
            generate_text(paper_id, 25),
        )
        for paper_id in PAPER_IDS
    ]
    invalid_train_rows = [(*pair, 1) for pair in INVALID_PAIRS] + [
        ("1", "2", None),
        ("1", "2", 7),
    ]
    return write_catalog(
        tmp_path_factory.mktemp("planted"),
        papers=papers + EDGE_CASE_PAPERS,
        train_pairs=[(*pair, is_linked(*pair)) for pair in TRAIN_PAIRS]
        + invalid_train_rows,
        test_pairs=TEST_PAIRS + INVALID_PAIRS,
        citations=[pair[::-1] for pair in ALL_PAIRS if is_linked(*pair)]
        + INVALID_PAIRS,
        stop_words=[("the",)],
    )


def test_fresh_saved_and_streaming_forest_predictions_match_ground_truth(
    spark, planted
):
    columns = ["src", "dst", "probability", "prediction"]
    predictions_df = classification.predict_links(spark, planted).select(columns)
    prediction_counts = Counter(
        (row.src, row.dst, row.prediction) for row in predictions_df.collect()
    )
    assert prediction_counts == Counter(
        (*pair, is_linked(*pair)) for pair in TEST_PAIRS
    )

    assert_same_rows(
        classification.score_pairs(spark, planted).select(columns), predictions_df
    )
    streamed_df = updates.stream_score_candidates(spark, planted)
    assert_same_rows(
        streamed_df.where("status = 'scored'").select(columns), predictions_df
    )
    assert streamed_df.where("status = 'unknown_paper'").count() == len(INVALID_PAIRS)


def test_forest_with_graph_features_classifies_each_distinct_pair(spark, planted):
    predictions_df = classification.predict_links_with_graph(spark, planted).select(
        "src", "dst", "prediction"
    )
    assert sorted(predictions_df.collect()) == sorted(
        (*pair, is_linked(*pair)) for pair in set(TEST_PAIRS)
    )


@pytest.mark.parametrize(
    ("query", "size_column", "size"),
    [
        (classification.holdout_evaluation, "usable_rows", len(TRAIN_PAIRS)),
        (classification.tune_forest, "usable_rows", len(TRAIN_PAIRS)),
        (classification.compare_classifiers, "test_rows", len(TEST_PAIRS)),
        (classification.feature_ablation, "test_rows", len(TEST_PAIRS)),
    ],
)
def test_experiments_use_exactly_the_valid_rows(
    spark, planted, query, size_column, size
):
    report = query(spark, planted).toPandas()
    assert set(report[size_column]) == {size}
    assert report.weighted_f1.min() >= 0.98


def test_embeddings_are_closest_within_a_subject(spark, planted):
    embeddings = {
        row.paper_id: np.array(row.embedding)
        for row in network.paper_embeddings(spark, planted).collect()
    }
    assert sorted(embeddings) == sorted(PAPER_IDS)
    pairs_by_similarity = sorted(
        ALL_PAIRS, key=lambda pair: embeddings[pair[0]] @ embeddings[pair[1]]
    )
    assert all(
        is_linked(*pair)
        for pair in pairs_by_similarity[len(pairs_by_similarity) // 2 :]
    )


def test_fitted_year_clusters_cover_all_papers_with_a_year(spark, planted):
    clusters = sorted(discovery.fit_year_clusters(spark, planted).collect())
    assert [
        year for row in clusters for year in range(row.first_year, row.last_year + 1)
    ] == list(range(1993, 2004))
    assert sum(row.paper_count for row in clusters) == len(PAPER_IDS)


def test_challenge_set_labels_match_ground_truth(spark, planted):
    challenge_rows = pairs.build_challenge_sets(spark, planted).collect()
    assert len(challenge_rows) == len(ALL_PAIRS)
    assert all(row.label == is_linked(row.src, row.dst) for row in challenge_rows)
