"""Tests for classifier row counts, report consistency, and accuracy on held-out pairs."""

from __future__ import annotations

import math
import shutil
from collections import Counter
from functools import cache
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from citeweave.operators.classifier import (
    LinkModel,
    assemble,
    aggregate_examples,
    train,
    training_examples,
    filter_valid_labels,
)
from citeweave.operators.comparison import FEATURES, PaperProfiles
from citeweave.plans import classification, discovery_sql, network_sql, pairs_sql
from citeweave.plans.shared_sql import KNOWN_LINKS, join_papers
from citeweave.sources.catalog import Catalog
from tests.helpers import (
    assert_same_rows,
    run_sql,
    settings,
    fetch_sql_rows,
    write_catalog,
)


@cache
def compared_pairs(folder):
    return run_sql(pairs_sql.PAIR_FEATURES, folder).to_pandas()


def load_labeled_examples(folder):
    return compared_pairs(folder).query("label in (0, 1)")


def load_labeled_test_pairs(folder):
    labels = {
        (src, dst): label
        for src, dst, label, _ in fetch_sql_rows(pairs_sql.TRUE_LABELS, folder)
    }
    test_pairs = compared_pairs(folder).query("fold == 'test'")
    return [(pair, labels[pair]) for pair in zip(test_pairs.src, test_pairs.dst)]


def compute_accuracy(predictions, folder):
    labels = dict(load_labeled_test_pairs(folder))
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in predictions
    )
    return np.mean([row.prediction == labels[row.src, row.dst] for row in predictions])


def assert_evaluated_on_test_pairs(report, folder):
    labels = [label for _, label in load_labeled_test_pairs(folder)]
    for row in report:
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows == len(labels)
        assert row.tp + row.fn == row.actual_links == sum(labels)
        assert row.weighted_f1 >= 0.7


@pytest.fixture
def without_citations(medium_catalog, tmp_path):
    ignore_unused = shutil.ignore_patterns("citation*", "documents*", "lineitem*")
    return str(
        shutil.copytree(medium_catalog, tmp_path / "catalog", ignore=ignore_unused)
    )


def test_predictions_are_accurate_without_citations_table(
    spark, medium_catalog, without_citations
):
    predictions = classification.predict_links(spark, without_citations).collect()
    assert Counter(row[:2] for row in predictions) == Counter(
        pair for pair, _ in load_labeled_test_pairs(medium_catalog)
    )
    assert compute_accuracy(predictions, medium_catalog) >= 0.75


def test_graph_features_exclude_target_edge_and_improve_accuracy(
    spark, medium_catalog, without_citations
):
    predictions = classification.predict_links_with_graph(
        spark, without_citations
    ).collect()
    known_links = {
        frozenset(link)
        for link in fetch_sql_rows(f"FROM {KNOWN_LINKS}", medium_catalog)
    }
    degree = Counter(paper for link in known_links for paper in link)
    assert sorted(row[:5] for row in predictions) == sorted(
        (
            src,
            dst,
            degree[src] - ({src, dst} in known_links),
            degree[dst] - ({src, dst} in known_links),
            common,
        )
        for src, dst, common, *_ in fetch_sql_rows(
            network_sql.NEIGHBOUR_SCORES, medium_catalog
        )
    )
    assert compute_accuracy(predictions, medium_catalog) >= 0.8


def test_reloaded_model_matches_original_on_reversed_pairs(
    spark, awkward_catalog, tmp_path
):
    tables = Catalog(spark, awkward_catalog)
    profiles = PaperProfiles.fit(tables.papers, tables.stop_words)
    model = LinkModel(
        profiles.weights, train(training_examples(tables.train_pairs, profiles))
    )
    model.save(spark, str(tmp_path / "model"))
    reversed_pairs = tables.test_pairs.selectExpr("src AS dst", "dst AS src")
    reloaded = LinkModel.load(spark, str(tmp_path / "model"))
    rebuilt_profiles = PaperProfiles.under(reloaded.weights, tables.papers)
    assert_same_rows(
        reloaded.predict(reversed_pairs, rebuilt_profiles),
        model.predict(tables.test_pairs, profiles),
    )
    with pytest.raises(ValueError, match="other stop words"):
        reloaded.predict(reversed_pairs, PaperProfiles.fit(tables.papers, ["gauge"]))


def test_logistic_regression_matches_mllib_on_unaggregated_rows(spark, medium_catalog):
    tables = Catalog(spark, medium_catalog)
    examples = PaperProfiles.fit(tables.papers, tables.stop_words).compare(
        filter_valid_labels(tables.train_pairs)
    )
    expected = LogisticRegression(tol=1e-12).fit(assemble(examples))
    actual = train(aggregate_examples(examples), LogisticRegression(tol=1e-12)).model
    assert [*actual.coefficients, actual.intercept] == pytest.approx(
        [*expected.coefficients, expected.intercept], rel=1e-5
    )


def test_separates_classes_with_one_percent_feature_difference(spark):
    constant_exprs = (f"0 AS {name}" for name in FEATURES[1:])
    features_df = spark.range(200).selectExpr(
        "101D + id % 2 AS abstract_dot", *constant_exprs, "int(id % 2) AS label"
    )
    assert {
        (row.label, row.prediction)
        for row in train(aggregate_examples(features_df)).score(features_df).collect()
    } == {(0, 0), (1, 1)}


def test_estimator_receives_all_rows_in_balanced_partitions(spark):
    """The input is skewed: a third of the rows are identical."""
    feature_exprs = (
        f"if(id % 3 = 0, 0D, id % 5000 / 7D) AS {name}" for name in FEATURES
    )
    features_df = spark.range(60_000).selectExpr(
        *feature_exprs, "double(sign(id % 3)) AS label"
    )
    fit_input_df = train(
        aggregate_examples(features_df), SimpleNamespace(fit=lambda df: df)
    ).model
    assert_same_rows(fit_input_df.select(features_df.columns), features_df)
    partition_sizes = [
        row["count"]
        for row in fit_input_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) > 2 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


def test_extracted_rules_reproduce_forest_predictions(spark, catalog, tmp_path):
    rules = {
        (row.tree, row.node): row
        for row in classification.forest_rules(spark, catalog, str(tmp_path)).collect()
    }
    tables = Catalog(spark, catalog)
    model = LinkModel.load(spark, str(tmp_path / "model"))
    rows = model.predict(
        filter_valid_labels(tables.train_pairs),
        PaperProfiles.under(model.weights, tables.papers),
    ).toPandas()
    node_masks = {(tree, 1): np.ones(len(rows), bool) for tree in range(30)}
    scores = np.zeros(len(rows))
    for (tree, node), rule in sorted(rules.items()):
        mask = node_masks.pop((tree, node))
        assert (rule.train_rows, rule.positive_rows) == (
            mask.sum(),
            rows.label[mask].sum(),
        )
        assert rule.mean_score == pytest.approx(rows.probability[mask].mean())
        if rule.feature:
            left_mask = rows[rule.feature].to_numpy() <= rule.threshold
            node_masks[tree, 2 * node], node_masks[tree, 2 * node + 1] = (
                mask & left_mask,
                mask & ~left_mask,
            )
        else:
            assert abs(
                rule.leaf_probability - rows.label[mask].mean()
            ) <= 3 / math.sqrt(rule.train_rows)
            scores[mask] += rule.leaf_probability / 30
    assert not node_masks and scores == pytest.approx(rows.probability.to_numpy())


def test_unsupervised_prediction_requires_no_labels(spark, medium_catalog, tmp_path):
    for table in ("papers", "test_pairs", "stop_words"):
        shutil.copy(f"{medium_catalog}/{table}.parquet", tmp_path)
    predictions = classification.predict_links_unsupervised(
        spark, str(tmp_path)
    ).toPandas()
    labels = dict(load_labeled_test_pairs(medium_catalog))
    assert Counter(zip(predictions.src, predictions.dst)) == Counter(
        pair for pair, _ in load_labeled_test_pairs(medium_catalog)
    )
    assert (
        np.mean(
            predictions.prediction
            == [labels[pair] for pair in zip(predictions.src, predictions.dst)]
        )
        >= 0.75
    )
    assert (
        predictions.query("prediction == 1").score.min()
        > predictions.query("prediction == 0").score.max()
    )
    assert (predictions.groupby(list(FEATURES)).score.nunique() == 1).all()


def test_restored_links_exclude_training_pairs_and_meet_min_precision(
    spark, medium_catalog, without_citations, tmp_path
):
    restored = classification.complete_network_job(
        spark, without_citations, str(tmp_path)
    ).collect()
    known_links, train_pairs, citations = (
        {
            frozenset(pair)
            for pair in fetch_sql_rows(f"SELECT src, dst FROM {table}", medium_catalog)
        }
        for table in (KNOWN_LINKS, "train_pairs", "citations")
    )
    pairs = {frozenset(row[:2]) for row in restored}
    assert len(restored) == len(pairs - train_pairs) == math.ceil(
        len(known_links) / 10
    ) and len(pairs & citations) >= 0.08 * len(pairs)
    years = dict(
        fetch_sql_rows("SELECT paper_id, pub_year FROM papers", medium_catalog)
    )
    for src, dst, _ in restored:
        assert (
            src < dst
            if len({years[src], years[dst]} - {None}) < 2
            else years[src] > years[dst]
        )
    written = {
        frozenset(row[:2]): row.status
        for row in spark.read.parquet(str(tmp_path / "network")).collect()
    }
    assert written == dict.fromkeys(known_links, "known") | dict.fromkeys(
        pairs, "restored"
    )


def test_network_completion_without_candidates_falls_back_to_remaining_pairs(
    spark, tmp_path
):
    folder = write_catalog(
        tmp_path,
        papers=[("1",), ("2",), ("3",)],
        train_pairs=[("2", "1", 1), ("3", "1", 0)],
    )
    assert classification.complete_network_job(spark, folder).collect() == [
        ("2", "3", -1.0)
    ]
    assert classification.predict_links_unsupervised(spark, folder).collect() == []


def test_training_does_not_depend_on_row_order_or_partitioning(spark, small_catalog):
    tables = Catalog(spark, small_catalog)
    profiles = PaperProfiles.fit(tables.papers, tables.stop_words)
    baseline_model = train(training_examples(tables.train_pairs, profiles))
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        reordered_model = train(
            training_examples(tables.train_pairs.orderBy("dst"), profiles)
        )
    test_df = profiles.compare(tables.test_pairs)
    assert_same_rows(baseline_model.score(test_df), reordered_model.score(test_df))


@pytest.mark.parametrize("label", [0, 1])
def test_training_handles_single_class_and_rejects_empty_input(spark, label):
    features_df = spark.range(20).selectExpr(
        *(f"id AS {name}" for name in FEATURES), f"{label} AS label"
    )
    examples = aggregate_examples(features_df)
    assert (
        train(examples).score(features_df).where("prediction = 1").count() == 20 * label
    )
    with pytest.raises(ValueError, match="no labelled pair"):
        train(examples.limit(0))


def test_forest_report(spark, medium_catalog):
    report = classification.train_forest(spark, medium_catalog).collect()
    examples = load_labeled_examples(medium_catalog)
    assert sorted(row.feature for row in report) == sorted(FEATURES)
    assert sum(row.importance for row in report) == pytest.approx(1)
    assert {row[2:5] for row in report} == {(30, len(examples), examples.label.sum())}
    assert report[0].train_accuracy >= 0.75


def test_holdout_evaluation(spark, medium_catalog):
    (row,) = classification.holdout_evaluation(spark, medium_catalog).collect()
    assert row.usable_rows == len(load_labeled_examples(medium_catalog))
    assert row.test_rows == pytest.approx(
        0.3 * row.usable_rows, abs=3 * math.sqrt(row.usable_rows)
    )
    assert row.binary_f1 == pytest.approx(2 * row.tp / (2 * row.tp + row.fp + row.fn))
    assert row.weighted_f1 >= 0.75


def test_cross_validation_reuses_folds_and_flags_best_params(spark, small_catalog):
    report = (
        classification.tune_forest(spark, small_catalog)
        .toPandas()
        .eval("rows = tp + fp + fn + tn")
    )
    by_params = report.groupby(["trees", "depth"])
    assert len(report) == 12 and (report.groupby("fold").rows.nunique() == 1).all()
    assert (
        set(by_params.rows.sum())
        == set(report.usable_rows)
        == {len(load_labeled_examples(small_catalog))}
    )
    best = report[report.is_best]
    assert (
        list(zip(best.trees, best.depth)) == [by_params.weighted_f1.mean().idxmax()] * 3
    )
    assert report.weighted_f1.min() >= 0.75


def test_all_classifiers_outperform_random_baseline(spark, medium_catalog):
    report = classification.compare_classifiers(spark, medium_catalog).collect()
    assert sorted(row.model for row in report) == [
        "decision_tree",
        "logistic_regression",
        "random_forest",
    ]
    assert_evaluated_on_test_pairs(report, medium_catalog)


def test_ablation_reports_f1_loss_relative_to_full_model(spark, medium_catalog):
    report = {
        row.left_out: row
        for row in classification.feature_ablation(spark, medium_catalog).collect()
    }
    assert set(report) == {"none", *FEATURES}
    assert_evaluated_on_test_pairs(report.values(), medium_catalog)
    assert all(
        row.f1_loss == pytest.approx(report["none"].weighted_f1 - row.weighted_f1)
        for row in report.values()
    )


def test_backtest_trains_only_on_pairs_up_to_cutoff_year(spark, medium_catalog):
    years_sql = f"SELECT a.pub_year AS a, b.pub_year AS b FROM {join_papers('train_pairs')} WHERE label IN (0, 1)"
    year_counts = Counter(
        max(pair)
        for pair in fetch_sql_rows(years_sql, medium_catalog)
        if None not in pair
    )
    report = classification.temporal_backtest(spark, medium_catalog).collect()
    assert {row.pair_year: row.test_rows for row in report} == {
        year: n for year, n in year_counts.items() if year > 2000
    }
    assert {row.train_rows for row in report} == {
        sum(n for year, n in year_counts.items() if year <= 2000)
    }
    assert min(row.weighted_f1 for row in report) >= 0.7


def test_threshold_curve_decreases_from_full_recall(spark, medium_catalog):
    curve = (
        classification.score_threshold_curve(spark, medium_catalog)
        .orderBy("threshold_pct")
        .toPandas()
    )
    assert list(curve.threshold_pct) == list(range(0, 101, 5))
    assert (
        curve.tp[0] + curve.fp[0] == len(load_labeled_test_pairs(medium_catalog))
        and curve.recall[0] == 1
    )
    assert (
        curve.tp.is_monotonic_decreasing
        and curve.fp.is_monotonic_decreasing
        and curve.f1.max() >= 0.75
    )


def test_probabilities_are_roughly_calibrated(spark, medium_catalog):
    bins = classification.probability_calibration(spark, medium_catalog).toPandas()
    assert bins.test_rows.sum() == len(load_labeled_test_pairs(medium_catalog))
    assert bins.mean_probability.between(bins.bin / 10, (bins.bin + 1) / 10).all()
    assert (
        np.average(
            (bins.mean_probability - bins.linked_share).abs(), weights=bins.test_rows
        )
        < 0.1
    )


def test_only_unlabeled_similar_pairs_are_classified(spark, awkward_catalog):
    labeled = {
        frozenset(pair)
        for pair in fetch_sql_rows("SELECT src, dst FROM train_pairs", awkward_catalog)
    }
    similar_sql = f"SELECT src, dst, jaccard_distance FROM ({discovery_sql.LINK_DECISIONS}) WHERE id_a < id_b"
    expected = sorted(
        row
        for row in fetch_sql_rows(similar_sql, awkward_catalog)
        if frozenset(row[:2]) not in labeled
    )
    predictions = classification.discover_then_classify(
        spark, awkward_catalog
    ).collect()
    assert sorted(row[:3] for row in predictions) == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, catalog):
    report = classification.approx_feature_quantiles(spark, catalog).collect()
    assert len(report) == 28
    for row in report:
        values = np.sort(
            load_labeled_examples(catalog).query(f"label == {row.label}")[row.feature]
        )
        ranks = 1 + np.flatnonzero(np.isclose(values, row.estimate, rtol=1e-12))
        assert row.row_count == len(values)
        assert (
            np.abs(ranks - len(values) * row.pct / 100).min() <= 0.005 * len(values) + 1
        )
