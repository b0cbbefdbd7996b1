"""Link prediction on candidate pairs, and classifier evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.columns import constant_map, flag
from citeweave.functions.metrics import CONFUSION_CELLS
from citeweave.functions.pairs import cited_paper, citing_paper
from citeweave.jobs.classify import train_model, write_predictions
from citeweave.jobs.completion import complete_network
from citeweave.operators import evaluation, experiments, rules
from citeweave.operators.classifier import (
    LinkModel,
    aggregate_examples,
    train,
    training_examples,
    filter_valid_labels,
)
from citeweave.operators.comparison import FEATURES, PaperProfiles
from citeweave.operators.graph.neighbourhood import GRAPH_FEATURES, Neighbourhoods
from citeweave.operators.joins import lookup, union_with_source
from citeweave.operators.links import (
    directed_links,
    label_from_truth,
    positive_pairs,
    unlisted,
)
from citeweave.operators.titles import similar_titles, title_sets
from citeweave.operators.unsupervised import predict_unsupervised
from citeweave.runtime import materialize, releases_scratch, store_path
from citeweave.sources.catalog import Catalog

QUANTILE_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
THRESHOLD_PERCENTS = range(0, 101, 5)
LAST_TRAINING_YEAR = 2000

_SUMMARY_COLUMNS = ("test_rows", "actual_links", *CONFUSION_CELLS, "weighted_f1")
_SCORE_COLUMNS = (*CONFUSION_CELLS, "precision", "recall", "binary_f1", "weighted_f1")


@releases_scratch
def predict_links(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict whether each test pair is a citation link, and write the predictions."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    classifier = train(training_examples(catalog.train_pairs, profiles))
    scored = classifier.score(profiles.compare(catalog.test_pairs))
    return write_predictions(scored, store_path(spark, store, "predictions"))


@releases_scratch
def predict_links_with_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the distinct test pairs using both paper features and graph features of the known network."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    labeled = filter_valid_labels(catalog.train_pairs)
    features = FEATURES + GRAPH_FEATURES
    network = Neighbourhoods(positive_pairs(labeled), catalog.papers)
    graph_features = network.features(
        labeled.select("src", "dst").union(catalog.test_pairs).dropna().distinct()
    )

    pairs = union_with_source(
        "fold", train=labeled, test=directed_links(catalog.test_pairs, catalog.papers)
    )
    pairs = materialize(lookup(pairs, graph_features, ["src", "dst"]))
    classifier = train(
        aggregate_examples(profiles.compare(pairs.filter("fold = 'train'")), features),
        features=features,
    )
    scored = classifier.score(profiles.compare(pairs.filter("fold = 'test'")))
    return scored.select("src", "dst", *GRAPH_FEATURES, "probability", "prediction")


@releases_scratch
def predict_links_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test pairs without labelled data, by fitting on the test pairs themselves."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    return predict_unsupervised(profiles.compare(catalog.test_pairs))


@releases_scratch
def complete_network_job(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Predict missing links without supplied candidates, write the completed network and return the new links."""
    catalog = Catalog(spark, data_dir)
    output_path = store_path(spark, store, "network")
    network = complete_network(
        catalog.papers, catalog.train_pairs, catalog.stop_words, output_path
    )
    return network.filter("status = 'restored'").select("src", "dst", "score")


@releases_scratch
def discover_then_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlabelled pairs with similar titles and score them with the random forest."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    pair_cols = ("year_a", "year_b", "id_a", "id_b")
    similar = similar_titles(title_sets(catalog.papers).filter("pub_year IS NOT NULL"))
    directed = similar.select(
        citing_paper(*pair_cols).alias("src"),
        cited_paper(*pair_cols).alias("dst"),
        "jaccard_distance",
    )
    candidates = materialize(unlisted(directed, catalog.train_pairs))
    return train(training_examples(catalog.train_pairs, profiles)).score(
        profiles.compare(candidates)
    )


@releases_scratch
def train_forest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Train and save the random forest; report feature importances and the reloaded model's training accuracy."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    model = train_model(
        profiles, catalog.train_pairs, store_path(spark, store, "model")
    )
    return evaluation.evaluate_predictions(
        model.predict(filter_valid_labels(catalog.train_pairs), profiles)
    ).select(
        F.explode(constant_map(model.classifier.importances())).alias(
            "feature", "importance"
        ),
        F.lit(model.classifier.model.getNumTrees).alias("trees"),
        F.col("test_rows").alias("train_rows"),
        F.col("actual_links").alias("positive_rows"),
        ((F.col("tp") + F.col("tn")) / F.col("test_rows")).alias("train_accuracy"),
    )


@releases_scratch
def forest_rules(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract the trained random forest's decision rules and their training support, for auditing."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    examples = training_examples(catalog.train_pairs, profiles)
    model_path = store_path(spark, store, "model")
    LinkModel(profiles.weights, train(examples)).save(spark, model_path)
    return rules.extract_forest_rules(model_path, examples)


@releases_scratch
def score_pairs(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return features, probabilities and predictions for the test pairs, using a saved and reloaded model."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    model = train_model(
        profiles, catalog.train_pairs, store_path(spark, store, "model")
    )
    return model.predict(catalog.test_pairs, profiles)


@releases_scratch
def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest on a 70/30 train/test split of the labelled pairs."""
    report = experiments.holdout_evaluation(_build_training_features(spark, data_dir))
    return report.select("usable_rows", "test_rows", *_SCORE_COLUMNS)


@releases_scratch
def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation over random forests with 10 or 30 trees of depth 5 or 8."""
    report = experiments.tune_forest(
        _build_training_features(spark, data_dir), tree_counts=(10, 30), depths=(5, 8)
    )
    return report.select(
        "trees",
        "depth",
        "fold",
        "usable_rows",
        *CONFUSION_CELLS,
        "weighted_f1",
        "is_best",
    )


@releases_scratch
def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest with a decision tree and logistic regression on the same features."""
    train_examples, test_examples = _aggregate_train_and_test(spark, data_dir)
    return experiments.compare_learners(train_examples, test_examples).select(
        "model", *_SUMMARY_COLUMNS
    )


@releases_scratch
def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in the random forest's F1 when each of its four features is removed."""
    train_examples, test_examples = _aggregate_train_and_test(spark, data_dir)
    return experiments.feature_ablation(train_examples, test_examples).select(
        "left_out", *_SUMMARY_COLUMNS, "f1_loss"
    )


@releases_scratch
def temporal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on pairs up to 2000 and evaluate it on each later year."""
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    has_both_years = (
        F.col("src_pub_year").isNotNull() & F.col("dst_pub_year").isNotNull()
    )
    later_year = F.when(has_both_years, F.greatest("src_pub_year", "dst_pub_year"))
    pair_features = profiles.compare(
        filter_valid_labels(catalog.train_pairs), pair_year=later_year
    )
    return experiments.temporal_backtest(pair_features, LAST_TRAINING_YEAR).select(
        "pair_year", "train_rows", *_SUMMARY_COLUMNS
    )


@releases_scratch
def score_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's precision and recall by decision threshold, for choosing an operating point."""
    return evaluation.threshold_curve(
        _score_test_pairs(spark, data_dir), THRESHOLD_PERCENTS
    )


@releases_scratch
def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the random forest's predicted probabilities with observed positive rates, in bins of width 0.1."""
    return evaluation.calibration(_score_test_pairs(spark, data_dir))


def rule_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate simple heuristic rules on the test pairs, as baselines for the random forest."""
    test_pairs = _label_test_pairs(*_load_catalog_and_profiles(spark, data_dir))
    return evaluation.evaluate_rules(
        test_pairs, evaluation.baseline_rules(), "rule"
    ).select("rule", *_SCORE_COLUMNS)


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute positive-class precision, recall and F1 for the baseline that links pairs sharing a title word."""
    return _evaluate_title_rule(spark, data_dir).select(
        *CONFUSION_CELLS, "precision", "recall", "binary_f1"
    )


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support-weighted F1 for the baseline that links pairs sharing a title word."""
    return _evaluate_title_rule(spark, data_dir).select("test_rows", "weighted_f1")


@releases_scratch
def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each individual feature separates linked from unlinked training pairs."""
    return evaluation.feature_separation(
        _build_training_features(spark, data_dir), FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text similarity percentiles for linked and unlinked pairs, for choosing thresholds."""
    pair_features = _build_training_features(spark, data_dir)
    return evaluation.feature_quantiles(
        pair_features, ("abstract_dot", "title_dot"), QUANTILE_PERCENTS
    )


def _load_catalog_and_profiles(
    spark: SparkSession, data_dir: str
) -> tuple[Catalog, PaperProfiles]:
    catalog = Catalog(spark, data_dir)
    return catalog, PaperProfiles.fit(catalog.papers, catalog.stop_words)


def _build_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    return profiles.compare(filter_valid_labels(catalog.train_pairs))


def _label_test_pairs(catalog: Catalog, profiles: PaperProfiles) -> DataFrame:
    return label_from_truth(profiles.compare(catalog.test_pairs), catalog.citations)


def _score_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    classifier = train(training_examples(catalog.train_pairs, profiles))
    return label_from_truth(
        classifier.score(profiles.compare(catalog.test_pairs)), catalog.citations
    )


def _aggregate_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog, profiles = _load_catalog_and_profiles(spark, data_dir)
    train_pairs = profiles.compare(filter_valid_labels(catalog.train_pairs))
    test_pairs = _label_test_pairs(catalog, profiles)
    examples = aggregate_examples(
        union_with_source("fold", train=train_pairs, test=test_pairs), by=["fold"]
    )
    return examples.filter("fold = 'train'").drop("fold"), examples.filter(
        "fold = 'test'"
    )


def _evaluate_title_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    test_pairs = _label_test_pairs(*_load_catalog_and_profiles(spark, data_dir))
    return evaluation.evaluate_predictions(
        test_pairs.withColumn("prediction", flag(evaluation.baseline_rules()["title"]))
    )
