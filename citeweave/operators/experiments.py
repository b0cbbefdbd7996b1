"""Experiments on the link classifier.

Pair features are computed and aggregated into weighted examples once. All models in an experiment are
then trained and evaluated on those examples, concurrently where their training rows fit in memory together.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.functions.metrics import classification_scores, confusion_counts
from citeweave.operators.classifier import (
    DEPTH,
    FOREST_SEED,
    fit_classifier,
    create_random_forest,
    pair_count,
    aggregate_examples,
    train,
    training_rows,
)
from citeweave.operators.comparison import FEATURES
from citeweave.operators.evaluation import evaluate_predictions
from citeweave.operators.joins import union_all
from citeweave.operators.sampling import SEED, TRAIN_SHARE, deal_folds, split_pairs
from citeweave.runtime import CONCURRENT_JOBS, run_concurrently, compute_aggregates

# When fitting a forest, MLlib caches every row with a weight per tree and rereads spilled rows at each tree level.
FITTED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class Trial:
    """A model configuration to train on aggregated ``examples`` and evaluate on aggregated ``tests``.

    ``tags`` become the columns that identify its result row.
    """

    tags: Mapping[str, object]
    examples: DataFrame
    tests: DataFrame
    learner: Estimator | None = None
    features: Sequence[str] = FEATURES

    def outcomes(self, rows: DataFrame) -> DataFrame:
        """Fit the model on ``rows`` and return the tags and ``label, prediction, copies`` for the test set."""
        scored = fit_classifier(rows, self.learner, self.features).score(self.tests)
        tag_cols = (F.lit(value).alias(name) for name, value in self.tags.items())
        return scored.select(*tag_cols, "label", "prediction", "copies")


def run_trials(trials: Sequence[Trial]) -> DataFrame:
    """Return one row of tags, confusion counts and metrics per trial, even if its test set is empty."""
    spark = trials[0].examples.sparkSession
    tag_names = list(trials[0].tags)
    predictions = _fit_and_predict_trials(trials)
    tag_rows = (
        F.struct(*(F.lit(trial.tags[name]).alias(name) for name in tag_names))
        for trial in trials
    )
    trial_keys = spark.range(1, numPartitions=1).select(F.inline(F.array(*tag_rows)))
    counts = (
        union_all([*predictions, trial_keys])
        .groupBy(tag_names)
        .agg(*confusion_counts("copies"))
    )
    return counts.withColumns(classification_scores())


def _fit_and_predict_trials(trials: Sequence[Trial]) -> list[DataFrame]:
    """Fit and score all trials, reusing training rows across those with the same examples and features."""
    spark = trials[0].examples.sparkSession
    trial_groups = defaultdict(list)
    for trial in trials:
        trial_groups[trial.examples, tuple(trial.features)].append(trial)
    max_pairs = max(
        compute_aggregates(examples, pairs=total("copies"))["pairs"]
        for examples in {trial.examples for trial in trials}
    )
    trial_capacity = (
        spark.sparkContext.defaultParallelism
        * FITTED_ROWS_PER_CORE
        // max(max_pairs, 1)
    )
    concurrency = min(max(trial_capacity, 1), CONCURRENT_JOBS)
    group_concurrency = math.ceil(concurrency / max(map(len, trial_groups.values())))

    def run_group(group: list[Trial]) -> list[DataFrame]:
        with training_rows(group[0].examples, group[0].features) as rows:
            return run_concurrently(
                spark,
                lambda trial: trial.outcomes(rows),
                group,
                concurrency // group_concurrency,
            )

    group_results = run_concurrently(
        spark, run_group, trial_groups.values(), group_concurrency
    )
    return [predictions for group in group_results for predictions in group]


def holdout_evaluation(
    pair_features: DataFrame, train_fraction: float = TRAIN_SHARE, seed: int = SEED
) -> DataFrame:
    """Train and evaluate on a random train/validation split of the labelled pair features."""
    split = aggregate_examples(
        split_pairs(pair_features, train_fraction, seed), by=["fold"]
    )
    predictions = train(split.filter("fold = 'train'")).score(
        split.filter("fold = 'validation'")
    )
    return evaluate_predictions(predictions, copies="copies").withColumn(
        "usable_rows", pair_count(split)
    )


def tune_forest(
    pair_features: DataFrame,
    tree_counts: Sequence[int],
    depths: Sequence[int],
    folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search over tree count and depth on the labelled pair features.

    ``is_best`` marks the configuration with the highest mean F1, preferring the smaller forest on a tie.
    """
    by_fold = aggregate_examples(deal_folds(pair_features, folds), by=["fold"])
    train_sets = [by_fold.filter(f"fold <> {fold}") for fold in range(folds)]
    trials = [
        Trial(
            tags={"trees": num_trees, "depth": depth, "fold": fold},
            examples=train_sets[fold],
            tests=by_fold.filter(f"fold = {fold}"),
            learner=create_random_forest(num_trees, depth),
        )
        for num_trees, depth, fold in product(tree_counts, depths, range(folds))
    ]
    # Sum the folds in a fixed order so floating-point rounding does not break ties between equal means.
    config_window = Window.partitionBy("trees", "depth").orderBy("fold")
    config_window = config_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        run_trials(trials)
        .withColumn("usable_rows", F.sum("test_rows").over(config_window))
        .withColumn("mean_f1", F.avg("weighted_f1").over(config_window))
        .withColumn(
            "is_best",
            F.rank().over(Window.orderBy(F.desc("mean_f1"), "trees", "depth")) == 1,
        )
    )


def compare_learners(examples: DataFrame, tests: DataFrame) -> DataFrame:
    """Evaluate a random forest, a decision tree and a logistic regression, with one row per ``model``."""
    estimators = {
        "random_forest": create_random_forest(),
        "decision_tree": DecisionTreeClassifier(maxDepth=DEPTH, seed=FOREST_SEED),
        "logistic_regression": LogisticRegression(),
    }
    return run_trials(
        [
            Trial({"model": name}, examples, tests, estimator)
            for name, estimator in estimators.items()
        ]
    )


def feature_ablation(
    examples: DataFrame, tests: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Evaluate one forest per ``left_out`` feature; ``f1_loss`` is the F1 drop from the all-features baseline."""
    trials = [
        Trial(
            {"left_out": left_out},
            examples,
            tests,
            features=[name for name in features if name != left_out],
        )
        for left_out in ("none", *features)
    ]
    baseline_f1 = F.max(F.when(F.col("left_out") == "none", F.col("weighted_f1"))).over(
        Window.partitionBy()
    )
    return run_trials(trials).withColumn("f1_loss", baseline_f1 - F.col("weighted_f1"))


def temporal_backtest(pair_features: DataFrame, last_training_year: int) -> DataFrame:
    """Train on labelled pairs through ``last_training_year`` and evaluate each later ``pair_year`` separately."""
    by_year = aggregate_examples(pair_features, by=["pair_year"])
    is_train = F.col("pair_year") <= last_training_year
    predictions = train(by_year.filter(is_train)).score(by_year.filter(~is_train))
    return evaluate_predictions(predictions, ["pair_year"], "copies").withColumn(
        "train_rows", pair_count(by_year.filter(is_train))
    )
