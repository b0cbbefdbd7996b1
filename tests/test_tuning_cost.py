"""Test that cross-validation prepares each fold's training data only once."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier

from citeweave.operators.comparison import FEATURES
from citeweave.operators.experiments import tune_forest


def test_fold_training_data_is_reused_across_parameter_grid(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    train_dfs = []

    def fit_spy(estimator, train_df):
        train_dfs.append(train_df)
        return original_fit(estimator, train_df)

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    feature_exprs = (f"double(id % 2) AS {name}" for name in FEATURES)
    features_df = spark.range(200).selectExpr(
        "string(id) AS src", "'x' AS dst", "int(id % 2) AS label", *feature_exprs
    )
    report = tune_forest(
        features_df, tree_counts=(2, 3), depths=(1,), folds=2
    ).collect()
    assert [row.weighted_f1 for row in report] == [1] * 4
    assert (len(train_dfs), len(set(train_dfs))) == (4, 2)
