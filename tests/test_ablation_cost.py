"""Tests that models are fitted sequentially when their combined training data would not fit in memory."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier

from citeweave.operators import experiments
from citeweave.operators.classifier import aggregate_examples


def test_large_fits_run_sequentially(spark, monkeypatch):
    original_fit = RandomForestClassifier.fit
    events = []

    def record_fit(estimator, train_df):
        events.append("start")
        model = original_fit(estimator, train_df)
        events.append("end")
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", record_fit)
    monkeypatch.setattr(experiments, "FITTED_ROWS_PER_CORE", 1)
    examples_df = aggregate_examples(
        spark.range(2000).selectExpr(
            "id % 2 AS a", "id % 3 AS b", "int(id % 2) AS label"
        ),
        ["a", "b"],
    )
    assert (
        experiments.feature_ablation(examples_df, examples_df, ["a", "b"]).count() == 3
    )
    assert events == ["start", "end"] * 3
