"""Test that pre-aggregated pairs are passed to the estimator without a second aggregation."""

from __future__ import annotations

from citeweave.operators.classifier import aggregate_examples, training_rows
from tests.helpers import get_physical_plan


def test_examples_grouped_by_features_only_skip_reaggregation_and_keep_row_order(spark):
    features_df = spark.range(20_000).selectExpr(
        "id % 7001 AS a", "id % 3 AS fold", "int(id % 2) AS label"
    )
    with training_rows(
        aggregate_examples(features_df, ["a"], by=["fold"]), ["a"]
    ) as train_df:
        expected = train_df.selectExpr("spark_partition_id()", "a", "label").collect()
    with training_rows(aggregate_examples(features_df, ["a"]), ["a"]) as train_df:
        assert (
            train_df.selectExpr("spark_partition_id()", "a", "label").collect()
            == expected
        )
        assert "HashAggregate" not in get_physical_plan(train_df)
