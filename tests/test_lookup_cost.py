"""Test that skew handling in lookup joins adds minimal shuffle write overhead."""

from __future__ import annotations

import re

from pyspark.sql.classic.dataframe import DataFrame

from citeweave.operators.joins import lookup
from citeweave.runtime import materialize
from tests.helpers import get_physical_plan, settings, shuffles


def test_lookup_shuffle_size_is_close_to_plain_join(spark):
    df = spark.range(100_000, numPartitions=2).selectExpr("string(id * 7919) AS key")
    lookup_df = spark.range(10).selectExpr("string(id * 7919) AS key", "id")

    def measure_shuffle_bytes(join_fn):
        with shuffles(spark, "shuffleBytesWritten") as shuffle_metrics:
            assert materialize(join_fn(df, lookup_df, "key")).count() == 10
        return sum(size for _, size in shuffle_metrics)

    assert measure_shuffle_bytes(lookup) < 1.15 * measure_shuffle_bytes(DataFrame.join)


def test_lookup_sorts_both_sides_by_join_key_first(spark):
    df = spark.range(1000).selectExpr("string(id % 10) AS key")
    lookup_df = spark.range(10).selectExpr("string(id) AS key")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert re.findall(
            r"Sort \[(\w+)#", get_physical_plan(lookup(df, lookup_df, "key"))
        ) == ["key", "key"]
