"""Test that skew-resistant join and ordering operators return correct results and balance the load."""

from __future__ import annotations

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from citeweave.functions.pairs import deterministic_uniform
from citeweave.operators.joins import (
    attach_endpoints,
    attach_endpoints_salted,
    lookup,
    tiled_join,
)
from citeweave.operators.ordering import (
    with_running_aggregates,
    with_random_positions,
    top_k,
)
from tests.helpers import assert_same_rows, get_physical_plan, settings

SMALL_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


def make_skewed_df(spark, num_rows, value_col):
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id div 2) AS key", f"xxhash64(id) AS {value_col}"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_splits_skewed_partitions_between_aggregations_on_join_key(spark, how):
    with settings(spark, SMALL_PARTITIONS_CONF):
        df = make_skewed_df(spark, 90_000, "value")
        result = (
            lookup(df, df.groupBy("key").count(), "key", how)
            .groupBy("key")
            .max("value", "count")
        )
        assert max(row[-1] for row in result.collect()) == 30_001
        assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_endpoint_join_matches_unsalted_and_balances_hot_key(spark, how):
    papers = spark.range(1000).selectExpr("string(id % 990) AS paper_id", "id AS value")
    pairs = spark.range(9000).selectExpr(
        "string(nullif(id % 1100, 7)) AS src",
        "string(if(id % 3 = 0, 500, id % 1001)) AS dst",
    )
    with settings(
        spark, SMALL_PARTITIONS_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        salted_df = attach_endpoints_salted(pairs, papers, how)
        assert_same_rows(salted_df, attach_endpoints(pairs, papers, how))
        partition_sizes = [
            row["count"]
            for row in salted_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert attach_endpoints_salted(pairs.limit(0), papers, how).count() == 0
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_tiled_join_matches_plain_join_and_balances_hot_key(spark):
    left = make_skewed_df(spark, 12_000, "a")
    right = make_skewed_df(spark, 9_000, "b")
    tiled_df = tiled_join(left, right, "key")
    checksum_exprs = [F.count("*"), F.bit_xor(F.xxhash64("key", "a", "b"))]
    assert (
        tiled_df.agg(*checksum_exprs).first()
        == left.join(right, "key").agg(*checksum_exprs).first()
    )
    partition_sizes = [
        row["count"]
        for row in tiled_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_tiled_join_does_not_match_null_keys(spark):
    df = spark.range(4000).selectExpr("if(id < 3, 1, NULL) AS key", "id")
    assert tiled_join(df, df.toDF("key", "other"), "key").count() == 9


def test_top_k_limits_groups_before_shuffle(spark):
    top_df = top_k(make_skewed_df(spark, 300, "value"), ["key"], ["value"], 2)
    assert top_df.where("key = 0").count() == 2
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_running_aggregates_span_range_buckets_and_reset_per_group(spark):
    df = spark.range(-20, 80).selectExpr(
        "id", "pmod(id, 2) AS odd", "id * id AS square", "abs(id - 30) AS gap"
    )
    result = with_running_aggregates(
        df,
        {"square": F.sum, "gap": F.min},
        ["id"],
        F.floor(F.col("id") / 7),
        by=["odd"],
    )
    odd_pdf = result.where("odd = 1").orderBy("id").toPandas()
    assert list(odd_pdf.id) == list(range(-19, 80, 2))
    assert list(odd_pdf.square_so_far) == list(accumulate(odd_pdf.square))
    assert list(odd_pdf.gap_so_far) == list(accumulate(odd_pdf.gap, min))


def test_positions_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(500)
    random_col = deterministic_uniform("test", 1, "id")
    positions = with_random_positions(df, random_col).toArrow()
    assert sorted(positions["position"].to_pylist()) == list(range(500))
    with settings(spark, {"spark.sql.shuffle.partitions": "23"}):
        assert_same_rows(
            with_random_positions(df.repartition(3), random_col), positions
        )
