"""Tests for cluster query plans, with auto-broadcast disabled and one hot key in a third of all rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from citeweave.plans import (
    classification,
    delivery,
    discovery,
    network,
    pairs,
    text,
    updates,
)
from citeweave.runtime import materialize
from citeweave.sources.catalog import SCHEMAS
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    only_scalable_plans,
    settings,
    write_catalog,
)
from tests.test_classification import load_labeled_test_pairs
from tests.test_graph import assert_pagerank_within_tolerance
from tests.test_queries_against_sql import QUERY_SQL_CASES

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture(scope="module")
def hot_catalog(small_catalog, tmp_path_factory):
    tables = {
        name: pq.read_table(f"{small_catalog}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    hot_paper = tables["papers"][0]
    for name in ("train_pairs", "test_pairs", "citations", "citation_changes"):
        for row in tables[name][::3]:
            row.update(
                {"dst": hot_paper["paper_id"]}
                | ({"label": 1} if "label" in row else {})
            )
    for row in tables["papers"][::3]:
        row.update(title=hot_paper["title"], journal="hot journal")
    rows = {
        name: [tuple(row.values()) for row in table] for name, table in tables.items()
    }
    return write_catalog(tmp_path_factory.mktemp("hot"), **rows)


@pytest.fixture
def cluster(spark):
    with settings(spark, CLUSTER_CONF), only_scalable_plans():
        yield spark


@pytest.mark.parametrize(
    "query",
    [
        delivery.ingest_delivery,
        text.tfidf_filtered,
        pairs.pair_features,
        discovery.discover_links,
        discovery.link_metrics,
        network.neighbour_scores,
        network.citation_components,
        network.citation_cycles,
        updates.refresh_discovered_links,
        updates.stream_citation_network,
    ],
)
def test_exact_queries_match_reference_sql(cluster, hot_catalog, query):
    assert_matches_sql(
        query(cluster, hot_catalog), dict(QUERY_SQL_CASES)[query], hot_catalog
    )


def test_predictions_match_with_and_without_auto_broadcast(spark, hot_catalog):
    with settings(spark, CLUSTER_CONF), only_scalable_plans():
        predictions = classification.predict_links(spark, hot_catalog)
    assert predictions.count() == len(load_labeled_test_pairs(hot_catalog))
    assert_same_rows(predictions, classification.predict_links(spark, hot_catalog))


def test_pagerank_is_within_tolerance_on_skewed_data(cluster, hot_catalog):
    assert_pagerank_within_tolerance(cluster, hot_catalog)


def test_plan_check_detects_materialized_cross_join(spark):
    with pytest.raises(
        AssertionError, match="NestedLoop|Cartesian"
    ), only_scalable_plans():
        materialize(spark.range(3).crossJoin(spark.range(3).toDF("other"))).collect()
