"""Tests that a sweep shuffles each directed edge once and that splitting hub nodes does not change the communities."""

from __future__ import annotations

from itertools import combinations

from citeweave.operators.graph import communities
from citeweave.operators.graph.numbering import CitationGraph
from citeweave.runtime import materialize
from tests.helpers import assert_same_rows, shuffles


def test_sweep_shuffles_edges_once_and_hub_splitting_preserves_result(
    spark, monkeypatch
):
    monkeypatch.setattr(communities, "SWEEPS_PER_LEVEL", 1)
    links = [
        link for start in (0, 30) for link in combinations(range(start, start + 30), 2)
    ] + [(0, 30)]
    nodes = spark.range(60).selectExpr("string(id) AS paper_id", "id AS node")
    graph = CitationGraph(
        nodes, materialize(spark.createDataFrame(links, "src long, dst long"))
    )
    original_sweep = communities._sweep
    large_shuffle_counts = []

    def instrumented_sweep(*args, **kwargs):
        with shuffles(spark) as shuffle_metrics:
            result_df = materialize(original_sweep(*args, **kwargs))
        large_shuffle_counts.append(
            sum(count >= 2 * len(links) for count, _ in shuffle_metrics)
        )
        return result_df

    with monkeypatch.context() as patch:
        patch.setattr(communities, "_sweep", instrumented_sweep)
        unsplit_df = communities.detect_communities(graph)
    assert max(large_shuffle_counts) == 1

    monkeypatch.setattr(communities, "ARCS_PER_PART", 4)
    assert_same_rows(communities.detect_communities(graph), unsplit_df)
