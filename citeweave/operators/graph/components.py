"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020).

Each pass relabels every node with the minimum hash within a few hops and merges nodes with equal labels.
The graph shrinks by a constant factor per pass in expectation, so a chain of any length takes
logarithmically many passes, and a hub costs no more than a pre-aggregated minimum.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph.numbering import (
    CitationGraph,
    with_group_aggregates,
    prepare_iterative_edges,
)
from citeweave.operators.joins import attach_endpoints, lookup
from citeweave.operators.links import symmetrize_pairs
from citeweave.runtime import drop_scratch_tables, materialize, materialize_and_count

# Two hops contract any star graph. Later passes use a larger radius, since their graphs are much smaller.
INITIAL_RADIUS = 2


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` to each 64-bit ``node`` that uniquely identifies its connected component."""
    mappings = []
    edges, edge_count = materialize_and_count(edges)
    while edge_count:
        mapping = materialize(
            _min_hash_within_radius(edges, INITIAL_RADIUS + len(mappings))
        )
        mappings.append(mapping)
        contracted = (
            attach_endpoints(edges, mapping, key="node")
            .filter("src_label <> dst_label")
            .selectExpr(
                "least(src_label, dst_label) AS src",
                "greatest(src_label, dst_label) AS dst",
            )
        )
        prev_edges = edges
        edges, edge_count = materialize_and_count(contracted.distinct())
        drop_scratch_tables(prev_edges)
    return _relabel(nodes.withColumn("label", F.col("node")), mappings)


def _min_hash_within_radius(edges: DataFrame, radius: int) -> DataFrame:
    symmetric_edges = prepare_iterative_edges(
        symmetrize_pairs(edges).toDF("node", "neighbour")
    )
    labels = symmetric_edges.groupBy("node").agg(
        F.expr("min(least(xxhash64(node), xxhash64(neighbour))) AS label")
    )
    for _ in range(radius - 1):
        messages = lookup(symmetric_edges, labels, "node")
        labels = messages.groupBy(F.col("neighbour").alias("node")).agg(
            F.expr("min(label) AS label")
        )
    return labels


def _relabel(labeled: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    """Apply all label mappings, composing the later, smaller ones first.

    A fully contracted component is rehashed once per remaining pass, so its label stays distinct from all others.
    """
    if not mappings:
        return labeled
    composed = _relabel(mappings[0], mappings[1:]).selectExpr(
        "node AS label", "label AS final"
    )
    rehashed = reduce(lambda label, _: F.xxhash64(label), mappings, F.col("label"))
    return (
        lookup(labeled, composed, "label", "left")
        .withColumn("label", F.coalesce("final", rehashed))
        .drop("final")
    )


def connected_components(graph: CitationGraph) -> DataFrame:
    """Return each ``paper_id`` with its ``component`` (the smallest member id) and ``component_size``."""
    labeled = label_components(graph.nodes.select("paper_id", "node"), graph.edges)
    enriched = with_group_aggregates(
        labeled, component=F.min("paper_id"), component_size=F.count("*")
    )
    return enriched.select("paper_id", "component", "component_size")
