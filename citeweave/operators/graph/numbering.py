"""The citation graph with 64-bit node ids, which are cheap to shuffle and compare in iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.joins import attach_endpoints, lookup
from citeweave.runtime import materialize


@dataclass(frozen=True)
class CitationGraph:
    """Materialized ``nodes`` (``paper_id, pub_year, node``) and distinct ``edges`` (``src, dst``) without self-loops."""

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of(cls, papers: DataFrame, citations: DataFrame) -> CitationGraph:
        """Assign node ids and build deduplicated edges, dropping self-loops and edges with an unknown endpoint."""
        # xxhash64 is a bijection on a single 64-bit integer, so the ids stay unique but are randomly ordered.
        node_id = F.xxhash64(F.monotonically_increasing_id()).alias("node")
        nodes = materialize(papers.select("paper_id", "pub_year", node_id))
        edges = attach_endpoints(
            citations.filter("src <> dst"), nodes.select("paper_id", "node")
        )
        return cls(
            nodes,
            materialize(
                edges.selectExpr("src_node AS src", "dst_node AS dst").distinct()
            ),
        )


def prepare_iterative_edges(edges: DataFrame) -> DataFrame:
    """Filter nulls from an edge table that is joined repeatedly in one job, to enable exchange reuse.

    With all null filters applied up front, the optimizer does not infer different ones per step,
    so the steps share a single shuffle or broadcast of the table.
    """
    return edges.filter(" AND ".join(f"{name} IS NOT NULL" for name in edges.columns))


def with_group_aggregates(labeled: DataFrame, **aggregates: Column) -> DataFrame:
    """Join per-``label`` aggregates onto each row, avoiding a window over a skewed partition."""
    labeled = materialize(labeled)
    group_stats = labeled.groupBy("label").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return lookup(labeled, group_stats, "label")
