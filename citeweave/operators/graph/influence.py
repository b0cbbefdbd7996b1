"""Citation influence metrics, estimated with mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph.numbering import CitationGraph, prepare_iterative_edges
from citeweave.operators.joins import lookup
from citeweave.operators.links import is_comment

# 2^11 registers per sketch give a standard error of 2.3%.
REACH_SKETCH_BITS = 11
# A sketch that tracks m items has an error of at most 2.7 / m times the row count.
TRACKED_ITEMS_PER_COUNTER = 6
SKETCH_MERGE_TASKS = 256


def approximate_reach(graph: CitationGraph, max_hops: int = 3) -> DataFrame:
    """Count each paper's ``direct_citations`` and estimate how many other papers reach it within ``max_hops``.

    The ancestor sets are never materialized: each step merges the citing papers' HyperLogLog sketches into the
    cited paper's (Boldi et al., WWW 2011). Every sketch includes its own paper, which is subtracted at the end.
    """
    self_loops = graph.nodes.selectExpr("node AS src", "node AS dst")
    edges = prepare_iterative_edges(graph.edges.unionByName(self_loops))
    in_degree = F.count("*").alias("sources")
    sketches = edges.groupBy("dst").agg(
        F.hll_sketch_agg("src", REACH_SKETCH_BITS).alias("sketch"), in_degree
    )
    for _ in range(max_hops - 1):
        # Force a sort-merge join to prevent a broadcast: sketches far exceed Spark's size estimate for binary values.
        messages = lookup(
            edges, sketches.selectExpr("dst AS src", "sketch").hint("merge"), "src"
        )
        sketches = messages.groupBy("dst").agg(
            F.hll_union_agg("sketch").alias("sketch"), in_degree
        )
    return graph.nodes.join(sketches.withColumnRenamed("dst", "node"), "node").select(
        "paper_id",
        (F.col("sources") - 1).alias("direct_citations"),
        (F.greatest(F.hll_sketch_estimate("sketch"), "sources") - 1).alias(
            "estimated_reach"
        ),
    )


def most_cited(citations: DataFrame, num_counters: int = 10_000) -> DataFrame:
    """Find the heavy hitters among ``n`` citation rows in one scan by merging bounded-size sketches.

    Each task keeps a frequent-items sketch (Anderson et al., IMC 2017), sized so that the error in
    ``estimated_citations`` is at most half of ``n / num_counters``. Every ``dst`` with more than
    ``2 * n / num_counters`` rows is reported, and none with ``n / num_counters`` or fewer.
    """
    max_tracked = TRACKED_ITEMS_PER_COUNTER * num_counters
    return (
        citations.filter(F.col("dst").isNotNull() & ~is_comment())
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_TASKS)
        .agg(
            F.expr(f"approx_top_k_accumulate(dst, {max_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_counters})) AS (dst, estimated_citations)",
            "total_rows",
        )
        .filter(f"estimated_citations > 1.5D * total_rows / {num_counters}")
    )
