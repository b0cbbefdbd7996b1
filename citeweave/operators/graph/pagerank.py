"""PageRank with a proven bound on every score's relative error.

Dangling nodes (papers that cite nothing) distribute their score uniformly, which only rescales the solution.
Every paper therefore starts with mass 1, mass is propagated along the edges and damped, and the scores are the
normalised sums of accumulated mass (``seen``). Ignoring a residual of at most ``x`` per paper causes a relative
error of at most ``x`` in any sum. This gives the convergence criterion and lets converged nodes be pruned early.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.columns import total
from citeweave.operators.graph.numbering import CitationGraph, prepare_iterative_edges
from citeweave.operators.joins import lookup, union_all
from citeweave.runtime import drop_scratch_tables, materialize, materialize_measured

DAMPING = 0.85
TOLERANCE = 9.9e-4
# A multiple of the most common cycle lengths, so mass on those cycles returns to its starting node after each job.
STEPS_PER_JOB = 6
# Fractions of the tolerance budgeted for pruning error and for truncation error in either direction.
DROPPED_SHARE, STOPPING_SHARE = 0.1, 0.45


def pagerank(
    graph: CitationGraph, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each paper's PageRank ``score`` with a relative error of at most ``tolerance``."""
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("PageRank needs a damping in [0, 1) and a positive tolerance.")
    weighted_edges = materialize(
        lookup(graph.edges, graph.edges.groupBy("src").count(), "src").select(
            F.col("src").alias("node"), "dst", (damping / F.col("count")).alias("share")
        )
    )
    contributions = _compute_rank_contributions(
        graph.nodes, weighted_edges, damping, tolerance
    )
    raw_scores, metrics = materialize_measured(
        union_all(contributions).groupBy("node").agg(F.sum("seen").alias("seen")),
        total=total("seen"),
    )
    drop_scratch_tables(weighted_edges, *contributions)
    return graph.nodes.join(raw_scores, "node").select(
        "paper_id", (F.col("seen") / metrics["total"]).alias("score")
    )


def _compute_rank_contributions(
    nodes: DataFrame, weighted_edges: DataFrame, damping: float, tolerance: float
) -> list[DataFrame]:
    """Return ``node, seen`` DataFrames that sum to the unnormalised scores.

    Eventually mass only circulates in closed cycles, and each job repeats the previous one scaled by a fixed
    ``decay``. Once this holds within tolerance, the remaining jobs are extrapolated as a geometric series.
    """
    decay = damping**STEPS_PER_JOB
    extrapolation_error = F.abs(F.col("held") - decay * F.col("held_before")) / (
        1 - decay
    )
    contributions = [nodes.selectExpr("node", "1D AS seen", "1D AS held")]
    active_nodes = contributions[0]
    for iteration in count(1):
        active_edges = materialize(_build_active_edges(active_nodes, weighted_edges))
        contribution, error_bounds = materialize_measured(
            _propagate_mass(active_nodes, active_edges),
            if_stopped=F.max("held"),
            if_summed=F.max(extrapolation_error),
        )
        drop_scratch_tables(active_edges)
        contributions.append(contribution)
        if (error_bounds["if_stopped"] or 0) <= STOPPING_SHARE * tolerance:
            break
        if error_bounds["if_summed"] <= STOPPING_SHARE * tolerance:
            contributions.append(
                contribution.withColumn("seen", F.col("seen") * decay / (1 - decay))
            )
            break

        # Across all iterations, these thresholds sum to the pruning budget, DROPPED_SHARE * tolerance.
        prune_threshold = DROPPED_SHARE * tolerance / (iteration * (iteration + 1))
        active_nodes = contribution.filter(F.greatest("seen", "held") > prune_threshold)
    return contributions


def _build_active_edges(
    active_nodes: DataFrame, weighted_edges: DataFrame
) -> DataFrame:
    """Return the outgoing edges of the active nodes, plus a self-loop for each active or destination node.

    Mass that reaches an inactive node is retained by its self-loop until the next job.
    """
    out_edges = lookup(weighted_edges, active_nodes.select("node"), "node", "left_semi")
    self_loops = (
        active_nodes.selectExpr("node", "0D AS share")
        .union(out_edges.selectExpr("dst", "1D"))
        .groupBy("node")
        .agg(F.col("node").alias("dst"), F.min("share").alias("share"))
    )
    return out_edges.unionByName(self_loops)


def _propagate_mass(active_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate mass for ``STEPS_PER_JOB`` steps.

    Return each node's initial residual (``held_before``), accumulated mass (``seen``) and final residual (``held``).
    Self-loops carry each node's state forward, so each step reads the state only once.
    """
    state = active_nodes.selectExpr("node", "held AS held_before", "0D AS seen", "held")
    edges = prepare_iterative_edges(edges)
    agg_exprs = [
        F.expr("sum(if(node = dst, held_before, 0)) AS held_before"),
        F.expr("sum(if(node = dst, seen, share * held)) AS seen"),
        F.expr("sum(share * held) AS held"),
    ]
    for _ in range(STEPS_PER_JOB):
        messages = lookup(state, edges, "node").filter("node = dst OR held > 0")
        state = messages.groupBy(F.expr("dst AS node")).agg(*agg_exprs)
    return state
