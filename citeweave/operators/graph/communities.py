"""Community detection by parallel Louvain modularity optimisation (Blondel et al., 2008).

In each sweep, all nodes simultaneously move to the neighbouring community with the highest modularity gain.
Communities are randomly ordered per sweep and nodes may only move to an earlier one, which prevents
two nodes from swapping. After a few sweeps, each community is contracted into one node of the next level.

``edges`` holds each link in both directions with a ``weight``, and ``volume`` is their total weight.
A node's ``strength`` is its weighted degree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.graph.numbering import CitationGraph, with_group_aggregates
from citeweave.operators.joins import attach_endpoints, lookup, union_all
from citeweave.operators.links import symmetrize_pairs
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_and_count,
    materialize_measured,
)

SWEEPS_PER_LEVEL = 4
MIN_LEVEL_GAIN = 0.15
# Split the largest hubs into parts of about this many edges to limit skew. Any other node has a tiny share of edges.
ARCS_PER_PART = 1000
MAX_HUBS = 10_000

_GAIN_EPSILON = 1e-9


def detect_communities(
    graph: CitationGraph, min_gain: float = MIN_LEVEL_GAIN
) -> DataFrame:
    """Return each paper's ``community``, ``community_size``, ``neighbours`` and ``inside_neighbours``.

    A community is identified by its smallest paper id. Levels are added until the relative modularity
    gain falls below ``min_gain``; gains shrink severalfold from level to level.
    """
    edges, volume = materialize_and_count(symmetrize_pairs(graph.edges).distinct())
    membership = materialize(
        _assign_communities(edges.withColumn("weight", F.lit(1)), volume, min_gain)
    )
    neighbour_counts = (
        attach_endpoints(edges, membership, key="node")
        .groupBy(F.col("src").alias("node"), F.col("src_community").alias("label"))
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if(F.col("src_community") == F.col("dst_community")).alias(
                "inside_neighbours"
            ),
        )
    )
    labeled = (
        graph.nodes.join(neighbour_counts, "node", "left")
        .withColumn("label", F.coalesce("label", "node"))
        .fillna(0)
    )
    enriched = with_group_aggregates(
        labeled, community=F.min("paper_id"), community_size=F.count("*")
    )
    return enriched.select(
        "paper_id", "community", "community_size", "neighbours", "inside_neighbours"
    )


def _assign_communities(edges: DataFrame, volume: int, min_gain: float) -> DataFrame:
    """Return the final ``node, community`` assignment for every non-isolated node."""
    if not volume:
        return edges.selectExpr("src AS node", "src AS community")
    levels = []
    state, modularity = _init_singleton_communities(edges, volume)
    while True:
        hubs = materialize(
            state.filter("parts > 1")
            .select("node", "parts")
            .orderBy(F.desc("parts"))
            .limit(MAX_HUBS)
        )
        neighbours = materialize(_build_adjacency_lists(edges, hubs))
        for sweep in range(SWEEPS_PER_LEVEL):
            next_state = materialize(
                _sweep(
                    neighbours,
                    hubs,
                    state,
                    volume,
                    seed=len(levels) * SWEEPS_PER_LEVEL + sweep,
                )
            )
            drop_scratch_tables(state)
            state = next_state
        levels.append(state.select("node", "community"))

        contracted = materialize(_merge_communities(edges, levels[-1]))
        drop_scratch_tables(edges, hubs, neighbours)
        edges, prev_modularity = contracted, modularity
        state, modularity = _init_singleton_communities(edges, volume)
        if (
            modularity - prev_modularity
            <= min_gain * max(prev_modularity, 0) + _GAIN_EPSILON
        ):
            return reduce(_compose_memberships, reversed(levels))


def _init_singleton_communities(
    edges: DataFrame, volume: int
) -> tuple[DataFrame, float]:
    """Assign each node to its own community and return the materialized state and its modularity."""
    state = edges.groupBy(
        F.col("src").alias("node"), F.col("src").alias("community")
    ).agg(
        F.expr("double(sum(weight)) AS strength"),
        F.expr("sum(if(src = dst, weight, 0)) AS inside"),
        F.expr(f"int(ceil(count(*) / {ARCS_PER_PART})) AS parts"),
    )
    modularity = F.sum(F.col("inside") / volume - (F.col("strength") / volume) ** 2)
    state, metrics = materialize_measured(state, modularity=modularity)
    return state, metrics["modularity"]


def _with_hub_split_counts(rows: DataFrame, hubs: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(hubs), "node", "left").fillna(1, ["parts"])


def _build_adjacency_lists(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Collect ``neighbours`` and edge ``weights`` per ``node``, salting hubs across several rows."""
    return (
        _with_hub_split_counts(
            edges.filter("src <> dst").withColumnRenamed("src", "node"), hubs
        )
        .selectExpr("node", "pmod(hash(dst), parts) AS part", "dst", "weight")
        .repartition("node", "part")
        .groupBy("node", "part")
        .agg(F.collect_list(F.struct("dst", "weight")).alias("arcs"))
        .selectExpr("node", "arcs.dst AS neighbours", "arcs.weight AS weights")
    )


def _sweep(
    neighbours: DataFrame, hubs: DataFrame, state: DataFrame, volume: int, seed: int
) -> DataFrame:
    """Move each node to the eligible community with the highest modularity gain.

    Every node sends its community to its neighbours. These messages are the only shuffle with a row per edge.
    """
    state = state.select("node", "community", "strength")
    community_strengths = state.groupBy("community").agg(
        F.sum("strength").alias("size")
    )
    assignments = lookup(state, community_strengths, "community").withColumnRenamed(
        "community", "target"
    )
    edge_messages = lookup(neighbours, assignments, "node").selectExpr(
        "target", "size", "inline(arrays_zip(neighbours, weights)) AS (node, weight)"
    )
    # A zero-weight self-message makes the current community a candidate and replicates a node's state to each part.
    messages = _with_hub_split_counts(
        union_all([edge_messages, assignments.withColumn("weight", F.lit(0))]), hubs
    )
    salt_expr = "explode(if(strength IS NULL, array(pmod(hash(target), parts)), sequence(0, parts - 1))) AS part"
    part_window = Window.partitionBy("node", "part")
    candidates = (
        messages.selectExpr("node", "target", "size", "weight", "strength", salt_expr)
        .repartition("node", "part")
        .groupBy("node", "part", "target", "size")
        .agg(F.sum("weight").alias("pull"), F.max("strength").alias("own_strength"))
        .withColumns(
            {
                "strength": F.max("own_strength").over(part_window),
                "home": F.max(
                    F.when(F.col("own_strength").isNotNull(), F.col("target"))
                ).over(part_window),
                "others_strength": F.expr("size - coalesce(own_strength, 0)"),
            }
        )
        .filter(f"xxhash64({seed}, target) <= xxhash64({seed}, home)")
    )
    gain = F.col("pull") - F.col("strength") * F.col("others_strength") / volume
    # A tie-breaker too small to outweigh a real gain keeps the ordering key a scalar, which aggregates fastest.
    tie_breaker = 1e-18 * F.hash(F.lit(seed), "target")
    return candidates.groupBy("node", "strength").agg(
        F.max_by("target", gain + tie_breaker).alias("community")
    )


def _merge_communities(edges: DataFrame, membership: DataFrame) -> DataFrame:
    labeled_edges = attach_endpoints(edges, membership, key="node")
    return (
        labeled_edges.groupBy("src_community", "dst_community")
        .sum("weight")
        .toDF("src", "dst", "weight")
    )


def _compose_memberships(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    return lookup(fine, coarse.toDF("community", "outer"), "community").selectExpr(
        "node", "outer AS community"
    )
