"""Strongly connected components by bidirectional label propagation (Yan et al., VLDB 2014).

Each node is labelled with its minimum ancestor and descendant ids. If they match, that id identifies its
component. No cycle spans nodes with different labels, so the remaining nodes split into independent
subgraphs. Small subgraphs are batched and solved locally within tasks. Large ones are relabelled in parallel,
which takes logarithmically many passes with random node ids.

A label also implies a path, so it is kept as a shortcut edge. Shortcuts preserve the components
and let labels cross a long chain in logarithmically many steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.kernels.cycles import strong_components
from citeweave.operators.graph.numbering import (
    CitationGraph,
    with_group_aggregates,
    prepare_iterative_edges,
)
from citeweave.operators.joins import (
    attach_endpoints,
    is_broadcastable,
    lookup,
    union_all,
)
from citeweave.runtime import (
    drop_scratch_tables,
    materialize,
    materialize_and_count,
    materialize_measured,
    task_count,
)

STEPS_PER_JOB = 6
# Trimming continues while each pass removes at least this fraction of the edges.
MIN_TRIM_FRACTION = 0.2
# Subgraphs with up to this many edges are solved locally, in batches of about this size.
EDGES_PER_BUNDLE = 200_000


def citation_cycles(graph: CitationGraph) -> DataFrame:
    """Return papers in non-singleton strongly connected components, with the component's id, size and year range."""
    enriched = with_group_aggregates(
        graph.nodes.join(label_strong_components(graph.edges), "node"),
        group_id=F.min("paper_id"),
        group_size=F.count("*"),
        first_year=F.min("pub_year"),
        last_year=F.max("pub_year"),
    )
    return enriched.filter("group_size > 1").select(
        "paper_id", "group_id", "group_size", "first_year", "last_year"
    )


def label_strong_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for every node on a cycle. Other nodes are omitted or labelled as singletons."""
    results = [edges.selectExpr("src AS node", "src AS label").limit(0)]
    edges, edge_count = _trim_edges(edges)
    while edge_count:
        labels = _settled_labels(edges)
        results.append(
            labels.filter("ancestor = descendant").selectExpr(
                "node", "ancestor AS label"
            )
        )

        unresolved = labels.filter("ancestor <> descendant").selectExpr(
            "node", "xxhash64(ancestor, descendant) AS piece"
        )
        internal_edges = attach_endpoints(edges, unresolved, key="node").filter(
            "src_piece = dst_piece"
        )
        internal_edges, internal_count = materialize_and_count(
            internal_edges.selectExpr("src", "dst", "src_piece AS piece")
        )
        drop_scratch_tables(edges)
        large_subgraphs = materialize(
            internal_edges.groupBy("piece")
            .count()
            .filter(F.col("count") > EDGES_PER_BUNDLE)
        )
        results.append(
            materialize(
                _label_small_subgraphs(
                    lookup(internal_edges, large_subgraphs, "piece", "left_anti"),
                    internal_count,
                )
            )
        )
        edges, edge_count = _trim_edges(
            lookup(internal_edges, large_subgraphs, "piece", "left_semi").drop("piece")
        )
        drop_scratch_tables(internal_edges, large_subgraphs)
    return union_all(results)


def _label_small_subgraphs(edges: DataFrame, edge_count: int) -> DataFrame:
    """Return ``node, label`` for the strongly connected components of each small subgraph (``piece``)."""
    num_tasks = task_count(edges.sparkSession)
    num_batches = num_tasks * (edge_count // (EDGES_PER_BUNDLE * num_tasks) + 1)
    return (
        edges.selectExpr("src", "dst", f"int(pmod(piece, {num_batches})) AS bundle")
        .repartitionById(num_tasks, "bundle")
        .groupBy("bundle")
        .applyInArrow(strong_components, "node long, label long")
    )


def _trim_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Prune most edges that leave a source node or enter a sink, then materialize and count the rest."""
    edges, edge_count = materialize_and_count(edges)
    while edge_count:
        prev_count = edge_count
        non_source_edges = lookup(
            edges, edges.selectExpr("dst AS src").distinct(), "src", "left_semi"
        )
        candidate_edges = lookup(
            non_source_edges,
            edges.selectExpr("src AS dst").distinct(),
            "dst",
            "left_semi",
        )
        trimmed, edge_count = materialize_and_count(candidate_edges)
        drop_scratch_tables(edges)
        edges = trimmed
        if edge_count > (1 - MIN_TRIM_FRACTION) * prev_count:
            break
    return edges, edge_count


def _settled_labels(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its minimum ``ancestor`` and ``descendant``, including the node itself.

    Descendants are ancestors in the reversed graph (``mirror`` = 1), so one propagation finds both.
    Only labels that decreased in the last step (``fell``) are propagated.
    """
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    labels = materialize(
        nodes.selectExpr(
            "explode(array(0, 1)) AS mirror", "node", "node AS label", "true AS fell"
        )
    )
    paths = edges.select("src", "dst")
    while True:
        stale_tables = (labels, paths)
        # The initial shortcuts are self-loops, which let each node retain its label.
        shortcuts = labels.selectExpr(
            "if(mirror = 0, label, node) AS src", "if(mirror = 0, node, label) AS dst"
        )
        paths = materialize(paths.union(shortcuts).distinct())

        propagated = _propagate_labels(labels.filter("fell"), paths)
        messages = propagated.unionByName(labels.withColumn("fell", F.lit(False)))
        labels, metrics = materialize_measured(
            _select_min_labels(messages, "node", "fell"), falling=F.count_if("fell")
        )
        drop_scratch_tables(*stale_tables)
        if not metrics["falling"]:
            pivoted = labels.groupBy("node").pivot("mirror", [0, 1]).min("label")
            return materialize(pivoted.toDF("node", "ancestor", "descendant"))


def _propagate_labels(labels: DataFrame, paths: DataFrame) -> DataFrame:
    """Propagate ``labels`` for ``STEPS_PER_JOB`` steps, processing only the nodes they reach."""
    edges = prepare_iterative_edges(
        paths.selectExpr(
            "stack(2, 0, src, dst, 1, dst, src) AS (mirror, node, receiver)"
        )
    )
    for _ in range(STEPS_PER_JOB):
        # A shuffle hash join built on the small label table avoids re-sorting all edges at each step.
        senders = labels if is_broadcastable(edges) else labels.hint("shuffle_hash")
        messages = lookup(senders, edges, ["node", "mirror"]).filter(
            "fell OR receiver = node"
        )
        labels = _select_min_labels(messages, "receiver", "receiver <> node")
    return labels


def _select_min_labels(messages: DataFrame, node: str, is_new: str) -> DataFrame:
    """Select each node's minimum ``label``, setting ``fell`` if it appears only in new messages."""
    return messages.groupBy("mirror", F.expr(f"{node} AS node")).agg(
        F.expr("min(label) AS label"),
        F.expr(f"NOT min(label) <=> min(if({is_new}, NULL, label)) AS fell"),
    )
