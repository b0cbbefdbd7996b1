"""Export a saved random forest as a table of decision rules from which its scores can be reproduced."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from citeweave.operators.classifier import LinkModel, assemble

NODE_SCHEMA = "tree int, node int, feature string, threshold double, leaf_probability double, leaves array<int>"


def extract_forest_rules(model_path: str, examples: DataFrame) -> DataFrame:
    """Return one row per ``tree`` and ``node`` of a saved model, with example counts weighted by ``copies``.

    The root is node 1. An internal node ``n`` routes rows with ``feature <= threshold`` to node ``2n`` and the
    rest to ``2n + 1``. A pair's score is the mean ``leaf_probability`` of its leaves, and ``mean_score``
    averages that over the node's ``train_rows``, of which ``positive_rows`` are labelled 1.
    """
    spark = examples.sparkSession
    forest = LinkModel.load(spark, model_path).classifier
    trees = defaultdict(dict)
    for tree_id, node_data in (
        spark.read.parquet(f"{model_path}/forest/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        trees[tree_id][node_data.id] = node_data
    rows = [
        (tree_id, *node)
        for tree_id, nodes_by_id in trees.items()
        for node in _iter_tree_nodes(nodes_by_id, forest.features)
    ]
    nodes = spark.createDataFrame(rows, NODE_SCHEMA)

    predictions = forest.model.setLeafCol("leaves").transform(
        assemble(examples, forest.features)
    )
    leaf_stats = (
        predictions.withColumn("score", vector_to_array("probability")[1])
        .select(
            "label",
            "copies",
            "score",
            F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"),
        )
        .groupBy("tree", F.col("leaf").cast("int").alias("leaf"))
        .agg(
            *map(
                F.expr,
                [
                    "sum(copies) AS rows",
                    "sum(copies * label) AS linked",
                    "sum(copies * score) AS scores",
                ],
            )
        )
    )
    return (
        leaf_stats.join(nodes.withColumn("leaf", F.explode("leaves")), ["tree", "leaf"])
        .groupBy("tree", "node", "feature", "threshold")
        .agg(
            F.sum("rows").alias("train_rows"),
            F.sum("linked").alias("positive_rows"),
            F.max("leaf_probability").alias("leaf_probability"),
            (F.sum("scores") / F.sum("rows")).alias("mean_score"),
        )
    )


def _iter_tree_nodes(
    nodes_by_id: Mapping[int, Row], features: Sequence[str]
) -> Iterator[tuple]:
    """Yield each node of a tree with the leaves in its subtree. MLlib numbers both nodes and leaves in preorder."""
    heap_indices = {0: 1}
    for _, node in sorted(nodes_by_id.items()):
        if node.leftChild >= 0:
            heap_indices[node.leftChild], heap_indices[node.rightChild] = (
                2 * heap_indices[node.id],
                2 * heap_indices[node.id] + 1,
            )
    subtree_leaves = defaultdict(list)
    for leaf, heap_index in enumerate(
        heap_indices[node_id]
        for node_id in sorted(nodes_by_id)
        if nodes_by_id[node_id].leftChild < 0
    ):
        for height in range(heap_index.bit_length()):
            subtree_leaves[heap_index >> height].append(leaf)

    for node_id, node in nodes_by_id.items():
        if node.leftChild < 0:
            rule = (
                None,
                None,
                (
                    node.impurityStats[1] / sum(node.impurityStats)
                    if any(node.impurityStats)
                    else 0.0
                ),
            )
        else:
            rule = (
                features[node.split.featureIndex],
                node.split.leftCategoriesOrThreshold[0],
                None,
            )
        yield heap_indices[node_id], *rule, subtree_leaves[heap_indices[node_id]]
