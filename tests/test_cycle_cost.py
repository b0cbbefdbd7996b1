"""Tests that strongly connected components of small subgraphs are found without extra distributed passes."""

from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from citeweave.kernels.cycles import strong_components
from citeweave.operators.graph import cycles


@pytest.mark.parametrize("seed", range(20))
def test_nodes_share_label_iff_mutually_reachable(seed):
    rng = random.Random(seed)
    src, dst = (rng.choices(range(30), k=20 + 2 * seed) for _ in range(2))
    reachable = np.eye(30, dtype=bool)
    reachable[src, dst] = True
    reachable = np.linalg.matrix_power(reachable, 30)
    nodes, labels = (
        column.to_numpy()
        for column in strong_components(pa.table({"src": src, "dst": dst})).columns
    )
    assert sorted(nodes) == sorted({*src, *dst})
    assert (
        (labels[:, None] == labels) == (reachable & reachable.T)[np.ix_(nodes, nodes)]
    ).all()


@pytest.mark.parametrize(
    ("edges_per_bundle", "passes"), [(cycles.EDGES_PER_BUNDLE, 1), (5, 3)]
)
def test_only_large_subgraphs_are_relabeled(
    spark, monkeypatch, edges_per_bundle, passes
):
    # A chain of two-node cycles. Each pass resolves one cycle and leaves one subgraph, with 11, then 8, then 5 edges.
    cycle_starts = [0, 4, 8, 6, 2]
    links = [
        *pairwise(cycle_starts),
        *(
            link
            for start in cycle_starts
            for link in [(start, start + 1), (start + 1, start)]
        ),
    ]
    original_labeler = cycles._settled_labels
    calls = []
    monkeypatch.setattr(cycles, "EDGES_PER_BUNDLE", edges_per_bundle)
    monkeypatch.setattr(
        cycles,
        "_settled_labels",
        lambda edges: calls.append(edges) or original_labeler(edges),
    )
    node_labels = cycles.label_strong_components(
        spark.createDataFrame(links, "src long, dst long")
    ).collect()
    assert sorted((node, label // 2) for node, label in node_labels) == [
        (node, node // 2) for node in range(10)
    ]
    assert len({label for _, label in node_labels}) == len(cycle_starts)
    assert len(calls) == passes
