"""In-memory processing of the small subgraphs left by distributed cycle detection."""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa


def strong_components(edges: pa.Table) -> pa.Table:
    """Find the strongly connected components of ``src, dst`` edges using Kosaraju's algorithm.

    Returns ``node, label`` for every endpoint, where the label is one of the nodes in its component.
    """
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in zip(
        edges["src"].to_numpy().tolist(), edges["dst"].to_numpy().tolist()
    ):
        successors[src].append(dst)
        predecessors[dst].append(src)

    # Start the first depth-first search from a virtual root that reaches every node.
    successors[None], stack, visited, postorder = list(successors), [None], set(), []
    while stack:
        if not successors[stack[-1]]:
            postorder.append(stack.pop())
        elif (node := successors[stack[-1]].pop()) not in visited:
            visited.add(node)
            stack.append(node)

    labels = {}
    for root in reversed(postorder[:-1]):
        pending = [root]
        while pending:
            if (node := pending.pop()) not in labels:
                labels[node] = root
                pending.extend(predecessors[node])
    return pa.table({"node": list(labels), "label": list(labels.values())})
