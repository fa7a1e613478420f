"""Executor-side contraction of edge blocks for `graph.connected_components`."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd

# Bounds task memory: about one million edges at Spark's default Arrow batch size.
_BATCHES_PER_BLOCK = 100


def contract_blocks(
    draw: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """For each block of edges, map every node to the leader of its component within the block.

    The leader is the node with the lowest hash, and `draw` seeds the hash function.
    """
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        edges = pd.concat(block)
        codes, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
        hash_order = np.argsort(
            pd.util.hash_array(pd.util.hash_array(nodes) + draw), kind="stable"
        )
        sources, targets = np.argsort(hash_order)[codes].reshape(2, -1)
        nodes = nodes[hash_order]
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[min_connected_nodes(sources, targets)]}
        )


def min_connected_nodes(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the minimum node ID in each node's connected component, for zero-based IDs."""
    parent = np.arange(max(sources.max(), targets.max()) + 1)
    while not np.array_equal(
        source_roots := parent[sources], target_roots := parent[targets]
    ):
        np.minimum.at(
            parent,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
