"""A forest of BK-trees over 64-bit fingerprints, built and searched one level at a time.

Each edge is labelled with the Hamming distance between parent and child, and a node has at most
one child per distance. By the triangle inequality, a probe at distance ``d`` from a node only needs
to follow edges labelled ``d - radius`` to ``d + radius`` (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import ranges

_DISTANCES = 65
# Approximate limit on the (probe, node) pairs held in memory per search step.
_MAX_FRONTIER = 1 << 20


def build_trees(tree_ids: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Return each node's parent index, or -1 for a root. Nodes must be sorted by ``tree_ids``."""
    parents = np.searchsorted(tree_ids, tree_ids)
    is_root = parents == np.arange(len(tree_ids))
    pending = np.flatnonzero(~is_root)
    while len(pending):
        edges = _encode_edges(fingerprints, parents, pending)
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        edge_children = pending[first_indices][edge_indices]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    parents[is_root] = -1
    return parents


def search_trees(
    tree_ids: np.ndarray,
    fingerprints: np.ndarray,
    parents: np.ndarray,
    probe_tree_ids: np.ndarray,
    probes: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each probe's tree, yielding batches of ``(probe, node)`` indices within ``radius``."""
    children = np.flatnonzero(parents >= 0)
    children = children[np.argsort(_encode_edges(fingerprints, parents, children))]
    edges = _encode_edges(fingerprints, parents, children)
    roots = np.searchsorted(tree_ids, probe_tree_ids)
    tree_sizes = np.searchsorted(tree_ids, probe_tree_ids, "right") - roots
    active_probes = np.flatnonzero(tree_sizes)
    batch_size = max(_MAX_FRONTIER // tree_sizes.max(initial=1), 1)
    for start in range(0, len(active_probes), batch_size):
        probe = active_probes[start : start + batch_size]
        node = roots[probe]
        while len(probe):
            distance = np.bitwise_count(probes[probe] ^ fingerprints[node]).astype(
                np.int64
            )
            yield probe[distance <= radius], node[distance <= radius]
            low = np.searchsorted(
                edges, node * _DISTANCES + np.maximum(distance - radius, 0)
            )
            high = np.searchsorted(
                edges, node * _DISTANCES + np.minimum(distance + radius, 64) + 1
            )
            probe = np.repeat(probe, high - low)
            node = children[ranges(low, high - low)]


def _encode_edges(
    fingerprints: np.ndarray, parents: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Encode each node's incoming edge as an integer that sorts by parent, then by distance."""
    parent_nodes = parents[nodes]
    return parent_nodes * _DISTANCES + np.bitwise_count(
        fingerprints[nodes] ^ fingerprints[parent_nodes]
    )
