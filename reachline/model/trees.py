"""Vectorized batch inference for a random forest. Runs inside Spark tasks.

Features are binned by the forest's split thresholds, and the binned rows are deduplicated before traversal. The whole
batch traverses one tree at a time to keep that tree in the CPU cache. A forest is a mapping of sorted ``thresholds``
per feature and ``trees``, each a ``descent.build_routing_table`` result with a ``probability`` per node.
"""

from collections.abc import Iterator, Mapping

import numpy as np

from reachline.model import descent

ForestArrays = Mapping[str, list]


def _internal_nodes_by_level(children: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the internal nodes at each level, starting from the root."""
    level = np.zeros(1, np.intp)
    while len(internal_nodes := level[children[level, 0] != level]):
        yield internal_nodes
        level = children[internal_nodes].ravel()


def build_forest_arrays(nodes: Mapping[str, np.ndarray]) -> ForestArrays:
    """Build the forest arrays from node table columns, which must be sorted by tree and node."""
    is_split = nodes["left_node"] >= 0
    children = np.column_stack(
        [
            np.where(is_split, nodes[side], nodes["node"])
            for side in ("left_node", "right_node")
        ]
    )
    feature = np.where(is_split, nodes["feature_no"], 0)
    last_bin = np.zeros(len(children), np.intp)
    thresholds = []
    for feature_no in range(feature.max(initial=0) + 1):
        uses_feature = is_split & (feature == feature_no)
        feature_thresholds, last_bin[uses_feature] = np.unique(
            nodes["threshold"][uses_feature], return_inverse=True
        )
        thresholds.append(feature_thresholds)

    def build_tree(span: slice) -> descent.RoutingTable:
        depth = sum(1 for _ in _internal_nodes_by_level(children[span]))
        routing = descent.build_routing_table(
            feature[span], last_bin[span], children[span], depth
        )
        return routing | {"probability": nodes["probability"][span]}

    roots = np.flatnonzero(nodes["node"] == 0)
    return {
        "thresholds": thresholds,
        "trees": [build_tree(span) for span in map(slice, roots, [*roots[1:], None])],
    }


def _bin_and_deduplicate(
    forest: ForestArrays, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique binned rows and their inverse indices. NaN exceeds no threshold, so it maps to bin 0."""
    columns = [
        np.searchsorted(edges, values) * ~np.isnan(values)
        for edges, values in zip(forest["thresholds"], rows.T)
    ]
    bins = np.column_stack(columns).astype(
        np.min_scalar_type(max(map(len, forest["thresholds"]))), order="C"
    )
    row_bytes = bins.view(np.dtype((np.void, bins.itemsize * bins.shape[1]))).ravel()
    _, unique_idx, inverse_idx = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return bins[unique_idx], inverse_idx


def _iter_leaf_indices(
    forest: ForestArrays, bins: np.ndarray
) -> Iterator[tuple[descent.RoutingTable, np.ndarray]]:
    """Yield each tree with the leaf index for every row."""
    rows = descent.BinnedRows(bins)
    row_idx = np.arange(len(bins))
    return ((tree, descent.reached(tree, rows, row_idx)) for tree in forest["trees"])


def predict_probabilities(forest: ForestArrays, rows: np.ndarray) -> np.ndarray:
    """Return each row's positive-class leaf probability, averaged over all trees."""
    unique_rows, inverse_idx = _bin_and_deduplicate(forest, rows)
    total = np.zeros(len(unique_rows))
    for tree, leaves in _iter_leaf_indices(forest, unique_rows):
        total += tree["probability"].take(leaves)
    return total[inverse_idx] / len(forest["trees"])


def contributions(forest: ForestArrays, rows: np.ndarray) -> np.ndarray:
    """Return each feature's contribution to each row's probability, averaged over all trees."""
    unique_rows, inverse_idx = _bin_and_deduplicate(forest, rows)
    total = np.zeros((len(unique_rows), rows.shape[1]))
    for tree, leaves in _iter_leaf_indices(forest, unique_rows):
        total += _node_contributions(tree, rows.shape[1]).take(leaves, axis=0)
    return total[inverse_idx] / len(forest["trees"])


def _node_contributions(tree: descent.RoutingTable, n_features: int) -> np.ndarray:
    """Return the cumulative change in probability per feature along the path from the root to each node."""
    children = tree["children"].reshape(-1, 2) >> 1
    probability = tree["probability"]
    path_contributions = np.zeros((len(children), n_features))
    for internal_nodes in _internal_nodes_by_level(children):
        parents = internal_nodes.repeat(2)
        nodes = children[internal_nodes].ravel()
        path_contributions[nodes] = path_contributions[parents]
        path_contributions[nodes, tree["feature"][2 * parents]] += (
            probability[nodes] - probability[parents]
        )
    return path_contributions
