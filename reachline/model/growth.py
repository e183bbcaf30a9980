"""Level-wise, histogram-based decision tree training. Runs inside Spark tasks.

A tree is a mapping of per-node arrays in breadth-first order: the split ``feature``, the ``last_bin`` routed to the
``left`` child, and the bootstrap sample ``counts`` by label. The right child is at ``left + 1``, and a leaf points to
itself. ``open`` lists the nodes eligible for the next split, all of which are at the tree's current ``depth``.
"""

from collections.abc import Iterable, Mapping

import numpy as np

from reachline.model import descent

Tree = Mapping[str, np.ndarray]

_LEAF_BIN_SENTINEL = np.iinfo(np.int32).max
_POISSON_TABLE_MAX_MEAN = 16

# Gini gains below this threshold are treated as floating-point error.
_MIN_GAIN = 1e-12


def init_tree() -> Tree:
    """Create a tree with a single open root node."""
    return _make_leaves(0, np.zeros((1, 2), np.int64)) | {
        "open": np.zeros(1, np.int32),
        "depth": np.array(0),
    }


def _make_leaves(start_id: int, counts: np.ndarray) -> dict[str, np.ndarray]:
    node_ids = np.arange(start_id, start_id + len(counts), dtype=np.int32)
    last_bins = np.full_like(node_ids, _LEAF_BIN_SENTINEL)
    return {
        "feature": np.zeros_like(node_ids),
        "last_bin": last_bins,
        "left": node_ids,
        "counts": counts,
    }


def sample_candidate_features(
    tree: Tree, seed: tuple[int, int], n_features: int, n_candidates: int
) -> np.ndarray:
    """Sample candidate split features for each open node. Seeded so that every task gets the same sample."""
    rng = np.random.default_rng([*seed, 0, len(tree["left"])])
    return rng.random((len(tree["open"]), n_features)).argsort(axis=1)[:, :n_candidates]


def build_poisson_table() -> np.ndarray:
    """Precompute 65,536 evenly spaced Poisson quantiles per small mean. Lookups are much faster than direct sampling."""
    means = np.arange(_POISSON_TABLE_MAX_MEAN + 1)[:, None]
    k = np.arange(1, 128)
    pmf = np.hstack([np.exp(-means), means / k]).cumprod(axis=1)
    widths = np.diff(np.rint(pmf.cumsum(axis=1) * (1 << 16)).astype(int), prepend=0)
    return np.stack(
        [
            np.repeat(np.arange(len(repeats), dtype=np.uint8), repeats)
            for repeats in widths
        ]
    )


class RowBlock:
    """A block of deduplicated ``rows`` (feature bins, then the label) with their occurrence counts in ``copies``."""

    def __init__(
        self,
        block_id: int,
        rows: np.ndarray,
        copies: np.ndarray,
        poisson_table: np.ndarray,
    ):
        self.rows = descent.BinnedRows(rows[:, :-1])
        self.labels = rows[:, -1].astype(np.uint8)
        self._number = block_id
        self._table = poisson_table.ravel()
        self._table_rows = (np.minimum(copies, _POISSON_TABLE_MAX_MEAN) << 16).astype(
            np.int32
        )
        self._frequent = np.flatnonzero(copies > _POISSON_TABLE_MAX_MEAN)
        self._frequent_copies = copies[self._frequent]

    def bootstrap(self, seed: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and counts of a tree's Poisson bootstrap sample.

        Each occurrence is sampled Poisson(1) times, so a row that occurs ``n`` times is sampled Poisson(n) times.
        """
        rng = np.random.default_rng([*seed, 1, self._number])
        n_rows = len(self._table_rows)
        quantiles = rng.bit_generator.random_raw(n_rows // 4 + 1).view(np.uint16)[
            :n_rows
        ]
        sample_counts = self._table.take(
            self._table_rows + quantiles, mode="wrap"
        ).astype(np.int64)
        sample_counts[self._frequent] = rng.poisson(self._frequent_copies)
        [sample_idx] = (sample_counts > 0).nonzero()
        return sample_idx, sample_counts.take(sample_idx, mode="wrap")


def build_histogram(
    tree: Tree,
    seed: tuple[int, int],
    features: np.ndarray,
    n_bins: int,
    blocks: Iterable[RowBlock],
) -> np.ndarray:
    """Count a tree's bootstrap samples from ``blocks`` by open node, candidate feature, bin and label."""
    (n_open, n_candidates), left = features.shape, tree["left"]
    # Rows that reach a closed leaf are counted in an extra slot, which is dropped from the result.
    histogram = np.zeros((n_candidates, (n_open + 1) * 2 * n_bins), np.int64)
    node_slots = np.full(len(left), n_open)
    node_slots[tree["open"]] = np.arange(n_open)
    candidate_features = features.take(node_slots, axis=0, mode="clip").T.copy()
    node_offsets = 2 * node_slots
    children = np.column_stack([left, left + (left != np.arange(len(left)))])
    routing = descent.build_routing_table(
        tree["feature"],
        np.minimum(tree["last_bin"], n_bins),
        children,
        int(tree["depth"]),
    )
    for block in blocks:
        sample_idx, sample_counts = block.bootstrap(seed)
        row_offsets = sample_idx * block.rows.width
        node_ids = descent.reached(routing, block.rows, sample_idx)
        hist_offsets = node_offsets.take(node_ids, mode="wrap")
        hist_offsets += block.labels.take(sample_idx, mode="wrap")
        hist_offsets *= n_bins
        for feature_hist, feature_by_node in zip(histogram, candidate_features):
            idx = feature_by_node.take(node_ids, mode="wrap")
            idx += row_offsets
            np.add.at(
                feature_hist,
                np.add(hist_offsets, block.rows.bins.take(idx, mode="wrap"), out=idx),
                sample_counts,
            )
    return (
        histogram.reshape(n_candidates, -1, 2, n_bins)[:, :-1]
        .transpose(1, 0, 3, 2)
        .ravel()
    )


def weighted_gini(weighted_counts: np.ndarray) -> np.ndarray:
    """Compute Gini impurity times total weight. The last axis holds the weighted counts of the two labels."""
    negative = weighted_counts[..., 0]
    positive = weighted_counts[..., 1]
    return (
        2 * negative * positive / np.maximum(negative + positive, np.finfo(float).tiny)
    )


def find_best_splits(
    histogram: np.ndarray, features: np.ndarray, weights: np.ndarray, min_leaf_rows: int
) -> dict:
    """Return each open node's highest-gain split and child label counts. ``feature`` is -1 if no split qualifies."""
    left = histogram.reshape(*features.shape, -1, 2).cumsum(axis=2)
    n_bins = left.shape[2]
    left = left.reshape(len(features), -1, 2)
    parent = left[:, -1:]
    right = parent - left
    gain = (
        weighted_gini(parent * weights)
        - weighted_gini(left * weights)
        - weighted_gini(right * weights)
    )
    gain[
        np.minimum(left[..., 0] + left[..., 1], right[..., 0] + right[..., 1])
        < min_leaf_rows
    ] = 0
    nodes = np.arange(len(features))
    best = gain.argmax(axis=1)
    is_split = gain[nodes, best] > _MIN_GAIN * (parent[:, 0] * weights).sum(axis=1)
    child_counts = {"left": left[nodes, best], "right": right[nodes, best]}
    counts = {
        f"{side}_{label}": values[:, label]
        for side, values in child_counts.items()
        for label in (0, 1)
    }
    return {
        "feature": np.where(is_split, features[nodes, best // n_bins], -1),
        "last_bin": best % n_bins,
        **counts,
    }


def apply_splits(
    tree: Tree, splits: Mapping[str, np.ndarray], min_split_rows: int
) -> Tree:
    """Grow the tree one level using ``find_best_splits`` output. New nodes with both labels and enough rows are open."""
    child_counts = np.column_stack(
        [splits[f"{side}_{label}"] for side in ("left", "right") for label in (0, 1)]
    )
    is_split = splits["feature"] >= 0
    leaves = _make_leaves(len(tree["left"]), child_counts[is_split].reshape(-1, 2))
    new_tree = {name: np.concatenate([tree[name], leaves[name]]) for name in leaves}
    parents = tree["open"][is_split]
    new_tree["counts"][tree["open"]] = child_counts[:, :2] + child_counts[:, 2:]
    new_tree["feature"][parents] = splits["feature"][is_split]
    new_tree["last_bin"][parents] = splits["last_bin"][is_split]
    new_tree["left"][parents] = leaves["left"][::2]
    is_open = leaves["counts"].all(axis=1) & (
        leaves["counts"].sum(axis=1) >= min_split_rows
    )
    return new_tree | {"open": leaves["left"][is_open], "depth": tree["depth"] + 1}


def truncate_tree(tree: Tree, depth: int) -> Tree:
    """Truncate a tree to ``depth``. The result matches a tree trained with that maximum depth."""
    node_ids, n_retained = np.arange(len(tree["left"]), dtype=np.int32), 1
    for _ in range(depth):
        n_retained = 1 + 2 * np.count_nonzero(
            tree["left"][:n_retained] != node_ids[:n_retained]
        )
    truncated = tree | {
        "left": np.where(tree["left"] < n_retained, tree["left"], node_ids)
    }
    return {
        name: truncated[name][:n_retained]
        for name in ("feature", "last_bin", "left", "counts")
    }


def to_node_columns(
    tree: Tree, bin_edges: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert a trained tree to node table columns. Sibling leaves with the same prediction are merged, as in MLlib."""
    weighted_counts = tree["counts"] * weights
    left = tree["left"]
    is_leaf = left == np.arange(len(left))
    keep_mask = np.ones(len(left), bool)
    right = left + ~is_leaf
    predicted = weighted_counts.argmax(axis=1)
    while (
        merge_mask := ~is_leaf
        & is_leaf[left]
        & is_leaf[right]
        & (predicted[left] == predicted[right])
    ).any():
        keep_mask[left[merge_mask]] = keep_mask[right[merge_mask]] = False
        is_leaf = is_leaf | merge_mask
    node_ids = np.cumsum(keep_mask, dtype=np.int32) - 1
    impurity = weighted_gini(weighted_counts)
    columns = {
        "node": node_ids,
        "feature_no": np.where(is_leaf, -1, tree["feature"]),
        "threshold": np.where(
            is_leaf,
            0,
            bin_edges[tree["feature"], np.where(is_leaf, 0, tree["last_bin"])],
        ),
        "left_node": np.where(is_leaf, -1, node_ids[left]),
        "right_node": np.where(is_leaf, -1, node_ids[right]),
        "probability": weighted_counts[:, 1]
        / np.maximum(weighted_counts.sum(axis=1), np.finfo(float).tiny),
        "gini_decrease": np.where(
            is_leaf, 0, impurity - impurity[left] - impurity[right]
        ),
    }
    return {name: column[keep_mask] for name, column in columns.items()}
