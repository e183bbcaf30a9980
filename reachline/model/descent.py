"""Batch traversal of a single decision tree, during training or inference. Runs inside Spark tasks.

A row has one bin per feature and goes right if the split feature's bin exceeds the node's ``last_bin``. The upper
levels have few nodes, so each node tests all rows at once using bitsets. Only the lower levels use per-row lookups.

All indices are in range, so ``take`` uses ``mode="wrap"`` to skip the slower bounds check.
"""

from collections.abc import Mapping

import numpy as np

RoutingTable = Mapping[str, np.ndarray]

# Bitset work doubles with each level, so per-row lookups are cheaper beyond this depth.
# A row's branch bits for these levels fit in one byte.
_UPPER_LEVELS = 7


class BinnedRows:
    """A batch of ``bins`` indexed by row and feature, with a bitset of the rows above each bin."""

    def __init__(self, bins: np.ndarray):
        self.width = bins.shape[1]
        self.bins = bins.ravel()
        self._highest = bins.max(axis=0, initial=0).astype(np.intp)
        self._first_sets = np.cumsum(self._highest + 1) - self._highest - 1
        columns = np.ascontiguousarray(np.pad(bins.T, [(0, 0), (0, -len(bins) % 64)]))
        masks = (
            col > np.arange(max_bin + 1, dtype=col.dtype)[:, None]
            for col, max_bin in zip(columns, self._highest)
        )
        self._sets = np.concatenate([np.packbits(mask, axis=1) for mask in masks]).view(
            np.uint64
        )

    def above(self, features: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """For each (feature, bin) pair, return the bitset of rows above that bin, packed into 64-bit words."""
        return self._sets.take(
            self._first_sets[features] + np.minimum(bins, self._highest[features]),
            axis=0,
        )


def build_routing_table(
    feature: np.ndarray, last_bin: np.ndarray, children: np.ndarray, depth: int
) -> RoutingTable:
    """Build the routing table for ``reached`` from per-node arrays. Both ``children`` of a leaf point to the leaf."""
    levels = [np.zeros(1, np.intp)]
    for _ in range(min(depth, _UPPER_LEVELS)):
        levels.append(children[levels[-1]].T.ravel())
    # Prepend one padding entry so that the level with n nodes starts at index n.
    upper_nodes = np.concatenate([levels[0], *levels[:-1]])
    # Node IDs are doubled in the lower levels, so adding the branch bit gives the index into the children array.
    return {
        "upper_feature": feature[upper_nodes].astype(np.intp),
        "upper_last_bin": last_bin[upper_nodes].astype(np.intp),
        "middle": 2 * levels[-1].astype(np.intp),
        "n_lower_levels": np.array(depth + 1 - len(levels)),
        "feature": feature.astype(np.intp).repeat(2),
        "last_bin": last_bin.astype(np.min_scalar_type(last_bin.max())).repeat(2),
        "children": 2 * children.astype(np.intp).ravel(),
    }


def reached(tree: RoutingTable, rows: BinnedRows, chosen: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row index in ``chosen``."""
    nodes = tree["middle"].take(
        _upper_level_branch_bits(tree, rows).take(chosen, mode="wrap"), mode="wrap"
    )
    row_offsets = chosen * rows.width
    for _ in range(tree["n_lower_levels"]):
        flat_idx = tree["feature"].take(nodes, mode="wrap")
        flat_idx += row_offsets
        nodes += rows.bins.take(flat_idx, mode="wrap") > tree["last_bin"].take(
            nodes, mode="wrap"
        )
        nodes = tree["children"].take(nodes, mode="wrap")
    nodes >>= 1
    return nodes


def _upper_level_branch_bits(tree: RoutingTable, rows: BinnedRows) -> np.ndarray:
    """Return one byte per row, with bit ``n`` set if the row goes right at level ``n``."""
    node_bitsets = rows.above(tree["upper_feature"], tree["upper_last_bin"])
    node_bitsets[0] = ~np.uint64(0)
    branch_bitsets = np.empty(
        (len(node_bitsets).bit_length() - 1, node_bitsets.shape[1]), np.uint64
    )
    for level, goes_right in enumerate(branch_bitsets):
        left = node_bitsets[: 1 << level]
        right = node_bitsets[1 << level : 2 << level]
        right &= left
        left ^= right
        np.bitwise_or.reduce(right, out=goes_right)
    bits = np.unpackbits(branch_bitsets.view(np.uint8), axis=1).view(np.uint64)
    bits <<= np.arange(len(bits), dtype=np.uint64)[:, None]
    return np.bitwise_or.reduce(bits).view(np.uint8)
