"""Tests for scoring with fitted trees, using a forest small enough to verify by hand."""

import numpy as np
import pytest

from reachline.model import descent, trees

COLUMNS = ("node", "feature_no", "threshold", "left_node", "right_node", "probability")
NODES = [
    (0, 1, 2.5, 1, 2, 0.5),
    (1, -1, 0.0, -1, -1, 0.2),
    (2, 0, -1.0, 3, 4, 0.7),
    (3, -1, 0.0, -1, -1, 0.6),
    (4, -1, 0.0, -1, -1, 1.0),
    (0, -1, 0.0, -1, -1, 0.4),
]


@pytest.fixture
def forest():
    return trees.build_forest_arrays(dict(zip(COLUMNS, map(np.array, zip(*NODES)))))


def test_right_branch_is_taken_only_above_threshold(forest):
    features = np.array([[0, 2.5, 9], [0, np.nan, 9], [-1, 2.6, 9], [-0.9, np.inf, 9]])
    np.testing.assert_allclose(
        trees.predict_probabilities(forest, features), [0.3, 0.3, 0.5, 0.7]
    )
    expected_contributions = [
        [0, -0.15, 0],
        [0, -0.15, 0],
        [-0.05, 0.1, 0],
        [0.15, 0.1, 0],
    ]
    np.testing.assert_allclose(
        trees.contributions(forest, features), expected_contributions
    )


def test_rows_in_same_threshold_bins_share_one_traversal(forest, monkeypatch):
    original_reached = descent.reached
    traversed_row_counts = []

    def spy_reached(tree, features, row_indices):
        traversed_row_counts.append(len(row_indices))
        return original_reached(tree, features, row_indices)

    monkeypatch.setattr(descent, "reached", spy_reached)
    assert (
        len(
            trees.predict_probabilities(
                forest, np.random.default_rng(1).uniform(-5, 5, (1000, 3))
            )
        )
        == 1000
    )
    assert traversed_row_counts == [4, 4]
