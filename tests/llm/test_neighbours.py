import math

import numpy as np
import pytest

from reachline.llm.neighbours import (
    VantagePointTree,
    find_nearest_neighbours,
    compute_recall,
)
from reachline.llm.queries import embedding_neighbours
from reachline.session import create_small_df
from tests.llm.support import with_extra_columns
from tests.support import executed_plan, collect_sorted_tuples


def make_embeddings_df(spark, rows):
    return create_small_df(spark, "vec_id bigint, embedding array<double>", rows)


def brute_force(vectors: dict, query_ids, k: int) -> list[tuple]:
    result = []
    for query_id in query_ids:
        candidate_ids = (
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        )
        scored = sorted(
            (
                -float(np.cumsum(np.multiply(vectors[query_id], vectors[vec_id]))[-1]),
                vec_id,
            )
            for vec_id in candidate_ids
        )
        result += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return result


def test_relaxation_one_is_exact_across_shards_blocks_norms_and_ties(spark):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(2400, 4)) * rng.lognormal(size=(2400, 1))
    points[::3] = points[0] * 20
    points[1::7] = rng.integers(-9, 10, (len(points[1::7]), 4)) * 2 + 1
    vectors = dict(enumerate(points.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        7,
        relaxation=1,
        shard_rows=1300,
        block_rows=20,
    )
    assert collect_sorted_tuples(result_df) == brute_force(
        vectors, range(0, 2400, 50), 7
    )


@pytest.mark.parametrize("lengths", ["log-normal", "one long"])
def test_query_is_exact_when_vector_norms_differ(spark, tmp_path, lengths):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(4000, 64))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    if lengths == "log-normal":
        points *= rng.lognormal(size=(4000, 1))
    else:
        points[1] *= 10
    vectors = dict(enumerate(points.tolist()))
    make_embeddings_df(spark, vectors.items()).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = embedding_neighbours(spark, str(tmp_path)).filter("query_id % 200 = 0")
    expected = brute_force(vectors, range(0, 4000, 200), 20)
    assert (
        compute_recall(
            result_df,
            create_small_df(
                spark,
                "query_id bigint, rank int, vec_id bigint, score double",
                expected,
            ),
        )
        == 1
    )
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("width", [3, 12, 64])
def test_relaxation_three_reaches_90_percent_recall_on_unit_vectors(spark, width):
    points = np.random.default_rng(width).normal(size=(6000, width))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-points[::100] @ points.T, axis=1)[:, 1:21].tolist()
    expected_pairs = [
        (100 * i, vec_id)
        for i, vec_ids in enumerate(exact_neighbours)
        for vec_id in vec_ids
    ]
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), relaxation=3
    )
    assert (
        compute_recall(
            result_df,
            create_small_df(spark, "query_id bigint, vec_id bigint", expected_pairs),
        )
        >= 0.9
    )


def test_pruning_and_relaxation_reduce_comparisons():
    points = np.random.default_rng(6).normal(size=(5000, 5))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    comparison_counts = []
    for relaxation in (1, 3):
        tree = VantagePointTree(points, leaf_size=16)
        tree.search(points[:100], 5, relaxation)
        comparison_counts.append(tree.n_compared)
    assert comparison_counts[1] < comparison_counts[0] < 100 * 5000 / 5


def test_vectors_are_shuffled_once_regardless_of_query_block_count(spark):
    embeddings_df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(8).normal(size=(200, 3)).tolist())
    )
    plan = executed_plan(
        find_nearest_neighbours(
            embeddings_df, embeddings_df, shard_rows=100, block_rows=10
        )
    )
    assert plan.count("Generate explode") == 1


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 2.0],
        3: [1e30, 1e-30],
        4: [1.0, 1.0, 1.0],
        5: [2.0] * 3,
        6: [1.0] * 20_000,
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [5.0, 5.0]),
    ]
    embeddings_df = with_extra_columns(
        make_embeddings_df(spark, rows), "score", "shard", "width"
    )
    assert collect_sorted_tuples(
        find_nearest_neighbours(embeddings_df, embeddings_df)
    ) == brute_force(valid_vectors, valid_vectors, 20)


def test_handles_empty_inputs_and_rejects_invalid_relaxation(spark):
    embeddings_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(embeddings_df, empty_df).count()
        == find_nearest_neighbours(empty_df, embeddings_df).count()
        == 0
    )
    with pytest.raises(ValueError, match="at least 1"):
        find_nearest_neighbours(embeddings_df, embeddings_df, relaxation=0.5)
