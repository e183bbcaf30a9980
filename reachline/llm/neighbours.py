"""Nearest neighbours by inner product, with a vantage-point tree (Yianilos, 1993) over each shard of the vectors.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Each vector is shuffled once
and each tree is built once. Queries are then streamed through it in blocks, so a task's memory is bounded by the sizes
of one shard and one block.

The tree requires a metric. An extra coordinate maps all vectors of a shard onto one sphere, where the largest inner
product corresponds to the smallest distance (Bachrach et al., 2014).
"""

import math
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reachline.functions.sql import exprs
from reachline.llm.frames import store
from reachline.operators.running import top_n_per_group
from reachline.session import get_shuffle_partitions

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_LEAF_SIZE = 256
_MIN_SHARD_ROWS = 8_192
_PAIRS_PER_STEP = 10_000

# Floating-point tolerances for dot products of unit vectors and for the distances derived from them.
_PRODUCT_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relaxation: float = 1.0,
    shard_rows: int = 131_072,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's ``k`` nearest other vectors as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and an ``embedding``; other columns are ignored. The score is the inner
    product in double precision, summed in component order, and ties go to the smaller id. A query with fewer than
    ``k`` candidates gets them all. Rows are excluded if their id is null, or their vector is null, empty, zero or
    has a null or non-finite component. Only vectors of equal dimension are compared. Duplicate ids are resolved by
    keeping the smallest vector. If either input is empty, so is the result.

    Args:
        relaxation: A branch is pruned if its triangle-inequality bound, times this factor, exceeds the distance to the
            current ``k``-th neighbour. At 1 the search is exact. Higher values are faster, but only suit vectors of
            similar norm: otherwise the extra coordinate puts most of them far from every query, the factor multiplies
            that offset, and most neighbours are missed. Use ``compute_recall`` to measure the loss.
        shard_rows: The approximate maximum number of vectors per tree. Every query is replicated to every shard, so
            choose as many as fit in a task's memory, at about 50 bytes per component.
        block_rows: The number of queries per search batch.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    vectors = store(_filter_valid_vectors(vectors))
    queries = store(_filter_valid_vectors(queries))
    n_vectors = vectors.count()
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    n_shards = max(
        math.ceil(n_vectors / shard_rows),
        min(n_vectors // _MIN_SHARD_ROWS, n_partitions),
        1,
    )
    sharded_vectors = vectors.selectExpr(
        "*", f"int(pmod(xxhash64(vec_id), {n_shards})) AS shard", "false AS is_query"
    )
    replicated_queries = queries.selectExpr(
        "*", f"explode(sequence(0, {n_shards - 1}))", "true"
    )
    partitioned = sharded_vectors.union(replicated_queries).repartitionById(
        n_shards, "shard"
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_batches in groupby(
            _split_batches_by_group(batches, block_rows),
            lambda batch: (batch["shard"][0], batch["width"][0]),
        ):
            index = None
            for is_query, blocks in groupby(
                shard_batches, lambda batch: batch["is_query"][0].as_py()
            ):
                if not is_query:
                    index = _ShardIndex(pa.Table.from_batches(blocks), k)
                elif index:
                    yield from (index.search(block, relaxation) for block in blocks)

    sorted_rows = partitioned.sortWithinPartitions("shard", "width", "is_query")
    candidates = sorted_rows.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score double"
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], ["score DESC", "vec_id"], k, "rank"
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    flagged = retrieved.selectExpr("query_id", "vec_id", "true AS is_found")
    joined = exact.join(flagged, ["query_id", "vec_id"], "left")
    return joined.selectExpr(
        "coalesce(try_divide(count(is_found), count(*)), 1D)"
    ).first()[0]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_rows = rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    deduplicated = valid_rows.groupBy(*exprs("bigint(vec_id) AS vec_id")).agg(
        *exprs("min(embedding) AS embedding")
    )
    return deduplicated.selectExpr("*", "size(embedding) AS width")


class _Node(NamedTuple):
    """A node of a vantage-point tree.

    Attributes:
        points: The indices of a leaf's points, or of an internal node's single vantage point.
        shells: The children as ``(min distance, max distance, node)``, measured from the vantage point.
    """

    points: np.ndarray
    shells: tuple[tuple[float, float, "_Node"], ...] = ()


class VantagePointTree:
    """A tree over unit vectors that supports batched search with per-query pruning."""

    def __init__(self, points: np.ndarray, leaf_size: int = _LEAF_SIZE):
        self.points = points
        self.leaf_size = max(leaf_size, 2)
        self.root = self._build(np.arange(len(points)))
        self.n_compared = 0

    def _build(self, indices: np.ndarray) -> _Node:
        """Build a subtree. The last point is a good vantage point because it is the farthest from the parent's."""
        if len(indices) <= self.leaf_size:
            return _Node(indices)
        distances = _dot_products_to_distances(
            self.points[indices[:-1]] @ self.points[indices[-1]]
        )
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        shells = (
            (distances[half[0]], distances[half[-1]], self._build(indices[half]))
            for half in halves
        )
        return _Node(indices[-1:], tuple(shells))

    def search(
        self, queries: np.ndarray, k: int, relaxation: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired query and point indices for each query's ``k`` nearest points found, including ties."""
        top_k = np.full((len(queries), k), -np.inf)
        candidates = []

        def update_top_k(points: np.ndarray, active: np.ndarray) -> None:
            products = queries[active] @ self.points[points].T
            self.n_compared += products.size
            top_k[active] = np.partition(
                np.hstack([top_k[active], products]), -k, axis=1
            )[:, -k:]
            query_idx, point_idx = np.nonzero(
                products >= top_k[active, :1] - _PRODUCT_SLACK
            )
            candidates.append(
                (active[query_idx], points[point_idx], products[query_idx, point_idx])
            )

        def traverse(
            node: _Node,
            active: np.ndarray,
            on_greedy_path: np.ndarray,
            is_greedy_pass: bool,
        ) -> None:
            """Search a subtree. A greedy pass to one leaf runs first, so the full pass starts with a tight radius."""
            update_top_k(
                node.points, active if is_greedy_pass else active[~on_greedy_path]
            )
            if not node.shells:
                return
            distances = _dot_products_to_distances(
                queries[active] @ self.points[node.points[0]]
            )
            is_inner = distances <= (node.shells[0][1] + node.shells[1][0]) / 2
            for (min_distance, max_distance, child), is_near_side in zip(
                node.shells, (is_inner, ~is_inner)
            ):
                lower_bounds = (
                    np.maximum(min_distance - distances, distances - max_distance)
                    - _DISTANCE_SLACK
                )
                should_visit = is_near_side & on_greedy_path
                if not is_greedy_pass:
                    should_visit |= (
                        lower_bounds * relaxation
                        <= _dot_products_to_distances(top_k[active, 0])
                    )
                if should_visit.any():
                    traverse(
                        child,
                        active[should_visit],
                        (on_greedy_path & is_near_side)[should_visit],
                        is_greedy_pass,
                    )

        for is_greedy_pass in (True, False):
            traverse(
                self.root,
                np.arange(len(queries)),
                np.ones(len(queries), bool),
                is_greedy_pass,
            )
        query_idx, point_idx, scores = map(np.concatenate, zip(*candidates))
        in_top_k = scores >= top_k[query_idx, 0] - _PRODUCT_SLACK
        return query_idx[in_top_k], point_idx[in_top_k]


def _dot_products_to_distances(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _split_batches_by_group(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches, preserving row order, into slices with a single ``shard``, ``width`` and ``is_query`` each."""
    for batch in batches:
        keys = np.column_stack(
            [batch[name].cast(pa.int32()) for name in ("shard", "width", "is_query")]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise(
            sorted({*range(0, len(batch), max_rows), *boundaries, len(batch)})
        ):
            yield batch.slice(start, end - start)


class _ShardIndex:
    """A search index over one shard's vectors of the same dimension."""

    def __init__(self, rows: pa.Table, k: int):
        vec_ids, vectors = _as_matrix(rows)
        # Keep k + 1 copies of a duplicate vector, as one may be the query itself. Larger ids never reach the top k.
        keep_mask = (
            _rank_within_group(
                np.unique(vectors, axis=0, return_inverse=True)[1].ravel()
            )
            <= k
        )
        self.vec_ids = vec_ids[keep_mask]
        self.vectors = vectors[keep_mask]
        self.k = k
        scaled = self.vectors / np.abs(self.vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        self.tree = VantagePointTree(
            np.column_stack(
                [scaled, np.sqrt((1 - (scaled * scaled).sum(axis=1)).clip(0))]
            )
        )

    def search(self, block: pa.RecordBatch, relaxation: float) -> pa.RecordBatch:
        query_ids, queries = _as_matrix(pa.table(block))
        unit_queries = np.column_stack(
            [
                queries / np.abs(queries).max(axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        query_idx, point_idx = self.tree.search(unit_queries, self.k + 1, relaxation)

        scores = np.empty(len(query_idx))
        for start in range(0, len(query_idx), _PAIRS_PER_STEP):
            chunk = slice(start, start + _PAIRS_PER_STEP)
            scores[chunk] = np.cumsum(
                queries[query_idx[chunk]] * self.vectors[point_idx[chunk]], axis=1
            )[:, -1]
        order = np.lexsort((point_idx, -scores, query_idx))
        order = order[query_ids[query_idx[order]] != self.vec_ids[point_idx[order]]]
        order = order[_rank_within_group(query_idx[order]) < self.k]
        return pa.record_batch(
            [
                query_ids[query_idx[order]],
                self.vec_ids[point_idx[order]],
                scores[order],
            ],
            schema=_NEIGHBOUR_SCHEMA,
        )


def _as_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and the embedding matrix, sorted by id so the tree does not depend on input order."""
    rows = rows.sort_by("vec_id")
    components = (
        rows["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    )
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)


def _rank_within_group(groups: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, in input order."""
    order = np.argsort(groups, kind="stable")
    ranks = np.empty(len(groups), np.int64)
    ranks[order] = np.arange(len(groups)) - np.searchsorted(
        groups[order], groups[order]
    )
    return ranks
