"""The random forest that predicts whether an attempt reaches the customer directly.

Each tree is fitted on a bootstrap sample of the full training set. The model is stored as a node table, which is fast
to save and load and is used to compute probabilities, feature importances and explanations.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, expr, lit, spark_partition_id

from reachline.columns import FEATURES
from reachline.functions.features import (
    FEATURE_ARRAY_EXPR,
    FEATURE_NAME_EXPR,
    EXPLODE_FEATURES_EXPR,
    safe_ratio,
)
from reachline.functions.sql import exprs
from reachline.model import descent, growth, trees
from reachline.model.split import SEED, count_labels, require_both_labels
from reachline.operators.running import with_prior_aggregates
from reachline.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)
from reachline.session import run_concurrently, create_small_df

# Pickle the tree training and traversal modules by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(descent)
cloudpickle.register_pickle_by_value(growth)
cloudpickle.register_pickle_by_value(trees)

# Sized so that a block of rows fits in the CPU cache and one task's blocks use at most about 200 MB.
_BLOCK_ROWS = 16_384
_MAX_TASK_BLOCKS = 128

# Target number of histograms merged per task. More rows produce more histograms, up to 4 MB each with default settings.
_TASK_HISTOGRAMS = 80

_SPLITS_SCHEMA = "tree int, " + ", ".join(
    f"{name} array<bigint>"
    for name in ("feature", "last_bin", "left_0", "left_1", "right_0", "right_1")
)
_NODES_SCHEMA = (
    "tree int, node int, feature_no int, threshold double, left_node int, right_node int,"
    " probability double, gini_decrease double"
)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters."""

    n_trees: int = 300
    max_depth: int = 12
    min_split_rows: int = 8
    min_leaf_rows: int = 3
    features_per_split: int = 4
    max_bins: int = 32
    seed: int = SEED

    def __post_init__(self):
        if (
            min(
                self.n_trees,
                self.min_leaf_rows,
                self.features_per_split,
                self.max_bins - 1,
                self.max_depth + 1,
            )
            < 1
        ):
            raise ValueError(f"no forest can be grown with {self}")


DEFAULT_FOREST = ForestSettings()


class Forest:
    """A fitted random forest that can be used as a scorer.

    ``nodes`` has one row per node, so its size is bounded by the settings: under 2.5 million rows for the defaults.
    """

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of a direct contact."""
        arrays_bc = self._arrays
        n_features = len(FEATURES)

        @arrow_udf("double")
        def forest_probability(features: pa.Array) -> pa.Array:
            return pa.array(
                trees.predict_probabilities(
                    arrays_bc.value,
                    features.flatten().to_numpy().reshape(-1, n_features),
                )
            )

        return rows.withColumn(
            "probability", forest_probability(expr(FEATURE_ARRAY_EXPR))
        )

    def with_contributions(self, rows: DataFrame) -> DataFrame:
        """Add ``base_probability`` and per-feature ``contributions``, which together sum to the probability."""
        arrays_bc = self._arrays
        n_features = len(FEATURES)

        @arrow_udf("array<double>")
        def forest_contributions(features: pa.Array) -> pa.Array:
            contribs = trees.contributions(
                arrays_bc.value, features.flatten().to_numpy().reshape(-1, n_features)
            )
            return pa.ListArray.from_arrays(
                np.arange(0, contribs.size + 1, n_features, dtype=np.int32),
                contribs.ravel(),
            )

        base_prob = float(
            np.mean([tree["probability"][0] for tree in arrays_bc.value["trees"]])
        )
        return rows.withColumns(
            {
                "base_probability": lit(base_prob),
                "contributions": forest_contributions(expr(FEATURE_ARRAY_EXPR)),
            }
        )

    def importances(self, n: int = len(FEATURES)) -> DataFrame:
        """Return the top ``n`` features by normalized Gini impurity decrease, averaged over the trees."""
        grouped_splits = self.nodes.filter("gini_decrease > 0").groupBy(
            "tree", "feature_no"
        )
        per_tree_df = grouped_splits.agg(
            *exprs("sum(gini_decrease) AS decrease")
        ).selectExpr(
            f"{FEATURE_NAME_EXPR} AS feature",
            "decrease / sum(decrease) OVER (PARTITION BY tree) AS share",
        )
        shares = dict.fromkeys(FEATURES, 0.0) | dict(
            per_tree_df.groupBy("feature").sum("share").collect()
        )
        total = sum(shares.values()) or 1.0
        ranked = sorted(
            ((name, share / total) for name, share in shares.items()),
            key=lambda row: (-row[1], row[0]),
        )
        rows = [(rank, *row) for rank, row in enumerate(ranked[:n], 1)]
        return create_small_df(
            self.nodes.sparkSession,
            "place int, feature string, importance double",
            rows,
        )

    @cached_property
    def _arrays(self) -> Broadcast:
        table = (
            self.nodes.drop("gini_decrease")
            .toArrow()
            .sort_by([("tree", "ascending"), ("node", "ascending")])
        )
        nodes = {name: table[name].to_numpy() for name in table.column_names}
        return self.nodes.sparkSession.sparkContext.broadcast(
            trees.build_forest_arrays(nodes)
        )


def build_node_table(
    model_df: DataFrame, tree_id_offset: int = 0, min_split_rows: int = 0
) -> DataFrame:
    """Convert the ``data`` table of a saved MLlib forest to a node table. Leaves have child IDs of -1.

    MLlib has no minimum split size. Trees are grown top-down, so pruning smaller nodes to leaves is equivalent.
    """
    is_leaf = f"leftChild < 0 OR rawCount < {min_split_rows}"
    weight = "(impurityStats[0] + impurityStats[1])"
    return model_df.selectExpr(
        f"treeID + {tree_id_offset} AS tree", "nodeData.*"
    ).selectExpr(
        "tree",
        "id AS node",
        "split.featureIndex AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        f"if({is_leaf}, -1, leftChild) AS left_node",
        f"if({is_leaf}, -1, rightChild) AS right_node",
        f"least(greatest({safe_ratio('impurityStats[1]', weight)}, 0D), 1D) AS probability",
        f"if({is_leaf}, 0D, gain * {weight}) AS gini_decrease",
    )


def fit_forest(
    train_df: DataFrame, settings: ForestSettings = DEFAULT_FOREST
) -> Forest:
    """Fit a forest with balanced class weights on a materialized DataFrame with the 16 features and a ``label``.

    Rows that are identical after binning are deduplicated and counted. All trees are then grown together, with one
    pass per level. The result is independent of input order, partitioning and cluster size.
    """
    return fit_forest_grid(
        train_df, settings, [settings.max_depth], [settings.min_leaf_rows]
    )[settings]


def fit_forest_grid(
    train_df: DataFrame,
    settings: ForestSettings,
    depths: Sequence[int],
    leaf_sizes: Sequence[int],
) -> dict[ForestSettings, Forest]:
    """Fit a forest for each combination of depth and leaf size, with the same results as ``fit_forest``.

    The rows are binned once. Trees are grown top-down, so shallower forests are built by truncating the deepest one.
    """
    spark = train_df.sparkSession
    deepest_configs = [
        replace(settings, max_depth=max(depths), min_leaf_rows=leaf_size)
        for leaf_size in leaf_sizes
    ]
    label_counts = count_labels(train_df)
    require_both_labels(label_counts)
    n_rows = sum(label_counts.values())
    weights = np.array([n_rows / (2 * label_counts[label]) for label in (0, 1)])
    with scratch_scope(spark):
        edges = _compute_bin_edges(train_df, n_rows, settings.max_bins)
        blocks = _partition_blocks(
            _bin_and_count_rows(train_df, edges), settings.n_trees
        ).persist()
        try:
            forests = run_concurrently(
                spark,
                *(
                    partial(_grow_trees, blocks, weights, cfg)
                    for cfg in deepest_configs
                ),
            )
        finally:
            blocks.unpersist()
    return {
        replace(cfg, max_depth=depth): _build_forest(
            spark, trees_by_id, depth, edges, weights
        )
        for cfg, trees_by_id in zip(deepest_configs, forests)
        for depth in depths
    }


def _build_forest(
    spark: SparkSession,
    trees_by_id: Mapping[int, growth.Tree],
    depth: int,
    edges: np.ndarray,
    weights: np.ndarray,
) -> Forest:
    """Truncate the fitted trees to ``depth`` and return a forest backed by a materialized node table."""
    trees_bc = spark.sparkContext.broadcast(
        {
            tree_id: growth.truncate_tree(tree, depth)
            for tree_id, tree in trees_by_id.items()
        }
    )

    def generate_node_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_id in (
            tree_id for batch in batches for tree_id in batch["id"].to_pylist()
        ):
            columns = growth.to_node_columns(trees_bc.value[tree_id], edges, weights)
            yield pa.record_batch(
                {"tree": np.full_like(columns["node"], tree_id), **columns}
            )

    tree_ids_df = spark.range(len(trees_by_id), numPartitions=min(len(trees_by_id), 4))
    nodes_df = materialize(
        tree_ids_df.mapInArrow(generate_node_batches, _NODES_SCHEMA),
        path=new_scratch_path(spark, "trees"),
    )
    trees_bc.destroy()
    return Forest(nodes_df)


def _compute_bin_edges(train_df: DataFrame, n_rows: int, n_bins: int) -> np.ndarray:
    """Compute each feature's upper bin edges as midpoints between adjacent distinct values.

    Features with more than ``n_bins`` distinct values are split at exact quantiles. Each value's count is capped at
    one bin's worth of rows, so frequent values leave more bins for the others.
    """
    by_value = train_df.selectExpr(EXPLODE_FEATURES_EXPR).groupBy("feature_no", "value")
    counts_df = materialize(
        by_value.agg(*exprs(f"least(count(*), {math.ceil(n_rows / n_bins)}L) AS mass"))
    )
    totals_df = counts_df.groupBy("feature_no").agg(
        *exprs("count(*) AS n_values", "sum(mass) AS total")
    )
    prior_aggs = {
        "sums": {"place": "1L", "below": "mass"},
        "maxima": {"previous": "value"},
    }
    cumulative_df = with_prior_aggregates(
        counts_df, ["feature_no"], ["value"], **prior_aggs, is_stored=True
    )
    bin_expr = f"if(n_values <= {n_bins}, place, (2 * below + mass) * {n_bins} DIV (2 * total)) AS bin"
    by_bin = cumulative_df.join(broadcast(totals_df), "feature_no").groupBy(
        "feature_no", *exprs(bin_expr)
    )
    edge_rows = (
        by_bin.agg(*exprs("min_by((previous + value) / 2, place) AS edge"))
        .filter("edge IS NOT NULL")
        .collect()
    )
    edges = np.full((len(FEATURES), n_bins), np.inf)
    for feature_no, feature_edges in enumerate(edges):
        sorted_edges = np.sort(
            [row.edge for row in edge_rows if row.feature_no == feature_no]
        )
        feature_edges[: len(sorted_edges)] = sorted_edges
    return edges


def _bin_dtype(n_bins: int) -> np.dtype:
    """Return the smallest integer dtype that can hold a bin index combined with a label."""
    return np.min_scalar_type(2 * n_bins)


def _bin_and_count_rows(train_df: DataFrame, edges: np.ndarray) -> DataFrame:
    """Encode the 16 feature bins and the label as a binary ``row``, and return each distinct one with its ``count``."""
    bin_dtype = _bin_dtype(edges.shape[1])

    @arrow_udf("binary")
    def encode_binned_row(features: pa.Array, label: pa.Array) -> pa.Array:
        columns = features.flatten().to_numpy().reshape(-1, len(edges)).T
        bins = [
            np.searchsorted(feature_edges[:-1], column)
            for feature_edges, column in zip(edges, columns)
        ]
        rows = np.column_stack([*bins, label.to_numpy()]).astype(bin_dtype)
        row_type = pa.binary(rows.itemsize * rows.shape[1])
        return pa.Array.from_buffers(
            row_type, len(rows), [None, pa.py_buffer(rows.tobytes())]
        ).cast(pa.binary())

    return (
        train_df.select(
            encode_binned_row(expr(FEATURE_ARRAY_EXPR), "label").alias("row")
        )
        .groupBy("row")
        .count()
    )


def _partition_blocks(rows: DataFrame, n_trees: int) -> DataFrame:
    """Pack rows into blocks and repartition so each partition has one shard of blocks and one group of ``trees``.

    Bootstrap samples are drawn per block, so block contents and ordering depend only on the row values. Each shard
    shuffles its own histograms, so the shard count is kept low and additional cores parallelize across tree groups.
    """
    rows, n_rows = materialize_with_count(rows)
    n_blocks = max(2, math.ceil(n_rows / _BLOCK_ROWS))
    n_shards = max(2, math.ceil(n_blocks / _MAX_TASK_BLOCKS))
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_tree_groups = min(n_trees, max(1, n_cores * min(n_shards - 1, 3) // n_shards))

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        row_bytes = b"".join(block["row"].to_pylist())
        count_bytes = block["count"].to_numpy().tobytes()
        return pa.table(
            {"block": block["block"][:1], "rows": [row_bytes], "copies": [count_bytes]}
        )

    bucketed_df = rows.selectExpr("*", f"int(pmod(xxhash64(row), {n_blocks})) AS block")
    blocks_df = bucketed_df.groupBy("block").applyInArrow(
        pack_block, "block int, rows binary, copies binary"
    )
    replicated_df = blocks_df.selectExpr(
        "*", f"explode(sequence(0, {n_tree_groups - 1})) AS grove"
    )
    partitioned_df = replicated_df.repartitionById(
        n_shards * n_tree_groups, expr(f"grove * {n_shards} + block % {n_shards}")
    )
    return partitioned_df.selectExpr(
        "* EXCEPT (grove)", f"sequence(grove, {n_trees - 1}, {n_tree_groups}) AS trees"
    )


def _grow_trees(
    blocks: DataFrame, weights: np.ndarray, settings: ForestSettings
) -> dict[int, growth.Tree]:
    """Grow all trees and return them keyed by ID. Their size is bounded by the settings, regardless of row count."""
    forest = {tree_id: growth.init_tree() for tree_id in range(settings.n_trees)}
    tree_counts_df = blocks.groupBy(spark_partition_id()).agg(
        *exprs("max(size(trees)) AS n_trees")
    )
    [n_histograms] = tree_counts_df.selectExpr("sum(n_trees)").first()
    n_tasks = max(
        blocks.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_histograms / _TASK_HISTOGRAMS),
    )
    # Even a depth-0 tree needs one pass to count the rows at its root.
    for _ in range(max(settings.max_depth, 1)):
        active_trees = {
            tree_id: {name: column for name, column in tree.items() if name != "counts"}
            for tree_id, tree in forest.items()
            if len(tree["open"])
        }
        if not active_trees:
            break
        level_splits = _find_level_splits(
            blocks, active_trees, weights, settings, n_tasks
        )
        for row_idx, tree_id in enumerate(level_splits["tree"].to_pylist()):
            splits = {
                name: level_splits[name][row_idx].values.to_numpy()
                for name in level_splits.column_names[1:]
            }
            forest[tree_id] = growth.apply_splits(
                forest[tree_id], splits, settings.min_split_rows
            )
    return forest


def _find_level_splits(
    blocks: DataFrame,
    active_trees: Mapping[int, growth.Tree],
    weights: np.ndarray,
    settings: ForestSettings,
    n_tasks: int,
) -> pa.Table:
    """Find the best splits for each tree's open nodes.

    Each task builds partial histograms from its own blocks, then up to ``n_tasks`` tasks merge them by tree.
    """
    sc = blocks.sparkSession.sparkContext
    trees_bc = sc.broadcast(active_trees)
    n_features = len(FEATURES)
    seed = settings.seed % (1 << 64)
    n_bins = settings.max_bins
    bin_dtype = _bin_dtype(settings.max_bins)
    n_candidates = settings.features_per_split
    min_leaf_rows = settings.min_leaf_rows if settings.max_depth else math.inf

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks_by_tree = {}
        poisson_table = growth.build_poisson_table()
        for packed in (row for batch in batches for row in batch.to_pylist()):
            rows = np.frombuffer(packed["rows"], bin_dtype).reshape(-1, n_features + 1)
            block = growth.RowBlock(
                packed["block"],
                rows,
                np.frombuffer(packed["copies"], np.int64),
                poisson_table,
            )
            for tree_id in trees_bc.value.keys() & packed["trees"]:
                blocks_by_tree.setdefault(tree_id, []).append(block)
        for tree_id, tree_blocks in blocks_by_tree.items():
            features = growth.sample_candidate_features(
                trees_bc.value[tree_id], (seed, tree_id), n_features, n_candidates
            )
            histogram = growth.build_histogram(
                trees_bc.value[tree_id], (seed, tree_id), features, n_bins, tree_blocks
            )
            bitmap = np.packbits(histogram > 0).tobytes()
            counts = histogram[histogram > 0].tobytes()
            yield pa.record_batch(
                {
                    "tree": pa.array([tree_id], pa.int32()),
                    "filled": [bitmap],
                    "counts": [counts],
                }
            )

    def select_best_splits(partials: pa.Table) -> pa.Table:
        tree_id = partials["tree"][0].as_py()
        features = growth.sample_candidate_features(
            trees_bc.value[tree_id], (seed, tree_id), n_features, n_candidates
        )
        histogram = np.zeros(features.size * n_bins * 2, np.int64)
        for bitmap, counts in zip(partials["filled"], partials["counts"]):
            is_nonzero = np.unpackbits(
                np.frombuffer(bitmap.as_buffer(), np.uint8), count=len(histogram)
            ).view(bool)
            histogram[is_nonzero] += np.frombuffer(counts.as_buffer(), np.int64)
        splits = growth.find_best_splits(histogram, features, weights, min_leaf_rows)
        return pa.table(
            {
                "tree": partials["tree"][:1],
                **{name: [column] for name, column in splits.items()},
            }
        )

    histograms_df = blocks.mapInArrow(
        build_partial_histograms, "tree int, filled binary, counts binary"
    )
    by_tree = histograms_df.repartition(
        min(len(active_trees), n_tasks), "tree"
    ).groupBy("tree")
    level_splits = by_tree.applyInArrow(select_best_splits, _SPLITS_SCHEMA).toArrow()
    trees_bc.destroy()
    return level_splits
