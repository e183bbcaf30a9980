"""Stratified train/holdout splitting and class weighting."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row

from reachline.columns import TRAINING_KEY
from reachline.errors import NotTrainableError
from reachline.functions.sql import any_of, exprs, literal
from reachline.scratch import materialize

HOLDOUT_FRACTION = 0.2
SEED = 42


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present."""
    counts = df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    return {label: n for label, n in enumerate(counts) if n}


def require_both_labels(label_counts: Mapping[int, int]) -> None:
    """Raise ``NotTrainableError`` if the training set is empty or has only one label."""
    if not label_counts:
        raise NotTrainableError("no rows are left to train on")
    if len(label_counts) < 2:
        raise NotTrainableError(
            f"every training row has the label {next(iter(label_counts))}"
        )


def random_sort_keys(seed: int) -> list[str]:
    """Return sort expressions for a pseudo-random order that depends only on the training key and the seed."""
    return [f"xxhash64({seed}, {', '.join(TRAINING_KEY)})", *TRAINING_KEY]


def stratified_split(
    training: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``side`` column: ``holdout`` for exactly the rounded fraction of each label's rows, else ``train``.

    The holdout is the first rows of each label in ``random_sort_keys`` order. Only the cutoff row is needed, which
    avoids a full sort or shuffle. The split is row-level, so a pair can appear in both sets and holdout metrics tend
    to be optimistic.
    """
    hash_expr, *keys = random_sort_keys(seed)
    hashed = materialize(training).selectExpr(
        "*", f"struct({hash_expr} AS draw, {', '.join(keys)}) AS position"
    )
    holdout_conditions = [
        f"label = {label} AND position <= ({', '.join(f'{value}L' for value in cutoff)})"
        for label, cutoff in _find_holdout_cutoffs(hashed, holdout_fraction)
    ]
    return hashed.selectExpr(
        "* EXCEPT (position)",
        f"if({any_of(holdout_conditions)}, 'holdout', 'train') AS side",
    )


def n_train_rows(
    label_counts: Mapping[int, int], holdout_fraction: float = HOLDOUT_FRACTION
) -> int:
    """Return the number of rows ``stratified_split`` assigns to ``train``, given the output of ``count_labels``."""
    return sum(
        n_rows - int(n_rows * holdout_fraction + 0.5)
        for n_rows in label_counts.values()
    )


def _holdout_size_expr(count_expr: str, holdout_fraction: float) -> str:
    return f"floor({count_expr} * {literal(holdout_fraction)} + 0.5D)"


def _find_holdout_cutoffs(hashed: DataFrame, holdout_fraction: float) -> list[Row]:
    """Return the position of the last holdout row for each label.

    Row counts over 65,536 equal-width hash buckets locate the bucket containing the cutoff. Only that bucket is sorted.
    """
    bucketed = hashed.selectExpr(
        "label", "position", "shiftright(position.draw, 48) AS bucket"
    )
    n_holdout = _holdout_size_expr(
        "sum(count) OVER (PARTITION BY label)", holdout_fraction
    )
    n_preceding = "sum(count) OVER (PARTITION BY label ORDER BY bucket) - count"
    counts = (
        bucketed.groupBy("label", "bucket")
        .count()
        .selectExpr("*", f"{n_holdout} - ({n_preceding}) AS n_open")
    )
    cutoff_buckets = counts.filter("n_open BETWEEN 1 AND count").collect()
    ranked = bucketed.filter(
        any_of(
            f"label = {row.label} AND bucket = {row.bucket}" for row in cutoff_buckets
        )
    ).selectExpr("*", "row_number() OVER (PARTITION BY label ORDER BY position) AS n")
    cutoff_rows = ranked.filter(
        any_of(f"label = {row.label} AND n = {row.n_open}" for row in cutoff_buckets)
    )
    return cutoff_rows.select("label", "position").collect()


def class_weights(
    df: DataFrame, holdout_fraction: float = HOLDOUT_FRACTION
) -> DataFrame:
    """Compute the train and holdout row counts and the balanced class weight for each label."""
    label_counts = (
        df.groupBy("label")
        .agg(
            *exprs(
                "count(*) AS n_rows",
                f"{_holdout_size_expr('count(*)', holdout_fraction)} AS n_holdout",
            )
        )
        .selectExpr("*", "n_rows - n_holdout AS n_train")
    )
    counts_with_totals = label_counts.selectExpr(
        "collect_list(struct(*)) AS labels",
        "sum(n_rows) AS all_rows",
        "sum(n_train) AS all_train",
    ).selectExpr("*", "inline(labels)")
    return counts_with_totals.selectExpr(
        "label",
        "n_rows",
        "n_rows / all_rows AS share",
        "n_holdout",
        "n_train",
        "try_divide(all_train, 2 * n_train) AS weight",
        "size(labels) = 2 AS is_trainable",
    )
