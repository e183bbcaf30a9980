"""Model diagnostics: feature importance, per-phone score explanations and feature drift."""

from pyspark.sql import DataFrame

from reachline.columns import FEATURES, PAIR_KEY, TRAINING_KEY
from reachline.functions.features import EXPLODE_FEATURES_EXPR
from reachline.functions.sql import exprs, literal
from reachline.model.forest import Forest
from reachline.model.metrics import auc
from reachline.model.split import SEED, random_sort_keys
from reachline.operators.joins import union_by_name
from reachline.operators.ranking import Scorer
from reachline.operators.running import with_prior_aggregates, with_row_number
from reachline.scratch import materialize
from reachline.session import create_small_df, small_tasks, repartition_full


def _feature_names(df: DataFrame) -> DataFrame:
    return create_small_df(
        df.sparkSession, "feature_no int, feature string", enumerate(FEATURES)
    )


def permutation_importances(
    holdout: DataFrame, scorer: Scorer, seed: int = SEED
) -> DataFrame:
    """Compute the drop in AUC when each feature is permuted across the entire holdout set.

    The permutation numbers the rows in two independent random orders and joins them on row number. The original rows
    and their 16 permuted copies are scored in a single pass.
    """
    rows = holdout.selectExpr(
        *TRAINING_KEY, "label", f"struct({', '.join(FEATURES)}) AS own"
    )
    original = with_row_number(rows, [], random_sort_keys(seed + 1), "seat")
    permuted = with_row_number(rows, [], random_sort_keys(seed + 2), "seat").selectExpr(
        "seat", "own AS given"
    )
    exploded = repartition_full(
        original.join(permuted, "seat"), *TRAINING_KEY
    ).selectExpr("*", f"explode(sequence(-1, {len(FEATURES) - 1})) AS feature_no")
    feature_exprs = (
        f"if(feature_no = {i}, given.{name}, own.{name}) AS {name}"
        for i, name in enumerate(FEATURES)
    )
    auc_by_feature = auc(
        scorer(exploded.selectExpr("feature_no", "label", *feature_exprs)),
        ["feature_no"],
    )
    baseline_cols = {
        "n_holdout": original.selectExpr("count(*)").scalar(),
        "baseline_auc": auc_by_feature.filter("feature_no = -1")
        .selectExpr("max(auc)")
        .scalar(),
    }
    return (
        _feature_names(holdout)
        .join(auc_by_feature, "feature_no", "left")
        .withColumns(baseline_cols)
        .selectExpr(
            "feature",
            *baseline_cols,
            "auc AS shuffled_auc",
            "baseline_auc - auc AS auc_drop",
        )
    )


def explain_scores(dialer_list: DataFrame, forest: Forest) -> DataFrame:
    """Compute each feature's contribution to the predicted probability of each phone on the dialer list.

    The change in direct contact rate at each split on a decision path is attributed to the split feature, so a phone's
    16 contributions plus ``base_probability`` sum to its ``probability``. ``influence_rank`` is 1 for the feature with
    the largest absolute contribution.
    """
    with small_tasks(dialer_list):
        phones = materialize(
            dialer_list.select(*PAIR_KEY, "slot", "probability", *FEATURES)
        )
        explained = forest.with_contributions(repartition_full(phones, *PAIR_KEY))
    struct_exprs = ", ".join(
        f"struct(-abs(contributions[{i}]) AS weakness, '{name}' AS feature, double({name}) AS feature_value,"
        f" contributions[{i}] AS contribution)"
        for i, name in enumerate(FEATURES)
    )
    phone_cols = ("customer_id", "slot", "phone", "probability", "base_probability")
    return explained.selectExpr(
        *phone_cols, f"posexplode(sort_array(array({struct_exprs}))) AS (i, part)"
    ).selectExpr(
        *phone_cols,
        "part.feature",
        "part.feature_value",
        "part.contribution",
        "i + 1 AS influence_rank",
    )


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Compare each feature's training and scoring distributions by mean and exact Kolmogorov-Smirnov distance."""
    combined = union_by_name(
        training.selectExpr("true AS is_training", EXPLODE_FEATURES_EXPR),
        scoring.selectExpr("false AS is_training", EXPLODE_FEATURES_EXPR),
    )
    counts = combined.groupBy("feature_no", "value").agg(
        *exprs(
            "count_if(is_training) AS n_train", "count_if(NOT is_training) AS n_scoring"
        )
    )
    running_sums = {"train_below": "n_train", "scoring_below": "n_scoring"}
    cumulative_counts = with_prior_aggregates(
        counts, ["feature_no"], ["value"], sums=running_sums
    )
    sizes = (
        cumulative_counts.filter("feature_no = 0")
        .selectExpr("sum(n_train)", "sum(n_scoring)")
        .first()
    )
    train_size, scoring_size = (literal(float(size or 0)) for size in sizes)
    cdf_diff = f"try_divide(train_below + n_train, {train_size}) - try_divide(scoring_below + n_scoring, {scoring_size})"
    drift = cumulative_counts.groupBy("feature_no").agg(
        *exprs(
            f"try_divide(sum(value * n_train), {train_size}) AS train_mean",
            f"try_divide(sum(value * n_scoring), {scoring_size}) AS scoring_mean",
            f"max(abs({cdf_diff})) AS max_gap",
        )
    )
    return _feature_names(training).join(drift, "feature_no", "left").drop("feature_no")
