"""Training: fit a scorer on the sample, evaluate it on a holdout and save it for the campaigns."""

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import FEATURES
from reachline.model import linear, metrics, split
from reachline.model.forest import DEFAULT_FOREST, ForestSettings, fit_forest
from reachline.model.store import save_scorer
from reachline.operators import funnels, quality, training
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize, materialize_with_count, scratch_scope
from reachline.session import run_concurrently, small_tasks
from reachline.sources.inputs import InputPaths, read_training_inputs
from reachline.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

N_TOP_OUTCOMES = 20
N_TOP_FEATURES = 15

# Summary tables saved with a forest. A separate ``holdout`` table stores every held-out row and its prediction.
REPORTS = (
    "training_funnel",
    "top_outcomes",
    "class_weights",
    "holdout_report",
    "feature_importances",
)


def train_contact_model(
    spark: SparkSession,
    paths: InputPaths,
    model_folder: str,
    settings: ForestSettings = DEFAULT_FOREST,
    rules: Rules = DEFAULT_RULES,
) -> Version:
    """Fit the forest on 80% of the training set and publish it with its reports.

    The previous model stays current until the new one and all its reports are complete.
    """
    inputs = read_training_inputs(spark, paths)
    with scratch_scope(spark), small_tasks(*inputs.tables):
        distinct = training.materialize_distinct_inputs(inputs)
        rows = materialize(training.training_rows_from_distinct(distinct, rules))
        counts = split.count_labels(rows)
        log.info("training rows by label: %s", counts)
        split.require_both_labels(counts)

        metadata = {
            "settings": asdict(settings),
            "label_counts": counts,
            "label_column": inputs.label_column,
        }
        with VersionedFolder(spark, model_folder).publish(
            **metadata, n_train=split.n_train_rows(counts)
        ) as version:
            run_concurrently(
                spark,
                lambda: _fit_and_evaluate(rows, settings, rules, version),
                lambda: _write_and_reload(
                    funnels.training_funnel_from_distinct(distinct, rules),
                    version,
                    "training_funnel",
                ),
                lambda: _write_and_reload(
                    quality.most_frequent_values(rows, "outcome", N_TOP_OUTCOMES),
                    version,
                    "top_outcomes",
                ),
                lambda: _write_and_reload(
                    split.class_weights(rows), version, "class_weights"
                ),
            )
    log.info("saved the forest and its reports in %s", version.path)
    return version


def _fit_and_evaluate(
    training_rows: DataFrame, settings: ForestSettings, rules: Rules, version: Version
) -> None:
    examples = training.with_point_in_time_features(
        training_rows, rules, is_stored=True
    )
    split_df = split.stratified_split(
        examples.selectExpr("attempt_id", *FEATURES, "label"), seed=settings.seed
    )
    forest = fit_forest(split_df.filter("side = 'train'"), settings)

    def evaluate() -> None:
        predictions = metrics.with_prediction(
            forest(split_df.filter("side = 'holdout'").drop("side"))
        )
        holdout = _write_and_reload(predictions, version, "holdout")
        _write_and_reload(
            metrics.classification_report(holdout, decimals=4),
            version,
            "holdout_report",
        )

    run_concurrently(
        examples.sparkSession,
        evaluate,
        lambda: save_scorer(forest, version),
        lambda: _write_and_reload(
            forest.importances(N_TOP_FEATURES).coalesce(1),
            version,
            "feature_importances",
        ),
    )


def _write_and_reload(df: DataFrame, version: Version, name: str) -> DataFrame:
    df.write.parquet(f"{version.path}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{version.path}/{name}")


def read_report(spark: SparkSession, model_folder: str, name: str) -> DataFrame:
    """Read one of ``REPORTS``, or ``holdout``, for the current forest."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, model_folder).current().path}/{name}"
    )


def train_linear_scorer(
    spark: SparkSession,
    paths: InputPaths,
    model_folder: str,
    rules: Rules = DEFAULT_RULES,
) -> linear.LinearScorer:
    """Fit a logistic regression on the whole training set and publish it. Campaigns load it just like a forest."""
    with scratch_scope(spark):
        inputs = read_training_inputs(spark, paths)
        examples, n_train = materialize_with_count(
            training.build_training_set(inputs, rules).selectExpr(*FEATURES, "label")
        )
        scorer = linear.fit_linear_scorer(examples)
    with VersionedFolder(spark, model_folder).publish(
        label_column=inputs.label_column, n_train=n_train
    ) as version:
        save_scorer(scorer, version)
    log.info("saved the linear scorer in %s", version.path)
    return scorer
