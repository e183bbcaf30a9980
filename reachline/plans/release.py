"""Model release: calibration and champion/challenger promotion."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import FEATURES, PAIR_KEY
from reachline.functions.sql import literal
from reachline.functions.text import normalize_code
from reachline.model.calibration import calibrate
from reachline.model.forest import DEFAULT_FOREST, ForestSettings, fit_forest
from reachline.model.metrics import auc
from reachline.model.split import count_labels
from reachline.model.store import load_scorer, save_scorer
from reachline.operators.training import build_training_set
from reachline.plans.train import read_report
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize, scratch_scope
from reachline.session import create_small_df, small_tasks
from reachline.sources.inputs import InputPaths, read_training_inputs
from reachline.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)

_COMPARISON_SCHEMA = (
    "model_name string, label_column string, n_train bigint, n_test bigint, n_test_positive bigint,"
    " auc double, in_service boolean"
)


def calibrate_contact_model(
    spark: SparkSession, model_folder: str, output: str
) -> DataFrame:
    """Calibrate the trained forest on its holdout set and publish it to ``output``.

    Returns the holdout set with a ``calibrated`` column.
    """
    trained_version = VersionedFolder(spark, model_folder).current()
    holdout = read_report(spark, model_folder, "holdout")
    scorer = calibrate(load_scorer(spark, model_folder), holdout)
    with VersionedFolder(spark, output).publish(
        **_get_training_metadata(trained_version)
    ) as version:
        save_scorer(scorer, version)
    log.info("saved the calibrated scorer in %s", version.path)
    return scorer.with_calibrated(holdout)


def promote_contact_model(
    spark: SparkSession,
    paths: InputPaths,
    model_folder: str,
    test_from: datetime,
    first_model: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Fit a candidate on the history before ``test_from``, and compare it with the current model on the rest.

    The candidate is promoted only with a strictly higher AUC. The winner and the returned ``comparison`` are published
    as the next version of ``model_folder``. If that folder is empty, the current model is loaded from ``first_model``.
    """
    registry = VersionedFolder(spark, model_folder)
    current_folder = (
        model_folder if registry.latest() or first_model is None else first_model
    )
    scorers = {"current": load_scorer(spark, current_folder)}
    metadata = {
        "current": _get_training_metadata(
            VersionedFolder(spark, current_folder).current()
        )
    }
    inputs = read_training_inputs(spark, replace(paths, sample=paths.history))
    with scratch_scope(spark), small_tasks(*inputs.tables):
        code_exprs = (
            f"{normalize_code(name)} AS {name}"
            for name in ("resultado_gestion", "resultado")
        )
        cleaned = replace(
            inputs,
            sample=inputs.sample.selectExpr(
                "attempt_id", *PAIR_KEY, "attempt_ts", *code_exprs
            ),
        )
        examples = materialize(
            build_training_set(cleaned, rules).select("attempt_ts", *FEATURES, "label")
        )
        train, test = (
            examples.filter(f"attempt_ts {op} {literal(test_from)}")
            for op in ("<", ">=")
        )
        train_counts = count_labels(train)
        test_counts = count_labels(test)
        metadata["candidate"] = {
            "label_column": inputs.label_column,
            "n_train": sum(train_counts.values()),
        }
        if len(train_counts) == 2:
            scorers["candidate"] = fit_forest(train, settings)

        aucs = {
            name: auc(scorer(test)).first().auc
            for name, scorer in scorers.items()
            if len(test_counts) == 2
        }
        winner = (
            "candidate"
            if len(aucs) == 2 and aucs["candidate"] > aucs["current"]
            else "current"
        )
        test_stats = (sum(test_counts.values()), test_counts.get(1, 0))
        rows = [
            (name, *info.values(), *test_stats, aucs.get(name), name == winner)
            for name, info in metadata.items()
        ]
        comparison = create_small_df(spark, _COMPARISON_SCHEMA, rows)
        with registry.publish(winner=winner, **metadata[winner]) as version:
            save_scorer(scorers[winner], version)
            comparison.coalesce(1).write.parquet(f"{version.path}/comparison")
    log.info("the %s model is in service as %s; AUC: %s", winner, version.path, aucs)
    return comparison


def _get_training_metadata(model: Version) -> dict:
    """Return the label column and training row count recorded with a saved model."""
    return {name: model.info.get(name) for name in ("label_column", "n_train")}
