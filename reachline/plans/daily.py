"""The resumable daily pipeline: extract, training if needed, ranking and IVR."""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from reachline.files import FileSystem
from reachline.functions.text import clean_id
from reachline.model.forest import DEFAULT_FOREST, ForestSettings
from reachline.model.store import load_scorer
from reachline.operators.joins import union_by_name
from reachline.plans.extract import refresh_history
from reachline.plans.ivr import run_ivr_campaign
from reachline.plans.rank import rank_contacts
from reachline.plans.train import train_contact_model
from reachline.rules import DEFAULT_RULES, Rules
from reachline.sources.database import DatabaseView
from reachline.sources.inputs import InputPaths
from reachline.storage import exports
from reachline.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    source: str | DatabaseView,
    paths: InputPaths,
    model_folder: str,
    output: str,
    clock: datetime,
    retrain: bool = False,
    settings: ForestSettings = DEFAULT_FOREST,
    rules: Rules = DEFAULT_RULES,
    ivr_blacklist: bool = False,
) -> DataFrame:
    """Run the four jobs, read back each output and return its row and distinct customer counts.

    Writes the versioned folders ``history``, ``ranking`` and ``ivr`` under ``output``. Each completed job records its
    result in a marker file under ``runs``. A rerun with the same ``clock`` and ``retrain`` resumes from the first job
    without a marker. The blacklist applies to automated calls only if ``ivr_blacklist`` is set.
    """
    fs = FileSystem(spark, output)
    marker_dir = f"{output}/runs/{clock:%Y%m%dT%H%M%S}{'-retrain' if retrain else ''}"

    def run_once(job: str, publish: Callable[[], str]) -> str:
        marker_path = f"{marker_dir}/{job}.done"
        if fs.exists(marker_path):
            log.info("%s has already finished in this run", job)
        else:
            fs.create_atomically(marker_path, publish())
        return fs.read_text(marker_path)

    def extract() -> str:
        return refresh_history(
            spark, source, f"{output}/history", clock, rules, paths.time_formats
        ).path

    def ensure_model() -> str:
        saved_model = None if retrain else VersionedFolder(spark, model_folder).latest()
        return str(
            (
                saved_model
                or train_contact_model(spark, paths, model_folder, settings, rules)
            ).number
        )

    history_path = run_once("extract", extract)
    model_version = int(run_once("train", ensure_model))
    inputs = replace(paths, history=history_path, needs_history=True)
    get_scorer = cache(lambda: load_scorer(spark, model_folder, model_version))
    ranking_path = run_once(
        "rank",
        lambda: rank_contacts(
            spark, inputs, get_scorer(), f"{output}/ranking", rules=rules
        ).path,
    )
    ivr_path = run_once(
        "ivr",
        lambda: run_ivr_campaign(
            spark, inputs, get_scorer(), f"{output}/ivr", ivr_blacklist, rules
        ).path,
    )

    outputs = {
        "history": exports.read_snapshot(spark, history_path),
        "dialer_list": exports.read_dialer_list(
            spark, f"{ranking_path}/dialer_list", rules
        ),
        "score_audit": exports.read_audit(spark, f"{ranking_path}/score_audit"),
        "discards": exports.read_discards(spark, f"{ranking_path}/discards"),
        "ivr_load": exports.read_ivr_load(spark, ivr_path),
    }
    count_exprs = (
        "count(*) AS n_rows",
        f"count(DISTINCT {clean_id('dni')}) AS n_customers",
    )
    return union_by_name(
        *(
            df.selectExpr(f"'{name}' AS output_name", *count_exprs)
            for name, df in outputs.items()
        )
    )
