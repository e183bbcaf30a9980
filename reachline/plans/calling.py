"""Alternative dialer exports of the ranking: a single call queue, and a list with one customer per phone."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import IncompatibleModelError
from reachline.model.calibration import CalibratedScorer
from reachline.model.store import load_scorer
from reachline.operators import ranking
from reachline.operators.assignment import assign_phones
from reachline.operators.call_queue import build_call_queue
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)
from reachline.sources.inputs import InputPaths, read_portfolio
from reachline.storage import exports
from reachline.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallingPlan:
    """The output path, summary totals and rows of a published calling plan."""

    path: str
    totals: dict[str, float]
    rows: DataFrame


def plan_call_queue(
    spark: SparkSession,
    paths: InputPaths,
    model_folder: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> CallingPlan:
    """Publish the dialer list as a ``queue``, in descending order of expected contacts per call.

    ``model_folder`` must contain a calibrated forest. Raw scores select the phones; calibration gives the probabilities.
    """
    scorer = load_scorer(spark, model_folder)
    queue_path = new_scratch_path(spark, "queue")
    if not isinstance(scorer, CalibratedScorer):
        raise IncompatibleModelError(
            f"{model_folder} gives no real chances: calibrate it first"
        )
    with scratch_scope(spark):
        listed_pairs = ranking.select_listed_pairs(
            ranking.score_portfolio(read_portfolio(spark, paths), scorer.base, rules),
            rules,
        )
        calibrated_pairs = scorer.with_calibrated(listed_pairs).withColumnRenamed(
            "calibrated", "chance"
        )
        queue = materialize(build_call_queue(calibrated_pairs, rules), path=queue_path)
        sum_exprs = (
            "coalesce(sum(expected_calls), 0) AS calls",
            "coalesce(sum(reach_chance), 0) AS contacts",
        )
        totals = queue.selectExpr("count(*) AS customers", *sum_exprs).first().asDict()
        with VersionedFolder(spark, output).publish(totals=totals) as version:
            records = queue.select(
                "queue_position", "customer_id", *ranking.slot_columns(rules)
            )
            exports.write_dialer_list(
                records, f"{version.path}/queue", order="queue_position"
            )
    log.info(
        "wrote the queue to %s; it is expected to take and bring %s",
        version.path,
        totals,
    )
    return CallingPlan(version.path, totals, queue)


def assign_shared_phones(
    spark: SparkSession,
    paths: InputPaths,
    scorer: ranking.Scorer,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> CallingPlan:
    """Publish a ``dialer_list`` with no duplicate phones, and a ``stranded`` list of customers assigned no phone."""
    assignments_path = new_scratch_path(spark, "granted")
    with scratch_scope(spark):
        scored = ranking.score_portfolio(
            read_portfolio(spark, paths), scorer, rules
        ).filter("customer_id > 0")
        scored = materialize(
            scored.select("customer_id", "phone", "score", "last_success_ts")
        )
        assignments = materialize(assign_phones(scored, rules), path=assignments_path)
        unassigned, n_unassigned = materialize_with_count(
            scored.select("customer_id")
            .distinct()
            .join(assignments, "customer_id", "anti")
        )
        with VersionedFolder(spark, output).publish() as version:
            n_listed = exports.write_dialer_list(
                ranking.pivot_slots(assignments, rules), f"{version.path}/dialer_list"
            )
            exports.write_csv(
                ranking.with_padded_id(unassigned), f"{version.path}/stranded", bom=True
            )
            totals = version.info["n_rows"] = {
                "dialer_list": n_listed,
                "stranded": n_unassigned,
            }
    log.info("wrote %s to %s", totals, version.path)
    return CallingPlan(version.path, totals, assignments)
