"""Build a copy of the history with unidentified attempts attributed to the customer who holds the phone number."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.operators.cleaning import clean_attempts
from reachline.operators.profiles import Portfolio, build_pair_facts
from reachline.operators.recovery import ID_SOURCES, repair_attempts
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize, scratch_scope
from reachline.sources import inputs
from reachline.storage.exports import write_csv
from reachline.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Repair:
    """Result of a history repair: the output path, row counts by ``id_source``, and the repaired raw attempts."""

    path: str
    n_rows: dict[str, int]
    attempts: DataFrame


def recover_unidentified_attempts(
    spark: SparkSession,
    paths: inputs.InputPaths,
    output: str,
    rules: Rules = DEFAULT_RULES,
) -> Repair:
    """Publish the repaired ``history`` and, for review, the remaining ``unidentified`` attempts with a reason.

    Any job can use ``output`` as its history. The original is not modified, and the blacklist is ignored.
    """
    with scratch_scope(spark):
        raw = inputs.read_raw_history(
            spark, paths.history, paths.time_formats, required=True
        )
        status = inputs.read_line_status(spark, paths.line_status)
        activations = inputs.read_activations(
            spark, paths.activations, paths.time_formats
        )
        portfolio = Portfolio(
            clean_attempts(raw),
            status,
            activations,
            inputs.read_blacklist(spark, None, required=False),
        )
        repaired = repair_attempts(
            raw, materialize(build_pair_facts(portfolio, rules)), rules
        )
        with VersionedFolder(spark, output).publish(main_table="history") as version:
            repaired = materialize(repaired, path=f"{version.path}/history")
            unidentified = repaired.filter("id_source IN ('ambiguous', 'no_holder')")
            for_review = unidentified.selectExpr(
                "attempt_id", *RAW_ATTEMPT_COLUMNS, "id_source AS reason"
            )
            write_csv(for_review, f"{version.path}/unidentified", bom=True)
            counts = dict(repaired.groupBy("id_source").count().collect())
            n_rows = version.info["n_rows"] = dict.fromkeys(ID_SOURCES, 0) | counts
    log.info("wrote %s attempts to %s", n_rows, version.path)
    return Repair(version.path, n_rows, repaired)
