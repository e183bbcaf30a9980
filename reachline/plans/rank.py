"""Ranking job: publish the dialer list, its score audit and the discard list."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reachline.operators import ranking
from reachline.operators.profiles import (
    build_pair_facts,
    build_pair_profiles,
    profiles_from_facts,
)
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize, new_scratch_path, scratch_scope
from reachline.session import run_concurrently, small_tasks
from reachline.sources.inputs import InputPaths, read_portfolio
from reachline.storage import exports
from reachline.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankingRun:
    """Result of a ranking run: the folder with its three outputs, row counts by output name, and the scored pairs."""

    path: str
    n_rows: dict[str, int]
    scored: DataFrame


def rank_contacts(
    spark: SparkSession,
    paths: InputPaths,
    scorer: ranking.Scorer,
    output: str,
    as_of: datetime | str | None = None,
    rules: Rules = DEFAULT_RULES,
    totals: DataFrame | None = None,
) -> RankingRun:
    """Publish ``dialer_list``, ``score_audit`` and ``discards`` together, as one version of ``output``.

    The inputs are read once and every pair is scored once. Empty outputs are written too, so none is ever stale.
    Pass precomputed pair ``totals`` in place of the history to avoid aggregating it again.
    """
    scored_path = new_scratch_path(spark, "scored")
    facts = build_pair_facts(read_portfolio(spark, paths), rules, totals)
    with scratch_scope(spark), small_tasks(facts):
        facts = materialize(facts)
        scored = materialize(
            ranking.score_facts(facts, scorer, as_of, rules), path=scored_path
        )
        outputs = {
            "dialer_list": (
                exports.write_dialer_list,
                ranking.dialer_list(scored, rules),
            ),
            "score_audit": (exports.write_audit, scored),
            "discards": (
                exports.write_discards,
                ranking.build_discard_list(profiles_from_facts(facts, rules), rules),
            ),
        }
        with VersionedFolder(spark, output).publish() as version:
            write_tasks = (
                partial(write, df, f"{version.path}/{name}")
                for name, (write, df) in outputs.items()
            )
            n_rows = version.info["n_rows"] = dict(
                zip(outputs, run_concurrently(spark, *write_tasks))
            )
    log.info("wrote %s to %s", n_rows, version.path)
    return RankingRun(version.path, n_rows, scored)


def publish_discards(
    spark: SparkSession, paths: InputPaths, output: str, rules: Rules = DEFAULT_RULES
) -> Version:
    """Publish only the discard list. It is rule-based, so no scorer is needed."""
    with scratch_scope(spark):
        discards = ranking.build_discard_list(
            build_pair_profiles(read_portfolio(spark, paths), rules), rules
        )
        with VersionedFolder(spark, output).publish() as version:
            version.info["n_rows"] = exports.write_discards(discards, version.path)
    log.info("wrote %d discarded phones to %s", version.info["n_rows"], version.path)
    return version
