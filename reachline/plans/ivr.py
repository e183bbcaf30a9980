"""Build and publish the load file for the IVR (automated call) campaign."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from reachline.operators import ivr
from reachline.operators.ranking import Scorer
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)
from reachline.session import run_concurrently, small_tasks
from reachline.sources.inputs import InputPaths, read_portfolio
from reachline.storage.exports import write_ivr_load
from reachline.storage.versions import VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IvrRun:
    """The result of an IVR run: output path, counts of excluded and written records, and the selected rows."""

    path: str
    counts: dict[str, int]
    selection: DataFrame


def run_ivr_campaign(
    spark: SparkSession,
    paths: InputPaths,
    scorer: Scorer,
    output: str,
    apply_blacklist: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> IvrRun:
    """Publish the IVR load file as a new version of ``output``.

    The blacklist applies only to the dialer unless ``apply_blacklist`` is set: by default, blacklisted phones still
    receive automated calls. If the history or its detailed results are missing, no phones are suppressed.
    """
    selection_path = new_scratch_path(spark, "selection")
    exclusion_exprs = [
        f"count_if(ivr_state = '{state}') AS {state}_rows"
        for state in ("invalid", "suppressed", "blocked")
    ]
    portfolio = read_portfolio(
        spark,
        paths if apply_blacklist else replace(paths, blacklist=None),
        apply_blacklist,
    )
    with scratch_scope(spark), small_tasks(*portfolio.tables):
        suppressed, n_suppressed = materialize_with_count(
            ivr.suppressed_phones(portfolio.attempts, rules)
        )
        universe = ivr.build_ivr_universe(portfolio, suppressed, rules)
        universe = materialize(
            ivr.mark_blocked(universe, portfolio.blacklist)
            if apply_blacklist
            else universe
        )
        selection = materialize(
            ivr.select_ivr_phones(ivr.filter_ivr_candidates(universe), scorer, rules),
            path=selection_path,
        )
        with VersionedFolder(spark, output).publish() as version:
            n_lines, exclusion_counts = run_concurrently(
                spark,
                lambda: write_ivr_load(selection, version.path),
                universe.selectExpr(*exclusion_exprs).first,
            )
            counts = {
                "suppressed_phones": n_suppressed,
                **exclusion_counts.asDict(),
                "written_lines": n_lines,
            }
            version.info.update(counts)
    log.info("wrote the IVR load to %s: %s", version.path, counts)
    return IvrRun(version.path, counts, selection)
