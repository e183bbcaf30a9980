"""Detect a stale history snapshot when the source has neither row IDs nor a change feed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.functions.sql import exprs
from reachline.plans.extract import read_recent_attempts
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import small_tasks
from reachline.sources.database import DatabaseView

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Reconciliation:
    """Records whose ``n_snapshot`` and ``n_source`` differ, with the snapshot's missing and extra row counts."""

    differences: DataFrame
    n_lacking: int
    n_in_excess: int

    @property
    def is_refresh_due(self) -> bool:
        return bool(self.n_lacking or self.n_in_excess)


def reconcile_history(
    spark: SparkSession,
    source: str | DatabaseView,
    snapshot: str,
    as_of: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    time_formats: Sequence[str] = (),
) -> Reconciliation:
    """Compare per-record counts in the snapshot and source over the lookback window. Read-only, with one shuffle.

    Records match on the five raw columns. Empty strings count as null, since the snapshot cannot distinguish the two.
    """
    as_of = as_of or datetime.now()
    key_exprs = [f"nullif({name}, '') AS {name}" for name in RAW_ATTEMPT_COLUMNS]
    stored, current = (
        read_recent_attempts(spark, side, as_of, rules, time_formats)
        for side in (snapshot, source)
    )
    combined = stored.selectExpr(*key_exprs, "true AS is_stored").union(
        current.selectExpr(*key_exprs, "false")
    )
    counts = exprs(
        "count_if(is_stored) AS n_snapshot", "count_if(NOT is_stored) AS n_source"
    )
    with small_tasks(combined):
        differences = materialize(
            combined.groupBy(*RAW_ATTEMPT_COLUMNS)
            .agg(*counts)
            .filter("n_snapshot != n_source")
        )
    totals = (
        f"coalesce(sum(greatest({diff}, 0)), 0)"
        for diff in ("n_source - n_snapshot", "n_snapshot - n_source")
    )
    result = Reconciliation(differences, *differences.selectExpr(*totals).first())
    status = "a refresh is due" if result.is_refresh_due else "it is up to date"
    log.info(
        "%s lacks %d rows and has %d in excess: %s",
        snapshot,
        result.n_lacking,
        result.n_in_excess,
        status,
    )
    return result
