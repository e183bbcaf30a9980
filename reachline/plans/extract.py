"""Extract a snapshot of recent attempts, used as the history for ranking and IVR."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import DamagedInputError
from reachline.functions.sql import literal
from reachline.functions.times import months_before, parse_timestamp
from reachline.operators.cleaning import (
    select_attempt_columns,
    conform_attempts,
    require_columns,
    with_iso_times,
)
from reachline.operators.joins import union_by_name
from reachline.rules import DEFAULT_RULES, Rules
from reachline.sources.database import DatabaseView
from reachline.sources.tables import read_parts
from reachline.storage.exports import write_snapshot
from reachline.storage.versions import Version, VersionedFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """The current snapshot's path and row count, and whether this run created it."""

    path: str
    n_rows: int
    is_new: bool


def lookback_start(clock: datetime, rules: Rules = DEFAULT_RULES) -> str:
    """Return a SQL expression for the inclusive start of the lookback window as of ``clock``."""
    return months_before(literal(clock), rules.lookback_months)


def filter_recent_attempts(
    source: DataFrame,
    clock: datetime,
    rules: Rules = DEFAULT_RULES,
    name: str = "the source of attempts",
) -> DataFrame:
    """Return raw attempts at or after the start of the lookback window, dropping undated rows and unknown columns.

    If the time column has a date or timestamp type, it is filtered directly to allow predicate pushdown.
    """
    require_columns(source, ["fecha_de_gestion"], name)
    dtypes = {column.lower(): dtype for column, dtype in source.dtypes}
    is_temporal = dtypes["fecha_de_gestion"] in ("timestamp", "timestamp_ntz", "date")
    ts_expr = (
        "fecha_de_gestion"
        if is_temporal
        else parse_timestamp("string(fecha_de_gestion)")
    )
    recent = select_attempt_columns(source).filter(
        f"{ts_expr} >= {lookback_start(clock, rules)}"
    )
    return conform_attempts(recent, name)


def read_recent_attempts(
    spark: SparkSession,
    source: str | DatabaseView,
    clock: datetime,
    rules: Rules = DEFAULT_RULES,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Read recent attempts from a table or database view, converting timestamps that match ``time_formats`` to ISO."""
    if isinstance(source, DatabaseView):
        start_date = clock.date() - timedelta(days=30 * rules.lookback_months)
        parts = [(source.read(spark, start_date, clock.date()), source.view)]
    else:
        parts = [(part.rows, part.source) for part in read_parts(spark, source)]
    return union_by_name(
        *(
            filter_recent_attempts(with_iso_times(df, time_formats), clock, rules, name)
            for df, name in parts
        )
    )


def refresh_history(
    spark: SparkSession,
    source: str | DatabaseView,
    target: str | VersionedFolder,
    clock: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    time_formats: Sequence[str] = (),
) -> Snapshot:
    """Atomically replace the snapshot in ``target``. The old snapshot stays current until the new one is complete.

    Source values are written unchanged, except that timestamps matching ``time_formats`` are converted to ISO.

    A run deletes its own files if it fails, or if the current snapshot is intact and has the same rows, so reruns never
    create duplicates. A process that refreshes repeatedly can reuse one ``VersionedFolder`` with ``keep`` set, which
    deletes its older snapshots after each commit. Superseded snapshots from other processes are only logged.
    """
    clock = clock or datetime.now()
    folder = VersionedFolder(spark, target) if isinstance(target, str) else target
    recent = read_recent_attempts(spark, source, clock, rules, time_formats)
    previous_version = folder.latest()
    with folder.publish(clock=clock.isoformat()) as version:
        version.info.update(write_snapshot(recent, version.path))
        is_new = not (
            previous_version and _has_same_rows(spark, previous_version, version)
        )
        if not is_new:
            folder.withdraw(version)

    snapshot = Snapshot(
        (version if is_new else previous_version).path, version.info["n_rows"], is_new
    )
    log.info(
        "%s %s %d attempts",
        snapshot.path,
        "now holds" if is_new else "already holds the",
        snapshot.n_rows,
    )
    if not snapshot.n_rows:
        log.warning(
            "the source has no attempts within the lookback, so %s is empty",
            snapshot.path,
        )
    if (
        is_new
        and previous_version
        and folder.files.first_visible_name(previous_version.path)
    ):
        log.warning(
            "%s is superseded and can be removed once its readers have finished",
            previous_version.path,
        )
    return snapshot


def list_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """List each snapshot on disk with its ``clock``, whether it is current (``in_force``), row count and time range."""
    folder = VersionedFolder(spark, target)
    current_version = folder.current()
    ts_expr = parse_timestamp("fecha_de_gestion")

    def summarize_version(version: Version) -> DataFrame:
        [part] = read_parts(spark, version.path)
        return part.rows.selectExpr(
            f"{literal(datetime.fromisoformat(version.info['clock']))} AS clock",
            f"{version.number == current_version.number} AS in_force",
            "count(*) AS n_rows",
            f"min({ts_expr}) AS first_attempt_ts",
            f"max({ts_expr}) AS last_attempt_ts",
        )

    return union_by_name(*map(summarize_version, folder.versions()))


def _has_same_rows(spark: SparkSession, old: Version, new: Version) -> bool:
    if any(old.info.get(key) != new.info[key] for key in ("n_rows", "digest")):
        return False
    try:
        read_parts(spark, old.path)
    except DamagedInputError as error:
        log.warning("%s; replacing it", error)
        return False
    return True
