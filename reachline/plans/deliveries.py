"""Load uploads, the change feed and line checks into tables, then publish the dialer list and the IVR load file.

Every step is idempotent and deliveries can arrive in any order, so an interrupted run can simply be restarted.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.functions.times import parse_date
from reachline.operators.changes import filter_newer_changes
from reachline.operators.joins import union_by_name
from reachline.operators.ranking import Scorer
from reachline.plans.extract import filter_recent_attempts
from reachline.plans.history import StoredHistory
from reachline.plans.ingest import ingest_attempt_files, ingest_workbooks
from reachline.plans.ivr import IvrRun, run_ivr_campaign
from reachline.plans.line_status import StoredLineStatus
from reachline.plans.rank import RankingRun, rank_contacts
from reachline.rules import DEFAULT_RULES, Rules
from reachline.schemas import PAIR_KEYS_SCHEMA
from reachline.scratch import materialize, scratch_scope
from reachline.session import run_concurrently
from reachline.sources import inputs
from reachline.storage.tables import KeyedTable


@dataclass(frozen=True)
class Deliveries:
    """Incoming data. Uploads are given as folder paths or as DataFrames with one file per row."""

    attempt_files: DataFrame | str
    workbooks: DataFrame | str
    feed: DataFrame
    line_checks: DataFrame


def dial_from_deliveries(
    spark: SparkSession,
    initial_paths: inputs.InputPaths,
    deliveries: Deliveries,
    clock: datetime,
    scorer: Scorer,
    output: str,
    ivr_blacklist: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> tuple[RankingRun, IvrRun]:
    """Update the ``tables`` under ``output``, then publish ``ranking`` and ``ivr`` from them."""
    table_paths = store_deliveries(
        spark, initial_paths, deliveries, clock, f"{output}/tables", rules
    )
    ranking, ivr = run_concurrently(
        spark,
        lambda: rank_contacts(
            spark, table_paths, scorer, f"{output}/ranking", rules=rules
        ),
        lambda: run_ivr_campaign(
            spark, table_paths, scorer, f"{output}/ivr", ivr_blacklist, rules
        ),
    )
    return ranking, ivr


def store_deliveries(
    spark: SparkSession,
    initial_paths: inputs.InputPaths,
    deliveries: Deliveries,
    clock: datetime,
    folder: str,
    rules: Rules = DEFAULT_RULES,
) -> inputs.InputPaths:
    """Merge the initial inputs and deliveries into the tables in ``folder``, and return paths for downstream jobs.

    Each reference table has one row per pair. A pair is active if any row marks it active and no check overrides it,
    keeps its latest activation date, and is blocked if any row has a reason. The initial history is read only on the
    first run.
    """

    def store_history() -> None:
        history = StoredHistory(spark, f"{folder}/history", rules)
        if not history.table.version():
            attempts = inputs.read_raw_history(
                spark,
                initial_paths.history,
                initial_paths.time_formats,
                initial_paths.needs_history,
            )
            history.load(filter_recent_attempts(attempts, clock, rules))
        history.merge(deliveries.feed, clock)

    def store_reference_tables() -> None:
        entries = ingest_workbooks(
            spark, deliveries.workbooks, f"{folder}/workbooks"
        ).read("entries")

        def union_entries(df: DataFrame, value_column: str) -> DataFrame:
            return union_by_name(
                df, entries.filter(f"{value_column} IS NOT NULL")
            ).select(*PAIR_KEY, value_column)

        def store_status() -> None:
            status = StoredLineStatus(spark, f"{folder}/line_status", rules)
            status.add_sheet(
                union_entries(
                    inputs.read_line_status(spark, initial_paths.line_status), "activo"
                )
            )
            status.merge(deliveries.line_checks)

        activations = inputs.read_activations(
            spark, initial_paths.activations, initial_paths.time_formats
        )
        parsed_activations = activations.selectExpr(
            "*", f"{parse_date('fecha_act')} AS activated_on"
        )
        blocked = inputs.read_blacklist(spark, initial_paths.blacklist).filter(
            "motivo IS NOT NULL"
        )
        run_concurrently(
            spark,
            store_status,
            lambda: _upsert_max_value(
                union_entries(parsed_activations, "activated_on"),
                f"{folder}/activations",
            ),
            lambda: _upsert_max_value(
                union_entries(blocked, "motivo"), f"{folder}/blacklist"
            ),
        )

    def store_uploads() -> None:
        ingest_attempt_files(spark, deliveries.attempt_files, f"{folder}/uploads")

    with scratch_scope(spark):
        run_concurrently(spark, store_history, store_reference_tables, store_uploads)
    reference_paths = (
        f"{folder}/{name}" for name in ("line_status", "activations", "blacklist")
    )
    return inputs.InputPaths(
        *reference_paths, history=[f"{folder}/history", f"{folder}/uploads"]
    )


def _upsert_max_value(df: DataFrame, folder: str) -> None:
    """Upsert ``df`` into the table in ``folder``, keeping the maximum of the last column for each pair."""
    value_column, dtype = df.dtypes[-1]
    table = KeyedTable(
        df.sparkSession, folder, f"{PAIR_KEYS_SCHEMA}, {value_column} {dtype}", PAIR_KEY
    )
    max_values = df.groupBy(*PAIR_KEY).agg(
        *exprs(f"max({value_column}) AS {value_column}")
    )
    if not table.version():
        table.replace(max_values)
        return
    max_values = materialize(max_values)
    table.merge(
        filter_newer_changes(
            max_values,
            table.read(max_values.select(*PAIR_KEY)),
            PAIR_KEY,
            [value_column],
        )
    )
