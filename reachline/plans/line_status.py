"""Maintain the line status master table, with one current row per pair, from timestamped line checks."""

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import PAIR_KEY
from reachline.functions.features import line_active
from reachline.functions.sql import exprs
from reachline.operators.changes import filter_newer_changes
from reachline.operators.line_checks import clean_checks, get_latest_checks
from reachline.rules import DEFAULT_RULES, Rules
from reachline.schemas import PAIR_KEYS_SCHEMA, STATUS_UPDATES_SCHEMA
from reachline.scratch import materialize, scratch_scope
from reachline.session import run_concurrently
from reachline.storage.tables import KeyedTable

_STATUS_SCHEMA = (
    f"{PAIR_KEYS_SCHEMA}, line_active int, update_id bigint, checked_at timestamp_ntz"
)


class StoredLineStatus:
    """Stores each pair's status with the check that set it, and quarantines checks that have no timestamp."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._status = KeyedTable(spark, f"{folder}/status", _STATUS_SCHEMA, PAIR_KEY)
        self._quarantine = KeyedTable(
            spark,
            f"{folder}/quarantine",
            f"{STATUS_UPDATES_SCHEMA}, reason string",
            ["update_id"],
        )
        self._rules = rules
        self._notes = {"active_status": rules.active_status}

    def load(self, line_status: DataFrame) -> None:
        """Overwrite the table from the manually maintained master. A line is active if any of its rows is active."""
        self._status.replace(self._unchecked(line_status), **self._notes)

    def add_sheet(self, line_status: DataFrame) -> None:
        """Upsert additional master rows. They never override a status set by a line check."""
        if not self._status.version():
            self.load(line_status)
            return
        with scratch_scope(self._spark):
            incoming = materialize(self._unchecked(line_status))
            stored = self._status.read(incoming.select(*PAIR_KEY))
            priority_expr = "if(checked_at IS NULL, line_active, 2) AS rank"
            changes = filter_newer_changes(
                incoming.selectExpr("*", priority_expr),
                stored.selectExpr("*", priority_expr),
                PAIR_KEY,
                ["rank"],
            )
            self._status.merge(changes, **self._notes)

    def merge(self, raw_checks: DataFrame) -> None:
        """Upsert line checks, ignoring any older than the stored one, so merges are idempotent and order-independent."""

        def upsert_latest_checks() -> None:
            latest_checks = materialize(
                get_latest_checks(clean_checks(raw_checks, self._rules))
            )
            stored = self._status.read(latest_checks.select(*PAIR_KEY))
            self._status.merge(
                filter_newer_changes(
                    latest_checks, stored, PAIR_KEY, ["checked_at", "update_id"]
                ),
                **self._notes,
            )

        undated = (
            raw_checks.filter("checked_at IS NULL")
            .distinct()
            .selectExpr("*", "'undated' AS reason")
        )
        with scratch_scope(self._spark):
            run_concurrently(
                self._spark,
                upsert_latest_checks,
                lambda: self._quarantine.merge(undated),
            )

    def read(self) -> DataFrame:
        return self._status.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def _unchecked(self, line_status: DataFrame) -> DataFrame:
        pairs = line_status.groupBy(*PAIR_KEY).agg(
            *exprs(f"max({line_active('activo', self._rules)}) AS line_active")
        )
        return pairs.selectExpr(
            "*", "bigint(NULL) AS update_id", "NULL::TIMESTAMP_NTZ AS checked_at"
        )
