"""Incrementally update the attempt history and pair totals from a change feed, avoiding a full extract."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import (
    ATTEMPT_COLUMNS,
    PAIR_KEY,
    RAW_ATTEMPT_COLUMNS,
    TOTAL_COUNT_COLUMNS,
    TOTAL_TIMESTAMP_COLUMNS,
)
from reachline.errors import DamagedInputError, MissingInputError
from reachline.functions.sql import any_of, exprs
from reachline.operators.changes import get_latest_changes
from reachline.operators.cleaning import clean_attempts
from reachline.operators.joins import lookup_join, split_by_keys, union_by_name
from reachline.operators.totals import compute_pair_totals
from reachline.plans.extract import lookback_start
from reachline.rules import DEFAULT_RULES, Rules
from reachline.schemas import (
    CLEAN_ATTEMPTS_SCHEMA,
    PAIR_TOTALS_SCHEMA,
    RAW_VALUES_SCHEMA,
)
from reachline.scratch import materialize, scratch_scope
from reachline.session import small_tasks
from reachline.storage.tables import KeyedTable

log = logging.getLogger(__name__)

_STORED_ATTEMPTS_SCHEMA = f"{CLEAN_ATTEMPTS_SCHEMA}, {RAW_VALUES_SCHEMA}, change_id bigint, is_expired boolean"

# IDs increase in arrival order, so new attempts fall into a few range buckets, as do attempts that expire together.
ATTEMPT_ID_BUCKET = "attempt_id DIV 1000000"


class StoredHistory:
    """A table of the current raw and cleaned values of each attempt, with its latest ``change_id``.

    An expired attempt that was changed by the feed leaves a tombstone with its ``attempt_id`` and ``change_id``, so an
    older, late-arriving change cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.table = KeyedTable(
            spark,
            folder,
            _STORED_ATTEMPTS_SCHEMA,
            ["attempt_id"],
            bucket_by=ATTEMPT_ID_BUCKET,
            is_compact=True,
        )
        self._spark = spark
        self._rules = rules

    def load(self, raw_attempts: DataFrame) -> None:
        """Overwrite the history with a full load of ``raw_attempts``."""
        attempts = clean_attempts(
            raw_attempts,
            keep=[
                *RAW_ATTEMPT_COLUMNS,
                "bigint(NULL) AS change_id",
                "false AS is_expired",
            ],
        )
        self.table.replace(attempts, is_stored=True, load_no=self.load_no() + 1)

    def load_no(self) -> int:
        """Return the number of full loads so far."""
        return self.table.notes().get("load_no", 0)

    def read(
        self, keys: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the attempts, excluding tombstones. See ``KeyedTable.read`` for the arguments."""
        return (
            self.table.read(keys, version).filter("NOT is_expired").drop("is_expired")
        )

    def merge(self, feed: DataFrame, clock: datetime | None = None) -> dict[str, int]:
        """Merge a change feed and return the counts of ``inserted``, ``updated`` and ``deleted`` attempts.

        If ``clock`` is given, the same merge deletes attempts that are undated or older than the lookback window.
        Merging is idempotent, and the parts of a feed can be applied in any order.
        """
        with scratch_scope(self._spark), small_tasks(feed):
            delete_condition = "is_expired AND change_id IS NULL"
            changes = self.table.merge(
                self._changes(feed, clock),
                delete_if=delete_condition,
                load_no=self.load_no(),
            )
            counts = changes.selectExpr(
                "count_if(NOT was_live AND NOT is_expired) AS inserted",
                "count_if(was_live AND NOT is_expired) AS updated",
                "count_if(was_live AND is_expired) AS deleted",
            ).first()
        log.info("merged the feed into the history: %s", counts.asDict())
        return counts.asDict()

    def _changes(self, feed: DataFrame, clock: datetime | None) -> DataFrame:
        """Return the rows to merge, with their previous (``was_live``) and new (``is_expired``) state."""
        is_live = (
            "true"
            if clock is None
            else f"coalesce(attempt_ts >= {lookback_start(clock, self._rules)}, false)"
        )
        latest_changes = materialize(
            clean_attempts(
                get_latest_changes(feed), keep=[*RAW_ATTEMPT_COLUMNS, "change_id"]
            )
        )
        stored = self.table.read(latest_changes.select("attempt_id")).selectExpr(
            "attempt_id", "change_id AS stored_change_id", "NOT is_expired AS was_live"
        )
        changes = latest_changes.join(stored, "attempt_id", "left").filter(
            "coalesce(change_id > stored_change_id, true)"
        )
        if clock is not None:
            expired = self.read().filter(
                f"attempt_ts IS NULL OR attempt_ts < {lookback_start(clock, self._rules)}"
            )
            deletes = expired.selectExpr("attempt_id", "change_id", "true AS was_live")
            changes = union_by_name(
                changes,
                deletes.join(changes.select("attempt_id"), "attempt_id", "anti"),
            )

        value_exprs = (
            f"if({is_live}, {name}, NULL) AS {name}"
            for name in (*ATTEMPT_COLUMNS[1:], *RAW_ATTEMPT_COLUMNS)
        )
        return changes.selectExpr(
            "attempt_id",
            *value_exprs,
            "change_id",
            f"NOT {is_live} AS is_expired",
            "was_live IS TRUE AS was_live",
        )


class StoredTotals:
    """Incrementally maintained per-pair totals for a ``StoredHistory``.

    The table metadata checkpoints the last processed history version, so after an interruption ``update`` applies
    exactly the unprocessed changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: StoredHistory,
        rules: Rules = DEFAULT_RULES,
    ):
        self._table = KeyedTable(
            spark, folder, PAIR_TOTALS_SCHEMA, PAIR_KEY, is_compact=True
        )
        self._spark = spark
        self._history = history
        self._rules = rules

    def read(self) -> DataFrame:
        """Read the totals as of the last ``update``."""
        if not self._table.version():
            raise MissingInputError("no pair totals have been stored yet")
        return self._table.read()

    def update(self) -> None:
        """Apply history changes since the last checkpoint, rewriting only the affected pairs.

        Falls back to a full recompute if the history was reloaded or its intermediate versions are no longer available.
        """
        checkpoint = self._table.notes()
        current_state = {
            "history_version": self._history.table.version(),
            "load_no": self._history.load_no(),
        }
        if checkpoint == current_state:
            return
        if (
            checkpoint.get("history_version")
            and checkpoint["load_no"] == current_state["load_no"]
        ):
            try:
                with scratch_scope(self._spark):
                    self._table.merge(
                        self._revised_pairs(checkpoint["history_version"]),
                        delete_if="n_attempts = 0",
                        **current_state,
                    )
                return
            except DamagedInputError as error:
                log.warning("%s; totalling the whole history again", error)
        self._table.replace(
            compute_pair_totals(self._history.read(), self._rules), **current_state
        )

    def _revised_pairs(self, since_version: int) -> DataFrame:
        """Return updated totals for the pairs changed after ``since_version``.

        Counts are updated by subtracting the replaced attempts and adding the new ones. A maximum is not invertible,
        so a pair is recomputed from the history if and only if it lost the attempt behind one of its max timestamps.
        """
        changed_keys = materialize(self._history.table.keys_merged_since(since_version))
        changes = union_by_name(
            self._history.read(changed_keys, since_version).selectExpr(
                *ATTEMPT_COLUMNS, "'removed' AS role"
            ),
            self._history.read(changed_keys).selectExpr(
                *ATTEMPT_COLUMNS, "'added' AS role"
            ),
        )
        with small_tasks(changes):
            deltas = materialize(
                compute_pair_totals(changes, self._rules, [*PAIR_KEY, "role"])
            )
        stored = self._table.read(deltas.select(*PAIR_KEY)).selectExpr(
            "*", "'stored' AS role"
        )

        def max_for_role(column: str, role: str) -> str:
            return f"max(if(role = '{role}', {column}, NULL))"

        is_max_removed = any_of(
            f"{max_for_role(column, 'removed')} = {max_for_role(column, 'stored')}"
            f" AND coalesce({max_for_role(column, 'added')} < {max_for_role(column, 'stored')}, true)"
            for column in TOTAL_TIMESTAMP_COLUMNS
        )
        agg_exprs = exprs(
            *(
                f"sum(if(role = 'removed', -{column}, {column})) AS {column}"
                for column in TOTAL_COUNT_COLUMNS
            ),
            *(
                f"greatest({max_for_role(column, 'stored')}, {max_for_role(column, 'added')}) AS {column}"
                for column in TOTAL_TIMESTAMP_COLUMNS
            ),
            f"{is_max_removed} IS TRUE AS lost_a_time",
        )
        with small_tasks(stored, deltas):
            updated = materialize(
                union_by_name(stored, deltas).groupBy(*PAIR_KEY).agg(*agg_exprs)
            )
        needs_recompute = "lost_a_time AND n_attempts > 0"
        incremental_totals = updated.filter(f"NOT ({needs_recompute})")
        stale_pairs = updated.filter(needs_recompute).select(*PAIR_KEY)
        if stale_pairs.isEmpty():
            return incremental_totals
        stale_pairs = materialize(stale_pairs)
        candidates, _ = split_by_keys(
            self._history.read().select(*ATTEMPT_COLUMNS), stale_pairs
        )
        matched_attempts = lookup_join(candidates, stale_pairs, on=PAIR_KEY, how="semi")
        return union_by_name(
            incremental_totals, compute_pair_totals(matched_attempts, self._rules)
        )
