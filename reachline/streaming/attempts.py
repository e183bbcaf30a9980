"""Streaming jobs that ingest and upsert attempt records."""

from functools import cached_property

from pyspark.sql import DataFrame

from reachline.columns import ATTEMPT_COLUMNS, RAW_ATTEMPT_COLUMNS
from reachline.functions.phones import is_valid
from reachline.operators.changes import get_latest_changes, filter_newer_changes
from reachline.operators.cleaning import clean_attempts, filter_without_pushdown
from reachline.plans.history import ATTEMPT_ID_BUCKET
from reachline.schemas import CLEAN_ATTEMPTS_SCHEMA, RAW_VALUES_SCHEMA
from reachline.scratch import materialize
from reachline.sources.feeds import ATTEMPT_CHANGES_FEED
from reachline.storage.tables import AppendTables, KeyedTable
from reachline.streaming.base import StreamJob


class AttemptIngest(StreamJob):
    """Appends cleaned attempts to ``history``, routing those with an invalid phone or no timestamp to ``quarantine``."""

    @cached_property
    def tables(self) -> AppendTables:
        schemas = {
            "history": CLEAN_ATTEMPTS_SCHEMA,
            "quarantine": f"{CLEAN_ATTEMPTS_SCHEMA}, {RAW_VALUES_SCHEMA}, reason string",
        }
        return AppendTables(self.spark, f"{self.folder}/tables", schemas)

    def transform(self, raw: DataFrame) -> DataFrame:
        reason = f"CASE WHEN NOT {is_valid(self.rules)} THEN 'invalid_phone' WHEN attempt_ts IS NULL THEN 'undated' END"
        return clean_attempts(raw, keep=RAW_ATTEMPT_COLUMNS).selectExpr(
            "*", f"{reason} AS reason"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has_batch(batch_id):
            return
        valid, invalid = (
            filter_without_pushdown(batch, predicate)
            for predicate in ("reason IS NULL", "reason IS NOT NULL")
        )
        self.tables.append({"history": valid, "quarantine": invalid}, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return the union of both tables, with ``route`` set to ``accepted`` or the quarantine reason."""
        accepted = self.tables.read("history").selectExpr(
            *ATTEMPT_COLUMNS, "'accepted' AS route"
        )
        return accepted.union(
            self.tables.read("quarantine").selectExpr(*ATTEMPT_COLUMNS, "reason")
        )


class AttemptUpserts(StreamJob):
    """Upserts the latest version of each attempt from a change feed with duplicate and out-of-order events."""

    feed = ATTEMPT_CHANGES_FEED

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"{CLEAN_ATTEMPTS_SCHEMA}, change_id bigint, changed_at timestamp_ntz"
        return KeyedTable(
            self.spark,
            f"{self.folder}/attempts",
            schema,
            ["attempt_id"],
            bucket_by=ATTEMPT_ID_BUCKET,
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        return clean_attempts(raw, keep=["change_id", "changed_at"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        latest_changes = materialize(get_latest_changes(batch), self.spark)
        existing = self.table.read(latest_changes.select("attempt_id"))
        self.table.merge(
            filter_newer_changes(
                latest_changes, existing, ["attempt_id"], ["change_id"]
            ),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()
