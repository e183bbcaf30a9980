"""Incremental publishing of the dialer list, sending slot-level changes instead of the full list."""

from pyspark.sql import DataFrame, SparkSession

from reachline.operators.ranking import (
    apply_slot_changes,
    diff_dialer_lists,
    slot_columns,
    with_padded_id,
)
from reachline.rules import DEFAULT_RULES, Rules
from reachline.session import small_tasks
from reachline.storage.tables import KeyedTable
from reachline.storage.versions import VersionedFolder


def dialer_table(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> KeyedTable:
    """Return the dialer list table in ``folder``, keyed by customer."""
    schema = "customer_id bigint, " + ", ".join(
        f"{name} string" for name in slot_columns(rules)
    )
    return KeyedTable(spark, folder, schema, ["customer_id"])


class PublishedList:
    """Stores the published list in ``list`` and each change set sent to the dialer as a version of ``changes``."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self._spark = spark
        self._table = dialer_table(spark, f"{folder}/list", rules)
        self._changes = VersionedFolder(spark, f"{folder}/changes")
        self._rules = rules

    def load(self, dialer_list: DataFrame) -> None:
        """Overwrite the stored list with one that was sent to the dialer as a full load."""
        self._table.replace(dialer_list)

    def publish(self, new_list: DataFrame) -> DataFrame:
        """Diff ``new_list`` against the published list, then write, merge and return the changed slots."""
        latest_version = self._changes.latest()
        if (
            latest_version
            and latest_version.info["list_version"] == self._table.version()
        ):
            # A previous run sent its changes but stopped before merging. The dialer has them, so replay them first.
            self.merge(self._spark.read.parquet(latest_version.path))
        changes = with_padded_id(
            diff_dialer_lists(self._table.read(), new_list, self._rules)
        )
        with small_tasks(changes), self._changes.publish(
            list_version=self._table.version()
        ) as version:
            changes.write.mode("append").parquet(version.path)
        written_changes = self._spark.read.schema(changes.schema).parquet(version.path)
        self.merge(written_changes)
        return written_changes

    def merge(self, changes: DataFrame) -> None:
        """Apply written changes idempotently, deleting customers who are left without phones."""
        keyed_changes = changes.selectExpr(
            "bigint(dni) AS customer_id", "slot", "new_phone"
        )
        updates = apply_slot_changes(
            self._table.read(keyed_changes.select("customer_id")),
            keyed_changes,
            self._rules,
        )
        self._table.merge(
            updates, delete_if=f"concat({', '.join(slot_columns(self._rules))}) = ''"
        )

    def read(self) -> DataFrame:
        return with_padded_id(self._table.read())
