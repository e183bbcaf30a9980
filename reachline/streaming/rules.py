"""Streaming jobs that apply the campaign rules as attempts arrive."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import PAIR_KEY
from reachline.operators.cleaning import get_blocked_pairs, clean_attempts
from reachline.operators.ivr import find_repeated_failures
from reachline.operators.joins import lookup_join
from reachline.operators.totals import compute_pair_totals, with_rule_state
from reachline.rules import DEFAULT_RULES, Rules
from reachline.schemas import PAIR_KEYS_SCHEMA
from reachline.scratch import materialize
from reachline.storage.tables import AppendTables, KeyedTable
from reachline.streaming.base import StreamJob

_RULE_STATE_SCHEMA = (
    f"{PAIR_KEYS_SCHEMA}, n_attempts bigint, n_critical bigint, last_attempt_ts timestamp_ntz,"
    " last_success_ts timestamp_ntz, last_success_outcome string, bonus int, meets_discard_rule boolean"
)


class PairRules(StreamJob):
    """Maintains each pair's bonus and discard state, using the same aggregation as the batch ranking."""

    output_mode = "update"

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/pairs", _RULE_STATE_SCHEMA, PAIR_KEY
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        state = with_rule_state(
            compute_pair_totals(clean_attempts(raw), self.rules), self.rules
        )
        return state.selectExpr(*self.table.columns)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # The upsert is idempotent. A replayed batch must still run to bring Spark's state store up to date.
        self.table.merge(batch, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class SuppressedPhones(StreamJob):
    """Emits each (phone, critical code) combination once, in the batch where its count reaches the threshold."""

    output_mode = "update"

    @cached_property
    def tables(self) -> AppendTables:
        return AppendTables(
            self.spark,
            f"{self.folder}/tables",
            {"announcements": "phone string, detail string"},
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        return find_repeated_failures(clean_attempts(raw), self.rules).drop(
            "n_failures"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        at_threshold = materialize(batch, self.spark)
        if not self.tables.has_batch(batch_id):
            newly_suppressed = at_threshold.join(
                self.result(), ["phone", "detail"], "anti"
            )
            self.tables.append({"announcements": newly_suppressed}, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.tables.read("announcements")


class BlacklistAlerts(StreamJob):
    """Emits an alert for every attempt on a phone that is blacklisted for its customer."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        blacklist: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder, rules)
        self._blocked = materialize(
            get_blocked_pairs(blacklist.filter("phone IS NOT NULL"))
        )
        schema = f"attempt_id bigint, {PAIR_KEYS_SCHEMA}, attempt_ts timestamp_ntz, motivo string"
        self.tables = AppendTables(spark, f"{folder}/tables", {"alerts": schema})

    def transform(self, raw: DataFrame) -> DataFrame:
        return clean_attempts(raw).selectExpr("attempt_id", *PAIR_KEY, "attempt_ts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has_batch(batch_id):
            return
        alerts = lookup_join(batch, self._blocked, on=PAIR_KEY, how="inner")
        self.tables.append({"alerts": alerts}, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.tables.read("alerts")
