"""Streaming job that applies intraday updates to the dialer list."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import PAIR_KEY
from reachline.operators import ranking
from reachline.operators.changes import diff_rows
from reachline.operators.cleaning import clean_attempts, with_iso_times
from reachline.operators.joins import join_on
from reachline.operators.profiles import Portfolio, merge_facts, build_pair_facts
from reachline.operators.totals import compute_pair_totals
from reachline.plans.publish import dialer_table
from reachline.rules import DEFAULT_RULES, Rules
from reachline.schemas import PAIR_FACTS_SCHEMA, PAIR_KEYS_SCHEMA
from reachline.scratch import materialize, scratch_scope
from reachline.storage.tables import KeyedTable
from reachline.streaming.base import StreamJob

_SCORES_SCHEMA = f"{PAIR_KEYS_SCHEMA}, score double, last_success_ts timestamp_ntz"


class LiveDialerList(StreamJob):
    """Updates the dialer list incrementally so that, after each batch, it equals a full ranking of all attempts so far.

    Each batch is merged into the stored pair facts. Only the affected pairs are rescored, and only their customers are
    reranked, using the stored scores. The first batch of a new day is the exception: every pair's recency changes, so
    all scores and ranks are recomputed. In both cases, only changed list rows are written.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: ranking.Scorer,
        rules: Rules = DEFAULT_RULES,
        time_formats: Sequence[str] = (),
    ):
        super().__init__(spark, folder, rules)
        self._scorer = scorer
        self._time_formats = time_formats
        self.facts = KeyedTable(spark, f"{folder}/facts", PAIR_FACTS_SCHEMA, PAIR_KEY)
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORES_SCHEMA, PAIR_KEY, bucket_by="customer_id"
        )
        self.table = dialer_table(spark, f"{folder}/list", rules)

    def prepare(self, portfolio: Portfolio) -> None:
        """Bootstrap the list if it does not exist. The stream must not redeliver the portfolio's attempts."""
        with scratch_scope(self.spark):
            if not self.facts.version():
                facts = materialize(build_pair_facts(portfolio, self.rules))
                self.facts.replace(facts, as_of_day=self._as_of_day(facts))
            if not self.scores.version():
                self.scores.replace(
                    self._scored(self.facts.read()), **self.facts.notes()
                )
        if not self.table.version():
            self.table.replace(
                ranking.dialer_list(self.scores.read(), self.rules),
                **self.facts.notes(),
            )

    def transform(self, raw: DataFrame) -> DataFrame:
        return clean_attempts(with_iso_times(raw, self._time_formats))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        batch_totals = materialize(compute_pair_totals(batch, self.rules), self.spark)
        affected_facts = self.facts.read(batch_totals.select(*PAIR_KEY))
        if not self.facts.has_batch(batch_id):
            affected_facts = materialize(merge_facts(affected_facts, batch_totals))
            self.facts.merge(
                affected_facts,
                batch_id=batch_id,
                as_of_day=self._as_of_day(batch_totals),
            )

        metadata = self.facts.notes()
        is_same_day = metadata["as_of_day"] == self.table.notes().get("as_of_day")
        if not self.scores.has_batch(batch_id) and is_same_day:
            rescored = join_on(
                batch_totals.select(*PAIR_KEY),
                self._scored(affected_facts),
                PAIR_KEY,
                "left",
            )
            self.scores.merge(rescored, delete_if="score IS NULL", **metadata)
        elif not self.scores.has_batch(batch_id):
            self.scores.replace(self._scored(self.facts.read()), **metadata)

        customers = (
            batch_totals.select("customer_id").distinct() if is_same_day else None
        )
        ranked = ranking.dialer_list(self.scores.read(customers), self.rules)
        changes = diff_rows(self.table.read(customers), ranked, ["customer_id"])
        self.table.merge(changes, delete_if="is_gone", **metadata)

    def result(self) -> DataFrame:
        return ranking.with_padded_id(self.table.read())

    def _as_of_day(self, new_totals: DataFrame) -> str | None:
        """Return the latest attempt date across the stored facts and ``new_totals``."""
        latest_date = new_totals.selectExpr(
            "string(date(max(last_attempt_ts)))"
        ).first()[0]
        return max(
            filter(None, (self.facts.notes().get("as_of_day"), latest_date)),
            default=None,
        )

    def _scored(self, facts: DataFrame) -> DataFrame:
        scored = ranking.score_facts(
            facts,
            self._scorer,
            self.facts.notes()["as_of_day"] or date.today(),
            self.rules,
        )
        return materialize(scored.select(*self.scores.columns))
