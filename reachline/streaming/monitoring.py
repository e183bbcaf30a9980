"""Streaming jobs that monitor call activity and outcomes."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.functions.times import start_of_hour, time_bucket
from reachline.operators import bursts, messages
from reachline.operators.changes import diff_rows
from reachline.operators.cleaning import (
    CLEAN_CODES,
    normalize_for_dedup,
    clean_attempts,
    with_outcome_flags,
    filter_without_pushdown,
)
from reachline.operators.contact_rates import DIRECT_RATE
from reachline.operators.joins import lookup_join
from reachline.schemas import PAIR_KEYS_SCHEMA
from reachline.scratch import materialize
from reachline.storage.tables import AppendTables, KeyedTable
from reachline.streaming.base import StreamJob


class HourlyOutcomes(StreamJob):
    """Counts deduplicated attempts and their outcomes per event-time hour, including late arrivals."""

    kinds = ("direct", "indirect", "failure", "critical")
    n_salts = 1024

    @cached_property
    def table(self) -> KeyedTable:
        counts_ddl = ", ".join(f"n_{name} bigint" for name in ("attempts", *self.kinds))
        return KeyedTable(
            self.spark,
            f"{self.folder}/hours",
            f"hour_start timestamp_ntz, {counts_ddl}",
            ["hour_start"],
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        """Deduplicate records and return each one's digest, hour and outcome flags.

        Only digests are kept in state. Records are first deduplicated on a salted key, so that a heavily duplicated
        record does not skew a single task.
        """
        normalized = filter_without_pushdown(
            normalize_for_dedup(raw), "attempt_ts IS NOT NULL"
        )
        value_columns = ", ".join(
            name
            for name in normalized.columns
            if name not in ("attempt_id", "attempt_ts")
        )
        digest = f"unhex(sha2(to_json(struct({value_columns}, string(attempt_ts) AS time)), 256)) AS digest"
        records = with_outcome_flags(
            normalized.selectExpr("attempt_id", "attempt_ts", digest, *CLEAN_CODES),
            self.rules,
        )
        salted = records.selectExpr(
            "digest",
            f"pmod(xxhash64(attempt_id), {self.n_salts}) AS salt",
            f"{start_of_hour('attempt_ts')} AS hour_start",
            *(f"is_{kind}" for kind in self.kinds),
        )
        return salted.dropDuplicates(["digest", "salt"]).dropDuplicates(["digest"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        count_exprs = exprs(
            "count(*) AS n_attempts",
            *(f"count_if(is_{kind}) AS n_{kind}" for kind in self.kinds),
        )
        batch_counts = materialize(
            batch.groupBy("hour_start").agg(*count_exprs), self.spark
        )
        if not self.table.has_batch(batch_id):
            by_hour = batch_counts.unionByName(
                self.table.read(batch_counts.select("hour_start"))
            ).groupBy("hour_start")
            self.table.merge(
                by_hour.agg(
                    *exprs(*(f"sum({c}) AS {c}" for c in batch_counts.columns[1:]))
                ),
                batch_id=batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read().selectExpr("*", DIRECT_RATE)


class RedialBursts(StreamJob):
    """Sessionizes each pair's attempts into bursts, with at most ``gap`` between consecutive attempts.

    Bursts of every size are stored, since a late attempt can extend one or merge two. The result includes only those
    with at least ``min_attempts`` attempts.
    """

    gap = timedelta(minutes=30)
    min_attempts = 3
    key = (*PAIR_KEY, "first_ts")

    @cached_property
    def table(self) -> KeyedTable:
        counts_ddl = ", ".join(f"{name} bigint" for name in bursts.BURST_COUNTS)
        schema = f"{PAIR_KEYS_SCHEMA}, first_ts timestamp_ntz, last_ts timestamp_ntz, {counts_ddl}"
        return KeyedTable(
            self.spark,
            f"{self.folder}/bursts",
            schema,
            self.key,
            bucket_by=", ".join(PAIR_KEY),
        )

    def transform(self, raw: DataFrame) -> DataFrame:
        return clean_attempts(raw)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            return
        partial_bursts = bursts.build_partial_bursts(batch, self.gap, self.rules)
        if not self.table.version():
            self.table.replace(
                bursts.merge_bursts(partial_bursts, self.gap), batch_id=batch_id
            )
            return
        partial_bursts = materialize(partial_bursts, self.spark)
        existing = materialize(
            bursts.find_adjacent_bursts(
                self.table.read(partial_bursts.select(*PAIR_KEY).distinct()),
                partial_bursts,
                self.gap,
            )
        )
        merged = bursts.merge_bursts(existing.unionByName(partial_bursts), self.gap)
        self.table.merge(
            diff_rows(existing, merged, self.key),
            delete_if="is_gone",
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().filter(f"n_attempts >= {self.min_attempts}")


class SmsFollowups(StreamJob):
    """Joins each SMS to the same customer's direct contacts in the following three days (``within``)."""

    within = timedelta(hours=72)

    @cached_property
    def tables(self) -> AppendTables:
        schemas = {
            "events": f"bucket bigint, attempt_id bigint, {PAIR_KEYS_SCHEMA}, attempt_ts timestamp_ntz, is_sms boolean",
            "matches": (
                "sms_id bigint, contact_id bigint, customer_id bigint,"
                " sms_ts timestamp_ntz, contact_ts timestamp_ntz, same_phone boolean"
            ),
        }
        return AppendTables(self.spark, f"{self.folder}/tables", schemas)

    def transform(self, raw: DataFrame) -> DataFrame:
        events = messages.select_messages_and_contacts(clean_attempts(raw), self.rules)
        return events.selectExpr(
            f"{time_bucket('attempt_ts', self.within)} AS bucket", "*"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self.tables.has_batch(batch_id):
            return
        events = materialize(batch, self.spark)
        if events.isEmpty():
            return
        existing = self.tables.read("events")
        if self.tables.version():
            join_keys = events.selectExpr(
                "customer_id", "explode(sequence(bucket - 1, bucket + 1)) AS bucket"
            )
            # The date range bounds the number of buckets collected. Filtering on them enables Parquet data skipping.
            buckets = [
                bucket for (bucket,) in join_keys.select("bucket").distinct().collect()
            ]
            candidates = existing.filter(f"bucket IN ({', '.join(map(str, buckets))})")
            existing = materialize(
                lookup_join(
                    candidates,
                    materialize(join_keys.distinct()),
                    on=join_keys.columns,
                    how="semi",
                )
            )
        matches = messages.match_new_followups(events, existing, self.within)
        self.tables.append({"events": events, "matches": matches}, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.tables.read("matches")
