"""Streaming jobs match batch results on out-of-order micro-batches, with no data loss or duplicates on restart."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reachline.errors import ConfigurationError
from reachline.model.scorecard import scorecard
from reachline.operators import ranking
from reachline.queries.folder import DataFolder
from reachline.streaming.attempts import AttemptIngest, AttemptUpserts
from reachline.streaming.dialer import LiveDialerList
from reachline.streaming.monitoring import HourlyOutcomes, RedialBursts, SmsFollowups
from reachline.streaming.rules import BlacklistAlerts, PairRules, SuppressedPhones
from tests.samples import DIRECT, NO_CONTACT
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    stop,
    collect_sorted_tuples,
    write_folder,
)

PHONE = "987654321"


class StreamInputFolder:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, folder, table_name: str = "attempts"):
        folder.mkdir()
        self.path = str(folder)
        self.rows = []
        self._table = table_name

    def deliver(self, rows) -> str:
        self.rows += rows
        staging_path = f"{self.path}/_arriving"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        os.utime(staging_path, (len(self.rows), len(self.rows)))
        os.rename(staging_path, f"{self.path}/{len(self.rows)}.parquet")
        return self.path

    def deliver_attempts(self, *attempts) -> str:
        return self.deliver(
            [(len(self.rows) + i, *row) for i, row in enumerate(attempts)]
        )


@pytest.fixture
def inbox(tmp_path):
    return StreamInputFolder(tmp_path / "inbox")


def live_list(spark, folder: str, data: DataFolder, scorer=scorecard) -> LiveDialerList:
    job = LiveDialerList(spark, folder, scorer)
    job.prepare(data.portfolio(history=False))
    return job


JOBS = {
    "stream_ingest_attempts": lambda spark, folder, data: AttemptIngest(spark, folder),
    "stream_attempt_upserts": lambda spark, folder, data: AttemptUpserts(spark, folder),
    "stream_pair_rules": lambda spark, folder, data: PairRules(spark, folder),
    "stream_suppressed_phones": lambda spark, folder, data: SuppressedPhones(
        spark, folder
    ),
    "stream_hourly_outcomes": lambda spark, folder, data: HourlyOutcomes(spark, folder),
    "stream_redial_bursts": lambda spark, folder, data: RedialBursts(spark, folder),
    "stream_sms_followups": lambda spark, folder, data: SmsFollowups(spark, folder),
    "stream_blacklist_alerts": lambda spark, folder, data: BlacklistAlerts(
        spark, folder, data.blacklist()
    ),
    "stream_dialer_list": live_list,
}


def test_quarantine_preserves_raw_values_and_rejection_reason(spark, tmp_path, inbox):
    job = AttemptIngest(spark, str(tmp_path / "job"))
    job.catch_up(
        inbox.deliver_attempts(
            ("1", " 12.0", "", "never", ""), ("1", PHONE, "", "never", "")
        )
    )
    assert collect_sorted_tuples(
        job.tables.read("quarantine"), "telefono", "fecha_de_gestion", "reason"
    ) == [
        (" 12.0", "never", "invalid_phone"),
        (PHONE, "never", "undated"),
    ]


def test_running_stream_processes_new_files(spark, tmp_path, inbox):
    job = PairRules(spark, str(tmp_path / "job"))
    query = job.start(job.read_files(inbox.path), every="100 milliseconds")
    try:
        for expected in (1, 2):
            inbox.deliver_attempts(("1", PHONE, "FAILED", None, NO_CONTACT))
            query.processAllAvailable()
            assert collect_sorted_tuples(job.result(), "n_critical") == [(expected,)]
    finally:
        query.stop()


def test_rejects_existing_tables_without_checkpoint(spark, tmp_path, inbox):
    AttemptIngest(spark, str(tmp_path / "job")).catch_up(
        inbox.deliver_attempts(("1", PHONE, "", "2026-03", ""))
    )
    shutil.copytree(
        tmp_path / "job", tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(ConfigurationError, match="new folder"):
        AttemptIngest(spark, str(tmp_path / "copy")).catch_up(inbox.path)


def test_suppressed_phone_is_emitted_once_when_threshold_is_reached(
    spark, tmp_path, inbox
):
    job = SuppressedPhones(spark, str(tmp_path / "job"))
    failed_attempt = ("1", PHONE, "FAILED", None, NO_CONTACT)
    assert (
        collect_sorted_tuples(
            job.catch_up(inbox.deliver_attempts(failed_attempt, failed_attempt))
        )
        == []
    )
    assert collect_sorted_tuples(
        job.catch_up(inbox.deliver_attempts(failed_attempt))
    ) == [(PHONE, "FAILED")]
    assert collect_sorted_tuples(
        job.catch_up(inbox.deliver_attempts(failed_attempt))
    ) == [(PHONE, "FAILED")]


def test_late_arriving_attempt_merges_two_bursts(spark, tmp_path, inbox):
    job = RedialBursts(spark, str(tmp_path / "job"))

    def ingest_and_collect_bursts(*times: str) -> list[tuple]:
        path = inbox.deliver_attempts(
            *(("1", PHONE, "BUSY", f"2026-03-08 {time}", NO_CONTACT) for time in times)
        )
        return collect_sorted_tuples(
            job.catch_up(path), "right(string(first_ts), 8)", "n_attempts"
        )

    initial_bursts = ingest_and_collect_bursts(
        "01:00", "01:30", "01:30", "02:30", "02:31", "03:01", "03:31:00.000001"
    )
    assert initial_bursts == [("01:00:00", 3), ("02:30:00", 3)]
    assert ingest_and_collect_bursts("02:00") == [("01:00:00", 7)]


def test_live_list_drops_customer_after_failures_and_restores_on_direct_contact(
    spark, tmp_path, inbox
):
    data = DataFolder(
        spark, write_folder(tmp_path / "data", line_status=[("1", PHONE, "SI")])
    )
    job = live_list(spark, str(tmp_path / "job"), data)
    expected = [("00000001", PHONE, "", "")]
    assert collect_sorted_tuples(job.result()) == expected

    failed_attempt = ("1", PHONE, "FAILED", "2026-03-01", NO_CONTACT)
    job.table.merge = stop
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(inbox.deliver_attempts(failed_attempt, failed_attempt))
    job = live_list(spark, str(tmp_path / "job"), data)
    assert collect_sorted_tuples(job.catch_up(inbox.path)) == expected

    assert (
        collect_sorted_tuples(job.catch_up(inbox.deliver_attempts(failed_attempt)))
        == []
    )
    assert (
        collect_sorted_tuples(
            job.catch_up(inbox.deliver_attempts(("1", PHONE, "", "2025-01-01", DIRECT)))
        )
        == expected
    )


def test_new_day_reranks_customers_without_new_attempts(spark, tmp_path, inbox):
    def score_with_failure_cooldown(df):
        return df.selectExpr(
            "*",
            "if(n_attempts = 0, 0.5D, double(days_since_failure > 3)) AS probability",
        )

    data = DataFolder(
        spark, write_folder(tmp_path / "data", line_status=[("1", "14000000", "SI")])
    )
    job = live_list(spark, str(tmp_path / "job"), data, score_with_failure_cooldown)
    initial_df = job.catch_up(
        inbox.deliver_attempts(("1", PHONE, "BUSY", "2026-03-01", NO_CONTACT))
    )
    assert collect_sorted_tuples(initial_df) == [("00000001", "14000000", PHONE, "")]

    reranked_df = job.catch_up(
        inbox.deliver_attempts(("2", "bad", "BUSY", "2026-03-09", NO_CONTACT))
    )

    assert collect_sorted_tuples(reranked_df) == [("00000001", PHONE, "14000000", "")]
    all_attempts_df = DataFolder(
        spark, write_folder(tmp_path / "all", attempts=inbox.rows)
    ).attempts()
    scored_df = ranking.score_portfolio(
        data.portfolio().with_attempts(all_attempts_df), score_with_failure_cooldown
    )
    assert_same_rows(
        reranked_df, ranking.with_padded_id(ranking.dialer_list(scored_df))
    )


def test_same_day_batch_rescores_only_dialed_phones(spark, tmp_path, inbox):
    scored_row_counts = []

    def scorecard_spy(df):
        scored_row_counts.append(df.count())
        return scorecard(df)

    phones = [("0", f"9{i:08d}", "SI") for i in range(50)]
    data = DataFolder(spark, write_folder(tmp_path, line_status=phones))
    job = live_list(spark, str(tmp_path / "job"), data, scorecard_spy)
    for phone in ("900000030", "900000040"):
        dialer_list_df = job.catch_up(
            inbox.deliver_attempts(
                ("0", phone, "", f"2026-03-01 09:{phone[-2:]}", DIRECT)
            )
        )
    assert scored_row_counts == [50, 50, 1]
    assert collect_sorted_tuples(dialer_list_df) == [
        ("00000000", "900000040", "900000030", "900000000")
    ]
