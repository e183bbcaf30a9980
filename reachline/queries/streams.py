"""Queries that run a streaming job over an entire table and return the job's final result."""

from pyspark.sql import DataFrame, SparkSession

from reachline.model.scorecard import scorecard
from reachline.queries.folder import DataFolder
from reachline.scratch import new_scratch_path
from reachline.streaming.attempts import AttemptIngest, AttemptUpserts
from reachline.streaming.base import StreamJob
from reachline.streaming.dialer import LiveDialerList
from reachline.streaming.monitoring import HourlyOutcomes, RedialBursts, SmsFollowups
from reachline.streaming.rules import BlacklistAlerts, PairRules, SuppressedPhones


def _run_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str, table: str = "attempts"
) -> DataFrame:
    return job(spark, new_scratch_path(spark, "stream")).catch_up(
        DataFolder(spark, data_dir).path(table)
    )


def stream_ingest_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming attempts, append the valid ones to the history and quarantine the rest."""
    return _run_stream(AttemptIngest, spark, data_dir)


def stream_attempt_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert attempts from the change feed, keeping the latest version of each."""
    return _run_stream(AttemptUpserts, spark, data_dir, "attempt_feed")


def stream_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each pair's bonus and discard state as attempts arrive."""
    return _run_stream(PairRules, spark, data_dir)


def stream_suppressed_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a phone for IVR suppression as soon as its count for any one critical code reaches the threshold."""
    return _run_stream(SuppressedPhones, spark, data_dir)


def stream_hourly_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, contacts and failures per hour over the deduplicated attempt stream."""
    return _run_stream(HourlyOutcomes, spark, data_dir)


def stream_redial_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of rapid redials, which waste capacity and push a phone over the failure threshold."""
    return _run_stream(RedialBursts, spark, data_dir)


def stream_sms_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match SMS messages to the direct contacts that follow within three days."""
    return _run_stream(SmsFollowups, spark, data_dir)


def stream_blacklist_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for every attempt on a blacklisted customer-phone pair."""
    data = DataFolder(spark, data_dir)
    return BlacklistAlerts(
        spark, new_scratch_path(spark, "stream"), data.blacklist()
    ).catch_up(data.path("attempts"))


def stream_dialer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the dialer list from the master tables, then re-rank customers with the scorecard as attempts arrive."""
    data = DataFolder(spark, data_dir)
    job = LiveDialerList(spark, new_scratch_path(spark, "stream"), scorecard)
    job.prepare(data.portfolio(history=False))
    return job.catch_up(data.path("attempts"))
