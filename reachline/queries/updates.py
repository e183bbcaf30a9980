"""Queries that incrementally update stored tables from the change feed and timestamped line checks."""

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import ATTEMPT_COLUMNS
from reachline.model.scorecard import scorecard
from reachline.operators import line_checks, ranking
from reachline.plans import deliveries
from reachline.plans.history import StoredHistory, StoredTotals
from reachline.plans.line_status import StoredLineStatus
from reachline.plans.publish import PublishedList
from reachline.plans.rank import rank_contacts
from reachline.queries.folder import FEED_CLOCK, DataFolder
from reachline.scratch import new_scratch_path
from reachline.session import run_concurrently
from reachline.storage.exports import read_dialer_list


def _updated_totals(data: DataFolder) -> DataFrame:
    history = StoredHistory(data.spark, new_scratch_path(data.spark, "history"))
    totals = StoredTotals(data.spark, new_scratch_path(data.spark, "totals"), history)
    history.load(data.raw_attempts())
    totals.update()
    history.merge(data.feed())
    totals.update()
    return totals.read()


def merge_attempt_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored six-month history, advancing the window by one week."""
    data = DataFolder(spark, data_dir)
    history = data.extracted_history(new_scratch_path(spark, "history"))
    history.merge(data.feed(), FEED_CLOCK)
    return history.read().selectExpr(*ATTEMPT_COLUMNS, "change_id")


def update_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every pair's totals, then incrementally update those affected by the change feed."""
    return _updated_totals(DataFolder(spark, data_dir)).drop("last_attempt_ts")


def rank_from_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, then rank with the scorecard using the stored totals instead of the attempts."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "ranking")
    run = rank_contacts(
        spark,
        data.paths(history=False),
        scorecard,
        output_path,
        totals=_updated_totals(data),
    )
    return read_dialer_list(spark, f"{run.path}/dialer_list")


def publish_dialer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed, then publish only the changed dialer slots and merge them into the published list."""
    data = DataFolder(spark, data_dir)
    history_path = new_scratch_path(spark, "history")
    history, portfolio = run_concurrently(
        spark,
        lambda: data.extracted_history(history_path),
        lambda: data.portfolio(history=False),
    )

    def build_current_list() -> DataFrame:
        return ranking.dialer_list(
            ranking.score_portfolio(portfolio.with_attempts(history.read()), scorecard)
        )

    published = PublishedList(spark, new_scratch_path(spark, "published"))
    previous_list_df = build_current_list()
    run_concurrently(
        spark,
        lambda: published.load(previous_list_df),
        lambda: history.merge(data.feed(), FEED_CLOCK),
    )
    return published.publish(build_current_list())


def upsert_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert timestamped line checks into the status master table, keeping the latest row per pair."""
    data = DataFolder(spark, data_dir)
    status = StoredLineStatus(spark, new_scratch_path(spark, "line-status"))
    status.load(data.line_status())
    status.merge(data.status_updates())
    return status.read()


def line_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert timestamped line checks into validity periods for each line's active or inactive status."""
    return line_checks.build_status_periods(
        line_checks.clean_checks(DataFolder(spark, data_dir).status_updates())
    )


def status_at_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt with the line status as of the attempt time, rather than the current status."""
    data = DataFolder(spark, data_dir)
    return line_checks.status_at_attempt(
        data.attempts(), line_checks.clean_checks(data.status_updates())
    )


def dial_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all four delivery types and return the resulting dialer and IVR slots, ranked with the scorecard."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "deliveries")
    uploads = data.table("attempt_files"), data.table("workbooks")
    inputs = deliveries.Deliveries(*uploads, data.feed(), data.status_updates())
    dialer_run, ivr_run = deliveries.dial_from_deliveries(
        spark, data.paths(), inputs, FEED_CLOCK, scorecard, output_path
    )
    slot_columns = ("customer_id", "slot", "phone")
    dialer_slots_df = ranking.select_listed_pairs(dialer_run.scored).selectExpr(
        "'dialer' AS channel", *slot_columns, "score"
    )
    slots_df = dialer_slots_df.union(
        ivr_run.selection.selectExpr("'ivr'", *slot_columns, "probability")
    )
    return ranking.with_padded_id(slots_df).select(
        "channel", "dni", "slot", "phone", "score"
    )
