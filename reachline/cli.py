"""Command-line interface. Run with ``python -m reachline <command>`` or through ``spark-submit``."""

import argparse
import json
import logging
import os
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reachline.errors import ConfigurationError, InvalidInputError, ReachlineError
from reachline.model.forest import DEFAULT_FOREST, ForestSettings
from reachline.model.scorecard import scorecard
from reachline.model.store import load_scorer
from reachline.operators.cleaning import clean_attempts
from reachline.operators.profiles import build_pair_facts
from reachline.operators.ranking import Scorer, dialer_list, score_facts
from reachline.operators.sketches import reach_between, reach_by_month
from reachline.plans import (
    calling,
    daily,
    deliveries,
    extract,
    ingest,
    ivr,
    preflight,
    rank,
    reconcile,
    release,
    train,
)
from reachline.plans.backfill import FeatureBackfill
from reachline.plans.history import StoredHistory, StoredTotals
from reachline.plans.line_status import StoredLineStatus
from reachline.plans.publish import PublishedList
from reachline.plans.reach import reach_table, store_daily_reach
from reachline.plans.repair import recover_unidentified_attempts
from reachline.queries.catalog import all_queries
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import build_session, build_local_session
from reachline.sources import inputs
from reachline.sources.database import DatabaseView
from reachline.storage.versions import VersionedFolder
from reachline.streaming.attempts import AttemptIngest, AttemptUpserts
from reachline.streaming.base import StreamJob
from reachline.streaming.dialer import LiveDialerList
from reachline.streaming.monitoring import HourlyOutcomes, RedialBursts, SmsFollowups
from reachline.streaming.rules import BlacklistAlerts, PairRules, SuppressedPhones

PASSWORD_ENV_VAR = "REACHLINE_DB_PASSWORD"

_STREAMING_JOBS = {
    "ingest": AttemptIngest,
    "upserts": AttemptUpserts,
    "pair-rules": PairRules,
    "suppressed-phones": SuppressedPhones,
    "hourly-outcomes": HourlyOutcomes,
    "redial-bursts": RedialBursts,
    "sms-followups": SmsFollowups,
}

Arguments = argparse.Namespace


def _get_or_create_session(args: Arguments) -> SparkSession:
    active_session = SparkSession.getActiveSession()
    return active_session or (
        build_local_session(args.cores, args.memory) if args.cores else build_session()
    )


def _build_input_paths(args: Arguments) -> inputs.InputPaths:
    optional_names = ("blacklist", "history", "sample", "needs_history")
    optional_args = {
        name: value for name, value in vars(args).items() if name in optional_names
    }
    return inputs.InputPaths(
        args.line_status,
        args.activations,
        **optional_args,
        time_formats=args.time_formats,
    )


def _resolve_source(args: Arguments) -> str | DatabaseView:
    if args.jdbc_url is None:
        return args.source
    password = os.environ.get(PASSWORD_ENV_VAR)
    return DatabaseView(
        args.jdbc_url, args.source, args.user, password, n_connections=args.connections
    )


def _scorer(spark: SparkSession, args: Arguments) -> Scorer:
    return scorecard if args.scorecard else load_scorer(spark, args.model)


def _open_history_tables(
    spark: SparkSession, base_dir: str, rules: Rules
) -> tuple[StoredHistory, StoredTotals]:
    history = StoredHistory(spark, f"{base_dir}/attempts", rules)
    return history, StoredTotals(spark, f"{base_dir}/totals", history, rules)


def _read_stored_totals(spark: SparkSession, args: Arguments) -> DataFrame | None:
    return (
        _open_history_tables(spark, args.stored_history, args.rules)[1].read()
        if args.stored_history
        else None
    )


def _build_forest_settings(args: Arguments) -> ForestSettings:
    return ForestSettings(
        n_trees=args.trees, max_depth=args.max_depth, min_leaf_rows=args.min_leaf
    )


def _extract(spark: SparkSession, args: Arguments) -> None:
    """Replace the history snapshot with the source's recent attempts."""
    extract.refresh_history(
        spark,
        _resolve_source(args),
        args.output,
        args.clock,
        args.rules,
        args.time_formats,
    )


def _check_inputs(spark: SparkSession, args: Arguments) -> None:
    """Show each input's layouts and row counts, and fail if any input is missing, corrupt or invalid."""
    report_df = materialize(preflight.check_inputs(spark, _build_input_paths(args)))
    report_df.orderBy("input_name", "source").show(report_df.count(), truncate=False)
    if n_failed := report_df.filter("state != 'ok'").count():
        raise InvalidInputError(f"{n_failed} of the given locations cannot be used")


def _train(spark: SparkSession, args: Arguments) -> None:
    """Fit, evaluate and save a scorer."""
    if args.linear:
        train.train_linear_scorer(
            spark, _build_input_paths(args), args.model, args.rules
        ).table(spark).show(truncate=False)
        return
    train.train_contact_model(
        spark,
        _build_input_paths(args),
        args.model,
        _build_forest_settings(args),
        args.rules,
    )
    for report_name in train.REPORTS:
        print(report_name)
        train.read_report(spark, args.model, report_name).show(truncate=False)


def _rank(spark: SparkSession, args: Arguments) -> None:
    """Publish the dialer list, the score audit and the discard list."""
    totals_df = _read_stored_totals(spark, args)
    rank.rank_contacts(
        spark,
        _build_input_paths(args),
        _scorer(spark, args),
        args.output,
        args.as_of,
        args.rules,
        totals_df,
    )


def _queue(spark: SparkSession, args: Arguments) -> None:
    """Publish the dialer list as a queue ranked by contacts per call, and forecast its calls and contacts."""
    calling.plan_call_queue(
        spark, _build_input_paths(args), args.model, args.output, args.rules
    )


def _assign(spark: SparkSession, args: Arguments) -> None:
    """Publish a dialer list that assigns each phone to at most one customer."""
    calling.assign_shared_phones(
        spark, _build_input_paths(args), _scorer(spark, args), args.output, args.rules
    )


def _recover(spark: SparkSession, args: Arguments) -> None:
    """Publish the history with missing or invalid customer IDs recovered where the phone maps to one customer."""
    recover_unidentified_attempts(
        spark, _build_input_paths(args), args.output, args.rules
    )


def _ivr(spark: SparkSession, args: Arguments) -> None:
    """Publish the IVR load file for automated calls."""
    if args.blacklist and not args.ivr_blacklist:
        raise ConfigurationError(
            "--blacklist does not bind automated calls unless --ivr-blacklist is given too"
        )
    ivr.run_ivr_campaign(
        spark,
        _build_input_paths(args),
        _scorer(spark, args),
        args.output,
        args.ivr_blacklist,
        args.rules,
    )


def _daily(spark: SparkSession, args: Arguments) -> None:
    """Run extraction, training if needed, ranking and IVR. Rerun the command to resume an interrupted run."""
    options = (
        args.retrain,
        _build_forest_settings(args),
        args.rules,
        args.ivr_blacklist,
    )
    daily.run_daily(
        spark,
        _resolve_source(args),
        _build_input_paths(args),
        args.model,
        args.output,
        args.clock,
        *options,
    ).show()


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """Reconcile the history snapshot with the source, and show a sample of mismatched records."""
    result = reconcile.reconcile_history(
        spark,
        _resolve_source(args),
        args.history,
        args.clock,
        args.rules,
        args.time_formats,
    )
    result.differences.show()


def _calibrate(spark: SparkSession, args: Arguments) -> None:
    """Save a copy of a trained forest with calibrated direct-contact probabilities."""
    release.calibrate_contact_model(spark, args.model, args.output)


def _promote(spark: SparkSession, args: Arguments) -> None:
    """Retrain on the history, and promote the new scorer only if it beats the saved one on the latest attempts."""
    paths = _build_input_paths(args)
    settings = _build_forest_settings(args)
    release.promote_contact_model(
        spark, paths, args.model, args.test_from, settings=settings, rules=args.rules
    ).show()


def _deliver(spark: SparkSession, args: Arguments) -> None:
    """Ingest uploads, the change feed and line checks, and publish both campaigns from the stored tables."""
    feeds = inputs.read_feed(spark, args.feed), inputs.read_status_updates(
        spark, args.line_checks
    )
    incoming = deliveries.Deliveries(args.attempt_files, args.workbooks, *feeds)
    scorer = _scorer(spark, args)
    options = (args.ivr_blacklist, args.rules)
    deliveries.dial_from_deliveries(
        spark,
        _build_input_paths(args),
        incoming,
        args.clock,
        scorer,
        args.output,
        *options,
    )


def _ingest_attempts(spark: SparkSession, args: Arguments) -> None:
    """Ingest new CSV files from a directory into the attempts table."""
    ingest.ingest_attempt_files(spark, args.source, args.output).read(
        "quarantine"
    ).groupBy("reason").count().show()


def _ingest_workbooks(spark: SparkSession, args: Arguments) -> None:
    """Ingest new workbooks from a directory into a table of master and blacklist entries."""
    ingest.ingest_workbooks(spark, args.source, args.output).read("quarantine").groupBy(
        "reason"
    ).count().show()


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill point-in-time history features for past dates."""
    attempts_df = extract.read_recent_attempts(
        spark, args.source, datetime.combine(min(args.days), time()), args.rules
    )
    FeatureBackfill(spark, args.output, args.rules).build(
        clean_attempts(attempts_df), args.days, args.rebuild
    )


def _merge_feed(spark: SparkSession, args: Arguments) -> None:
    """Apply a change feed to the stored history and its pair totals."""
    history, totals = _open_history_tables(spark, args.output, args.rules)
    if args.start_from:
        history.load(inputs.read_attempts(spark, args.start_from))
    history.merge(inputs.read_feed(spark, args.source), args.clock)
    totals.update()


def _merge_checks(spark: SparkSession, args: Arguments) -> None:
    """Merge timestamped line checks into the stored line status."""
    status = StoredLineStatus(spark, args.output, args.rules)
    if args.start_from:
        status.load(inputs.read_line_status(spark, args.start_from))
    status.merge(inputs.read_status_updates(spark, args.source))


def _publish_changes(spark: SparkSession, args: Arguments) -> None:
    """Recompute the ranking and write only the slots that differ from the published list."""
    facts_df = build_pair_facts(
        inputs.read_portfolio(spark, _build_input_paths(args)),
        args.rules,
        _read_stored_totals(spark, args),
    )
    scored_df = score_facts(
        materialize(facts_df), _scorer(spark, args), args.as_of, args.rules
    )
    changes_df = PublishedList(spark, args.output, args.rules).publish(
        dialer_list(scored_df, args.rules)
    )
    changes_df.groupBy("change_type").count().show()


def _estimate_reach(spark: SparkSession, args: Arguments) -> None:
    """Estimate distinct counts of customers and phones dialled and reached, using stored daily sketches."""
    if args.source:
        store_daily_reach(
            clean_attempts(inputs.read_attempts(spark, args.source)),
            args.output,
            args.rules,
        )
    daily_df = reach_table(spark, args.output).read()
    (
        reach_between(daily_df, *args.between)
        if args.between
        else reach_by_month(daily_df).orderBy("period")
    ).show(100)


def _run_stream(job: StreamJob, args: Arguments) -> None:
    job.start(job.read_files(args.source), args.every).awaitTermination()


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job whose only input is the file source."""
    _run_stream(_STREAMING_JOBS[args.name](spark, args.output, args.rules), args)


def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Emit an alert for each incoming attempt on a blacklisted phone."""
    _run_stream(
        BlacklistAlerts(
            spark, args.output, inputs.read_blacklist(spark, args.blacklist), args.rules
        ),
        args,
    )


def _stream_dialer_list(spark: SparkSession, args: Arguments) -> None:
    """Update the dialer list as attempts arrive."""
    job = LiveDialerList(
        spark, args.output, _scorer(spark, args), args.rules, args.time_formats
    )
    job.prepare(inputs.read_portfolio(spark, _build_input_paths(args)))
    _run_stream(job, args)


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data directory, and show its first rows or write the result as Parquet."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _print_current_version(spark: SparkSession, args: Arguments) -> None:
    """Print the path of the current version in an output directory."""
    print(VersionedFolder(spark, args.folder).current().path)


def _list_superseded_versions(spark: SparkSession, args: Arguments) -> None:
    """List the versions in an output directory that the current version does not depend on. Nothing is deleted."""
    for path in VersionedFolder(spark, args.folder).superseded():
        print(path)


def _load_rules(path: str) -> Rules:
    try:
        return Rules.from_mapping(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError, ConfigurationError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build the parent parsers for options shared across subcommands."""
    parents = defaultdict(lambda: argparse.ArgumentParser(add_help=False))
    parents["rules"].add_argument(
        "--rules", type=_load_rules, default=DEFAULT_RULES, help="JSON of changed rules"
    )
    parents["source"].add_argument(
        "--source", required=True, help="a file, a folder or table:<name>"
    )
    parents["database"].add_argument(
        "--jdbc-url", help=f"read --source from a database; set ${PASSWORD_ENV_VAR}"
    )
    parents["database"].add_argument("--user", default="", help="the database user")
    parents["database"].add_argument(
        "--connections",
        type=int,
        default=DatabaseView.n_connections,
        help="read at once",
    )
    parents["output"].add_argument(
        "--output", required=True, help="the folder to publish into"
    )
    parents["times"].add_argument(
        "--time-formats",
        nargs="+",
        default=(),
        help='besides ISO, such as "d/M/yyyy H:mm"',
    )
    parents["sheets"].add_argument("--line-status", nargs="+", required=True)
    parents["sheets"].add_argument("--activations", nargs="+", required=True)
    parents["sheets"].add_argument("--blacklist", nargs="+")
    parents["ivr"].add_argument(
        "--ivr-blacklist",
        action="store_true",
        help="apply --blacklist to automated calls too",
    )
    parents["history"].add_argument(
        "--history", nargs="+", help="the snapshot, or any tables of attempts"
    )
    parents["history"].add_argument(
        "--needs-history", action="store_true", help="refuse to run if it is absent"
    )
    scorer_group = parents["scorer"].add_mutually_exclusive_group(required=True)
    scorer_group.add_argument("--model", help="the folder that train saved a scorer in")
    scorer_group.add_argument(
        "--scorecard", action="store_true", help="use the built-in scorecard"
    )
    parents["ranking"].add_argument(
        "--as-of", type=datetime.fromisoformat, help="measure recency from this time"
    )
    parents["ranking"].add_argument(
        "--stored-history", help="use the pair totals in this output of merge-feed"
    )
    parents["sample"].add_argument("--sample", help="the attempts to learn from")
    parents["training"].add_argument(
        "--model", required=True, help="the folder that keeps the scorer"
    )
    parents["training"].add_argument(
        "--trees", type=int, default=DEFAULT_FOREST.n_trees
    )
    parents["training"].add_argument(
        "--max-depth", type=int, default=DEFAULT_FOREST.max_depth
    )
    parents["training"].add_argument(
        "--min-leaf", type=int, default=DEFAULT_FOREST.min_leaf_rows
    )
    parents["stream"].add_argument(
        "--every", help='keep running, for instance every "1 minute"'
    )
    return parents


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reachline", description="Decide which phones to dial for each customer."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many cores of this machine instead of on a cluster",
    )
    parser.add_argument("--memory", default="8g", help="the memory to use with --cores")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parents = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable, *parent_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            parents=[*map(parents.get, parent_names)],
        )
        subparser.set_defaults(run=handler)
        return subparser

    io_options = ("source", "output")
    campaign_options = ("sheets", "times", "history", "scorer", "output", "rules")
    clock_kwargs = {
        "type": datetime.fromisoformat,
        "help": "the time that the lookback counts back from",
    }

    add_command(
        "extract", _extract, *io_options, "database", "times", "rules"
    ).add_argument("--clock", **clock_kwargs)
    add_command(
        "check-inputs", _check_inputs, "sheets", "times", "sample"
    ).add_argument("--history", nargs="+")
    train_parser = add_command(
        "train", _train, "sheets", "times", "sample", "training", "rules"
    )
    train_parser.add_argument(
        "--linear",
        action="store_true",
        help="fit a logistic regression instead of the forest",
    )
    add_command("rank", _rank, *campaign_options, "ranking")
    queue_parser = add_command(
        "queue", _queue, "sheets", "times", "history", "output", "rules"
    )
    queue_parser.add_argument(
        "--model", required=True, help="the output folder of calibrate"
    )
    add_command("assign", _assign, *campaign_options)
    add_command("recover", _recover, "sheets", "times", "history", "output", "rules")
    add_command("ivr", _ivr, *campaign_options, "ivr")
    daily_parser = add_command(
        "daily",
        _daily,
        *io_options,
        "database",
        "sheets",
        "times",
        "sample",
        "training",
        "ivr",
        "rules",
    )
    daily_parser.add_argument("--clock", required=True, **clock_kwargs)
    daily_parser.add_argument(
        "--retrain", action="store_true", help="train even if a scorer has been saved"
    )

    reconcile_parser = add_command(
        "reconcile", _reconcile, "source", "database", "times", "rules"
    )
    reconcile_parser.add_argument(
        "--history", required=True, help="the output folder of extract"
    )
    reconcile_parser.add_argument("--clock", **clock_kwargs)
    add_command("calibrate", _calibrate, "output").add_argument(
        "--model", required=True, help="the folder of a forest"
    )
    promote_parser = add_command(
        "promote", _promote, "sheets", "times", "training", "rules"
    )
    promote_parser.add_argument(
        "--history", required=True, help="the attempts to learn from and to test on"
    )
    promote_parser.add_argument(
        "--test-from", type=datetime.fromisoformat, required=True
    )
    deliver_parser = add_command("deliver", _deliver, *campaign_options, "ivr")
    for flag in ("--attempt-files", "--workbooks", "--feed", "--line-checks"):
        deliver_parser.add_argument(
            flag, required=True, help="the folder in which these arrive"
        )
    deliver_parser.add_argument("--clock", required=True, **clock_kwargs)

    add_command("ingest-attempts", _ingest_attempts, *io_options)
    add_command("ingest-workbooks", _ingest_workbooks, *io_options)
    backfill_parser = add_command("backfill", _backfill, *io_options, "rules")
    backfill_parser.add_argument(
        "--days", nargs="+", type=date.fromisoformat, required=True
    )
    backfill_parser.add_argument(
        "--rebuild", action="store_true", help="also build days that exist"
    )

    feed_parser = add_command("merge-feed", _merge_feed, *io_options, "rules")
    feed_parser.add_argument("--clock", **clock_kwargs)
    feed_parser.add_argument(
        "--start-from", help="first replace the stored history with these attempts"
    )
    checks_parser = add_command("merge-checks", _merge_checks, *io_options, "rules")
    checks_parser.add_argument(
        "--start-from", help="first replace the stored status with this master"
    )
    add_command("publish-changes", _publish_changes, *campaign_options, "ranking")
    reach_parser = add_command("reach", _estimate_reach, "output", "rules")
    reach_parser.add_argument(
        "--source", help="first summarize these whole days of attempts"
    )
    reach_parser.add_argument(
        "--between",
        nargs=2,
        type=date.fromisoformat,
        metavar="DAY",
        help="one span instead of months",
    )

    add_command("stream", _stream, *io_options, "stream", "rules").add_argument(
        "name", choices=_STREAMING_JOBS
    )
    add_command(
        "stream-alerts", _stream_alerts, *io_options, "stream", "rules"
    ).add_argument("--blacklist", required=True)
    add_command(
        "stream-list", _stream_dialer_list, "source", *campaign_options, "stream"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    query_parser.add_argument("--output", help="a new folder for the result")
    add_command("current", _print_current_version).add_argument("folder")
    add_command("superseded", _list_superseded_versions).add_argument("folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid input or configuration, print a one-line error and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reachline").setLevel(logging.INFO)
    try:
        args.run(_get_or_create_session(args), args)
    except ReachlineError as exc:
        print(f"reachline: {exc}", file=sys.stderr)
        return 1
    return 0
