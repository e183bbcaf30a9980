"""Queries for each stage of the ranking pipeline, from candidate phones to the dialer list."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import FEATURES, LINE_FEATURES, PAIR_KEY
from reachline.model import insight
from reachline.model.scorecard import scorecard
from reachline.model.store import load_scorer
from reachline.operators import backtests, ranking, totals
from reachline.operators.profiles import (
    IS_ELIGIBLE,
    build_pair_profiles,
    profiles_from_facts,
    materialize_pair_facts,
    with_features,
)
from reachline.plans import calling, daily, rank, release
from reachline.plans.backfill import FeatureBackfill
from reachline.queries.folder import BACKFILL_DAYS, EXTRACT_CLOCK, DataFolder
from reachline.scratch import new_scratch_path
from reachline.sources.inputs import InputPaths
from reachline.storage import exports


def _run_ranking(
    spark: SparkSession, paths: InputPaths, scorer: ranking.Scorer
) -> rank.RankingRun:
    return rank.rank_contacts(spark, paths, scorer, new_scratch_path(spark, "ranking"))


def _read_dialer_list(spark: SparkSession, run: rank.RankingRun) -> DataFrame:
    return exports.read_dialer_list(spark, f"{run.path}/dialer_list")


def _build_audit(scored_df: DataFrame, is_stored: bool = False) -> DataFrame:
    return ranking.with_padded_id(
        ranking.with_phone_rank(scored_df.drop("probability"), is_stored)
    )


def candidate_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both master tables and the history into one row per customer-phone pair, with line status and age."""
    return build_pair_profiles(
        DataFolder(spark, data_dir).portfolio(blacklist=False)
    ).selectExpr(
        *PAIR_KEY,
        "in_status",
        "in_activations",
        "in_history",
        "line_active",
        "activated_on",
        "line_age_months",
    )


def eligible_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs eligible for dialing: valid and not blacklisted."""
    return (
        build_pair_profiles(DataFolder(spark, data_dir).portfolio())
        .filter(IS_ELIGIBLE)
        .selectExpr(*PAIR_KEY, *LINE_FEATURES)
    )


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each pair's full history into 14 count, recency and ratio features."""
    return totals.build_history_features(DataFolder(spark, data_dir).attempts())


def backfill_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time history features as of the first day of six past months."""
    backfill = FeatureBackfill(spark, new_scratch_path(spark, "features"))
    backfill.build(DataFolder(spark, data_dir).attempts(), BACKFILL_DAYS)
    return backfill.read()


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 scoring features for every eligible pair, including pairs with no attempts."""
    facts_df = materialize_pair_facts(DataFolder(spark, data_dir).portfolio())
    eligible_df = profiles_from_facts(facts_df).filter(IS_ELIGIBLE)
    return with_features(eligible_df, totals.as_of_time(facts_df)).selectExpr(
        *PAIR_KEY, *FEATURES
    )


def pair_rule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dialed pair's critical failure count, latest success, bonus and discard state."""
    return totals.with_rule_state(
        totals.compute_pair_totals(DataFolder(spark, data_dir).attempts())
    ).selectExpr(
        *PAIR_KEY,
        "n_critical",
        "last_attempt_ts",
        "last_success_ts",
        "last_success_outcome",
        "bonus",
        "meets_discard_rule",
    )


def discard_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the phones discarded for repeated critical failures with no timestamped success."""
    published = rank.publish_discards(
        spark, DataFolder(spark, data_dir).paths(), new_scratch_path(spark, "discards")
    )
    return exports.read_discards(spark, published.path)


def rank_phones_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's full phone ranking, based on the scorecard and contact bonuses."""
    scored_df = ranking.score_portfolio(
        DataFolder(spark, data_dir).portfolio(), scorecard
    )
    return ranking.with_phone_rank(
        scored_df.selectExpr(*PAIR_KEY, "probability", "score", "last_success_ts")
    )


def rank_contacts_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job with the scorecard instead of the random forest and return the dialer list."""
    return _read_dialer_list(
        spark, _run_ranking(spark, DataFolder(spark, data_dir).paths(), scorecard)
    )


def rank_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a new portfolio that has no history snapshot yet, using the scorecard and only the master tables."""
    paths = replace(
        DataFolder(spark, data_dir).paths(), history=new_scratch_path(spark, "history")
    )
    return _read_dialer_list(spark, _run_ranking(spark, paths, scorecard))


def score_audit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ranked phone with its scorecard score, features and rule inputs."""
    return _build_audit(
        ranking.score_portfolio(DataFolder(spark, data_dir).portfolio(), scorecard)
    )


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the direct contact probability of every eligible pair with the saved random forest."""
    scorer = load_scorer(spark, DataFolder(spark, data_dir).trained_model())
    return scorer(scoring_features(spark, data_dir)).selectExpr(
        *PAIR_KEY, "n_direct", "n_failure", "probability"
    )


def rank_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job with the saved random forest and return each customer's top three phones."""
    data = DataFolder(spark, data_dir)
    dialer_df = _read_dialer_list(
        spark,
        _run_ranking(spark, data.paths(), load_scorer(spark, data.trained_model())),
    )
    n_phones_sql = " + ".join(f"int({slot} != '')" for slot in ranking.slot_columns())
    return dialer_df.selectExpr("*", f"{n_phones_sql} AS n_phones")


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ranking job with the saved random forest and return every ranked phone with its scoring inputs."""
    data = DataFolder(spark, data_dir)
    return _build_audit(
        _run_ranking(
            spark, data.paths(), load_scorer(spark, data.trained_model())
        ).scored,
        is_stored=True,
    )


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature contributions to the random forest's probability for each phone on the dialer list."""
    data = DataFolder(spark, data_dir)
    scorer = load_scorer(spark, data.trained_model())
    listed_pairs_df = ranking.select_listed_pairs(
        ranking.score_portfolio(data.portfolio(), scorer)
    )
    return ranking.with_padded_id(insight.explain_scores(listed_pairs_df, scorer))


def cold_start_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dialer slots that would change if never-dialed phones were scored with the recency used in training."""
    data = DataFolder(spark, data_dir)
    scorer = load_scorer(spark, data.trained_model())
    return ranking.with_padded_id(
        backtests.cold_start_changes(data.portfolio(), scorer)
    )


def plan_call_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the dialer list by expected contacts per call and forecast cumulative calls and contacts."""
    data = DataFolder(spark, data_dir)
    calibrated_path = new_scratch_path(spark, "calibrated")
    release.calibrate_contact_model(spark, data.trained_model(), calibrated_path)
    plan = calling.plan_call_queue(
        spark, data.paths(), calibrated_path, new_scratch_path(spark, "plan")
    )
    return ranking.with_padded_id(plan.rows)


def assign_shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phone to one customer using the scorecard; other customers fall back to their next-best phone."""
    paths = DataFolder(spark, data_dir).paths()
    return calling.assign_shared_phones(
        spark, paths, scorecard, new_scratch_path(spark, "plan")
    ).rows


def daily_dialing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run extraction, training if needed, ranking and IVR, and return counts for each output."""
    data = DataFolder(spark, data_dir)
    output_path = new_scratch_path(spark, "daily")
    return daily.run_daily(
        spark,
        data.path("attempts"),
        data.paths(),
        data.model_folder(),
        output_path,
        EXTRACT_CLOCK,
    )
