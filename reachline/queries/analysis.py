"""Queries that analyze rule effectiveness and customer reachability."""

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import PAIR_KEY
from reachline.functions.phones import is_valid
from reachline.model.scorecard import scorecard
from reachline.operators import (
    backtests,
    contact_rates,
    funnels,
    ivr,
    links,
    periods,
    quantiles,
    sequences,
    sketches,
    smoothing,
    worklists,
)
from reachline.operators.cleaning import filter_without_pushdown
from reachline.operators.profiles import known_pairs, build_pair_profiles
from reachline.operators.totals import compute_pair_totals
from reachline.plans.reach import store_daily_reach
from reachline.queries.folder import BACKTEST_CUTOFF, DataFolder
from reachline.queries.ranking import scoring_features
from reachline.scratch import new_scratch_path

_IS_IDENTIFIED_AND_VALID = f"customer_id > 0 AND {is_valid()}"


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates and customers left after each filter of the ranking job and of the IVR job."""
    portfolio = DataFolder(spark, data_dir).portfolio()
    ranking_funnel = funnels.ranking_funnel(build_pair_profiles(portfolio))
    ivr_funnel = funnels.ivr_funnel(
        ivr.build_ivr_universe(portfolio, ivr.suppressed_phones(portfolio.attempts))
    )
    return ranking_funnel.selectExpr("'ranking' AS job", "*").union(
        ivr_funnel.selectExpr("'ivr' AS job", "*")
    )


def ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank as of a past date, then measure whether higher slots led to more direct contacts."""
    return backtests.ranking_backtest(
        DataFolder(spark, data_dir).portfolio(), scorecard, BACKTEST_CUTOFF
    )


def discard_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attempts saved with direct contacts lost for each threshold of the discard rule."""
    data = DataFolder(spark, data_dir)
    return backtests.discard_threshold_backtest(
        data.attempts(), data.blacklist(), BACKTEST_CUTOFF
    )


def ivr_dialer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones that are excluded from one channel but still eligible in the other."""
    portfolio = DataFolder(spark, data_dir).portfolio()
    return worklists.find_channel_conflicts(
        build_pair_profiles(portfolio), ivr.suppressed_phones(portfolio.attempts)
    )


def failures_since_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones that remain listed because of a past success, despite later critical failures."""
    portfolio = DataFolder(spark, data_dir).portfolio()
    return sequences.failures_since_success(
        build_pair_profiles(portfolio), portfolio.attempts
    )


def unreachable_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers excluded from the dialer list, with the reason, so that new numbers can be sourced."""
    return worklists.find_unreachable_customers(
        build_pair_profiles(DataFolder(spark, data_dir).portfolio())
    )


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the phones listed for several customers, with their likely owner."""
    portfolio = DataFolder(spark, data_dir).portfolio(blacklist=False)
    return worklists.find_shared_phones(
        build_pair_profiles(portfolio), ivr.suppressed_phones(portfolio.attempts)
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the customers who are linked through shared phones, so that calls to them can be coordinated."""
    pairs = known_pairs(DataFolder(spark, data_dir).portfolio(blacklist=False))
    return links.find_linked_groups(
        filter_without_pushdown(pairs, _IS_IDENTIFIED_AND_VALID)
    )


def daily_contact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, contacts and failures per day, with a rolling seven-day direct contact rate."""
    return contact_rates.daily_contact_rates(DataFolder(spark, data_dir).attempts())


def contact_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct contact rate by weekday, hour and line type."""
    return contact_rates.contact_rate_by_hour(DataFolder(spark, data_dir).attempts())


def contact_rate_by_line_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct contact rate by line type, status and age, to assess the value of the master data."""
    return contact_rates.contact_rate_by_line_profile(
        build_pair_profiles(DataFolder(spark, data_dir).portfolio())
    )


def smoothed_contact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a direct contact rate per dialled phone, smoothed to be reliable with few attempts."""
    pairs = filter_without_pushdown(
        compute_pair_totals(DataFolder(spark, data_dir).attempts()),
        _IS_IDENTIFIED_AND_VALID,
    )
    return smoothing.with_smoothed_rate(
        pairs.selectExpr(*PAIR_KEY, "n_attempts", "n_direct")
    )


def attempts_until_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of a first direct contact by attempt number, to decide when to stop retrying."""
    return sequences.attempts_until_contact(DataFolder(spark, data_dir).attempts())


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive outcomes on the same phone, and the time between them."""
    return sequences.outcome_transitions(DataFolder(spark, data_dir).attempts())


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct customers and phones dialled and reached per month, from stored daily sketches."""
    daily_sketches = store_daily_reach(
        DataFolder(spark, data_dir).attempts(), new_scratch_path(spark, "reach")
    )
    return sketches.reach_by_month(daily_sketches)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each feature over the dialled candidates."""
    return quantiles.feature_quantiles(
        scoring_features(spark, data_dir).filter("n_attempts > 0")
    )


def approx_most_dialled_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as placeholder and switchboard numbers, that account for a large share of attempts."""
    return sketches.most_dialled_phones(DataFolder(spark, data_dir).attempts())


def discard_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the daily runs discard each phone, and when and why it is reinstated."""
    data = DataFolder(spark, data_dir)
    return periods.discard_periods(data.attempts(), data.blacklist())
