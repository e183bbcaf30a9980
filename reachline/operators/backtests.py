"""Historical backtests and what-if analysis for the dialer rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reachline.columns import PAIR_KEY, RECENCY_KINDS
from reachline.functions.sql import exprs, literal
from reachline.operators.cleaning import get_blocked_pairs, filter_dated_valid_attempts
from reachline.operators.contact_rates import DIRECT_RATE
from reachline.operators.joins import union_by_name
from reachline.operators.profiles import (
    Portfolio,
    build_pair_facts,
    profiles_from_facts,
)
from reachline.operators.ranking import (
    Scorer,
    with_phone_rank,
    dialer_list,
    score_kept_pairs,
    score_portfolio,
    diff_dialer_lists,
)
from reachline.operators.totals import as_of_time, compute_pair_totals
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize


def ranking_backtest(
    portfolio: Portfolio, scorer: Scorer, cutoff: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank phones using attempts before ``cutoff``, then count attempts and direct contacts per slot from then on.

    Ranks beyond the last dialer slot are grouped into a single overflow slot.
    """
    flagged = portfolio.attempts.selectExpr(
        "*", f"attempt_ts < {literal(cutoff)} AS is_past"
    )
    totals = materialize(compute_pair_totals(flagged, rules, [*PAIR_KEY, "is_past"]))
    past = totals.filter("is_past")
    future = totals.filter("NOT is_past")
    as_of = as_of_time(past)
    scored = score_kept_pairs(
        profiles_from_facts(build_pair_facts(portfolio, rules, past), rules),
        scorer,
        as_of,
        rules,
    )
    ranked = with_phone_rank(scored.selectExpr(*PAIR_KEY, "score", "last_success_ts"))
    agg_exprs = exprs(
        "count(*) AS n_pairs",
        "count(n_attempts) AS n_dialled",
        "count_if(n_direct > 0) AS n_reached",
        "coalesce(sum(n_attempts), 0) AS n_attempts",
        "coalesce(sum(n_direct), 0) AS n_direct",
    )
    slot = exprs(f"least(phone_rank, {rules.dialer_slots + 1}) AS slot")
    return (
        ranked.join(future, list(PAIR_KEY), "left")
        .groupBy(*slot)
        .agg(*agg_exprs)
        .selectExpr("*", DIRECT_RATE)
    )


def discard_threshold_backtest(
    attempts: DataFrame,
    blacklist: DataFrame,
    cutoff: datetime,
    max_threshold: int = 10,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """For each failure threshold, count the attempts saved and direct contacts lost by discarding at ``cutoff``."""
    flagged = filter_dated_valid_attempts(attempts, rules).selectExpr(
        "*", f"attempt_ts < {literal(cutoff)} AS is_past"
    )
    pairs = flagged.groupBy(*PAIR_KEY).agg(
        *exprs(
            "count_if(is_past AND is_critical) AS n_critical",
            "count_if(is_past AND (is_direct OR is_indirect)) AS n_successes",
            "count_if(NOT is_past) AS n_later",
            "count_if(NOT is_past AND is_direct) AS n_later_direct",
        )
    )
    at_risk = pairs.filter("n_critical > 0 AND n_successes = 0").join(
        get_blocked_pairs(blacklist), list(PAIR_KEY), "anti"
    )
    metrics = {
        "n_dropped": "1",
        "n_attempts_saved": "n_later",
        "n_direct_lost": "n_later_direct",
        "n_pairs_lost": "int(n_later_direct > 0)",
    }
    by_failure_count = at_risk.groupBy(
        *exprs(f"least(n_critical, {max_threshold}) AS n_critical")
    ).agg(*exprs(*(f"sum({expr}) AS {name}" for name, expr in metrics.items())))
    # Add an all-zero row that meets every threshold, so thresholds that drop no pairs still appear in the report.
    zero_row = attempts.sparkSession.range(1).selectExpr(
        str(max_threshold), *("0L" for _ in metrics)
    )
    exploded = by_failure_count.union(zero_row).selectExpr(
        "explode(sequence(1, int(n_critical))) AS threshold", *metrics
    )
    return exploded.groupBy("threshold").agg(
        *exprs(*(f"sum({name}) AS {name}" for name in metrics))
    )


def cold_start_changes(
    portfolio: Portfolio, scorer: Scorer, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the dialer slots that would change if undialled pairs had a recency of ``never_days``, as in training.

    By default their recency is 0, as if they had just been reached. This shows the impact of changing that default.
    """
    scored = materialize(score_portfolio(portfolio, scorer, rules))
    recency_overrides = {
        f"days_since_{kind}": lit(rules.never_days).cast("bigint")
        for kind in RECENCY_KINDS
    }
    undialled = scorer(
        scored.filter("n_attempts = 0")
        .drop("probability", "score")
        .withColumns(recency_overrides)
    )
    rescored = union_by_name(
        scored.filter("n_attempts > 0"),
        undialled.selectExpr("*", "probability AS score"),
    )
    return diff_dialer_lists(
        dialer_list(scored, rules), dialer_list(rescored, rules), rules
    )
