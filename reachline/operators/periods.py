"""Periods in which the daily runs exclude a phone from dialling, until its failures expire or an attempt succeeds."""

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.operators.cleaning import get_blocked_pairs, filter_dated_valid_attempts
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import small_tasks

_PAIR_DAY_WINDOW = f"PARTITION BY {', '.join(PAIR_KEY)} ORDER BY day"
_COUNTS = ("n_attempts", "n_critical", "n_successes")


def discard_periods(
    attempts: DataFrame, blacklist: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the date ranges in which each valid, unblocked pair's lookback window meets the discard rule.

    Attempts enter the lookback window the next day and expire some months later, so only those two dates are
    evaluated. Attempts are pre-aggregated by day, so even a hot pair has at most one row per calendar day.
    """
    with small_tasks(attempts):
        return materialize(_compute_discard_periods(attempts, blacklist, rules))


def _compute_discard_periods(
    attempts: DataFrame, blacklist: DataFrame, rules: Rules
) -> DataFrame:
    aggs = exprs(
        "count(*) AS n_attempts",
        "count_if(is_critical) AS n_critical",
        "count_if(is_direct OR is_indirect) AS n_successes",
    )
    daily = (
        filter_dated_valid_attempts(attempts, rules)
        .groupBy(*PAIR_KEY, *exprs("date(attempt_ts) + 1 AS enters"))
        .agg(*aggs)
    )
    months_later = f"add_months(enters, {rules.lookback_months})"
    expiry_date = f"{months_later} + int(day({months_later}) < day(enters))"
    stack_args = (
        f"enters, {', '.join(_COUNTS)}, {expiry_date}, 0L, -n_critical, -n_successes"
    )
    deltas = daily.join(
        get_blocked_pairs(blacklist), list(PAIR_KEY), "anti"
    ).selectExpr(*PAIR_KEY, f"stack(2, {stack_args}) AS (day, {', '.join(_COUNTS)})")
    running_totals = deltas.selectExpr(
        *PAIR_KEY,
        "day",
        *(f"sum({name}) OVER ({_PAIR_DAY_WINDOW}) AS {name}" for name in _COUNTS),
    )
    states = running_totals.selectExpr(
        "*", f"n_critical >= {rules.failure_threshold} AND n_successes = 0 AS is_out"
    )
    transitions = states.selectExpr(
        "*", f"lag(is_out, 1, false) OVER ({_PAIR_DAY_WINDOW}) AS was_out"
    ).filter("is_out != was_out")
    periods = transitions.selectExpr(
        "*",
        f"lead(struct(day, n_attempts, n_successes)) OVER ({_PAIR_DAY_WINDOW}) AS ending",
    )
    return periods.filter("is_out").selectExpr(
        *PAIR_KEY,
        "day AS discarded_from",
        "ending.day AS returns_on",
        "if(ending.n_successes > 0, 'success', 'expiry') AS return_reason",
        "ending.n_attempts - n_attempts AS n_attempts",
    )
