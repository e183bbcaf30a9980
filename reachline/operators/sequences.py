"""Sequence analysis of each pair's attempts, to inform retry and discard decisions."""

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.functions.times import whole_seconds_between
from reachline.operators.cleaning import (
    filter_dated_valid_attempts,
    with_outcome_flags,
    filter_without_pushdown,
)
from reachline.operators.joins import join_on, lookup_join
from reachline.operators.profiles import IS_ELIGIBLE
from reachline.operators.quantiles import compute_quantiles
from reachline.operators.running import top_n_per_group, with_prior_aggregates
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize

_TIME_ORDER = ("attempt_ts", "attempt_id")

# An attempt that matches several outcome kinds is assigned the first match.
_KINDS_BY_PRIORITY = ("direct", "indirect", "critical", "failure", "sms")


def attempts_until_contact(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the rate of first direct contact at each attempt number, for identified customers.

    ``cumulative_reach`` is the Kaplan-Meier estimate of reaching a pair within that many attempts. Pairs that
    were never reached are right-censored at their last attempt.
    """
    valid_attempts = filter_dated_valid_attempts(
        attempts, rules, identified=True
    ).selectExpr(*PAIR_KEY, *_TIME_ORDER, "is_direct")
    numbered = with_prior_aggregates(
        valid_attempts,
        PAIR_KEY,
        _TIME_ORDER,
        sums={"n_before": "1L", "n_direct_before": "bigint(is_direct)"},
    )
    reach_rates = (
        numbered.filter("n_direct_before = 0")
        .groupBy(*exprs("int(n_before + 1) AS attempt_no"))
        .agg(*exprs("count(*) AS n_pairs", "count_if(is_direct) AS n_reached"))
        .selectExpr("*", "n_reached / n_pairs AS reach_rate")
        # Decimal sums are order-independent, which keeps the curve monotonic. The value is null when the rate is 1.
        .selectExpr("*", "cast(log1p(-reach_rate) AS DECIMAL(24, 20)) AS log_missed")
    )
    return with_prior_aggregates(
        reach_rates, [], ["attempt_no"], sums={"log_missed_before": "log_missed"}
    ).selectExpr(
        "* EXCEPT (log_missed, log_missed_before)",
        "coalesce(1 - exp(log_missed_before + log_missed), 1D) AS cumulative_reach",
    )


def outcome_transitions(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count outcome transitions between consecutive attempts on the same valid pair, with the exact median gap."""
    kind_expr = (
        "CASE "
        + " ".join(f"WHEN is_{name} THEN '{name}'" for name in _KINDS_BY_PRIORITY)
        + " ELSE 'other' END"
    )
    events = filter_dated_valid_attempts(attempts, rules).selectExpr(
        *PAIR_KEY, *_TIME_ORDER, f"{kind_expr} AS kind"
    )
    lagged = with_prior_aggregates(
        events,
        PAIR_KEY,
        _TIME_ORDER,
        maxima={"previous": "struct(attempt_ts, attempt_id, kind)"},
    )
    transitions = lagged.filter("previous IS NOT NULL").selectExpr(
        "previous.kind AS from_kind",
        "kind AS to_kind",
        f"{whole_seconds_between('previous.attempt_ts', 'attempt_ts')} AS gap",
    )
    return compute_quantiles(
        transitions, ["from_kind", "to_kind"], "gap", [50]
    ).selectExpr(
        "from_kind",
        "to_kind",
        "n_rows AS n_transitions",
        "n_rows / sum(n_rows) OVER (PARTITION BY from_kind) AS share",
        "gap AS median_gap_seconds",
    )


def failures_since_success(
    profiles: DataFrame, attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible pairs whose critical failures since their last success reach the discard threshold.

    Only that success exempts them from being discarded. ``third_critical_ts`` is when the threshold was reached.
    """
    threshold = rules.failure_threshold
    exempt_pairs = profiles.filter(
        f"{IS_ELIGIBLE} AND n_critical >= {threshold} AND last_failure_ts > last_success_ts"
    )
    events = with_outcome_flags(attempts, rules).selectExpr(
        *PAIR_KEY, *_TIME_ORDER, "is_critical"
    )
    last_successes = materialize(
        exempt_pairs.selectExpr(*PAIR_KEY, "last_success_ts", "bonus")
    )
    joined = lookup_join(events, last_successes, on=PAIR_KEY, how="inner")
    attempts_since_success = materialize(
        filter_without_pushdown(joined, "attempt_ts > last_success_ts")
    )

    counts = attempts_since_success.groupBy(*PAIR_KEY, "last_success_ts", "bonus").agg(
        *exprs(
            "count(*) AS n_attempts_since", "count_if(is_critical) AS n_critical_since"
        )
    )
    first_failures = top_n_per_group(
        attempts_since_success.filter("is_critical"),
        PAIR_KEY,
        ["attempt_ts"],
        threshold,
        "failure_no",
    )
    threshold_failures = first_failures.filter(f"failure_no = {threshold}").selectExpr(
        *PAIR_KEY, "attempt_ts AS third_critical_ts"
    )
    return join_on(counts, threshold_failures, PAIR_KEY)
