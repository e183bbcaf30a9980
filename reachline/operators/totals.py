"""Aggregate each pair's attempt history and derive its features and rule state."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reachline.columns import (
    COUNT_KINDS,
    PAIR_KEY,
    TOTAL_COUNT_COLUMNS,
    TOTAL_TIMESTAMP_COLUMNS,
)
from reachline.functions import features
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.sql import exprs, literal
from reachline.functions.times import months_before, parse_timestamp, start_of_day
from reachline.operators.cleaning import filter_without_pushdown
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize

# Aggregate expressions for merging partial totals.
TOTALS_MERGE_AGGS = (
    *(f"coalesce(sum({name}), 0L) AS {name}" for name in TOTAL_COUNT_COLUMNS),
    *(f"max({name}) AS {name}" for name in TOTAL_TIMESTAMP_COLUMNS),
)


def per_attempt_totals(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Convert each cleaned attempt to a row of partial totals."""
    conditions = outcome_kind_conditions(rules)
    return attempts.selectExpr(
        *keys,
        "1L AS n_attempts",
        *(f"bigint({condition}) AS n_{kind}" for kind, condition in conditions.items()),
        *(
            f"if({conditions[kind]}, attempt_ts, NULL) AS last_{kind}_ts"
            for kind in COUNT_KINDS
        ),
        "attempt_ts AS last_attempt_ts",
    )


def merge_totals(totals: DataFrame, keys: Sequence[str] = PAIR_KEY) -> DataFrame:
    """Merge partial totals into one row per key. Map-side aggregation prevents skew from hot keys."""
    return totals.groupBy(*keys).agg(*exprs(*TOTALS_MERGE_AGGS))


def compute_pair_totals(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Compute each pair's attempt count and latest timestamp per outcome kind. Supports streaming input."""
    return merge_totals(per_attempt_totals(attempts, rules, keys), keys)


def as_of_time(totals: DataFrame, as_of: datetime | date | str | None = None) -> Column:
    """Return the reference timestamp for recency features. It never filters the history.

    Uses ``as_of`` if provided, otherwise the start of the day of the latest attempt in the pair ``totals``.
    Falls back to the start of today if ``as_of`` cannot be parsed or no attempt has a timestamp.
    """
    today = start_of_day("current_date()")
    if as_of is None:
        return totals.selectExpr(
            f"coalesce({start_of_day('max(last_attempt_ts)')}, {today})"
        ).scalar()
    if isinstance(as_of, str):
        return expr(f"coalesce({parse_timestamp(literal(as_of))}, {today})")
    return expr(f"cast({literal(as_of)} AS TIMESTAMP_NTZ)")


def build_history_features(
    attempts: DataFrame,
    as_of: datetime | date | str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the 14 history features for every dialled pair over its full history."""
    totals = materialize(compute_pair_totals(attempts, rules))
    totals_with_as_of = totals.withColumn("as_of", as_of_time(totals, as_of))
    return totals_with_as_of.selectExpr(
        *PAIR_KEY, *features.history_feature_exprs("as_of", rules.never_days, rules)
    )


def build_history_features_by_day(
    attempts: DataFrame, days: Sequence[date], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build point-in-time history features as of the start of each of ``days``, each over its own lookback window.

    The window boundaries split time into disjoint spans. Attempts are aggregated once per pair and span, and these
    totals are then rolled up into every window that covers the span, so extra days need no extra scans.
    """
    window_ends = [start_of_day(literal(day)) for day in sorted(set(days))]
    window_starts = [months_before(end, rules.lookback_months) for end in window_ends]
    prior_boundaries = (
        f"if({boundary} <= attempt_ts, {boundary}, NULL)"
        for boundary in (*window_starts, *window_ends)
    )
    attempts_in_range = filter_without_pushdown(
        attempts, f"attempt_ts >= {window_starts[0]} AND attempt_ts < {window_ends[-1]}"
    )
    attempts_with_span = attempts_in_range.selectExpr(
        "*", f"greatest({', '.join(prior_boundaries)}) AS span_start"
    )
    as_of_exprs = (
        f"if(span_start >= {start} AND span_start < {end}, {end}, NULL)"
        for start, end in zip(window_starts, window_ends)
    )
    span_totals = compute_pair_totals(
        attempts_with_span, rules, [*PAIR_KEY, "span_start"]
    )
    exploded_totals = span_totals.selectExpr(
        "*", f"explode(array({', '.join(as_of_exprs)})) AS as_of"
    ).filter("as_of IS NOT NULL")
    return merge_totals(exploded_totals, ["as_of", *PAIR_KEY]).selectExpr(
        "date(as_of) AS as_of",
        *PAIR_KEY,
        *features.history_feature_exprs("as_of", rules.never_days, rules),
    )


def with_rule_state(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``last_success_ts``, ``last_success_outcome``, ``bonus`` and ``meets_discard_rule`` to pair totals.

    The latest success determines the bonus, with ties going to direct contact. An undated success is treated as
    older than all dated ones: it earns a bonus but does not exempt the pair from being discarded.
    """
    direct_is_latest = "n_direct > 0 AND last_direct_ts <=> last_success_ts"

    def latest_success_expr(direct_value: str | int, indirect_value: str | int) -> str:
        return f"CASE WHEN {direct_is_latest} THEN {literal(direct_value)} WHEN n_indirect > 0 THEN {literal(indirect_value)} END"

    return totals.selectExpr(
        "*", "greatest(last_direct_ts, last_indirect_ts) AS last_success_ts"
    ).selectExpr(
        "*",
        f"{latest_success_expr(rules.direct_outcome, rules.indirect_outcome)} AS last_success_outcome",
        f"coalesce({latest_success_expr(rules.direct_bonus, rules.indirect_bonus)}, 0) AS bonus",
        f"n_critical >= {rules.failure_threshold} AND last_success_ts IS NULL AS meets_discard_rule",
    )
