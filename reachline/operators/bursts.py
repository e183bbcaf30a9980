"""Sessionization of call attempts into bursts of rapid redials per customer-phone pair."""

from datetime import timedelta

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs, literal
from reachline.functions.times import time_bucket
from reachline.operators.cleaning import filter_dated_valid_attempts
from reachline.rules import DEFAULT_RULES, Rules

BURST_COUNTS = ("n_attempts", "n_critical", "n_direct")
_BURST_MERGE_AGGS = (
    "min(first_ts) AS first_ts",
    "max(last_ts) AS last_ts",
    *(f"sum({n}) AS {n}" for n in BURST_COUNTS),
)


def build_partial_bursts(
    attempts: DataFrame, gap: timedelta, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pre-aggregate dated attempts on identified customers' valid phones by pair and time bucket of width ``gap``.

    Attempts in the same bucket always belong to the same burst. Each pair yields at most one row per bucket regardless
    of its attempt count, which prevents data skew in ``merge_bursts``.
    """
    bucketed = filter_dated_valid_attempts(attempts, rules, identified=True).selectExpr(
        *PAIR_KEY,
        f"{time_bucket('attempt_ts', gap)} AS stretch",
        "attempt_ts AS first_ts",
        "attempt_ts AS last_ts",
        "1 AS n_attempts",
        "int(is_critical) AS n_critical",
        "int(is_direct) AS n_direct",
    )
    return (
        bucketed.groupBy(*PAIR_KEY, "stretch")
        .agg(*exprs(*_BURST_MERGE_AGGS))
        .drop("stretch")
    )


def find_adjacent_bursts(
    existing_bursts: DataFrame, partial_bursts: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the existing bursts within ``gap`` of a new partial burst for the same pair. Only these can change."""
    same_pair = " AND ".join(f"old.{key} = new.{key}" for key in PAIR_KEY)
    within_gap = f"new.first_ts - old.last_ts <= {literal(gap)} AND old.first_ts - new.last_ts <= {literal(gap)}"
    return existing_bursts.alias("old").join(
        partial_bursts.alias("new"), exprs(same_pair, within_gap), "semi"
    )


def merge_bursts(bursts: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each pair's partial or existing bursts that overlap or are at most ``gap`` apart."""
    window_spec = f"PARTITION BY {', '.join(PAIR_KEY)} ORDER BY first_ts, last_ts"
    prev_max_ts = f"max(last_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = bursts.selectExpr(
        "*", f"first_ts - {prev_max_ts} > {literal(gap)} AS starts_burst"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(starts_burst) OVER ({window_spec}) AS burst_no"
    )
    return (
        numbered.groupBy(*PAIR_KEY, "burst_no")
        .agg(*exprs(*_BURST_MERGE_AGGS))
        .drop("burst_no")
    )
