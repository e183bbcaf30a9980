"""Approximate statistics from fixed-size sketches. Each takes a single pass and shuffles only the sketches."""

import math
from datetime import date

from pyspark.sql import DataFrame

from reachline.functions.sql import exprs, literal
from reachline.operators.cleaning import filter_dated_valid_attempts
from reachline.rules import DEFAULT_RULES, Rules

# A theta sketch keeps the 2^14 smallest hashes: 128 KB at most, with a standard error of 0.8%. Unlike with Spark's
# HyperLogLog sketches, the estimate does not depend on the order in which rows or days were merged.
_SKETCH_BITS = 14
_REACH_EXPRS = {
    "customers": "customer_id",
    "phones": "phone",
    "reached_customers": "if(is_direct, customer_id, NULL)",
}
_REACH_ESTIMATES = (
    "coalesce(sum(n_attempts), 0) AS n_attempts",
    *(
        f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS n_{name}"
        for name in _REACH_EXPRS
    ),
)

# Merge sketches in two stages so that no single task receives one from every input partition.
_MERGE_GROUP = "spark_partition_id() % 256 AS part"


def daily_reach_sketches(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build daily attempt counts and theta sketches of customers, phones and reached customers for valid pairs."""
    sketch_aggs = (
        f"theta_sketch_agg({expr}, {_SKETCH_BITS}) AS {name}"
        for name, expr in _REACH_EXPRS.items()
    )
    union_aggs = (
        f"theta_union_agg({name}, {_SKETCH_BITS}) AS {name}" for name in _REACH_EXPRS
    )
    salted_attempts = filter_dated_valid_attempts(attempts, rules).selectExpr(
        "*", "date(attempt_ts) AS attempt_day", _MERGE_GROUP
    )
    return (
        salted_attempts.groupBy("attempt_day", "part")
        .agg(*exprs("count(*) AS n_attempts", *sketch_aggs))
        .groupBy("attempt_day")
        .agg(*exprs("sum(n_attempts) AS n_attempts", *union_aggs))
    )


def reach_by_month(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers, phones and reached customers per month and overall (period ``all``)."""
    periods = sketches.selectExpr(
        "*", "explode(array(substr(string(attempt_day), 1, 7), 'all')) AS period"
    )
    return periods.groupBy("period").agg(*exprs(*_REACH_ESTIMATES))


def reach_between(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return a single row of reach estimates for an inclusive date range."""
    sketches_in_range = sketches.filter(
        f"attempt_day BETWEEN {literal(first_day)} AND {literal(last_day)}"
    )
    return sketches_in_range.selectExpr(*_REACH_ESTIMATES)


def most_dialled_phones(attempts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every phone with at least ``min_share`` of all attempts, and none with less than half that share.

    A frequent-items sketch that tracks m phones has an error below 3 / m of the row count. The sketch is sized to
    keep this under ``min_share / 4``, and the estimates are filtered at ``0.75 * min_share``.
    """
    max_items_tracked = math.ceil(12 / min_share)
    share_threshold = 0.75 * min_share
    dialled_phones = attempts.filter("phone != ''").selectExpr("phone", _MERGE_GROUP)
    partial_sketches = dialled_phones.groupBy("part").agg(
        *exprs(
            "count(*) AS n",
            f"approx_top_k_accumulate(phone, {max_items_tracked}) AS sketch",
        )
    )
    # Spark cannot combine zero sketches. A constant grouping key makes tasks with no input skip the combine.
    merged = partial_sketches.groupBy(*exprs("'all' AS part")).agg(
        *exprs(
            "sum(n) AS n_total",
            f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
        )
    )
    top_phones = merged.selectExpr(
        "n_total", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
    )
    return top_phones.filter(f"count >= {share_threshold} * n_total").selectExpr(
        "item AS phone", "count AS est_attempts", "n_total"
    )
