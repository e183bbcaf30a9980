"""Contact rates by day, hour and line profile."""

from pyspark.sql import DataFrame

from reachline.functions.features import safe_ratio
from reachline.functions.phones import LINE_TYPES, classify_phone
from reachline.functions.sql import exprs, is_one_of
from reachline.operators.cleaning import with_outcome_flags, filter_without_pushdown
from reachline.operators.profiles import IS_ELIGIBLE
from reachline.rules import DEFAULT_RULES, Rules

DIRECT_RATE = f"{safe_ratio('n_direct', 'n_attempts')} AS direct_rate"


def daily_contact_rates(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count attempts, customers and outcomes per day, with daily and rolling seven-day direct contact rates."""
    outcome_kinds = ("direct", "indirect", "failure")
    dated_attempts = with_outcome_flags(
        filter_without_pushdown(attempts, "attempt_ts IS NOT NULL"), rules
    )
    daily = dated_attempts.groupBy(*exprs("date(attempt_ts) AS attempt_day")).agg(
        *exprs(
            "count(*) AS n_attempts",
            "count(DISTINCT customer_id) AS n_customers",
            *(f"count_if(is_{kind}) AS n_{kind}" for kind in outcome_kinds),
        )
    )
    # Explode each day into the seven rolling windows that contain it.
    exploded = daily.selectExpr("*", "explode(sequence(0, 6)) AS age").selectExpr(
        "date_add(attempt_day, age) AS attempt_day", "* EXCEPT (attempt_day)"
    )
    same_day_aggs = (
        f"max(if(age = 0, {name}, NULL)) AS {name}" for name in daily.columns[1:]
    )
    rolling = exploded.groupBy("attempt_day").agg(
        *exprs(*same_day_aggs, "sum(n_direct) / sum(n_attempts) AS direct_rate_7d")
    )
    return rolling.filter("n_attempts IS NOT NULL").selectExpr(
        "* EXCEPT (direct_rate_7d)", DIRECT_RATE, "direct_rate_7d"
    )


def contact_rate_by_hour(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the direct contact rate of calls to valid phones by line type, weekday (1 is Monday) and hour."""
    classified = with_outcome_flags(attempts, rules).selectExpr(
        "*", f"{classify_phone(rules)} AS line_type"
    )
    calls = filter_without_pushdown(
        classified,
        f"attempt_ts IS NOT NULL AND NOT is_sms AND {is_one_of('line_type', LINE_TYPES)}",
    )
    dimensions = exprs(
        "line_type",
        "weekday(attempt_ts) + 1 AS day_of_week",
        "hour(attempt_ts) AS hour_of_day",
    )
    counts = calls.groupBy(*dimensions).agg(
        *exprs("count(*) AS n_attempts", "count_if(is_direct) AS n_direct")
    )
    return counts.selectExpr("*", DIRECT_RATE)


def contact_rate_by_line_profile(
    profiles: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the direct contact rate of eligible pairs by line type, status and age. ``all`` marks subtotals."""
    age_band = """CASE
        WHEN activated_on IS NULL THEN 'unknown'
        WHEN line_age_months <= 24 THEN 'up_to_24'
        WHEN line_age_months <= 60 THEN '25_to_60'
        ELSE 'over_60' END"""
    dimensions = ("line_type", "line_state", "age_band")
    count_cols = ("n_pairs", "n_dialled", "n_attempts", "n_direct")
    pairs = profiles.filter(IS_ELIGIBLE).selectExpr(
        f"{classify_phone(rules)} AS line_type",
        "if(line_active = 1, 'active', 'inactive') AS line_state",
        f"{age_band} AS age_band",
        "1 AS n_pairs",
        "int(in_history) AS n_dialled",
        "n_attempts",
        "n_direct",
    )
    sums = exprs(*(f"sum({name}) AS {name}" for name in count_cols))
    # The cube expands its input eightfold, so pre-aggregate the pairs to about two dozen rows first.
    cube = pairs.groupBy(*dimensions).agg(*sums).cube(*dimensions).agg(*sums)
    return cube.selectExpr(
        *(f"coalesce({dim}, 'all') AS {dim}" for dim in dimensions),
        *count_cols,
        DIRECT_RATE,
    )
