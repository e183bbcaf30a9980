"""Timestamped checks of whether a line is in service. Timestamp ties are broken by the highest ``update_id``."""

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.features import line_active
from reachline.functions.phones import is_valid
from reachline.functions.sql import exprs
from reachline.functions.times import EPOCH
from reachline.operators.cleaning import CLEAN_KEYS, filter_without_pushdown
from reachline.operators.joins import union_by_name
from reachline.operators.running import top_n_per_group, with_prior_aggregates
from reachline.rules import DEFAULT_RULES, Rules


def clean_checks(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop checks without a timestamp, clean the keys and derive ``line_active``."""
    return raw.filter("checked_at IS NOT NULL").selectExpr(
        *CLEAN_KEYS,
        f"{line_active('activo', rules)} AS line_active",
        "update_id",
        "checked_at",
    )


def get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return the latest check for each pair."""
    return top_n_per_group(
        checks, PAIR_KEY, ["checked_at DESC", "update_id DESC"], 1, "age"
    ).drop("age")


def build_status_periods(checks: DataFrame) -> DataFrame:
    """Collapse consecutive checks with the same status into validity periods (SCD Type 2).

    A period ends at the next status change. All its checks share that timestamp, so it serves as the grouping key.
    """
    deduplicated = checks.groupBy(*PAIR_KEY, "checked_at").agg(
        *exprs("max_by(line_active, update_id) AS line_active")
    )
    with_next_check = with_prior_aggregates(
        deduplicated,
        PAIR_KEY,
        [f"{EPOCH} - checked_at"],
        minima={
            f"next_{state}": f"if(line_active = {state}, checked_at, NULL)"
            for state in (0, 1)
        },
    )
    grouped = with_next_check.groupBy(
        *PAIR_KEY,
        "line_active",
        *exprs("if(line_active = 1, next_0, next_1) AS valid_to"),
    )
    periods = grouped.agg(
        *exprs("min(checked_at) AS valid_from", "count(*) AS n_checks")
    )
    return periods.selectExpr(
        *PAIR_KEY, "valid_from", "valid_to", "line_active", "n_checks"
    )


def status_at_attempt(
    attempts: DataFrame, checks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """As-of join each attempt on a valid pair to the latest check at or before it, if any.

    Checks and attempts are sorted into one timeline per pair, which avoids joining each attempt to every check.
    """
    timeline = union_by_name(
        filter_without_pushdown(attempts, is_valid(rules)).selectExpr(
            *PAIR_KEY, "attempt_ts AS moment", "attempt_id"
        ),
        checks.distinct().selectExpr(
            *PAIR_KEY, "checked_at AS moment", "update_id", "line_active"
        ),
    )
    # Nulls sort first: undated attempts precede all checks, and checks precede attempts with the same timestamp.
    check = "if(attempt_id IS NULL, struct(moment AS checked_at, update_id, line_active), NULL)"
    forward_filled = with_prior_aggregates(
        timeline,
        PAIR_KEY,
        ["moment", "attempt_id", "update_id"],
        maxima={"known": check},
    )
    return forward_filled.filter("attempt_id IS NOT NULL").selectExpr(
        "attempt_id",
        *PAIR_KEY,
        "moment AS attempt_ts",
        "known.update_id",
        "known.checked_at",
        "known.line_active",
    )
