"""Build one profile row per customer-phone pair.

The attempt history, both master tables and the blacklist are unioned and grouped by pair. This takes one shuffle of
partially aggregated rows, whereas joining the four tables would take several shuffles, each skewed by hot keys.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from reachline.columns import PAIR_KEY, TOTAL_COUNT_COLUMNS
from reachline.functions import features
from reachline.functions.phones import is_valid
from reachline.functions.sql import exprs
from reachline.functions.times import parse_date
from reachline.operators.joins import union_by_name
from reachline.operators.totals import (
    TOTALS_MERGE_AGGS,
    per_attempt_totals,
    with_rule_state,
)
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize
from reachline.session import small_tasks

IS_ELIGIBLE = "exclusion IS NULL"
IS_KEPT = "dialer_state = 'kept'"
IS_DISCARDED = "dialer_state = 'discarded'"


@dataclass(frozen=True)
class Portfolio:
    """Campaign inputs: cleaned attempts and three manually maintained reference tables with normalized keys."""

    attempts: DataFrame
    line_status: DataFrame
    activations: DataFrame
    blacklist: DataFrame

    @property
    def tables(self) -> tuple[DataFrame, ...]:
        return self.attempts, self.line_status, self.activations, self.blacklist

    def with_attempts(self, attempts: DataFrame) -> "Portfolio":
        """Return a copy with the attempt history replaced."""
        return replace(self, attempts=attempts)


def merge_facts(*partial_facts: DataFrame) -> DataFrame:
    """Merge partial facts into one row per pair, keeping the latest activation date and any flag set in any row."""
    agg_exprs = exprs(
        *TOTALS_MERGE_AGGS,
        *(
            f"coalesce(max({flag}), false) AS {flag}"
            for flag in ("in_status", "in_activations", "is_blocked")
        ),
        "coalesce(max(line_active), 0) AS line_active",
        "max(activated_on) AS activated_on",
    )
    return union_by_name(*partial_facts).groupBy(*PAIR_KEY).agg(*agg_exprs)


def build_pair_facts(
    portfolio: Portfolio, rules: Rules = DEFAULT_RULES, totals: DataFrame | None = None
) -> DataFrame:
    """Aggregate attempt totals, line data and blacklist status for every pair in any input.

    New totals can be merged into the result incrementally. If precomputed pair ``totals`` are provided, the
    portfolio's attempts are not read.
    """
    active_expr = features.line_active("activo", rules)
    return merge_facts(
        per_attempt_totals(portfolio.attempts, rules) if totals is None else totals,
        portfolio.line_status.selectExpr(
            *PAIR_KEY, "true AS in_status", f"{active_expr} AS line_active"
        ),
        portfolio.activations.selectExpr(
            *PAIR_KEY,
            "true AS in_activations",
            f"{parse_date('fecha_act')} AS activated_on",
        ),
        portfolio.blacklist.filter("motivo IS NOT NULL").selectExpr(
            *PAIR_KEY, "true AS is_blocked"
        ),
    )


def materialize_pair_facts(
    portfolio: Portfolio, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Materialize ``build_pair_facts`` to a scratch table, keeping task size independent of portfolio size."""
    with small_tasks(*portfolio.tables):
        return materialize(build_pair_facts(portfolio, rules))


def profiles_from_facts(facts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the pairs found in a master table or the attempt history, with line age, rule state and eligibility.

    ``exclusion`` is ``invalid``, ``blocked``, or null for an eligible pair. ``dialer_state`` equals ``exclusion``
    for an excluded pair, and is ``discarded`` or ``kept`` for an eligible one.
    """
    known_facts = with_rule_state(
        facts.filter("in_status OR in_activations OR n_attempts > 0"), rules
    )
    return known_facts.selectExpr(
        "*",
        "n_attempts > 0 AS in_history",
        f"{features.line_age_months('activated_on', rules)} AS line_age_months",
        f"CASE WHEN NOT {is_valid(rules)} THEN 'invalid' WHEN is_blocked THEN 'blocked' END AS exclusion",
    ).selectExpr(
        "*",
        "coalesce(exclusion, if(meets_discard_rule, 'discarded', 'kept')) AS dialer_state",
    )


def build_pair_profiles(
    portfolio: Portfolio, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one profile per known pair, including excluded and discarded pairs."""
    return profiles_from_facts(build_pair_facts(portfolio, rules), rules)


def known_pairs(portfolio: Portfolio) -> DataFrame:
    """Return the distinct pair keys in the attempt history and master tables."""
    sources = (portfolio.attempts, portfolio.line_status, portfolio.activations)
    return union_by_name(
        *(source.selectExpr(*PAIR_KEY) for source in sources)
    ).distinct()


def with_features(
    profiles: DataFrame, as_of: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the history features so that each profile has all 16 scorer inputs."""
    return profiles.withColumn("as_of", as_of).selectExpr(
        f"* EXCEPT (as_of, {', '.join(TOTAL_COUNT_COLUMNS)})",
        "n_critical",
        *features.history_feature_exprs("as_of", rules.cold_start_recency, rules),
    )
