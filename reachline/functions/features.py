"""Model feature expressions, shared by scoring and training."""

from reachline.columns import COUNT_KINDS, FEATURES, RATIO_KINDS, RECENCY_KINDS
from reachline.functions.sql import literal
from reachline.functions.text import normalize_code
from reachline.functions.times import whole_days_between
from reachline.rules import DEFAULT_RULES, Rules

# Expressions to build the feature array in model order, explode it into rows, and look up a name by ``feature_no``.
FEATURE_ARRAY_EXPR = f"array({', '.join(f'double({name})' for name in FEATURES)})"
EXPLODE_FEATURES_EXPR = f"posexplode({FEATURE_ARRAY_EXPR}) AS (feature_no, value)"
FEATURE_NAME_EXPR = f"array({', '.join(map(literal, FEATURES))})[feature_no]"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or 0 if the denominator is zero or either value is null."""
    return f"coalesce(try_divide(double({numerator}), double({denominator})), 0D)"


def line_active(status: str, rules: Rules = DEFAULT_RULES) -> str:
    """Return 1 if the raw status marks the line as active, otherwise 0."""
    return f"int({normalize_code(status)} <=> {literal(rules.active_status)})"


def line_age_months(activation_date: str, rules: Rules = DEFAULT_RULES) -> str:
    """Count calendar months from the activation date to the anchor month; negative for a later activation."""
    anchor = literal(rules.line_age_anchor.replace(day=1))
    return f"coalesce(int(months_between({anchor}, trunc({activation_date}, 'month'))), {rules.unknown_line_age})"


def history_feature_exprs(
    as_of: str, no_history_recency: int, rules: Rules = DEFAULT_RULES
) -> list[str]:
    """Build the 14 named history feature expressions from a pair's totals, in model order.

    ``no_history_recency`` is the default for the recency columns of pairs with no attempts.
    """

    def recency_expr(kind: str) -> str:
        days = whole_days_between(f"last_{kind}_ts", as_of)
        return f"coalesce({days}, if(n_attempts = 0, {no_history_recency}L, {rules.never_days}L))"

    return [
        "n_attempts",
        *(f"n_{kind}" for kind in COUNT_KINDS),
        *(f"{recency_expr(kind)} AS days_since_{kind}" for kind in RECENCY_KINDS),
        *(
            f"{safe_ratio(f'n_{kind}', 'n_attempts')} AS ratio_{kind}"
            for kind in RATIO_KINDS
        ),
    ]
