"""Select phones for automated (IVR) calls.

IVR calls only phones listed in a master table, and ranks them on line features alone. Attempt history is used only to
suppress phones that repeatedly fail with the same code, across all customers who share them.
"""

from pyspark.sql import DataFrame

from reachline.columns import HISTORY_FEATURES, LINE_FEATURES, PAIR_KEY
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.phones import is_valid
from reachline.functions.records import format_ivr_record, pad_id
from reachline.functions.sql import exprs
from reachline.operators.cleaning import get_blocked_pairs
from reachline.operators.joins import lookup_join
from reachline.operators.masters import build_master_variants, with_line_features
from reachline.operators.profiles import Portfolio
from reachline.operators.ranking import Scorer, score_and_validate
from reachline.operators.running import top_n_per_group
from reachline.rules import DEFAULT_RULES, Rules


def find_repeated_failures(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each phone and critical code that reaches the failure threshold across customers. Supports streaming."""
    critical = attempts.filter(
        f"{outcome_kind_conditions(rules)['critical']} AND phone IS NOT NULL"
    )
    counts = critical.groupBy("phone", "detail").agg(*exprs("count(*) AS n_failures"))
    return counts.filter(f"n_failures >= {rules.failure_threshold}")


def suppressed_phones(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each suppressed phone with its most frequent critical code. Successes do not prevent suppression."""
    failures = find_repeated_failures(attempts, rules)
    return top_n_per_group(
        failures, ["phone"], ["n_failures DESC", "detail"], 1, "place"
    ).drop("place")


def build_ivr_universe(
    portfolio: Portfolio, suppressed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all master variants with line features and an ``ivr_state``: ``invalid``, ``suppressed`` or ``kept``."""
    variants = build_master_variants(portfolio.line_status, portfolio.activations)
    master_phones = portfolio.line_status.select("phone").union(
        portfolio.activations.select("phone")
    )
    flags = suppressed.selectExpr("phone", "true AS is_suppressed")
    flagged = lookup_join(
        variants, flags, on=["phone"], how="left", probe=master_phones
    )
    state = f"CASE WHEN NOT {is_valid(rules)} THEN 'invalid' WHEN is_suppressed THEN 'suppressed' ELSE 'kept' END"
    return with_line_features(flagged, rules).selectExpr(
        "* EXCEPT (is_suppressed)", f"{state} AS ivr_state"
    )


def mark_blocked(universe: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Change ``ivr_state`` from ``kept`` to ``blocked`` for pairs blacklisted with a non-null reason."""
    return universe.join(
        get_blocked_pairs(blacklist), list(PAIR_KEY), "left"
    ).selectExpr(
        "* EXCEPT (ivr_state, motivo)",
        "if(ivr_state = 'kept' AND motivo IS NOT NULL, 'blocked', ivr_state) AS ivr_state",
    )


def filter_ivr_candidates(universe: DataFrame) -> DataFrame:
    """Keep the rows eligible for IVR calls. A pair appears once per master variant."""
    return universe.filter("ivr_state = 'kept'").drop("ivr_state")


def select_ivr_phones(
    candidates: DataFrame, scorer: Scorer, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select each customer's top candidates, with ``slot``, ``probability`` and the ``load_line`` to export.

    With all history features set to 0, candidates differ only in line status and age, so each distinct
    combination is scored once instead of scoring every candidate.
    """
    history_defaults = (
        f"{'0D' if name.startswith('ratio') else '0L'} AS {name}"
        for name in HISTORY_FEATURES
    )
    features = (
        candidates.selectExpr(*LINE_FEATURES)
        .distinct()
        .selectExpr("*", *history_defaults)
    )
    # Safe to broadcast: two statuses times all months with a four-digit year is under 240,000 narrow rows.
    probabilities = (
        score_and_validate(features, scorer)
        .selectExpr(*LINE_FEATURES, "probability")
        .hint("broadcast")
    )
    scored = candidates.join(probabilities, list(LINE_FEATURES)).selectExpr(
        *PAIR_KEY, "probability"
    )
    top_candidates = top_n_per_group(
        scored, ["customer_id"], ["probability DESC", "phone"], rules.ivr_slots, "slot"
    )
    load_line = format_ivr_record("phone", pad_id("customer_id"))
    return top_candidates.selectExpr(
        "customer_id", "slot", "phone", "probability", f"{load_line} AS load_line"
    )
