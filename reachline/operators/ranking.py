"""Score and rank pair profiles, and build the dialer and discard lists."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame

from reachline.columns import FEATURES, PAIR_KEY
from reachline.functions.records import pad_id
from reachline.functions.sql import exprs, literal
from reachline.functions.times import EPOCH
from reachline.operators.profiles import (
    IS_DISCARDED,
    IS_KEPT,
    Portfolio,
    profiles_from_facts,
    materialize_pair_facts,
    with_features,
)
from reachline.operators.running import top_n_per_group, with_row_number
from reachline.operators.totals import as_of_time
from reachline.rules import DEFAULT_RULES, Rules

# Takes a DataFrame with the 16 features and adds the ``probability`` of direct contact.
Scorer = Callable[[DataFrame], DataFrame]

# Highest score first, then most recent success (nulls last), with the phone as a deterministic tiebreaker.
CALLING_ORDER = (
    "-score",
    "last_success_ts IS NULL",
    f"{EPOCH} - last_success_ts",
    "phone",
)

AUDIT_COLUMNS = (
    "score",
    *FEATURES,
    "n_critical",
    "last_attempt_ts",
    "last_success_ts",
    "last_success_outcome",
)


def slot_columns(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Return the dialer list's phone column names in priority order."""
    return [f"telefono_{slot}" for slot in range(1, rules.dialer_slots + 1)]


def with_padded_id(df: DataFrame) -> DataFrame:
    """Replace ``customer_id`` with the zero-padded ``dni`` used in exports, as the first column."""
    return df.selectExpr(f"{pad_id('customer_id')} AS dni", "* EXCEPT (customer_id)")


def score_and_validate(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Apply a scorer and fail the job if a ``probability`` is null, NaN or outside [0, 1]."""
    error_expr = "raise_error('the scorer gave the probability ' || coalesce(string(probability), 'null'))"
    validated_expr = (
        f"if(probability BETWEEN 0 AND 1, double(probability), {error_expr})"
    )
    return scorer(df).selectExpr(
        "* EXCEPT (probability)", f"{validated_expr} AS probability"
    )


def score_kept_pairs(
    profiles: DataFrame, scorer: Scorer, as_of: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score eligible, non-discarded pairs as the scorer's probability plus the contact bonus."""
    scored = score_and_validate(
        with_features(profiles.filter(IS_KEPT), as_of, rules), scorer
    )
    return scored.selectExpr(
        *PAIR_KEY, "probability", "probability + bonus AS score", *AUDIT_COLUMNS[1:]
    )


def score_portfolio(
    portfolio: Portfolio, scorer: Scorer, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run ``score_kept_pairs`` on a whole portfolio, as of the date of its latest attempt."""
    return score_facts(materialize_pair_facts(portfolio, rules), scorer, rules=rules)


def score_facts(
    facts: DataFrame,
    scorer: Scorer,
    as_of: datetime | date | str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``score_kept_pairs`` on materialized pair facts. ``as_of`` defaults to the date of the latest attempt."""
    return score_kept_pairs(
        profiles_from_facts(facts, rules), scorer, as_of_time(facts, as_of), rules
    )


def with_phone_rank(scored: DataFrame, is_stored: bool = False) -> DataFrame:
    """Add ``phone_rank`` within each customer, with no limit on the number of phones.

    Set ``is_stored`` to skip materialization when the input is read directly from a table.
    """
    ranked = with_row_number(
        scored, ["customer_id"], CALLING_ORDER, "phone_rank", is_stored
    )
    return ranked.selectExpr("* EXCEPT (phone_rank)", "int(phone_rank) AS phone_rank")


def select_listed_pairs(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Select each customer's top-ranked pairs for the dialer list and assign their ``slot``."""
    return top_n_per_group(
        scored, ["customer_id"], CALLING_ORDER, rules.dialer_slots, "slot"
    )


def pivot_slots(
    listed_pairs: DataFrame, rules: Rules = DEFAULT_RULES, *extra_aggs: str
) -> DataFrame:
    """Pivot pairs on ``slot`` into one row per customer, with any ``extra_aggs``. Unused slots are empty strings."""
    slot_aggs = (
        f"max(if(slot = {slot}, phone, '')) AS {name}"
        for slot, name in enumerate(slot_columns(rules), 1)
    )
    return listed_pairs.groupBy("customer_id").agg(*exprs(*slot_aggs, *extra_aggs))


def dialer_list(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per customer with the top-ranked phones as columns."""
    return pivot_slots(select_listed_pairs(scored, rules), rules)


def build_discard_list(profiles: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return eligible pairs discarded for repeated critical failures without a dated success, with the reason."""
    return profiles.filter(IS_DISCARDED).selectExpr(
        *PAIR_KEY, f"{literal(rules.discard_reason)} AS motivo"
    )


def diff_dialer_lists(
    old_list: DataFrame, new_list: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer and slot whose phone differs between two dialer lists. Unused slots are null."""
    slot_names = slot_columns(rules)
    phones_struct = f"struct({', '.join(slot_names)})"
    joined = old_list.selectExpr("customer_id", f"{phones_struct} AS old").join(
        new_list.selectExpr("customer_id", f"{phones_struct} AS new"),
        "customer_id",
        "full",
    )
    slot_structs = ", ".join(
        f"struct({slot} AS slot, nullif(old.{name}, '') AS old_phone, nullif(new.{name}, '') AS new_phone)"
        for slot, name in enumerate(slot_names, 1)
    )
    change_type = "CASE WHEN old_phone IS NULL THEN 'added' WHEN new_phone IS NULL THEN 'removed' ELSE 'replaced' END"
    changed = joined.selectExpr("customer_id", f"inline(array({slot_structs}))").filter(
        "NOT (old_phone <=> new_phone)"
    )
    return changed.selectExpr("*", f"{change_type} AS change_type")


def apply_slot_changes(
    published_list: DataFrame, changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the updated dialer list rows for the customers in ``changes``. A row may end up with all slots empty."""
    slot_names = slot_columns(rules)
    new_phone_aggs = (
        f"max(if(slot = {slot}, coalesce(new_phone, ''), NULL)) AS new_{name}"
        for slot, name in enumerate(slot_names, 1)
    )
    updates = changes.groupBy("customer_id").agg(*exprs(*new_phone_aggs))
    return updates.join(published_list, "customer_id", "left").selectExpr(
        "customer_id",
        *(f"coalesce(new_{name}, {name}, '') AS {name}" for name in slot_names),
    )
