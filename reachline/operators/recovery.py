"""Recover missing or invalid customer IDs on attempts by matching each phone to its holder."""

from pyspark.sql import DataFrame

from reachline.columns import (
    PAIR_KEY,
    RAW_ATTEMPT_COLUMNS,
    TOTAL_COUNT_COLUMNS,
    TOTAL_TIMESTAMP_COLUMNS,
)
from reachline.functions.phones import is_valid
from reachline.functions.sql import exprs
from reachline.operators.cleaning import CLEAN_KEYS, filter_without_pushdown
from reachline.operators.joins import lookup_join
from reachline.operators.totals import merge_totals, with_rule_state
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize

ID_SOURCES = ("given", "recovered", "ambiguous", "no_holder")


def repair_attempts(
    raw_attempts: DataFrame, facts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all raw attempts with an ``id_source``, replacing an unusable ``dni`` if the phone has a unique holder.

    ``facts`` is the materialized ``build_pair_facts`` output for the same attempts and the master tables.
    ``changes_rules`` flags recovered attempts whose pair's bonus or discard state changes as a result. Only
    unidentified attempts are joined.
    """
    keyed = raw_attempts.selectExpr("attempt_id", *RAW_ATTEMPT_COLUMNS, *CLEAN_KEYS)
    value_columns = RAW_ATTEMPT_COLUMNS[1:]
    identified = filter_without_pushdown(keyed, "customer_id > 0").selectExpr(
        "attempt_id",
        "dni",
        *value_columns,
        "'given' AS id_source",
        "false AS changes_rules",
    )
    holder_lookup = materialize(_resolve_phone_holders(facts, rules))
    unidentified = lookup_join(
        filter_without_pushdown(keyed, "customer_id <= 0"),
        holder_lookup,
        on=["phone"],
        how="left",
    ).selectExpr(
        "attempt_id",
        "coalesce(string(holder), dni)",
        *value_columns,
        "coalesce(id_source, 'no_holder')",
        "changes IS TRUE",
    )
    return identified.union(unidentified)


def _resolve_phone_holders(facts: DataFrame, rules: Rules) -> DataFrame:
    """Build a lookup of valid phones that have both unidentified attempts and at least one known holder.

    ``holder`` is null if there are several. ``changes`` flags whether recovery alters the bonus or discard state.
    """
    total_columns = (*TOTAL_COUNT_COLUMNS, *TOTAL_TIMESTAMP_COLUMNS)
    unidentified_totals = materialize(
        merge_totals(facts.filter("customer_id <= 0 AND n_attempts > 0"), ["phone"])
    )
    identified_pairs = facts.filter(
        f"customer_id > 0 AND (in_status OR in_activations OR n_attempts > 0) AND {is_valid(rules)}"
    )
    unique_holder_expr = "if(count(*) = 1, min(customer_id), NULL) AS customer_id"
    holders = materialize(
        identified_pairs.groupBy("phone")
        .agg(*exprs(unique_holder_expr))
        .join(unidentified_totals, "phone", "semi")
    )

    holder_facts = facts.join(holders, list(PAIR_KEY), "semi")
    holder_facts = holder_facts.selectExpr(
        "phone", *total_columns, "explode(array(false, true)) AS repaired"
    )
    before_after_totals = merge_totals(
        holder_facts.union(
            unidentified_totals.selectExpr("phone", *total_columns, "true")
        ),
        ["phone", "repaired"],
    )
    rule_changed_expr = "min(bonus) != max(bonus) OR min(meets_discard_rule) != max(meets_discard_rule) AS changes"
    rule_changes = (
        with_rule_state(before_after_totals, rules)
        .groupBy("phone")
        .agg(*exprs(rule_changed_expr))
    )
    return holders.join(rule_changes, "phone").selectExpr(
        "phone",
        "customer_id AS holder",
        "if(customer_id IS NULL, 'ambiguous', 'recovered') AS id_source",
        "changes",
    )
