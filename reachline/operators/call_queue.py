"""Build a global call queue from the dialer list, with a forecast for each call capacity."""

from pyspark.sql import DataFrame

from reachline.operators.ranking import pivot_slots
from reachline.operators.running import with_prior_aggregates
from reachline.rules import DEFAULT_RULES, Rules


def build_call_queue(
    ranked_pairs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank customers by expected contacts per call, highest first, from pairs with ``slot`` and ``chance``.

    Assumes a customer's phones are dialled in order, once each, until a direct contact, and that outcomes are
    independent. The cumulative columns forecast the calls and contacts of a campaign that stops at that position.
    """
    slots = range(1, rules.dialer_slots + 1)
    chance_aggs = (
        f"max(if(slot = {slot}, chance, NULL)) AS chance_{slot}" for slot in slots
    )

    def all_fail_probability(n_slots: int) -> str:
        return " * ".join(
            ["1D", *(f"(1 - coalesce(chance_{slot}, 0))" for slot in slots[:n_slots])]
        )

    expected_calls = " + ".join(
        f"if(chance_{slot} IS NULL, 0, {all_fail_probability(slot - 1)})"
        for slot in slots
    )
    customers = (
        pivot_slots(ranked_pairs, rules, "int(count(*)) AS n_phones", *chance_aggs)
        .selectExpr(
            "*",
            f"1 - {all_fail_probability(len(slots))} AS reach_chance",
            f"{expected_calls} AS expected_calls",
        )
        .selectExpr("*", "reach_chance / expected_calls AS contacts_per_call")
    )
    prior_sums = {
        "n_before": "1L",
        "calls_before": "expected_calls",
        "contacts_before": "reach_chance",
    }
    return with_prior_aggregates(
        customers, [], ["-contacts_per_call", "customer_id"], prior_sums
    ).selectExpr(
        *customers.columns,
        "n_before + 1 AS queue_position",
        "calls_before + expected_calls AS cumulative_calls",
        "contacts_before + reach_chance AS cumulative_contacts",
    )
