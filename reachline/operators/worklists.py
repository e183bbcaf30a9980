"""Worklists of customers and phones that need manual review."""

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import exprs
from reachline.operators.cleaning import filter_without_pushdown
from reachline.operators.joins import lookup_join
from reachline.scratch import materialize


def find_channel_conflicts(profiles: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Return valid master pairs eligible for either the dialer or IVR but not both, with each channel's state."""
    valid_profiles = profiles.filter(
        "(in_status OR in_activations) AND dialer_state != 'invalid'"
    )
    pairs = materialize(valid_profiles.selectExpr(*PAIR_KEY, "dialer_state"))
    suppression_flags = suppressed.selectExpr("phone", "'suppressed' AS ivr_state")
    states = lookup_join(pairs, suppression_flags, on=["phone"], how="left").fillna(
        {"ivr_state": "kept"}
    )
    return states.filter("(dialer_state = 'kept') != (ivr_state = 'kept')")


def find_unreachable_customers(profiles: DataFrame) -> DataFrame:
    """Return customers with no phone eligible for ranking, with the number of phones excluded by each rule."""
    customers = profiles.groupBy("customer_id").agg(
        *exprs(
            "count(*) AS n_pairs",
            *(
                f"count_if(dialer_state = '{state}') AS n_{state}"
                for state in ("invalid", "blocked", "discarded")
            ),
            "max(last_attempt_ts) AS last_attempt_ts",
        )
    )
    return customers.filter("n_invalid + n_blocked + n_discarded = n_pairs")


def find_shared_phones(profiles: DataFrame, suppressed: DataFrame) -> DataFrame:
    """Return valid phones shared by identified customers. The likely owner has the most direct contacts on the phone."""
    valid_profiles = filter_without_pushdown(
        profiles, "customer_id > 0 AND dialer_state != 'invalid'"
    )
    phones = valid_profiles.groupBy("phone").agg(
        *exprs(
            "count(*) AS n_customers",
            "count_if(n_direct > 0) AS n_reached",
            "max_by(customer_id, struct(n_direct, -customer_id)) FILTER (WHERE n_direct > 0) AS likely_owner",
        )
    )
    suppression_flags = suppressed.selectExpr("phone", "true AS is_suppressed")
    return (
        phones.filter("n_customers > 1")
        .join(suppression_flags, "phone", "left")
        .fillna({"is_suppressed": False})
    )
