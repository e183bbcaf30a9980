"""Match SMS messages to the direct contacts that follow them."""

from datetime import timedelta

from pyspark.sql import DataFrame

from reachline.columns import PAIR_KEY
from reachline.functions.sql import literal
from reachline.functions.times import time_bucket
from reachline.operators.cleaning import with_outcome_flags, filter_without_pushdown
from reachline.operators.joins import many_to_many_join
from reachline.rules import DEFAULT_RULES, Rules


def select_messages_and_contacts(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select SMS messages (``is_sms``) and direct contacts that have a timestamp and a known customer."""
    events = with_outcome_flags(attempts, rules).filter("is_sms OR is_direct")
    valid_events = filter_without_pushdown(
        events, "attempt_ts IS NOT NULL AND customer_id > 0"
    )
    return valid_events.selectExpr("attempt_id", *PAIR_KEY, "attempt_ts", "is_sms")


def match_new_followups(
    new_events: DataFrame, old_events: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Match each message to its customer's later direct contacts within ``max_delay``, where either event is new.

    This is a bucketed range join: a message is compared only with contacts in its own time bucket and the next.
    """

    def bucket_events(events: DataFrame, new_is_sms: str, alias: str) -> DataFrame:
        bucket = time_bucket("attempt_ts", max_delay)
        return events.selectExpr(
            "customer_id",
            f"explode(sequence({bucket}, {bucket} + int(is_sms))) AS bucket",
            f"{new_is_sms} AS new_is_sms",
            f"struct(attempt_id, attempt_ts, phone) AS {alias}",
        )

    # Join new messages to all contacts, but new contacts only to old messages, to avoid duplicate matches.
    candidates = bucket_events(
        old_events.unionByName(new_events.filter("NOT is_sms")), "NOT is_sms", "partner"
    )
    incoming = bucket_events(new_events, "is_sms", "arrival")
    joined = many_to_many_join(
        incoming, candidates, on=["customer_id", "bucket", "new_is_sms"]
    ).selectExpr(
        "customer_id",
        "if(new_is_sms, arrival, partner) AS sms",
        "if(new_is_sms, partner, arrival) AS contact",
    )
    delay = "contact.attempt_ts - sms.attempt_ts"
    return joined.filter(
        f"contact.attempt_ts > sms.attempt_ts AND {delay} <= {literal(max_delay)}"
    ).selectExpr(
        "sms.attempt_id AS sms_id",
        "contact.attempt_id AS contact_id",
        "customer_id",
        "sms.attempt_ts AS sms_ts",
        "contact.attempt_ts AS contact_ts",
        "coalesce(sms.phone = contact.phone, false) AS same_phone",
    )
