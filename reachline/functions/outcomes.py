"""Attempt outcome classification, shared by all counts, features and rules."""

from reachline.functions.sql import is_one_of
from reachline.rules import DEFAULT_RULES, Rules


def outcome_kind_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    """Map each outcome kind to a null-safe predicate on the cleaned ``outcome`` and ``detail`` columns.

    The two columns are independent: an undelivered SMS matches both ``sms`` and ``failure``.
    """
    return {
        "direct": is_one_of("outcome", [rules.direct_outcome]),
        "indirect": is_one_of("outcome", [rules.indirect_outcome]),
        "sms": is_one_of("outcome", [rules.sms_outcome]),
        "no_contact": is_one_of("outcome", [rules.no_contact_outcome]),
        "failure": is_one_of(
            "detail", [*rules.critical_details, *rules.transient_details]
        ),
        "critical": is_one_of("detail", rules.critical_details),
    }
