"""Phone validation against Peru's numbering plan, using the ``customer_id`` and ``phone`` columns."""

import re

from reachline.functions.sql import literal
from reachline.rules import DEFAULT_RULES, Rules

LINE_TYPES = ("mobile", "capital", "regional")

# Agents sometimes type the customer's ID into the phone field.
IS_SELF_NUMBER = "(phone <=> string(customer_id))"


def _build_line_type_patterns(rules: Rules) -> dict[str, str]:
    wildcard = r"\d" if rules.digits_only else "."
    area_codes = (
        "|".join(re.escape(str(prefix)) for prefix in rules.regional_prefixes) or "(?!)"
    )
    return dict(
        zip(
            LINE_TYPES,
            (
                f"9{wildcard}{{8}}",
                f"1(?!1){wildcard}{{7}}",
                f"(?:{area_codes}){wildcard}{{6}}",
            ),
        )
    )


def _phone_matches(pattern: str) -> str:
    return "phone RLIKE " + literal(rf"(?s)^(?:{pattern})\z")


def is_valid(rules: Rules = DEFAULT_RULES) -> str:
    """Return whether the phone number is valid for this customer; never null."""
    matches_line_type = _phone_matches(
        "|".join(_build_line_type_patterns(rules).values())
    )
    return f"coalesce({matches_line_type} AND NOT {IS_SELF_NUMBER}, false)"


def classify_phone(rules: Rules = DEFAULT_RULES) -> str:
    """Return the line type (``mobile``, ``capital``, ``regional``), or the reason the phone number is invalid."""
    when_clauses = " ".join(
        f"WHEN {_phone_matches(pattern)} THEN '{line_type}'"
        for line_type, pattern in _build_line_type_patterns(rules).items()
    )
    return f"""CASE
        WHEN coalesce(phone, '') = '' THEN 'missing'
        WHEN {IS_SELF_NUMBER} THEN 'self_number'
        WHEN length(phone) NOT IN (8, 9) THEN 'bad_length'
        WHEN {literal(rules.digits_only)} AND phone RLIKE '[^0-9]' THEN 'not_digits'
        {when_clauses}
        ELSE 'bad_prefix' END"""
