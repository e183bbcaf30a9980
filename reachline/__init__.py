"""Reachline selects the phone numbers a call centre should dial for each customer."""

from reachline.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
