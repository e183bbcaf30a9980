"""Helpers for safely embedding Python values in Spark SQL expressions."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | float | date | datetime | timedelta) -> str:
    """Render a value as a SQL literal of the matching Spark type. A ``datetime`` is treated as timezone-naive."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return str(value)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain spaces, dots or any other character."""
    return "`" + name.replace("`", "``") + "`"


def is_one_of(value: str, choices: Iterable[str | int | date]) -> str:
    """Build a null-safe ``IN`` predicate that is false for a null value or an empty list."""
    in_list = ", ".join(literal(choice) for choice in choices)
    return f"coalesce({value} IN ({in_list}), false)" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with ``OR``; evaluates to false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns for methods that do not accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]
