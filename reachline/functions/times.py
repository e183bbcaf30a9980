"""Expressions for parsing and comparing timezone-naive timestamps. Daylight saving time never applies."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from reachline.functions.sql import literal
from reachline.functions.text import trim_whitespace

# Matches a year-month, a date or a timestamp. Spark's cast alone would also accept 202503 as a year.
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d(?:-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?+)?+)?+)?+\z"
)
# Fast path: nearly all values are a year-month or a full timestamp, which are much cheaper to match.
_COMMON_TIMESTAMP_PATTERN = r"^[12]\d\d\d-\d\d(?:-\d\d \d\d:\d\d:\d\d|)\z"

EPOCH = literal(datetime(1970, 1, 1))


def parse_timestamp(text: str) -> str:
    """Parse an ISO string as a timestamp, returning null for other formats and invalid dates."""
    fallback = f"if({trim_whitespace(text)} RLIKE {literal(_ISO_TIMESTAMP_PATTERN)}, {trim_whitespace(text)}, NULL)"
    return f"try_cast(if({text} RLIKE {literal(_COMMON_TIMESTAMP_PATTERN)}, {text}, {fallback}) AS TIMESTAMP_NTZ)"


def normalize_to_iso(text: str, formats: Sequence[str]) -> str:
    """Convert strings in any given Spark datetime pattern, such as ``d/M/yyyy``, to ISO; leave others unchanged."""

    def to_iso(pattern: str) -> str:
        # Parse as UTC so the session time zone and daylight saving time do not affect the result.
        utc_ts = f"try_to_timestamp(concat({trim_whitespace(text)}, ' Z'), {literal(f'{pattern} X')})"
        return f"string({EPOCH} + unix_micros({utc_ts}) * {literal(timedelta(microseconds=1))})"

    return f"coalesce({', '.join([*map(to_iso, formats), text])})"


def parse_date(text: str) -> str:
    """Parse a date using ``parse_timestamp``; a year-month resolves to the first day of the month."""
    return f"date({parse_timestamp(text)})"


def start_of_day(ts: str) -> str:
    """Truncate a timestamp or date to midnight."""
    return f"cast(date({ts}) AS TIMESTAMP_NTZ)"


def start_of_hour(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"({start_of_day(ts)} + make_dt_interval(0, hour({ts})))"


def months_before(ts: str, months: int) -> str:
    """Subtract calendar months, preserving the time of day and clamping to the last day of a shorter month."""
    return f"({ts} - INTERVAL {months} MONTHS)"


def whole_days_between(start: str, end: str) -> str:
    """Return elapsed 24-hour days, rounded down, so a ``start`` slightly after ``end`` gives -1."""
    elapsed = f"({end} - {start})"
    days = f"extract(DAY FROM {elapsed})"
    return f"bigint({days} - int({elapsed} < make_dt_interval({days})))"


def whole_seconds_between(start: str, end: str) -> str:
    """Return elapsed seconds, truncated to an integer."""
    return f"bigint({end} - {start})"


def time_bucket(ts: str, duration: timedelta) -> str:
    """Return the index of the tumbling window of length ``duration`` that contains the timestamp."""
    return f"({whole_seconds_between(literal(datetime.min), ts)} DIV {int(duration.total_seconds())})"
