"""Expressions for cleaning manually entered IDs, phone numbers and result codes."""

from reachline.functions.sql import literal

BOM = "\N{BYTE ORDER MARK}"

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_PLAIN_ID_PATTERN = r"^\d{1,18}\z"
# Matches a decimal number with four capture groups: sign, integer part, fractional part and exponent.
_NUMBER_PATTERN = r"^([+-]?)(?=\.?\d)(\d*+)\.?+(\d*+)(?:[eE]([+-]?\d++))?\z"
# Any nonzero digit followed by this many zeros overflows 64 bits, so no exponent needs more padding.
_OVERFLOW_ZEROS = "0" * 19


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing whitespace, including tabs, line breaks and non-breaking spaces."""
    return f"trim(BOTH {literal(WHITE_SPACE)} FROM {text})"


def fast_trim_whitespace(text: str) -> str:
    """Trim like ``trim_whitespace``, but several times faster when most values start and end with visible ASCII."""
    last_byte = f"substr(binary({text}), -1)"
    is_trimmed = f"{text} >= '!' AND {text} < '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"if({is_trimmed}, {text}, {trim_whitespace(text)})"


def normalize_code(text: str) -> str:
    """Trim and uppercase a result or status code, preserving accents and internal spaces."""
    return f"upper({fast_trim_whitespace(text)})"


def clean_phone(text: str) -> str:
    """Remove the ``.0`` suffix that spreadsheets append to phone numbers, then trim whitespace."""
    without_suffix = f"substr({text}, 1, length({text}) - 2)"
    return f"if(endswith({text}, '.0'), {trim_whitespace(without_suffix)}, {fast_trim_whitespace(text)})"


def clean_id(text: str) -> str:
    """Parse a customer ID as a decimal truncated to BIGINT, or return 0 if it is non-numeric or overflows.

    The decimal point is shifted with string operations to avoid the precision loss of casting long IDs to double.
    """
    sign, integer_part, fractional_part, exponent = (
        f"regexp_extract({trim_whitespace(text)}, {literal(_NUMBER_PATTERN)}, {group})"
        for group in (1, 2, 3, 4)
    )
    n_digits = f"try_add(length({integer_part}), try_cast(coalesce(nullif({exponent}, ''), '0') AS INT))"
    digits = f"substr(concat({integer_part}, {fractional_part}, '{_OVERFLOW_ZEROS}'), 1, {n_digits})"
    return f"""coalesce(
        if({text} RLIKE {literal(_PLAIN_ID_PATTERN)}, bigint({text}), try_cast(concat({sign}, '0', {digits}) AS BIGINT)),
        0L)"""
