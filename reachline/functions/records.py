"""Record formats for the dialer and IVR load files."""

from collections.abc import Iterable

# IVR record layout: IVR_KPI,<phone>,documento=<dni>,,9999
IVR_RECORD_FORMAT = "IVR_KPI,%s,documento=%s,,9999"


def pad_id(customer_id: str) -> str:
    """Zero-pad a customer ID to at least eight characters. Padding follows any sign; longer IDs are not truncated."""
    return f"format_string('%08d', {customer_id})"


def format_dialer_record(fields: Iterable[str]) -> str:
    """Format a dialer list record as double-quoted, semicolon-delimited fields."""
    quoted_fields = (
        f"""concat('"', replace({field}, '"', '""'), '"')""" for field in fields
    )
    return f"concat_ws(';', {', '.join(quoted_fields)})"


def format_ivr_record(phone: str, dni: str) -> str:
    """Format a record for the IVR load file. The platform does not support quoting."""
    return f"format_string('{IVR_RECORD_FORMAT}', {phone}, {dni})"
