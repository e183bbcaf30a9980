"""DDL schemas for streams and stored tables."""

from reachline.columns import (
    RAW_ATTEMPT_COLUMNS,
    TOTAL_COUNT_COLUMNS,
    TOTAL_TIMESTAMP_COLUMNS,
)

PAIR_KEYS_SCHEMA = "customer_id bigint, phone string"

RAW_VALUES_SCHEMA = ", ".join(f"{name} string" for name in RAW_ATTEMPT_COLUMNS)
RAW_ATTEMPTS_SCHEMA = f"attempt_id bigint, {RAW_VALUES_SCHEMA}"
CLEAN_ATTEMPTS_SCHEMA = f"attempt_id bigint, {PAIR_KEYS_SCHEMA}, attempt_ts timestamp_ntz, detail string, outcome string"

# Each change feed row is the full after-image of an attempt. A higher change_id means a later change.
ATTEMPT_FEED_SCHEMA = (
    f"change_id bigint, {RAW_ATTEMPTS_SCHEMA}, changed_at timestamp_ntz"
)

STATUS_UPDATES_SCHEMA = "update_id bigint, dni string, telefono string, activo string, checked_at timestamp_ntz"

PAIR_TOTALS_SCHEMA = ", ".join(
    [
        PAIR_KEYS_SCHEMA,
        *(f"{name} bigint" for name in TOTAL_COUNT_COLUMNS),
        *(f"{name} timestamp_ntz" for name in TOTAL_TIMESTAMP_COLUMNS),
    ]
)
PAIR_FACTS_SCHEMA = f"{PAIR_TOTALS_SCHEMA}, in_status boolean, in_activations boolean, is_blocked boolean, line_active int, activated_on date"
