"""Column names shared across modules."""

# A pair is a (customer, phone) combination. Most tables have one row per pair.
PAIR_KEY = ("customer_id", "phone")

# Source column names for an attempt's customer ID, phone, detailed result, timestamp and outcome category.
ATTEMPT_HEADERS = (
    "DNI",
    "Telefono",
    "Resultado_Gestion",
    "Fecha_de_gestion",
    "resultado",
)
RAW_ATTEMPT_COLUMNS = tuple(header.lower() for header in ATTEMPT_HEADERS)
ATTEMPT_COLUMNS = ("attempt_id", *PAIR_KEY, "attempt_ts", "detail", "outcome")

# All raw columns that jobs resolve by name.
_FEED_COLUMNS = ("change_id", "changed_at", "update_id", "checked_at")
INPUT_COLUMNS = (
    "attempt_id",
    *RAW_ATTEMPT_COLUMNS,
    "activo",
    "fecha_act",
    "motivo",
    *_FEED_COLUMNS,
)

# Outcome kinds, in the column order of each feature group.
COUNT_KINDS = ("direct", "indirect", "sms", "no_contact", "failure")
RECENCY_KINDS = ("direct", "indirect", "failure", "sms", "no_contact")
RATIO_KINDS = ("direct", "indirect", "failure")

# Per-pair aggregates. Partial aggregates can be merged by summing the counts and taking the max of the timestamps.
TOTAL_COUNT_COLUMNS = (
    "n_attempts",
    *(f"n_{kind}" for kind in COUNT_KINDS),
    "n_critical",
)
TOTAL_TIMESTAMP_COLUMNS = (
    *(f"last_{kind}_ts" for kind in COUNT_KINDS),
    "last_attempt_ts",
)

LINE_FEATURES = ("line_active", "line_age_months")
HISTORY_FEATURES = (
    "n_attempts",
    *(f"n_{kind}" for kind in COUNT_KINDS),
    *(f"days_since_{kind}" for kind in RECENCY_KINDS),
    *(f"ratio_{kind}" for kind in RATIO_KINDS),
)

# Input features for every scorer. Their order is saved with the model and validated on load.
FEATURES = (*LINE_FEATURES, *HISTORY_FEATURES)

# Conflicting master rows duplicate a training attempt; its position in the pair's history makes the key unique.
TRAINING_KEY = ("attempt_id", "n_attempts")
