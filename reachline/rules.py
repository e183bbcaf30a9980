"""Business rules, defined as a single immutable configuration object that every job accepts."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import date

from reachline.errors import ConfigurationError

# Detail codes indicating that the number itself is out of service or wrong.
CRITICAL_DETAILS = (
    "FAILED",
    "FDS/NE",
    "IVR FALLIDA",
    "NRO. NO PERTENECE",
    "TELEFONO APAGADO",
)

# Detail codes for failed calls where the number may still be valid.
TRANSIENT_DETAILS = (
    "ABANDON",
    "BUSY",
    "CONGESTION",
    "CORTAN LA LLAMADA",
    "EXITWITHTIMEOUT",
    "NO ANSWER",
    "NO CONTESTAN",
    "SIN CONTACTO",
)

# Peru's area codes outside Lima.
REGIONAL_PREFIXES = tuple(
    "41 42 43 44 51 52 53 54 56 61 62 63 64 65 66 67 72 73 74 76 82 83 84".split()
)


@dataclass(frozen=True)
class Rules:
    """Result codes, thresholds and sentinel values. Use ``dataclasses.replace`` to override them.

    Attributes:
        digits_only: Reject phones containing non-digit characters, even if their length and prefix are valid.
        failure_threshold: Number of critical failures at which a pair is discarded or a phone is suppressed.
        line_age_anchor: Reference month for computing line age in calendar months.
        unknown_line_age: Default age for a line with a missing or unparseable activation date.
        never_days: Sentinel recency for an event that has never occurred.
        cold_start_recency: Recency used at scoring time for a pair that was never dialed. Training uses
            ``never_days`` for a first attempt; set the same value here to avoid training-serving skew.
    """

    direct_outcome: str = "CONTACTO DIRECTO"
    indirect_outcome: str = "CONTACTO INDIRECTO"
    sms_outcome: str = "SMS"
    no_contact_outcome: str = "NO CONTACTO"
    critical_details: tuple[str, ...] = CRITICAL_DETAILS
    transient_details: tuple[str, ...] = TRANSIENT_DETAILS
    active_status: str = "SI"

    regional_prefixes: tuple[str, ...] = REGIONAL_PREFIXES
    digits_only: bool = False

    direct_bonus: int = 100
    indirect_bonus: int = 50
    failure_threshold: int = 3
    discard_reason: str = "Exceso de gestiones negativas reincidentes"
    dialer_slots: int = 3
    ivr_slots: int = 2

    lookback_months: int = 6
    line_age_anchor: date = date(2026, 3, 1)
    unknown_line_age: int = 300
    never_days: int = 9999
    cold_start_recency: int = 0

    def __post_init__(self) -> None:
        for field in fields(self):
            if not isinstance(getattr(self, field.name), type(field.default)):
                raise ConfigurationError(
                    f"the rule {field.name} must be of type {type(field.default).__name__}"
                )
        for name in (
            "failure_threshold",
            "dialer_slots",
            "ivr_slots",
            "lookback_months",
        ):
            if getattr(self, name) < 1:
                raise ConfigurationError(f"the rule {name} must be at least 1")

    @classmethod
    def from_mapping(cls, overrides: Mapping) -> "Rules":
        """Apply JSON-style overrides to the defaults, converting lists to tuples and parsing the ISO anchor date."""
        unknown_keys = set(overrides) - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ConfigurationError(
                f"there is no rule named {' or '.join(sorted(unknown_keys))}"
            )
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
        if "line_age_anchor" in values:
            values["line_age_anchor"] = date.fromisoformat(values["line_age_anchor"])
        return cls(**values)


DEFAULT_RULES = Rules()
