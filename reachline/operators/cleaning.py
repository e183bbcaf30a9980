"""Clean raw tables into typed rows with normalized keys, timestamps and codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import FractionalType, StructField

from reachline.columns import PAIR_KEY, RAW_ATTEMPT_COLUMNS
from reachline.errors import InvalidInputError
from reachline.functions.outcomes import outcome_kind_conditions
from reachline.functions.phones import is_valid
from reachline.functions.sql import exprs, quoted
from reachline.functions.text import clean_id, clean_phone, normalize_code
from reachline.functions.times import normalize_to_iso, parse_timestamp
from reachline.rules import DEFAULT_RULES, Rules

RAW_KEYS = ("dni", "telefono")
RAW_TIMES = ("fecha_de_gestion", "fecha_act")
CLEAN_KEYS = (
    f"{clean_id('dni')} AS customer_id",
    f"{clean_phone('telefono')} AS phone",
)
CLEAN_TIME = f"{parse_timestamp('fecha_de_gestion')} AS attempt_ts"
CLEAN_CODES = (
    f"{normalize_code('resultado_gestion')} AS detail",
    f"{normalize_code('resultado')} AS outcome",
)


def column_names(raw: DataFrame) -> set[str]:
    """Return the lowercased column names, for case-insensitive matching of input columns."""
    return {name.lower() for name in raw.columns}


def require_columns(raw: DataFrame, required_cols: Sequence[str], source: str) -> None:
    """Raise ``InvalidInputError`` if a required column is missing. ``source`` names the table in the error."""
    missing = [name for name in required_cols if name not in column_names(raw)]
    if missing:
        raise InvalidInputError(
            f"{source} has no column {' or '.join(missing)}; found {raw.columns}"
        )


def with_iso_times(raw: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Normalize attempt time and activation date strings that match one of ``formats`` to ISO format."""
    time_cols = (
        name
        for name, dtype in raw.dtypes
        if name.lower() in RAW_TIMES and dtype == "string"
    )
    return (
        raw.withColumns(
            {name: expr(normalize_to_iso(quoted(name), formats)) for name in time_cols}
        )
        if formats
        else raw
    )


def conform_schema(
    raw: DataFrame, optional_cols: Sequence[str], source: str
) -> DataFrame:
    """Resolve key and optional columns case-insensitively and cast them to string. Other columns follow unchanged.

    Missing optional columns are filled with null. A missing ID or phone column raises ``InvalidInputError``.
    """
    require_columns(raw, RAW_KEYS, source)
    fields = {field.name.lower(): field for field in raw.schema}
    standard_cols = [*RAW_KEYS, *optional_cols]
    return raw.selectExpr(
        *(
            f"{_cast_to_string(fields[name]) if name in fields else 'string(NULL)'} AS {name}"
            for name in standard_cols
        ),
        *(
            quoted(field.name)
            for name, field in fields.items()
            if name not in standard_cols
        ),
    )


def _cast_to_string(field: StructField) -> str:
    column = quoted(field.name)
    if isinstance(field.dataType, FractionalType):
        # Avoid scientific notation (9.87654321E8) for phone numbers stored as doubles.
        as_decimal = f"try_cast({column} AS DECIMAL(38, 0))"
        return f"if({as_decimal} = {column}, string({as_decimal}), string({column}))"
    return f"string({column})"


def select_attempt_columns(raw: DataFrame) -> DataFrame:
    """Select only the ID and standard attempt columns, to allow column pruning on wide sources."""
    return raw.select(
        *(
            quoted(name)
            for name in raw.columns
            if name.lower() in ("attempt_id", *RAW_ATTEMPT_COLUMNS)
        )
    )


def conform_attempts(raw: DataFrame, source: str) -> DataFrame:
    """Apply ``conform_schema`` to attempts and ensure they have an ``attempt_id``.

    If the coarse result column is missing, the detailed one is used instead; nulls in an existing column are
    never filled. If the ID column is missing, a row hash serves as a deterministic tiebreaker.
    """
    input_cols = column_names(raw)
    attempts = conform_schema(raw, RAW_ATTEMPT_COLUMNS[2:], source)
    extra_cols = [
        quoted(name)
        for name in attempts.columns
        if name.lower() not in ("attempt_id", *RAW_ATTEMPT_COLUMNS)
    ]
    row_hash = (
        f"xxhash64(to_json(struct({', '.join([*RAW_ATTEMPT_COLUMNS, *extra_cols])})))"
    )
    return attempts.selectExpr(
        f"{'bigint(attempt_id)' if 'attempt_id' in input_cols else row_hash} AS attempt_id",
        *RAW_ATTEMPT_COLUMNS[:-1],
        f"{'resultado' if 'resultado' in input_cols else 'resultado_gestion'} AS resultado",
        *extra_cols,
    )


def clean_reference_table(raw: DataFrame, value_col: str, source: str) -> DataFrame:
    """Clean the keys of a master table or the blacklist, keeping ``value_col`` as a raw string."""
    return conform_schema(raw, [value_col], source).selectExpr(*CLEAN_KEYS, value_col)


def clean_attempts(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per raw attempt, with the raw columns in ``keep`` appended.

    No rows are dropped: an unparseable ID becomes customer 0, and an unparseable time a null ``attempt_ts``.
    """
    return raw.selectExpr("attempt_id", *CLEAN_KEYS, CLEAN_TIME, *CLEAN_CODES, *keep)


def with_outcome_flags(attempts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add a boolean ``is_<kind>`` column for each outcome kind."""
    return attempts.selectExpr(
        "*",
        *(
            f"{condition} AS is_{kind}"
            for kind, condition in outcome_kind_conditions(rules).items()
        ),
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``df.where(condition)``, but block predicate pushdown through the cleaning expressions.

    Spark would push an ordinary filter below the projection and re-evaluate the cleaning for every column reference.
    Such a filter could not prune the scan anyway. A generator that emits zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(if({condition}, array(true), NULL)) AS _kept"
    ).drop("_kept")


def filter_dated_valid_attempts(
    attempts: DataFrame, rules: Rules = DEFAULT_RULES, identified: bool = False
) -> DataFrame:
    """Keep attempts with a timestamp, a valid phone and optionally a known customer, and add outcome flags."""
    condition = f"attempt_ts IS NOT NULL AND {is_valid(rules)}{' AND customer_id > 0' if identified else ''}"
    return with_outcome_flags(filter_without_pushdown(attempts, condition), rules)


def normalize_for_dedup(raw: DataFrame) -> DataFrame:
    """Clean attempt keys and timestamps for deduplication, leaving all other values unchanged.

    Extra columns are renamed by position to avoid collisions with columns added downstream.
    """
    extra_cols = (
        quoted(name)
        for name in raw.columns
        if name not in ("attempt_id", *RAW_ATTEMPT_COLUMNS)
    )
    aliased_cols = (f"{name} AS other_{i}" for i, name in enumerate(extra_cols))
    return raw.selectExpr(
        "attempt_id",
        *CLEAN_KEYS,
        CLEAN_TIME,
        "resultado_gestion",
        "resultado",
        *aliased_cols,
    )


def deduplicate_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate attempts that differ only by ID, keeping the smallest ID and the row count as ``n_copies``."""
    dedup_cols = [quoted(name) for name in attempts.columns if name != "attempt_id"]
    deduplicated = attempts.groupBy(*dedup_cols).agg(
        *exprs("min(attempt_id) AS attempt_id", "count(*) AS n_copies")
    )
    return deduplicated.selectExpr("attempt_id", *dedup_cols, "n_copies")


def get_blocked_pairs(blacklist: DataFrame) -> DataFrame:
    """Return one row per blacklisted pair with its minimum ``motivo`` (reason). Rows with a null reason are ignored."""
    return (
        blacklist.filter("motivo IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(*exprs("min(motivo) AS motivo"))
    )
