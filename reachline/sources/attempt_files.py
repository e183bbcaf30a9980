"""Parse uploaded attempt CSV files whose columns and column order vary by file.

Spark's CSV reader applies a single header to all files in a folder, so this module splits each file with regular
expressions and maps its columns using its own header. All parsing runs in the JVM.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reachline.columns import ATTEMPT_COLUMNS, ATTEMPT_HEADERS, RAW_ATTEMPT_COLUMNS
from reachline.functions.sql import exprs, literal
from reachline.functions.text import BOM
from reachline.operators.cleaning import CLEAN_CODES, CLEAN_KEYS, CLEAN_TIME
from reachline.sources.uploads import to_uploads

# A field is an optional quoted section followed by anything up to a comma or line ending. Possessive quantifiers
# keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# Records from files above this size are repartitioned in fixed-size chunks before parsing.
LARGE_FILE_BYTES = 4 << 20
_RECORDS_PER_CHUNK = 10_000


def as_attempt_files(files: DataFrame) -> DataFrame:
    """Convert a CSV file listing to the schema expected by ``parse_attempt_files``."""
    return to_uploads(files).selectExpr(
        "upload_id AS file_id",
        "file_name",
        "make_valid_utf8(string(content)) AS csv_text",
        "n_bytes",
    )


def _fields(record: str) -> str:
    quote_aware_split_sql = f"regexp_extract_all(concat({record}, ','), {literal(f'({_FIELD_PATTERN}),')}, 1)"
    return f"""if(contains({record}, '"'), {quote_aware_split_sql}, split({record}, ','))"""


def _unquote_sql(field: str) -> str:
    unescaped_sql = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(if({field} LIKE '"%"', {unescaped_sql}, {field}), '')"""


def _split_into_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, with column positions and header validation. The header is record 0."""
    text_sql = (
        f"if(startswith(csv_text, {literal(BOM)}), substr(csv_text, 2), csv_text)"
    )
    position_exprs = (
        f"int(coalesce(array_position(header, '{header}'), 0)) AS {name}_at"
        for name, header in zip(RAW_ATTEMPT_COLUMNS, ATTEMPT_HEADERS)
    )
    header_check_sql = """CASE
        WHEN header IS NULL THEN 'empty'
        WHEN dni_at = 0 OR telefono_at = 0 THEN 'no_keys'
        WHEN fecha_de_gestion_at = 0 OR resultado_at + resultado_gestion_at = 0 THEN 'ranking_only'
        ELSE 'ok' END"""
    records_sql = f"array_remove(regexp_extract_all({text_sql}, {literal(_RECORD_PATTERN)}, 0), '')"
    return (
        files.selectExpr("file_id", "file_name", f"{records_sql} AS records")
        .selectExpr(
            "*",
            f"transform({_fields('get(records, 0)')}, name -> {_unquote_sql('name')}) AS header",
        )
        .selectExpr("*", *position_exprs)
        .selectExpr(
            "* EXCEPT (header)",
            "array_size(header) AS n_columns",
            f"{header_check_sql} AS verdict",
        )
        .selectExpr(
            "* EXCEPT (records)",
            "posexplode_outer(if(verdict = 'no_keys', NULL, records)) AS (record_no, record)",
        )
    )


def parse_attempt_files(
    files: DataFrame, large_file_bytes: int = LARGE_FILE_BYTES
) -> DataFrame:
    """Parse a DataFrame with ``file_id``, ``file_name`` and ``csv_text`` columns.

    Each file produces one row with ``role`` set to ``file``. Usable files also produce one row per record:
    ``loaded`` with its cleaned values, or ``rejected`` with its raw text if it has more fields than the header.

    Each file's text is read once. If the input has an ``n_bytes`` column, only records from large files are shuffled.
    """
    is_large = f"n_bytes > {large_file_bytes}" if "n_bytes" in files.columns else "true"
    large_file_records_df = _split_into_records(files.filter(is_large))
    records_df = _split_into_records(files.filter(f"NOT {is_large}")).union(
        large_file_records_df.repartition(
            "file_id", expr(f"record_no DIV {_RECORDS_PER_CHUNK}")
        )
    )
    positions = {name: f"{name}_at" for name in RAW_ATTEMPT_COLUMNS}
    positions["resultado"] = "if(resultado_at > 0, resultado_at, resultado_gestion_at)"
    file_columns = ("file_id", "file_name", "verdict")
    parsed_df = records_df.selectExpr("*", f"{_fields('record')} AS fields").selectExpr(
        *file_columns,
        "CASE WHEN resultado_at > 0 THEN 'resultado' WHEN resultado_gestion_at > 0 THEN 'Resultado_Gestion' END"
        " AS outcome_column",
        "CASE WHEN coalesce(record_no, 0) = 0 THEN 'file' WHEN size(fields) > n_columns THEN 'rejected'"
        " ELSE 'loaded' END AS role",
        "record_no",
        "record",
        *(
            f"{_unquote_sql(f'get(fields, {position} - 1)')} AS {name}"
            for name, position in positions.items()
        ),
    )
    return parsed_df.selectExpr(
        *file_columns,
        "outcome_column",
        "role",
        "record_no",
        "if(role = 'rejected', record, NULL) AS record",
        *CLEAN_KEYS,
        CLEAN_TIME,
        *CLEAN_CODES,
    )


def get_loaded_attempts(parsed_df: DataFrame) -> DataFrame:
    """Return the cleaned attempts with their ``file_id``."""
    return parsed_df.filter("role = 'loaded'").selectExpr(
        "file_id", *ATTEMPT_COLUMNS[1:]
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return the unusable files and rejected records, each with a ``reason``."""
    return parsed_df.filter(
        "role = 'rejected' OR verdict IN ('empty', 'no_keys')"
    ).selectExpr(
        "file_id",
        "file_name",
        "if(role = 'rejected', 'too_many_fields', verdict) AS reason",
        "record_no",
        "record",
    )


def summarize_file_checks(parsed_df: DataFrame) -> DataFrame:
    """Return each file's header validation result and its counts of loaded, undated and rejected records."""
    count_exprs = exprs(
        "count_if(role = 'loaded') AS n_loaded",
        "count_if(role = 'loaded' AND attempt_ts IS NULL) AS n_undated",
        "count_if(role = 'rejected') AS n_rejected",
    )
    return parsed_df.groupBy("file_id", "file_name", "verdict", "outcome_column").agg(
        *count_exprs
    )
