"""Writers and readers for the text exports consumed by downstream systems.

Each export is a folder of part files written in parallel. For sorted exports, reading the parts in file name order
preserves the sort order. Each part is a self-contained file, with its own header and byte order mark (BOM) if the
format uses them. Export writers return the record count.
"""

from pyspark.sql import DataFrame, Observation, SparkSession

from reachline.columns import ATTEMPT_HEADERS, RAW_ATTEMPT_COLUMNS
from reachline.files import FileSystem, get_scan_size_bytes
from reachline.functions.records import IVR_RECORD_FORMAT, format_dialer_record
from reachline.functions.sql import exprs, literal
from reachline.functions.text import BOM
from reachline.operators.ranking import (
    AUDIT_COLUMNS,
    CALLING_ORDER,
    slot_columns,
    with_padded_id,
)
from reachline.rules import DEFAULT_RULES, Rules
from reachline.scratch import materialize_with_count

# Escape quotes by doubling them and treat backslashes as literal characters.
_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}

# Multiline CSV files are not splittable, so cap the number of records per file.
MAX_CSV_RECORDS = 1_000_000

# The lower 33 bits of this ID are the row index within the partition.
_IS_FIRST_ROW_OF_PART = f"monotonically_increasing_id() % {1 << 33} = 0"


def write_csv(rows: DataFrame, path: str, bom: bool = False) -> None:
    """Write UTF-8 CSV with a header. Strings round-trip unchanged, except that empty strings read back as null."""
    if bom:
        rows = rows.withColumnRenamed(rows.columns[0], BOM + rows.columns[0])
    writer = rows.write.mode("append").options(
        **_CSV_OPTIONS, maxRecordsPerFile=MAX_CSV_RECORDS
    )
    writer.csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_csv(
    spark: SparkSession, path: str, schema: str, separator: str = ","
) -> DataFrame:
    """Read a CSV export written by this module, using an explicit schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, sep=separator)
        .csv(path)
    )


def _build_string_schema(*names: str) -> str:
    return ", ".join(f"{name} string" for name in names)


def write_snapshot(attempts: DataFrame, path: str) -> dict:
    """Write raw attempts with the source system's headers, and return ``n_rows``, ``digest`` and ``snapshot_bytes``.

    The digest is a sum of row hashes, so it is independent of row order and partitioning. The digest and count are
    collected as observed metrics during the write, so the source is read only once.
    """
    observation = Observation()
    df = attempts.selectExpr("attempt_id", *RAW_ATTEMPT_COLUMNS).toDF(
        "attempt_id", *ATTEMPT_HEADERS
    )
    hash_inputs = ", ".join(f"coalesce(string({name}), '')" for name in df.columns)
    metrics = exprs(
        "count(*) AS n_rows",
        f"string(sum(xxhash64({hash_inputs})::DECIMAL(20))) AS digest",
    )
    write_csv(df.observe(observation, *metrics), path)
    return observation.get | {
        "snapshot_bytes": get_scan_size_bytes(
            read_snapshot(attempts.sparkSession, path)
        )
    }


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(
        spark, path, f"attempt_id bigint, {_build_string_schema(*RAW_ATTEMPT_COLUMNS)}"
    )


def write_dialer_list(
    dialer_list: DataFrame, path: str, order: str = "customer_id"
) -> int:
    """Write the dialer list sorted by ``order`` ascending, as semicolon-delimited, fully quoted UTF-8 with a BOM.

    Spark's CSV writer would put the BOM inside the first quoted field, so lines are formatted here and written as text.
    """
    customers_df, n_customers = materialize_with_count(dialer_list)
    sorted_df = with_padded_id(customers_df.orderBy(order)).drop(order)
    headers = ["DNI", *(name.capitalize() for name in sorted_df.columns[1:])]
    header_line = BOM + ";".join(f'"{header}"' for header in headers) + "\n"
    header_prefix = f"if({_IS_FIRST_ROW_OF_PART}, {literal(header_line)}, '')"
    lines_df = sorted_df.selectExpr(
        f"concat({header_prefix}, {format_dialer_record(sorted_df.columns)}) AS value"
    )
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
    if n_customers == 0:
        FileSystem(sorted_df.sparkSession, path).create(
            f"{path}/part-header.txt", header_line
        )
    return n_customers


def read_dialer_list(
    spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return read_csv(
        spark, path, _build_string_schema("dni", *slot_columns(rules)), separator=";"
    ).fillna("")


def write_audit(scored: DataFrame, path: str) -> int:
    """Write all scored customer-phone pairs with features and rule inputs, sorted by customer and calling order."""
    audit_exprs = (
        f"string({name}) AS {name}" if name.endswith("_ts") else name
        for name in AUDIT_COLUMNS
    )
    sorted_df = scored.orderBy("customer_id", *exprs(*CALLING_ORDER)).selectExpr(
        "customer_id", "phone", *audit_exprs
    )
    write_csv(with_padded_id(sorted_df), path, bom=True)
    return scored.count()


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, _build_string_schema("dni", "phone", *AUDIT_COLUMNS))


def write_discards(discards: DataFrame, path: str) -> int:
    """Write the discarded customer-phone pairs, with a BOM so that spreadsheet applications detect UTF-8."""
    pairs_df, n_pairs = materialize_with_count(discards)
    write_csv(with_padded_id(pairs_df), path, bom=True)
    return n_pairs


def read_discards(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, _build_string_schema("dni", "phone", "motivo"))


def write_ivr_load(selection_df: DataFrame, path: str) -> int:
    """Write one line per selected phone, sorted by customer and slot, without a header."""
    selection_df.orderBy("customer_id", "slot").select("load_line").write.mode(
        "append"
    ).text(path)
    return selection_df.count()


def read_ivr_load(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``dni``. Records are matched by suffix, since an unescaped phone may contain a line break."""
    _, _, suffix_format = IVR_RECORD_FORMAT.partition("%s")
    suffix_pattern = literal(suffix_format % r"(-?\d+)" + r"\z")
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.selectExpr(
        f"regexp_extract(value, {suffix_pattern}, 1) AS dni"
    ).filter("dni != ''")
