"""Read the tables maintained by the ingest, merge and stream jobs as inputs to other jobs."""

from pyspark.sql import DataFrame, SparkSession

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.files import FileSystem
from reachline.functions.sql import literal
from reachline.rules import DEFAULT_RULES
from reachline.storage.tables import AppendTables, KeyedTable
from reachline.storage.versions import VERSION_NAME_PATTERN, VersionedFolder

# Output subfolders that may hold a job's main table, and the names that table can have within AppendTables.
_SUBFOLDERS = ("", "/attempts", "/status", "/tables")
_MAIN_TABLES = ("attempts", "entries", "history")

# Map cleaned columns back to their raw names and formats, so that cleaning them again gives the same values.
_RAW_COLUMN_EXPRS = {
    "attempt_id": "attempt_id",
    "customer_id": "string(customer_id) AS dni",
    "phone": "if(endswith(phone, '.0'), phone || '.0', phone) AS telefono",
    "attempt_ts": "attempt_ts AS fecha_de_gestion",
    "detail": "detail AS resultado_gestion",
    "outcome": "outcome AS resultado",
    "activo": "activo",
    "activated_on": "activated_on AS fecha_act",
    "motivo": "motivo",
}


def find_versioned_folder(spark: SparkSession, location: str) -> VersionedFolder | None:
    """Return the versioned folder at or directly under a job's output folder, if any."""
    fs = FileSystem(spark, location)
    for root in (location.rstrip("/") + subfolder for subfolder in _SUBFOLDERS):
        if fs.is_folder(root) and VERSION_NAME_PATTERN.fullmatch(
            fs.first_visible_name(root) or ""
        ):
            return VersionedFolder(spark, root)
    return None


def read_maintained_table(
    spark: SparkSession, folder: VersionedFolder, value_column: str | None = None
) -> DataFrame:
    """Read all layers of a stored table and map its columns to the raw input names.

    Workbook uploads store all three reference tables together, so their rows are filtered to non-null ``value_column``.
    """
    metadata = folder.current().info
    if "key" in metadata["layout"]:
        df = KeyedTable(spark, folder.root, **metadata["layout"]).read()
    else:
        table_name = max(metadata["layout"]["schemas"], key=_MAIN_TABLES.__contains__)
        df = AppendTables(spark, folder.root, **metadata["layout"]).read(table_name)
    if set(RAW_ATTEMPT_COLUMNS) <= set(df.columns):
        return df.select("attempt_id", *RAW_ATTEMPT_COLUMNS)
    active_status = literal(
        metadata["notes"].get("active_status", DEFAULT_RULES.active_status)
    )
    raw_exprs = _RAW_COLUMN_EXPRS | {
        "line_active": f"if(line_active = 1, {active_status}, NULL) AS activo"
    }
    raw_df = df.selectExpr(
        *(raw_exprs[column] for column in df.columns if column in raw_exprs)
    )
    return (
        raw_df.filter(f"{value_column} IS NOT NULL")
        if value_column and "sheet_row" in df.columns
        else raw_df
    )
