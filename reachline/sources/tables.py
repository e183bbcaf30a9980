"""Read inputs in any supported format, distinguishing missing inputs from corrupt ones."""

from pyspark.sql import SparkSession

from reachline.errors import DamagedInputError, InvalidInputError, MissingInputError
from reachline.files import FileSystem, count_scan_files
from reachline.functions.sql import exprs, literal
from reachline.sources.layouts import (
    CSV,
    PARQUET,
    XLSX,
    FileSet,
    Part,
    csv_parts,
    parquet_parts,
)
from reachline.sources.maintained import find_versioned_folder, read_maintained_table
from reachline.sources.uploads import list_files
from reachline.sources.workbooks import workbook_parts
from reachline.storage.exports import read_snapshot
from reachline.storage.versions import Version, validate_scan_size, resolve_version

CATALOG_PREFIX = "table:"

_FORMATS = {".csv": CSV, ".csv.gz": CSV, ".xlsx": XLSX}
_READERS = {CSV: csv_parts, PARQUET: parquet_parts, XLSX: workbook_parts}
_PARTITION_PATH_PATTERN = literal("/[^/=]+=[^/]*/[^/]+$")


def read_parts(
    spark: SparkSession, location: str | None, value_column: str | None = None
) -> list[Part]:
    """Read an entire raw table, returning one part per distinct set of columns in its files.

    ``location`` is ``table:<name>`` for a catalog table, or a file, folder or glob pattern. Files ending in ``.csv``
    or ``.xlsx`` are read in those formats and all others as Parquet; mixed formats are rejected. For a job's output
    folder, such as the history snapshot or a maintained table, the current version is read.

    Pass ``value_column`` when reading a master table or the blacklist. Only those inputs can be workbooks.

    Raises:
        MissingInputError: There is no evidence that the input ever existed.
        DamagedInputError: The input has missing, empty or truncated files, or its write never completed.
    """
    if location is None:
        raise MissingInputError("no location was given for a required input")
    if location.startswith(CATALOG_PREFIX):
        return [_read_catalog_table(spark, location.removeprefix(CATALOG_PREFIX))]
    if folder := find_versioned_folder(spark, location):
        version = folder.current()
        if "layout" in version.info:
            return [
                Part(
                    read_maintained_table(spark, folder, value_column),
                    folder.root,
                    "stored table",
                )
            ]
        return _read_version_parts(spark, version, value_column)
    if version := resolve_version(spark, location):
        return _read_version_parts(spark, version, value_column)
    return _read_file_parts(spark, location, value_column)


def _read_catalog_table(spark: SparkSession, name: str) -> Part:
    """Read a catalog table, raising if its location is missing, since Spark would silently read it as empty."""
    if not spark.catalog.tableExists(name):
        raise MissingInputError(f"there is no table {name}")
    for key, value, _ in spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(?)", [name]
    ).collect():
        if (
            key == "Location"
            and "/" in value
            and not FileSystem(spark, value).exists(value)
        ):
            if not FileSystem(spark, value).first_match(value):
                raise DamagedInputError(f"the table {name} has lost its folder {value}")
    return Part(spark.table(name), name, "catalog table")


def _read_version_parts(
    spark: SparkSession, version: Version, value_column: str | None
) -> list[Part]:
    """Read one output version. Snapshots skip layout detection because they have a known schema and small files."""
    if "layout" in version.info:
        raise InvalidInputError(
            f"{version.path} is only one change of a stored table; give the folder above it"
        )
    if "snapshot_bytes" not in version.info:
        return _read_file_parts(
            spark, f"{version.path}/{version.info.get('main_table', '')}", value_column
        )
    df = validate_scan_size(
        read_snapshot(spark, version.path), version.info["snapshot_bytes"], version.path
    )
    return [Part(df, version.path, "snapshot")]


def _read_file_parts(
    spark: SparkSession, location: str, value_column: str | None
) -> list[Part]:
    file_format, files = _find_files(spark, location)
    if file_format == XLSX and value_column is None:
        raise InvalidInputError(
            f"{location} holds workbooks, but attempts must be given as CSV or Parquet"
        )
    return _READERS[file_format](files)


def _find_files(spark: SparkSession, location: str) -> tuple[str, FileSet]:
    """Find the files at or under a location and detect their format without opening them."""
    fs = FileSystem(spark, location)
    if not fs.exists(location) and not fs.first_match(location):
        raise MissingInputError(f"{location} does not exist")
    if fs.exists(location) and not fs.is_folder(location):
        if not fs.size(location):
            raise DamagedInputError(f"{location} is an empty file")
        file_format = next(
            (
                name
                for suffix, name in _FORMATS.items()
                if location.lower().endswith(suffix)
            ),
            PARQUET,
        )
        return file_format, FileSet(spark, location, location)

    when_clauses = " ".join(
        f"WHEN endswith(lower(path), '{suffix}') THEN '{name}'"
        for suffix, name in _FORMATS.items()
    )
    group_keys = exprs(
        f"CASE {when_clauses} ELSE '{PARQUET}' END",
        f"path RLIKE {_PARTITION_PATH_PATTERN}",
    )
    files_df = list_files(spark, location)
    groups = (
        files_df.groupBy(*group_keys)
        .agg(*exprs("min(path) AS example", "count(*) AS n_files"))
        .collect()
    )
    # Spark lists zero-byte files but omits them from scan results.
    if n_empty := count_scan_files(files_df) - sum(group.n_files for group in groups):
        raise DamagedInputError(f"{n_empty} of the files of {location} are empty")
    write_markers = {
        name for name in ("_SUCCESS", "_temporary") if fs.exists(f"{location}/{name}")
    }
    if write_markers == {"_temporary"}:
        raise DamagedInputError(f"the write to {location} has not finished")
    if not groups and write_markers:
        raise DamagedInputError(f"{location} has been written to, but holds no data")
    if not groups:
        raise MissingInputError(f"{location} is an empty folder")
    if len(groups) > 1:
        examples = " and ".join(sorted(group.example for group in groups))
        raise InvalidInputError(
            f"{location} mixes files like {examples}; give each kind as a location of its own"
        )
    file_format, is_partitioned, example, n_files = groups[0]
    return file_format, FileSet(spark, location, example, is_partitioned, n_files)
