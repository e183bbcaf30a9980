"""Incrementally ingest uploaded files into tables.

Each load atomically appends its rows, quarantined records and file manifest. Files already in the manifest are skipped
before parsing, so loads are idempotent. When loading from a folder, a file with a known path, size and modification
time is skipped without being opened.
"""

from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from reachline.scratch import materialize, materialize_with_count, scratch_scope
from reachline.session import create_small_df
from reachline.sources import attempt_files, uploads, workbooks
from reachline.storage.tables import AppendTables

FILES_PER_LOAD = 50_000

_FILE_FINGERPRINT_EXPR = "xxhash64(path, length, modificationTime) AS stamp"
_FILE_FINGERPRINT_SCHEMA = "stamp bigint"

_ATTEMPT_SCHEMAS = {
    "attempts": (
        "file_id bigint, customer_id bigint, phone string, attempt_ts timestamp_ntz, detail string, outcome string"
    ),
    "quarantine": "file_id bigint, file_name string, reason string, record_no int, record string",
    "files": (
        "file_id bigint, file_name string, verdict string, outcome_column string,"
        " n_loaded bigint, n_undated bigint, n_rejected bigint"
    ),
}

_WORKBOOK_SCHEMAS = {
    "entries": (
        "workbook_id bigint, sheet_row int, customer_id bigint, phone string,"
        " activo string, activated_on date, motivo string"
    ),
    "quarantine": "workbook_id bigint, file_name string, reason string",
    "files": "workbook_id bigint, file_name string",
}


def ingest_attempt_files(
    spark: SparkSession, files: DataFrame | str, target: str
) -> AppendTables:
    """Load CSV files from a DataFrame or folder into the ``attempts``, ``quarantine`` and ``files`` tables."""

    def parse(new_files: DataFrame) -> dict[str, DataFrame]:
        parsed = materialize(attempt_files.parse_attempt_files(new_files))
        return {
            "attempts": attempt_files.get_loaded_attempts(parsed),
            "quarantine": attempt_files.get_quarantined_records(parsed),
            "files": attempt_files.summarize_file_checks(parsed),
        }

    return _IncrementalFileLoader(spark, target, _ATTEMPT_SCHEMAS, parse).load(
        files, "csv", attempt_files.as_attempt_files
    )


def ingest_workbooks(
    spark: SparkSession, files: DataFrame | str, target: str
) -> AppendTables:
    """Load workbooks from a DataFrame or folder into the ``entries``, ``quarantine`` and ``files`` tables."""

    def decode(new_files: DataFrame) -> dict[str, DataFrame]:
        decoded = materialize(workbooks.decode_workbooks(new_files))
        return {
            "entries": workbooks.parse_entries(decoded),
            "quarantine": workbooks.get_invalid_workbooks(decoded),
            "files": decoded.filter("sheet_row IS NULL"),
        }

    return _IncrementalFileLoader(spark, target, _WORKBOOK_SCHEMAS, decode).load(
        files, "xlsx", workbooks.as_workbooks
    )


class _IncrementalFileLoader:
    """Parses and appends new files. Files are keyed by ID and name, the first two columns of the ``files`` table."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        schemas: dict[str, str],
        parse: Callable[[DataFrame], dict],
    ):
        self._spark = spark
        self._tables = AppendTables(
            spark, target, schemas | {"stamps": _FILE_FINGERPRINT_SCHEMA}
        )
        self._parse = parse

    def load(
        self,
        files: DataFrame | str,
        extension: str,
        conform_files: Callable[[DataFrame], DataFrame],
    ) -> AppendTables:
        if not isinstance(files, str):
            self._append(files, [])
            return self._tables
        listing = uploads.list_files(self._spark, files, extension).selectExpr(
            _FILE_FINGERPRINT_EXPR, "path"
        )
        with scratch_scope(self._spark):
            changed_files = materialize(
                listing.join(self._tables.read("stamps"), "stamp", "anti")
            ).toLocalIterator()
            while batch := list(islice(changed_files, FILES_PER_LOAD)):
                raw_files = uploads.open_files(
                    self._spark, (file.path for file in batch)
                )
                self._append(
                    conform_files(raw_files), [(file.stamp,) for file in batch]
                )
        return self._tables

    def _append(self, files: DataFrame, stamps: list[tuple]) -> None:
        with scratch_scope(self._spark):
            if self._tables.version():
                files = self._unseen(files)
            new_rows = self._parse(files)
            if stamps or not self._tables.version() or not new_rows["files"].isEmpty():
                self._tables.append(
                    new_rows
                    | {
                        "stamps": create_small_df(
                            self._spark, _FILE_FINGERPRINT_SCHEMA, stamps
                        )
                    }
                )

    def _unseen(self, files: DataFrame) -> DataFrame:
        """Return files not yet loaded. The manifest is prefiltered by name so file contents join against few rows."""
        manifest = self._tables.read("files")
        name_matches, n_matches = materialize_with_count(
            manifest.join(files.select("file_name"), "file_name", "semi")
        )
        return (
            files.join(name_matches, manifest.columns[:2], "anti")
            if n_matches
            else files
        )
