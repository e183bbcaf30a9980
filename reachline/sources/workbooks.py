"""Decode XLSX uploads of line statuses, activation months and blacklist entries in parallel."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from reachline.errors import InvalidInputError
from reachline.functions.sql import exprs, literal
from reachline.functions.times import parse_date
from reachline.operators.cleaning import CLEAN_KEYS
from reachline.scratch import materialize
from reachline.session import repartition_full
from reachline.sources import xlsx
from reachline.sources.layouts import XLSX, FileSet, Part
from reachline.sources.uploads import to_uploads, list_files

# Serialize the decoder with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_CELL_COLUMNS = [header.lower() for header in xlsx.HEADERS]
_STRING_COLUMNS = ["file_name", "problem", "headers", *_CELL_COLUMNS]
_DECODED_SCHEMA = "workbook_id bigint, sheet_row int, " + ", ".join(
    f"{name} string" for name in _STRING_COLUMNS
)
_DECODED_ARROW_SCHEMA = pa.schema(
    {"workbook_id": pa.int64(), "sheet_row": pa.int32()}
    | dict.fromkeys(_STRING_COLUMNS, pa.string())
)


def as_workbooks(files: DataFrame) -> DataFrame:
    """Convert an XLSX file listing to the input schema of ``decode_workbooks``."""
    return to_uploads(files).selectExpr(
        "upload_id AS workbook_id", "file_name", "content AS xlsx_bytes"
    )


def decode_workbooks(workbooks_df: DataFrame) -> DataFrame:
    """Decode a DataFrame of ``workbook_id``, ``file_name`` and ``xlsx_bytes`` into raw string cell values.

    Each file produces a summary row with a null ``sheet_row`` and its ``problem``, if any, followed by its data rows.
    Every row includes the known ``headers`` found in the file. Each file is decoded by a single task; the XLSX format
    limits a sheet to about a million rows.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fields in zip(*batch.columns):
                workbook_id, file_name, content = (field.as_py() for field in fields)
                error_code, sheet_rows = xlsx.read_workbook(content, first_row=1)
                headers = ",".join(
                    name.lower()
                    for row_number, *cells in sheet_rows
                    if row_number == 1
                    for name in cells
                    if name
                )
                rows = [
                    (
                        workbook_id,
                        None,
                        file_name,
                        error_code,
                        headers,
                        *(None for _ in _CELL_COLUMNS),
                    )
                ]
                rows += [
                    (workbook_id, n, file_name, None, headers, *cells)
                    for n, *cells in sheet_rows
                    if n > 1
                ]
                yield pa.record_batch(
                    [list(column) for column in zip(*rows)],
                    schema=_DECODED_ARROW_SCHEMA,
                )

    repartitioned_df = repartition_full(
        workbooks_df.select("workbook_id", "file_name", "xlsx_bytes"), "workbook_id"
    )
    return repartitioned_df.mapInArrow(decode_batches, _DECODED_SCHEMA)


def parse_entries(decoded_df: DataFrame) -> DataFrame:
    """Return the data rows with cleaned keys and a parsed activation date."""
    return decoded_df.filter("sheet_row IS NOT NULL").selectExpr(
        "workbook_id",
        "sheet_row",
        *CLEAN_KEYS,
        "activo",
        f"{parse_date('fecha_act')} AS activated_on",
        "motivo",
    )


def get_invalid_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the files that failed to decode, with the reason: ``empty``, ``unreadable`` or ``no_keys``."""
    return decoded_df.filter("problem IS NOT NULL").selectExpr(
        "workbook_id", "file_name", "problem AS reason"
    )


def workbook_parts(files: FileSet) -> list[Part]:
    """Read master table or blacklist workbooks into one part per set of known headers (at most eight).

    Any invalid file raises an error, because a job must not run on partial reference data.
    """
    decoded_df = materialize(
        decode_workbooks(as_workbooks(list_files(files.spark, files.location, "xlsx")))
    )
    summaries = decoded_df.filter("sheet_row IS NULL").groupBy("problem", "headers")
    layouts = sorted(
        summaries.agg(*exprs("min(file_name) AS example")).collect(),
        key=lambda layout: layout.example,
    )
    for layout in layouts:
        if layout.problem:
            raise InvalidInputError(
                f"{layout.example} cannot be used: {layout.problem}"
            )
    entries_df = decoded_df.filter("sheet_row IS NOT NULL")
    return [
        Part(
            entries_df.filter(f"headers = {literal(headers)}").select(
                *headers.split(",")
            ),
            example,
            XLSX,
        )
        for _, headers, example in layouts
    ]
