"""Helpers for building small inputs and comparing results. All IDs, phones and notes in the tests are synthetic."""

import io
import zipfile
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from reachline.operators.joins import MIN_SLICE_ROWS_SETTING
from reachline.queries import plain_sql
from reachline.storage.tables import BUCKET_BYTES_KEY


def _string_fields(*names: str) -> dict:
    return dict.fromkeys(names, pa.string())


_ATTEMPT_FIELDS = {
    "attempt_id": pa.int64(),
    **_string_fields(
        "dni", "telefono", "resultado_gestion", "fecha_de_gestion", "resultado"
    ),
}
SCHEMAS = {
    "attempts": _ATTEMPT_FIELDS,
    "attempt_sample": {**_ATTEMPT_FIELDS, **_string_fields("agente", "observacion")},
    "attempt_feed": {
        "change_id": pa.int64(),
        **_ATTEMPT_FIELDS,
        "changed_at": pa.timestamp("us"),
    },
    "line_status": _string_fields("dni", "telefono", "activo"),
    "activations": _string_fields("dni", "telefono", "fecha_act"),
    "blacklist": _string_fields("dni", "telefono", "motivo"),
    "status_updates": {
        "update_id": pa.int64(),
        **_string_fields("dni", "telefono", "activo"),
        "checked_at": pa.timestamp("us"),
    },
    "attempt_files": {"file_id": pa.int64(), **_string_fields("file_name", "csv_text")},
    "workbooks": {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "xlsx_bytes": pa.binary(),
    },
}


class Stopped(Exception):
    """Raised to simulate a crash in the middle of a job."""


def stop(*args, **kwargs):
    raise Stopped


@contextmanager
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast joins and lowering the hot-key threshold and bucket size."""
    overrides = {
        MIN_SLICE_ROWS_SETTING: 20,
        BUCKET_BYTES_KEY: 3000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


def make_arrow_table(table_name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[table_name], row)) for row in rows],
        pa.schema(SCHEMAS[table_name]),
    )


def write_folder(folder: Path, **tables) -> str:
    """Write one Parquet file per table from lists of tuples. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_files(
    folder: Path, *contents: dict | str, names=("a", "b [1] 100%", "c é", "d", "e")
) -> str:
    """Write each dictionary of columns as a Parquet file and each string as a CSV file."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in zip(names, contents):
        if isinstance(content, str):
            (folder / f"{name}.csv").write_bytes(content.encode())
        else:
            pq.write_table(pa.table(content), folder / f"{name}.parquet")
    return str(folder)


def collect_sorted_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = [
        tuple(row.values())
        for row in (frame.selectExpr(*columns) if columns else frame)
        .toArrow()
        .to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual: DataFrame, expected) -> None:
    assert Counter(collect_sorted_tuples(actual)) == Counter(
        collect_sorted_tuples(expected) if isinstance(expected, DataFrame) else expected
    )


def run_reference_sql(query_name: str, data_dir) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return pa.table(connection.sql(plain_sql.build_statement(query_name)))


def assert_matches_sql(result: DataFrame | pa.Table, query_name: str, data_dir) -> None:
    """Assert that columns, types and rows match the reference SQL result, within floating-point tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_reference_sql(query_name, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        column for column in actual.column_names if column not in float_columns
    ]
    actual, expected = (
        table.sort_by([(c, "ascending") for c in exact_columns + float_columns])
        for table in (actual, expected)
    )
    assert (
        actual.select(exact_columns).to_pylist()
        == expected.select(exact_columns).to_pylist()
    )
    for column in float_columns:
        np.testing.assert_allclose(
            actual[column], expected[column], rtol=1e-9, atol=1e-12, err_msg=column
        )


def read_part_bytes(folder) -> list[bytes]:
    """Return the contents of an export's non-empty part files, in filename order."""
    return [
        content
        for part in sorted(Path(folder).glob("part-*"))
        if (content := part.read_bytes())
    ]


def executed_plan(frame: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


@contextmanager
def written_plans():
    """Capture the executed plan of every DataFrame written to Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        yield plans


def count_scanned_rows(frame: DataFrame) -> int:
    """Count the rows output by a query's Parquet scans, before any downstream filter."""

    def sum_scan_rows(node) -> int:
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    frame.collect()
    return sum_scan_rows(frame._jdf.queryExecution().executedPlan().executedPlan())


def make_workbook(
    rows, shared_strings: str = "", sheet_file: str = "sheet1.xml"
) -> bytes:
    """Build a minimal XLSX file. Each row is either raw XML or a list of strings, numbers and None."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_number: int, row) -> str:
        if isinstance(row, str):
            return row
        cells = "".join(
            render_cell(f"{letter}{row_number}", value)
            for letter, value in zip("ABCDEFGH", row)
        )
        return f'<row r="{row_number}">{cells}</row>'

    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    relationships_ns = (
        "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    )

    def render_relationships(*entries: tuple[str, str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="{rel_id}" Type="{relationships_ns}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{elements}</Relationships>"

    sheet_data = "".join(
        render_row(row_number, row) for row_number, row in enumerate(rows, 1)
    )
    sheets = '<sheet name="Data" sheetId="9" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>'
    parts = {
        "_rels/.rels": render_relationships(("a", "officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{relationships_ns}"><sheets>{sheets}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("a", "worksheet", "worksheets/notes.xml"),
            ("b", "worksheet", f"/xl/worksheets/{sheet_file}"),
            ("c", "sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/notes.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        f"xl/worksheets/{sheet_file}": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()
