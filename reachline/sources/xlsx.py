"""Parse cell values from a workbook's first sheet. Runs inside Spark tasks and uses only the standard library."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree

# Recognized column headers. The first two are required.
HEADERS = ("DNI", "Telefono", "Activo", "FECHA_ACT", "Motivo")
_DATE_HEADER = "FECHA_ACT"
_EXCEL_EPOCH = date(1899, 12, 30)

_ESCAPED_CHARACTER = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_CORRUPT_FILE_ERRORS = (
    ArithmeticError,
    EOFError,
    ElementTree.ParseError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
    zipfile.BadZipFile,
    zlib.error,
)

Cell = str | Decimal


def read_workbook(
    content: bytes | None, first_row: int = 2
) -> tuple[str | None, list[tuple]]:
    """Return (error code or None, rows). Each row is its row number plus a string or None for each of ``HEADERS``."""
    if not content:
        return "empty", []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet = dict(_iter_first_sheet_rows(archive))
        first_column_by_header = {
            name: column
            for column, name in sorted(sheet.get(1, {}).items(), reverse=True)
        }
        if any(name not in first_column_by_header for name in HEADERS[:2]):
            return "no_keys", []
        return None, [
            (
                row_number,
                *(
                    _format_cell(cells.get(first_column_by_header.get(name)), name)
                    for name in HEADERS
                ),
            )
            for row_number, cells in sheet.items()
            if row_number >= first_row
        ]
    except _CORRUPT_FILE_ERRORS:
        return "unreadable", []


def _format_cell(value: Cell | None, header: str) -> str | None:
    if not isinstance(value, Decimal):
        return value
    if header == _DATE_HEADER:
        is_valid_date = (
            (date.min - _EXCEL_EPOCH).days <= value < (date.max - _EXCEL_EPOCH).days + 1
        )
        return (
            (_EXCEL_EPOCH + timedelta(days=math.floor(value))).isoformat()
            if is_valid_date
            else None
        )
    return str(int(value)) if value == int(value) else f"{value:f}".rstrip("0")


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the target paths of an OOXML part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            rel.get("Type", "").rpartition("/")[2]
        ] = target
    return relationships


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield (row number, cells keyed by column number) for each non-empty row of the first sheet."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    relationships = _read_relationships(archive, workbook_path)
    first_sheet = ElementTree.fromstring(archive.read(workbook_path)).findall(
        "{*}sheets/{*}sheet"
    )[0]
    rel_id = [
        value for name, value in first_sheet.attrib.items() if name.endswith("}id")
    ][0]
    strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    shared_strings = (
        [_extract_text(item) for item in _iter_elements(archive, strings_path, "si")]
        if strings_path in archive.namelist()
        else []
    )

    row_number = 0
    for row in _iter_elements(archive, relationships[rel_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 0 < row_number < 1 << 31:
            raise ValueError(f"impossible row number {row_number}")
        cells, column = {}, 0
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            value = _parse_cell_value(cell, shared_strings)
            if value != "":
                cells[column] = value
        if cells:
            yield row_number, cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic guides."""
    text_nodes = item.findall("{*}t") + item.findall("{*}r/{*}t")
    return _ESCAPED_CHARACTER.sub(
        lambda match: chr(int(match[1], 16)),
        "".join(node.text or "" for node in text_nodes),
    )


def _parse_cell_value(cell: ElementTree.Element, shared_strings: list[str]) -> Cell:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(_extract_text(item) for item in cell.findall("{*}is"))
    raw_value = cell.findtext("{*}v", "")
    if not raw_value or cell_type not in ("s", "n", "b"):
        return raw_value
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    number = Decimal(raw_value)
    if not number.is_finite() or abs(number.adjusted()) > 324:
        raise ValueError(f"{raw_value} is outside the range of a spreadsheet number")
    return number
