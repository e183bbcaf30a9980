"""Tests for ingesting uploaded CSV files and workbooks. The corrupt files are synthetic."""

import csv
import io
import os
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from reachline.columns import ATTEMPT_HEADERS
from reachline.errors import InvalidInputError
from reachline.files import FileSystem
from reachline.functions.text import BOM
from reachline.operators.cleaning import clean_attempts
from reachline.plans import ingest
from reachline.plans.ingest import ingest_attempt_files, ingest_workbooks
from reachline.queries import inputs
from reachline.sources import attempt_files, xlsx
from reachline.sources.tables import read_parts
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    stop,
    collect_sorted_tuples,
    make_workbook,
)

HEADER = ",".join(ATTEMPT_HEADERS)
CSV_TEXTS = [
    f'{BOM}\r\n{HEADER}\r\n1,987654321.0,"a ""b"",\r\nc\\",2026-03-01,sms\r\n\r\n2,"",,,\r\n3\r\n4,1,2,3,4,5\r\n""',
    'x,"Telefono",Resultado_Gestion,"DNI"\n,14000000,busy,5\n \n"""",,"'
    + 'long, ""note""\n' * 20_000
    + '",6\n',
    f"{HEADER}\n",
    "DNI,Telefono,Fecha_de_gestion\n7,1,2026-03,\n7,1,2026-03\n7,1,2026-03",
    "dni,Telefono,resultado\n1,2,3\n",
    HEADER.replace(",", ";") + "\n1;2;3;4;5\n",
    f"{BOM}\n\r\n",
    "",
    None,
]
FILES = [(file_id, "upload.csv", text) for file_id, text in enumerate(CSV_TEXTS)]


def parse_with_csv_module(files) -> list[tuple]:
    rows = []
    for file_id, _, text in files:
        header, *records = [
            r
            for r in csv.reader(io.StringIO((text or "").removeprefix(BOM), newline=""))
            if r
        ] or [[]]
        outcome_col = "resultado" if "resultado" in header else "Resultado_Gestion"
        for record in records:
            if {"DNI", "Telefono"} <= set(header) and len(record) <= len(header):
                fields = dict(zip(header, record))
                rows.append(
                    (
                        file_id,
                        *(
                            fields.get(name) or None
                            for name in (*ATTEMPT_HEADERS[:-1], outcome_col)
                        ),
                    )
                )
    return rows


def expected_attempts(spark, files):
    original_limit = csv.field_size_limit(1 << 30)
    try:
        return clean_attempts(
            spark.createDataFrame(
                make_arrow_table("attempts", parse_with_csv_module(files))
            )
        )
    finally:
        csv.field_size_limit(original_limit)


@pytest.fixture
def files(spark):
    return spark.createDataFrame(make_arrow_table("attempt_files", FILES)).repartition(
        2
    )


@pytest.mark.parametrize("large_file_bytes", [attempt_files.LARGE_FILE_BYTES, 80])
def test_parser_matches_csv_module_on_edge_cases(spark, files, large_file_bytes):
    parsed = attempt_files.parse_attempt_files(files, large_file_bytes)
    assert_same_rows(
        attempt_files.get_loaded_attempts(parsed), expected_attempts(spark, FILES)
    )


def test_parser_matches_csv_module_on_sample_files(spark, data_root):
    folder = data_root / "sf0.01"
    sample_files = [
        tuple(row.values())
        for row in pq.read_table(folder / "attempt_files.parquet").to_pylist()
    ]
    assert_same_rows(
        inputs.ingest_attempt_files(spark, str(folder)),
        expected_attempts(spark, sample_files),
    )


def test_file_checks_report_status_and_record_counts(files):
    assert collect_sorted_tuples(
        attempt_files.summarize_file_checks(
            attempt_files.parse_attempt_files(files)
        ).drop("file_name")
    ) == [
        (0, "ok", "resultado", 4, 3, 1),
        (1, "ranking_only", "Resultado_Gestion", 3, 3, 0),
        (2, "ok", "resultado", 0, 0, 0),
        (3, "ranking_only", None, 2, 0, 1),
        (4, "no_keys", "resultado", 0, 0, 0),
        (5, "no_keys", None, 0, 0, 0),
        (6, "empty", None, 0, 0, 0),
        (7, "empty", None, 0, 0, 0),
        (8, "empty", None, 0, 0, 0),
    ]


def test_invalid_files_and_records_are_quarantined_exactly_once(
    spark, files, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "create_atomically", stop)
        ingest_attempt_files(spark, files, str(tmp_path))
    for _ in range(2):
        tables = ingest_attempt_files(spark, files, str(tmp_path))
    assert tables.read("attempts").count() == 9
    assert collect_sorted_tuples(
        tables.read("quarantine"), "file_id", "reason", "record"
    ) == [
        (0, "too_many_fields", "4,1,2,3,4,5"),
        (3, "too_many_fields", "7,1,2026-03,"),
        *((file_id, "no_keys", None) for file_id in (4, 5)),
        *((file_id, "empty", None) for file_id in (6, 7, 8)),
    ]


def test_folder_is_ingested_incrementally(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    output_path = str(tmp_path / "tables")
    upload_dir.mkdir()
    (upload_dir / "a.csv").write_text(
        f"{HEADER}\n1,987654321,busy,2026-03-01,sms\n", encoding="utf-8-sig"
    )
    ingest_attempt_files(spark, str(upload_dir), output_path)
    (upload_dir / "b.CSV").write_bytes(b"Telefono,DNI,resultado\n14000000,2,buz\xf3n\n")
    (upload_dir / "c.csv").touch()

    tables = ingest_attempt_files(spark, str(upload_dir), output_path)

    assert collect_sorted_tuples(tables.read("attempts").drop("file_id")) == [
        (1, "987654321", datetime(2026, 3, 1), "BUSY", "SMS"),
        (2, "14000000", None, None, "BUZ\N{REPLACEMENT CHARACTER}N"),
    ]


def test_rerun_opens_only_modified_files_and_appends_only_new_content(
    spark, tmp_path, monkeypatch
):
    upload_dir = tmp_path / "uploads"
    opened_paths = []
    original_open_files = ingest.uploads.open_files
    upload_dir.mkdir()
    file_names = ["a.csv", "b [1] 100%.csv", "c.csv"]
    for customer_id, file_name in enumerate(file_names):
        (upload_dir / file_name).write_text(f"DNI,Telefono\n{customer_id},987654321\n")
    monkeypatch.setattr(ingest, "FILES_PER_LOAD", 2)
    ingest_attempt_files(spark, str(upload_dir), str(tmp_path / "tables"))

    def spy_open_files(spark, paths):
        opened_paths.extend(paths)
        return original_open_files(spark, opened_paths)

    monkeypatch.setattr(ingest.uploads, "open_files", spy_open_files)
    os.utime(upload_dir / "a.csv", (1, 1))
    (upload_dir / "c.csv").write_text("DNI,Telefono\n33,987654321\n")
    tables = ingest_attempt_files(spark, str(upload_dir), str(tmp_path / "tables"))

    assert sorted(map(os.path.basename, opened_paths)) == ["a.csv", "c.csv"]
    assert collect_sorted_tuples(tables.read("attempts"), "customer_id") == [
        (0,),
        (1,),
        (2,),
        (33,),
    ]


def test_read_workbook_parses_all_cell_types():
    shared_strings = "<si><t>DNI</t></si><si><r><t>RE</t></r><r><t>CLAMO_x000D_</t></r><rPh><t>x</t></rPh></si><si><t/></si>"
    header = ["Nota", "Telefono", "FECHA_ACT", "DNI", "Motivo", "Telefono"]
    content = make_workbook(
        [
            header,
            [None, 9.87654321e8, 45717.9, 12.50, " kept ", "ignored"],
            '<row r="4"><c r="B4"><v>9.8765432100E+08</v></c><c/><c t="str"><v>7</v></c><c t="s"><v>1</v></c></row>',
            '<row r="5"><c r="A5" s="1"/><c r="B5" t="s"><v>2</v></c></row>',
            '<row><c r="AA6" t="b"><v>1</v></c></row>',
            '<row r="9"><c r="C9"><v>1E+12</v></c></row>',
        ],
        shared_strings,
        sheet_file="sheet7.xml",
    )
    assert xlsx.read_workbook(content) == (
        None,
        [
            (2, "12.5", "987654321", None, "2025-03-01", " kept "),
            (4, "7", "987654321", None, None, "RECLAMO\r"),
            (6, None, None, None, None, None),
            (9, None, None, None, None, None),
        ],
    )


GOOD_WORKBOOK = make_workbook(
    [
        ["DNI", "Telefono", "FECHA_ACT"],
        ["007", "14000000.0", "2025-03"],
        [8, 987654321, "S/F"],
    ]
)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (None, "empty"),
        (GOOD_WORKBOOK[:200], "unreadable"),
        (make_workbook([["DNI", "Telefono"], [1, 2], "<row><c"]), "unreadable"),
        (
            make_workbook([["DNI", "Telefono"], '<row><c t="s"><v>5</v></c></row>']),
            "unreadable",
        ),
        (
            make_workbook(
                [["DNI", "Telefono"], "<row><c><v>1E+999999999</v></c></row>"]
            ),
            "unreadable",
        ),
        (make_workbook([["DNI", "telefono"], [1, 2]]), "no_keys"),
        (make_workbook([[], ["DNI", "Telefono"], [1, 2]]), "no_keys"),
    ],
    ids=[
        "null",
        "cut short",
        "broken xml",
        "lost string",
        "absurd number",
        "misnamed",
        "header too low",
    ],
)
def test_invalid_workbook_returns_reason_and_no_rows(content, problem):
    assert xlsx.read_workbook(content) == (problem, [])


def test_read_workbook_handles_any_single_byte_corruption():
    for offset in range(len(GOOD_WORKBOOK)):
        corrupted = bytearray(GOOD_WORKBOOK)
        corrupted[offset] ^= 0xFF
        assert xlsx.read_workbook(bytes(corrupted))[0] in (None, "unreadable")


def test_workbook_folder_ingestion_is_idempotent(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "good.xlsx").write_bytes(GOOD_WORKBOOK)
    (upload_dir / "short.xlsx").write_bytes(GOOD_WORKBOOK[:200])

    for _ in range(2):
        tables = ingest_workbooks(spark, str(upload_dir), str(tmp_path / "tables"))

    assert collect_sorted_tuples(tables.read("entries").drop("workbook_id")) == [
        (2, 7, "14000000", None, date(2025, 3, 1), None),
        (3, 8, "987654321", None, None, None),
    ]
    assert collect_sorted_tuples(
        tables.read("quarantine"), "endswith(file_name, 'short.xlsx')", "reason"
    ) == [(True, "unreadable")]
    with pytest.raises(InvalidInputError, match="short.xlsx"):
        read_parts(spark, str(upload_dir), "activo")


def test_random_workbooks_round_trip(spark, tmp_path):
    rng, files, expected = random.Random(3), [], []
    for workbook_id in range(40):
        headers = rng.sample(
            ["DNI", "Telefono", "Activo", "FECHA_ACT", "Motivo", "Nota"], 6
        )
        rows = [headers]
        for sheet_row in range(2, rng.randrange(2, 30)):
            customer_id, phone, n_days = (
                rng.randrange(10**8),
                rng.randrange(10**9),
                rng.randrange(999),
            )
            status = rng.choice(["SI", " no ", None])
            reason = rng.choice(["<R&D>", "año\n2", None])
            cells = {
                "DNI": f"{customer_id:08d}",
                "Telefono": phone,
                "Activo": status,
                "Motivo": reason,
            }
            rows.append(
                [
                    (cells | {"FECHA_ACT": 43831 + n_days}).get(header)
                    for header in headers
                ]
            )
            activated_on = date(2020, 1, 1) + timedelta(days=n_days)
            expected.append(
                (
                    workbook_id,
                    sheet_row,
                    customer_id,
                    str(phone),
                    status,
                    activated_on,
                    reason,
                )
            )
        files.append((workbook_id, "sheet.xlsx", make_workbook(rows)))
    tables = ingest_workbooks(
        spark,
        spark.createDataFrame(make_arrow_table("workbooks", files)),
        str(tmp_path),
    )
    assert_same_rows(tables.read("entries"), expected)


def test_ingests_all_rows_from_sample_workbooks(spark, data_root):
    folder = data_root / "sf0.01"
    expected = [
        (workbook["workbook_id"], sheet_row, status, reason)
        for workbook in pq.read_table(folder / "workbooks.parquet").to_pylist()
        for sheet_row, _, _, status, _, reason in xlsx.read_workbook(
            workbook["xlsx_bytes"]
        )[1]
    ]
    ingested_df = inputs.ingest_workbooks(spark, str(folder))
    assert len(expected) > 1000
    assert_same_rows(
        ingested_df.select("workbook_id", "sheet_row", "activo", "motivo"), expected
    )
