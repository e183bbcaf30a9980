"""Readers resolve each file's schema separately and never treat corrupt input as missing. Corruption is simulated."""

import gzip
import logging
import shutil
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from reachline.columns import RAW_ATTEMPT_COLUMNS
from reachline.errors import DamagedInputError, InvalidInputError, MissingInputError
from reachline.model.scorecard import scorecard
from reachline.plans import extract
from reachline.plans.history import StoredHistory
from reachline.plans.ingest import ingest_attempt_files
from reachline.plans.preflight import check_inputs
from reachline.plans.rank import rank_contacts
from reachline.queries.folder import EXTRACT_CLOCK, DataFolder
from reachline.sources import inputs, layouts
from reachline.sources.tables import read_parts
from reachline.storage import exports
from reachline.storage.versions import VersionedFolder
from tests.samples import DIRECT, WORKED_EXAMPLE
from tests.support import (
    Stopped,
    make_arrow_table,
    executed_plan,
    count_scanned_rows,
    stop,
    collect_sorted_tuples,
    make_workbook,
    write_files,
    write_folder,
)

A = "987000001"
B = "987000002"
NOON = datetime(2026, 3, 1, 12)
LATER_CLOCK = datetime(2026, 9, 9, 9)
ADAPTIVE_RULES = "org.apache.spark.sql.execution.adaptive"


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, write_folder(tmp_path / "data", **WORKED_EXAMPLE))


def copy_without(folder: Path, *patterns: str) -> str:
    return str(
        shutil.copytree(
            folder, f"{folder}-without", ignore=shutil.ignore_patterns(*patterns)
        )
    )


@pytest.mark.parametrize("order", [1, -1])
@pytest.mark.parametrize(
    "files",
    [
        [
            {"dni": ["1"], "telefono": [A]},
            {"Motivo": ["ORDEN"], "Telefono": [B], "DNI": ["2"]},
        ],
        [
            {
                "DNI": [1],
                "Telefono": [float(A)],
                "Motivo": pa.array([None], pa.float64()),
            },
            {"DNI": ["2"], "Telefono": [B], "Motivo": ["ORDEN"], "Nota": [[1]]},
        ],
        [
            f"DNI,Telefono\n1,{A}\n",
            f'\ufeff"Motivo",,telefono,dni,DNI\r\nORDEN,x,{B},2,9\r\n',
        ],
    ],
    ids=["absent column", "other types", "other headers"],
)
def test_blacklist_merges_schemas_regardless_of_file_order(
    spark, tmp_path, files, order
):
    blacklist_df = inputs.read_blacklist(spark, write_files(tmp_path, *files[::order]))
    assert collect_sorted_tuples(blacklist_df) == [(1, A, None), (2, B, "ORDEN")]


def test_blacklist_warns_if_one_file_lacks_reason_column_and_raises_if_all_do(
    spark, tmp_path, caplog
):
    key_columns = {"dni": ["1"], "telefono": [A]}
    with caplog.at_level(logging.WARNING):
        inputs.read_blacklist(
            spark,
            write_files(
                tmp_path / "some", key_columns, key_columns | {"motivo": ["ORDEN"]}
            ),
        )
    assert "a.parquet has no column motivo" in caplog.text
    with pytest.raises(InvalidInputError, match="no column motivo"):
        inputs.read_blacklist(
            spark,
            write_files(
                tmp_path / "none", key_columns, key_columns | {"razon": ["ORDEN"]}
            ),
        )


@pytest.mark.parametrize(
    "files",
    [
        [{"dni": [1], "telefono": [A], "activo": ["SI"]}, {"telefono": [B]}],
        [f"DNI,Telefono\n1,{A}", f"2,{B}"],
    ],
    ids=["parquet", "csv"],
)
def test_missing_key_column_raises_with_file_name(spark, tmp_path, files):
    with pytest.raises(InvalidInputError, match=r"/b.* has no column dni"):
        inputs.read_line_status(spark, write_files(tmp_path, *files))


@pytest.mark.parametrize("order", [1, -1])
def test_mixed_schema_history_preserves_timestamps_and_outcomes(spark, tmp_path, order):
    files = [
        {"dni": ["1"], "telefono": [A]},
        {
            "dni": ["2"],
            "telefono": [A],
            "fecha_de_gestion": [str(NOON)],
            "resultado": [DIRECT],
            "attempt_id": [7],
        },
        {"dni": ["3"], "telefono": [A], "resultado_gestion": [DIRECT], "agent": [5]},
        {
            "dni": ["4"],
            "telefono": [A],
            "resultado_gestion": [DIRECT],
            "resultado": pa.array([None], pa.string()),
        },
        {
            "DNI": [5],
            "Telefono": [int(A)],
            "Fecha_de_gestion": [NOON],
            "resultado": ["sms"],
            "agent": ["x"],
        },
    ]
    folder = write_files(tmp_path, *files[::order])
    assert collect_sorted_tuples(
        inputs.read_history(spark, folder),
        "customer_id",
        "phone",
        "attempt_ts",
        "detail",
        "outcome",
    ) == [
        (1, A, None, None, None),
        (2, A, NOON, None, DIRECT),
        (3, A, None, DIRECT, DIRECT),
        (4, A, None, DIRECT, None),
        (5, A, NOON, None, "SMS"),
    ]
    attempt_rows = collect_sorted_tuples(
        inputs.read_attempts(spark, folder), "dni", "attempt_id = 7", "agent"
    )
    assert [row[1:] for row in attempt_rows] == [
        (False, None),
        (True, None),
        (False, "5"),
        (False, None),
        (False, "x"),
    ]


def test_distinguishes_missing_columns_from_nulls_for_each_type(spark, tmp_path):
    typed_columns = {
        "attempt_id": pa.array([1, None], pa.int32()),
        "dni": pa.array([Decimal(1), None], pa.decimal128(11, 0)),
        "telefono": pa.array([1.0, None], pa.float32()),
        "fecha_de_gestion": pa.array([NOON, None], pa.timestamp("us", "UTC")),
        "fecha_act": [date(2025, 1, 1), None],
        "resultado": pa.array([1, None], pa.int16()),
        "resultado_gestion": [NOON, None],
        "activo": pa.array([1, None], pa.int8()),
        "motivo": pa.array([None, None], pa.float64()),
    }
    parts = read_parts(
        spark, write_files(tmp_path, {"n": [1]}, typed_columns | {"n": [2, 3]})
    )
    assert [(set(part.rows.columns), part.rows.count()) for part in parts] == [
        ({"n"}, 1),
        ({"n", *typed_columns}, 2),
    ]


def test_detects_files_with_all_columns_from_parquet_footers(
    spark, tmp_path, monkeypatch
):
    spark.range(50_000).selectExpr("id AS dni", "string(id) AS telefono").write.parquet(
        str(tmp_path / "calls")
    )
    scanned_row_counts = []
    original_by_layout = layouts._by_layout

    def by_layout_spy(traits_df, files):
        scanned_row_counts.append(count_scanned_rows(traits_df.groupBy().count()))
        return original_by_layout(traits_df, files)

    monkeypatch.setattr(layouts, "_by_layout", by_layout_spy)
    spark.conf.set(
        "spark.sql.adaptive.optimizer.excludedRules",
        f"{ADAPTIVE_RULES}.AQEPropagateEmptyRelation",
    )
    try:
        [part] = read_parts(spark, str(tmp_path / "calls"))
    finally:
        spark.conf.unset("spark.sql.adaptive.optimizer.excludedRules")
    assert scanned_row_counts == [0] and part.rows.count() == 50_000


def test_preserves_partition_column_and_pushes_down_lookback_filter_per_layout(
    spark, tmp_path
):
    write_files(
        tmp_path / "resultado=SMS",
        {"dni": ["1"], "telefono": [A], "fecha_de_gestion": [NOON]},
    )
    dated_columns = {
        "dni": [2],
        "telefono": [B],
        "fecha_de_gestion": [NOON],
        "resultado_gestion": ["BUSY"],
    }
    write_files(tmp_path / "resultado=OTRO", dated_columns)
    recent_df = extract.read_recent_attempts(spark, str(tmp_path), EXTRACT_CLOCK)
    assert collect_sorted_tuples(
        recent_df, "dni", "resultado_gestion", "resultado"
    ) == [("1", None, "SMS"), ("2", "BUSY", "OTRO")]
    assert executed_plan(recent_df).count("GreaterThanOrEqual(fecha_de_gestion") == 2


def test_extract_and_training_reject_file_without_timestamp_column(spark, tmp_path):
    undated_columns = {"dni": ["1"], "telefono": [A], "resultado": [DIRECT]}
    folder = write_files(
        tmp_path, undated_columns | {"fecha_de_gestion": [NOON]}, undated_columns
    )
    for reader in (
        inputs.read_sample,
        lambda *args: extract.read_recent_attempts(*args, EXTRACT_CLOCK),
    ):
        with pytest.raises(
            InvalidInputError, match="/b.* has no column fecha_de_gestion"
        ):
            reader(spark, folder)


def test_rejects_too_many_layouts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "MAX_LAYOUTS", 2)
    with pytest.raises(InvalidInputError, match="different layouts"):
        read_parts(
            spark, write_files(tmp_path, *(f"DNI,Telefono,{name}\n" for name in "xyz"))
        )


@pytest.mark.parametrize(
    ("written", "value", "is_split"),
    [
        ('"a, ""b""\\"', 'a, "b"\\', True),
        ('5" disk', '5" disk', True),
        (
            '"many\r\n\n' + '1,2,""lines""\n' * 2000 + '"',
            "many\r\n\n" + '1,2,"lines"\n' * 2000,
            True,
        ),
        ('"two\nlines",5" disk', "two\nlines", False),
    ],
    ids=["quotes", "stray quote", "line breaks", "both"],
)
def test_large_csv_is_split_across_partitions(
    spark, tmp_path, tiny_slices, written, value, is_split
):
    details = {
        row_id: (written, value) if row_id % 1000 == 999 else ("BUSY", "BUSY")
        for row_id in range(5000)
    }
    lines = (f"{row_id},{A},{detail}\n" for row_id, (detail, _) in details.items())
    folder = write_files(tmp_path, "DNI,Telefono,Resultado_Gestion\n" + "".join(lines))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        attempts_df = inputs.read_attempts(spark, f"{folder}/a.csv")
        rows = collect_sorted_tuples(
            attempts_df, "int(dni)", "resultado_gestion", "spark_partition_id()"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [row[:2] for row in rows] == [
        (row_id, detail) for row_id, (_, detail) in details.items()
    ]
    assert (len({partition_id for *_, partition_id in rows}) > 8) == is_split


def test_sample_history_csv_matches_parquet_source(spark, data_root, tmp_path):
    source = str(data_root / "sf0.01" / "attempts.parquet")
    pq.read_table(source).to_pandas().to_csv(
        tmp_path / "a.csv", encoding="utf-8-sig", lineterminator="\r\n"
    )
    exprs = ("attempt_id", *(f"nullif({name}, '')" for name in RAW_ATTEMPT_COLUMNS))
    assert [part.kind for part in read_parts(spark, str(tmp_path))] == [
        layouts.MULTILINE_CSV
    ]
    assert collect_sorted_tuples(
        inputs.read_attempts(spark, str(tmp_path)), *exprs
    ) == collect_sorted_tuples(spark.read.parquet(source), *exprs)


def test_reads_multiline_csv_with_unescaped_quote_and_gzipped_csv(spark, tmp_path):
    write_files(
        tmp_path, f'DNI,Telefono,Resultado_Gestion,resultado\n1,{A},5" disk,"a\nb"\n'
    )
    (tmp_path / "z.csv.gz").write_bytes(
        gzip.compress(f"\nresultado,Telefono,DNI\nSMS,{B},2\n".encode())
    )
    assert collect_sorted_tuples(
        inputs.read_attempts(spark, str(tmp_path)), "dni", "resultado"
    ) == [("1", "a\nb"), ("2", "SMS")]


@pytest.mark.parametrize("lost", ["bucket=0", "part-00000*", "_COMMIT"])
def test_ranking_fails_when_stored_history_has_missing_files(
    spark, data, tmp_path, lost
):
    history = StoredHistory(spark, str(tmp_path / "history"))
    history.load(data.raw_attempts())
    history.merge(
        spark.createDataFrame(
            make_arrow_table("attempt_feed", [(1, 99, "1", A, "", None, DIRECT, NOON)])
        )
    )
    paths = replace(data.paths(), history=copy_without(tmp_path / "history", lost))
    with pytest.raises(DamagedInputError):
        rank_contacts(spark, paths, scorecard, str(tmp_path / "ranking"))
    assert not (tmp_path / "ranking").exists()


def test_rejects_uploads_with_missing_earlier_version(spark, tmp_path):
    for file_id in (1, 2):
        files = make_arrow_table(
            "attempt_files",
            [(file_id, f"{file_id}.csv", f"DNI,Telefono\n{file_id},{A}")],
        )
        ingest_attempt_files(
            spark, spark.createDataFrame(files), str(tmp_path / "uploads")
        )
    with pytest.raises(DamagedInputError, match="v000001"):
        inputs.read_history(spark, copy_without(tmp_path / "uploads", "v000001"))


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("a.csv", b""),
        ("a.csv", b"\n\n"),
        ("a.csv", b'DNI,Telefono\n1,"cut\nsho'),
        ("a.parquet", b""),
        ("a.parquet", b"PAR1 cut short"),
        ("_temporary", b""),
    ],
)
def test_rejects_empty_truncated_and_uncommitted_history_files(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_bytes(content)
    for location in (tmp_path, tmp_path / name):
        with pytest.raises(DamagedInputError):
            inputs.read_history(spark, str(location))


def test_rejects_zero_byte_workbook_alongside_valid_workbook(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook([["DNI", "Telefono", "Motivo"], [1, A, "ORDEN"]])
    )
    (tmp_path / "b.xlsx").touch()
    with pytest.raises(DamagedInputError):
        inputs.read_blacklist(spark, str(tmp_path), required=False)


def test_resolves_columns_from_each_workbook_header(spark, tmp_path, caplog):
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook([["DNI", "Telefono", "Razon"], [1, A, "ORDEN"]])
    )
    with pytest.raises(InvalidInputError, match="a.xlsx has no column motivo"):
        inputs.read_blacklist(spark, str(tmp_path))

    (tmp_path / "b.xlsx").write_bytes(
        make_workbook([["Motivo", "Telefono", "DNI"], ["ORDEN", B, 2]])
    )
    with caplog.at_level(logging.WARNING):
        assert collect_sorted_tuples(inputs.read_blacklist(spark, str(tmp_path))) == [
            (1, A, None),
            (2, B, "ORDEN"),
        ]
    assert "a.xlsx has no column motivo" in caplog.text and "b.xlsx" not in caplog.text
    report_df = check_inputs(spark, inputs.InputPaths((), (), blacklist=str(tmp_path)))
    assert collect_sorted_tuples(
        report_df, "absent_columns", "n_rows", "n_with_value"
    ) == [("", 1, 1), ("motivo", 1, 0)]


def test_header_only_workbook_returns_empty_blacklist(spark, tmp_path):
    (tmp_path / "a.xlsx").write_bytes(make_workbook([["DNI", "Telefono", "Motivo"]]))
    assert collect_sorted_tuples(inputs.read_blacklist(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    ("name", "content"), [("z.csv", b""), ("z.csv", b"\n \n"), ("_temporary", b"")]
)
def test_rejects_empty_or_uncommitted_file_alongside_valid_file(
    spark, tmp_path, name, content
):
    write_files(tmp_path, f"DNI,Telefono\n1,{A}\n")
    (tmp_path / name).write_bytes(content)
    with pytest.raises(DamagedInputError):
        inputs.read_history(spark, str(tmp_path))


def test_committed_folder_is_readable_during_append(spark, tmp_path):
    write_files(tmp_path, f"DNI,Telefono\n1,{A}\n", "DNI,Telefono\n")
    write_files(tmp_path / "_temporary", f"DNI,Telefono\n2,{B}\n")
    (tmp_path / "_SUCCESS").touch()
    assert collect_sorted_tuples(
        inputs.read_history(spark, str(tmp_path)), "phone"
    ) == [(A,)]


def test_rejects_catalog_table_with_missing_location(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE lost_calls (dni string, telefono string) USING parquet LOCATION '{tmp_path}/gone'"
    )
    try:
        with pytest.raises(DamagedInputError, match="lost its folder"):
            inputs.read_history(spark, "table:lost_calls")
    finally:
        spark.sql("DROP TABLE lost_calls")


def test_missing_history_is_empty_unless_required(spark, data, tmp_path):
    with pytest.raises(Stopped), VersionedFolder(
        spark, str(tmp_path / "never finished")
    ).publish():
        stop()
    for location in (tmp_path / "absent", tmp_path / "never finished", "table:absent"):
        assert inputs.read_history(spark, str(location)).count() == 0
    with pytest.raises(MissingInputError):
        inputs.read_portfolio(
            spark,
            replace(data.paths(), history=str(tmp_path / "absent"), needs_history=True),
        )


def test_check_inputs_reports_all_problems_at_once(spark, tmp_path):
    history_path = write_files(
        tmp_path / "calls",
        f"DNI,Telefono,Fecha_de_gestion\n1,{A},x\n2,{B},",
        "DNI,Telefono\n3,4",
    )
    paths = inputs.InputPaths(
        line_status=write_files(tmp_path / "status", "Telefono,Activo\n1,SI"),
        activations=write_files(tmp_path / "activations", ""),
        history=[history_path, str(tmp_path / "absent")],
    )
    assert collect_sorted_tuples(
        check_inputs(spark, paths),
        "input_name",
        "state",
        "absent_columns",
        "n_rows",
        "n_with_value",
    ) == [
        ("activations", "damaged", None, None, None),
        ("history", "absent", None, None, None),
        (
            "history",
            "ok",
            "attempt_id, resultado_gestion, fecha_de_gestion, resultado",
            1,
            0,
        ),
        ("history", "ok", "attempt_id, resultado_gestion, resultado", 2, 1),
        ("line_status", "unusable", None, None, None),
    ]


def list_data_folders(folder: Path) -> list[str]:
    return sorted({file.parent.name for file in folder.rglob("part-*")})


def test_extract_is_idempotent_and_failed_run_keeps_previous_snapshot(
    spark, data, tmp_path, monkeypatch
):
    source = data.path("attempts")
    target = tmp_path / "history"
    first, second = (
        extract.refresh_history(spark, source, str(target), EXTRACT_CLOCK)
        for _ in range(2)
    )
    assert (first.is_new, second) == (True, replace(first, is_new=False))
    assert [path.name for path in target.iterdir()] == ["v000001"]

    monkeypatch.setattr(
        extract,
        "write_snapshot",
        lambda df, path: stop(exports.write_snapshot(df, path)),
    )
    with pytest.raises(Stopped):
        extract.refresh_history(spark, source, str(target), LATER_CLOCK)
    assert (
        list_data_folders(target) == ["v000001"]
        and inputs.read_history(spark, str(target)).count() == first.n_rows
    )


def test_writer_expires_own_snapshots_and_warns_about_others(
    spark, data, tmp_path, caplog
):
    source = data.path("attempts")
    target = tmp_path / "history"
    extract.refresh_history(spark, source, str(target), LATER_CLOCK)
    writer = VersionedFolder(spark, str(target), keep=1)
    with caplog.at_level(logging.WARNING):
        for run_time in (EXTRACT_CLOCK, LATER_CLOCK):
            extract.refresh_history(spark, source, writer, run_time)
    assert list_data_folders(target) == ["v000001", "v000003"]
    assert "v000001 is superseded" in caplog.text and "v000002" not in caplog.text
    assert collect_sorted_tuples(
        extract.list_snapshots(spark, str(target)), "in_force", "n_rows"
    ) == [(False, 2), (True, 2)]


def test_rejects_snapshot_with_missing_part_file_until_next_extract(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports, "MAX_CSV_RECORDS", 4)
    extract.refresh_history(
        spark, data.path("attempts"), str(tmp_path / "history"), EXTRACT_CLOCK
    )
    corrupt_path = copy_without(tmp_path / "history", "*c001.csv")
    for location in (
        corrupt_path,
        f"{corrupt_path}/v000001",
        f"{corrupt_path}/v000002",
    ):
        with pytest.raises(DamagedInputError):
            inputs.read_history(spark, location)
    assert extract.refresh_history(
        spark, data.path("attempts"), corrupt_path, EXTRACT_CLOCK
    ).is_new
    assert inputs.read_history(spark, corrupt_path).count() == 11
