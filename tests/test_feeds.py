"""Tests for per-file schema resolution in feeds and streams. The malformed files are synthetic."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from reachline.errors import DamagedInputError, InvalidInputError, MissingInputError
from reachline.schemas import ATTEMPT_FEED_SCHEMA, STATUS_UPDATES_SCHEMA
from reachline.sources.inputs import read_feed, read_status_updates
from reachline.streaming.attempts import AttemptIngest, AttemptUpserts
from tests.samples import DIRECT
from tests.support import collect_sorted_tuples, write_files

PHONE = "987000001"
NOON = datetime(2026, 3, 1, 12)
STATUS_UPDATE = {
    "update_id": [1],
    "dni": ["1"],
    "telefono": [PHONE],
    "activo": ["SI"],
    "checked_at": [NOON],
}


def make_change(change_id: int, **overrides) -> dict:
    keys = {
        "change_id": [change_id],
        "attempt_id": [change_id],
        "dni": ["1"],
        "telefono": [PHONE],
    }
    results = {
        "resultado_gestion": [DIRECT],
        "fecha_de_gestion": [str(NOON)],
        "resultado": ["SMS"],
    }
    return keys | results | {"changed_at": [NOON]} | overrides


def drop_columns(columns: dict, *names: str) -> dict:
    return {name: values for name, values in columns.items() if name not in names}


MIXED_SCHEMA_CHANGES = [
    make_change(1),
    drop_columns(make_change(2), "resultado", "changed_at"),
    make_change(3, resultado=pa.array([None], pa.string())),
]


@pytest.mark.parametrize("order", [1, -1])
def test_read_feed_preserves_timestamps_and_outcomes_across_mixed_schemas(
    spark, tmp_path, order
):
    typed_change = make_change(
        4,
        change_id=pa.array([4], pa.int32()),
        dni=[1],
        telefono=[float(PHONE)],
        fecha_de_gestion=[NOON],
    )
    feed_df = read_feed(
        spark, write_files(tmp_path, *[*MIXED_SCHEMA_CHANGES, typed_change][::order])
    )
    assert (
        feed_df.schema.simpleString()
        == StructType.fromDDL(ATTEMPT_FEED_SCHEMA).simpleString()
    )
    assert collect_sorted_tuples(feed_df) == [
        (1, 1, "1", PHONE, DIRECT, str(NOON), "SMS", NOON),
        (2, 2, "1", PHONE, DIRECT, str(NOON), DIRECT, None),
        (3, 3, "1", PHONE, DIRECT, str(NOON), None, NOON),
        (4, 4, "1", PHONE, DIRECT, str(NOON), "SMS", NOON),
    ]


@pytest.mark.parametrize(
    ("read", "whole", "lacking"),
    [
        (read_feed, make_change(1), "fecha_de_gestion"),
        (read_feed, make_change(1), "change_id"),
        (read_status_updates, STATUS_UPDATE, "activo"),
    ],
)
def test_missing_required_column_raises_error_with_file_name(
    spark, tmp_path, read, whole, lacking
):
    with pytest.raises(InvalidInputError, match=f"/b.* has no column {lacking}"):
        read(spark, write_files(tmp_path, whole, drop_columns(whole, lacking)))


def test_reads_status_updates_from_csv(spark, tmp_path):
    csv_text = f"Checked_at,Activo,DNI,Telefono,update_id,note\n{NOON},SI,1,{PHONE},1,x\nsoon,NO,1,{PHONE},2,y\n"
    updates_df = read_status_updates(spark, write_files(tmp_path, csv_text))
    assert (
        updates_df.schema.simpleString()
        == StructType.fromDDL(STATUS_UPDATES_SCHEMA).simpleString()
    )
    assert collect_sorted_tuples(updates_df) == [
        (1, "1", PHONE, "SI", NOON),
        (2, "1", PHONE, "NO", None),
    ]


def test_read_feed_distinguishes_empty_missing_and_corrupt_input(spark, tmp_path):
    assert collect_sorted_tuples(read_feed(spark, str(tmp_path))) == []
    with pytest.raises(MissingInputError):
        read_feed(spark, str(tmp_path / "absent"))
    (tmp_path / "a.parquet").touch()
    with pytest.raises(DamagedInputError):
        read_feed(spark, str(tmp_path))


def test_stream_falls_back_to_detail_when_outcome_column_is_missing(spark, tmp_path):
    change_without_results = drop_columns(
        make_change(4), "resultado", "resultado_gestion"
    )
    source_dir = write_files(
        tmp_path / "arrived",
        *MIXED_SCHEMA_CHANGES,
        change_without_results,
        names="abcd",
    )
    job = AttemptIngest(spark, str(tmp_path / "job"))
    outcomes = collect_sorted_tuples(job.catch_up(source_dir), "attempt_id", "outcome")
    assert outcomes == [(1, "SMS"), (2, DIRECT), (3, None), (4, None)]


def test_upsert_stream_fails_on_missing_column_and_resumes_after_fix(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "arrived", drop_columns(make_change(1), "fecha_de_gestion")
    )
    with pytest.raises(
        StreamingQueryException, match="a.parquet has no column fecha_de_gestion"
    ):
        AttemptUpserts(spark, str(tmp_path / "job")).catch_up(source_dir)
    write_files(tmp_path / "arrived", make_change(1))
    current_df = AttemptUpserts(spark, str(tmp_path / "job")).catch_up(source_dir)
    assert collect_sorted_tuples(current_df, "attempt_id", "attempt_ts") == [(1, NOON)]
