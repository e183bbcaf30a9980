"""Tests for the JDBC source that run without a database. URLs and passwords are dummy values."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrameReader

from reachline.errors import ConfigurationError
from reachline.plans.extract import filter_recent_attempts, refresh_history
from reachline.session import create_small_df
from reachline.sources.database import DatabaseView
from reachline.storage import exports
from tests.support import executed_plan, read_part_bytes, collect_sorted_tuples

VIEW = DatabaseView(
    "jdbc:mysql://db.example/calls", "attempts_view", "reader", "made-up-password"
)
CLOCK = datetime(2026, 3, 10, 12)
SCHEMA = "DNI string, Telefono string, Fecha_de_gestion timestamp_ntz"
ROWS = [
    ("1", "987654321", CLOCK - timedelta(hours=12 * step)) for step in range(-10, 500)
] + [("1", "2", None)]


@pytest.mark.parametrize("password", [None, ""])
def test_rejects_missing_password(password):
    with pytest.raises(ConfigurationError):
        replace(VIEW, password=password)


def test_repr_omits_password():
    assert VIEW.password not in repr(VIEW)


@pytest.mark.parametrize(
    ("n_connections", "n_days"), [(1, 180), (2, 180), (16, 180), (16, 2)]
)
def test_each_row_matches_exactly_one_partition_predicate(spark, n_connections, n_days):
    last_day = date(2026, 3, 10)
    predicates = replace(VIEW, n_connections=n_connections).time_ranges(
        last_day - timedelta(days=n_days), last_day
    )
    match_count_expr = " + ".join(
        f"int(({predicate}) IS TRUE)" for predicate in predicates
    )
    assert len(predicates) <= n_connections
    assert set(
        collect_sorted_tuples(create_small_df(spark, SCHEMA, ROWS), match_count_expr)
    ) == {(1,)}


def test_extract_reads_view_in_parallel(spark, tmp_path, monkeypatch):
    jdbc_calls = []

    def fake_jdbc(reader, url, table, predicates, properties):
        jdbc_calls.append(
            (url, table, len(predicates), properties["user"], properties["fetchsize"])
        )
        return create_small_df(spark, SCHEMA, ROWS)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    snapshot = refresh_history(spark, VIEW, str(tmp_path), CLOCK)

    assert jdbc_calls == [(VIEW.url, "attempts_view", 16, "reader", "200000")]
    assert snapshot.n_rows == sum(
        1
        for *_, timestamp in ROWS
        if timestamp and timestamp >= datetime(2025, 9, 10, 12)
    )


def test_lookback_filter_is_pushed_down_to_typed_source(spark, tmp_path):
    create_small_df(spark, SCHEMA, ROWS).write.parquet(str(tmp_path / "source"))
    plan = executed_plan(
        filter_recent_attempts(spark.read.parquet(str(tmp_path / "source")), CLOCK)
    )
    assert "GreaterThanOrEqual(Fecha_de_gestion,2025-09-10T12:00)" in plan


def test_prunes_unknown_columns_from_source_without_ids(spark, tmp_path):
    create_small_df(spark, SCHEMA, ROWS).selectExpr(
        "'long' AS notes", "*"
    ).write.parquet(str(tmp_path / "source"))
    assert "notes" not in executed_plan(
        filter_recent_attempts(spark.read.parquet(str(tmp_path / "source")), CLOCK)
    )


def test_large_partition_is_split_by_max_records_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader,
        "jdbc",
        lambda *_, **__: create_small_df(spark, SCHEMA, ROWS).coalesce(1),
    )
    monkeypatch.setattr(exports, "MAX_CSV_RECORDS", 100)
    snapshot = refresh_history(spark, VIEW, str(tmp_path), CLOCK)
    assert [part.count(b"\n") - 1 for part in read_part_bytes(snapshot.path)] == [
        100,
        100,
        100,
        snapshot.n_rows - 300,
    ]
