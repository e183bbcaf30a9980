"""Tests for scratch tables, versioned outputs and updatable tables."""

import random
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reachline import scratch
from reachline.errors import ConfigurationError, DamagedInputError, MissingInputError
from reachline.session import run_concurrently, create_small_df
from reachline.storage.tables import (
    BUCKET_BYTES_KEY,
    RETAINED_VERSIONS,
    AppendTables,
    KeyedTable,
)
from reachline.storage.versions import VersionedFolder
from tests.support import (
    Stopped,
    executed_plan,
    count_scanned_rows,
    stop,
    collect_sorted_tuples,
)


def test_scratch_tables_use_shared_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": str(tmp_path)},
        sparkContext=spark.sparkContext,
        _jvm=spark._jvm,
        _jsparkSession=spark._jsparkSession,
    )
    assert Path(scratch.new_scratch_path(session, "table")).parent.parent == tmp_path


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "table")


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [(scoped_df, n_rows)] = run_concurrently(
            spark, lambda: scratch.materialize_with_count(spark.range(5))
        )
        assert n_rows == 5
        assert get_first_file(scoped_df).exists()
    assert not get_first_file(scoped_df).exists()
    assert unscoped_df.count() == 3


def test_only_committed_versions_are_visible(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        folder.current()
    with folder.publish(name="first"):
        assert folder.latest() is None
    with pytest.raises(Stopped), folder.publish(name="stopped"):
        stop()
    assert folder.current().info == {"name": "first"}
    with folder.publish(name="third"):
        pass
    reloaded_versions = VersionedFolder(spark, str(tmp_path)).versions()
    assert [
        (version.number, version.info["name"]) for version in reloaded_versions
    ] == [(3, "third"), (1, "first")]


def list_data_folders(root: Path) -> list[str]:
    return sorted({file.relative_to(root).parts[0] for file in root.rglob("part-*")})


def test_writer_removes_only_its_own_failed_and_expired_versions(spark, tmp_path):
    def publish(folder: VersionedFolder, builds_on=(), then=lambda: None) -> None:
        with folder.publish(builds_on) as version:
            Path(version.path, "part-0").write_text("rows")
            then()

    publish(VersionedFolder(spark, str(tmp_path)))
    writer = VersionedFolder(spark, str(tmp_path), keep=2)
    for builds_on in ([], [2], [2], [2], [2]):
        publish(writer, builds_on)
    with pytest.raises(Stopped):
        publish(writer, then=stop)
    assert list_data_folders(tmp_path) == ["v000001", "v000002", "v000005", "v000006"]
    assert [version.number for version in writer.versions_after(4)] == [6, 5]
    with pytest.raises(DamagedInputError, match="v000004"):
        writer.versions_after(2)


@contextmanager
def buckets_of(spark, n_bytes: int):
    spark.conf.set(BUCKET_BYTES_KEY, str(n_bytes))
    try:
        yield
    finally:
        spark.conf.unset(BUCKET_BYTES_KEY)


def test_keyed_table_matches_dict_across_merges_and_rebucketing(spark, tmp_path):
    rng = random.Random(4)
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    assert collect_sorted_tuples(table.read()) == []

    expected, history = {}, {}
    for step in range(6):
        changes = {
            key: rng.choice([None, step, step, -1])
            for key in rng.sample([None, *"abcdefg"], 4)
        }
        with buckets_of(spark, 300 if step == 1 else 1 << 20):
            table.merge(
                create_small_df(spark, schema, changes.items()),
                delete_if="value <=> -1",
                step=step,
            )
        expected = {
            key: value for key, value in (expected | changes).items() if value != -1
        }
        history[table.version()] = expected, set(changes)

    assert table.notes() == {"step": 5}
    assert table.version() == 7
    for version, (snapshot, _) in history.items():
        assert dict(collect_sorted_tuples(table.read(version=version))) == snapshot
    lookup_keys = create_small_df(
        spark, "key string", [(None,), ("a",), ("a",), ("c",)]
    )
    assert dict(collect_sorted_tuples(table.read(lookup_keys))) == {
        key: expected[key] for key in (None, "a", "c") if key in expected
    }
    expected_merged_keys = set().union(
        *(keys for version, (_, keys) in history.items() if version > 3)
    )
    assert {
        key for (key,) in collect_sorted_tuples(table.keys_merged_since(3))
    } == expected_merged_keys


def test_append_is_atomic_across_tables(spark, tmp_path):
    tables = AppendTables(
        spark, str(tmp_path), {"left": "id bigint", "right": "id bigint"}
    )
    tables.append({"left": spark.range(2), "right": spark.range(1)}, batch_id=0)
    with pytest.raises(Exception, match="made to fail"):
        failing_df = spark.range(1).selectExpr(
            "bigint(raise_error('made to fail')) AS id"
        )
        tables.append({"left": spark.range(2), "right": failing_df}, batch_id=1)
    assert (tables.read("left").count(), tables.has_batch(0), tables.has_batch(1)) == (
        2,
        True,
        False,
    )


def test_small_merge_rewrites_only_affected_buckets_and_read_is_plain_scan(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, value bigint", ["id"], bucket_by="id DIV 100"
    )
    with buckets_of(spark, 20_000):
        table.replace(spark.range(20_000).selectExpr("id", "xxhash64(id) AS value"))
    files_before = set(table.read().inputFiles())
    for changes in ([(1, 10), (2, 20)], [(2, None), (3, None)], [(3, 30)]):
        table.merge(
            create_small_df(spark, "id int, value int", changes),
            delete_if="value IS NULL",
        )

    files_after = set(table.read().inputFiles())
    assert (
        len(files_before) > 10
        and len(files_before - files_after) == len(files_after - files_before) == 1
    )
    assert collect_sorted_tuples(table.read().filter("id BETWEEN 1 AND 3")) == [
        (1, 10),
        (3, 30),
    ]
    assert table.read().count() == 19_999
    assert [
        node
        for node in ("Join", "Exchange", "Union")
        if node in executed_plan(table.read())
    ] == []


def test_repeated_merges_respect_version_retention(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    for row_id in range(RETAINED_VERSIONS + 2):
        table.merge(spark.range(row_id, row_id + 1, 1, 1))
    assert (
        len(list_data_folders(tmp_path)) == RETAINED_VERSIONS
        and table.read().count() == RETAINED_VERSIONS + 2
    )


def test_deleting_all_rows_leaves_empty_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.replace(spark.range(3))
    table.merge(spark.range(5), delete_if="true")
    assert (
        collect_sorted_tuples(table.read())
        == collect_sorted_tuples(table.read(spark.range(2)))
        == []
    )


def test_appends_preserve_all_rows_and_latest_batch_id(spark, tmp_path):
    tables = AppendTables(spark, str(tmp_path), {"rows": "id bigint"})
    for batch_id in range(5):
        tables.append(
            {"rows": spark.range(batch_id, batch_id + 2, 1, 1)}, batch_id=batch_id
        )
    assert [row_id for (row_id,) in collect_sorted_tuples(tables.read("rows"))] == [
        0,
        1,
        1,
        2,
        2,
        3,
        3,
        4,
        4,
        5,
    ]
    assert tables.notes() == {"batch_id": 4}
    assert VersionedFolder(spark, str(tmp_path)).current().info["builds_on"] == [[1, 4]]
    assert VersionedFolder(spark, str(tmp_path)).superseded() == []


def test_key_lookup_scans_small_fraction_of_large_table(spark, tmp_path, tiny_slices):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint", ["id"], bucket_by="id DIV 1000"
    )
    n_rows = 2_000_003
    int64_bounds = [-(1 << 63), (1 << 63) - 1]
    lookup_keys = [
        (key,)
        for key in (
            int64_bounds[0],
            5,
            1_000_000,
            *range(1_999_000, 2_000_000, 3),
            int64_bounds[1],
            None,
        )
    ]
    edge_case_keys = create_small_df(
        spark, "id bigint", [(key,) for key in (*int64_bounds, None)]
    )
    with buckets_of(spark, 80_000):
        table.replace(
            spark.range(n_rows)
            .selectExpr(f"id * 7919 % {n_rows} AS id")
            .union(edge_case_keys)
        )
    assert (
        collect_sorted_tuples(
            table.read(create_small_df(spark, "id bigint", lookup_keys))
        )
        == lookup_keys
    )
    assert collect_sorted_tuples(table.read(create_small_df(spark, "id bigint"))) == []
    assert (
        0
        < count_scanned_rows(
            table.read(create_small_df(spark, "id bigint", lookup_keys[1:-2]))
        )
        < n_rows / 20
    )
