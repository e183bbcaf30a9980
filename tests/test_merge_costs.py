"""Tests that table updates shuffle roughly only the affected rows, rather than the full table."""

from datetime import datetime

import pytest

from reachline.operators import joins
from reachline.operators.joins import split_by_keys
from reachline.plans import deliveries
from reachline.plans import history as stored
from reachline.plans.line_status import StoredLineStatus
from reachline.rules import DEFAULT_RULES
from reachline.session import scanned_bytes, create_small_df
from reachline.storage.tables import BUCKET_BYTES_KEY, KeyedTable
from tests.support import collect_sorted_tuples, written_plans


def get_shuffle_write_bytes(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_key_filter_has_no_false_negatives(spark, tiny_slices):
    df = spark.range(5000).selectExpr(
        "nullif(id, 7) AS id", "if(id % 2 = 0, 'a', NULL) AS kind"
    )
    candidates_df, unmatched_df = split_by_keys(
        df,
        create_small_df(
            spark, "id int, kind string", [(4, "a"), (5, None), (None, None)]
        ),
    )
    assert set(collect_sorted_tuples(candidates_df)) == {
        (4, "a"),
        (5, None),
        (None, None),
    }
    assert unmatched_df.count() == 4997


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_load_and_merge_avoid_full_table_shuffle(
    spark, tmp_path, tiny_slices, broadcast_bytes
):
    spark.conf.set(BUCKET_BYTES_KEY, 6 << 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    spark.range(800_000, numPartitions=4).selectExpr(
        "id", "hex(xxhash64(id)) AS value"
    ).write.parquet(f"{tmp_path}/a")
    table = KeyedTable(
        spark,
        f"{tmp_path}/table",
        "id bigint, value string",
        ["id"],
        bucket_by="id DIV 200000",
    )
    changes_df = spark.range(0, 900_000, 1000).selectExpr(
        "id", "if(id % 2000 = 0, 'new', NULL) AS value"
    )

    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    table.replace(spark.read.parquet(f"{tmp_path}/a"), is_stored=True)
    table.merge(changes_df, delete_if="value IS NULL")

    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 500_000
    assert (
        table.version() == 2
        and len({bucket_dir.name for bucket_dir in tmp_path.rglob("bucket=*")}) > 1
    )
    count_exprs = (
        "count(*)",
        "count_if(value = 'new')",
        "count_if(value = hex(xxhash64(id)) AND id % 1000 != 0)",
    )
    assert tuple(table.read().selectExpr(*count_exprs).first()) == (
        799_650,
        450,
        799_200,
    )


def test_invalidated_timestamp_is_recomputed_without_joining_full_history(
    spark, tmp_path, tiny_slices, monkeypatch
):
    # Synthetic attempts with a fake phone number, two per customer.
    attempts_df = spark.range(200).selectExpr(
        "id AS attempt_id",
        "string(10000000 + id DIV 2) AS dni",
        "'987654321' AS telefono",
        "'NO CONTESTAN' AS resultado_gestion",
        "concat('2026-02-0', 1 + id % 2, ' 10:00:00') AS fecha_de_gestion",
        "'NO CONTACTO' AS resultado",
    )
    history = stored.StoredHistory(spark, f"{tmp_path}/history")
    totals = stored.StoredTotals(spark, f"{tmp_path}/totals", history)
    history.load(attempts_df)
    totals.update()
    backdate_exprs = (
        "* EXCEPT (fecha_de_gestion)",
        "'2026-01-01 10:00:00' AS fecha_de_gestion",
        "1L AS change_id",
    )
    history.merge(attempts_df.filter("attempt_id = 1").selectExpr(*backdate_exprs))
    original_lookup_join = stored.lookup_join
    join_input_counts = []

    def spy_lookup_join(df, *lookups, **kwargs):
        join_input_counts.append(df.count())
        return original_lookup_join(df, *lookups, **kwargs)

    monkeypatch.setattr(stored, "lookup_join", spy_lookup_join)
    totals.update()
    assert join_input_counts == [2]
    assert collect_sorted_tuples(
        totals.read().filter("customer_id = 10000000"), "last_attempt_ts"
    ) == [(datetime(2026, 2, 1, 10),)]


def test_initial_sheet_load_writes_once(spark, tmp_path):
    # The phone number is fake.
    rows = [(1, "987654321", DEFAULT_RULES.active_status)] * 2
    sheet_df = create_small_df(
        spark, "customer_id bigint, phone string, activo string", rows
    )
    line_status = StoredLineStatus(spark, f"{tmp_path}/status")
    with written_plans() as write_plans:
        line_status.add_sheet(sheet_df)
        deliveries._upsert_max_value(sheet_df, f"{tmp_path}/greatest")
    assert len(write_plans) == 2 and collect_sorted_tuples(
        line_status.read(), "customer_id", "line_active"
    ) == [(1, 1)]


def test_key_filter_has_few_false_positives_at_two_keys_per_word(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 1024)
    candidates_df, _ = split_by_keys(spark.range(100_000), spark.range(2048))
    n_matches, n_false_positives = candidates_df.selectExpr(
        "count_if(id < 2048)", "count_if(id >= 2048)"
    ).first()
    assert n_matches == 2048 and n_false_positives < 300


def test_load_writes_once_when_output_is_three_times_source_size(
    spark, tmp_path, tiny_slices
):
    spark.range(50_000, numPartitions=1).selectExpr("xxhash64(id) AS id").write.parquet(
        f"{tmp_path}/source"
    )
    source_df = spark.read.parquet(f"{tmp_path}/source")
    spark.conf.set(BUCKET_BYTES_KEY, scanned_bytes(source_df) * 5 // 4)
    table = KeyedTable(
        spark, f"{tmp_path}/table", "id bigint, a bigint, b bigint", ["id"]
    )
    table.replace(
        source_df.selectExpr("id", "xxhash64(id, 1) AS a", "xxhash64(id, 2) AS b"),
        is_stored=True,
    )
    assert table.version() == 1 and table.read().count() == 50_000


def test_attempts_in_arrival_order_compress_well(spark, tmp_path):
    # Synthetic attempts with a fake phone number, one second apart.
    attempts_df = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS attempt_id",
        "'10000000' AS dni",
        "'987654321' AS telefono",
        "'NO CONTESTAN' AS resultado_gestion",
        "string(timestampadd(SECOND, id, TIMESTAMP_NTZ '2026-02-01 00:00:00')) AS fecha_de_gestion",
        "'NO CONTACTO' AS resultado",
    )
    history = stored.StoredHistory(spark, str(tmp_path))
    history.load(attempts_df)
    assert scanned_bytes(history.read()) < 2 * 50_000
    assert attempts_df.exceptAll(history.read().select(*attempts_df.columns)).isEmpty()
