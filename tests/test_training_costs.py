"""Tests that training cleans each input once and filters out unusable rows before joining."""

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from reachline.model.forest import ForestSettings
from reachline.operators import funnels, training
from reachline.plans.train import read_report, train_contact_model
from reachline.queries.folder import DataFolder
from tests.support import collect_sorted_tuples, write_folder


@pytest.fixture
def data(spark, tmp_path):
    """Synthetic attempts and master tables: 40 of 2,000 pairs sampled, plus an invalid-phone pair with many rows."""
    pairs = [(str(10000000 + n), "987654321") for n in range(2000)]
    results = ("NO CONTACTO", "CONTACTO DIRECTO")
    invalid_pair = ("00000000", "SIN NUMERO")
    sampled_pairs = [*pairs[:40], *pairs[:40], *[invalid_pair] * 20]
    sample = [
        (n, *pair, "", f"2026-02-01 10:{n % 40:02}:00", results[n % 2])
        for n, pair in enumerate(sampled_pairs)
    ]
    statuses = [
        *((*pair, "SI") for pair in pairs * 2),
        (*pairs[0], "NO"),
        (*invalid_pair, "SI"),
        (*invalid_pair, None),
    ]
    activations = [
        *((*pair, "2020-01") for pair in pairs),
        *((*invalid_pair, f"{year}-01") for year in range(2000, 2020)),
    ]
    tables = {
        "attempt_sample": sample,
        "line_status": statuses,
        "activations": activations,
    }
    return DataFolder(
        spark,
        write_folder(tmp_path / "data", **tables, blacklist=[(*pairs[1], "RECLAMO")]),
    )


def test_training_rows_and_funnel_share_one_scan_per_input(
    spark, data, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    scanned_files = []

    def spy_parquet(writer, path):
        scanned_files.extend(
            file.rpartition("/")[2] for file in writer._df.inputFiles()
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    train_contact_model(
        spark, data.paths(), f"{tmp_path}/model", ForestSettings(n_trees=1, max_depth=1)
    )
    assert [
        scanned_files.count(f"{table}.parquet")
        for table in ("attempt_sample", "line_status", "activations")
    ] == [1, 1, 1]
    saved_funnel_df = read_report(spark, f"{tmp_path}/model", "training_funnel")
    assert collect_sorted_tuples(saved_funnel_df) == collect_sorted_tuples(
        funnels.training_funnel(data.training_inputs())
    )


def test_invalid_phone_attempts_do_not_fan_out_in_master_table_joins(data, monkeypatch):
    original_join = training.lookup_join
    input_row_counts = []

    def spy_lookup_join(df, *lookups, **kwargs):
        input_row_counts.append(df.count())
        return original_join(df, *lookups, **kwargs)

    monkeypatch.setattr(training, "lookup_join", spy_lookup_join)
    assert training.build_training_rows(data.training_inputs()).count() == 40
    assert input_row_counts == [40]


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_unsampled_master_rows_are_pruned_without_changing_results(
    spark, data, tiny_slices, broadcast_bytes
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    inputs = data.training_inputs()
    distinct_inputs = training.materialize_distinct_inputs(inputs)
    assert (
        distinct_inputs.line_status.count(),
        distinct_inputs.activations.count(),
    ) == (43, 60)
    assert collect_sorted_tuples(
        training.training_rows_from_distinct(distinct_inputs)
    ) == collect_sorted_tuples(training.build_training_rows(inputs))
    assert collect_sorted_tuples(
        funnels.training_funnel_from_distinct(distinct_inputs)
    ) == collect_sorted_tuples(funnels.training_funnel(inputs))
