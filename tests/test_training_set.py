"""Tests for building the training set and its stratified split."""

from collections import Counter
from dataclasses import replace

import pytest

from reachline.columns import HISTORY_FEATURES, TRAINING_KEY
from reachline.errors import InvalidInputError
from reachline.model.split import stratified_split
from reachline.operators import totals, training
from reachline.queries import training as queries
from reachline.queries.folder import DataFolder
from reachline.scratch import materialize
from reachline.sources.inputs import read_sample, read_training_inputs
from tests.samples import DIRECT, WORKED_EXAMPLE
from tests.support import assert_same_rows, collect_sorted_tuples, write_folder

SAMPLE = WORKED_EXAMPLE["attempts"]


def make_training_set(spark, folder, sample):
    data = DataFolder(
        spark, write_folder(folder, **WORKED_EXAMPLE, attempt_sample=sample)
    )
    return training.build_training_set(data.training_inputs())


def test_features_match_worked_example(spark, tmp_path):
    training_df = make_training_set(spark, tmp_path, SAMPLE).filter(
        "attempt_id IN (1, 2, 6)"
    )
    columns = (
        "n_attempts",
        "n_direct",
        "n_failure",
        "days_since_direct",
        "days_since_failure",
        "ratio_direct",
        "label",
    )
    assert collect_sorted_tuples(training_df, "attempt_id", *columns) == [
        (1, 0, 0, 0, 9999, 9999, 0.0, 1),
        (2, 1, 1, 0, 7, 9999, 1.0, 0),
        (6, 2, 0, 2, 9999, 1, 0.0, 0),
    ]


def test_future_attempts_do_not_leak_into_earlier_rows(spark, tmp_path):
    future_attempts = [
        (-attempt_id, dni, phone, "FAILED", "2026-04-01", DIRECT)
        for attempt_id, dni, phone, *_ in SAMPLE
    ]
    extended_df = make_training_set(
        spark, tmp_path / "extended", SAMPLE + future_attempts
    )
    assert_same_rows(
        extended_df.filter("attempt_id > 0"),
        make_training_set(spark, tmp_path / "plain", SAMPLE),
    )


def test_training_features_match_point_in_time_scoring_features(spark, tmp_path):
    training_df = make_training_set(spark, tmp_path, SAMPLE).filter("attempt_id = 6")
    prior_attempts_df = (
        DataFolder(spark, tmp_path).attempts().filter("attempt_id IN (4, 5)")
    )
    scoring_df = totals.build_history_features(prior_attempts_df, "2026-03-04 08:00:00")
    assert collect_sorted_tuples(
        training_df, *HISTORY_FEATURES
    ) == collect_sorted_tuples(scoring_df, *HISTORY_FEATURES)


@pytest.mark.parametrize(
    "header", ["DNI,Telefono,resultado", "DNI,Telefono,Fecha_de_gestion"]
)
def test_rejects_sample_missing_timestamp_or_result_column(spark, tmp_path, header):
    (tmp_path / "sample.csv").write_text(f"{header}\n1,2,3\n")
    with pytest.raises(InvalidInputError):
        read_sample(spark, str(tmp_path / "sample.csv"))


def test_csv_sample_allows_missing_ids_extra_columns_and_missing_blacklist(
    spark, tmp_path
):
    paths = DataFolder(spark, write_folder(tmp_path, **WORKED_EXAMPLE)).paths()
    record = f"41000002,987000006,2026-03-01,{DIRECT}"
    header = "DNI,Telefono,Fecha_de_gestion,Resultado_Gestion,Nro. de agente,phone"
    (tmp_path / "sample.csv").write_text(
        f"{header}\n{record},1,x\n{record},1,x\n{record},2,x\n{record},2,y\n"
    )
    paths = replace(
        paths,
        sample=str(tmp_path / "sample.csv"),
        blacklist=str(tmp_path / "absent.xlsx"),
    )
    training_df = training.build_training_rows(read_training_inputs(spark, paths))
    assert (
        collect_sorted_tuples(training_df, "phone", "label") == [("987000006", 1)] * 3
    )


@pytest.fixture(scope="module")
def keys(spark, data_root):
    return materialize(
        queries.training_set(spark, str(data_root / "sf0.01")).select(
            *TRAINING_KEY, "label"
        )
    )


def test_split_is_exact_per_label_and_independent_of_id_order(keys):
    rows = collect_sorted_tuples(stratified_split(keys))
    label_counts = Counter(label for _, _, label, _ in rows)
    holdout_counts = Counter(label for _, _, label, split in rows if split == "holdout")
    assert holdout_counts == {
        label: (count + 2) // 5 for label, count in label_counts.items()
    }
    for half in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        assert 0.15 < sum(split == "holdout" for *_, split in half) / len(half) < 0.25


def test_split_depends_on_seed_but_not_partitioning(request, keys):
    expected = collect_sorted_tuples(stratified_split(keys))
    request.getfixturevalue("tiny_slices")
    assert collect_sorted_tuples(stratified_split(keys.repartition(7))) == expected
    assert collect_sorted_tuples(stratified_split(keys, seed=1)) != expected
