"""Task count scales with input size, so the data per task stays bounded."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from reachline import session
from reachline.columns import FEATURES, PAIR_KEY
from reachline.model.forest import Forest, ForestSettings
from reachline.model.insight import explain_scores
from reachline.model.linear import LinearScorer
from reachline.model.scorecard import scorecard
from reachline.model.store import save_scorer
from reachline.operators.cleaning import clean_attempts
from reachline.operators.periods import discard_periods
from reachline.operators.totals import compute_pair_totals
from reachline.plans.backfill import FeatureBackfill
from reachline.plans.ivr import run_ivr_campaign
from reachline.plans.publish import PublishedList
from reachline.plans.rank import rank_contacts
from reachline.plans.reconcile import reconcile_history
from reachline.plans.release import promote_contact_model
from reachline.plans.train import train_contact_model
from reachline.queries.folder import DataFolder
from reachline.schemas import PAIR_TOTALS_SCHEMA
from reachline.session import (
    scanned_bytes,
    get_shuffle_partitions,
    create_small_df,
    small_tasks,
)
from reachline.storage.tables import KeyedTable
from reachline.storage.versions import VersionedFolder
from tests.support import collect_sorted_tuples, write_folder

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
TASK_BYTES = 4096


@pytest.fixture
def source(spark, tmp_path):
    """Write synthetic attempts for one fake phone number and return the Parquet path."""
    spark.range(4000, numPartitions=1).selectExpr(
        "id AS attempt_id",
        "string(10000000 + id) AS dni",
        "'987654321' AS telefono",
        "'NO CONTESTAN' AS resultado_gestion",
        "'2026-02-01 10:00:00' AS fecha_de_gestion",
        "'NO CONTACTO' AS resultado",
    ).write.parquet(str(tmp_path / "source"))
    return str(tmp_path / "source")


@pytest.fixture
def paths(spark, source, tmp_path):
    """Return input paths with ``source`` as the history, plus matching synthetic master data and a training sample."""
    pairs = [(str(10000000 + n), "987654321") for n in range(4000)]
    outcomes = ("NO CONTACTO", "CONTACTO DIRECTO")
    sample = [
        (n, *pair, "", "2026-02-01 10:00:00", outcomes[n % 2])
        for n, pair in enumerate(pairs)
    ]
    folder = write_folder(
        tmp_path / "data",
        attempt_sample=sample,
        line_status=[(*pair, "ACTIVO") for pair in pairs],
    )
    return replace(DataFolder(spark, folder).paths(), history=source)


@pytest.fixture
def writes(spark, source, monkeypatch):
    """Record whether each Parquet write ran with small scan partitions and enough shuffle partitions for the input."""
    original_parquet = DataFrameWriter.parquet
    sizing_checks = []
    min_partitions = 4 * scanned_bytes(spark.read.parquet(source)) // TASK_BYTES
    assert min_partitions > get_shuffle_partitions(spark)

    def parquet_spy(writer, path):
        sizing_checks.append(
            spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(TASK_BYTES)
            and get_shuffle_partitions(spark) >= min_partitions
        )
        original_parquet(writer, path)

    monkeypatch.setattr(session, "SMALL_TASK_BYTES", TASK_BYTES)
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return sizing_checks


def test_overlapping_contexts_restore_config_on_last_exit(spark):
    original_conf = spark.conf.getAll
    first_context = small_tasks(spark.range(1))
    second_context = small_tasks(spark.createDataFrame([(1,)], "id int"))
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(session.SMALL_TASK_BYTES)
    assert spark.conf.getAll == original_conf


def test_discard_periods_uses_small_tasks(spark, source, writes):
    blacklist_df = create_small_df(
        spark, "customer_id bigint, phone string, motivo string"
    )
    discard_periods(clean_attempts(spark.read.parquet(source)), blacklist_df)
    assert writes == [True]


def test_feature_backfill_uses_small_tasks(spark, source, writes, tmp_path):
    backfill = FeatureBackfill(spark, str(tmp_path / "features"))
    backfill.build(clean_attempts(spark.read.parquet(source)), [date(2026, 3, 1)])
    assert writes == [True] and backfill.read().count() == 4000


def test_model_promotion_uses_small_tasks(spark, paths, writes, tmp_path):
    with VersionedFolder(spark, f"{tmp_path}/model").publish() as version:
        save_scorer(LinearScorer(0.0, ()), version)
    comparison_df = promote_contact_model(
        spark, paths, f"{tmp_path}/model", datetime(2026, 3, 1)
    )
    assert set(writes) == {True} and ("candidate", 4000) in collect_sorted_tuples(
        comparison_df, "model_name", "n_train"
    )


def test_ivr_campaign_uses_small_tasks(spark, paths, writes, tmp_path):
    run = run_ivr_campaign(spark, paths, scorecard, f"{tmp_path}/ivr")
    assert (
        set(writes) == {True}
        and run.counts["written_lines"] + run.counts["suppressed_rows"] == 4000
    )


def test_explain_scores_uses_small_tasks(spark, source, writes):
    leaf_exprs = (
        "0 AS tree",
        "0 AS node",
        "-1 AS feature_no",
        "0D AS threshold",
        "-1 AS left_node",
        "-1 AS right_node",
    )
    forest = Forest(spark.range(1).selectExpr(*leaf_exprs, "0.5D AS probability"))
    phone_exprs = (
        "attempt_id AS customer_id",
        "telefono AS phone",
        "1 AS slot",
        "0.5D AS probability",
    )
    explanations_df = explain_scores(
        spark.read.parquet(source).selectExpr(
            *phone_exprs, *(f"0 AS {f}" for f in FEATURES)
        ),
        forest,
    )
    assert explanations_df.rdd.getNumPartitions() > get_shuffle_partitions(spark)
    assert writes == [True] and explanations_df.count() == 4000 * len(FEATURES)


def test_model_training_uses_small_tasks(spark, paths, writes, tmp_path):
    version = train_contact_model(
        spark, paths, f"{tmp_path}/model", ForestSettings(n_trees=1, max_depth=1)
    )
    assert set(writes) == {True} and version.info["n_train"] == 3200


def test_ranking_from_totals_uses_small_tasks(spark, source, paths, writes, tmp_path):
    totals_df = compute_pair_totals(clean_attempts(spark.read.parquet(source)))
    run = rank_contacts(
        spark,
        replace(paths, history=None),
        scorecard,
        f"{tmp_path}/ranking",
        totals=totals_df,
    )
    assert set(writes) == {True} and run.n_rows["dialer_list"] == 4000


def test_merging_totals_uses_small_tasks_to_compute_changes(
    spark, source, writes, tmp_path
):
    table = KeyedTable(spark, f"{tmp_path}/totals", PAIR_TOTALS_SCHEMA, PAIR_KEY)
    table.merge(compute_pair_totals(clean_attempts(spark.read.parquet(source))))
    assert writes[0] and table.read().count() == 4000


def test_dialer_list_diff_uses_small_tasks(spark, source, writes, tmp_path):
    slot_exprs = (
        "bigint(dni) AS customer_id",
        "telefono AS telefono_1",
        "'' AS telefono_2",
        "'' AS telefono_3",
    )
    changes_df = PublishedList(spark, f"{tmp_path}/published").publish(
        spark.read.parquet(source).selectExpr(*slot_exprs)
    )
    assert writes[0] and changes_df.count() == 4000


def test_history_reconciliation_uses_small_tasks(spark, source, writes):
    result = reconcile_history(spark, source, source, datetime(2026, 3, 1))
    assert writes == [True] and not result.is_refresh_due
