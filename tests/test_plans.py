"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from reachline.operators.ranking import with_phone_rank
from reachline.queries import analysis, inputs, ivr, ranking, training
from reachline.scratch import materialize
from tests.support import executed_plan, collect_sorted_tuples, written_plans


@pytest.fixture
def plan_of(spark, data_root, tiny_slices):
    def capture_plans(query) -> str:
        """Return the plans of all intermediate writes, followed by the plan of the query result."""
        with written_plans() as write_plans:
            result_df = query(spark, str(data_root / "sf0.001"))
        return "\n".join([*write_plans, executed_plan(result_df)])

    return capture_plans


def test_scoring_features_use_one_shuffle_and_no_joins(plan_of):
    plan = plan_of(ranking.scoring_features)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert not re.search("Join|SortAggregate|Python", plan)


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<telefono:string,resultado_gestion:string>" in plan_of(
        ivr.repeat_failure_phones
    )
    assert "resultado" not in plan_of(ranking.eligible_pairs)


@pytest.mark.parametrize(
    "query",
    [ranking.eligible_pairs, analysis.contact_rate_by_hour, training.training_rows],
)
def test_filters_do_not_reevaluate_cleaning_expressions(plan_of, query):
    assert not re.search(r"Filter .*trim\(", plan_of(query))


@pytest.mark.parametrize(
    "query", [training.training_set, ranking.rank_phones_scorecard]
)
def test_group_windows_are_partitioned_by_slice(plan_of, query):
    windows = re.findall(r"Window .*", plan_of(query))
    assert windows
    assert all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "query",
    [ranking.history_features, ranking.scoring_features, ranking.score_audit_scorecard],
)
def test_attempts_are_scanned_once(plan_of, query):
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*fecha_de_gestion", plan_of(query)))
        == 1
    )


def test_uploaded_csv_text_is_scanned_once(plan_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*csv_text",
                plan_of(inputs.ingest_attempt_files),
            )
        )
        == 1
    )


def test_backfill_filters_attempts_by_date_range_before_shuffle(plan_of):
    first_stage = plan_of(ranking.backfill_history_features).rpartition(
        "Exchange hashpartitioning"
    )[2]
    assert re.search(
        r"attempt_ts#\d+ >= 2025-04-01 00:00:00\) AND \(attempt_ts#\d+ < 2026-03-01",
        first_stage,
    )


def test_materialized_scores_are_ranked_without_extra_write(spark, tiny_slices):
    column_exprs = (
        "0L AS customer_id",
        "string(id) AS phone",
        "-id AS score",
        "NULL::TIMESTAMP_NTZ AS last_success_ts",
    )
    scored_df = materialize(spark.range(100).selectExpr(*column_exprs))
    with written_plans() as write_plans:
        ranked_df = with_phone_rank(scored_df, is_stored=True)
    assert not write_plans and collect_sorted_tuples(
        ranked_df, "phone_rank", "phone"
    ) == [(n + 1, str(n)) for n in range(100)]
