"""Tests that every query with a SQL equivalent returns exactly the same rows as that statement."""

from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from reachline.queries import plain_sql
from reachline.queries.catalog import all_queries
from tests.samples import generate_dirty_tables
from tests.support import as_if_large, write_folder

QUERIES = all_queries()
SQL_QUERIES = [name for name in QUERIES if plain_sql.has_statement(name)]
SQL_QUERIES_WITHOUT_TRAINING = [
    name for name in SQL_QUERIES if name != "daily_dialing_run"
]
OTHER_QUERIES_WITHOUT_TRAINING = [
    "ingest_attempt_files",
    "check_attempt_files",
    "ingest_workbooks",
    "stratified_split",
    "fit_linear_scorer",
    "monthly_retrain_backtest",
    "approx_reach",
    "approx_feature_quantiles",
    "approx_most_dialled_phones",
    "linked_customer_groups",
    "smoothed_contact_rates",
]


def run_selected_queries(request, spark, folder: str) -> tuple[str, dict[str, Future]]:
    """Run the queries for all selected tests that use the calling fixture, concurrently to improve CPU utilization."""
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(max_workers=4) as pool:
        return folder, {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.fixture(scope="module")
def sample_run(request, spark, data_root):
    return run_selected_queries(request, spark, str(data_root / "sf0.001"))


@pytest.fixture(scope="module")
def odd_run(request, spark, tmp_path_factory):
    with as_if_large(spark):
        return run_selected_queries(
            request,
            spark,
            write_folder(tmp_path_factory.mktemp("odd"), **generate_dirty_tables()),
        )


@pytest.fixture(scope="module")
def empty_run(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_folder(tmp_path_factory.mktemp("empty"))
    )


def test_all_queries_are_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in docs_text] == []


@pytest.mark.parametrize("name", OTHER_QUERIES_WITHOUT_TRAINING)
def test_non_sql_queries_return_no_rows_for_empty_tables(empty_run, name):
    _, futures = empty_run
    assert futures[name].result().num_rows == 0
