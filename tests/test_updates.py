"""Tests that stored tables reach the same state however updates are batched, ordered, replayed or interrupted."""

import shutil
from datetime import date, datetime

import pytest
from reachline.files import FileSystem
from reachline.plans.history import StoredHistory, StoredTotals
from reachline.plans.publish import PublishedList
from reachline.queries.folder import DataFolder
from reachline.session import create_small_df
from tests.samples import WORKED_EXAMPLE, generate_dirty_tables
from tests.support import (
    Stopped,
    make_arrow_table,
    stop,
    collect_sorted_tuples,
    write_folder,
    written_plans,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("odd"), **generate_dirty_tables())


@pytest.fixture
def data(spark, folder):
    return DataFolder(spark, folder)


def test_merge_returns_insert_update_and_delete_counts(spark, tmp_path, monkeypatch):
    def make_change(change_id: int, attempt_id: int, attempt_ts: str | None) -> tuple:
        return (
            change_id,
            attempt_id,
            "1",
            "",
            None,
            attempt_ts,
            None,
            datetime(2026, 3, 11),
        )

    feed = [
        make_change(1, 3, "2026-03-11"),
        make_change(2, 2, None),
        make_change(3, 4, "2026-03-12"),
        make_change(4, 20, "2026-03-13"),
        make_change(4, 20, "2026-03-13"),
        make_change(5, 21, "2020-01-01"),
    ]
    data = DataFolder(
        spark, write_folder(tmp_path / "data", **WORKED_EXAMPLE, attempt_feed=feed)
    )
    history = StoredHistory(spark, str(tmp_path / "history"))
    history.load(data.raw_attempts())
    now = datetime(2026, 9, 3)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "create_atomically", stop)
        history.merge(data.feed(), now)
    assert history.read().count() == 11

    assert history.merge(data.feed(), now) == {
        "inserted": 1,
        "updated": 2,
        "deleted": 3,
    }
    assert history.merge(data.feed(), now) == {
        "inserted": 0,
        "updated": 0,
        "deleted": 0,
    }
    assert [
        attempt_id
        for (attempt_id,) in collect_sorted_tuples(history.read(), "attempt_id")
    ] == [3, 4, 5, 6, 8, 9, 10, 11, 20]


def dialer_list(spark, *rows):
    return create_small_df(
        spark,
        "customer_id bigint, telefono_1 string, telefono_2 string, telefono_3 string",
        rows,
    )


def test_publish_returns_and_applies_diff_between_lists(spark, tmp_path):
    published = PublishedList(spark, str(tmp_path))
    published.load(
        dialer_list(spark, (1, "a", "b", "c"), (2, "d", "", ""), (3, "e", "", ""))
    )

    changes_df = published.publish(
        dialer_list(spark, (1, "b", "a", "c"), (3, "e", "", ""), (-4, "f", "", ""))
    )

    assert collect_sorted_tuples(changes_df) == [
        ("-0000004", 1, None, "f", "added"),
        ("00000001", 1, "a", "b", "replaced"),
        ("00000001", 2, "b", "a", "replaced"),
        ("00000002", 1, "d", None, "removed"),
    ]
    expected = [
        ("-0000004", "f", "", ""),
        ("00000001", "b", "a", "c"),
        ("00000003", "e", "", ""),
    ]
    assert collect_sorted_tuples(published.read()) == expected
    published.merge(changes_df)
    assert collect_sorted_tuples(published.read()) == expected


def test_publish_applies_sent_but_unmerged_changes_first(spark, tmp_path, monkeypatch):
    published = PublishedList(spark, str(tmp_path))
    published.load(dialer_list(spark, (1, "a", "", "")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PublishedList, "merge", stop)
        published.publish(dialer_list(spark, (1, "b", "", "")))
    assert collect_sorted_tuples(
        published.publish(dialer_list(spark, (1, "a", "", "")))
    ) == [("00000001", 1, "b", "a", "replaced")]


def test_totals_rescan_history_only_for_pairs_with_retracted_timestamp(
    spark, tmp_path, tiny_slices
):
    def make_attempt(customer_id: str, day: int) -> tuple:
        return customer_id, "987654321", "BUSY", f"2026-03-0{day}", "NO CONTACTO"

    history = StoredHistory(spark, str(tmp_path / "history"))
    totals = StoredTotals(spark, str(tmp_path / "totals"), history)
    history.load(
        spark.createDataFrame(
            make_arrow_table(
                "attempts", [(1, *make_attempt("1", 1)), (2, *make_attempt("1", 5))]
            )
        )
    )
    totals.update()

    def apply_change_and_get_plan(change_id: int, attempt_id: int, day: int) -> str:
        change = (change_id, attempt_id, *make_attempt("1", day), datetime(2026, 3, 9))
        history.merge(spark.createDataFrame(make_arrow_table("attempt_feed", [change])))
        with written_plans() as plans:
            totals.update()
        return [plan for plan in plans if "AS bucket" not in plan][-1]

    assert "Aggregate" not in apply_change_and_get_plan(1, 3, 2)
    assert "LeftSemi" in apply_change_and_get_plan(2, 2, 1).partition("partial_sum")[2]
    assert collect_sorted_tuples(
        totals.read(), "n_attempts", "day(last_attempt_ts)"
    ) == [(3, 2)]
