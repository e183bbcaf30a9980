"""Tests for applying each delivery type to both campaigns and reconciling a snapshot with its source."""

from dataclasses import replace
from datetime import datetime

import pytest

from reachline.model.scorecard import scorecard
from reachline.plans import deliveries
from reachline.plans.extract import refresh_history
from reachline.plans.reconcile import reconcile_history
from reachline.queries import updates
from reachline.queries.folder import EXTRACT_CLOCK, FEED_CLOCK, DataFolder
from tests.samples import DIRECT, INDIRECT, NO_CONTACT
from tests.support import (
    Stopped,
    stop,
    collect_sorted_tuples,
    make_workbook,
    write_folder,
)

A = "987000001"
B = "987000002"
C = "987000003"
TIME = datetime(2026, 3, 12)
STATUSES = [
    ["DNI", "Telefono", "Activo"],
    [1, A, "SI"],
    [1, B, "SI"],
    [2, A, "NO"],
    [5, A, None],
]
TABLES = {
    "line_status": [("1", A, "SI"), ("1", B, "NO"), ("2", A, "SI")],
    "activations": [("1", A, "2020-01"), ("2", B, "junk")],
    "blacklist": [("1", A, None)],
    "attempts": [
        (1, "1", A, "", "2025-09-17 11:59:59", DIRECT),
        (2, "1", B, "", "2026-03-01", DIRECT),
    ],
    "attempt_feed": [(1, 2, "1", B, "", "2026-03-01", INDIRECT, TIME)],
    "status_updates": [
        (1, "1", A, "NO", TIME),
        (2, "3", A, "SI", TIME),
        (3, "2", A, "NO", None),
    ],
    "attempt_files": [
        (1, "a.csv", f"DNI,Telefono,resultado\n2,{C},{DIRECT}\n4,{C}.0.0,{DIRECT}"),
        (2, "b.csv", None),
    ],
    "workbooks": [
        (1, "a.xlsx", make_workbook(STATUSES)),
        (
            2,
            "b.xlsx",
            make_workbook(
                [["DNI", "Telefono", "FECHA_ACT"], [1, A, "2026-01"], [1, A, "2021-01"]]
            ),
        ),
        (3, "c.xlsx", make_workbook([["DNI", "Telefono", "Motivo"], [2, A, "ORDEN"]])),
    ],
}
DIALER = [
    (1, 1, B, 50.5),
    (1, 2, A, 0.25),
    (2, 1, C, 100.125),
    (2, 2, B, 0.0),
    (3, 1, A, 0.5),
]
IVR = [(1, 1, B, 0.5), (1, 2, A, 0.25), (2, 1, A, 0.5), (2, 2, B, 0.0), (3, 1, A, 0.5)]


def test_applies_all_delivery_types(spark, tmp_path):
    slots_df = updates.dial_from_deliveries(spark, write_folder(tmp_path, **TABLES))
    expected = [("dialer", *slot) for slot in DIALER] + [("ivr", *slot) for slot in IVR]
    assert (
        collect_sorted_tuples(slots_df, "channel", "int(dni)", "slot", "phone", "score")
        == expected
    )


def test_handles_late_and_duplicate_deliveries_after_interrupted_run(spark, tmp_path):
    data = DataFolder(spark, write_folder(tmp_path / "data", **TABLES))
    uploads = data.table("attempt_files"), data.table("workbooks")
    all_deliveries = deliveries.Deliveries(*uploads, data.feed(), data.status_updates())

    def run(batch, scorer):
        return deliveries.dial_from_deliveries(
            spark, data.paths(), batch, FEED_CLOCK, scorer, str(tmp_path / "out")
        )

    with pytest.raises(Stopped):
        run(
            replace(
                all_deliveries,
                workbooks=uploads[1].filter("workbook_id = 2"),
                feed=data.feed().limit(0),
            ),
            stop,
        )
    dialer, ivr = run(all_deliveries, scorecard)
    assert collect_sorted_tuples(
        dialer.scored, "customer_id", "phone", "score"
    ) == sorted((dni, *rest) for dni, _, *rest in DIALER)
    assert (
        collect_sorted_tuples(
            ivr.selection, "customer_id", "slot", "phone", "probability"
        )
        == IVR
    )


def test_reconcile_compares_record_values_and_ignores_ids(spark, tmp_path):
    def write_source(name: str, first_id: int, *details_and_times) -> str:
        rows = [
            (first_id + i, "1", A, *values, NO_CONTACT)
            for i, values in enumerate(details_and_times)
        ]
        return write_folder(tmp_path / name, attempts=rows) + "/attempts.parquet"

    unchanged = ('a "b",\\\r\nc ', "2026-03-01")
    boundary = ("BUSY", "2025-09-17 12:00:00")
    old_source = write_source(
        "before",
        0,
        unchanged,
        boundary,
        boundary,
        boundary,
        ("", "2026-02"),
        ("BUSY", "2025-09-17 11:59:59"),
    )
    new_source = write_source(
        "after",
        50,
        (None, "2026-02"),
        boundary,
        ("busy", boundary[1]),
        unchanged,
        ("BUSY", "never"),
    )
    snapshot_path = str(tmp_path / "history")
    refresh_history(spark, old_source, snapshot_path, EXTRACT_CLOCK)

    assert not reconcile_history(
        spark, old_source, snapshot_path, FEED_CLOCK
    ).is_refresh_due
    result = reconcile_history(spark, new_source, snapshot_path, FEED_CLOCK)
    assert collect_sorted_tuples(
        result.differences, "resultado_gestion", "n_snapshot", "n_source"
    ) == [("BUSY", 3, 1), ("busy", 0, 1)]
    assert (result.n_lacking, result.n_in_excess, result.is_refresh_due) == (1, 2, True)
