"""Tests that run every CLI command against the smallest sample dataset."""

import json
import shlex
import shutil
from datetime import datetime

import pytest

from reachline.cli import PASSWORD_ENV_VAR, main
from reachline.plans.publish import dialer_table
from reachline.storage.versions import VersionedFolder
from tests.samples import DIRECT, NO_CONTACT, WORKED_EXAMPLE
from tests.support import (
    read_part_bytes,
    collect_sorted_tuples,
    make_workbook,
    write_folder,
)

SHEET_ARGS = (
    "--line-status {data}/line_status.parquet --activations {data}/activations.parquet"
)
BLACKLIST_ARGS = "--blacklist {data}/blacklist.parquet"
TRAINING_ARGS = "--sample {data}/attempt_sample.parquet --model {work}/model --trees 3 --max-depth 3"


@pytest.fixture
def run(spark, data_root, tmp_path, capsys):
    def run(command: str, status: int = 0) -> str:
        argv = [
            token.format(data=data_root / "sf0.001", work=tmp_path)
            for token in shlex.split(command)
        ]
        assert main(argv) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run


def test_extract_train_rank_and_ivr_run_in_sequence(run, tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"dialer_slots": 2}))
    campaign_args = f"{SHEET_ARGS} --history {{work}}/history --model {{work}}/model"

    run(
        "extract --source {data}/attempts.parquet --output {work}/history --clock 2026-03-10T12:00"
    )
    assert "macro avg" in run(f"train {SHEET_ARGS} {TRAINING_ARGS}")
    run(
        f"rank {campaign_args} {BLACKLIST_ARGS} --output {{work}}/ranking --rules {{work}}/rules.json"
    )
    run(f"ivr {campaign_args} --output {{work}}/ivr")

    [dialer_list] = read_part_bytes(
        run("current {work}/ranking").strip() + "/dialer_list"
    )
    assert dialer_list.decode("utf-8-sig").startswith(
        '"DNI";"Telefono_1";"Telefono_2"\n"'
    )
    first_load = run("current {work}/ivr")
    assert read_part_bytes(first_load.strip())[0].startswith(b"IVR_KPI,")
    run(f"ivr {campaign_args} {BLACKLIST_ARGS} --ivr-blacklist --output {{work}}/ivr")
    assert run("superseded {work}/ivr") == first_load


def test_daily_uses_saved_scorer(spark, run, tmp_path):
    assert "intercept" in run(f"train --linear {SHEET_ARGS} {TRAINING_ARGS}")
    source_args = "--source {data}/attempts.parquet --clock 2026-03-10T12:00"
    assert "ivr_load" in run(
        f"daily {source_args} {SHEET_ARGS} {BLACKLIST_ARGS} --model {{work}}/model --output {{work}}/daily"
    )
    assert VersionedFolder(spark, str(tmp_path / "model")).current().number == 1


def test_ivr_blacklist_flag_excludes_phones_in_ivr_and_daily(run, tmp_path):
    write_folder(tmp_path, **WORKED_EXAMPLE)
    run(f"train --linear {SHEET_ARGS} {TRAINING_ARGS}")
    input_args = f"{SHEET_ARGS} {BLACKLIST_ARGS} --model {{work}}/model".replace(
        "{data}", "{work}"
    )
    assert "--ivr-blacklist" in run(
        f"ivr {input_args} --output {{work}}/alone/ivr", status=1
    )
    run(f"ivr {input_args} --ivr-blacklist --output {{work}}/alone/ivr")
    run(
        f"daily {input_args} --ivr-blacklist --source {{work}}/attempts.parquet --clock 2026-03-10 --output {{work}}/daily"
    )
    for folder in ("alone", "daily"):
        [ivr_load] = read_part_bytes(run(f"current {{work}}/{folder}/ivr").strip())
        assert b",54000007," in ivr_load and b",987000006," not in ivr_load


def test_uploads_and_merges_update_next_dialer_list(run, tmp_path):
    """Update customer 1 via an attempt upload, 2 via a blacklist upload, 3 via a line check and 4 via the feed."""
    phone_1 = "987000001"
    phone_2 = "987000002"
    timestamp = datetime(2026, 3, 1)
    write_folder(
        tmp_path,
        line_status=[
            (str(customer), phone, "SI")
            for customer in range(1, 6)
            for phone in (phone_1, phone_2)
        ],
        status_updates=[(1, "3", phone_1, "NO", timestamp)],
        attempt_feed=[
            (1, 1, "4", phone_2, "PROMESA", str(timestamp), DIRECT, timestamp)
        ],
    )
    (tmp_path / "a.csv").write_text(
        f"DNI,Telefono,Fecha_de_gestion,resultado\n1,{phone_2},{timestamp},{DIRECT}\n"
    )
    (tmp_path / "a.xlsx").write_bytes(
        make_workbook(
            [["DNI", "Telefono", "Motivo"], [2, phone_1, "ORDEN"], [6, phone_1, None]]
        )
    )
    run("ingest-attempts --source {work} --output {work}/uploads")
    run("ingest-workbooks --source {work} --output {work}/sheets")
    run(
        "merge-checks --source {work}/status_updates.parquet --start-from {work}/line_status.parquet --output {work}/s"
    )
    run(
        "merge-feed --source {work}/attempt_feed.parquet --start-from {work}/attempts.parquet --output {work}/h"
    )

    sheet_args = "--line-status {work}/s --activations {work}/sheets --blacklist {work}/blacklist.parquet {work}/sheets"
    run(
        f"rank {sheet_args} --history {{work}}/h {{work}}/uploads --scorecard --output {{work}}/ranking"
    )

    [dialer_list] = read_part_bytes(
        run("current {work}/ranking").strip() + "/dialer_list"
    )
    assert [line.split('";"')[1] for line in dialer_list.decode().splitlines()[1:]] == [
        phone_2
    ] * 4 + [phone_1]


def test_stream_list_parses_custom_time_formats(spark, run, tmp_path):
    results = [("FAILED", NO_CONTACT)] * 3 + [("PROMESA", DIRECT)]
    attempts = [
        (i, "1", "987654321", detail, "4/3/2026", outcome)
        for i, (detail, outcome) in enumerate(results)
    ]
    write_folder(tmp_path, attempts=attempts)
    input_args = (
        f"--source {{data}}/attempts.parquet {SHEET_ARGS} {BLACKLIST_ARGS}".replace(
            "{data}", "{work}"
        )
    )
    run(
        f"stream-list {input_args} --scorecard --time-formats d/M/yyyy --output {{work}}/live"
    )
    assert collect_sorted_tuples(
        dialer_table(spark, f"{tmp_path}/live/list").read()
    ) == [(1, "987654321", "", "")]


def test_deliver_and_reconcile(run, tmp_path, caplog):
    write_folder(tmp_path, **WORKED_EXAMPLE)
    base_args = (
        f"{SHEET_ARGS} {BLACKLIST_ARGS} --history {{data}}/attempts.parquet".replace(
            "{data}", "{work}"
        )
    )
    feed_args = (
        "--feed {work}/attempt_feed.parquet --line-checks {work}/status_updates.parquet"
    )
    (tmp_path / "inbox").mkdir()
    upload_args = "--attempt-files {work}/inbox --workbooks {work}/inbox"
    run(
        f"deliver {base_args} {feed_args} {upload_args} --scorecard --clock 2026-03-17 --output {{work}}/out"
    )
    assert (
        b'"01234567";"987000002"'
        in read_part_bytes(run("current {work}/out/ranking").strip() + "/dialer_list")[
            0
        ]
    )
    run(
        "reconcile --source {work}/attempts.parquet --history {work}/out/tables/history --clock 2026-03-17"
    )
    assert "it is up to date" in caplog.text


def test_release_commands(spark, run, tmp_path):
    run(f"train {SHEET_ARGS} {TRAINING_ARGS}")
    run("calibrate --model {work}/model --output {work}/serving")
    history_args = "--history {data}/attempts.parquet --test-from 2026-02-01"
    assert "candidate" in run(
        f"promote {SHEET_ARGS} {history_args} --model {{work}}/serving --trees 3 --max-depth 3"
    )
    assert VersionedFolder(spark, str(tmp_path / "serving")).current().number == 2


def test_time_formats_option_parses_day_first_timestamps(run, tmp_path):
    attempt = "1,987654321,4/3/2026 9:15,CONTACTO DIRECTO"
    (tmp_path / "calls.csv").write_text(
        f"DNI,Telefono,Fecha_de_gestion,resultado\n{attempt}\n"
    )
    (tmp_path / "lines.csv").write_text(
        "DNI,Telefono,FECHA_ACT,Motivo\n1,987654321,03/2025,\n"
    )
    format_args = "--time-formats 'd/M/yyyy H:mm' MM/yyyy"
    sheet_args = "--line-status {work}/lines.csv --activations {work}/lines.csv --blacklist {work}/lines.csv"

    run(
        f"extract --source {{work}}/calls.csv --output {{work}}/history --clock 2026-03-10 {format_args}"
    )
    run(
        f"rank {sheet_args} --history {{work}}/history --scorecard --output {{work}}/ranking {format_args}"
    )

    [audit] = read_part_bytes(run("current {work}/ranking").strip() + "/score_audit")
    assert b"\n00000001,987654321,100.375,0,12," in audit
    assert b",2026-03-04 09:15:00," in audit


def test_validation_errors_are_reported_on_stderr(run, monkeypatch):
    monkeypatch.delenv(PASSWORD_ENV_VAR, raising=False)
    assert "no password" in run(
        "extract --source calls --jdbc-url jdbc:mysql://db.example/x --output {work}",
        status=1,
    )
    assert "nothing has been published" in run(
        f"ivr {SHEET_ARGS} --model {{work}} --output {{work}}/ivr", status=1
    )


def test_ingest_commands(run, tmp_path):
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads" / "a.csv").write_text("DNI\n1\n")
    (tmp_path / "uploads" / "a.xlsx").write_bytes(make_workbook([["DNI"], [1]]))
    assert "no_keys" in run(
        "ingest-attempts --source {work}/uploads --output {work}/attempts"
    )
    assert "no_keys" in run(
        "ingest-workbooks --source {work}/uploads --output {work}/sheets"
    )


def test_update_commands(run, tmp_path):
    run(
        "backfill --source {data}/attempts.parquet --output {work}/features --days 2026-01-01"
    )
    assert (tmp_path / "features" / "v000001" / "as_of=2026-01-01").is_dir()
    run(
        "merge-checks --source {data}/status_updates.parquet --start-from {data}/line_status.parquet --output {work}/s"
    )
    run(
        "merge-feed --source {data}/attempt_feed.parquet --start-from {data}/attempts.parquet --output {work}/h"
    )
    changes = run(
        f"publish-changes {SHEET_ARGS} {BLACKLIST_ARGS} --scorecard --stored-history {{work}}/h --output {{work}}/p"
    )
    assert "added" in changes


def test_reach_is_estimated_from_stored_sketches_without_source(run):
    reach_args = "--output {work}/reach --between 2026-01-01 2026-01-15"
    assert run(f"reach --source {{data}}/attempts.parquet {reach_args}") == run(
        f"reach {reach_args}"
    )
    assert "2026-01" in run("reach --output {work}/reach")


def test_stream_commands(run, data_root, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(data_root / "sf0.001" / "attempts.parquet", tmp_path / "inbox")
    run("stream redial-bursts --source {work}/inbox --output {work}/bursts")
    run(
        f"stream-alerts --source {{work}}/inbox {BLACKLIST_ARGS} --output {{work}}/alerts"
    )
    run(
        f"stream-list --source {{work}}/inbox {SHEET_ARGS} {BLACKLIST_ARGS} --scorecard --output {{work}}/live"
    )
    assert all(
        (tmp_path / job / "checkpoint" / "commits" / "0").exists()
        for job in ("bursts", "alerts", "live")
    )


def test_query_prints_or_writes_results(spark, run, tmp_path):
    assert "not_blocked" in run("query training_funnel --data {data}")
    run("query training_funnel --data {data} --output {work}/funnel")
    assert spark.read.parquet(str(tmp_path / "funnel")).count() == 6


def test_check_inputs_recover_queue_and_assign_commands(run):
    history_args = "--history {data}/attempts.parquet"
    assert "line_status" in run(
        f"check-inputs {SHEET_ARGS} {BLACKLIST_ARGS} {history_args}"
    )
    assert "1 of the given" in run(
        f"check-inputs {SHEET_ARGS} --history {{work}}/absent", status=1
    )
    run(f"recover {SHEET_ARGS} {history_args} --output {{work}}/history")
    run(f"train {SHEET_ARGS} {TRAINING_ARGS}")
    run("calibrate --model {work}/model --output {work}/calibrated")
    campaign_args = f"{SHEET_ARGS} {BLACKLIST_ARGS} --history {{work}}/history --needs-history --model {{work}}/calibrated"
    for command, output in (("queue", "queue"), ("assign", "dialer_list")):
        run(f"{command} {campaign_args} --output {{work}}/{command}")
        assert (
            read_part_bytes(run(f"current {{work}}/{command}").strip() + f"/{output}")[
                0
            ].count(b"\n")
            > 100
        )
