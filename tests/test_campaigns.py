"""End-to-end tests for the extract, ranking, IVR and daily jobs, from input files to exported bytes."""

import csv
import io
import logging
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from reachline.columns import ATTEMPT_HEADERS, FEATURES
from reachline.errors import InvalidInputError, MissingInputError
from reachline.model.scorecard import scorecard
from reachline.operators import ranking, totals
from reachline.plans import daily, extract
from reachline.plans.ivr import run_ivr_campaign
from reachline.plans.rank import rank_contacts
from reachline.queries.folder import EXTRACT_CLOCK, DataFolder
from reachline.rules import DEFAULT_RULES
from reachline.scratch import get_application_folder
from reachline.session import create_small_df
from reachline.sources.inputs import (
    InputPaths,
    read_attempts,
    read_blacklist,
    read_history,
)
from reachline.storage import exports
from reachline.storage.versions import VersionedFolder
from tests.samples import DIRECT, INDIRECT, NO_CONTACT, WORKED_EXAMPLE
from tests.support import (
    Stopped,
    read_part_bytes,
    stop,
    collect_sorted_tuples,
    make_workbook,
    write_folder,
)

LIST_HEADER = b'\xef\xbb\xbf"DNI";"Telefono_1";"Telefono_2";"Telefono_3"\n'
WORKED_EXAMPLE_LIST = LIST_HEADER + (
    b'"00000000";"987000009";"";""\n'
    b'"01234567";"987000002";"987000001";"987000004"\n'
    b'"41000002";"14000000";"54000007";"987000005"\n'
)


@pytest.fixture
def data(spark, tmp_path):
    return DataFolder(spark, write_folder(tmp_path / "data", **WORKED_EXAMPLE))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_csv_records(folder: str) -> list[dict]:
    parts = read_part_bytes(folder)
    assert all(part.startswith(b"\xef\xbb\xbf") for part in parts)
    return [
        record
        for part in parts
        for record in csv.DictReader(io.StringIO(part.decode("utf-8-sig")))
    ]


def test_ranking_matches_worked_example(spark, data, output):
    run = rank_contacts(spark, data.paths(), scorecard, output)

    assert run.n_rows == {"dialer_list": 3, "score_audit": 8, "discards": 1}
    assert read_part_bytes(f"{run.path}/dialer_list") == [WORKED_EXAMPLE_LIST]
    assert read_csv_records(f"{run.path}/discards") == [
        {
            "dni": "01234567",
            "phone": "987000003",
            "motivo": "Exceso de gestiones negativas reincidentes",
        }
    ]
    audit = read_csv_records(f"{run.path}/score_audit")
    rule_inputs = [
        "n_critical",
        "last_attempt_ts",
        "last_success_ts",
        "last_success_outcome",
    ]
    assert list(audit[0]) == ["dni", "phone", "score", *FEATURES, *rule_inputs]
    checked_columns = (
        "dni",
        "phone",
        "score",
        "line_age_months",
        "n_attempts",
        "n_critical",
        "days_since_direct",
    )
    assert [" ".join(record[name] for name in checked_columns) for record in audit] == [
        "00000000 987000009 0.5 300 0 0 0",
        "01234567 987000002 100.125 300 1 0 -1",
        "01234567 987000001 50.875 12 2 0 8",
        "01234567 987000004 0.75 2 0 0 0",
        "01234567 14000000 0.5 300 2 2 9999",
        "41000002 14000000 0.5 300 1 1 9999",
        "41000002 54000007 0.0 300 0 0 0",
        "41000002 987000005 0.0 300 2 0 9999",
    ]
    assert audit[1]["last_success_ts"] == "2026-03-10 09:00:00"


def test_ranking_reads_workbooks_and_csv_history(spark, tmp_path, output):
    for table, header in {
        "line_status": "Activo",
        "activations": "FECHA_ACT",
        "blacklist": "Motivo",
    }.items():
        (tmp_path / f"{table}.xlsx").write_bytes(
            make_workbook([["DNI", "Telefono", header], *WORKED_EXAMPLE[table]])
        )
    with open(
        tmp_path / "history.csv", "w", encoding="utf-8-sig", newline=""
    ) as history_file:
        csv.writer(history_file).writerows(
            [ATTEMPT_HEADERS, *(row[1:] for row in WORKED_EXAMPLE["attempts"])]
        )
    names = ("line_status.xlsx", "activations.xlsx", "blacklist.xlsx", "history.csv")

    run = rank_contacts(
        spark, InputPaths(*(str(tmp_path / name) for name in names)), scorecard, output
    )

    assert read_part_bytes(f"{run.path}/dialer_list") == [WORKED_EXAMPLE_LIST]


def test_empty_run_replaces_output_but_interrupted_run_does_not(
    spark, data, output, tmp_path, monkeypatch
):
    first_run = rank_contacts(spark, data.paths(), scorecard, output)
    empty_inputs = DataFolder(spark, write_folder(tmp_path / "empty")).paths()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(exports, "write_discards", stop)
        rank_contacts(spark, empty_inputs, scorecard, output)
    assert VersionedFolder(spark, output).current().path == first_run.path

    rank_contacts(spark, empty_inputs, scorecard, output)

    current_path = VersionedFolder(spark, output).current().path
    assert read_part_bytes(f"{current_path}/dialer_list") == [LIST_HEADER]
    assert read_part_bytes(f"{current_path}/discards") == [
        b"\xef\xbb\xbfdni,phone,motivo\n"
    ]
    assert read_csv_records(f"{current_path}/score_audit") == []


@pytest.mark.parametrize("name", ["line_status", "activations", "blacklist"])
def test_ranking_raises_on_missing_sheet(spark, data, output, name):
    with pytest.raises(MissingInputError):
        rank_contacts(
            spark,
            replace(data.paths(), **{name: data.path("absent")}),
            scorecard,
            output,
        )


@pytest.mark.parametrize(
    "location", ["calls", "calls/", "calls/day=*", "calls/*/*.csv"]
)
def test_read_attempts_supports_partitioned_folders_and_globs(
    spark, tmp_path, location
):
    for day in (1, 2):
        (tmp_path / "calls" / f"day={day}").mkdir(parents=True)
        (tmp_path / "calls" / f"day={day}" / "attempts.csv").write_text(
            f"DNI,Telefono\n{day},987654321\n"
        )
    assert collect_sorted_tuples(
        read_attempts(spark, f"{tmp_path}/{location}"), "dni"
    ) == [("1",), ("2",)]


@pytest.mark.parametrize("location", ["", "*.csv", "absent"])
def test_read_attempts_raises_when_no_files_match(spark, tmp_path, location):
    with pytest.raises(MissingInputError):
        read_attempts(spark, f"{tmp_path}/{location}")


def test_rejects_input_without_phone_column(spark, data, output, tmp_path):
    (tmp_path / "history.csv").write_text("DNI,resultado\n1,SMS\n")
    with pytest.raises(InvalidInputError, match="telefono"):
        rank_contacts(
            spark,
            replace(data.paths(), history=str(tmp_path / "history.csv")),
            scorecard,
            output,
        )


def test_history_without_outcome_column_falls_back_to_detail(
    spark, data, output, tmp_path
):
    (tmp_path / "history.csv").write_text(
        f"Telefono,Resultado_Gestion,DNI\n987000005,{DIRECT},41000002\n"
    )
    run = rank_contacts(
        spark,
        replace(data.paths(), history=str(tmp_path / "history.csv")),
        scorecard,
        output,
    )
    assert collect_sorted_tuples(
        run.scored.filter("n_attempts > 0"), "score", "days_since_direct"
    ) == [(100.125, 9999)]


def test_ranking_supports_custom_rules_and_scorer(data):
    rules = replace(
        DEFAULT_RULES,
        dialer_slots=2,
        failure_threshold=1,
        cold_start_recency=9999,
        indirect_bonus=200,
    )

    def score_by_days_since_direct(df):
        return df.selectExpr(
            "*", "greatest(days_since_direct, 0) / 9999 AS probability"
        )

    scored_df = ranking.score_portfolio(
        data.portfolio(), score_by_days_since_direct, rules
    )
    assert (
        collect_sorted_tuples(scored_df.filter("n_attempts = 0"), "probability")
        == [(1.0,)] * 3
    )
    assert collect_sorted_tuples(ranking.dialer_list(scored_df, rules)) == [
        (0, "987000009", ""),
        (1234567, "987000001", "987000002"),
        (41000002, "54000007", "987000005"),
    ]


def test_rule_state_handles_tied_and_null_success_timestamps(spark, tmp_path):
    noon = "2026-03-01 12:00"
    failures = [("FAILED", None, NO_CONTACT)] * 3
    histories = {
        "tie": [("", noon, INDIRECT), ("", noon, DIRECT)],
        "undated tie": [("", None, INDIRECT), ("", None, DIRECT), *failures],
        "undated is older": [("", None, DIRECT), ("", noon, INDIRECT), *failures],
    }
    attempts = [("1", phone, *row) for phone, rows in histories.items() for row in rows]
    data = DataFolder(
        spark,
        write_folder(tmp_path, attempts=[(i, *row) for i, row in enumerate(attempts)]),
    )
    state_df = totals.with_rule_state(totals.compute_pair_totals(data.attempts()))
    assert collect_sorted_tuples(state_df, "phone", "bonus", "meets_discard_rule") == [
        ("tie", 100, False),
        ("undated is older", 50, False),
        ("undated tie", 100, True),
    ]


def test_as_of_shifts_recency_without_filtering_attempts(spark, data):
    def collect_direct_contact_features(as_of) -> list[tuple]:
        features_df = totals.build_history_features(data.attempts(), as_of).filter(
            "phone = '987000002'"
        )
        return collect_sorted_tuples(features_df, "n_attempts", "days_since_direct")

    assert collect_direct_contact_features(date(2026, 3, 1)) == [(1, -10)]
    assert collect_direct_contact_features("2026-03-20 09:00") == [(1, 10)]
    today = spark.sql("SELECT current_date()").first()[0]
    assert collect_direct_contact_features("some day") == [
        (1, (today - date(2026, 3, 11)).days)
    ]


def test_dialer_list_part_files_are_standalone_csvs_and_globally_sorted(spark, output):
    customers_df = spark.range(-5, 400).selectExpr(
        "id * 300007 AS customer_id", "'9\"; \\n' AS telefono_1"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert exports.write_dialer_list(customers_df.repartition(3), output) == 405
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    parts = [
        list(csv.reader(io.StringIO(part.decode("utf-8-sig")), delimiter=";"))
        for part in read_part_bytes(output)
    ]
    assert len(parts) > 1
    assert all(part[0] == ["DNI", "Telefono_1"] for part in parts)
    assert [row for part in parts for row in part[1:]] == [
        [f"{i * 300007:08d}", '9"; \n'] for i in range(-5, 400)
    ]


def test_ivr_load_matches_worked_example(spark, data, output):
    run = run_ivr_campaign(spark, data.paths(), scorecard, output)

    assert read_part_bytes(run.path) == [
        b"IVR_KPI,987000009,documento=00000000,,9999\n"
        b"IVR_KPI,987000001,documento=01234567,,9999\n"
        b"IVR_KPI,987000004,documento=01234567,,9999\n"
        b"IVR_KPI,987000006,documento=41000002,,9999\n"
        b"IVR_KPI,54000007,documento=41000002,,9999\n"
    ]
    assert run.counts == dict(
        suppressed_phones=1,
        invalid_rows=2,
        suppressed_rows=2,
        blocked_rows=0,
        written_lines=5,
    )


def test_ivr_record_with_newline_in_phone_is_counted_once(spark, tmp_path, output):
    data = DataFolder(
        spark, write_folder(tmp_path / "odd", line_status=[("-1", "9,,9999\nX", "SI")])
    )
    run = run_ivr_campaign(spark, data.paths(), scorecard, output)
    assert collect_sorted_tuples(exports.read_ivr_load(spark, run.path)) == [
        ("-0000001",)
    ]


@pytest.mark.parametrize(
    "history", [None, "DNI,Telefono,resultado\n" + "1,14000000,FAILED\n" * 3]
)
def test_ivr_suppresses_nothing_without_detailed_results(
    spark, data, output, tmp_path, history
):
    if history:
        (tmp_path / "history.csv").write_text(history)
    run = run_ivr_campaign(
        spark,
        replace(data.paths(), history=str(tmp_path / "history.csv")),
        scorecard,
        output,
    )
    assert (run.counts["suppressed_phones"], run.counts["suppressed_rows"]) == (0, 0)


def test_snapshot_round_trips_arbitrary_text(spark, tmp_path, output):
    # Synthetic notes covering CSV edge cases.
    notes = [
        "a\rb",
        "a\r\nb",
        "\n",
        " x\t",
        "\x00",
        "#a",
        "a\\",
        '\\"',
        '"',
        '""',
        'a,"b"',
        "\\N",
        "ñ" * 50_000,
        None,
    ]
    rows = [
        (i, "007", note, note, " 2026-03-01 ", note) for i, note in enumerate(notes)
    ]
    source = DataFolder(spark, write_folder(tmp_path / "data", attempts=rows)).path(
        "attempts"
    )

    snapshot = extract.refresh_history(spark, source, output, EXTRACT_CLOCK)

    assert snapshot.n_rows == len(rows)
    assert collect_sorted_tuples(exports.read_snapshot(spark, snapshot.path)) == rows
    assert collect_sorted_tuples(read_attempts(spark, output)) == rows


def test_snapshot_is_replaced_atomically(spark, data, output, monkeypatch, caplog):
    source = data.path("attempts")
    extract.refresh_history(spark, source, output, EXTRACT_CLOCK)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            extract,
            "write_snapshot",
            lambda df, path: stop(exports.write_snapshot(df.limit(1), path)),
        )
        extract.refresh_history(spark, source, output, EXTRACT_CLOCK)
    assert read_attempts(spark, output).count() == 11

    extract.refresh_history(spark, source, output, datetime(2026, 9, 9, 9))
    assert collect_sorted_tuples(read_attempts(spark, output), "attempt_id") == [
        (2,),
        (3,),
    ]

    with caplog.at_level(logging.WARNING):
        assert (
            extract.refresh_history(spark, source, output, datetime(2030, 1, 1)).n_rows
            == 0
        )
    assert "is empty" in caplog.text
    assert read_attempts(spark, output).count() == 0


def test_extract_reads_typed_catalog_table_without_ids(spark, output):
    rows = [
        (1234567, 987654321.0, datetime(2026, 3, 8, 2, 30), "SMS"),
        (1, 1.5, datetime(2020, 1, 1), "SMS"),
    ]
    schema = "DNI int, Telefono double, Fecha_de_gestion timestamp_ntz, Resultado_Gestion string"
    create_small_df(spark, schema, rows).createOrReplaceTempView("typed_attempts")

    extract.refresh_history(spark, "table:typed_attempts", output, EXTRACT_CLOCK)

    [(attempt_id, *values)] = collect_sorted_tuples(read_attempts(spark, output))
    assert attempt_id is not None
    assert values == ["1234567", "987654321", "SMS", "2026-03-08 02:30:00", "SMS"]


@pytest.mark.parametrize(
    "names", [("a.xlsx", "b.csv"), ("b.xlsx", "a.csv"), ("a.xlsx", "later/b.CSV")]
)
def test_rejects_mixed_format_folder_but_reads_explicit_file_list(
    spark, tmp_path, names
):
    workbook_path, csv_path = (tmp_path / name for name in names)
    csv_path.parent.mkdir(exist_ok=True)
    workbook_path.write_bytes(
        make_workbook([["DNI", "Telefono", "Motivo"], [1, 987000001, "RECLAMO"]])
    )
    csv_path.write_text("DNI,Telefono,Motivo\n2,987000002,ORDEN\n")
    with pytest.raises(InvalidInputError, match="mixes files"):
        read_blacklist(spark, str(tmp_path))
    blacklist_df = read_blacklist(spark, [str(workbook_path), str(csv_path)])
    assert collect_sorted_tuples(blacklist_df) == [
        (1, "987000001", "RECLAMO"),
        (2, "987000002", "ORDEN"),
    ]


def test_read_attempts_finds_files_recursively(spark, tmp_path):
    (tmp_path / "older").mkdir()
    for dni, name in enumerate(["a.csv", "older/b.csv"]):
        (tmp_path / name).write_text(f"DNI,Telefono\n{dni},987654321\n")
    assert collect_sorted_tuples(read_attempts(spark, str(tmp_path)), "dni") == [
        ("0",),
        ("1",),
    ]


def test_read_history_rejects_workbook(spark, tmp_path):
    (tmp_path / "calls.xlsx").write_bytes(
        make_workbook([ATTEMPT_HEADERS, WORKED_EXAMPLE["attempts"][0][1:]])
    )
    with pytest.raises(InvalidInputError, match="CSV or Parquet"):
        read_history(spark, str(tmp_path / "calls.xlsx"))


@pytest.mark.parametrize("job", [rank_contacts, run_ivr_campaign])
@pytest.mark.parametrize(
    "probability",
    ["try_divide(n_direct, n_attempts)", "double('nan')", "line_active + 0.5"],
)
def test_campaign_fails_on_invalid_probability(spark, data, output, job, probability):
    with pytest.raises(Exception, match="the scorer gave the probability"):
        job(
            spark,
            data.paths(),
            lambda df: df.selectExpr("*", f"{probability} AS probability"),
            output,
        )
    assert VersionedFolder(spark, output).latest() is None


def test_campaigns_retain_only_returned_scratch_tables(spark, data, tmp_path):
    scratch_dir = Path(urlparse(get_application_folder(spark)).path)
    before = set(scratch_dir.iterdir())
    for job in (rank_contacts, run_ivr_campaign):
        job(spark, data.paths(), scorecard, str(tmp_path / job.__name__))
    assert sorted(
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - before
    ) == ["scored", "selection"]
