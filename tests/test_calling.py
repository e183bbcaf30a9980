"""Tests for the call queue, shared phone assignment and recovery of unidentified attempts."""

import random
from collections import Counter
from dataclasses import replace
from datetime import datetime
from itertools import accumulate

import pytest

from reachline.errors import IncompatibleModelError
from reachline.model.calibration import calibrate
from reachline.model.linear import LinearScorer, Term
from reachline.model.scorecard import scorecard
from reachline.model.store import save_scorer
from reachline.operators import assignment
from reachline.operators.call_queue import build_call_queue
from reachline.plans import calling, repair
from reachline.plans.rank import rank_contacts
from reachline.queries import ranking
from reachline.queries.folder import DataFolder
from reachline.session import create_small_df
from reachline.storage.exports import read_dialer_list
from reachline.storage.versions import VersionedFolder
from tests.samples import DIRECT, NO_CONTACT, WORKED_EXAMPLE
from tests.support import read_part_bytes, collect_sorted_tuples, write_folder

SCORED_SCHEMA = (
    "customer_id bigint, phone string, score double, last_success_ts timestamp_ntz"
)
A, B, C = "987000001", "987000002", "987000003"


def allocate_sequentially(pairs) -> list[tuple]:
    def sort_key(pair: tuple) -> tuple:
        customer, phone, score, last_success_ts = pair
        return -score, datetime.max - (last_success_ts or datetime.min), phone, customer

    pairs = sorted((pair for pair in pairs if pair[0] > 0), key=sort_key)
    customers_per_phone = Counter(pair[1] for pair in pairs)
    n_seen = Counter()
    n_assigned = Counter()
    assignments = {}
    for customer, phone, score, _ in pairs:
        n_seen[customer] += 1
        if phone not in assignments and n_assigned[customer] < 3:
            n_assigned[customer] += 1
            assignments[phone] = (
                customer,
                n_assigned[customer],
                phone,
                score,
                n_seen[customer],
                customers_per_phone[phone],
            )
    return sorted(assignments.values())


def test_phone_assignment_matches_sequential_reference_with_hot_keys_ties_and_long_chain(
    spark, tiny_slices, monkeypatch
):
    monkeypatch.setattr(assignment, "MAX_PAIRS_IN_ORDER", 250)
    rng = random.Random(6)
    success_timestamps = [None, datetime(2026, 1, 1), datetime(2026, 2, 1)]
    keys = {
        tuple(rng.choice([7, rng.randrange(-1, n_values)]) for n_values in (60, 150))
        for _ in range(900)
    }
    pairs = [
        (customer, f"p{phone}", rng.randrange(3) / 2, rng.choice(success_timestamps))
        for customer, phone in keys
    ]
    for i in range(100, 400):
        phone_scores = {
            f"a{i}": 9.0,
            f"b{i}": 9.0,
            f"c{i}": 8 - i / 100,
            f"c{i + 1}": 7.995 - i / 100,
        }
        pairs += [(i, phone, score, None) for phone, score in phone_scores.items()]
    assert collect_sorted_tuples(
        assignment.assign_phones(create_small_df(spark, SCORED_SCHEMA, pairs))
    ) == allocate_sequentially(pairs)


@pytest.mark.parametrize(
    "statuses", [[("1", A, "NO"), ("2", A, "SI"), ("3", A, "SI"), ("3", B, "NO")], []]
)
def test_phone_assignment_writes_dialer_list_and_unassigned_customers(
    spark, tmp_path, statuses
):
    paths = DataFolder(spark, write_folder(tmp_path, line_status=statuses)).paths()
    plan = calling.assign_shared_phones(
        spark, paths, scorecard, str(tmp_path / "shared")
    )
    expected = [("00000002", A, "", ""), ("00000003", B, "", "")]
    assert (
        collect_sorted_tuples(read_dialer_list(spark, f"{plan.path}/dialer_list"))
        == expected[: len(statuses)]
    )
    assert read_part_bytes(f"{plan.path}/stranded") == [
        b"\xef\xbb\xbfdni\n" + b"00000001\n" * bool(statuses)
    ]


def test_call_queue_matches_reference_forecast(spark, tiny_slices):
    rng = random.Random(9)
    probs_by_customer = {
        customer: rng.choices([0.0, 0.125, 0.5, 1.0], k=rng.randint(1, 3))
        for customer in range(300)
    }
    forecasts = []
    for customer, probs in probs_by_customer.items():
        no_contact_probs = list(
            accumulate(probs, lambda acc, p: acc * (1 - p), initial=1.0)
        )
        forecasts.append(
            (customer, sum(no_contact_probs[:-1]), 1 - no_contact_probs[-1])
        )
    customers, calls, contacts = zip(
        *sorted(forecasts, key=lambda row: (-row[2] / row[1], row[0]))
    )
    rows = [
        (customer, slot, A, p)
        for customer, probs in probs_by_customer.items()
        for slot, p in enumerate(probs, 1)
    ]
    queue_df = build_call_queue(
        create_small_df(
            spark, "customer_id bigint, slot int, phone string, chance double", rows
        )
    )
    actual = collect_sorted_tuples(
        queue_df,
        "queue_position",
        "customer_id",
        "cumulative_calls",
        "cumulative_contacts",
    )
    assert actual == list(
        zip(range(1, 301), customers, accumulate(calls), accumulate(contacts))
    )


def test_call_queue_reorders_dialer_list_and_requires_calibrated_model(spark, tmp_path):
    paths = DataFolder(spark, write_folder(tmp_path, **WORKED_EXAMPLE)).paths()
    model_path = str(tmp_path / "model")
    base_scorer = LinearScorer(0.0, (Term("n_direct", 0.0, 1.0, 1.0),))
    with VersionedFolder(spark, model_path).publish() as version:
        save_scorer(base_scorer, version)
    with pytest.raises(IncompatibleModelError, match="calibrate"):
        calling.plan_call_queue(spark, paths, model_path, str(tmp_path / "queue"))
    holdout_df = create_small_df(
        spark, "probability double, label int", [(0.5, 0), (0.7, 0), (0.7, 1)]
    )
    with VersionedFolder(spark, model_path).publish() as version:
        save_scorer(calibrate(base_scorer, holdout_df), version)

    plan = calling.plan_call_queue(spark, paths, model_path, str(tmp_path / "queue"))

    [queue_csv] = read_part_bytes(f"{plan.path}/queue")
    [dialer_csv] = read_part_bytes(
        rank_contacts(spark, paths, base_scorer, str(tmp_path / "ranking")).path
        + "/dialer_list"
    )
    assert (
        sorted(queue_csv.splitlines()) == sorted(dialer_csv.splitlines())
        and queue_csv != dialer_csv
    )
    ordered_customers = [
        customer
        for _, customer in collect_sorted_tuples(
            plan.rows, "queue_position", "customer_id"
        )
    ]
    assert [int(line[1:9]) for line in queue_csv.splitlines()[1:]] == ordered_customers
    [totals] = collect_sorted_tuples(
        plan.rows, "count(*)", "max(cumulative_calls)", "max(cumulative_contacts)"
    )
    assert totals == tuple(plan.totals.values())


def test_ranking_includes_recovered_attempts_and_recovery_is_idempotent(
    spark, tmp_path
):
    attempts = [
        (1, "S/N", A, "", "2026-03-01", DIRECT),
        (2, "-1", B, "", "2026-03-01", DIRECT),
        (3, None, C, "", None, NO_CONTACT),
        (4, "2", B, "", None, NO_CONTACT),
    ]
    tables = {
        "attempts": attempts,
        "line_status": [("1", A, "NO"), ("1", B, "SI")],
        "blacklist": [("5", C, "ORDEN")],
    }
    paths = DataFolder(spark, write_folder(tmp_path, **tables)).paths()
    output_path = str(tmp_path / "repaired")

    first_run = repair.recover_unidentified_attempts(spark, paths, output_path)

    assert first_run.n_rows == {
        "given": 1,
        "recovered": 1,
        "ambiguous": 1,
        "no_holder": 1,
    }
    unidentified_csv = b"".join(
        read_part_bytes(f"{first_run.path}/unidentified")
    ).decode()
    assert (
        f"2,-1,{B}," in unidentified_csv
        and "no_holder" in unidentified_csv
        and A not in unidentified_csv
    )
    ranking_run = rank_contacts(
        spark, replace(paths, history=output_path), scorecard, str(tmp_path / "ranking")
    )
    assert collect_sorted_tuples(
        ranking_run.scored.filter("customer_id = 1 AND score > 100"), "phone"
    ) == [(A,)]
    second_run = repair.recover_unidentified_attempts(
        spark, replace(paths, history=output_path), output_path
    )
    assert collect_sorted_tuples(
        second_run.attempts, "attempt_id", "dni"
    ) == collect_sorted_tuples(first_run.attempts, "attempt_id", "dni")
