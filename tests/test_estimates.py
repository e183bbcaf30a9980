"""Tests comparing sketches, the fitted beta prior and connected components with exact or brute-force results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from reachline.operators import links, sketches, smoothing
from reachline.session import create_small_df
from tests.samples import generate_dirty_tables
from tests.support import run_reference_sql, collect_sorted_tuples, write_folder


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, data_root, tmp_path_factory):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_folder(tmp_path_factory.mktemp("odd"), **generate_dirty_tables())


def load_valid_dated_attempts(folder):
    attempts = run_reference_sql("flagged_attempts", folder).to_pandas()
    return attempts[attempts.is_valid & attempts.attempt_ts.notna()]


def compute_expected_reach(attempts) -> tuple:
    reach_columns = (
        attempts.customer_id,
        attempts.phone,
        attempts.customer_id[attempts.is_direct],
    )
    return len(attempts), *(
        pytest.approx(values.nunique(), rel=0.05, abs=2) for values in reach_columns
    )


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    attempts_df = spark.range(100_000).selectExpr(
        "id DIV 2 AS customer_id",
        "string(900000000 + id) AS phone",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(id % 28) AS attempt_ts",
        "'' AS detail",
        "if(id < 60000, 'CONTACTO DIRECTO', '') AS outcome",
    )

    def estimate_reach(df) -> list[tuple]:
        return collect_sorted_tuples(
            sketches.reach_by_month(sketches.daily_reach_sketches(df)).drop(
                "period", "n_attempts"
            )
        )

    assert (
        estimate_reach(attempts_df)
        == [pytest.approx((50_000, 100_000, 30_000), rel=0.05)] * 2
    )
    assert estimate_reach(
        attempts_df.union(attempts_df).repartition(7)
    ) == estimate_reach(attempts_df)


def assert_heavy_hitters(result_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {
        phone: estimate
        for phone, estimate, n_total in collect_sorted_tuples(result_df)
        if n_total == total
    }
    assert {
        phone for phone, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for phone, estimate in estimates.items():
        assert exact_counts[phone] >= 0.0005 * total
        assert abs(estimate - exact_counts[phone]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    phone_expr = """CASE
        WHEN id < 401 THEN -1
        WHEN id % 3 = 0 THEN -2
        WHEN id % 1000 < 50 THEN -3 - id % 1000 DIV 2
        ELSE id END"""
    attempts_df = spark.range(0, n_rows, 1, 20).selectExpr(
        f"string({phone_expr}) AS phone"
    )
    assert_heavy_hitters(
        sketches.most_dialled_phones(attempts_df),
        Counter(attempts_df.toArrow()["phone"].to_pylist()),
    )


def test_recovers_known_beta_prior_despite_high_volume_outlier(spark):
    rng = np.random.default_rng(5)
    n_attempts = rng.integers(1, 60, 20_000)
    n_direct = rng.binomial(n_attempts, rng.beta(2, 11, len(n_attempts)))
    rows = [*zip(n_attempts.tolist(), n_direct.tolist()), (10**11, 10**10)]
    prior = smoothing.fit_beta_prior(
        create_small_df(spark, "n_attempts bigint, n_direct bigint", rows)
    )
    assert prior == pytest.approx((2, 11), rel=0.05)


@pytest.mark.parametrize(
    "rows", [[(3, 0), (5, 0)], [(3, 3)], [(1, 0), (1, 1)], [(10, 5)] * 4]
)
def test_smoothed_rates_stay_in_unit_interval_for_degenerate_inputs(spark, rows):
    rates_df = smoothing.with_smoothed_rate(
        create_small_df(spark, "n_attempts bigint, n_direct bigint", rows)
    )
    assert all(
        0 <= rate <= 1 for (rate,) in collect_sorted_tuples(rates_df, "smoothed_rate")
    )


def find_connected_components(edges) -> list[tuple]:
    neighbours = defaultdict(set)
    for customer, phone in edges:
        neighbours[customer].add(phone)
        neighbours[phone].add(customer)
    components = {}
    for start in sorted({customer for customer, _ in edges}):
        if start not in components:
            visited, frontier = set(), {start}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            customers = [node for node in visited if isinstance(node, int)]
            components |= dict.fromkeys(
                customers, (start, len(customers), len(visited) - len(customers))
            )
    return sorted((customer, *component) for customer, component in components.items())


def test_linked_groups_contract_long_chain_and_hub_over_multiple_iterations(
    spark, tiny_slices
):
    rng = random.Random(6)
    chain_edges = [
        (customer, f"chain {customer + step}")
        for customer in range(300)
        for step in (0, 1)
    ]
    hub_edges = [(customer, "hub") for customer in range(1000, 1500)]
    random_edges = [
        (rng.randrange(1400, 2500), f"other {rng.randrange(900)}") for _ in range(900)
    ]
    edges = list({*chain_edges, *hub_edges, *random_edges})
    result_df = links.find_linked_groups(
        create_small_df(spark, "customer_id bigint, phone string", edges)
    )
    assert collect_sorted_tuples(result_df) == find_connected_components(edges)
