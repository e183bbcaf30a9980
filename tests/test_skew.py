"""Skew handling spreads hot keys across partitions without changing the results."""

import random
from collections import Counter

import pytest

from reachline.operators import running
from reachline.operators.joins import (
    full_join,
    find_hot_keys,
    join_on,
    lookup_join,
    many_to_many_join,
    get_max_slices,
)
from reachline.session import create_small_df
from tests.support import assert_same_rows, executed_plan, collect_sorted_tuples


@pytest.fixture(scope="module")
def events():
    """Generate skewed rows: about half have the key ``hot``, and about half of those share one timestamp."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + list("abcdef")
    return [
        (
            rng.choice(keys),
            rng.choice([5, 5, None, rng.randrange(99)]),
            i,
            rng.choice([None, i % 17 - 8]),
        )
        for i in range(3000)
    ]


@pytest.fixture
def table(spark, events):
    return create_small_df(
        spark, "key string, time int, id int, value int", events
    ).repartition(5)


def compute_prior_totals(events, group_by_key: bool) -> list[tuple]:
    values_by_key, expected = {}, []
    for key, _, row_id, value in sorted(
        events, key=lambda row: (row[1] is not None, row[1], row[2])
    ):
        prior_values = values_by_key.setdefault(key if group_by_key else None, [])
        expected.append(
            (
                row_id,
                sum(prior_values),
                max(prior_values, default=None),
                min(prior_values, default=None),
            )
        )
        prior_values.extend([] if value is None else [value])
    return sorted(expected)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("sliced", [True, False])
def test_prior_aggregates_match_reference_implementation(
    request, table, events, keys, sliced
):
    if sliced:
        request.getfixturevalue("tiny_slices")
    result_df = running.with_prior_aggregates(
        table, keys, ["time", "id"], {"s": "value"}, {"hi": "value"}, {"lo": "value"}
    )
    assert result_df.columns == [*table.columns, "s", "hi", "lo"]
    assert ("_slice" in executed_plan(result_df)) == sliced
    assert collect_sorted_tuples(
        result_df, "id", "s", "hi", "lo"
    ) == compute_prior_totals(events, bool(keys))


def test_slices_are_balanced_despite_tied_timestamps(table, tiny_slices):
    boundaries = running._sample_slice_boundaries(table, 3000, ["key"], ["time", "id"])
    sizes_df = (
        running._with_slice_id(table, boundaries, ["key"], ["time", "id"])
        .groupBy("key", "_slice")
        .count()
    )
    assert max(
        size for (size,) in collect_sorted_tuples(sizes_df, "count")
    ) < 2 * 3000 / get_max_slices(table.sparkSession)


def test_row_numbers_are_correct_with_hundreds_of_slices(spark, tiny_slices):
    spark.conf.set("spark.sql.shuffle.partitions", "4000")
    try:
        numbered_df = running.with_row_number(
            spark.range(0, 12_000, 1, 2), [], ["-id"], "n"
        )
        assert numbered_df.filter("n = 12000 - id").count() == 12_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.fixture
def lookup(spark):
    return create_small_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("z", 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(table, lookup, tiny_slices, how):
    salted_df = lookup_join(table, lookup, on=["key"], how=how)
    assert "_salt" in executed_plan(salted_df)
    assert_same_rows(salted_df, join_on(table, lookup, ["key"], how))


def test_hot_key_is_spread_across_partitions_and_shuffled_once_for_two_lookups(
    spark, table, lookup, tiny_slices
):
    joined_df = lookup_join(
        table, lookup, lookup.toDF("key", "other"), on=["key"], how="left"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df, "spark_partition_id()")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < partition_sizes.total() / 3
    assert executed_plan(joined_df).count("Exchange hashpartitioning") == 3


def test_small_lookup_is_broadcast_without_salting(table, lookup):
    plan = executed_plan(lookup_join(table, lookup, on=["key"], how="left"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_small_groups_are_not_salted(table):
    assert find_hot_keys(table, ["key"]) is None


def test_hot_key_count_is_capped(spark, tiny_slices):
    many_hot_keys_df = spark.range(10_000).selectExpr("id % 100 AS key")
    assert find_hot_keys(many_hot_keys_df, ["key"]).count() == get_max_slices(spark)


def test_top_n_applies_group_limit_before_shuffle(table):
    plan = executed_plan(running.top_n_per_group(table, ["key"], ["id"], 3, "place"))
    pre_shuffle_plan = plan.split("Exchange hashpartitioning")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_slices_and_salts_are_deterministic_after_shuffle_file_loss(
    spark, table, lookup, tiny_slices
):
    numbered_df = running.with_row_number(table, ["key"], ["time", "id"], "n")
    joined_df = lookup_join(numbered_df, lookup, on=["key"], how="left").selectExpr(
        "*", "spark_partition_id()"
    )
    expected = collect_sorted_tuples(joined_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_tuples(joined_df) == expected


def test_many_to_many_join_salts_keys_skewed_in_either_input_or_in_output(
    spark, tiny_slices
):
    def make_df(column: str, counts: dict):
        return create_small_df(
            spark,
            f"key string, {column} int",
            [(key, n) for key in counts for n in range(counts[key])],
        )

    left_df = make_df("a", {"left": 90, "right": 1, None: 10, "cold": 2, "alone": 99})
    right_df = make_df("b", {"left": 1, "right": 90, None: 10, "cold": 2})
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        join_on(left_df, right_df, ["key"])
    )
    assert "_salt" in executed_plan(joined_df)


def test_full_join_salts_hot_keys_and_keeps_unmatched_rows(spark, tiny_slices):
    left_keys = ["both"] * 300 + ["left"] * 300 + [None] * 2 + ["a", "b"]
    right_keys = ["both"] * 2 + ["right"] * 300 + [None] * 300 + ["b", "c"]
    left_df = create_small_df(spark, "x int, key string", enumerate(left_keys))
    right_df = create_small_df(spark, "y int, key string", enumerate(right_keys))
    salted_df = full_join(left_df, right_df, ["key"])
    unsalted_df = join_on(left_df, right_df, ["key"], "full")
    assert "_salt" in executed_plan(salted_df)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(salted_df, unsalted_df)


def test_salting_supports_map_columns_and_special_characters_in_names(
    spark, tiny_slices
):
    df = spark.range(200).selectExpr(
        "id % 2 AS key", "map('id', id) AS headers", "array(map(id, id)) AS `a.b c`"
    )
    lookup_df = spark.range(2).selectExpr("id AS key", "-id AS value")
    for joined_df in (
        lookup_join(df, lookup_df, on=["key"], how="inner"),
        many_to_many_join(df, lookup_df, ["key"]),
    ):
        assert collect_sorted_tuples(joined_df, "headers.id", "value") == [
            (i, -(i % 2)) for i in range(200)
        ]
