import math
import random
from fractions import Fraction

import pytest

from reachline.llm import line_dedup
from reachline.llm.line_dedup import remove_duplicate_lines
from tests.llm.support import (
    WORDS,
    make_documents_df,
    apply_random_edits,
    sample_words,
    with_extra_columns,
)
from tests.support import executed_plan, collect_sorted_tuples


def brute_force(rows, threshold: str) -> list[tuple]:
    seen_word_sets = []
    result = []
    min_jaccard = Fraction(threshold)
    for doc_id, text in sorted(rows):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            words = set(line.lower().split())
            overlaps = ((len(words & other), len(other)) for other in seen_word_sets)
            if not words or not any(
                n and Fraction(n, len(words) + size - n) >= min_jaccard
                for n, size in overlaps
            ):
                retained_lines.append(line)
            seen_word_sets.append(words)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def generate_similar_lines(seed: int) -> list[tuple]:
    """Generate lines of varying length near the similarity threshold. A third are variants of the same line."""
    rng = random.Random(seed)
    lines = [rng.sample(WORDS, 30)]
    for _ in range(700):
        random_line = sample_words(rng, rng.choice([1, 2, 5, 9, 20, 150, 900]))
        base_line = rng.choice([lines[0], rng.choice(lines), random_line])
        lines.append(
            apply_random_edits(rng, base_line, rng.randint(0, 1 + len(base_line) // 5))
        )
    rng.shuffle(lines)
    doc_ids = rng.sample(range(-1000, 1000), 141)
    return [
        (doc_id, "\n".join(map(" ".join, lines[5 * i : 5 * i + 5])))
        for i, doc_id in enumerate(doc_ids)
    ]


@pytest.mark.parametrize("threshold", ["0.55", "1"])
def test_dedup_matches_brute_force(spark, threshold):
    rows = generate_similar_lines(10)
    assert collect_sorted_tuples(
        remove_duplicate_lines(make_documents_df(spark, rows), float(threshold))
    ) == brute_force(rows, threshold)


def test_dedup_matches_brute_force_with_salted_hot_keys_and_no_broadcast(
    spark, tiny_slices
):
    rows = generate_similar_lines(11) + [
        (2000 + i, "a hot line of text\na hot line of text too") for i in range(60)
    ]
    assert collect_sorted_tuples(
        remove_duplicate_lines(make_documents_df(spark, rows).repartition(3))
    ) == brute_force(rows, "0.8")


@pytest.mark.parametrize("threshold", ["0.4", "0.8"])
def test_dedup_matches_brute_force_with_multi_word_keys(spark, monkeypatch, threshold):
    monkeypatch.setattr(line_dedup, "_CROWD", 2)
    rng = random.Random(12)
    rows = generate_similar_lines(12) + [
        (1000 + i, " ".join(rng.sample(WORDS[:22], rng.randint(1, 20))))
        for i in range(500)
    ]
    assert collect_sorted_tuples(
        remove_duplicate_lines(make_documents_df(spark, rows), float(threshold))
    ) == brute_force(rows, threshold)


def test_slot_sort_keys_reflect_actual_counts(spark):
    distinct_df = spark.range(64).selectExpr(
        "sequence(0, int(id)) AS slots", "1 AS count", "id AS doc_id"
    )
    [(sort_keys,)] = (
        spark.range(1)
        .select(line_dedup._build_slot_sort_keys(distinct_df, 128))
        .collect()
    )
    assert sort_keys == [
        int(3 * math.log2(max(64 - slot, 0) + 1)) << 22 | slot for slot in range(128)
    ]


def test_comparisons_scale_linearly_with_small_vocabulary(spark):
    def count_comparisons_per_line(n_lines: int) -> float:
        rng = random.Random(n_lines)
        docs_df = make_documents_df(
            spark, [(i, " ".join(rng.sample(WORDS[:60], 10))) for i in range(n_lines)]
        )
        lines_df = line_dedup._explode_lines(
            docs_df.selectExpr("*", "0 AS text_hash").repartition(8)
        )
        signatures_df = line_dedup.store(
            line_dedup._compute_signatures(lines_df, 4096, 0.8)
        )
        key_counts_df = (
            line_dedup._PrefixIndex(0.8, n_lines)
            .entries(signatures_df)
            .groupBy("key")
            .count()
        )
        return key_counts_df.selectExpr("sum(count * count)").first()[0] / n_lines

    assert count_comparisons_per_line(160_000) < 1.5 * count_comparisons_per_line(
        20_000
    )


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(100_000))
    cases = [
        (
            1,
            "a b c d\n\n \t\r\nD  c\tB a a\r\na b c d e\na b c e f\n",
            "a b c d\n\n \t\r\na b c e f\n",
            7,
            2,
        ),
        (2, "a b c d e f", "", 1, 1),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (5, "twice\nTwice", "twice", 2, 1),
        (5, "twice\nTwice", "twice", 2, 1),
        (6, "one\ntwice", "one", 2, 1),
        (6, "twice\nother", "other", 2, 1),
        (7, long_line, long_line, 1, 0),
        (8, f"é\nnew {long_line}", "é", 2, 1),
        (9, "\n".join(["x"] * 50_000), "x", 50_000, 49_999),
        (None, "a b c d", "a b c d", 1, 0),
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "found",
        "lines",
        "n_removed",
        "size",
    )
    actual = collect_sorted_tuples(
        remove_duplicate_lines(docs_df),
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        "found",
        "lines",
    )
    assert actual == [
        (doc_id, *expected, "extra", "extra") for doc_id, _, *expected in cases
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert remove_duplicate_lines(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        remove_duplicate_lines(make_documents_df(spark, []), 0)


def test_plans_avoid_python_udfs_cross_joins_and_frequency_table_copies(
    spark, monkeypatch, capsys
):
    plans, original_store = [], line_dedup.store
    monkeypatch.setattr(
        line_dedup,
        "store",
        lambda df: plans.append(executed_plan(df)) or original_store(df),
    )
    docs_df = make_documents_df(spark, [(1, "a b c d e\na b c d e f")])
    plans.append(executed_plan(remove_duplicate_lines(docs_df)))
    lines_df = line_dedup._explode_lines(
        original_store(docs_df.selectExpr("*", "0 AS text_hash"))
    )
    signatures_df = line_dedup._compute_signatures(lines_df, 4096, 0.8)
    signatures_df.collect()
    signatures_df.explain("formatted")
    plans.append(capsys.readouterr().out)
    assert "ReusedExchange" in plans[-1]
    assert [
        node
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
        if node in "".join(plans)
    ] == []
    assert "lambdafunction(coalesce(Subquery" in "".join(
        plans
    ) and "AS table" not in "".join(plans)
