import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reachline.llm.automaton import SuffixAutomaton
from reachline.llm.decontamination import decontaminate, find_contamination
from reachline.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sample_words,
    collect_records,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples

ITEM = " ".join(f"é{i}" for i in range(20))
SEQUENCES = st.lists(st.integers(0, 2), max_size=9)


def make_benchmark_df(spark, rows):
    return create_small_df(spark, "item_id bigint, text string", rows)


def extract_ngrams(words, n: int) -> set[tuple]:
    return {tuple(words[start : start + n]) for start in range(len(words) - n + 1)}


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES, st.integers(1, 4))
def test_automaton_finds_longest_matches_and_windows(items, text, window_size):
    automaton = SuffixAutomaton(items, window_size)
    for end, (state, length) in enumerate(automaton.longest_matches(text), 1):
        suffixes = [tuple(text[start:end]) for start in range(end)]
        matches = {
            (i, len(suffix))
            for i, item in enumerate(items)
            for suffix in suffixes
            if suffix in extract_ngrams(item, len(suffix))
        }
        assert length == max((size for _, size in matches), default=0)
        windows = map(automaton.windows.get, automaton.windows_ending(state, length))
        expected = {
            (i, size) for i, size in matches if size == min(window_size, len(items[i]))
        }
        assert {
            (i, size) for size, item_indices in windows for i in item_indices
        } == expected


@pytest.mark.parametrize("block_bytes", [2_000_000, 1000])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(13)
    source = sample_words(rng, 120)
    excerpts = (
        source[rng.randrange(100) :][: rng.choice([2, 5, 12, 13, 14, 40])]
        for _ in range(1000)
    )
    items = [(i % 22, " ".join(next(excerpts)).upper()) for i in range(25)] + [
        (30, None),
        (31, "?"),
        (None, "ba"),
    ]
    doc_words = [
        [*sample_words(rng, 60), *next(excerpts), "É", *next(excerpts), *next(excerpts)]
        for _ in range(60)
    ]
    rows = [
        *enumerate(map(", ".join, doc_words)),
        (60, None),
        (61, ""),
        (None, items[0][1]),
        (None, items[0][1]),
    ]

    docs_df = with_extra_columns(
        make_documents_df(spark, rows), "spans", "row", "digest"
    )
    actual = collect_records(
        find_contamination(
            docs_df, make_benchmark_df(spark, items), block_bytes=block_bytes
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        words, hit_positions, item_ids = tokenize(row["text"]), set(), set()
        for item_id, text in items[:25]:
            size = min(13, len(tokenize(text)))
            windows = extract_ngrams(tokenize(text), size)
            for start in (
                start
                for start in range(len(words))
                if tuple(words[start : start + size]) in windows
            ):
                hit_positions.update(range(start, start + size))
                item_ids.add(str(item_id))
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(item_ids),
        )
        assert (row["contaminated"], row["digest"]) == (
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
            "extra",
        )
        span_texts = (
            row["text"].encode()[span["first_byte"] : span["end_byte"]].decode()
            for span in row["spans"]
        )
        assert tokenize(" ".join(span_texts)) == [
            words[position] for position in sorted(hit_positions)
        ]


def test_drops_documents_at_five_percent_overlap_and_otherwise_removes_long_spans(
    spark,
):
    long_prefix = "ü " * 1_000_000
    cases = {
        "x " * 380 + ITEM: None,
        "x " * 381 + ITEM + ".": "x " * 381 + ".",
        f"{long_prefix}({ITEM}) a tiny item b [{ITEM}]": f"{long_prefix}() a tiny item b []",
        " ".join(ITEM.split()[:12]): " ".join(ITEM.split()[:12]),
        "A tiny item": None,
        "": "",
    }
    docs_df = with_extra_columns(
        make_documents_df(spark, [*enumerate(cases), (9, None)]), "contaminated", "cuts"
    )
    clean_df = decontaminate(
        docs_df, make_benchmark_df(spark, [(1, ITEM), (2, "tiny item")])
    )
    expected = [
        (doc_id, text) for doc_id, text in enumerate(cases.values()) if text is not None
    ] + [(9, None)]
    assert (
        clean_df.columns == docs_df.columns
        and collect_sorted_tuples(clean_df, "doc_id", "text") == expected
    )


def test_handles_empty_inputs(spark):
    result_df = find_contamination(
        make_documents_df(spark, [(1, ITEM)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(
        result_df, "n_words", "n_hit", "longest_match", "contaminated"
    ) == [(20, 0, 0, False)]
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, ITEM)])
        ).count()
        == 0
    )
