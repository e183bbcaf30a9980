import logging
import random
import re
from collections import Counter

import numpy as np
import pytest

from reachline.llm import collocations, phrase_counts
from reachline.llm.collocations import mine_collocations, get_top_collocations
from reachline.llm.phrase_counts import SamplingSettings, find_frequent_phrases
from reachline.session import create_small_df
from tests.llm.support import WORDS, sample_words, with_extra_columns
from tests.support import collect_sorted_tuples

SCHEMA = "doc_id bigint, lang string, text string"


def count_ngrams(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            ngrams = (
                words[i : i + n]
                for n in range(max_words + 1)
                for i in range(len(words) - max(n, 1) + 1)
            )
            counts.update(("und" if lang is None else lang, ngram) for ngram in ngrams)
    return counts


def brute_force(rows, min_count: int = 10, max_words: int = 3) -> list[tuple]:
    counts, result = count_ngrams(rows, max_words), []
    candidates = {
        key: a for key, a in counts.items() if len(key[1]) > 1 and a >= min_count
    }
    subsumed = {
        (lang, ngram[i:j])
        for (lang, ngram), ngram_count in candidates.items()
        for i in range(len(ngram))
        for j in range(i + 2, len(ngram) + 1)
        if j - i < len(ngram) and 100 * ngram_count >= 50 * counts[lang, ngram[i:j]]
    }
    for (lang, ngram), a in candidates.items():
        splits = [
            (counts[lang, ngram[:k]], counts[lang, ngram[k:]])
            for k in range(1, len(ngram))
        ]
        left, right = min(
            splits, key=lambda split: 1_000_000 * a * a // (split[0] * split[1])
        )
        if (lang, ngram) not in subsumed:
            result.append(
                (
                    lang,
                    " ".join(ngram),
                    a,
                    left,
                    right,
                    counts[lang, ()],
                    1_000_000 * a * a // (left * right),
                )
            )
    return sorted(result)


def generate_corpus(seed: int) -> list[tuple]:
    """Generate documents with phrase frequencies on both sides of the threshold. A third share the same text."""
    rng = random.Random(seed)
    phrases = [" ".join(rng.sample(WORDS[500:], rng.randint(2, 5))) for _ in range(60)]
    rows = []
    for doc_id in range(240):
        parts = [
            *sample_words(rng, 60),
            *sample_words(rng, 8, phrases),
            *rng.choices(".,;:!?\n\t", k=8),
        ]
        rng.shuffle(parts)
        rows.append(
            (doc_id, rng.choice(["aa", "aa", "bb", None]), " ".join(parts).title())
        )
    return rows + [(240 + i, *rows[0][1:]) for i in range(120)]


def get_logged_pass_count(caplog) -> int:
    return int(re.findall(r"after (\d+) passes", caplog.text)[-1])


@pytest.mark.parametrize(
    ("sampling", "expected_passes"),
    [
        (SamplingSettings(rate=1.0), 1),
        (SamplingSettings(rate=1e-9), 4),
        (SamplingSettings(max_filter_bytes=8), 1),
    ],
    ids=["all is sampled", "nothing is sampled", "the filter is full"],
)
def test_counts_are_exact_regardless_of_sampling(
    spark, caplog, sampling, expected_passes
):
    rows = generate_corpus(1)
    with caplog.at_level(logging.INFO, "reachline"):
        actual = collect_sorted_tuples(
            find_frequent_phrases(create_small_df(spark, SCHEMA, rows), 6, 4, sampling)
        )
    counts = count_ngrams(rows, 4).items()
    assert actual == sorted(
        (lang, " ".join(ngram), count, len(ngram))
        for (lang, ngram), count in counts
        if count >= 6
    )
    assert get_logged_pass_count(caplog) == expected_passes


def test_pass_counts_only_candidates_and_negative_border(spark):
    def build_bloom_filter(*phrases: str):
        rows = [("xx", phrase, len(phrase.split())) for phrase in phrases]
        candidates_df = create_small_df(
            spark, "lang string, phrase string, n_words int", rows
        )
        return phrase_counts._add_to_bloom_filter(
            np.zeros(4096, np.uint64), candidates_df
        )

    docs_df = create_small_df(spark, SCHEMA, [(1, "xx", "a b c d. a b c d")])
    first = build_bloom_filter("a", "b", "c", "a b")
    second = build_bloom_filter("a", "b", "c", "d", "a b", "b c")
    counts = dict(
        collect_sorted_tuples(
            phrase_counts._count_candidate_phrases(docs_df, 1, 3, first, None),
            "phrase",
            "count",
        )
    )
    assert counts == {"": 8} | dict.fromkeys(["a", "b", "c", "d", "a b", "b c"], 2)
    assert collect_sorted_tuples(
        phrase_counts._count_candidate_phrases(docs_df, 1, 3, second, first), "phrase"
    ) == [("a b c",), ("c d",)]


@pytest.mark.parametrize("max_words", [3, 4])
def test_collocations_and_ranks_match_brute_force_with_salted_hot_keys(
    spark, tiny_slices, max_words
):
    rows = generate_corpus(2)
    result_df = mine_collocations(
        create_small_df(spark, SCHEMA, rows).repartition(3), max_words=max_words
    )
    expected = brute_force(rows, max_words=max_words)
    assert collect_sorted_tuples(result_df) == expected
    ranked = [
        (lang, rank, *row[1:])
        for lang in ("aa", "bb", "und")
        for rank, row in enumerate(
            sorted(
                (r for r in expected if r[0] == lang),
                key=lambda r: (-r[6], -r[2], r[1]),
            ),
            1,
        )
        if rank <= 30
    ]
    assert collect_sorted_tuples(get_top_collocations(result_df, 30)) == ranked and len(
        ranked
    ) < len(expected)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, "und", ""),
        (3, "", " .\n"),
        (None, None, "Über\tALLES,x y\vx\fy\r" * 5),
        *[(4, "und", "Über alles; über alles")] * 5,
        (5, "two words", "a " * 11),
        (
            6,
            "xx",
            "\x00 \N{NO-BREAK SPACE}\x1f!" * 10 + "\N{GRINNING FACE} z?\uffff w?" * 10,
        ),
        (7, "long", " ".join(f"w{i % 5000}" for i in range(50_002))),
    ]
    result_df = mine_collocations(
        with_extra_columns(
            create_small_df(spark, SCHEMA, rows), "phrase", "count", "n", "a"
        )
    )
    assert collect_sorted_tuples(result_df) == brute_force(rows)
    ties = collect_sorted_tuples(
        get_top_collocations(result_df).filter("lang = 'xx'"), "rank", "phrase"
    )
    assert ties == [
        (1, "\x00 \N{NO-BREAK SPACE}\x1f"),
        (2, "\uffff w"),
        (3, "\N{GRINNING FACE} z"),
    ]


def test_scores_are_exact_when_products_exceed_int64(spark):
    a, left, right = 10**15 - 1, 10**15, 10**15 - 1
    counts_df = create_small_df(
        spark,
        "lang string, phrase string, count bigint",
        [("xx", "p", left), ("xx", "q", right)],
    )
    phrases_df = create_small_df(
        spark, "lang string, phrase string, a bigint", [("xx", "p q", a)]
    )
    assert collect_sorted_tuples(
        collocations._find_weakest_splits(phrases_df, counts_df), "score"
    ) == [(999_999,)]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert (
        get_top_collocations(mine_collocations(create_small_df(spark, SCHEMA))).count()
        == 0
    )
    with pytest.raises(ValueError, match="max_words"):
        find_frequent_phrases(create_small_df(spark, SCHEMA), max_words=1)
    with pytest.raises(ValueError, match="rate"):
        SamplingSettings(rate=0)
