import itertools
import random
from collections import Counter

import pytest

from reachline.llm.queries import SITE_RULES
from reachline.llm.url_filter import (
    classify_urls,
    create_listed_rules,
    mine_block_rules,
)
from reachline.session import create_small_df
from tests.llm.support import collect_records, with_extra_columns
from tests.support import collect_sorted_tuples


def make_pages_df(spark, urls):
    return create_small_df(spark, "page_id bigint, url string", enumerate(urls))


def make_labelled_df(spark, rows):
    return create_small_df(spark, "url string, blocked boolean", rows)


def make_url(words) -> str:
    """Build a synthetic URL whose only tokens are the ``words`` in its path."""
    return "http://192.0.2.1/" + "/".join(words)


def index_rules_by_words(rules_df) -> dict:
    rules = collect_records(rules_df)
    word_sets = [
        frozenset(token.removeprefix("path:") for token in rule["tokens"])
        for rule in rules
    ]
    assert len(set(word_sets)) == len(word_sets)
    return {
        word_set: (rule["confidence"], rule["support"])
        for word_set, rule in zip(word_sets, rules)
    }


def test_longest_matching_listed_rule_takes_precedence(spark):
    deep_host = "a." * 50_000 + "net"
    long_path = "/" + "x/" * 100_000
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?b=/c#d",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?next=/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        (
            "x://É.org/fr/\n://example.com/de/",
            "É.org",
            "/fr/\n://example.com/de/",
            "org/fr/",
            "allow",
        ),
        (
            "https://m.example.com/de/1",
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        (
            "https://m.example.com/de/1",
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        (f"http://{deep_host}{long_path}", deep_host, long_path, "net/", "block"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_extra_columns(
        make_pages_df(spark, [case[0] for case in cases]),
        "Verdict",
        "host",
        "page",
        "tokens",
    )
    classified_df = classify_urls(pages_df, create_listed_rules(spark, SITE_RULES))
    actual = collect_sorted_tuples(
        classified_df, "page_id", "url", "host", "path", "rule", "verdict", "page"
    )
    assert actual == [(page_id, *case, "extra") for page_id, case in enumerate(cases)]


def test_block_rule_wins_ties_and_null_rules_never_match(spark):
    rules = [
        ("A.org", "/", "allow"),
        ("a.org", "/", "block"),
        (None, "/", "allow"),
        ("a.org", "/x", None),
    ]
    rules_df = create_small_df(spark, "host string, path string, verdict string", rules)
    assert collect_sorted_tuples(
        classify_urls(make_pages_df(spark, ["http://a.org/x"]), rules_df),
        "rule",
        "verdict",
    ) == [("a.org/", "block")]


def test_mined_rules_and_verdicts_match_brute_force(spark, tiny_slices):
    rng = random.Random(1)

    def make_example():
        host_words = rng.sample(["free", "casino", "news", "shop", "pills"], 2)
        path_words = rng.sample("abcd", 2)
        url = f"http://{'-'.join(host_words)}.test/{'/'.join(path_words)}/{rng.randrange(999)}"
        tokens = frozenset(
            [
                "host:test",
                *(f"host:{word}" for word in host_words),
                *(f"path:{word}" for word in path_words),
            ]
        )
        should_block = (
            {"free", "casino"} == set(host_words)
            or "pills" in host_words
            and "a" in path_words
        )
        return url, tokens, should_block != (rng.random() < 0.02)

    examples = [make_example() for _ in range(600)]
    expected = {}
    for size in range(1, 6):
        for itemset in {
            frozenset(c)
            for _, tokens, _ in examples
            for c in itertools.combinations(tokens, size)
        }:
            labels = [blocked for _, tokens, blocked in examples if itemset <= tokens]
            if sum(labels) >= max(12, 0.9 * len(labels)) and not any(
                rule < itemset for rule in expected
            ):
                expected[itemset] = pytest.approx(
                    (sum(labels) / len(labels), sum(labels) / len(examples))
                )
    rows = [(url, blocked) for url, _, blocked in examples] + [
        (None, True),
        ("http://free.test/", None),
    ]
    mined_rules_df = mine_block_rules(
        with_extra_columns(make_labelled_df(spark, rows), "host", "items"),
        min_support=0.02,
    )
    assert {
        frozenset(rule["tokens"]): (rule["confidence"], rule["support"])
        for rule in collect_records(mined_rules_df)
    } == expected
    assert frozenset(["host:free", "host:casino"]) in expected

    holdout = [make_example() for _ in range(100)]
    urls = [url for url, _, _ in holdout] + ["http://free-casino.org/fr/"]
    verdicts = [
        "block" if any(rule <= tokens for rule in expected) else "allow"
        for _, tokens, _ in holdout
    ]
    classified_df = classify_urls(
        make_pages_df(spark, urls),
        create_listed_rules(spark, SITE_RULES),
        mined_rules_df,
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == list(
        enumerate([*verdicts, "allow"])
    )


def test_repeated_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    url = "http://spam.test/" + "/".join(f"w{i}" for i in range(200))
    mined_rules_df = mine_block_rules(
        make_labelled_df(
            spark, [(url, True)] * 20 + [("http://fine.test/", False)] * 20
        ),
        max_tokens=6,
    )
    classified_df = classify_urls(
        make_pages_df(spark, [url, "http://fine.test/"]),
        create_listed_rules(spark, []),
        mined_rules_df,
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict", "confidence") == [
        (0, "block", 1.0),
        (1, "allow", None),
    ]


def test_all_tokens_of_long_urls_contribute_to_verdicts(spark):
    slug_words = [f"s{i}" for i in range(10)]
    tracking_words = [f"t{i}" for i in range(60)]
    # "free" and "chips" are blocked only as a pair, which always occurs with ten more predictive words.
    examples = [
        (["free", "chips", *slug_words], True),
        (["free"], False),
        (["chips"], False),
    ] * 20
    # "shop" is blocked only in short URLs. The tracking words always co-occur, and no subset of them forms a rule.
    examples += [
        (["shop"], True),
        (["shop", *tracking_words], False),
        (tracking_words, True),
        (tracking_words, True),
    ] * 20
    mined_rules_df = mine_block_rules(
        make_labelled_df(
            spark, [(make_url(words), blocked) for words, blocked in examples]
        )
    )
    classified_df = classify_urls(
        make_pages_df(spark, [make_url(["free", "chips"]), make_url(["shop"])]),
        create_listed_rules(spark, []),
        mined_rules_df,
    )
    assert collect_sorted_tuples(classified_df, "page_id", "verdict") == [
        (0, "block"),
        (1, "allow"),
    ]
    assert set(index_rules_by_words(mined_rules_df)) == {
        frozenset(["free", "chips"]),
        *(frozenset([word]) for word in slug_words),
    }


def test_rules_from_short_and_long_urls_match_brute_force(spark, tiny_slices):
    rng, examples, n_urls, n_blocked = random.Random(8), [], Counter(), Counter()
    for _ in range(300):
        words = sorted(rng.sample("abcdefghijklm", rng.choice([2, 4, 6, 10, 11, 12])))
        should_block = {"a", "b", "c"} <= set(words) or {"d", "e"} <= set(words)
        examples.append((words, should_block != (rng.random() < 0.05)))
    examples += [(["x", "y"], True), (["x"], False), (["y"], False)] * 10
    for words, blocked in examples:
        itemsets = [
            frozenset(c)
            for size in range(1, 13)
            for c in itertools.combinations(words, size)
        ]
        n_urls.update(itemsets)
        n_blocked.update(itemsets if blocked else [])
    expected = {}
    for itemset in sorted(n_blocked, key=len):
        count = n_blocked[itemset]
        confidence = n_blocked[itemset] / n_urls[itemset]
        if (
            count >= 10
            and confidence >= 0.9
            and not any(rule < itemset for rule in expected)
        ):
            expected[itemset] = (confidence, count / len(examples))

    mined_rules_df = mine_block_rules(
        make_labelled_df(
            spark, [(make_url(words), blocked) for words, blocked in examples]
        )
    )
    assert index_rules_by_words(mined_rules_df) == expected
    assert {frozenset("xy"), frozenset("abc")} <= set(expected)


def test_empty_tables(spark):
    mined_rules_df = mine_block_rules(make_labelled_df(spark, []))
    assert mined_rules_df.count() == 0
    assert (
        classify_urls(
            make_pages_df(spark, []), create_listed_rules(spark, []), mined_rules_df
        ).count()
        == 0
    )
