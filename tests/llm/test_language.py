import math
import random
from collections import Counter

import pytest

from reachline.errors import InvalidInputError
from reachline.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from reachline.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sample_words,
    collect_records,
    vocabulary,
    with_extra_columns,
)
from tests.support import stop, collect_sorted_tuples

# Synthetic languages. The first two share half of their syllables.
LANGUAGES = {
    "aa": vocabulary(2000, "ka ki ku ta ti tu ra ri".split()),
    "bb": vocabulary(2000, "ka ki ta ti lé mo né so".split()),
    "cc": vocabulary(2000, "да же ли но ру ст ов ый".split()),
}
MIN_SHARE = 1e-3


def make_labelled_df(spark, rows):
    return create_small_df(spark, "doc_id bigint, text string, lang string", rows)


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    return [
        (i, " ".join(sample_words(rng, 60, LANGUAGES[lang][:1000])), lang)
        for i, lang in enumerate([*LANGUAGES] * 30)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    edge_cases = [
        (900, None, "aa"),
        (901, "zz", None),
        (902, "zz", "und"),
        (None, "12", "dd"),
    ]
    train_df = with_extra_columns(
        make_labelled_df(spark, examples + edge_cases), "words", "count"
    )
    return fit_language_model(train_df, max_ngram=4, min_share=MIN_SHARE)


def extract_features(word: str, n: int) -> list[str]:
    padded = f" {word} "
    return (
        [
            padded[i : i + n]
            for i in range(len(padded) - n + 1)
            if padded[i : i + n] != " "
        ]
        if n
        else [word]
    )


def test_scores_match_reference_backoff_model(spark, examples, model):
    shares = {}
    for lang in LANGUAGES:
        words = " ".join(text for _, text, label in examples if label == lang).split()
        for n in range(5):
            counts = Counter(
                feature for word in words for feature in extract_features(word, n)
            )
            total = counts.total()
            shares[lang, n] = {
                feature: count / total
                for feature, count in counts.items()
                if count / total >= MIN_SHARE
            }

    def score_word(word: str, lang: str) -> float:
        for n in (0, 4, 3, 2, 1):
            if known := [
                feature
                for feature in extract_features(word, n)
                if any(feature in shares[other, n] for other in LANGUAGES)
            ]:
                return sum(
                    math.log(shares[lang, n].get(feature, MIN_SHARE / 2))
                    for feature in known
                ) / len(known)
        return 0

    rng = random.Random(8)
    word_pool = [word for words in LANGUAGES.values() for word in words[::40]] + [
        "xux",
        "qq",
        "7",
    ]
    texts = [
        " ".join(["ka", *rng.choices(word_pool, k=rng.randint(0, 4))])
        for _ in range(200)
    ]
    for row in collect_records(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    ):
        words = row["text"].split()
        logits = {
            lang: sum(score_word(word, lang) for word in words) / len(words) ** 0.5
            for lang in LANGUAGES
        }
        assert logits[row["lang_pred"]] == pytest.approx(max(logits.values()))
        assert row["score"] == pytest.approx(
            math.exp(max(logits.values())) / sum(map(math.exp, logits.values())), 1e-4
        )


def test_identifies_language_from_unseen_words(spark, model):
    rng = random.Random(9)
    rows = [
        (0, " ".join(rng.sample(LANGUAGES[lang][1000:], 6)).title(), lang)
        for lang in [*LANGUAGES] * 50
    ]
    assert identify_languages(make_labelled_df(spark, rows), model).filter(
        "lang_pred = lang"
    ).count() == len(rows)


def test_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?! —",
        "語",
        "да " * 1000 + "kuru " * 300_000,
        "lémo" * 100_000,
        "ДА",
        "ДА",
    ]
    docs_df = with_extra_columns(
        make_documents_df(spark, enumerate(texts)), "score", "row"
    )
    expected = [("und", 0.0)] * 3 + [
        ("aa", 0.33),
        ("aa", 1.0),
        ("bb", pytest.approx(0.8, abs=0.2)),
    ]
    expected += [("cc", pytest.approx(0.9, abs=0.1))] * 2
    actual = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "round(score, 2)"
    )
    assert [row[1:] for row in actual] == expected
    assert collect_sorted_tuples(
        filter_by_language(docs_df, model), "doc_id", "score"
    ) == [(doc_id, "extra") for doc_id in (4, 5, 6, 7)]


def test_sampling_retains_rare_languages(spark):
    train_df = make_labelled_df(
        spark,
        [*((doc_id, "ka ki", "aa") for doc_id in range(500)), (500, "да же", "cc")],
    )
    assert fit_language_model(train_df, max_documents=20).languages == ["aa", "cc"]


def test_learns_full_vocabulary_of_100_languages(spark):
    words = vocabulary(20_000)
    texts = [" ".join(words[i::100]) + " zzz" * 200_000 * (i == 0) for i in range(100)]
    model = fit_language_model(
        make_labelled_df(spark, [(i, text, f"l{i}") for i, text in enumerate(texts)])
    )
    actual = collect_sorted_tuples(
        identify_languages(make_documents_df(spark, enumerate(words)), model),
        "doc_id",
        "lang_pred",
    )
    assert actual == [(i, f"l{i % 100}") for i in range(len(words))]


def test_rejects_oversized_model_before_collecting_to_driver(
    spark, examples, monkeypatch
):
    train_df = make_labelled_df(spark, examples)
    monkeypatch.setattr(type(train_df), "toArrow", stop)
    with pytest.raises(InvalidInputError, match="entries"):
        fit_language_model(train_df, max_entries=100)


def test_handles_empty_inputs(spark, model):
    empty_model = fit_language_model(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        identify_languages(make_documents_df(spark, [(1, "ka")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_trains_on_very_long_word(spark):
    train_df = make_labelled_df(
        spark, [(1, "lémo" * 125_000, "bb"), (2, "да же", "cc")]
    )
    result_df = identify_languages(
        make_documents_df(spark, [(1, "molémolé")]), fit_language_model(train_df)
    )
    assert collect_sorted_tuples(result_df, "lang_pred") == [("bb",)]


def test_single_language_model_rejects_unknown_script(spark):
    model = fit_language_model(make_labelled_df(spark, [(1, "ka kiku tara", "aa")]))
    texts = [
        "kaki ruta",
        "да же ли",
        "ka 日本語の文章です",
        "tara kiku 語",
        "ka 2024 1999 123456",
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    shares = collect_sorted_tuples(
        identify_languages(docs_df, model), "doc_id", "round(known_share, 2)"
    )
    assert shares == list(enumerate([1.0, 0.0, 0.2, 0.89, 1.0]))
    assert collect_sorted_tuples(filter_by_language(docs_df, model), "doc_id") == [
        (0,),
        (3,),
        (4,),
    ]
