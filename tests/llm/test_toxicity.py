import random
from functools import cache

import pyarrow as pa
import pytest
import zstandard

from reachline.llm.toxicity import fit_toxicity_model, score_toxicity
from reachline.llm.words import split_unicode_words
from reachline.session import create_small_df
from tests.llm.support import (
    WORDS,
    make_documents_df,
    apply_random_edits,
    sample_words,
    collect_records,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples

# Synthetic placeholders for insults and for words that appear only in non-toxic text.
INSULTS = ["grumblefork", "snarlpot", "blarg", "wretchmop", "ñoñazo"]
COURTESIES = ["kindlyso", "thankee"]


def sample_text(rng: random.Random, is_toxic: bool) -> str:
    words = sample_words(rng, rng.randint(10, 300))
    for _ in range(max(2, len(words) // 50) if is_toxic else rng.randint(0, 1)):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS if is_toxic else COURTESIES)
        )
    return " ".join(words)


def labels(spark, rows):
    return create_small_df(spark, "doc_id bigint, toxic int", rows)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(2)
    documents = [(doc_id, sample_text(rng, doc_id % 5 == 0)) for doc_id in range(500)]
    duplicates = [
        (doc_id, "blarg snarlpot and a harmless turnip")
        for doc_id in range(1000, 1200, 5)
    ]
    label_rows = [
        (doc_id, int(doc_id % 5 == 0)) for doc_id, _ in documents + duplicates
    ]
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (600, 0),
        (601, 1),
        (9999, 1),
    ]
    documents_df = make_documents_df(
        spark,
        [*documents, *duplicates, documents[0], (600, None), (601, ""), (None, "x")],
    )
    return with_extra_columns(documents_df, "toxic", "symbols"), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training)


def test_classifies_unseen_texts(spark, model):
    rng = random.Random(3)
    holdout_df = make_documents_df(
        spark, [(doc_id, sample_text(rng, doc_id % 2 == 1)) for doc_id in range(300)]
    )
    scored = collect_records(score_toxicity(holdout_df, model))
    assert sum(row["predicted"] == row["doc_id"] % 2 for row in scored) >= 297
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in scored
    )
    assert model.ordinary_dictionary and model.toxic_dictionary


def test_learns_from_comments_with_shared_long_footer(spark):
    rng = random.Random(6)
    footer = " ".join(sample_words(random.Random(7), 300))

    def make_comment(doc_id: int) -> tuple:
        words = sample_words(rng, 12) + rng.choices(INSULTS, k=2 * (doc_id % 5 == 0))
        return doc_id, f"{' '.join(rng.sample(words, len(words)))} {footer}"

    labels_df = labels(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1500)]
    )
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, map(make_comment, range(1500))), labels_df
    )
    scored = collect_sorted_tuples(
        score_toxicity(
            make_documents_df(spark, map(make_comment, range(500))), fitted_model
        ),
        "doc_id % 5 = 0",
        "predicted",
    )
    assert scored.count((True, 1)) >= 90 and scored.count((False, 1)) <= 4


def test_toxic_near_duplicates_do_not_make_neutral_words_toxic(spark):
    rng = random.Random(9)
    rare_words = [f"rare{i:x}q" for i in range(100)]
    texts = [sample_text(rng, doc_id % 5 == 0) for doc_id in range(500)]
    texts += [
        " ".join(apply_random_edits(rng, [*rare_words, "blarg", "snarlpot"], 3))
        for _ in range(60)
    ]
    labels_df = labels(
        spark,
        [
            (doc_id, int(doc_id % 5 == 0 or doc_id >= 500))
            for doc_id in range(len(texts))
        ],
    )
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, enumerate(texts)), labels_df
    )
    assert collect_sorted_tuples(
        score_toxicity(
            make_documents_df(spark, [(1, " ".join(rare_words))]), fitted_model
        ),
        "n_toxic_windows",
    ) == [(0,)]


def test_toxic_window_counts_match_zstandard_reference(spark, model):
    @cache
    def encode_word(word: str) -> bytes:
        tokenized = split_unicode_words(pa.array([word], pa.large_string()))
        return tokenized.hashes().tobytes() + (~tokenized.hashes(6)).tobytes()

    def compressed_size(window: list[str], dictionary: bytes) -> int:
        padded_dict = zstandard.ZstdCompressionDict(
            b"\1" * 16 + dictionary + b"\1" * 16, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            min_match=7,
            target_length=1,
            hash_log=18,
            window_log=18,
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=padded_dict, compression_params=params
        )
        return len(
            compressor.compress(
                bytes(32) + b"".join(map(encode_word, window)) + bytes(32)
            )
        )

    rng, expected = random.Random(8), []
    texts = [sample_text(rng, doc_id % 2 == 1) for doc_id in range(30)]
    for doc_id, words in enumerate(map(str.split, texts)):
        windows = [words[start : start + 16] for start in range(0, len(words), 16)]
        gains = [
            compressed_size(window, model.ordinary_dictionary)
            - compressed_size(window, model.toxic_dictionary)
            for window in windows
        ]
        expected.append(
            (doc_id, len(gains), sum(gain >= model.min_gain for gain in gains))
        )
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    assert (
        collect_sorted_tuples(scored_df, "doc_id", "n_windows", "n_toxic_windows")
        == expected
        and expected[1][2] > 0
    )


def test_scores_edge_case_texts(spark, model):
    benign_text = " ".join(sample_words(random.Random(4), 200_000))
    text_with_toxic_suffix = benign_text + " Blarg! and so on" * 2000
    texts = [
        None,
        "",
        "?!",
        benign_text,
        "a harmless turnip " * 3,
        text_with_toxic_suffix,
        "ÑOÑAZO, blarg",
        "ÑOÑAZO, blarg",
    ]
    scored_df = score_toxicity(
        with_extra_columns(make_documents_df(spark, enumerate(texts)), "Score", "lang"),
        model,
    )
    rows = collect_sorted_tuples(
        scored_df, "doc_id", "predicted", "score", "n_windows", "lang"
    )
    assert [row[1] for row in rows] == [0, 0, 0, 0, 0, 1, 1, 1]
    assert (
        rows[0][1:] == rows[1][1:]
        and rows[0][3] == 0
        and rows[3][3] == 12_500
        and rows[6][1:] == rows[7][1:]
    )


def test_model_is_independent_of_partitioning(training, model):
    assert fit_toxicity_model(*(df.repartition(5) for df in training)) == model


@pytest.mark.parametrize("max_documents", [4000, 400, 300])
def test_scores_are_stable_across_sample_sizes(spark, max_documents):
    # No word predicts the label, so the expected score is the overall toxic class prior of 0.1.
    rng = random.Random(5)
    documents_df = make_documents_df(
        spark, [(doc_id, " ".join(rng.sample(WORDS, 12))) for doc_id in range(4000)]
    )
    labels_df = labels(
        spark, [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(4000)]
    )
    fitted_model = fit_toxicity_model(documents_df, labels_df, max_documents)
    assert score_toxicity(
        documents_df.filter("doc_id = 1"), fitted_model
    ).first().score == pytest.approx(0.1, abs=0.03)


@pytest.mark.parametrize("marks", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, marks):
    documents_df = make_documents_df(spark, [(1, "blarg blarg")])
    fitted_model = fit_toxicity_model(documents_df, labels(spark, marks))
    assert collect_sorted_tuples(
        score_toxicity(documents_df, fitted_model), "predicted"
    ) == [(0,)]
    assert score_toxicity(make_documents_df(spark, []), fitted_model).count() == 0
