"""Language identification by word-first backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary word gets the mean
score of its longest known character n-grams, backing off to unigrams. The language with the highest total is predicted.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from reachline.errors import InvalidInputError
from reachline.functions.sql import exprs, literal
from reachline.llm.frames import hash_fraction, map_texts, store
from reachline.llm.words import (
    sizes_to_offsets,
    extend,
    split_unicode_words,
    to_list_array,
    sizes_to_group_positions,
    split_words,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER_PATTERN = r"\pL"


class LanguageModel(NamedTuple):
    """A sparse language identification model. ``keys`` holds the sorted hashes of all known words and n-grams.

    Each language's table stores only its observed features, as indices into ``keys`` with their gains (log frequency
    minus that of an unseen feature). Model size therefore scales with observed features, not languages times keys.
    """

    languages: list[str]
    max_ngram: int
    keys: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]


def fit_language_model(
    labelled: DataFrame,
    max_documents: int = 10_000,
    max_ngram: int = 5,
    min_share: float = 0.0,
    max_entries: int = 100_000_000,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts in rows of ``doc_id``, ``text`` and ``lang``.

    Rows whose ``lang`` is null or ``und`` are ignored, languages with no words are omitted, and empty input produces a
    model with no languages. Duplicate rows are all counted, and other columns are ignored.

    Args:
        max_documents: Languages with more rows are downsampled by hash to about this many whole texts.
        max_ngram: Maximum n-gram length. N-grams are extracted from words padded with a space on each side.
        min_share: Words and n-grams below this relative frequency are pruned; by default none are. A feature unseen
            in a language is assigned half this frequency, and at least half an occurrence in the largest language.
        max_entries: Maximum model size, at 16 bytes per entry. Larger models are rejected before being collected.
    """
    labelled = labelled.selectExpr("doc_id", "text", "string(lang) AS lang").filter(
        f"lang != '{UNDETERMINED}'"
    )
    doc_counts = dict(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise InvalidInputError(f"lang has more than {MAX_LANGUAGES} different values")
    if not doc_counts:
        return LanguageModel([], max_ngram, np.empty(0, np.int64), [])
    languages = sorted(doc_counts)
    indexed = labelled.withColumn(
        "lang", expr(f"smallint(array_position({_array_literal(languages)}, lang) - 1)")
    )
    sample = indexed.filter(
        f"{hash_fraction('doc_id')} < {_array_literal([max_documents / doc_counts[lang] for lang in languages])}[lang]"
    )

    tokens = map_texts(
        sample, "words array<string>", lambda: _tokenize_chunk
    ).selectExpr("lang", "explode(words) AS word")
    word_counts = store(tokens.groupBy("lang", "word").count()).filter(
        col("word").rlike(_LETTER_PATTERN)
    )
    key_cols = [f"keys_{n}" for n in range(max_ngram + 1)]
    hashed = map_texts(
        word_counts,
        ", ".join(f"{name} array<bigint>" for name in key_cols),
        lambda: lambda chunk: [
            to_list_array(*_hash_features(chunk, n)) for n in range(max_ngram + 1)
        ],
        "word",
    )
    features = hashed.selectExpr(
        "lang", "count", f"posexplode(array({', '.join(key_cols)})) AS (n, keys)"
    )
    by_feature = features.selectExpr("*", "explode(keys) AS key").groupBy(
        "lang", "n", "key"
    )
    gains = _compute_feature_gains(
        store(by_feature.agg(*exprs("sum(count) AS count"))), float(min_share)
    )
    if (n_entries := gains.count()) > max_entries:
        raise InvalidInputError(
            f"the model would have {n_entries} entries: lower max_documents or set min_share"
        )
    return _build_model(gains.toArrow(), languages, max_ngram)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` between 0 and 1, based only on the full ``text``.

    The score is relative to the model's languages. ``known_share`` indicates whether any of them fits: it is the
    length-weighted fraction of words, excluding numbers, that contain at least one character known to the model.

    A text that is null or has no letters gets ``und`` and 0 for both values, as does every text if the model is empty.
    Ties, such as text in an unknown script, go to the first language by name, with the score split equally. Rows are
    scored independently, so duplicates are preserved and empty input returns no rows. Existing columns with these
    three names are replaced and all others are preserved.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))
    schema = "lang_pred string, score double, known_share double"
    return map_texts(
        documents,
        schema,
        lambda: partial(_predict_chunk, LanguageModel(*broadcast_model.value)),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_known_share: float = 0.5,
) -> DataFrame:
    """Return the rows, unchanged, whose identified language meets the ``score`` and ``known_share`` thresholds."""
    predictions = identify_languages(
        documents.selectExpr("struct(*) AS row", "text"), model
    )
    is_confident = f"score >= {literal(float(min_score))} AND known_share >= {literal(float(min_known_share))}"
    return predictions.filter(
        f"lang_pred != '{UNDETERMINED}' AND {is_confident}"
    ).select("row.*")


def _tokenize_chunk(texts: pa.Array) -> tuple[pa.Array]:
    words = split_unicode_words(texts)
    return (
        pa.ListArray.from_arrays(
            words.bounds.astype(np.int32), words.strings().cast(pa.string())
        ),
    )


def _array_literal(values: list) -> str:
    return f"array({', '.join(map(literal, values))})"


def _hash_features(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-gram hashes (whole-word hashes if ``n`` is 0) and each word's offsets into them."""
    if n == 0:
        return split_words(words).hashes().view(np.int64), np.arange(len(words) + 1)
    pad = " " * (n > 1)
    code_points = np.frombuffer(
        f"{pad}{(pad * 2).join(words.to_pylist())}{pad}".encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(pad)
    n_ngrams = np.maximum(lengths - n + 1, 0)
    word_ids, positions = sizes_to_group_positions(n_ngrams)
    starts = sizes_to_offsets(lengths)[word_ids] + positions
    hashes = np.full(len(word_ids), n, np.uint64)
    for offset in range(n):
        hashes = extend(hashes, code_points[starts + offset])
    return hashes.view(np.int64), sizes_to_offsets(n_ngrams)


def _compute_feature_gains(counts: DataFrame, min_share: float) -> DataFrame:
    unseen_share = f"greatest({literal(min_share)}, 1 / max(total) OVER (PARTITION BY n)) / 2 AS unseen_share"
    totals = store(
        counts.groupBy("lang", "n")
        .agg(*exprs("sum(count) AS total"))
        .selectExpr("*", unseen_share)
    )
    frequent_features = counts.join(broadcast(totals), ["lang", "n"]).filter(
        f"count / total >= {literal(min_share)}"
    )
    return frequent_features.selectExpr(
        "lang", "key", "float(ln(count / total / unseen_share)) AS gain"
    )


def _build_model(
    entries: pa.Table, languages: list[str], max_ngram: int
) -> LanguageModel:
    keys = np.unique(entries["key"].to_numpy())
    lang_ids = np.unique(entries["lang"].to_numpy())
    tables = []
    for lang_id in lang_ids:
        features = entries.filter(pc.equal(entries["lang"], lang_id)).sort_by("key")
        tables.append(
            (
                np.searchsorted(keys, features["key"].to_numpy()).astype(np.int32),
                features["gain"].to_numpy(),
            )
        )
    return LanguageModel(
        [languages[lang_id] for lang_id in lang_ids], max_ngram, keys, tables
    )


def _predict_chunk(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Predict languages for a chunk by scoring each distinct word once per language and summing the scores by text."""
    if not model.languages:
        return (
            np.full(len(texts), UNDETERMINED),
            np.zeros(len(texts)),
            np.zeros(len(texts)),
        )
    words = split_unicode_words(texts)
    encoded = words.strings().dictionary_encode()
    vocab = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    text_indices = np.repeat(np.arange(len(texts)), words.counts())

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, word_values[token_ids], len(texts))

    word_ids, feature_ids = _lookup_known_features(model, vocab)
    unique_features, inverse = np.unique(
        feature_ids.astype(np.int32), return_inverse=True
    )
    n_known = np.bincount(word_ids, minlength=len(vocab))
    totals = np.empty((len(model.languages), len(texts)))
    for lang_id, (lang_features, gains) in enumerate(model.tables):
        positions, is_seen = _search_sorted(lang_features, unique_features)
        gain_sums = np.bincount(
            word_ids, (gains[positions] * is_seen)[inverse], len(vocab)
        )
        totals[lang_id] = sum_by_text(gain_sums / np.maximum(n_known, 1))

    lengths = pc.utf8_length(vocab).to_numpy() * _has_letter(vocab)
    known_share = sum_by_text(lengths * (n_known > 0)) / np.maximum(
        sum_by_text(lengths), 1
    )
    # Words in a text are far from independent, so scale the logits down by the square root of the word count.
    logits = (totals - totals.max(axis=0)) / np.sqrt(np.maximum(words.counts(), 1))
    has_letter = _has_letter(texts)
    best_lang = np.array(model.languages, object)[totals.argmax(axis=0)]
    return (
        np.where(has_letter, best_lang, UNDETERMINED),
        has_letter / np.exp(logits).sum(axis=0),
        known_share,
    )


def _lookup_known_features(
    model: LanguageModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices into ``words`` and ``model.keys``. Unknown words back off to the longest known n-grams."""
    unmatched, matches = np.arange(len(words)), []
    for n in (0, *range(model.max_ngram, 0, -1)):
        keys, offsets = _hash_features(words.take(unmatched), n)
        feature_ids, is_known = _search_sorted(model.keys, keys)
        word_ids = np.repeat(unmatched, np.diff(offsets))[is_known]
        matches.append((word_ids, feature_ids[is_known]))
        unmatched = unmatched[
            np.bincount(word_ids, minlength=len(words))[unmatched] == 0
        ]
    return tuple(map(np.concatenate, zip(*matches)))


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return positions, sorted_values[positions] == targets


def _has_letter(strings: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(strings, _LETTER_PATTERN).to_numpy(
        zero_copy_only=False
    )
