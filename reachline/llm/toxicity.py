"""Compression-based toxicity scoring: compare a passage's size under toxic and non-toxic Zstandard dictionaries.

Toxic and non-toxic text differ in only a few words. Dictionaries of each class's most *frequent* words would differ
mostly by sampling noise, so each is trained on the words that best *discriminate* its class from the other.
Before compression, each word is encoded as two 8-byte symbols, one for the word and one for its stem. This weights
all words equally and prevents substring matches between harmless words and insults.
"""

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from reachline.functions.sql import exprs
from reachline.llm.frames import hash_fraction, map_texts, store
from reachline.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    split_unicode_words,
    to_list_array,
    sizes_to_group_positions,
    shingle_hashes,
)

_STEM_BYTES = 6
_SYMBOLS_PER_WORD = 2
_MAX_GAIN = 32
_CALIBRATION_FRACTION = 0.25

# A symbol found in at least this fraction of a near-duplicate cluster is treated as part of its shared text.
_COMMON_FRACTION = 0.8
_N_MINHASHES = 8

# Minimum between-class frequency ratio and log-likelihood ratio for a symbol to count as discriminative.
_MIN_FREQUENCY_RATIO = 8
_MIN_EVIDENCE = 10

# Zstandard stores a block raw unless compression saves enough bytes. Padding ensures that the first match counts too.
_WINDOW_PADDING = bytes(32)
_DICTIONARY_PADDING = b"\x01" * 16


@dataclass(frozen=True)
class ToxicityModel:
    """Trained compression dictionaries and calibration parameters.

    A window is toxic if the toxic dictionary saves at least ``min_gain`` more bytes than the non-toxic one.
    ``weights`` are logistic regression coefficients that map the count and fraction of toxic windows to a probability.
    """

    ordinary_dictionary: bytes
    toxic_dictionary: bytes
    window_words: int
    min_gain: int
    weights: tuple[float, float, float]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    window_words: int = 16,
    dictionary_bytes: int = 32_768,
) -> ToxicityModel:
    """Fit a model on ``documents`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Thresholds are calibrated on a 25% holdout set, using dictionaries trained on the rest. The final dictionaries are
    trained on all examples. Label rows containing a null are ignored, and conflicting labels resolve to toxic. If
    either class has no examples, no window is classified as toxic; with no examples at all, no text is.

    Texts with the same words and label are deduplicated; no other examples are dropped. Content shared by
    near-duplicates or texts with the same boilerplate is counted once per cluster, and the rest is counted in full.

    Args:
        max_documents: Maximum number of labelled documents per class, sampled by a hash of their id. Calibration
            weights each example by its inverse sampling rate to preserve the class ratio.
        window_words: Number of words in each compressed window.
        dictionary_bytes: Maximum size of each dictionary in bytes.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(*exprs("max(int(toxic)) AS toxic"))
    )
    class_counts = np.array(
        doc_labels.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first()
    )
    non_toxic_sample, toxic_sample = (
        doc_labels.filter(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
        for label in (0, 1)
    )
    examples = documents.select("doc_id", "text").join(
        broadcast(non_toxic_sample.union(toxic_sample)), "doc_id"
    )
    sketches = map_texts(
        examples,
        "digest binary, marks array<bigint>, symbols array<bigint>",
        lambda: _sketch_chunk,
    )
    deduplicated = sketches.groupBy("toxic", "digest").agg(
        *exprs("min(struct(doc_id, text, marks, symbols)) AS example")
    )
    holdout_expr = f"{hash_fraction('digest')} < {_CALIBRATION_FRACTION} AS calibrates"
    examples = store(
        deduplicated.selectExpr("toxic", "digest", "example.*", holdout_expr)
    )

    counts = store(_count_symbols(examples))
    subsets = ("all", "trial")
    final_dicts, trial_dicts = (
        _train_dictionaries(
            counts.select("symbol", f"{subset}_0", f"{subset}_1"), dictionary_bytes
        )
        for subset in subsets
    )

    holdout_gains = map_texts(
        examples.filter("calibrates").select("toxic", "text"),
        "windows_by_gain array<bigint>",
        lambda: partial(
            _compute_gain_histograms, _CompressionGainScorer(*trial_dicts, window_words)
        ),
    )
    holdout_table = holdout_gains.drop("text").toArrow()
    window_counts = (
        holdout_table["windows_by_gain"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _MAX_GAIN + 1)
    )
    is_toxic = holdout_table["toxic"].to_numpy()
    class_weights = np.maximum(class_counts / max_documents, 1)
    return ToxicityModel(
        *final_dicts,
        window_words,
        *_calibrate(window_counts, is_toxic, class_weights[is_toxic]),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5), ``n_windows`` and ``n_toxic_windows``.

    Results depend only on the full ``text``. A null or empty text has no windows and gets the same score as any text
    with no toxic windows. Duplicate rows are preserved, and empty input returns no rows. Existing columns with these
    four names are replaced and all others are kept.
    """

    def score_batch(meter: _CompressionGainScorer, texts: pa.Array) -> tuple:
        window_counts = meter.windows_by_gain(texts)
        scores = _predict_probabilities(
            _build_features(window_counts, model.min_gain), np.array(model.weights)
        )
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            window_counts[:, 0],
            window_counts[:, model.min_gain],
        )

    return map_texts(
        documents,
        "score double, predicted int, n_windows bigint, n_toxic_windows bigint",
        lambda: partial(
            score_batch,
            _CompressionGainScorer(
                model.ordinary_dictionary, model.toxic_dictionary, model.window_words
            ),
        ),
    )


def _encode_symbols(words: TokenizedTexts) -> np.ndarray:
    return (
        np.column_stack([words.hashes(), ~words.hashes(_STEM_BYTES)])
        .astype("<u8")
        .ravel()
    )


def _sketch_chunk(texts: pa.Array) -> tuple[list[bytes], list[np.ndarray], pa.Array]:
    """Return each text's digest, bottom-k MinHash of word trigrams (to find near-duplicates) and distinct symbols."""
    words = split_unicode_words(texts)
    shingles, bounds = shingle_hashes(words, 3)
    shingles_by_text = np.split(shingles.view(np.int64), bounds[1:-1])
    distinct_symbols = [
        np.unique(symbols)
        for symbols in np.split(
            _encode_symbols(words), words.bounds[1:-1] * _SYMBOLS_PER_WORD
        )
    ]
    return (
        [
            hashlib.blake2b(hashes, digest_size=16).digest()
            for hashes in shingles_by_text
        ],
        [np.unique(hashes)[:_N_MINHASHES] for hashes in shingles_by_text],
        to_list_array(
            np.concatenate(distinct_symbols),
            sizes_to_offsets([len(symbols) for symbols in distinct_symbols]),
        ),
    )


def _count_symbols(examples: DataFrame) -> DataFrame:
    """Compute each symbol's document frequency per class, over ``all`` examples and the non-holdout ``trial`` split.

    A text's near-duplicate cluster (``family``) is keyed by its smallest MinHash value shared with other texts. Values
    much more frequent than the text's median are skipped, as they suggest a stock phrase. Symbols common to a cluster
    count as one document; otherwise the rare words of a heavily duplicated text would all look discriminative. All
    intermediate tables are bounded by the number of examples.
    """
    minhashes = examples.selectExpr("digest", "explode(marks) AS mark")
    by_digest = minhashes.join(
        broadcast(minhashes.groupBy("mark").count()), "mark"
    ).groupBy("digest")
    minhash_stats = by_digest.agg(
        *exprs("collect_list(struct(mark, count)) AS marks", "median(count) AS usual")
    )
    cluster_expr = f"array_min(filter(marks, one -> one.count BETWEEN 2 AND usual / {_COMMON_FRACTION}).mark) AS family"
    cluster_assignments = store(minhash_stats.selectExpr("digest", cluster_expr))
    clustered = examples.join(broadcast(cluster_assignments), "digest", "left")
    cluster_sizes = clustered.groupBy("family").agg(*exprs("count(*) AS n_members"))
    occurrences = clustered.join(broadcast(cluster_sizes), "family", "left").selectExpr(
        "*", "explode(symbols) AS symbol"
    )
    subsets = {"all": "true", "trial": "NOT calibrates"}
    count_predicates = {
        f"{name}_{label}": f"toxic = {label} AND {predicate}"
        for name, predicate in subsets.items()
        for label in (0, 1)
    }
    weight_expr = f"if(count(*) >= {_COMMON_FRACTION} * n_members, 1D / count(*), 1D)"
    weighted_count_exprs = (
        f"(count_if({predicate}) * {weight_expr})::DECIMAL(18, 6) AS {name}"
        for name, predicate in count_predicates.items()
    )
    counts_by_cluster = occurrences.groupBy("symbol", "family", "n_members").agg(
        *exprs(*weighted_count_exprs)
    )
    return counts_by_cluster.groupBy("symbol").agg(
        *exprs(*(f"double(sum({name})) AS {name}" for name in count_predicates))
    )


def _train_dictionaries(counts: DataFrame, max_bytes: int) -> list[bytes]:
    """Build each class's dictionary from its most discriminative symbols, given per-class document frequencies."""
    counts = counts.toDF("symbol", "ordinary", "toxic")
    totals = counts.selectExpr(
        "sum(ordinary) AS ordinary", "sum(toxic) AS toxic"
    ).first()
    if not all(totals):
        return [b"", b""]
    expected = {
        name: f"(ordinary + toxic) * {totals[name] / sum(totals)}D"
        for name in ("ordinary", "toxic")
    }
    log_likelihood_ratio = " + ".join(
        f"coalesce({name} * ln(try_divide({name}, {count})), 0)"
        for name, count in expected.items()
    )
    significant = counts.selectExpr("*", f"{log_likelihood_ratio} AS evidence").filter(
        f"evidence >= {_MIN_EVIDENCE}"
    )
    dictionaries = []
    for target_class, other_class in (("ordinary", "toxic"), ("toxic", "ordinary")):
        discriminative = significant.filter(
            f"{target_class} / {totals[target_class]} >= {_MIN_FREQUENCY_RATIO} * {other_class} / {totals[other_class]}"
        )
        top_symbols = discriminative.orderBy(desc("evidence"), "symbol").take(
            max_bytes // 8
        )
        dictionaries.append(
            np.array([row.symbol for row in reversed(top_symbols)], "<i8").tobytes()
        )
    return dictionaries


class _CompressionGainScorer:
    """Measures each window's gain: the bytes saved by the toxic dictionary relative to the non-toxic one."""

    def __init__(
        self, ordinary_dictionary: bytes, toxic_dictionary: bytes, window_words: int
    ):
        self.as_ordinary, self.as_toxic = map(
            self._compressor, (ordinary_dictionary, toxic_dictionary)
        )
        self.window_words = window_words

    @staticmethod
    def _compressor(symbols: bytes):
        content = _DICTIONARY_PADDING + symbols + _DICTIONARY_PADDING
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # Setting target_length disables entropy coding of literals, which would only add noise.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            min_match=7,
            target_length=1,
            hash_log=18,
            window_log=18,
        )
        return zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress

    def windows_by_gain(self, texts: pa.Array) -> np.ndarray:
        """Count each text's windows with a gain of at least ``g`` bytes in column ``g``; column 0 holds the total."""
        words = split_unicode_words(texts)
        bytes_per_word = 8 * _SYMBOLS_PER_WORD
        symbols = _encode_symbols(words).tobytes()
        text_indices, window_indices = sizes_to_group_positions(
            -(-words.counts() // self.window_words)
        )
        starts = words.bounds[text_indices] + window_indices * self.window_words
        ends = np.minimum(starts + self.window_words, words.bounds[text_indices + 1])
        windows = (
            _WINDOW_PADDING + symbols[start:end] + _WINDOW_PADDING
            for start, end in zip(
                (starts * bytes_per_word).tolist(), (ends * bytes_per_word).tolist()
            )
        )
        gains = np.fromiter(
            (
                len(self.as_ordinary(window)) - len(self.as_toxic(window))
                for window in windows
            ),
            int,
        )
        histogram = np.zeros((len(texts), _MAX_GAIN + 1), np.int64)
        np.add.at(histogram, (text_indices, gains.clip(0, _MAX_GAIN)), 1)
        return histogram[:, ::-1].cumsum(axis=1)[:, ::-1]


def _compute_gain_histograms(
    meter: _CompressionGainScorer, texts: pa.Array
) -> tuple[list]:
    return (meter.windows_by_gain(texts).tolist(),)


def _build_features(window_counts: np.ndarray, min_gain: int) -> np.ndarray:
    n_windows = window_counts[:, 0]
    n_toxic = window_counts[:, min_gain]
    return np.column_stack(
        [
            np.ones(len(window_counts)),
            np.log1p(n_toxic),
            np.sqrt(n_toxic / (n_windows + 2)),
        ]
    )


def _predict_probabilities(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(features * weights).sum(axis=1)))


def _calibrate(
    window_counts: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[int, tuple]:
    """Return the gain threshold and fitted logistic regression weights with the lowest weighted log loss.

    ``sample_weights`` gives the number of labelled documents that each example represents.
    A weak prior that toxic windows indicate a toxic text dominates when there are few or no examples.
    """
    prior = np.array([-3.0, 1.0, 8.0])
    prior_strength = 0.1
    fits = []
    for min_gain in range(1, _MAX_GAIN + 1):
        features = _build_features(window_counts, min_gain)
        weights = prior
        weighted_features = features.T * sample_weights
        # Use an upper bound on the Hessian: this takes more steps than Newton's method but cannot overshoot.
        inv_hessian_bound = np.linalg.inv(
            weighted_features @ features / 4 + prior_strength * np.eye(len(prior))
        )
        for _ in range(300):
            gradient = weighted_features @ (
                labels - _predict_probabilities(features, weights)
            ) - prior_strength * (weights - prior)
            weights = weights + inv_hessian_bound @ gradient
        loss = (
            sample_weights * np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
        ).sum()
        fits.append((round(loss, 6), min_gain, tuple(weights.round(6).tolist())))
    return min(fits)[1:]
