"""Compute exact counts of all frequent phrases using Toivonen's sampling algorithm (1996).

1. Generate candidate phrases by mining a sample of the documents at a lowered threshold.
2. Scan all documents to count the candidates and their negative border: every word, and every phrase whose prefix and
   suffix, each one word shorter, are both candidates. The border is far too large to materialize, so membership is
   checked during the scan.
3. A frequent border phrase is a miss, since longer phrases that contain it were not counted. Add it to the candidates
   and run another pass that counts only the new border phrases. The result is complete when a pass has no misses.

Candidates are broadcast as a Bloom filter of bounded size. A false positive is just an extra candidate, so it adds
work but never changes a count. Phrases themselves are always compared as strings.
"""

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh64_intdigest

from reachline.functions.sql import exprs
from reachline.llm.frames import (
    SPARK_HASH_SEED,
    validate_fraction,
    iter_text_chunks,
    hash_fraction,
    limit_arrow_batch_bytes,
    store,
)
from reachline.llm.words import sizes_to_offsets, from_utf8_buffers, to_utf8_buffers
from reachline.operators.joins import union_by_name
from reachline.session import repartition_full

log = logging.getLogger(__name__)

_SPACE, _BREAK = b" \n"
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, b" " + b"\n" * len(_SEGMENT_DELIMITERS)
).lower()

_CHUNK_BYTES = 8 << 20

# An array of 64-bit slots. The high bits of a phrase hash select a slot, and the low bits select three bits within it.
BloomFilter = np.ndarray
_MATCH_ALL_FILTER = ~np.zeros(1, np.uint64)
_SLOT_SHIFT = 18
_BIT_CHOICES = (0, 6, 12)
_ROTATION = 23
_MIN_SLOTS = 1 << 12


@dataclass(frozen=True)
class SamplingSettings:
    """Settings for candidate generation. None of them changes the result.

    Attributes:
        rate: Fraction of documents to sample, selected by a hash of id and text.
        lowering: Factor that further lowers the sample's count threshold after it is scaled by ``rate``.
        max_filter_bytes: Maximum size of the candidate Bloom filter in each task.
    """

    rate: float = 0.2
    lowering: float = 0.8
    max_filter_bytes: int = 32 << 20

    def __post_init__(self):
        validate_fraction("rate", self.rate)
        validate_fraction("lowering", self.lowering)


DEFAULT_SAMPLING = SamplingSettings()


def find_frequent_phrases(
    documents_df: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    sampling: SamplingSettings = DEFAULT_SAMPLING,
) -> DataFrame:
    """Find the phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``count`` and ``n_words``. Full texts are split into segments on ``.,;:!?`` and line
    breaks, then into words on spaces and tabs, with A-Z lowercased. Every occurrence within a segment counts, including
    overlaps and duplicate rows. The empty phrase matches any word, so its count is the language's total word count. A
    null ``lang`` is treated as ``und`` and a null text as empty. ``doc_id`` is only used for sampling, and may be null
    or duplicated. Other columns are ignored.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    texts_df = documents_df.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "string(text) AS text", "doc_id"
    )
    sample_df = texts_df.filter(f"{hash_fraction('doc_id, text')} < {sampling.rate}")
    sample_min_count = math.ceil(min_count * sampling.rate * sampling.lowering)
    # Maximum-length phrases are counted whether they are candidates or on the border, so skip them in the sample.
    candidates_df = _count_candidate_phrases(
        sample_df, sample_min_count, max_words - 1, _MATCH_ALL_FILTER, None
    )
    n_slots = max(
        min(
            max(candidates_df.count() // 2, _MIN_SLOTS), sampling.max_filter_bytes // 8
        ),
        1,
    )
    previous_filter = None
    candidate_filter = _add_to_bloom_filter(np.zeros(n_slots, np.uint64), candidates_df)
    pass_dfs = []
    while not np.array_equal(candidate_filter, previous_filter):
        pass_dfs.append(
            _count_candidate_phrases(
                texts_df, min_count, max_words, candidate_filter, previous_filter
            )
        )
        previous_filter = candidate_filter
        candidate_filter = _add_to_bloom_filter(
            candidate_filter, pass_dfs[-1].filter(f"n_words < {max_words}")
        )
    log.info("the negative border held after %d passes", len(pass_dfs))
    return union_by_name(*pass_dfs)


def _add_to_bloom_filter(
    bloom_filter: BloomFilter, phrases_df: DataFrame
) -> BloomFilter:
    """Return a copy of the filter with the phrases added. At most one row per slot is collected to the driver."""
    extend_hash_expr = f"(shiftleft(code, {_ROTATION}) | shiftrightunsigned(code, {64 - _ROTATION})) ^ xxhash64(word)"
    hashes_df = phrases_df.filter("n_words > 0").selectExpr(
        f"aggregate(split(phrase, ' '), xxhash64(lang), (code, word) -> {extend_hash_expr}) AS code"
    )
    slot_expr = (
        f"int(shiftrightunsigned(code, {_SLOT_SHIFT}) % {len(bloom_filter)}) AS slot"
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(code, {shift}) & 63))" for shift in _BIT_CHOICES
    )
    updates = (
        hashes_df.groupBy(*exprs(slot_expr))
        .agg(*exprs(f"bit_or({bitmask_expr}) AS bits"))
        .toArrow()
    )
    slots = bloom_filter.copy()
    slots[updates["slot"].to_numpy()] |= updates["bits"].to_numpy().view(np.uint64)
    return slots


def _might_contain(bloom_filter: BloomFilter, phrase_hashes: np.ndarray) -> np.ndarray:
    slots = bloom_filter[
        (phrase_hashes >> _SLOT_SHIFT).view(np.int64) % len(bloom_filter)
    ]
    matches = np.ones(len(phrase_hashes), np.uint64)
    for shift in _BIT_CHOICES:
        matches &= slots >> (phrase_hashes >> shift & 63)
    return matches.astype(bool)


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Extend each phrase hash by one word. Must match the SQL hash in ``_add_to_bloom_filter``."""
    return (phrase_hashes << _ROTATION | phrase_hashes >> 64 - _ROTATION) ^ word_hashes


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _count_candidate_phrases(
    texts_df: DataFrame,
    min_count: int,
    max_words: int,
    candidate_filter: BloomFilter,
    previous_filter: BloomFilter | None,
) -> DataFrame:
    """Run one pass and return the frequent candidate and border phrases not counted under ``previous_filter``."""
    limit_arrow_batch_bytes(texts_df.sparkSession)
    with _scoped_broadcast(
        texts_df.sparkSession, (candidate_filter, previous_filter)
    ) as filters_broadcast:

        def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    for chunk in iter_text_chunks(
                        batch["text"].filter(pc.equal(batch["lang"], lang)),
                        _CHUNK_BYTES,
                    ):
                        for phrases, counts in _count_chunk(
                            lang.as_py(), chunk, max_words, *filters_broadcast.value
                        ):
                            columns = [
                                pa.repeat(lang, len(phrases)),
                                phrases.cast(pa.string()),
                                counts,
                            ]
                            yield pa.record_batch(columns, ["lang", "phrase", "count"])

        partial_counts_df = texts_df.select("lang", "text").mapInArrow(
            count_chunks, "lang string, phrase string, count bigint"
        )
        # Chunks are already pre-aggregated. Most remaining phrases are rare, so another map-side aggregation would spill.
        totals_df = (
            repartition_full(partial_counts_df, "lang", "phrase")
            .groupBy("lang", "phrase")
            .agg(*exprs("sum(count) AS count"))
        )
        n_words_expr = "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words"
        return store(
            totals_df.filter(f"count >= {min_count}").selectExpr("*", n_words_expr)
        )


def _count_chunk(
    lang: str,
    texts: pa.Array,
    max_words: int,
    candidate_filter: BloomFilter,
    previous_filter: BloomFilter | None = None,
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield distinct phrases and their counts for each phrase length. The masks mark the start positions to count."""
    vocabulary, word_ids, continues_segment = _tokenize_chunk(texts)
    vocabulary_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary_bytes, repeat(SPARK_HASH_SEED)), np.uint64
    )[word_ids]
    phrase_hashes = _extend_phrase_hashes(
        np.full(1, xxh64_intdigest(lang.encode(), SPARK_HASH_SEED), np.uint64),
        word_hashes,
    )
    is_counted = np.ones(len(word_ids), bool)
    was_counted = np.full(len(word_ids), previous_filter is not None)
    if previous_filter is None:
        yield pa.array([""]), pa.array([len(word_ids)])
        yield vocabulary, pa.array(np.bincount(word_ids))

    for n_words in range(2, max_words + 1):

        def match_prefix_and_suffix(
            counted_mask: np.ndarray, bloom_filter: BloomFilter
        ) -> np.ndarray:
            is_candidate = counted_mask.copy()
            is_candidate[counted_mask] = _might_contain(
                bloom_filter, phrase_hashes[counted_mask]
            )
            return (
                is_candidate[:-1] & is_candidate[1:] & continues_segment[n_words - 1 :]
            )

        is_counted = match_prefix_and_suffix(is_counted, candidate_filter)
        was_counted = (
            was_counted[1:]
            if previous_filter is None
            else match_prefix_and_suffix(was_counted, previous_filter)
        )
        phrase_hashes = _extend_phrase_hashes(
            phrase_hashes[:-1], word_hashes[n_words - 1 :]
        )
        starts = np.flatnonzero(is_counted & ~was_counted)
        word_columns = (
            vocabulary.take(word_ids[starts + offset]) for offset in range(n_words)
        )
        yield pc.binary_join_element_wise(
            *word_columns, pa.scalar(" ", vocabulary.type)
        ).value_counts().flatten()


def _tokenize_chunk(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index in it, and a mask of words in the same segment as the previous word."""
    raw, offsets = to_utf8_buffers(texts)
    data = np.insert(
        np.frombuffer(raw.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
        _BREAK,
    )
    in_word = (data != _SPACE) & (data != _BREAK)
    starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
    continues_segment = np.ones(len(starts) + 1, bool)
    continues_segment[np.searchsorted(starts, np.flatnonzero(data == _BREAK))] = False
    words = from_utf8_buffers(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), continues_segment[:-1]
