"""Detect and remove benchmark test items in training text, using a suffix automaton built from the items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is 13 consecutive
words of an item, or all words of a shorter item. A document word is a *hit* if it is covered by a matching window.

Each corpus partition is streamed through the automaton without a shuffle. A benchmark too large for one automaton is
split into blocks, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reachline.functions.sql import exprs
from reachline.llm.automaton import SuffixAutomaton
from reachline.llm.frames import validate_fraction, map_texts, columns_except, store
from reachline.llm.words import TokenizedTexts, split_words, to_utf8_buffers

_SPANS_TYPE = (
    "array<struct<first_word bigint, end_word bigint, first_byte int, end_byte int>>"
)
_MATCH_SCHEMA = (
    f"n_words bigint, longest_match bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
_RESULT_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "spans",
    "item_ids",
    "contaminated",
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    block_bytes: int = 2_000_000,
) -> DataFrame:
    """Match each full ``text`` against a ``benchmark`` of ``item_id`` and ``text``, and add these columns:

    - ``n_words``, ``n_hit`` and ``contaminated``, which is true if hits exist and their share reaches ``max_coverage``;
    - ``spans``: runs of consecutive hits, as zero-based, end-exclusive word and byte offsets;
    - ``item_ids``: the IDs of items with a matching window, as sorted strings;
    - ``longest_match``: the length in words of the longest contiguous match with a single item around a hit.

    A null or empty text has no words. Items with no words or no ID are ignored, and rows sharing an ID count as one
    item. Every document is returned, including duplicates, and empty input returns no rows. An empty benchmark
    produces no hits. Existing columns with these names are replaced and all others are preserved.

    ``block_bytes`` is the approximate size of each broadcast benchmark block. Its automaton is 80 times as large.
    """
    validate_fraction("max_coverage", max_coverage)
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).dropna()
    n_blocks = math.ceil(
        items.selectExpr("greatest(sum(octet_length(text)), 1)").first()[0]
        / block_bytes
    )
    first, *rest = (
        items.where(f"pmod(xxhash64(item_id, text), {n_blocks}) = {block}")
        for block in range(n_blocks)
    )

    input_cols = columns_except(documents, *_RESULT_COLUMNS)
    matched = _match_benchmark_block(documents.select(*input_cols), first, window)
    if rest:
        matched = _merge_block_matches(matched, documents, rest, window, input_cols)
    n_hit = "aggregate(spans, 0L, (total, span) -> total + span.end_word - span.first_word) AS n_hit"
    contaminated = (
        f"n_hit > 0 AND n_hit >= {max_coverage:.12f}BD * n_words AS contaminated"
    )
    return (
        matched.selectExpr("*", n_hit)
        .selectExpr("*", contaminated)
        .select(*input_cols, *_RESULT_COLUMNS)
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    max_span_words: int = 12,
) -> DataFrame:
    """Drop contaminated documents, and remove spans longer than ``max_span_words`` from the ``text`` of the rest.

    Shorter spans come from very short items, which can also match by chance. All other columns and texts are unchanged.
    """
    flagged = find_contamination(
        documents.selectExpr("struct(*) AS row", "text"),
        benchmark,
        window,
        max_coverage,
    )
    long_spans = f"filter(spans, span -> span.end_word - span.first_word > {max_span_words}) AS cuts"
    uncontaminated = flagged.where("NOT contaminated").selectExpr(
        "row", "binary(text) AS bytes", long_spans
    )
    starts = "array_prepend(cuts.end_byte, 0)"
    ends = "array_append(cuts.first_byte, length(bytes))"
    segments = f"zip_with({starts}, {ends}, (start, end) -> string(substr(bytes, start + 1, end - start)))"
    cleaned_text = expr(f"if(size(cuts) = 0, row.text, array_join({segments}, ''))")
    return uncontaminated.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def _match_benchmark_block(
    documents: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    broadcast_items = documents.sparkSession.sparkContext.broadcast(items.toArrow())
    return map_texts(
        documents,
        _MATCH_SCHEMA,
        lambda: _BenchmarkMatcher(broadcast_items.value, window),
    )


def _merge_block_matches(
    matched: DataFrame,
    documents: DataFrame,
    blocks: list[DataFrame],
    window: int,
    input_cols: list[str],
) -> DataFrame:
    """Merge in matches from the remaining blocks. Only results with a hit are materialized, once per text and block."""
    texts = documents.selectExpr("sha2(text, 256) AS digest", "text")
    hits = (
        store(
            _match_benchmark_block(texts, items, window)
            .where("size(spans) > 0")
            .drop("text")
            .distinct()
        )
        for items in blocks
    )
    aggs = (
        f"flatten(collect_list({name})) AS more_{name}"
        for name in ("spans", "item_ids")
    )
    extra_matches = (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(*exprs("max(longest_match) AS longest", *aggs))
    )

    last_span = "try_element_at(merged, -1)"
    extended_span = (
        f"struct({last_span}.first_word, greatest({last_span}.end_word, span.end_word) AS end_word,"
        f" {last_span}.first_byte, greatest({last_span}.end_byte, span.end_byte) AS end_byte)"
    )
    merge_expr = (
        f"if(span.first_word <= {last_span}.end_word,"
        f" array_append(slice(merged, 1, size(merged) - 1), {extended_span}), array_append(merged, span))"
    )
    all_spans = "sort_array(concat(row.spans, coalesce(more_spans, array())))"
    rows = matched.selectExpr("struct(*) AS row", "sha2(text, 256) AS digest")
    return rows.join(store(extra_matches), "digest", "left").selectExpr(
        *(f"row.{column}" for column in (*input_cols, "n_words")),
        "greatest(row.longest_match, longest) AS longest_match",
        f"aggregate({all_spans}, cast(array() AS {_SPANS_TYPE}), (merged, span) -> {merge_expr}) AS spans",
        "sort_array(array_union(row.item_ids, coalesce(more_item_ids, array()))) AS item_ids",
    )


class _BenchmarkMatcher:
    """Matches texts against the suffix automaton of one benchmark block.

    A match cannot span a bigram that appears in no item. Texts are therefore split at unknown bigrams first, and the
    many segments that are too short to contain a window are skipped.
    """

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks().cast(pa.large_string()))
        encoded = words.strings().dictionary_encode()
        token_ids = encoded.indices.to_numpy().astype(np.int64)
        self.item_ids = items["item_id"].to_pylist()
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(
            (token_ids[a:b].tolist() for a, b in pairwise(words.bounds)), window
        )
        self.known_pairs = pd.Index(np.unique(self._pairs(token_ids)))
        self.shortest_window = min(
            (size for size, _ in self.automaton.windows.values()), default=window
        )

    def __call__(self, texts: pa.Array) -> tuple:
        words = split_words(texts)
        offsets = to_utf8_buffers(texts)[1]
        token_ids = (
            pc.index_in(words.strings(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        longest_match = np.zeros(len(texts), np.int64)
        spans = [[] for _ in range(len(texts))]
        windows = [set() for _ in range(len(texts))]
        for text_idx, segment_start, segment_end in self._stretches(words, token_ids):
            matches = self.automaton.longest_matches(
                token_ids[segment_start:segment_end].tolist()
            )
            for span_end, (state, length) in enumerate(matches, segment_start + 1):
                for window_id in self.automaton.windows_ending(state, length):
                    windows[text_idx].add(window_id)
                    longest_match[text_idx] = max(longest_match[text_idx], length)
                    span_start = span_end - self.automaton.windows[window_id][0]
                    while spans[text_idx] and spans[text_idx][-1][1] >= span_start:
                        span_start = min(span_start, spans[text_idx].pop()[0])
                    spans[text_idx].append((span_start, span_end))

        def get_span_offsets(text_idx: int, start: int, end: int) -> tuple:
            first_byte = words.starts[start]
            end_byte = words.starts[end - 1] + words.lengths[end - 1]
            word_offset = words.bounds[text_idx]
            return (
                start - word_offset,
                end - word_offset,
                first_byte - offsets[text_idx],
                end_byte - offsets[text_idx],
            )

        item_ids = [
            {self.item_ids[item] for w in hits for item in self.automaton.windows[w][1]}
            for hits in windows
        ]
        span_offsets = [
            [get_span_offsets(i, *span) for span in text_spans]
            for i, text_spans in enumerate(spans)
        ]
        return words.counts(), longest_match, span_offsets, list(map(sorted, item_ids))

    def _pairs(self, token_ids: np.ndarray) -> np.ndarray:
        return token_ids[:-1] * len(self.vocabulary) + token_ids[1:]

    def _stretches(
        self, words: TokenizedTexts, token_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the text index and the start and end word offsets of each segment that could contain a window."""
        is_known = token_ids >= 0
        continues = np.zeros(len(token_ids) + 1, bool)
        both_known = np.flatnonzero(is_known[:-1] & is_known[1:])
        continues[both_known + 1] = (
            self.known_pairs.get_indexer(self._pairs(token_ids)[both_known]) >= 0
        )
        continues[words.bounds] = False
        starts, ends = (
            np.flatnonzero(is_known & ~continues[:-1]),
            np.flatnonzero(is_known & ~continues[1:]) + 1,
        )
        starts, ends = (
            bounds[ends - starts >= self.shortest_window] for bounds in (starts, ends)
        )
        text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist())
