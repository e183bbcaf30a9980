"""Pack tokenized documents into training sequences using shortest-pack-first (Krell et al., 2021).

The packing plan is computed from the length histogram, whose row count is bounded by the sequence length regardless
of corpus size. Each piece is then assigned to a slot in the plan by its rank among pieces of the same length.
"""

import heapq
import os
import re
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from reachline.functions.sql import exprs
from reachline.llm.frames import map_texts, columns_except, store
from reachline.llm.words import (
    sizes_to_offsets,
    sizes_to_group_positions,
    from_utf8_buffers,
    to_utf8_buffers,
)
from reachline.operators.running import with_row_number
from reachline.session import create_small_df

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 4
_CACHE_BYTES = 32 << 20
_PARTS_PER_TEXT = 64
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class PackingPattern(NamedTuple):
    """A layout shared by ``n_sequences`` sequences: ``(length, piece count)`` pairs totalling ``used`` tokens."""

    used: int
    contents: tuple[tuple[int, int], ...]
    n_sequences: int


def tokenize_into_pieces(
    documents_df: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the token ids into pieces of at most ``max_length``.

    Returns one row per piece with ``doc_id``, ``start`` and ``length`` in tokens, the document's ``doc_tokens``, and
    ``ids`` as little-endian uint32 values. A null or empty text produces only the EOS token. Every row is treated as a
    document, even if its ``doc_id`` is null or duplicated. Texts are never truncated, empty input produces no pieces,
    and other columns are ignored.

    ``tokenizer_file`` is read on the driver. It defaults to the byte-level BPE in ``$TOKENIZER_DIR``.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )

    def encode_and_split(
        encoder: _CachingEncoder, texts: pa.Array
    ) -> tuple[np.ndarray, pa.Array]:
        ids, text_offsets = encoder.encode(texts)
        ids = np.insert(ids, text_offsets[1:], eos_id).astype("<u4")
        n_tokens = np.diff(text_offsets) + 1
        n_pieces = -(-n_tokens // max_length)
        text_idx, piece_idx = sizes_to_group_positions(n_pieces)
        byte_offsets = (
            sizes_to_offsets(
                np.minimum(n_tokens[text_idx] - piece_idx * max_length, max_length)
            )
            * _ID_BYTES
        )
        pieces = pa.Array.from_buffers(
            pa.large_binary(),
            len(text_idx),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        return n_tokens, pa.ListArray.from_arrays(
            sizes_to_offsets(n_pieces).astype(np.int32), pieces.cast(pa.binary())
        )

    schema = "doc_tokens bigint, pieces array<binary>"
    tokenized_df = map_texts(
        documents_df.select("doc_id", "text"),
        schema,
        lambda: partial(encode_and_split, _CachingEncoder(tokenizer_broadcast.value)),
    )
    return tokenized_df.selectExpr(
        "doc_id", "doc_tokens", "posexplode(pieces) AS (place, ids)"
    ).selectExpr(
        "doc_id",
        f"place * {max_length}L AS start",
        f"length(ids) div {_ID_BYTES} AS length",
        "doc_tokens",
        "ids",
    )


def pack_pieces(pieces_df: DataFrame, max_length: int = 2048) -> DataFrame:
    """Assign each piece (``doc_id``, ``start``, ``length``) a 0-based ``sequence_id`` and an ``offset`` within it.

    Pieces of equal length are ordered by ``doc_id``, ``start`` and then a hash of the row, so the result does not
    depend on partitioning. Duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are
    replaced and other columns are preserved. Raises ``ValueError`` if a length is null, below 1 or above
    ``max_length``. Empty input produces no rows.
    """
    passthrough_cols = ", ".join(columns_except(pieces_df, "sequence_id", "offset"))
    pieces_df = store(
        pieces_df.selectExpr(
            f"struct({passthrough_cols}) AS piece", "bigint(length) AS length"
        )
    )
    valid_length_expr = f"if(length BETWEEN 1 AND {max_length}, length, NULL)"
    histogram = dict(pieces_df.groupBy(expr(valid_length_expr)).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {max_length}"
        )

    columns = (
        "length",
        "first_rank",
        "last_rank",
        "first_sequence",
        "per_sequence",
        "first_offset",
    )
    schema = ", ".join(f"{name} bigint" for name in columns)
    slots_df = create_small_df(
        pieces_df.sparkSession,
        schema,
        _assign_slots(plan_packing_patterns(histogram, max_length)),
    )
    order_by = ["piece.doc_id", "piece.start", "xxhash64(to_json(piece))"]
    ranked_df = with_row_number(pieces_df, ["length"], order_by, "rank", is_stored=True)
    assigned_df = ranked_df.join(broadcast(slots_df), "length").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return assigned_df.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(
    packed_df: DataFrame, max_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, ``piece_lengths`` for attention masks, and the concatenated ``ids`` per ``sequence_id``.

    ``ids`` are padded to ``max_length``, unless ``n_tokens`` is a power of two.
    """
    sorted_pieces_expr = (
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        *exprs(sorted_pieces_expr, "sum(length) AS n_tokens")
    )
    pad_count_expr = f"if(bit_count(n_tokens) = 1, 0, int({max_length} - n_tokens))"
    padding_expr = f"unhex(repeat('{pad_id.to_bytes(_ID_BYTES, 'little').hex()}', {pad_count_expr}))"
    ids_expr = f"concat(aggregate(pieces.ids, X'', (joined, next) -> concat(joined, next)), {padding_expr})"
    return sequences_df.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.length AS piece_lengths",
        f"{ids_expr} AS ids",
    )


def plan_packing_patterns(
    histogram: Mapping[int, int], max_length: int
) -> list[PackingPattern]:
    """Assign lengths in descending order to the shortest packs with enough capacity, opening new packs as needed.

    Packs with identical contents share one pattern, so any number of pieces can be assigned in one step. New packs
    are filled with as many equal-length pieces as fit; one per pack would waste most of the capacity when all
    documents are short.
    """
    patterns: list[PackingPattern] = []
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        while n_pieces and patterns and patterns[0].used + length <= max_length:
            shortest = heapq.heappop(patterns)
            n_assigned = min(n_pieces, shortest.n_sequences)
            contents = dict(shortest.contents)
            contents[length] = contents.get(length, 0) + 1
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.used + length, tuple(contents.items()), n_assigned
                ),
            )
            if n_assigned < shortest.n_sequences:
                heapq.heappush(
                    patterns,
                    shortest._replace(n_sequences=shortest.n_sequences - n_assigned),
                )
            n_pieces -= n_assigned
        n_full, remainder = divmod(n_pieces, max_length // length)
        for per_sequence, n_sequences in (
            (max_length // length, n_full),
            (remainder, 1),
        ):
            if per_sequence and n_sequences:
                heapq.heappush(
                    patterns,
                    PackingPattern(
                        per_sequence * length, ((length, per_sequence),), n_sequences
                    ),
                )
    return sorted(patterns, reverse=True)


def _assign_slots(patterns: list[PackingPattern]) -> list[tuple]:
    """Assign each pattern a contiguous range of piece ranks for every length it contains."""
    slots = []
    last_rank_by_length = {}
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in pattern.contents:
            previous_rank = last_rank_by_length.get(length, 0)
            last_rank_by_length[length] = (
                previous_rank + per_sequence * pattern.n_sequences
            )
            slots.append(
                (
                    length,
                    previous_rank + 1,
                    last_rank_by_length[length],
                    first_sequence,
                    per_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += pattern.n_sequences
    return slots


class _CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word without changing the output.

    A byte-level tokenizer never merges a visible character with the whitespace after it, so texts can be split there
    and the parts encoded separately or recombined. Other tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.token_bytes = _get_token_byte_lengths(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the offsets that delimit each text."""
        if self.token_bytes is None:
            ids = self._tokenize(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_utf8_buffers(texts)
        is_split_point = _find_split_points(data)
        is_split_point[offsets] = True
        split_offsets = np.flatnonzero(is_split_point)
        parts = from_utf8_buffers(data, split_offsets).dictionary_encode()
        ids = self._recall(parts.dictionary).take(parts.indices)
        return (
            ids.flatten().to_numpy(),
            sizes_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(split_offsets, offsets)
            ],
        )

    def _recall(self, parts: pa.Array) -> pa.Array:
        """Look up the token ids of distinct parts in this task's cache, tokenizing and caching any misses first."""
        if self.known_parts.nbytes + self.known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = np.full(len(parts), -1)
        part_idx = pc.index_in(self.known_parts, parts).fill_null(-1).to_numpy()
        cache_idx[part_idx[part_idx >= 0]] = np.flatnonzero(part_idx >= 0)
        uncached_parts = parts.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known_parts) + np.arange(
            len(uncached_parts)
        )
        self.known_parts = pa.concat_arrays([self.known_parts, uncached_parts])
        self.known_ids = pa.concat_arrays([self.known_ids, self._learn(uncached_parts)])
        return self.known_ids.take(cache_idx)

    def _learn(self, parts: pa.Array) -> pa.Array:
        """Tokenize parts in concatenated batches, then split the ids back per part using token byte lengths."""
        data, offsets = to_utf8_buffers(parts)
        is_batch_boundary = ~_find_split_points(data)[offsets]
        is_batch_boundary[::_PARTS_PER_TEXT] = True
        ids = self._tokenize(
            from_utf8_buffers(data, offsets[is_batch_boundary])
        ).flatten()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids.to_numpy()]), offsets
            ),
            ids,
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        return pa.array(
            [encode([text])[0].ids for text in texts.to_pylist()], _TOKEN_IDS_TYPE
        )

    def _forget(self) -> None:
        self.known_parts, self.known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )


def _find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or newline follows a visible character."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # These lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_visible[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    return is_split_point


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if this is not a plain byte-level tokenizer."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        return None
    if any(
        token.lstrip or token.rstrip or not re.fullmatch("[!-~]+", token.content)
        for token in added_tokens
    ):
        return None
    if tokenizer.normalizer or any(
        tokenizer.token_to_id(char) is None for char in ByteLevel.alphabet()
    ):
        return None
    return np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )
