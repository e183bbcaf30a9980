import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachline.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    plan_packing_patterns,
)
from reachline.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    sample_words,
    collect_records,
    with_extra_columns,
)
from tests.support import as_if_large, collect_sorted_tuples


def decode_token_ids(buffer: bytes) -> list[int]:
    return np.frombuffer(buffer, "<u4").tolist()


def make_chunks_df(spark, lengths):
    rows = [
        (i // 2, 0, length, np.full(length, 7, "<u4").tobytes())
        for i, length in enumerate(lengths)
    ]
    return create_small_df(
        spark, "doc_id bigint, start bigint, length bigint, ids binary", rows
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer_output(spark, name):
    rng = random.Random(14)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    fragments = [
        *"   \n\n\t\r\x00\x1c\x85\xa0\u2003\u3000.'é語😀",
        "'s",
        "word",
        "42",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        None,
        "",
        " ".join(sample_words(rng, 30_000)),
        "z" * 20_000,
        " a" * 63,
        " a" * 64,
    ]
    rows = [*enumerate(texts), (None, "same"), (None, "same")]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    actual = collect_records(
        tokenize_into_pieces(
            with_extra_columns(make_documents_df(spark, rows), "pieces", "length"),
            path,
            64,
        )
    )
    assert (
        Counter(
            (
                row["doc_id"],
                row["start"],
                row["doc_tokens"],
                *decode_token_ids(row["ids"]),
            )
            for row in actual
        )
        == expected
    )
    assert all(row["length"] == len(decode_token_ids(row["ids"])) for row in actual)


def test_plan_assigns_longest_pieces_first_to_shortest_pack():
    patterns = plan_packing_patterns({7: 2, 5: 1, 3: 1, 2: 3, 1: 1}, 10)
    assert [(pattern.contents, pattern.n_sequences) for pattern in patterns] == [
        (((7, 1), (2, 1), (1, 1)), 1),
        (((5, 1), (3, 1), (2, 1)), 1),
        (((7, 1), (2, 1)), 1),
    ]
    assert (
        sum(
            pattern.n_sequences
            for pattern in plan_packing_patterns({3: 3 * 10**12 + 1}, 10)
        )
        == 10**12 + 1
    )


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**9)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern in plan_packing_patterns(histogram, 32):
        assert (
            0
            < pattern.used
            == sum(length * count for length, count in pattern.contents)
            <= 32
        )
        assigned_counts.update(
            {length: count * pattern.n_sequences for length, count in pattern.contents}
        )
    assert assigned_counts == Counter(histogram)


def test_sequences_are_contiguous_nearly_full_and_independent_of_partitioning(spark):
    rng = random.Random(15)
    lengths = [
        rng.choice([64, 1 + int(rng.expovariate(0.1)) % 64, rng.randint(1, 64)])
        for _ in range(1500)
    ]
    pieces_df = with_extra_columns(
        make_chunks_df(spark, lengths), "Offset", "rank", "piece"
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length, rank in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length", "rank"
    ):
        assert (offset, rank) == (sequence_lengths[sequence_id], "extra")
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 64
    )
    assert (
        sum(sequence_lengths.values())
        == sum(lengths)
        >= 0.99 * 64 * len(sequence_lengths)
    )
    with as_if_large(spark):
        assert collect_sorted_tuples(
            pack_pieces(pieces_df.repartition(5), 64)
        ) == collect_sorted_tuples(packed_df)


def test_sequence_lengths_match_sequential_packing(spark):
    rng, packs = random.Random(16), []
    lengths = [
        rng.choice([64, rng.randint(1, 64), rng.randint(1, 9)]) for _ in range(600)
    ]
    for length, n_pieces in sorted(Counter(lengths).items(), reverse=True):
        new_packs = []
        for _ in range(n_pieces):
            candidate_packs = [
                pack for pack in packs + new_packs if sum(pack) + length <= 64
            ]
            if not candidate_packs:
                new_packs.append([])
            min(candidate_packs or new_packs[-1:], key=sum).append(length)
        packs += new_packs
    totals_df = (
        pack_pieces(make_chunks_df(spark, lengths), 64)
        .groupBy("sequence_id")
        .sum("length")
    )
    assert [
        n_tokens for (n_tokens,) in collect_sorted_tuples(totals_df.drop("sequence_id"))
    ] == sorted(map(sum, packs))


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    sequences_df = assemble_sequences(
        pack_pieces(make_chunks_df(spark, [12, 8, 9]), 16), 16, pad_id=300
    )
    actual = [
        (lengths, decode_token_ids(ids))
        for _, lengths, ids in collect_sorted_tuples(
            sequences_df, "n_tokens", "piece_lengths", "ids"
        )
    ]
    assert actual == [
        ([8], [7] * 8),
        ([9], [7] * 9 + [300] * 7),
        ([12], [7] * 12 + [300] * 4),
    ]


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_into_pieces(make_documents_df(spark, [])))
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_chunks_df(spark, [0, 4, 17]), 16)
