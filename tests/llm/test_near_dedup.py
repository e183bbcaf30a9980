import itertools
import random
from collections import Counter

import numpy as np
import pytest

from reachline.llm import near_dedup
from reachline.llm.alignment import is_within_edit_distance
from reachline.llm.near_dedup import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    order_minhash_keys,
)
from tests.llm.support import (
    WORDS,
    make_documents_df,
    edit_distance,
    apply_random_edits,
    sample_words,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples


def brute_force(texts: dict[int, list[str]]) -> list[tuple]:
    shingles = {
        doc_id: [hash(tuple(words[i : i + 5])) for i in range(max(len(words) - 4, 1))]
        for doc_id, words in texts.items()
    }
    counts = {doc_id: Counter(hashes) for doc_id, hashes in shingles.items()}
    clusters = {doc_id: {doc_id} for doc_id in texts}
    for a, b in itertools.combinations(texts, 2):
        max_length = max(len(shingles[a]), len(shingles[b]))
        if b in clusters[a] or 5 * (counts[a] & counts[b]).total() < 4 * max_length:
            continue
        if 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted((doc_id, min(members)) for doc_id, members in clusters.items())


def to_documents_df(spark, texts: dict[int, list[str]]):
    return make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )


@pytest.mark.parametrize("n_symbols", [2, 20, 10_000])
def test_banded_alignment_matches_full_edit_distance(n_symbols):
    rng = random.Random(n_symbols)
    for _ in range(60):
        a = rng.choices(range(n_symbols), k=rng.choice([0, 1, 7, 64, 65, 250]))
        b = list(a)
        for _ in range(rng.randrange(12)):
            dst = rng.randint(0, len(b))
            src = rng.randint(0, len(b))
            b[dst : dst + rng.choice([0, 1, 30])] = b[
                src : src + rng.choice([0, 1, 30])
            ]
        distance = edit_distance(a, b)
        pair = (np.array(a, np.int64), np.array(b, np.int64))
        assert is_within_edit_distance(*pair, distance) and not is_within_edit_distance(
            *pair, distance - 1
        )


def test_minhash_keys_depend_on_order_and_repeats_but_not_adjacent_texts():
    sequence = np.random.default_rng(16).integers(0, 1 << 63, 300).astype(np.uint64)
    variants = [
        sequence,
        sequence[:1],
        sequence,
        sequence[10:],
        sequence[::-1],
        np.tile(sequence, 4),
    ]
    keys = order_minhash_keys(
        np.concatenate(variants),
        np.array(list(map(len, variants))),
        OrderMinHash(n_keys=400),
    )
    collision_rates = (keys == keys[0]).mean(axis=1)
    assert collision_rates[2:].tolist() == pytest.approx(
        [1, (29 / 30) ** 3, 0, 1 / 64], abs=0.06
    )


def test_clusters_match_brute_force(spark, tiny_slices):
    rng = random.Random(17)
    boilerplate = sample_words(random.Random(18), 70)
    texts = [sample_words(rng, 100)]
    for _ in range(240):
        random_text = sample_words(rng, rng.choice([3, 30, 120])) + boilerplate * (
            rng.random() < 0.4
        )
        base_text = rng.choice([texts[0], rng.choice(texts), random_text])
        texts.append(
            apply_random_edits(rng, base_text, rng.randint(0, len(base_text) // 16))
        )
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        to_documents_df(spark, texts_by_id), OrderMinHash(aligned_words=5)
    )
    assert collect_sorted_tuples(clusters_df) == brute_force(texts_by_id)


def test_detects_scattered_edits_without_false_positives(spark):
    rng, texts = random.Random(23), []
    for _ in range(100):
        original = sample_words(rng, 80)
        texts += [
            original,
            apply_random_edits(rng, original, rng.randint(1, 7)),
            original[:50] + sample_words(rng, 30),
        ]
    cluster_ids = dict(
        collect_sorted_tuples(
            cluster_near_duplicates(to_documents_df(spark, dict(enumerate(texts))))
        )
    )
    assert sum(cluster_ids[doc_id] == doc_id - 1 for doc_id in range(1, 300, 3)) >= 97
    assert all(
        5 * edit_distance(texts[doc_id], texts[canonical_id]) <= 80
        for doc_id, canonical_id in cluster_ids.items()
    )
    assert all(
        cluster_ids[doc_id] == cluster_ids[canonical_id]
        for doc_id, canonical_id in brute_force(dict(enumerate(texts)))
    )


def test_avoids_all_pairs_comparison_for_large_clusters_and_boilerplate(
    spark, monkeypatch
):
    rng = random.Random(19)
    pair_counts = []
    original_aligned = near_dedup._aligned
    original = sample_words(rng, 150)
    boilerplate = sample_words(rng, 100)
    texts = [original, *(apply_random_edits(rng, original, 2) for _ in range(399))]
    texts += [rng.sample(WORDS, 50) + boilerplate for _ in range(400)]
    monkeypatch.setattr(
        near_dedup,
        "_aligned",
        lambda pairs_df, *args: pair_counts.append(pairs_df.distinct().count())
        or original_aligned(pairs_df, *args),
    )
    actual = collect_sorted_tuples(
        cluster_near_duplicates(to_documents_df(spark, dict(enumerate(texts))))
    )
    assert actual == [(doc_id, 0 if doc_id < 400 else doc_id) for doc_id in range(800)]
    assert sum(pair_counts) < 20 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = sample_words(random.Random(20), 150_000)
    words = WORDS[:200]
    expected = [
        (1, None),
        (3, "?!"),
        (4, "Two words"),
        (6, " ".join(long_text)),
        (8, " ".join(words)),
        (11, "left"),
    ]
    expected += [
        (9, " ".join(words[100:] + words[:100])),
        (None, "Two words"),
        (None, "Two words"),
    ]
    duplicates = [
        (2, ""),
        (4, "Two words"),
        (5, "two, WORDS!"),
        (7, " ".join(apply_random_edits(random.Random(21), long_text, 100))),
    ]
    duplicates += [(12, "left"), (12, "right"), (13, "right")]
    docs_df = with_extra_columns(
        make_documents_df(spark, expected + duplicates), "class_id", "row", "keys"
    )
    assert Counter(collect_sorted_tuples(drop_near_duplicates(docs_df))) == Counter(
        (*row, "extra", "extra", "extra") for row in expected
    )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        OrderMinHash(threshold=1.5)
