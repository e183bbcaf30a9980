import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from reachline.llm import queries, simhash
from reachline.llm.frames import store
from reachline.llm.simhash import (
    SimHash,
    build_fingerprint_edges,
    find_simhash_components,
    with_fingerprints,
)
from reachline.session import create_small_df
from tests.llm.support import (
    make_documents_df,
    apply_random_edits,
    sample_words,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % (1 << 64)).bit_count()


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_distance(values, radius: int) -> dict[int, frozenset]:
    return find_connected_components(
        values,
        ((a, b) for a in values for b in values if hamming_distance(a, b) <= radius),
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [(doc_id, signed(fingerprint(text))) for doc_id, text in rows]
    components = group_by_distance({fp for _, fp in fingerprints}, 4)
    return sorted(
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in fingerprints
                if other_fp in components[fp]
            ),
        )
        for doc_id, fp in fingerprints
    )


def generate_fingerprint_clusters(seed: int, max_bit_flips: int) -> set[int]:
    """Generate fingerprint chains and one dense cluster, with distances both within and beyond the radius."""
    rng = random.Random(seed)
    fingerprints = [
        0,
        (1 << 64) - 1,
        1 << 63,
        *(rng.getrandbits(64) for _ in range(20)),
    ]
    for i in range(240):
        parent = fingerprints[3] if i % 3 == 0 else rng.choice(fingerprints)
        fingerprints.append(
            parent
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bit_flips))
            )
        )
    return set(map(signed, fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, radius):
    fingerprints = generate_fingerprint_clusters(radius, radius + 2)
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            create_small_df(spark, "fingerprint long", zip(fingerprints)),
            SimHash(radius=radius),
        )
    )
    assert find_connected_components(fingerprints, edges) == group_by_distance(
        fingerprints, radius
    )


def test_splitting_oversized_cells_preserves_variants_and_components(
    spark, tiny_slices
):
    fingerprints = generate_fingerprint_clusters(7, 6)
    config = SimHash(cell_variants=5000)
    distinct_df = store(create_small_df(spark, "fingerprint long", zip(fingerprints)))
    cell_sizes = []
    for n_bits, cells_df in simhash._partition_into_cells(distinct_df, config):
        variant_counts = {}
        for cell, fp in collect_sorted_tuples(cells_df):
            remaining_flips = 2 - hamming_distance(cell, fp % (1 << n_bits))
            variant_counts[cell] = variant_counts.get(
                cell, 0
            ) + simhash._hamming_ball_size(64 - n_bits, remaining_flips)
        cell_sizes.append(list(variant_counts.values()))
    assert (
        len(cell_sizes) > 2
        and max(map(max, cell_sizes)) <= 5000
        and sum(map(sum, cell_sizes)) == 2081 * len(fingerprints)
    )
    assert find_connected_components(
        fingerprints,
        collect_sorted_tuples(build_fingerprint_edges(distinct_df, config)),
    ) == group_by_distance(fingerprints, 4)


def test_components_match_brute_force_with_heavily_duplicated_text(spark, tiny_slices):
    rng = random.Random(5)
    texts = [sample_words(rng, n_words) for n_words in (2, 4, 5, 60, 600, 900)]
    for _ in range(90):
        texts.append(
            rng.choice(
                [
                    texts[3],
                    apply_random_edits(rng, rng.choice(texts[4:]), rng.randint(1, 4)),
                ]
            )
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    expected = brute_force(rows)
    assert (
        collect_sorted_tuples(
            find_simhash_components(make_documents_df(spark, rows).repartition(3))
        )
        == expected
    )
    assert (
        4
        < len({component for *_, component in expected})
        < len({fp for _, fp, _ in expected})
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    documents = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pydict()
    components = brute_force(zip(documents["doc_id"], documents["text"]))
    expected = [
        (doc_id, f"{fp % (1 << 64):016x}", component_id)
        for doc_id, fp, component_id in components
    ]
    assert (
        collect_sorted_tuples(
            queries.simhash_duplicates(spark, str(data_root / "sf0.01"))
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    cases = [
        (1, None, 1),
        (2, "", 1),
        (3, " \t\n\v\f\r", 1),
        (4, "A b\tC\nd  e", 4),
        (4, "A b\tC\nd  e", 4),
        (5, "a b c d e", 4),
        (6, "É\N{NO-BREAK SPACE}x\x00\x1f", 6),
        (7, "é\N{NO-BREAK SPACE}x\x00\x1f", 7),
        (8, long_text, 8),
        (9, f"{long_text} more", 8),
        (None, "a b c d e", 4),
        (None, "alone", None),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, [case[:2] for case in cases]),
        "Fingerprint",
        "cell",
        "component_id",
    )
    expected = [
        (doc_id, signed(fingerprint(text)), component)
        for doc_id, text, component in cases
    ]
    assert sorted(
        collect_sorted_tuples(find_simhash_components(documents_df)), key=repr
    ) == sorted(expected, key=repr)
    assert with_fingerprints(documents_df).columns == [
        "doc_id",
        "text",
        "cell",
        "component_id",
        "fingerprint",
    ]


def test_deduplication_keeps_one_unchanged_document_per_component(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    retained_rows = [
        (1, text),
        (1, "a second text under one id"),
        (3, None),
        (None, text),
    ]
    duplicate_rows = [
        (1, text),
        (2, f"{text} more"),
        (4, ""),
        (5, "A second text under one ID"),
    ]
    documents_df = with_extra_columns(
        make_documents_df(spark, duplicate_rows + retained_rows),
        "row",
        "number",
        "component_id",
    )
    expected = [(*row, "extra", "extra", "extra") for row in retained_rows]
    assert sorted(
        collect_sorted_tuples(simhash.drop_simhash_duplicates(documents_df)), key=repr
    ) == sorted(expected, key=repr)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert find_simhash_components(make_documents_df(spark, [])).count() == 0
    assert simhash.drop_simhash_duplicates(make_documents_df(spark, [])).count() == 0
    for config in ({"radius": 7}, {"shingle_words": 0}, {"cell_variants": 2080}):
        with pytest.raises(ValueError):
            SimHash(**config)
