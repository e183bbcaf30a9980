"""Near-duplicate detection with Order MinHash (Marçais et al., 2019), verified by banded alignment.

Two texts are similar if the edit distance between their lower-cased words is at most a fifth of the longer one, and a
cluster is a connected component of verified pairs. Texts with the same passages in a different order are therefore
not duplicates, as they would be with plain MinHash.

Each hash function selects a text's few smallest five-word shingles, with repeats distinguished by occurrence number.
Combined in text order, they form an LSH bucket key. Texts that share a bucket are candidates, but no bucket is
expanded into all its pairs:

1. Texts with identical words are deduplicated.
2. Each member of a bucket is aligned with the bucket's most central member, which connects most of a cluster.
3. Where a bucket still spans several groups, an exact prefix filter finds all pairs that could merge two of them and
   have four fifths of their shingles in common. Similar texts with less overlap, whose edits are scattered, are
   connected by step 2 only.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reachline.functions.sql import exprs, literal
from reachline.llm.alignment import is_within_edit_distance
from reachline.llm.frames import validate_fraction, map_texts, store, materialize_result
from reachline.llm.words import (
    sizes_to_offsets,
    extend,
    split_unicode_words,
    to_list_array,
    mix64,
    shingle_hashes,
)
from reachline.operators.joins import lookup_join, many_to_many_join
from reachline.operators.links import connected_components
from reachline.operators.running import top_n_per_group

_EPSILON = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Settings for Order MinHash candidate generation and verification.

    With the defaults, two long texts share a bucket with 99.998% probability if four fifths of their shingles match.
    The probability is 99.99% if one word in twenty is changed at random, and 91% at one in ten.

    Attributes:
        aligned_words: The number of words per alignment unit. At 1 a changed word is one edit. At ``shingle_words``
            it is that many edits, which is stricter, and every similar pair that shares a bucket is then connected.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    shingles_per_key: int = 3
    n_keys: int = 32
    aligned_words: int = 1

    def __post_init__(self):
        validate_fraction("threshold", self.threshold)
        if (
            min(
                self.shingle_words,
                self.shingles_per_key,
                self.n_keys,
                self.aligned_words,
            )
            < 1
        ):
            raise ValueError(
                "shingle_words, shingles_per_key, n_keys and aligned_words must be at least 1"
            )


DEFAULT_MINHASH = OrderMinHash()


def cluster_near_duplicates(
    documents: DataFrame, settings: OrderMinHash = DEFAULT_MINHASH
) -> DataFrame:
    """Return one row per integer ``doc_id`` with its ``class_id``, the smallest id in its cluster.

    A text shorter than a shingle is treated as one shingle. Texts without words are duplicates only if they are
    identical, and null counts as empty. Rows with a null ``doc_id`` are excluded. Duplicate rows count once, and an id
    with several texts merges all their clusters. Texts of any length are aligned in full, empty input returns no rows,
    and other columns are ignored.
    """
    return materialize_result(
        documents.sparkSession, lambda: _compute_clusters(documents, settings)
    )


def drop_near_duplicates(
    documents: DataFrame,
    settings: OrderMinHash = DEFAULT_MINHASH,
    comparison_texts: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each cluster, unchanged. All rows with a null id are kept.

    ``comparison_texts`` provides, for the same ids, the texts to compare instead of those in ``documents``.
    """
    clusters = cluster_near_duplicates(
        documents if comparison_texts is None else comparison_texts, settings
    )
    canonical_ids = clusters.filter("doc_id = class_id")
    rows = documents.selectExpr("bigint(doc_id) AS doc_id", "struct(*) AS row").join(
        canonical_ids, "doc_id", "semi"
    )
    deduplicated = top_n_per_group(
        rows, ["doc_id"], ["xxhash64(row.text)"], 1, "number"
    ).select("row.*")
    return deduplicated.union(documents.filter("doc_id IS NULL"))


def _compute_clusters(documents: DataFrame, settings: OrderMinHash) -> DataFrame:
    """Assign each ``doc_id`` to a connected component of the similarity graph.

    A ``doc`` identifies an id and one of its texts. Its ``node`` is the smallest id that has the same words.
    """
    texts = documents.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(doc_id, text) AS version", "text"
    )
    raw_sketches = map_texts(
        texts,
        "digest binary, keys array<bigint>",
        lambda: partial(_sketch_chunk, settings),
    )
    sketches = store(
        raw_sketches.selectExpr("struct(doc_id, version) AS doc", "digest", "keys")
    )
    first_per_digest = sketches.groupBy("digest").agg(
        *exprs("min(struct(doc, keys)) AS first")
    )
    unique_sketches = store(first_per_digest.select("digest", "first.*"))
    edges = _build_similarity_edges(
        _find_lsh_candidates(unique_sketches), texts, settings
    ).selectExpr("doc.doc_id AS a", "other.doc_id AS b")

    digest_nodes = unique_sketches.selectExpr("digest", "doc.doc_id AS node")
    with_node = lookup_join(
        sketches.select("doc.doc_id", "digest"),
        digest_nodes,
        on=["digest"],
        how="inner",
    )
    nodes = store(with_node.drop("digest"))
    members = store(
        nodes.groupBy("doc_id").agg(
            *exprs("min(node) AS node", "max(node) AS last_node")
        )
    )
    multi_text_ids = members.filter("node != last_node").selectExpr(
        "doc_id", "node AS a"
    )
    same_id_edges = (
        nodes.selectExpr("doc_id", "node AS b")
        .join(multi_text_ids, "doc_id")
        .filter("a != b")
    )
    components = connected_components(edges.union(same_id_edges.select("a", "b")))
    cluster_ids = components.groupBy("label").agg(*exprs("min(node) AS class_id"))
    clusters = store(lookup_join(components, cluster_ids, on=["label"], how="inner"))
    return lookup_join(members, clusters, on=["node"], how="left").selectExpr(
        "doc_id", "coalesce(class_id, node) AS class_id"
    )


def _sketch_chunk(
    settings: OrderMinHash, texts: pa.Array
) -> tuple[list[bytes], pa.Array]:
    """Compute the digest and LSH bucket keys of each text."""
    shingles, offsets = shingle_hashes(
        split_unicode_words(texts), settings.shingle_words
    )
    digests = [
        hashlib.blake2b(
            text_shingles if len(text_shingles) else text.as_buffer(), digest_size=16
        ).digest()
        for text_shingles, text in zip(np.split(shingles, offsets[1:-1]), texts)
    ]
    sizes = np.diff(offsets)
    keys = order_minhash_keys(shingles, sizes[sizes > 0], settings)
    return digests, to_list_array(
        keys.ravel(), sizes_to_offsets((sizes > 0) * settings.n_keys)
    )


def order_minhash_keys(
    shingles: np.ndarray, sizes: np.ndarray, settings: OrderMinHash
) -> np.ndarray:
    """Return one row of bucket keys for each of the non-empty sequences concatenated in ``shingles``."""
    occurrence_hashes = mix64(
        extend(shingles, _count_prior_occurrences(shingles, sizes))
    )
    starts = sizes_to_offsets(sizes)[:-1]
    positions = np.arange(len(shingles), dtype=np.uint64)
    position_mask = np.uint64(0xFFFFFFFF)
    selected_sentinel = ~np.uint64(0)
    multipliers = mix64(np.arange(1, settings.n_keys + 1, dtype=np.uint64)) | np.uint64(
        1
    )
    keys = np.empty((len(sizes), settings.n_keys), np.uint64)
    for key_idx, multiplier in enumerate(multipliers):
        # Pack each position into the low 32 bits, so the minimum also gives the argmin.
        values = occurrence_hashes * multiplier & ~position_mask | positions
        selected_positions = np.empty((settings.shingles_per_key, len(sizes)), np.int64)
        for rank in range(settings.shingles_per_key):
            min_positions = (
                np.minimum.reduceat(values, starts) & position_mask
            ).astype(np.int64)
            selected_positions[rank] = np.where(
                rank < sizes, min_positions, selected_positions[0]
            )
            values[selected_positions[rank]] = selected_sentinel
        key = np.full(len(sizes), multiplier)
        for shingle_idx in np.sort(selected_positions, axis=0):
            key = extend(key, occurrence_hashes[shingle_idx])
        keys[:, key_idx] = key
    return keys


def _count_prior_occurrences(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each shingle within its sequence."""
    scoped_hashes = extend(
        shingles, np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    )
    order = np.argsort(scoped_hashes, kind="stable")
    sorted_hashes = scoped_hashes[order]
    positions = np.arange(len(order))
    occurrences = np.empty(len(order), np.uint64)
    occurrences[order] = positions - np.maximum.accumulate(
        positions * (sorted_hashes != np.roll(sorted_hashes, 1))
    )
    return occurrences


def _with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_shingles(chunk: pa.Array) -> tuple[pa.Array]:
        return (
            to_list_array(*shingle_hashes(split_unicode_words(chunk), shingle_words)),
        )

    return map_texts(texts, "shingles array<bigint>", lambda: compute_shingles)


def _find_lsh_candidates(sketches: DataFrame) -> DataFrame:
    """Return the texts that share a bucket, with their shared bucket ``keys``.

    ``centrality`` is highest for the original in a cluster of edited copies.
    """
    members = sketches.selectExpr("doc", "explode(keys) AS key")
    buckets = store(members.groupBy("key").count().filter("count > 1"))
    collisions = lookup_join(members, buckets, on=["key"], how="inner")
    return store(
        collisions.groupBy("doc").agg(
            *exprs("collect_set(key) AS keys", "sum(count) AS centrality")
        )
    )


def _build_similarity_edges(
    candidates: DataFrame, texts: DataFrame, settings: OrderMinHash
) -> DataFrame:
    """Return verified edges ``(doc, other)`` that connect any two similar texts sharing a bucket."""
    candidate_texts = texts.selectExpr("struct(doc_id, version) AS doc", "text").join(
        candidates.select("doc"), "doc", "semi"
    )
    sequences = store(
        _with_shingles(candidate_texts.distinct(), settings.aligned_words)
    )

    members = candidates.selectExpr("doc", "centrality", "explode(keys) AS key")
    centres = members.groupBy("key").agg(
        *exprs("max(struct(centrality, doc)) AS centre")
    )
    non_centres = lookup_join(members, centres, on=["key"], how="inner").filter(
        "doc != centre.doc"
    )
    centre_pairs = non_centres.selectExpr(
        "doc", "centre.doc AS other", "centre.centrality"
    )
    centre_edges = _aligned(centre_pairs, sequences, settings.threshold)

    # Follow each text's most central neighbour for two hops, so groups with connected centres are merged.
    parents = store(
        centre_edges.groupBy("doc").agg(
            *exprs("max(struct(centrality, other)).other AS leader")
        )
    )
    ancestors = lookup_join(
        parents, parents.toDF("leader", "top"), on=["leader"], how="left"
    )
    grouped = store(
        candidates.join(ancestors, "doc", "left").selectExpr(
            "doc", "keys", "coalesce(top, leader, doc).doc_id AS group"
        )
    )
    members = grouped.selectExpr("doc", "group", "explode(keys) AS key")
    unresolved = lookup_join(
        members, _find_cross_group_values(members, "key"), on=["key"], how="semi"
    )
    remaining = sequences.select("doc", "text").join(
        unresolved.select("doc", "group").distinct(), "doc"
    )
    remaining = store(_with_shingles(remaining, settings.shingle_words).drop("text"))
    cross_group_edges = _aligned(
        _find_cross_group_pairs(remaining, settings.threshold),
        sequences,
        settings.threshold,
    )
    return centre_edges.drop("centrality").union(cross_group_edges)


def _find_cross_group_values(rows: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur in more than one ``group``, with their ``frequency``."""
    counts = rows.groupBy(column).agg(
        *exprs("count(*) AS frequency", "min(group) != max(group) AS is_shared")
    )
    return store(counts.filter("is_shared").drop("is_shared"))


def _find_cross_group_pairs(sequences: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to find every potentially similar pair of texts from different groups.

    Such texts have a ``threshold`` fraction of their shingles in common, so a text needs that many shingles that also
    occur in other groups. If it has ``n`` more than required, a pair must overlap within its ``n + 1`` rarest. Texts
    that only share a common passage are pruned here, however many there are.
    """
    occurrences = sequences.selectExpr(
        "doc", "group", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared = lookup_join(
        occurrences,
        _find_cross_group_values(occurrences, "shingle"),
        on=["shingle"],
        how="inner",
    )
    rarest_first_expr = (
        "sort_array(collect_list(struct(frequency, shingle))).shingle AS shared"
    )
    surplus_expr = f"int(n_shared - ceil({literal(threshold - _EPSILON)} * size))"
    prefix_expr = f"posexplode(array_distinct(slice(shared, 1, greatest({surplus_expr} + 1, 0)))) AS (position, shingle)"
    shingles_per_doc = shared.groupBy("doc", "group", "size").agg(
        *exprs(rarest_first_expr, "count(*) AS n_shared")
    )
    prefixes = store(shingles_per_doc.selectExpr("* EXCEPT (shared)", prefix_expr))

    # Every pair has a side outside the shingle's largest group, so that group never needs a self-join.
    group_sizes = prefixes.groupBy("shingle", "group").count()
    largest_groups = group_sizes.groupBy("shingle").agg(
        *exprs("max(struct(count, group)).group AS largest")
    )
    minority_prefixes = store(
        lookup_join(prefixes, largest_groups, on=["shingle"], how="inner").filter(
            "group != largest"
        )
    )
    sides = (
        rows.selectExpr("shingle", f"struct(*) AS {alias}")
        for rows, alias in ((minority_prefixes, "a"), (prefixes, "b"))
    )
    candidate_filter = (
        "(a.group < b.group OR b.group = a.largest) AND least(a.n_shared - a.position, b.n_shared - b.position)"
        f" >= {literal(threshold - _EPSILON)} * greatest(a.size, b.size)"
    )
    return (
        many_to_many_join(*sides, ["shingle"])
        .filter(candidate_filter)
        .selectExpr("a.doc", "b.doc AS other")
    )


def _aligned(pairs: DataFrame, sequences: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct ``pairs`` whose ``doc`` and ``other`` meet the edit similarity ``threshold``."""
    pairs = store(pairs.distinct())
    sequences = sequences.select("doc", "shingles")
    output_columns = pairs.columns
    other_sequences = sequences.toDF("other", "other_shingles")
    joined = lookup_join(
        pairs.join(sequences, "doc"),
        other_sequences,
        on=["other"],
        how="inner",
        probe=pairs,
    )

    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        return is_within_edit_distance(
            a, b, int((1 - threshold + _EPSILON) * max(len(a), len(b)))
        )

    def filter_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_pairs = zip(batch["shingles"], batch["other_shingles"])
            mask = [
                is_similar(a.values.to_numpy(), b.values.to_numpy())
                for a, b in sequence_pairs
            ]
            yield batch.select(output_columns).filter(pa.array(mask, pa.bool_()))

    return store(joined.mapInArrow(filter_similar, pairs.schema))
