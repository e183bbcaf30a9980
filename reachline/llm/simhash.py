"""Near-duplicate detection with SimHash (Charikar, 2002), using a meet-in-the-middle search for candidate pairs.

Two fingerprints are within Hamming distance ``radius`` only if flipping up to half that many bits (rounded up) in each
can make them equal. Each distinct fingerprint is therefore expanded to its Hamming ball, all variants within half the
radius, and fingerprints that share a variant become candidates.

At radius 4 a ball has 2,081 variants, too many to shuffle individually. The shuffle key is instead a variant's low
bits, called its *cell*, and a single row represents all variants of a fingerprint in that cell. The receiving task
expands and sorts the variants, then verifies the distinct colliding pairs. An oversized cell is split on additional
bits until it fits in a task. Splitting always terminates, because the number of fingerprints that share a full 64-bit
variant is bounded by the ball size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from reachline.functions.sql import exprs
from reachline.llm.frames import SPARK_HASH_SEED, map_texts, store, materialize_result
from reachline.llm.words import sizes_to_group_positions
from reachline.operators.joins import lookup_join, union_by_name
from reachline.operators.links import connected_components
from reachline.operators.running import top_n_per_group
from reachline.session import repartition_full

_BITS = 64
_BITS_PER_SPLIT = 12
_MAX_RADIUS = 6


@dataclass(frozen=True)
class SimHash:
    """SimHash settings. Fingerprints match if their Hamming distance is at most ``radius``.

    ``cell_variants`` caps how many variants a task sorts at once, at about 60 bytes each. It does not affect results.
    """

    shingle_words: int = 4
    radius: int = 4
    cell_variants: int = 2_000_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 <= self.radius <= _MAX_RADIUS:
            raise ValueError(
                f"shingle_words must be at least 1, and radius from 0 to {_MAX_RADIUS}"
            )
        if self.cell_variants < _hamming_ball_size(_BITS, self.max_flips):
            raise ValueError(
                f"cell_variants must hold one ball, which is {_hamming_ball_size(_BITS, self.max_flips)}"
            )

    @property
    def max_flips(self) -> int:
        return (self.radius + 1) // 2


def _hamming_ball_size(n_bits: int, max_flips: int) -> int:
    return sum(comb(n_bits, n_flips) for n_flips in range(max_flips + 1))


DEFAULT_SIMHASH = SimHash()


def with_fingerprints(
    documents: DataFrame, settings: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Add or replace the bigint column ``fingerprint`` with the 64-bit SimHash of the full ``text``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, counting duplicates, so a tie gives 0. A text shorter than a shingle is treated as one shingle.
    Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        documents,
        "fingerprint bigint",
        lambda: partial(_compute_fingerprints, settings.shingle_words),
    )


def find_simhash_components(
    documents: DataFrame, settings: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its component).

    All rows are returned, including duplicates, and each is assigned by its own untruncated text. Null and empty texts
    are matched like any others. Rows with a null id still connect other rows, and get a null ``component_id`` only if
    their component has no non-null id. Empty input returns no rows, and other columns are ignored.
    """

    def compute_components() -> DataFrame:
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
        fingerprinted = store(with_fingerprints(texts, settings).drop("text"))
        fingerprints = store(
            fingerprinted.groupBy("fingerprint").agg(
                *exprs("min(doc_id) AS first_id", "count(*) AS n_rows")
            )
        )
        labels = connected_components(
            build_fingerprint_edges(fingerprints, settings)
        ).toDF("fingerprint", "label")
        duplicates = fingerprints.join(labels, "fingerprint", "left").filter(
            "n_rows > 1 OR label IS NOT NULL"
        )
        duplicates = store(
            duplicates.selectExpr(
                "fingerprint", "first_id", "coalesce(label, fingerprint) AS label"
            )
        )
        min_ids = duplicates.groupBy("label").agg(
            *exprs("min(first_id) AS smallest_id")
        )
        component_ids = store(
            lookup_join(duplicates, min_ids, on=["label"], how="inner").select(
                "fingerprint", "smallest_id"
            )
        )
        return lookup_join(
            fingerprinted, component_ids, on=["fingerprint"], how="left"
        ).selectExpr(
            "doc_id", "fingerprint", "coalesce(smallest_id, doc_id) AS component_id"
        )

    return materialize_result(documents.sparkSession, compute_components)


def drop_simhash_duplicates(
    documents: DataFrame, settings: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the minimum ``doc_id`` in each component and all its columns.

    Duplicate rows are kept once. If an id with several texts is the minimum of any component, all its texts are kept,
    so every component stays represented. Rows with a null id are always kept. Null and empty texts share a component,
    long texts are not truncated, and empty input returns no rows.
    """
    representatives = find_simhash_components(documents, settings).filter(
        "doc_id = component_id"
    )
    keyed_docs = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    deduplicated = top_n_per_group(
        keyed_docs.join(representatives, "doc_id", "semi"),
        ["doc_id", "text_hash"],
        ["text_hash"],
        1,
        "number",
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHash = DEFAULT_SIMHASH
) -> DataFrame:
    """Build edges ``(a, b)`` that give the same connected components as the full set of near-duplicate pairs.

    The input must be materialized and have distinct ``fingerprint`` values. Each cell's verified pairs are reduced to
    at most one edge per fingerprint, so dense clusters do not emit every pair.
    """

    def build_level_edges(n_low_bits: int, cells: DataFrame) -> DataFrame:
        matcher = _CellMatcher(n_low_bits, settings)
        return (
            repartition_full(cells, "cell")
            .groupBy("cell")
            .applyInArrow(lambda cell_rows: matcher.links(cell_rows), "a long, b long")
        )

    return union_by_name(
        *(
            build_level_edges(*level)
            for level in _partition_into_cells(fingerprints, settings)
        )
    ).distinct()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> tuple[np.ndarray]:
    bits = np.zeros((len(texts), _BITS), bool)
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = text.lower().split()
        shingles = zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SPARK_HASH_SEED)),
            np.uint64,
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[i] = bit_counts > len(hashes) // 2
    return (np.packbits(bits).view(np.int64),)


def _build_flip_masks(bits: range, max_flips: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``max_flips`` of ``bits``, ordered by increasing number of flips."""
    bit_combinations = (
        positions
        for n_flips in range(max_flips + 1)
        for positions in combinations(bits, n_flips)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_combinations],
        np.uint64,
    )


def _low_bits(value: str, n_bits: int) -> str:
    return f"({value} & {(1 << n_bits) - 1 if n_bits < _BITS else -1}L)"


def _partition_into_cells(
    fingerprints: DataFrame, settings: SimHash
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's cell key width in bits and its ``(cell, fingerprint)`` rows, covering every variant once.

    The initial width is sufficient for uniformly distributed fingerprints. Only oversized cells are split further.
    """
    ball_size = _hamming_ball_size(_BITS, settings.max_flips)
    n_fixed, n_bits = (
        0,
        max(
            ball_size, 4 * fingerprints.count() * ball_size // settings.cell_variants
        ).bit_length(),
    )
    rows = fingerprints.selectExpr("fingerprint", "0L AS flipped")
    remaining_flips = range(settings.max_flips, -1, -1)
    while True:
        mask_groups = (
            _build_flip_masks(range(n_fixed, n_bits), n_remaining).view(np.int64)
            for n_remaining in remaining_flips
        )
        masks_by_flips_used = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in mask_groups
        )
        rows = rows.selectExpr(
            "*", f"explode(array({masks_by_flips_used})[bit_count(flipped)]) AS more"
        ).selectExpr(
            f"{_low_bits('(fingerprint ^ flipped ^ more)', n_bits)} AS cell",
            "fingerprint",
            "flipped ^ more AS flipped",
        )
        variant_counts = ", ".join(
            str(_hamming_ball_size(_BITS - n_bits, n_remaining))
            for n_remaining in remaining_flips
        )
        cell_sizes = rows.groupBy("cell").agg(
            *exprs(f"sum(array({variant_counts})[bit_count(flipped)]) AS n_variants")
        )
        oversized_cells = store(
            cell_sizes.filter(f"n_variants > {settings.cell_variants}").select("cell")
        )
        if oversized_cells.isEmpty():
            yield n_bits, rows.drop("flipped")
            return
        yield n_bits, lookup_join(
            rows.drop("flipped"), oversized_cells, on=["cell"], how="anti"
        )
        rows = store(
            lookup_join(rows, oversized_cells, on=["cell"], how="semi").drop("cell")
        )
        n_fixed, n_bits = n_bits, min(n_bits + _BITS_PER_SPLIT, _BITS)


class _CellMatcher:
    """Finds fingerprints whose Hamming balls intersect within a cell.

    All variants in a cell share their low bits, so those bits are reused to store the index of the mask that produced
    each variant. A single sort then groups equal variants while keeping their source fingerprints recoverable.
    """

    def __init__(self, n_low_bits: int, settings: SimHash):
        self.radius = settings.radius
        self.low = np.uint64((1 << n_low_bits) - 1)
        self.masks = _build_flip_masks(range(_BITS), settings.max_flips)
        mask_indices = np.argsort(self.masks & self.low, kind="stable")
        self.low_flips = self.masks[mask_indices] & self.low
        self.numbered_flips = self.masks[
            mask_indices
        ] & ~self.low | mask_indices.astype(np.uint64)

    def links(self, cell_rows: pa.Table) -> pa.Table:
        fingerprints = np.sort(cell_rows["fingerprint"].to_numpy().view(np.uint64))
        src, dst = self._collisions(
            cell_rows["cell"].to_numpy().view(np.uint64)[0], fingerprints
        )
        within_radius = (
            np.bitwise_count(fingerprints[src] ^ fingerprints[dst]) <= self.radius
        )
        roots = fingerprints[
            _find_component_roots(
                src[within_radius], dst[within_radius], len(fingerprints)
            )
        ]
        is_non_root = roots != fingerprints
        return pa.table(
            {
                "a": roots[is_non_root].view(np.int64),
                "b": fingerprints[is_non_root].view(np.int64),
            }
        )

    def _collisions(
        self, cell: np.uint64, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct index pairs between each variant's nearest fingerprint and the others that share it.

        If a variant is the midpoint of two matching fingerprints, both are within the radius of the nearest one, so no
        other pairs are needed.
        """
        required_flips = (fingerprints ^ cell) & self.low
        starts, ends = (
            np.searchsorted(self.low_flips, required_flips, side)
            for side in ("left", "right")
        )
        fingerprint_indices, offsets = sizes_to_group_positions(ends - starts)
        variants = np.sort(
            (fingerprints & ~self.low)[fingerprint_indices]
            ^ self.numbered_flips[starts[fingerprint_indices] + offsets]
        )

        def find_source_indices(packed_variants: np.ndarray) -> np.ndarray:
            return np.searchsorted(
                fingerprints,
                (packed_variants & ~self.low | cell)
                ^ self.masks[packed_variants & self.low],
            )

        duplicate_indices = np.flatnonzero(variants[1:] ^ variants[:-1] <= self.low) + 1
        nearest_indices = np.maximum.accumulate(
            np.where(
                np.diff(duplicate_indices, prepend=-1) > 1, duplicate_indices - 1, 0
            )
        )
        pairs = np.unique(
            find_source_indices(variants[nearest_indices]) * len(fingerprints)
            + find_source_indices(variants[duplicate_indices])
        )
        return np.divmod(pairs, len(fingerprints))


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's connected component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
