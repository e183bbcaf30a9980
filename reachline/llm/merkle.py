"""Merkle manifests for a corpus: a root hash that commits to every row, and an inclusion proof for each row.

Each group of rows (a language by default) has its own tree, with leaves ordered by id. The groups' subroots form the
leaves of a top-level tree. Each parent node is the SHA-256 of its children's concatenated hex digests.

A tree's leaves are split into aligned, fixed-size partitions, and each partition hashes its own subtree. The upper
levels are computed with a butterfly exchange. In round ``r``, the ``fanout`` partitions whose numbers differ only in
digit ``r`` exchange their current roots. Each records the sibling roots as a proof step and computes the parent hash
independently. After the last round, every partition has the root and its complete upper proof, so no top-down pass is
needed, and no step holds more than one partition or ``fanout`` roots. Everything runs in Spark SQL, and document text
is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reachline.functions.sql import exprs, literal, quoted
from reachline.llm.frames import columns_except, store
from reachline.operators.joins import join_on, lookup_join, union_by_name
from reachline.operators.running import with_prior_aggregates

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RESULT_COLUMNS = ("position", "subroot", "root", "proof")
_EMPTY_PROOF_EXPR = "cast(array() AS array<struct<before string, after string>>)"


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree layout.

    Attributes:
        fanout: Maximum number of children per node.
        local_levels: Number of levels computed within each partition. Does not affect any digest.
    """

    fanout: int = 8
    local_levels: int = 3

    def __post_init__(self):
        if self.fanout < 2 or self.local_levels < 1:
            raise ValueError("fanout must be at least 2, and local_levels at least 1")

    @property
    def partition_leaves(self) -> int:
        return self.fanout**self.local_levels


DEFAULT_SHAPE = TreeShape()


def leaf_digest(fields: Sequence[str] = DOCUMENT_FIELDS) -> str:
    """Return SQL for a row's leaf hash. Each field expression is encoded as ``<bytes>:<value>``, or ``-`` if null."""
    encoded = (
        f"coalesce(octet_length(string({field})) || ':' || string({field}), '-')"
        for field in fields
    )
    return f"sha2(concat({', '.join(encoded)}), 256)"


def build_manifest(
    documents: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    shape: TreeShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Build a manifest with each row's ``doc_id``, ``lang``, ``leaf`` hash and the columns added by ``with_proofs``.

    The leaf hash covers all ``fields`` without truncation.
    """
    leaves = documents.selectExpr(
        "doc_id", "lang", f"{leaf_digest([*map(quoted, fields)])} AS leaf"
    )
    return with_proofs(leaves, shape=shape)


def with_proofs(
    leaves: DataFrame,
    group: str = "lang",
    order: str = "doc_id",
    shape: TreeShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Add the zero-based ``position`` in its group, ``subroot``, ``root`` and inclusion ``proof`` to each ``leaf``.

    The proof has one step per level from the leaf up, holding the concatenated sibling hashes ``before`` and ``after``
    the path. On a level with multiple nodes, a trailing node with no siblings is still hashed. A group's only leaf is
    its subroot, and if there is only one group, its subroot is the root.

    Groups and rows are sorted ascending with nulls first, and ties are broken by leaf hash. Duplicate rows get separate
    leaves. A null leaf is treated as an empty string, and empty input gives empty output. Existing columns with the
    output names are overwritten. Other columns are preserved and shuffled with the leaves, so drop large ones first.
    """
    payload = f"struct({', '.join(columns_except(leaves, *_RESULT_COLUMNS))}) AS item"
    items = leaves.selectExpr(
        f"{quoted(group)} AS tree",
        f"{quoted(order)} AS key",
        "coalesce(leaf, '') AS node",
        payload,
    )
    partitions = _build_partition_subtrees(items, shape)
    upper_proofs = _butterfly_exchange(partitions, shape)

    subroots = upper_proofs.filter("number = 0").selectExpr(
        "0 AS tree", "tree AS key", "node", "tree AS item"
    )
    top_partitions = _build_partition_subtrees(subroots, shape)
    top_proofs = _build_item_proofs(
        top_partitions, _butterfly_exchange(top_partitions, shape), shape
    )
    top_proofs = store(
        top_proofs.selectExpr("item AS tree", "node AS root", "proof AS top_proof")
    )
    partition_proofs = lookup_join(
        upper_proofs, top_proofs, on=["tree"], how="inner"
    ).selectExpr("tree", "number", "node", "root", "concat(proof, top_proof) AS proof")
    return _build_item_proofs(partitions, partition_proofs, shape).selectExpr(
        "item.*", "position", "node AS subroot", "root", "proof"
    )


def verify_leaves(manifest: DataFrame, leaf_col: str = "leaf") -> DataFrame:
    """Recompute the root from ``leaf_col`` and the proof as ``folded_root``, and set ``verified`` if it is ``root``.

    A null leaf, proof or root fails verification. Existing columns with the two output names are overwritten and other
    columns are preserved.
    """
    computed_root = f"aggregate(proof, {quoted(leaf_col)}, (node, step) -> sha2(step.before || node || step.after, 256))"
    df = manifest.selectExpr(
        *columns_except(manifest, "folded_root", "verified"),
        f"{computed_root} AS folded_root",
    )
    return df.selectExpr("*", "(folded_root = root) IS TRUE AS verified")


def audit_documents(
    documents: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Check a copy of the corpus against a manifest and a trusted ``root``, returning a ``status`` per ``doc_id``.

    The status is ``intact`` if the copy has exactly the id's verified rows, including duplicates, and ``altered``
    otherwise. An id with no valid proof for ``root`` is ``unlisted``, and a verified id absent from the copy is
    ``missing``. Null is treated as a regular id. Duplicate manifest rows count once. Only digests are shuffled.

    Rows deleted from both the copy and the manifest get no status; use ``find_missing_subtrees`` to detect them.
    """
    expected = (
        _filter_verified_leaves(manifest, root)
        .select("doc_id", "leaf", "path")
        .distinct()
        .selectExpr("*", "1 AS listed")
    )
    actual = documents.selectExpr(
        "doc_id", f"{leaf_digest([*map(quoted, fields)])} AS leaf", "1 AS held"
    )
    leaf_counts = (
        union_by_name(expected, actual)
        .groupBy("doc_id", "leaf")
        .agg(*exprs("count(listed) AS listed", "count(held) AS held"))
    )
    status = """CASE
        WHEN sum(listed) = 0 THEN 'unlisted'
        WHEN sum(held) = 0 THEN 'missing'
        WHEN every(listed = held) THEN 'intact'
        ELSE 'altered' END AS status"""
    return leaf_counts.groupBy("doc_id").agg(*exprs(status))


def find_missing_subtrees(manifest: DataFrame, root: str) -> DataFrame:
    """Find the maximal subtrees of the trusted ``root`` with no verified leaf. A complete manifest gives no rows.

    Each subtree is identified by its ``path``: the zero-based child index at each level from the root down. Child
    counts are derived from the proofs, so no tree size or shape needs to be trusted. Rows with a null or invalid proof
    count as absent, duplicates count once, and other columns are ignored. For an empty manifest, the root itself is
    reported, with an empty path.
    """
    verified = store(
        _filter_verified_leaves(manifest, root).select("path", "n_siblings")
    )
    steps = verified.selectExpr("path", "posexplode(n_siblings) AS (depth, last_child)")
    # The root is on every path but causes no skew: its set is bounded by its child count and is aggregated map-side.
    nodes = steps.groupBy(*exprs("slice(path, 1, depth) AS parent")).agg(
        *exprs("collect_set(path[depth]) AS reached", "max(last_child) AS last_child")
    )
    missing_children = nodes.selectExpr(
        "parent", "explode(array_except(sequence(0, last_child), reached)) AS child"
    )
    missing_root = (
        verified.groupBy()
        .count()
        .filter("count = 0")
        .selectExpr("cast(array() AS array<int>)")
    )
    return missing_children.selectExpr("array_append(parent, child) AS path").union(
        missing_root
    )


def _filter_verified_leaves(manifest: DataFrame, root: str) -> DataFrame:
    """Return the rows with a valid proof for ``root``, with their ``path`` and ``n_siblings`` from the root down."""
    # Require siblings to be hex digests; otherwise a text containing a digest could be passed off as that leaf's parent.
    is_well_formed = "forall(proof, step -> length(step.before) % 64 = 0 AND step.before || step.after RLIKE '^[0-9a-f]*$')"
    verified = verify_leaves(
        manifest.filter(f"length(leaf) = 64 AND {is_well_formed}")
    ).filter(f"folded_root = {literal(root)}")
    return verified.selectExpr(
        "doc_id",
        "leaf",
        "transform(reverse(proof), step -> int(length(step.before) DIV 64)) AS path",
        "transform(reverse(proof), step -> int(length(step.before || step.after) DIV 64)) AS n_siblings",
    )


def _build_partition_subtrees(items: DataFrame, shape: TreeShape) -> DataFrame:
    """Return a row per ``tree`` and partition ``number``: its ``items``, hashes by level and the tree's leaf count."""
    partition_size = shape.partition_leaves
    fanout = shape.fanout
    items = store(items)
    leaf_counts = store(items.groupBy("tree").agg(*exprs("count(*) AS n_leaves")))
    indexed = with_prior_aggregates(
        items,
        ["tree"],
        ["key", "node"],
        sums={"position": "1L"},
        is_stored=True,
        slice_rows=partition_size,
    )
    sorted_leaves = "array_sort(collect_list(struct(position, node, item)), (a, b) -> int(a.position - b.position))"
    grouped = indexed.groupBy(
        "tree", *exprs(f"position DIV {partition_size} AS number")
    ).agg(*exprs(f"{sorted_leaves} AS leaves"))
    subtrees = lookup_join(grouped, leaf_counts, on=["tree"], how="inner").selectExpr(
        "tree", "number", "n_leaves", "leaves.item AS items", "leaves.node AS level_0"
    )
    for level in range(shape.local_levels):
        nodes = f"level_{level}"
        parent = (
            f"sha2(array_join(slice({nodes}, run * {fanout} + 1, {fanout}), ''), 256)"
        )
        parents = f"transform(sequence(0, int((size({nodes}) - 1) DIV {fanout})), run -> {parent})"
        subtrees = subtrees.selectExpr(
            "*",
            f"if(n_leaves > {fanout**level}, {parents}, {nodes}) AS level_{level + 1}",
        )
    return store(subtrees)


def _butterfly_exchange(partitions: DataFrame, shape: TreeShape) -> DataFrame:
    """Compute each partition's ``proof`` from its subtree upward, and its tree's root as ``node``.

    The exchange requires the member count to be a power of ``fanout``, so each partition adds up to ``fanout - 1``
    padding members. These start without a root but forward the hashes they compute.
    """
    fanout, strides = shape.fanout, [1]
    members = partitions.selectExpr(
        "tree",
        "number",
        f"(n_leaves - 1) DIV {shape.partition_leaves} + 1 AS n_partitions",
        f"level_{shape.local_levels}[0] AS node",
    )
    max_partitions = members.selectExpr("coalesce(max(n_partitions), 1)").first()[0]
    while strides[-1] < max_partitions:
        strides.append(strides[-1] * fanout)
    padded_size = f"filter(array({', '.join(f'{stride}L' for stride in strides)}), power -> power >= n_partitions)[0]"
    members = members.selectExpr(
        "*", f"explode(sequence(number, {padded_size} - 1, n_partitions)) AS member"
    ).selectExpr(
        "tree",
        "n_partitions",
        "member AS number",
        "if(member = number, node, NULL) AS node",
        f"{_EMPTY_PROOF_EXPR} AS proof",
    )
    for stride in strides[:-1]:
        digit = f"int(number DIV {stride} % {fanout})"
        peer_window = f"PARTITION BY tree, number - {digit} * {stride}L"
        members = members.selectExpr(
            "*",
            f"array_compact(sort_array(collect_list(struct(number, node)) OVER ({peer_window})).node) AS run",
        )
        is_active = f"n_partitions > {stride} AND size(run) > 0"
        members = members.selectExpr(
            "tree",
            "n_partitions",
            "number",
            f"if({is_active}, sha2(array_join(run, ''), 256), node) AS node",
            f"if({is_active}, concat(proof, array({_proof_step_expr('run', digit, fanout)})), proof) AS proof",
        )
    return store(members.filter("number < n_partitions").drop("n_partitions"))


def _proof_step_expr(nodes: str, index: str, fanout: int) -> str:
    """Return SQL for the sibling hashes before and after the node at the zero-based ``index``.

    The ``nodes`` array must start on a sibling group boundary.
    """
    offset = f"{index} % {fanout}"
    before = f"slice({nodes}, {index} - {offset} + 1, {offset})"
    after = f"slice({nodes}, {index} + 2, {fanout - 1} - {offset})"
    return (
        f"struct(array_join({before}, '') AS before, array_join({after}, '') AS after)"
    )


def _build_item_proofs(
    partitions: DataFrame, upper_proofs: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return a row per ``item`` with its ``position`` and ``proof``: partition-local steps, then ``upper_proofs``."""
    levels = range(shape.local_levels)
    steps = ", ".join(
        _proof_step_expr(
            f"level_{n}", f"int(place DIV {shape.fanout**n})", shape.fanout
        )
        for n in levels
    )
    n_steps = " + ".join(f"int(n_leaves > {shape.fanout**n})" for n in levels)
    local_proofs = f"transform(items, (item, place) -> struct(item, place, slice(array({steps}), 1, {n_steps})))"
    passthrough_cols = columns_except(upper_proofs, "tree", "number", "proof")
    return (
        join_on(partitions, upper_proofs, ["tree", "number"])
        .selectExpr(
            *passthrough_cols,
            "number",
            "proof",
            f"inline({local_proofs}) AS (item, place, steps)",
        )
        .selectExpr(
            *passthrough_cols,
            "item",
            f"number * {shape.partition_leaves} + place AS position",
            "concat(steps, proof) AS proof",
        )
    )
