import hashlib
import random

import pyarrow.parquet as pq
import pytest

from reachline.llm import merkle, queries
from reachline.llm.frames import store
from reachline.llm.merkle import (
    DOCUMENT_FIELDS,
    TreeShape,
    audit_documents,
    build_manifest,
    verify_leaves,
    with_proofs,
)
from reachline.session import create_small_df
from tests.llm.support import with_extra_columns
from tests.support import assert_same_rows, executed_plan, collect_sorted_tuples

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
PROOF_STEPS_EXPR = (
    "array_join(transform(proof, step -> step.before || '|' || step.after), ' ')"
)
COMPARED_COLUMNS = (
    "doc_id",
    "lang",
    "leaf",
    "position",
    "subroot",
    "root",
    PROOF_STEPS_EXPR,
)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % fanout
            proof.append(
                "".join(
                    [*nodes[start:position], "|", *nodes[position + 1 : start + fanout]]
                )
            )
        nodes = [
            digest("".join(nodes[start : start + fanout]))
            for start in range(0, len(nodes), fanout)
        ]
        positions = [position // fanout for position in positions]
    return nodes[0], proofs


def brute_force(rows, fanout: int = 8) -> list[tuple]:
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], leaf_of(row))
    )
    lang_groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        build_reference_tree([*map(leaf_of, group)], fanout) for group in lang_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return [
        (
            row[0],
            row[2],
            leaf_of(row),
            position,
            subroot,
            root,
            " ".join(proofs[position] + subroot_proof),
        )
        for group, (subroot, proofs), subroot_proof in zip(
            lang_groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]


def generate_corpus(sizes) -> list[tuple]:
    langs = [f"l{i}" for i, size in enumerate(sizes) for _ in range(size)]
    doc_ids = random.Random(3).sample(range(-5000, 5000), len(langs))
    return [
        (doc_id, "web", lang, 4, f"text {doc_id}")
        for doc_id, lang in zip(doc_ids, langs)
    ]


@pytest.mark.parametrize(
    ("shape", "sizes"),
    [
        (TreeShape(8, 1), [1, 2, 7, 8, 9, 63, 64, 65, 72, 73, 512, 513, 600]),
        (TreeShape(2, 1), range(1, 20)),
        (TreeShape(3, 2), [1, 3, 4, 9, 10, 27, 28, 82, 100, 244]),
    ],
)
def test_manifest_matches_brute_force_for_full_and_partial_trees(
    spark, tiny_slices, shape, sizes
):
    rows = generate_corpus(sizes)
    manifest_df = verify_leaves(
        build_manifest(create_small_df(spark, SCHEMA, rows).repartition(3), shape=shape)
    )
    assert_same_rows(
        manifest_df.filter("verified").selectExpr(*COMPARED_COLUMNS),
        brute_force(rows, shape.fanout),
    )


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    rows = pq.read_table(
        data_root / "sf0.01" / "documents.parquet", columns=list(DOCUMENT_FIELDS)
    ).to_pylist()
    manifest_df = queries.document_manifest(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        manifest_df.selectExpr(*COMPARED_COLUMNS),
        brute_force([tuple(row.values()) for row in rows]),
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None),
        (None, "-", None, -1, "-"),
        (1, "", "", 0, ""),
        *[(2, "web", "\uffff", 2, "é\x00")] * 2,
        (2, "web", "\uffff", 2, "other"),
        (3, "web", "\N{GRINNING FACE}", None, "long " * 500_000),
    ]
    manifest_df = build_manifest(
        with_extra_columns(create_small_df(spark, SCHEMA, rows), "leaf", "tree", "root")
    )
    assert_same_rows(manifest_df.selectExpr(*COMPARED_COLUMNS), brute_force(rows))


def test_single_leaf_is_root_and_preserves_columns(spark):
    leaf_df = spark.sql(
        "SELECT 1 AS doc_id, 'xx' AS lang, 'ab' AS leaf, map('k', 1) AS `a.map`"
    )
    verified_df = verify_leaves(
        with_proofs(
            with_extra_columns(leaf_df, "Root", "node", "item", "number", "verified")
        )
    )
    columns = (
        "subroot",
        "root",
        "proof",
        "verified",
        "`a.map`.k",
        "node",
        "item",
        "number",
    )
    assert collect_sorted_tuples(verified_df, *columns) == [
        ("ab", "ab", [], True, 1, "extra", "extra", "extra")
    ]


def test_audit_reports_status_of_each_document(spark, tmp_path):
    rows = [(doc_id, "web", "xx", 4, "Text") for doc_id in (1, 2, 3, 4, 5)]
    build_manifest(create_small_df(spark, SCHEMA, rows)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest_df = spark.read.parquet(str(tmp_path / "manifest"))
    tampered_rows = [
        rows[0],
        (2, "web", "xx", 4, "text"),
        rows[3],
        rows[3],
        (5, "web", "xx", 4, "Fake"),
        (6, *rows[0][1:]),
    ]
    forged_df = manifest_df.replace(leaf_of(rows[4]), leaf_of(tampered_rows[4]), "leaf")
    statuses = dict(
        collect_sorted_tuples(
            audit_documents(
                create_small_df(spark, SCHEMA, tampered_rows),
                forged_df,
                manifest_df.first().root,
            )
        )
    )
    assert statuses == {
        1: "intact",
        2: "altered",
        3: "missing",
        4: "altered",
        5: "unlisted",
        6: "unlisted",
    }


def test_duplicate_manifest_row_does_not_validate_extra_copy(spark):
    rows = generate_corpus([3])
    manifest_df = build_manifest(create_small_df(spark, SCHEMA, [*rows, rows[1]]))
    forged_df = manifest_df.union(manifest_df.filter(f"doc_id = {rows[0][0]}"))
    statuses_df = audit_documents(
        create_small_df(spark, SCHEMA, [*rows, *rows[:2]]),
        forged_df,
        manifest_df.first().root,
    )
    assert dict(collect_sorted_tuples(statuses_df)) == {
        rows[0][0]: "altered",
        rows[1][0]: "intact",
        rows[2][0]: "intact",
    }


def test_reports_deleted_manifest_rows_as_missing_subtrees(spark):
    manifest_df = store(
        build_manifest(create_small_df(spark, SCHEMA, generate_corpus([65, 1, 9])))
    )
    manifest_df, root = (
        with_extra_columns(manifest_df, "path", "n_siblings"),
        manifest_df.first().root,
    )

    def get_missing_paths(df) -> list[list[int]]:
        return sorted(
            row.path for row in merkle.find_missing_subtrees(df, root).collect()
        )

    assert get_missing_paths(manifest_df.union(manifest_df)) == []
    delete_condition = "lang = 'l1' OR lang = 'l0' AND (position IN (11, 64) OR position BETWEEN 16 AND 23)"
    assert get_missing_paths(manifest_df.filter(f"NOT ({delete_condition})")) == [
        [0, 0, 1, 3],
        [0, 0, 2],
        [0, 1],
        [1],
    ]
    leaf = manifest_df.filter("lang = 'l2' AND position = 7").first().leaf
    assert get_missing_paths(manifest_df.replace(leaf, None, "leaf")) == [[2, 0, 7]]
    assert get_missing_paths(manifest_df.limit(0)) == [[]]


def test_audit_rejects_proof_forged_from_digest_embedded_in_text(spark):
    injected_row = (2, "web", "xx", 4, "Fake")
    root = leaf_of((1, "web", "xx", 64, leaf_of(injected_row)))
    forged_df = spark.sql(
        f"SELECT 2L AS doc_id, '{leaf_of(injected_row)}' AS leaf, '{root}' AS root,"
        " array(struct('1:13:web2:xx2:6464:' AS before, '' AS after)) AS proof"
    )
    assert collect_sorted_tuples(verify_leaves(forged_df), "folded_root") == [(root,)]
    assert collect_sorted_tuples(
        audit_documents(create_small_df(spark, SCHEMA, [injected_row]), forged_df, root)
    ) == [(2, "unlisted")]


def test_each_level_above_partitions_uses_one_shuffle_and_no_join(spark, monkeypatch):
    items_df = spark.range(600).selectExpr(
        "0 AS tree", "id AS key", "string(id) AS node", "id AS item"
    )
    subtrees_df = merkle._build_partition_subtrees(items_df, TreeShape(8, 1))
    monkeypatch.setattr(merkle, "store", executed_plan)
    plan = merkle._butterfly_exchange(subtrees_df, TreeShape(8, 1))
    assert plan.count("Exchange hashpartitioning") == 3 and "Join" not in plan


def test_handles_empty_input_and_rejects_invalid_fanout(spark):
    assert build_manifest(create_small_df(spark, SCHEMA)).count() == 0
    with pytest.raises(ValueError, match="fanout"):
        TreeShape(fanout=1)
