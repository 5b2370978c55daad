"""Tests for Merkle manifests, multiproofs and inclusion proofs against a pure-Python reference tree."""

import zlib
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import col, expr

from shelfmark.llm.merkle_manifest import (
    TOP_TREE_ID,
    Manifest,
    build_manifest,
    leaf_digest,
    diff_manifests,
)
from shelfmark.llm.merkle_proofs import (
    compute_root_from_proof,
    build_multiproofs,
    build_inclusion_proofs,
)
from shelfmark.llm.queries import audit_manifest
from tests.llm.support import read_rows, table, with_conflicting_columns
from tests.support import LARGE_DATA_CONF, bag, to_sorted_rows, settings

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    values = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list]]:
    """Return the root hash and each node's proof, as its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
    root, parent_proofs = build_reference_tree(
        [sha256_hex(*group) for group in groups], arity
    )
    return root, [
        [(group[:i], group[i + 1 :]), *proof]
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def build_reference_proofs(rows: list[tuple], arity: int = 3) -> list[tuple]:
    """Return a (row, leaf hash, subroot, root, proof) tuple for each row."""

    def sort_key(row):
        return (
            row[3] is not None,
            (row[3] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            compute_leaf_hash(*row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[3])
    ]
    subtrees = [
        build_reference_tree([compute_leaf_hash(*row) for row in group], arity)
        for group in source_groups
    ]
    root, top_proofs = build_reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, compute_leaf_hash(*row), subroot, root, proof + top_proof)
        for group, (subroot, proofs), top_proof in zip(
            source_groups, subtrees, top_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def proofs_to_counter(proofs: list[tuple]) -> Counter:
    return Counter(
        (
            row[0],
            *digests,
            tuple(
                (("before", tuple(before)), ("after", tuple(after)))
                for before, after in proof
            ),
        )
        for row, *digests, proof in proofs
    )


def make_documents(count: int, source: str | None = "web") -> list[tuple]:
    return [(i, f"text {i}", "en", source, 6) for i in range(count)]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_audit_matches_reference_and_detects_all_tampering(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    rows = read_rows(
        data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    for (doc_id, text, *metadata), leaf, subroot, root, proof in build_reference_proofs(
        rows
    ):
        audited_text = (
            text.replace("\n", "")
            if text and zlib.crc32(b"%d" % doc_id) % 2 == 0
            else text
        )
        computed_root = compute_leaf_hash(doc_id, audited_text, *metadata)
        for before, after in proof:
            computed_root = sha256_hex(*before, computed_root, *after)
        siblings_hash = sha256_hex(
            *(digest for before, after in proof for digest in before + after)
        )
        expected[
            doc_id,
            leaf,
            subroot,
            root,
            siblings_hash,
            computed_root,
            audited_text == text,
        ] += 1
    assert bag(audit_manifest(spark, data_dir)) == expected
    assert {row[-1] for row in expected} == {True, False}


@pytest.mark.parametrize(
    ("arity", "tile_nodes", "partition_leaves"), [(3, 9, 7), (2, 5, 1), (5, 5, 1_000)]
)
def test_proofs_do_not_depend_on_tiles_or_partitions(
    spark, arity, tile_nodes, partition_leaves
):
    sizes = {
        None: 1,
        "": 2,
        "Z": 3,
        "a": 4,
        "\N{FULLWIDTH TILDE}": 9,
        "😀": 10,
        "hot": 82,
        "one": 1,
        "two": 1,
    }
    rows = [
        row for source, size in sizes.items() for row in make_documents(size, source)
    ]
    rows += [rows[40]] * 5 + [
        (7, "a tie", None, "hot", None),
        (None, None, None, "hot", None),
        (-3, "", "", "Z", 0),
    ]
    with settings(spark, LARGE_DATA_CONF):
        docs = with_conflicting_columns(table(spark, rows))
        proofs = build_inclusion_proofs(
            build_manifest(docs, FIELDS, arity=arity, tile_nodes=tile_nodes),
            None,
            partition_leaves,
        )
        assert bag(
            proofs, "row.doc_id", "leaf", "subroot", "root", "proof"
        ) == proofs_to_counter(build_reference_proofs(rows, arity))


def test_multiproof_contains_only_non_derivable_nodes(spark, out_dir):
    rows = make_documents(27) + make_documents(1, "wiki")
    build_manifest(table(spark, rows), FIELDS).save(out_dir)
    manifest = Manifest.load(spark, out_dir)
    assert build_multiproofs(manifest).isEmpty()

    selected_leaves = manifest.leaves.where(
        "row.source = 'web' AND row.doc_id IN (0, 1, 2, 4)"
    )
    expected_siblings = [
        (TOP_TREE_ID, 0, 1),
        (0, 0, 3),
        (0, 0, 5),
        (0, 1, 2),
        (0, 2, 1),
        (0, 2, 2),
    ]
    assert (
        to_sorted_rows(
            build_multiproofs(manifest, selected_leaves), "tree", "level", "position"
        )
        == expected_siblings
    )
    proofs = build_inclusion_proofs(manifest, selected_leaves)
    expected = [build_reference_proofs(rows)[i] for i in (0, 1, 2, 4)]
    assert bag(
        proofs, "row.doc_id", "leaf", "subroot", "root", "proof"
    ) == proofs_to_counter(expected)

    # Simulate tampering by changing the language of document 4.
    audited_docs = table(spark, [*rows[:3], (4, "text 4", "de", "web", 6)]).join(
        proofs, expr("doc_id = row.doc_id")
    )
    verified_docs = audited_docs.where(
        compute_root_from_proof(leaf_digest(*FIELDS), col("proof")) == manifest.root
    )
    assert to_sorted_rows(verified_docs, "doc_id") == [(0,), (1,), (2,)]


def test_manifest_diff_reports_changed_rows(spark):
    unchanged = make_documents(9, "books")
    web = make_documents(6)
    null_row = (None, None, None, None, None)
    before = [*unchanged, *web, null_row, null_row, *make_documents(1, "gone")]
    after = [
        *unchanged,
        *web[1:5],
        web[2],
        (5, "", "en", "web", 6),
        null_row,
        *make_documents(1, "added"),
    ]
    old, new, empty = (
        build_manifest(table(spark, rows), FIELDS) for rows in (before, after, [])
    )
    changes = [
        (None, None, 1, 0),
        ("added", 0, 0, 1),
        ("gone", 0, 1, 0),
        ("web", 0, 1, 0),
        ("web", 2, 0, 1),
    ]
    assert bag(diff_manifests(old, new)) == Counter([*changes, ("web", 5, 1, 1)])
    added_counts = Counter((source, doc_id) for doc_id, _, _, source, _ in before)
    assert bag(diff_manifests(empty, old)) == Counter(
        (*key, 0, count) for key, count in added_counts.items()
    )


def test_single_leaf_is_the_root_and_empty_table_has_no_root(spark):
    (row,) = make_documents(1)
    manifest = build_manifest(table(spark, [row]), FIELDS)
    assert to_sorted_rows(
        build_inclusion_proofs(manifest), "subroot", "root", "proof"
    ) == [(compute_leaf_hash(*row), manifest.root, ())]
    assert manifest.root == compute_leaf_hash(*row)
    empty = build_manifest(table(spark, []), FIELDS)
    assert empty.root is None and build_inclusion_proofs(empty).collect() == []
