"""Tests for the Merkle manifest against reference trees built node by node."""

import hashlib
import random
import zlib
from collections import defaultdict
from itertools import batched

import pytest
from pyspark.sql.functions import expr

from spanlab.llm import queries
from spanlab.llm.merkle import (
    LEAF_COLUMNS,
    build_manifest,
    compute_root_from_proof,
    leaf_digest,
    verify_documents,
)
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    spark_settings,
)

COLUMNS = ("doc_id", "text", "lang", "source")


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(*values) -> str:
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def reference_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_manifest(leaves: list[tuple], arity: int = 16) -> list[tuple]:
    """Build the expected manifest rows from (doc_id, source, leaf) tuples."""
    by_source = defaultdict(list)
    for doc_id, source, leaf in sorted(
        leaves, key=lambda r: (r[0] is not None, r[0] or 0, r[2])
    ):
        by_source[source].append((doc_id, leaf))
    sources = sorted(
        by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    trees = [
        reference_merkle_tree([leaf for _, leaf in by_source[source]], arity)
        for source in sources
    ]
    root, subroot_proofs = reference_merkle_tree(
        [subroot for subroot, _ in trees], arity
    )
    return [
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            proofs[position] + subroot_proof,
        )
        for source, (subroot, proofs), subroot_proof in zip(
            sources, trees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(by_source[source])
    ]


def assert_manifest_matches_reference(
    spark, rows: list[tuple], arity: int = 16
) -> None:
    expected = reference_manifest(
        [(row[0], row[3], reference_leaf_hash(*row)) for row in rows], arity
    )
    assert_same_rows(
        build_manifest(create_documents_df(spark, rows), COLUMNS, arity=arity), expected
    )


def test_source_sizes_at_sibling_group_and_block_boundaries(spark):
    sizes = [1, 2, 15, 16, 17, 255, 256, 257, 272, 273, 513, 4096, 4097]
    sources = [f"{size} rows" for size in sizes for _ in range(size)]
    random.Random(1).shuffle(sources)
    with spark_settings(spark, LARGE_TABLE_SETTINGS):
        assert_manifest_matches_reference(
            spark, [(n - 50, f"text {n}", "en", s) for n, s in enumerate(sources)]
        )


def test_deep_trees_with_skewed_source_and_many_small_sources(spark):
    rows = [(n, "", None, "hot" if n % 3 else str(n % 297)) for n in range(1200)]
    assert_manifest_matches_reference(spark, rows, arity=3)


def test_handles_edge_case_rows_and_sorts_sources_by_utf8_bytes(spark):
    sources = ["=", "Z", "a", "é", "\uffff", "\N{GRINNING FACE}"]
    assert_manifest_matches_reference(
        spark,
        make_edge_case_documents()
        + [(7, t, "-", s) for s in sources for t in ("-", "1:-")],
    )


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    assert_manifest_matches_reference(spark, [(1, "alone", "en", None)])
    assert build_manifest(create_documents_df(spark, []), COLUMNS).isEmpty()


def test_only_untampered_rows_reproduce_root(spark):
    docs_df = create_documents_df(
        spark, [(n, "same", "en", str(n % 2)) for n in range(40)]
    )
    tampered_leaf = leaf_digest(
        ["doc_id", "text", expr("if(doc_id = 7, NULL, lang)"), "source"]
    )
    manifest_df = build_manifest(docs_df, COLUMNS, carry={"claim": tampered_leaf})
    assert manifest_df.filter(
        compute_root_from_proof("claim") != manifest_df.root
    ).select("doc_id").collect() == [(7,)]
    assert "Broadcast" not in get_physical_plan(manifest_df)
    with pytest.raises(ValueError, match="of its own"):
        build_manifest(docs_df, COLUMNS, carry={"Root": tampered_leaf})


def test_verifies_subset_against_root_despite_tampered_manifest(spark):
    rows = [(n, f"text {n}", "en", "web") for n in range(40)]
    tampered_row = (7, "other", "en", "web")
    manifest_df = build_manifest(create_documents_df(spark, rows), COLUMNS)
    tampered_df = manifest_df.withColumn(
        "leaf", expr(f"if(doc_id = 7, '{reference_leaf_hash(*tampered_row)}', leaf)")
    )
    subset_df = create_documents_df(
        spark, [rows[3], rows[3], tampered_row, (None, None, None, None)]
    )
    result_df = verify_documents(
        subset_df, tampered_df, manifest_df.first().root, COLUMNS
    )
    assert_same_rows(result_df, [(3, True), (3, True), (7, False), (None, False)])


def test_verified_manifest_query_matches_reference(spark, medium):
    def hash_row(row: dict) -> str:
        return reference_leaf_hash(*(row[name] for name in LEAF_COLUMNS))

    docs_by_id = {row["doc_id"]: row for row in medium["documents"]}
    leaves = [(key, row["source"], hash_row(row)) for key, row in docs_by_id.items()]
    expected = []
    for doc_id, _, _, original_leaf, subroot, root, proof in reference_manifest(leaves):
        row, node = docs_by_id[doc_id], original_leaf
        if zlib.crc32(b"%d" % doc_id) % 5 == 0 and row["text"] is not None:
            node = hash_row(row | {"text": row["text"].encode().lower().decode()})
        for left, right in proof:
            node = sha256(left, node, right)
        proof_hash = sha256(*map("".join, proof))
        expected.append(
            (doc_id, original_leaf, subroot, root, proof_hash, node, node == root)
        )
    assert {row[-1] for row in expected} == {True, False}
    assert_same_rows(queries.verified_manifest(spark, medium.folder), expected)
