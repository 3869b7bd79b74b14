import hashlib
import random
from itertools import batched

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct

from shiftledger.llm.merkle import (
    build_manifest,
    root_from_proof,
    find_missing_documents,
    verify_documents,
)
from shiftledger.operators import broadcast, skew
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    sort_rows,
    make_document_rows,
    stored,
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf(doc_id, text, lang=None, source=None, n_chars=None) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def reference_tree(
    level: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in level], 1
    while len(level) > 1:
        groups = list(batched(level, fan_out))
        for leaf_index, proof in enumerate(proofs):
            group, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                ("".join(groups[group][:offset]), "".join(groups[group][offset + 1 :]))
            )
        level, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return level[0], proofs


def reference_manifest(rows: list[tuple], fan_out: int) -> list[tuple]:
    sources = sorted(
        {row[3] for row in rows}, key=lambda s: (s is not None, (s or "").encode())
    )
    leaves = [
        sort_rows((r[0], reference_leaf(*r)) for r in rows if r[3] == s)
        for s in sources
    ]
    trees = [
        reference_tree([leaf for _, leaf in source_leaves], fan_out)
        for source_leaves in leaves
    ]
    root, subroot_proofs = (
        reference_tree([subroot for subroot, _ in trees], fan_out)
        if rows
        else (None, [])
    )
    return sort_rows(
        (
            doc_id,
            source,
            position,
            leaf,
            subroot,
            root,
            leaf_proofs[position] + subroot_proof,
        )
        for source, source_leaves, (subroot, leaf_proofs), subroot_proof in zip(
            sources, leaves, trees, subroot_proofs
        )
        for position, (doc_id, leaf) in enumerate(source_leaves)
    )


def assert_manifest_matches(manifest, rows, fan_out):
    actual = [(*row[:6], list(map(tuple, row.proof))) for row in manifest.collect()]
    assert sort_rows(actual) == reference_manifest(rows, fan_out)
    assert manifest.filter(root_from_proof("leaf") != col("root")).isEmpty()


def edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["hot"] * 6 + [None, "", "ｚ", "🙂"]
    rows = [
        (*row, "en", rng.choice(sources), -7)
        for row in make_document_rows(map(str, range(60)))
    ]
    return [
        *rows,
        rows[5],
        (900, "alone", None, "lone"),
        (901, "x" * 300_000, None, "hot"),
    ]


def test_sample_matches_reference(spark, sample_dir):
    manifest = build_manifest(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_manifest_matches(
        manifest, stored(sample_dir, "documents", *DOCUMENTS_SCHEMA.names), 16
    )


def test_deep_tree_with_edge_cases_matches_reference_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 1)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 2)
    rows = edge_case_rows()
    assert_manifest_matches(build_manifest(documents(spark, rows), fan_out=3), rows, 3)


@pytest.mark.parametrize("sources", ["", "a", "ab", "a" * 17])
def test_empty_and_small_trees_match_reference(spark, sources):
    rows = [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    assert_manifest_matches(build_manifest(documents(spark, rows)), rows, 16)


def test_modified_unknown_and_forged_rows_fail_verification(spark):
    rows = [(doc_id, f"text {doc_id}", "en", "web") for doc_id in range(4)]
    manifest = build_manifest(documents(spark, rows), keep=["score"])
    root, passthrough_score = manifest.select("root", "score").distinct().first()
    # The modified text, the new row and the emptied proof are synthetic test data.
    modified_row = (1, "Text 1", "en", "web")
    docs = documents(spark, [rows[0], rows[0], modified_row, rows[2], (9, "new")])
    forged_manifest = manifest.withColumn(
        "proof", F.slice("proof", 1, (col("doc_id") != 2).cast("int"))
    )

    actual = (
        verify_documents(docs, forged_manifest, root)
        .select("doc_id", "verified")
        .collect()
    )
    assert sorted(actual) == [(0, True), (0, True), (1, False), (2, False), (9, False)]
    assert passthrough_score == "extra"


def test_leaf_hash_embedded_in_text_does_not_prove_inclusion(spark):
    # Simulate a second-preimage attack that presents a document as an internal node.
    forged_row = (2, "never committed")
    manifest = build_manifest(documents(spark, [(1, reference_leaf(*forged_row))]))
    root = manifest.first().root
    proof_step = struct(lit("1:1---64:").alias("before"), lit("").alias("after"))
    forged_manifest = manifest.withColumns(
        {"leaf": lit(reference_leaf(*forged_row)), "proof": array(proof_step)}
    )

    assert forged_manifest.select(root_from_proof("leaf")).first()[0] == root
    assert (
        not verify_documents(documents(spark, [forged_row]), forged_manifest, root)
        .first()
        .verified
    )


def test_detects_deleted_rows_even_when_removed_from_manifest(spark):
    rows = [(None, None)] * 3 + [(doc_id, "text", "en", "web") for doc_id in range(11)]
    manifest = build_manifest(documents(spark, rows), fan_out=3)
    root = manifest.first().root
    leaves = [reference_leaf(*row) for row in rows[3:]]

    def collect_missing(doc_rows, manifest_df):
        missing_df = find_missing_documents(
            documents(spark, doc_rows), manifest_df, root
        )
        return sort_rows(map(tuple, missing_df.collect()))

    assert (
        collect_missing([*rows, rows[5], (99, "new")], manifest.union(manifest)) == []
    )
    assert collect_missing([*rows[2:-1], (10, "changed", "en", "web")], manifest) == [
        (None, reference_leaf(None, None), 2),
        (10, leaves[10], 1),
    ]

    deleted_ids = [1, 3, 4, 5, 6, 10]
    partial_manifest = manifest.filter(
        ~col("doc_id").isin(deleted_ids) | col("doc_id").isNull()
    )
    assert collect_missing(
        [row for row in rows if row[0] not in deleted_ids], partial_manifest
    ) == sort_rows(
        (None, node_hash, None)
        for node_hash in (leaves[1], digest(*leaves[3:6]), leaves[10])
    )
    assert collect_missing([], manifest.limit(0)) == [(None, root, None)]
