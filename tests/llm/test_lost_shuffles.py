"""Test that manifests and tries remain correct when shuffle output is lost and recomputed."""

from shiftledger.llm.merkle import build_manifest
from shiftledger.llm.trie import build_trie
from tests.llm.corpus import documents, stored
from tests.llm.test_merkle import assert_manifest_matches, edge_case_rows
from tests.llm.test_trie import TURNS_SCHEMA, assert_trie_matches, conversation_paths
from tests.support import losing_shuffles


def test_manifest_is_correct_after_shuffle_loss(spark):
    rows = edge_case_rows()
    with losing_shuffles(spark):
        manifest = build_manifest(documents(spark, rows))
    assert_manifest_matches(manifest, rows, 16)


def test_trie_is_correct_after_shuffle_loss(spark, sample_dir):
    with losing_shuffles(spark):
        trie = build_trie(spark.read.parquet(f"{sample_dir}/conversations.parquet"))
    assert_trie_matches(
        trie,
        conversation_paths(stored(sample_dir, "conversations", *TURNS_SCHEMA.names)),
    )
