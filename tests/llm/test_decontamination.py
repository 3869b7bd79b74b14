import hashlib
import random

import pyarrow as pa

from shiftledger.llm import bloom, decontamination, queries
from shiftledger.llm.decontamination import find_contamination
from shiftledger.operators import broadcast, skew
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    plain_words,
    random_text,
    stored,
    table,
)
from tests.support import collect_sorted

ITEMS_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), sorted(hit_positions)


def test_edge_cases_match_brute_force_with_saturated_bloom_filter(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BITS", 64)
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 5)
    rng = random.Random(1)
    passage = random_text(rng, 30).split()
    items = [
        (10, " ".join(passage)),
        (10, " ".join(passage)),
        (9, ", ".join(passage[5:17]).upper()),
        (None, "same same same same same"),
        *(
            (n, text)
            for n, text in enumerate(["one", "Two words", "a b c", "?", None, ""])
        ),
        *((20 + n, random_text(rng, 4 + n, vocabulary=2)) for n in range(10)),
    ]
    rows = make_document_rows(
        [
            " ".join(passage),
            " ".join(passage[:9]),
            " ".join(passage[9:18]),
            f"{random_text(rng, 3000)} {'-'.join(passage[3:20])}! and {' '.join(passage[20:])}",
            "two",
            "words, a b, two WORDS: a b c",
            *(random_text(rng, 60, vocabulary=2) for _ in range(10)),
        ]
    )
    result_df = find_contamination(
        documents(spark, rows), table(spark, ITEMS_SCHEMA, items)
    )

    assert sort_rows(
        (*row[:-1], [position for span in row[-1] for position in range(*span)])
        for row in collect_sorted(
            result_df, "doc_id", "n_words", "n_hit", "item_ids", "spans"
        )
    ) == sort_rows(brute_force(rows, items))


def test_scan_emits_small_rows_for_long_fully_contaminated_text(spark, monkeypatch):
    n_words = 3_000_000
    original_probes = decontamination._probes
    max_context_sizes = []

    def spy_probes(scanned, window_words):
        max_context_sizes.append(
            scanned.selectExpr("max(size(passage.context))").first()[0]
        )
        return original_probes(scanned, window_words)

    monkeypatch.setattr(decontamination, "_probes", spy_probes)
    docs = documents(spark, [(1, "0 " * n_words)])
    items = table(spark, ITEMS_SCHEMA, [(7, "0 " * 10)])
    actual = collect_sorted(
        find_contamination(docs, items), "n_words", "n_hit", "item_ids", "spans"
    )
    assert (
        actual == [(n_words, n_words, ["7"], [(0, n_words)])]
        and max_context_sizes[0] < 100
    )


def test_empty_input_returns_no_rows(spark):
    assert find_contamination(
        documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a b")])
    ).isEmpty()


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), table(spark, ITEMS_SCHEMA, [])
    )
    assert collect_sorted(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (1, 2, 0, []),
        (2, 0, 0, []),
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids, _ in brute_force(
            rows, stored(sample_dir, "benchmark", *ITEMS_SCHEMA.names)
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted(
        queries.benchmark_contamination(spark, sample_dir)
    ) == sort_rows(expected)
