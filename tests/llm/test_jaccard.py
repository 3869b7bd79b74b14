import random
from itertools import combinations

import pytest

from shiftledger.llm import incidence, jaccard, packets, queries
from shiftledger.llm.jaccard import jaccard_join
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    random_text,
    spaced_words,
    stored,
)
from tests.support import collect_sorted


def brute_force(rows):
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in (spaced_words(text) for _, text in rows)
    ]
    components = [{n} for n in range(len(rows))]
    link_counts = [0] * len(rows)
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = 5 * min(len(left), len(right)) >= 4 * max(
            len(left), len(right)
        ) and len(left & right)
        if overlap and 100 * overlap >= 80 * (len(left) + len(right) - overlap):
            link_counts[i] += 1
            link_counts[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min({rows[m][0] for m in members} - {None}, default=None),
            n_links,
        )
        for (doc_id, _), shingles, members, n_links in zip(
            rows, shingle_sets, components, link_counts
        )
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)

    def apply_edits(text, n_edits):
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        return " ".join(words)

    original = random_text(rng, 150)
    boilerplate = random_text(rng, 80)
    sliding_words = random_text(rng, 400).split()
    unique_words = [f"n{n}" for n in range(105)]
    return make_document_rows(
        [
            *(apply_edits(original, rng.randrange(6)) for _ in range(90)),
            *[original.upper(), original.replace(" ", "\n\t")] * 3,
            *(
                f"{boilerplate} {random_text(rng, rng.randrange(40))}"
                for _ in range(60)
            ),
            *(
                " ".join(sliding_words[start : start + 100])
                for start in range(0, 160, 8)
            ),
            # Sets of 100, 80, 79 and 101 shingles give pairs exactly at and just below the threshold.
            *(" ".join(unique_words[:length]) for length in (104, 84, 83, 105)),
            *(random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(60)),
            *(
                apply_edits(long_text, 20)
                for long_text in [random_text(rng, 6000)]
                for _ in range(2)
            ),
            "",
        ]
    )


@pytest.mark.parametrize("count_links", [True, False])
def test_small_blocks_and_hot_shingles_match_brute_force(
    spark, rows, monkeypatch, count_links
):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 16)
    monkeypatch.setattr(incidence, "SAMPLE_EVERY", 2)
    monkeypatch.setattr(incidence, "HOT_ROWS", 20)
    monkeypatch.setattr(packets, "RECORDS_IN_MEMORY", 2000)
    components_df = jaccard_join(documents(spark, rows), count_links=count_links)

    columns = ["doc_id", "n_shingles", "component_id", "n_links"][: 3 + count_links]
    assert collect_sorted(components_df, *columns) == [
        row[: len(columns)] for row in brute_force(rows)
    ]


def test_tile_rows_scale_linearly_with_near_duplicate_count(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 32)
    base_text = random_text(random.Random(1), 60)
    original_tile_products = jaccard._tile_products
    tile_row_counts = []

    def spy_tile_products(rows, rule, tile_assignments):
        tile_row_counts[-1] += tile_assignments.count()
        return original_tile_products(rows, rule, tile_assignments)

    monkeypatch.setattr(jaccard, "_tile_products", spy_tile_products)
    for n_docs in (400, 1600):
        tile_row_counts.append(0)
        components_df = jaccard_join(
            documents(spark, [(n, f"{base_text} n{n}") for n in range(n_docs)])
        )
        assert collect_sorted(components_df, "doc_id", "component_id") == [
            (n, 0) for n in range(n_docs)
        ]
    assert 3.5 < tile_row_counts[1] / tile_row_counts[0] < 4.5


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_sample_matches_brute_force(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    text_by_id = dict(rows)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    expected = [
        (*row[:3], min_id_by_text[text_by_id[row[0]]]) for row in brute_force(rows)
    ]
    assert collect_sorted(queries.near_duplicate_classes(spark, sample_dir)) == expected
