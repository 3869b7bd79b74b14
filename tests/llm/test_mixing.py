import random
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm import mixing, queries
from shiftledger.llm.cube import run_flight_phase, landing
from shiftledger.llm.mixing import (
    copies_per_row,
    mix_documents,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    spaced_words,
    stored,
)
from tests.support import collect_sorted


def expected_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sources)}
    capped_targets = {}
    while True:
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def assert_on_target(result, rows, tolerance):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(spaced_words(text))
    targets = expected_targets(sizes)
    assert Counter((r.doc_id, r.size) for r in result) == Counter(
        (row[0], len(spaced_words(row[1]))) for row in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies in (0, 1, 2)
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= tolerance for source in sizes
    )


@pytest.mark.parametrize(
    "sizes", [[5] * 9, [900] + [5] * 8, [1, 2, 3, 5, 8, 13, 21, 34, 550]]
)
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    sizes, inclusion_probs = np.array(sizes), np.linspace(0.1, 0.9, 9)
    rng = np.random.default_rng(0)
    samples = np.array(
        [run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )

    assert np.allclose(samples.sum(axis=1), inclusion_probs.sum())
    assert np.allclose(samples @ sizes, inclusion_probs @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert np.allclose(samples.mean(axis=0), inclusion_probs, atol=0.05)


def test_landing_phase_minimizes_size_error():
    assert landing(np.array([1, 0.6, 0.6, 0]), np.array([9, 10, 4, 9])).tolist() == [
        1,
        1,
        0,
        0,
    ]


def test_mix_meets_targets_deterministically_with_skew_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "UNITS_PER_BLOCK", 40)
    rng = random.Random(0)
    sources = ["hot"] * 300 + ["Zed", "é", "tiny", None] * 20 + ["Zed"] * 80
    rows = [
        (n, random_text(rng, rng.randrange(1, 60)), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [rows[0]] * 50 + [
        (None, text, None, "tiny") for text in EDGE_CASE_TEXTS[:6]
    ]
    rows.append((7, None, None, "empty"))
    docs = documents(spark, rows)
    plan = queries.mix_plan(docs)

    assert_on_target(copies_per_row(plan).collect(), rows, tolerance=30)
    assert collect_sorted(
        queries.mix_plan(documents(spark, rows[::-1]))
    ) == collect_sorted(plan)
    mixed_df = mix_documents(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan.collect() for _ in range(row.copies)
    )


def test_excludes_source_without_weight(spark):
    docs = documents(spark, [(1, "a b", None, "kept"), (2, "c d", None, "other")])
    plan = plan_mix(docs, named_weights({"kept": 0.3}))
    assert collect_sorted(plan, "doc_id", "copies") == [(1, 2), (2, 0)]


def test_sample_meets_source_targets(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text", "lang", "source")
    result = queries.source_mix(spark, sample_dir).collect()
    assert_on_target(result, rows, tolerance=max(row.size for row in result) / 2)
    assert all(row.taken == row.copies * row.size for row in result)
