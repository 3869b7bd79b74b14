import math
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shiftledger.llm import hash_arrays, lookups, packets, queries
from shiftledger.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    score_documents,
    train_language_model,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_document_rows,
    random_text,
    spaced_words,
    stored,
)
from tests.support import collect_sorted

BEGIN, END = 0, 1


class ReferenceModel:
    """In-memory Kneser-Ney reference model backed by dictionaries keyed by n-gram tuples."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = Counter(
            tuple(tokens[start : start + n])
            for tokens in ([BEGIN, *spaced_words(text), END] for text in texts)
            for n in range(1, order + 1)
            for start in range(n == 1, len(tokens) - n + 1)
        )
        self.count = Counter(ngram[1:] for ngram in self.seen if len(ngram) > 1)
        self.count.update(
            {g: n for g, n in self.seen.items() if len(g) == order or g[0] == BEGIN}
        )
        count_of_counts = Counter((len(ngram), n) for ngram, n in self.count.items())
        self.discounts = {
            n: self._discounts([count_of_counts[n, k] for k in range(5)])
            for n in range(1, order + 1)
        }
        self.total, self.freed = Counter(), Counter()
        for ngram, n in self.count.items():
            self.total[ngram[:-1]] += n
            self.freed[ngram[:-1]] += self.discounts[len(ngram)][min(n, 3)]
        self.words = {ngram[0]: n for ngram, n in self.seen.items() if len(ngram) == 1}
        self.tokens = sum(self.words.values())

    @staticmethod
    def _discounts(n):
        if all(n[1:]):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, *FALLBACK_DISCOUNTS]

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if not self.total[ngram[:-1]]:
            return lower_order_prob
        discounted_count = (
            self.count[ngram] - self.discounts[len(ngram)][min(self.count[ngram], 3)]
        )
        return (
            discounted_count + self.freed[ngram[:-1]] * lower_order_prob
        ) / self.total[ngram[:-1]]

    def score(self, text):
        tokens = (BEGIN, *spaced_words(text), END)
        ngrams = [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]
        counts = [self.words.get(token, 0) for token in tokens[1:]]
        smoothed_total = self.tokens + 0.1 * (len(self.words) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


def assert_close(actual, expected):
    assert [row[:-2] for row in actual] == [row[:-2] for row in expected]
    assert np.allclose(
        [row[-2:] for row in actual], [row[-2:] for row in expected], rtol=1e-5
    )


def scores(docs, model):
    columns = ("n_tokens", "n_known", "unigram_log10_probability", "log10_probability")
    return collect_sorted(score_documents(docs, model), "doc_id", *columns)


def test_reference_probabilities_sum_to_one():
    rng = random.Random(0)
    model = ReferenceModel([random_text(rng, 40, vocabulary=12) for _ in range(20)], 3)
    for context in [(BEGIN,), ("w1", "w2"), ("new", "w3")]:
        total = sum(
            model.chance((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "mounted"), [(1, True), (4, False)])
def test_scores_match_reference(spark, tmp_path, monkeypatch, order, mounted):
    monkeypatch.setattr(packets, "RECORDS_IN_MEMORY", 500)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.models.link./all", Path(tmp_path).as_uri())
    rng = random.Random(order)
    rows = make_document_rows(
        [random_text(rng, rng.randrange(60), vocabulary=9) for _ in range(150)]
    )
    model_dir = None if mounted else "viewfs://models/all"
    model = train_language_model(documents(spark, rows[20:-3]), order, model_dir)

    reference = ReferenceModel([text for _, text in rows[20:-3]], order)
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in rows)
    assert_close(scores(documents(spark, rows), model), expected)


@pytest.mark.parametrize("fits", [True, False])
def test_stores_multiple_shards_per_file(spark, tmp_path, monkeypatch, fits):
    monkeypatch.setattr(packets, "RECORDS_IN_MEMORY", 50)
    monkeypatch.setattr(hash_arrays, "FEWEST_SHARED_SHELVES", 2)
    monkeypatch.setattr(hash_arrays, "SHARDS_PER_SHELF", 16)
    monkeypatch.setattr(lookups, "MAX_MAPPED_BYTES", 1 << 30 if fits else 0)
    rng = random.Random(2)
    rows = make_document_rows([random_text(rng, 40, vocabulary=30) for _ in range(100)])
    model = train_language_model(documents(spark, rows[10:]), 2, str(tmp_path))

    shards_per_file = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("order-2*/*/*.parquet")
    ]
    assert len(shards_per_file) == (1 << model[1].table.shard_bits) // 16 > 2
    assert 8 < min(shards_per_file) <= max(shards_per_file) <= 16
    reference = ReferenceModel([text for _, text in rows[10:]], 2)
    expected = sort_rows((doc_id, *reference.score(text)) for doc_id, text in rows)
    assert_close(scores(documents(spark, rows), model), expected)


def test_empty_model_assigns_zero_log_probability(spark):
    model = train_language_model(documents(spark, []), order=2)
    assert scores(documents(spark, [(1, "a b")]), model) == [(1, 3, 0, 0.0, 0.0)]
    assert scores(documents(spark, []), model) == []


def test_sample_matches_reference_and_outperforms_unigram_baseline(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text")
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id, _ in rows
    }
    reference = ReferenceModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 3
    )
    columns = ("held_out", "train_tokens", "n_tokens", "n_known", "base_score", "score")
    actual = collect_sorted(
        queries.language_model_scores(spark, sample_dir), "doc_id", *columns
    )

    expected = (
        (i, held_out[i], reference.tokens, *reference.score(text)) for i, text in rows
    )
    assert_close(actual, sort_rows(expected))
    assert sum(row[-1] - row[-2] for row in actual if row[1]) > 0
