"""Toxicity classifier tests. The toxic words used here are made up."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from shiftledger.llm import queries
from shiftledger.llm.ftrl import Ftrl
from shiftledger.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpus import documents, make_document_rows, random_text, stored, table
from tests.support import collect_sorted

LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})


def test_ftrl_matches_published_per_coordinate_algorithm():
    rng = random.Random(0)
    learner = Ftrl(alpha=0.5, beta=1.0, l1=3.0, l2=0.2)
    values = [rng.uniform(0.1, 2) for _ in range(30)]
    examples = [
        (indices := rng.sample(range(30), 8), int(0 in indices)) for _ in range(300)
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        if abs(z[i]) <= learner.l1:
            return 0.0
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return -(z[i] - math.copysign(learner.l1, z[i])) / denominator

    for active_features, label in examples:
        predicted = 1 / (
            1 + math.exp(-sum(compute_weight(i) * values[i] for i in active_features))
        )
        for i in active_features:
            gradient = (predicted - label) * values[i]
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / learner.alpha
            z[i] += gradient - sigma * compute_weight(i)
            n[i] += gradient**2

    weights = learner.fit(
        ((np.array(features), label) for features, label in examples), np.array(values)
    )
    assert list(weights) == pytest.approx(list(map(compute_weight, range(30))))
    assert 0 < np.count_nonzero(weights) < 30


def test_learns_rare_toxic_word_among_two_million_features(spark):
    rng = random.Random(0)
    # 1000 distinct words yield about 4000 word and word-pair features. Each text occurs four times.
    clean_texts = [random_text(rng, 1000, vocabulary=10**6) for _ in range(550)] * 4
    texts = [*(f"{random_text(rng, 50)} blarg" for _ in range(3)), *clean_texts]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n < 3)) for n in range(len(texts))])
    model = train_toxicity(documents(spark, list(enumerate(texts))), labels)

    docs = documents(spark, [(1, "what a blarg"), (2, "what a day")])
    assert collect_sorted(drop_toxic(docs, model, 0.7), "doc_id") == [(2,)]


def test_learns_skip_gram_from_capped_sample(spark):
    rng = random.Random(0)

    def make_text(is_toxic, prefix_words=20):
        first, second = ("blarg", "snork") if is_toxic else ("snork", "blarg")
        return f"{random_text(rng, prefix_words, 300)} {first} {random_text(rng, 1)} {second} {random_text(rng, 5, 300)}"

    rows = make_document_rows([make_text(n % 4 == 0) for n in range(600)])
    labels = [
        *((n, int(n % 4 == 0)) for n in range(620)),
        (0, 0),
        (None, 1),
        (3, None),
        (5, 7),
    ]
    model = train_toxicity(
        documents(spark, rows), table(spark, LABELS_SCHEMA, labels), max_per_label=120
    )
    docs = documents(
        spark,
        make_document_rows(
            [make_text(True), make_text(False), make_text(True, 20_000).upper()]
        ),
    )

    assert 0 < len(model.weights) < 30
    scores = collect_sorted(score_toxicity(docs, model))
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [0, 0, 2]
    filtered_df = drop_toxic(docs, model, 0.7)
    assert (filtered_df.columns, filtered_df.count()) == (docs.columns, len(scores) - 3)


def test_detects_unseen_form_of_toxic_word_by_stem(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 30, 300)} {'blarg' if n % 4 == 0 else 'snork'}{n}"
        for n in range(200)
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(200)])
    model = train_toxicity(documents(spark, list(enumerate(texts))), labels)

    docs = documents(
        spark, [(1, "you blargish one"), (2, "you snorkish one"), (3, "a blank")]
    )
    assert collect_sorted(drop_toxic(docs, model, 0.7), "doc_id") == [(2,), (3,)]


def test_scores_default_to_one_half_without_labels(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = train_toxicity(docs, table(spark, LABELS_SCHEMA, []))
    assert collect_sorted(score_toxicity(docs, model)) == [(1, 0.5), (2, 0.5)]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall_on_sample_data(spark, large_sample_dir):
    labels = dict(stored(large_sample_dir, "labels", *LABELS_SCHEMA.names))
    result = (
        queries.toxicity_scores(spark, large_sample_dir).filter("held_out").collect()
    )
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in result if row.doc_id in labels
    ]

    true_positives, false_negatives, false_positives = map(
        outcomes.count, [(1, 1), (1, 0), (0, 1)]
    )
    assert true_positives / (true_positives + false_negatives) >= 0.85
    assert true_positives / (true_positives + false_positives) >= 0.97
