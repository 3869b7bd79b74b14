import random
import re
from collections import Counter

import numpy as np
import pytest

from shiftledger.llm import queries
from shiftledger.llm.arrays import GOLDEN_GAMMA, mix64
from shiftledger.llm.language import (
    identify_languages,
    filter_by_language,
    learn_profiles,
)
from tests.llm.corpus import documents, stored
from tests.support import collect_sorted

# Syllables for three synthetic languages.
SYLLABLES = {"ka": "ka ti mo ru ne", "ру": "да не ко ми ла", "os": "os el an que ir"}


def generate_language_text(language, n_words, seed=0):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def reference_profile(texts, size) -> dict[str, int]:
    """Return the ranks of the `size` most frequent n-grams, breaking ties by hash."""

    def hash_ngram(ngram):
        acc = 0
        char_codes = np.array([(2 * ord(c) + 1) * (c != " ") for c in ngram], np.uint64)
        for char_hash in mix64(char_codes + GOLDEN_GAMMA):
            acc = (acc * int(GOLDEN_GAMMA) + int(char_hash)) % (1 << 64)
        return acc

    normalized = (re.sub(r"[\W\d_]+", " ", f" {text.lower()} ") for text in texts)
    counts = Counter(
        t[i : i + n]
        for t in normalized
        for n in (1, 2, 3)
        for i in range(len(t) - n + 1)
    )
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], hash_ngram(ngram)))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_match_reference_out_of_place_distances(spark, sample_dir):
    rows = stored(sample_dir, "documents", "doc_id", "text", "lang")[:80]
    rows = [row for row in rows if any(map(str.isalpha, row[1]))]
    languages = {lang for *_, lang in rows}
    profiles = {
        lang: reference_profile([r[1] for r in rows if r[2] == lang], 1000)
        for lang in languages
    }

    def predict(text):
        doc_profile = reference_profile([text], 300)
        distance, lang = min(
            (
                sum(
                    abs(ranks[g] - rank) if g in ranks else 1000
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return lang, pytest.approx(1 - distance / (1000 * len(doc_profile)))

    docs = documents(spark, rows)
    actual = collect_sorted(
        identify_languages(docs, learn_profiles(docs)), "doc_id", "lang_pred", "score"
    )
    assert actual == [(doc_id, *predict(text)) for doc_id, text, _ in sorted(rows)]


def test_breaks_ties_by_language_name(spark):
    docs = documents(spark, [(1, "same words", "zu"), (2, "same words", "af")])
    profiles = learn_profiles(docs)
    assert (
        collect_sorted(identify_languages(docs, profiles), "lang_pred", "margin")
        == [("af", 0.0)] * 2
    )
    assert identify_languages(documents(spark, []), profiles).isEmpty()


def test_distance_is_sum_of_rank_differences(spark):
    profiles = learn_profiles(
        documents(spark, [(1, "aaaaabbbbccc", "x")]), size=10, longest_gram=1
    )
    # The language profile ranks a, b, c, space. The document ranks c, b, a, space, z.
    prediction = identify_languages(
        documents(spark, [(1, "CCCCCbbbbaaaz")]), profiles
    ).first()
    assert prediction.score == pytest.approx(1 - (2 + 0 + 2 + 0 + 10) / 50)


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    training_rows = [
        (n, generate_language_text(lang, 200, n), lang)
        for n, lang in enumerate(list(SYLLABLES) * 3)
    ]
    profiles = learn_profiles(
        documents(spark, [*training_rows, (1, "zzz", None), (2, None, "none")])
    )
    cases = [
        (generate_language_text("ka", 8), "ka"),
        (generate_language_text("ру", 8).upper(), "ру"),
        (
            f"{generate_language_text('ka', 300)} {generate_language_text('os', 30_000)}",
            "os",
        ),
        *((text, "und") for text in (None, "", " 12 ?! ²́")),
        ("社員", "ka"),
    ]
    docs = documents(spark, [(n, text, "wrong") for n, (text, _) in enumerate(cases)])

    predictions = collect_sorted(
        identify_languages(docs, profiles), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions[:-1]] == [
        language for _, language in cases[:-1]
    ]
    assert predictions[-1][1] in SYLLABLES
    assert [row[2] > 0.5 for row in predictions] == [True] * 3 + [False] * 4
    filtered_df = filter_by_language(docs, profiles, languages=["ka", "os"])
    assert (filtered_df.columns, collect_sorted(filtered_df, "doc_id")) == (
        docs.columns,
        [(0,), (2,)],
    )


def test_unlabeled_corpus_is_undetermined_and_not_filtered(spark):
    docs = documents(spark, [(1, "some text", None)])
    profiles = learn_profiles(docs)
    assert collect_sorted(identify_languages(docs, profiles)) == [(1, "und", 0.0, 0.0)]
    assert filter_by_language(docs, profiles).count() == 1


def test_held_out_accuracy_on_sample(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, sample_dir).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in result if row.held_out]

    assert len(result) == len(labels) and all(0 <= row.score <= 1 for row in result)
    assert len(is_correct) > 100 and sum(is_correct) / len(is_correct) >= 0.98
