import random
import re

import pytest

from shiftledger.llm import queries
from shiftledger.llm.automata import Automaton
from shiftledger.llm.license_templates import LICENSE_NAMES
from shiftledger.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    make_document_rows,
    plain_words,
    stored,
)
from tests.support import collect_sorted

# Template for a synthetic license.
TEMPLATE = (
    '<<beginOptional>>The Kind Licence<<endOptional>> Copyright <<var;name="who";match=".{1,6}">>. '
    "You may <<beginOptional>>freely <<beginOptional>>and gladly<<endOptional>><<endOptional>> "
    'share this <<var;name="what";original="work";match="work|piece of code">>.'
)


def template_variable(pattern: str) -> str:
    return f'<<var;name="x";match="{pattern}">>'


def spans(spark, template: str, texts) -> list[list[tuple[int, int]]]:
    result_df = scan_licenses(
        documents(spark, enumerate(texts)), [("made-up", template)], names=()
    )
    return [
        [(m.start, m.end) for m in row[1]]
        for row in collect_sorted(result_df, "doc_id", "matches")
    ]


def test_unbounded_variable_matches_any_length_without_spanning_notices(spark):
    texts = [f"from {'word ' * count} to" for count in (0, 1, 51, 500, 50_000)]
    expected = [[], [(0, 3)], [(0, 53)], [(0, 502)], [(0, 50_002)], [(0, 3), (4, 7)]]
    assert (
        spans(
            spark,
            f"from {template_variable('.+')} to",
            [*texts, "from a to, and from b to"],
        )
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "accepted", "refused"),
    [
        ("[0-9]+", ["2024", "(7),"], ["not at all a number", "", "20 24", "7a"]),
        (r"v\d+\.\d+ or later", ["V2.1\n  or later"], ["v2,1 or later", "v2.1"]),
        (".{0,5}", ["", "a b c", "ééééé"], ["abcdef", "ab cde"]),
        ("[;:]", [";"], ["", "x"]),
    ],
)
def test_variable_text_must_match_pattern(spark, pattern, accepted, refused):
    actual = spans(
        spark,
        f"in {template_variable(pattern)} only",
        (f"in {t} only" for t in accepted + refused),
    )
    assert list(map(bool, actual)) == [True] * len(accepted) + [False] * len(refused)


def test_validates_leading_and_trailing_variables(spark):
    template = f"{template_variable('[0-9]+')} by {template_variable('[a-z]+')}"
    assert spans(spark, template, ["in 2024 by ann lee", "by ann", "1 by 2"]) == [
        [(1, 4)],
        [],
        [],
    ]


def test_random_templates_agree_with_equivalent_regexes(spark):
    rng = random.Random(1)
    regex_by_fragment = {
        "a": " a",
        "b c": " b c",
        "<<beginOptional>>b <<beginOptional>>a<<endOptional>><<endOptional>>": "( b( a)?)?",
        template_variable("c|a b"): "( c| a b)",
        template_variable(".+"): "( .)+",
        template_variable(".{0,3}"): "( .){0,2}",
        template_variable("b( [ab])*"): " b( [ab])*",
    }
    fragment_lists = [
        rng.sample([*rng.choices(list(regex_by_fragment), k=3), "a"], 4)
        for _ in range(40)
    ]
    templates = [
        (f"{index:02}", " ".join(fragments))
        for index, fragments in enumerate(fragment_lists)
    ]
    rows = make_document_rows(
        " ".join(rng.choices("abc", k=rng.randrange(12))) for _ in range(150)
    )
    rows = [row for row in rows if row[0] is None or row[1] not in EDGE_CASE_TEXTS[4:]]

    def expected_labels(text):
        normalized = "".join(
            f" {word if len(word) == 1 else '_'}" for word in plain_words(text)
        )
        patterns = (
            "".join(map(regex_by_fragment.get, fragments))
            for fragments in fragment_lists
        )
        return [
            f"{n:02}"
            for n, pattern in enumerate(patterns)
            if re.search(pattern, normalized)
        ]

    result_df = scan_licenses(documents(spark, rows), templates, names=())
    assert collect_sorted(result_df, "doc_id", "labels") == sort_rows(
        (i, expected_labels(text)) for i, text in rows
    )


def test_only_optional_and_variable_regions_may_differ(spark):
    cases = {
        "Copyright Ann. You may share this work": [(0, 7)],
        "x THE KIND LICENCE\ncopyright A B C you may freely and gladly share this work": [
            (1, 16)
        ],
        "copyright a you may freely share this piece of code " * 2: [(0, 10), (10, 20)],
        "Copyright. You may share this work": [],
        "Copyright A B C D. You may share this work": [],
        "Copyright Ann. You may not share this work": [],
        "Copyright Ann. You may and gladly share this work": [],
        "Copyright Ann. You may share this piece": [],
        "Copyright Ann. You may share this": [],
        "work": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    docs = documents(spark, enumerate(cases)).coalesce(1).sortWithinPartitions("doc_id")
    actual = collect_sorted(
        scan_licenses(docs, [("kind", TEMPLATE)], names=()), "doc_id", "matches"
    )
    assert [[(m.start, m.end) for m in matches] for _, matches in actual] == list(
        cases.values()
    )


def test_distinguishes_license_notices_from_name_mentions(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": (
            ["apache", "apache-2.0"],
            1.0,
        ),
        "Licensed under CC BY-NC 4.0. All rights reserved": (
            ["all-rights-reserved", "cc-by-nc"],
            1.0,
        ),
        "Available under a Creative Commons Attribution-ShareAlike license": (
            ["cc-by-sa"],
            1.0,
        ),
        "We argued about the MIT License.": (["mit"], 0.5),
        "submit license plates": ([], 0.0),
    }
    actual = collect_sorted(
        scan_licenses(documents(spark, enumerate(cases))), "doc_id", "labels", "score"
    )
    assert [row[1:] for row in actual] == list(cases.values())
    assert scan_licenses(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "markup",
    [
        "<<beginOptional>>a",
        "a<<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        "<<x>>",
        template_variable(".+"),
        f"a {template_variable('[')}",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup, {})


def test_sample_matches_brute_force(spark, sample_dir):
    expected = []
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        words = plain_words(text)
        label_by_position = {
            start: label
            for label, phrase in (
                (label, phrase.split()) for label, phrase in LICENSE_NAMES
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        }
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        expected.append(
            (
                doc_id,
                len(words),
                len(label_by_position),
                *position_bounds,
                ",".join(sorted({*label_by_position.values()})),
            )
        )

    actual = collect_sorted(queries.license_findings(spark, sample_dir))
    assert [row[:6] for row in actual] == sort_rows(expected)
    assert all(row[5] in row[6] for row in actual)
