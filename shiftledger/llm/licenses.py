"""Detect licence notices in documents using word-level template matching."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, array_distinct, size, sort_array, when

from shiftledger.llm.arrays import to_lists, to_struct
from shiftledger.llm.automata import Automaton
from shiftledger.llm.license_templates import LICENSE_NAMES, TEMPLATES
from shiftledger.llm.text import PUNCTUATION_TABLE, Words, text_column

_FINDINGS_SCHEMA = (
    "struct<n_words: long, matches: "
    "array<struct<label: string, is_notice: boolean, start: long, end: long>>>"
)
_CHUNK_BYTES = 1 << 21


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    names: Sequence[tuple[str, str]] = LICENSE_NAMES,
) -> DataFrame:
    """Locate licence notices and mentions of licence names in each document.

    ``templates`` and ``names`` are (label, markup) pairs; see ``automata`` for the markup syntax.

    Returns one row per input row, without a shuffle: ``doc_id``, ``n_words``, ``matches``, the
    sorted distinct ``labels``, and a ``score`` (1 for a notice, 0.5 for a name only, otherwise 0).
    Each match has ``label``, ``is_notice`` and the zero-based word offsets ``start`` and ``end``
    (exclusive). Matches are sorted by ``start``.

    Null text is treated as empty, duplicate rows are scanned separately, and empty input returns
    no rows. Other columns are ignored. A task needs about 20 bytes of memory per byte of its
    longest text.
    """
    vocabulary: dict[str, int] = {}
    patterns = [*names, *templates]
    automata = [Automaton(markup, vocabulary) for _, markup in patterns]
    labels = pa.array([label for label, _ in patterns], pa.string())
    vocabulary_array = pa.array(vocabulary, pa.string())

    def find_matches(texts: pa.Array) -> pa.Array:
        words = Words(texts, PUNCTUATION_TABLE)
        tokens = pc.index_in(words.strings(), vocabulary_array).fill_null(-1).to_numpy()
        known_positions = np.flatnonzero(tokens >= 0)
        spans = [
            automaton.matches(tokens, known_positions, words.offsets, texts)
            for automaton in automata
        ]
        pattern_ids = np.repeat(
            np.arange(len(spans)), [len(pattern_spans) for pattern_spans in spans]
        )
        starts, ends = np.concatenate(spans).T
        order = np.argsort(starts, kind="stable")
        text_indices = words.text_of(starts[order])
        matches = to_struct(
            label=labels.take(pattern_ids[order]),
            is_notice=pattern_ids[order] >= len(names),
            start=starts[order] - words.offsets[text_indices],
            end=ends[order] - words.offsets[text_indices],
        )
        match_counts = np.bincount(text_indices, minlength=len(texts))
        return to_struct(n_words=words.counts, matches=to_lists(match_counts, matches))

    findings = docs.select(
        "doc_id",
        text_column(find_matches, _FINDINGS_SCHEMA, "text", _CHUNK_BYTES).alias("f"),
    )
    has_notice = array_contains("matches.is_notice", True)
    return findings.select("doc_id", "f.*").withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": when(has_notice, 1.0)
            .when(size("matches") > 0, 0.5)
            .otherwise(0.0),
        }
    )
