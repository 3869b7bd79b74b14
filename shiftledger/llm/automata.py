"""Compile licence templates into word-level automata and match them against batches of texts.

Templates use SPDX licence template markup. Matching ignores case and ASCII punctuation.

- ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and can be nested.
- ``<<var;name="...";match="...">>`` is a variable region. If ``match`` lists literal alternatives,
  as in ``author|copyright holder``, one of them must appear. Otherwise it is a regular
  expression, and the region consumes any number of words whose text matches it.
"""

import math
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np
import pyarrow as pa

from shiftledger.llm.arrays import find_runs
from shiftledger.llm.text import PUNCTUATION_TABLE

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = re.compile(f"[^{_SEPARATORS}]+")
_SPACES = re.compile(r"\s+", re.ASCII)

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH = re.compile(r';\s*match="(.*)"', re.DOTALL)
_LITERAL_ALTERNATIVES = re.compile(r"\(?((?:[\w ,/'|-]|\\\W)+)\)?")
_WILDCARD_LENGTH = re.compile(r"\.\{\d+,(\d+)\}")


class _OriginalText:
    """The original text, with each run of whitespace collapsed to a single space."""

    def __init__(self, text: str):
        self.text = _SPACES.sub(" ", text)
        word_spans = [word.span() for word in _WORD.finditer(self.text)]
        # Offsets of the separators before each word, plus the trailing separators.
        self.gap_starts = [0, *(end for _, end in word_spans)]
        self.gap_ends = [*(start for start, _ in word_spans), len(self.text)]


class _VariableRegion:
    """A variable region of a template. Its pattern need not match surrounding punctuation."""

    def __init__(self, pattern: str):
        separators = f"[{_SEPARATORS}]*"
        try:
            self._pattern = re.compile(f"{separators}(?is:{pattern}){separators}")
        except re.error as exc:
            raise ValueError(f"a template has the faulty pattern {pattern}") from exc
        self.may_be_empty = bool(self._pattern.fullmatch(""))
        # A character limit also bounds the word count, so longer spans can be skipped.
        length_match = _WILDCARD_LENGTH.fullmatch(pattern)
        self.most_words = (int(length_match[1]) + 1) // 2 if length_match else math.inf

    def accepts(self, original: _OriginalText, start_word: int, end_word: int) -> bool:
        start_char = original.gap_starts[start_word]
        end_char = original.gap_ends[end_word]
        if not self._pattern.fullmatch(original.text, start_char, end_char):
            return False
        # Punctuation alone satisfies a required region only if matched explicitly, not by wildcard.
        return (
            start_word < end_word
            or self.may_be_empty
            or not self._pattern.fullmatch("x")
        )


class Automaton:
    """A word-level nondeterministic automaton for a template, with forward-only transitions.

    ``vocabulary`` maps literal words to token IDs. Automata sharing it can run on the same tokens.
    """

    def __init__(self, template: str, vocabulary: dict[str, int]):
        self._vocabulary = vocabulary
        self._words: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._regions: dict[int, _VariableRegion] = {}
        self._last = 0
        optional_starts = []
        for index, part in enumerate(_TAG.split(template)):
            if index % 2 == 0:
                self._wording(self._last, part)
            elif part.startswith("beginOptional"):
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._meet([optional_starts.pop(), self._last])
            elif part.startswith("var") and (match := _MATCH.search(part)):
                self._replaceable(match[1])
            else:
                raise ValueError(f"unexpected <<{part}>> in a template")
        if optional_starts:
            raise ValueError("an optional region of a template is not closed")
        if self._last in self._reached_from(0, across=self._regions):
            raise ValueError("a template needs some mandatory wording")
        # A match starts at its first mandatory word, so skip leading regions that may be empty.
        self._optional = {
            state for state, region in self._regions.items() if region.may_be_empty
        }
        self._openings = self._reached_from(0, across=self._optional)

    def matches(
        self,
        tokens: np.ndarray,
        known_positions: np.ndarray,
        offsets: np.ndarray,
        texts: pa.Array,
    ) -> np.ndarray:
        """Return the (start, end) spans of all matches that are not nested in another match.

        ``tokens`` holds the token IDs of all words in ``texts``, ``known_positions`` the positions
        of in-vocabulary tokens, and ``offsets`` the text boundaries. All partial matches advance
        together, one state at a time.
        """
        pending = defaultdict(list)
        known_tokens = tokens[known_positions]
        for state in self._openings:
            for token, target in self._words[state]:
                starts = known_positions[known_tokens == token]
                pending[target].append(np.column_stack([starts, starts + 1]))
            if state in self._regions.keys() - self._optional:
                pending[state].append(np.arange(len(tokens)).repeat(2).reshape(-1, 2))
        for state in range(self._last):
            spans = _deduplicate_spans(pending.pop(state, ()))
            if not len(spans):
                continue
            starts, ends = spans.T
            text_ids = np.searchsorted(offsets, starts, "right") - 1
            for token, target in self._words[state]:
                is_match = (ends < offsets[text_ids + 1]) & (
                    tokens.take(ends, mode="clip") == token
                )
                pending[target].append(spans[is_match] + (0, 1))
            for target in self._skips[state]:
                pending[target].append(spans)
            for first, count in (
                zip(*find_runs(text_ids)) if state in self._regions else ()
            ):
                begin, end = offsets[text_ids[first] : text_ids[first] + 2]
                local_spans = spans[first : first + count] - begin
                extended = self._through_region(
                    state, local_spans, tokens[begin:end], texts[text_ids[first]]
                )
                pending[state + 1].append(np.array(list(extended), np.int64) + begin)
        return _drop_nested_spans(_deduplicate_spans(pending[self._last]))

    def _through_region(
        self, state: int, spans: np.ndarray, tokens: np.ndarray, text: pa.Scalar
    ) -> Iterator[tuple[int, int]]:
        """Extend one text's partial matches across a variable region to every viable end position.

        Each end position is paired with the nearest partial match that the pattern accepts, so
        separate licence notices are not merged.
        """
        region = self._regions[state]
        next_states = self._reached_from(state + 1)
        ends = np.arange(len(tokens) + 1)
        if self._last not in next_states and not next_states & self._regions.keys():
            next_tokens = [
                token for source in next_states for token, _ in self._words[source]
            ]
            ends = np.flatnonzero(np.isin(tokens, next_tokens))
        starts, region_starts = spans[np.lexsort((-spans[:, 0], spans[:, 1]))].T
        lows = region_starts.searchsorted(ends - region.most_words)
        highs = region_starts.searchsorted(ends, "right")
        reachable = np.column_stack([ends, lows, highs])[lows < highs].tolist()
        original = _OriginalText(text.as_py()) if reachable else None
        for end, low, high in reachable:
            for index in reversed(range(low, high)):
                if region.accepts(original, region_starts[index], end):
                    yield starts[index], end
                    break

    def _wording(self, state: int, text: str) -> int:
        for word in text.encode().translate(PUNCTUATION_TABLE).split():
            token = self._vocabulary.setdefault(word.decode(), len(self._vocabulary))
            self._last += 1
            self._words[state].append((token, self._last))
            state = self._last
        return state

    def _meet(self, states: Iterable[int]) -> None:
        """Add a state with an epsilon transition from each of ``states``."""
        self._last += 1
        for state in states:
            self._skips[state].append(self._last)

    def _replaceable(self, pattern: str) -> None:
        start = self._last
        if alternatives := _LITERAL_ALTERNATIVES.fullmatch(pattern):
            self._meet(
                [self._wording(start, choice) for choice in alternatives[1].split("|")]
            )
        else:
            self._regions[start] = _VariableRegion(pattern)
            self._last += 1

    def _reached_from(self, start_state: int, across: Collection[int] = ()) -> set[int]:
        """Return a state's epsilon closure, also skipping regions at the states in ``across``."""
        states = {start_state}
        for state in range(start_state, self._last):
            if state in states:
                states.update(
                    self._skips[state], [state + 1] if state in across else []
                )
        return states


def _deduplicate_spans(batches: Iterable[np.ndarray]) -> np.ndarray:
    batches = [batch for batch in batches if len(batch)]
    if not batches:
        return np.empty((0, 2), np.int64)
    starts, ends = np.concatenate(batches).T
    return np.column_stack(np.divmod(np.unique(starts << 32 | ends), 1 << 32))


def _drop_nested_spans(spans: np.ndarray) -> np.ndarray:
    spans = spans[np.lexsort((-spans[:, 1], spans[:, 0]))]
    prev_max_end = np.maximum.accumulate(np.append(0, spans[:, 1]))[:-1]
    return spans[spans[:, 1] > prev_max_end]
