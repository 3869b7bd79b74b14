"""Vectorized pre-tokenization for byte-level BPE tokenizers.

A pre-token is a run of letters, digits or other symbols, with its leading space; a run of
whitespace; an English contraction; or one of the tokenizer's added tokens. BPE tokens never cross
a pre-token boundary.
"""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shiftledger.llm.text import CharacterTable, code_points, strings, encode_utf8

# The contractions that byte-level tokenizers split off after an apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _DIGIT, _SIGN, _WHITE = range(4)


class PreTokenizer:
    """Reproduces the pre-tokenization of ``tokenizer``. Only plain byte-level BPE is supported."""

    def __init__(self, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if (
            not isinstance(pre_tokenizer, ByteLevel)
            or not pre_tokenizer.use_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
            or any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        longest_first = sorted(
            (token.content.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if added_tokens
            else None
        )
        self._kinds = CharacterTable(_classify_character, np.int8)

    def split(self, texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
        """Return a flat array of all pre-tokens and the pre-token count of each text."""
        data, text_offsets = encode_utf8(texts)
        raw = np.frombuffer(data, np.uint8)
        char_to_byte = np.flatnonzero(np.append(raw & 0xC0 != 0x80, True))
        byte_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist() if self._added else ())
            for match in self._added.finditer(data, start, end)
        ]
        added_spans = char_to_byte.searchsorted(
            np.array(byte_spans, np.int64).reshape(-1, 2)
        )

        hard_boundaries = np.zeros(len(char_to_byte), bool)
        hard_boundaries[char_to_byte.searchsorted(text_offsets)] = hard_boundaries[
            added_spans
        ] = True
        codes = code_points(data)
        boundaries = _find_boundaries(codes, self._kinds[codes], hard_boundaries)
        for start, end in added_spans:
            boundaries[start + 1 : end] = False
        offsets = char_to_byte[np.flatnonzero(boundaries)]
        return strings(raw, offsets), np.diff(offsets.searchsorted(text_offsets))


def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, so the result matches its Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


def _find_boundaries(
    codes: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token start positions. No pre-token crosses ``hard_boundaries``."""
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        codes[:-1] != ord(" ")
    )
    # Split off the last character of a whitespace run if more text follows it.
    is_whitespace = char_classes == _WHITE
    boundaries[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]

    apostrophes = np.flatnonzero((codes == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~hard_boundaries[starts + offset]]
            starts = starts[codes[starts + offset] == ord(letter)]
        boundaries[starts + 1] = False
        boundaries[starts + 1 + len(suffix)] = True
    return boundaries
