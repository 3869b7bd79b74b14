"""Vectorized word and character operations on batches of texts, and an Arrow UDF wrapper."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shiftledger.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    counts_to_offsets,
    release_memory,
    mix64,
)

CHUNK_BYTES = 1 << 19
CHUNK_TEXTS = 1 << 10

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z, then maps every separator to a space."""
    separators = set(separators)
    return bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


# Split words on ASCII whitespace, or on every non-alphanumeric ASCII character.
WHITESPACE_TABLE = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of a batch that fit in the CPU cache. Individual texts are never split.

    Memory freed while processing the chunks is released after the last one.
    """
    offsets = counts_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + CHUNK_TEXTS)
        yield slice(start, stop)
        start = stop
    release_memory()


def text_column(
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    text: Column | str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` chunk by chunk as an Arrow UDF, returning one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunks(texts, max_bytes)]
        )

    # Marked nondeterministic only to stop Spark re-evaluating the UDF in each filter that uses it.
    return arrow_udf(apply_in_chunks, data_type).asNondeterministic()(text)


def encode_utf8(texts: pa.Array, suffix: str = "") -> tuple[bytes, np.ndarray]:
    """Append ``suffix`` to each text and return all bytes and offsets. Nulls count as empty."""
    suffixed = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), suffix, ""
    )
    offsets = np.frombuffer(suffixed.buffers()[1], np.int32, len(suffixed) + 1).astype(
        np.int64
    )
    return suffixed.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build an Arrow string array from UTF-8 bytes and offsets."""
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    return pa.StringArray.from_buffers(len(offsets) - 1, *buffers)


def code_points(data: bytes) -> np.ndarray:
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


class CharacterTable:
    """A lazily populated lookup table that memoizes a per-character function by code point."""

    def __init__(self, function: Callable[[str], int], dtype: type):
        self._function = function
        self._values = np.empty(0, dtype)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        padding = int(codes.max(initial=0)) + 1 - len(self._values)
        if padding > 0:
            self._values = np.pad(self._values, (0, padding), constant_values=-1)
        values = self._values.take(codes)
        if values.min(initial=0) >= 0:
            return values
        for code in np.unique(codes[values < 0]):
            self._values[code] = self._function(chr(code))
        return self._values.take(codes)


class Words:
    """The lowercased words of a batch of texts, stored as a flat sequence.

    Text ``t`` has ``counts[t]`` words, at indices ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        data, text_offsets = encode_utf8(texts, " ")
        self._bytes = np.frombuffer(
            data.translate(translation_table) + b" " * 8, np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self._bytes != _SPACE, prepend=False))
        self._starts = boundaries[::2].copy()
        self._lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, indices, "right") - 1

    def strings(self, indices: np.ndarray | None = None) -> pa.StringArray:
        """Return the words at ``indices`` as strings, or all words by default."""
        if indices is None:
            return strings(
                self._bytes[self._bytes != _SPACE], counts_to_offsets(self._lengths)
            )
        word_idx, byte_offsets = expand_counts(self._lengths[indices])
        word_bytes = self._bytes[self._starts[indices][word_idx] + byte_offsets]
        return strings(word_bytes, counts_to_offsets(self._lengths[indices]))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``length`` bytes.

        The prefix is the first ``length`` bytes, and ``length`` must be at most eight.
        """
        indices = np.flatnonzero(self._lengths >= length)
        return indices, mix64(
            self._eight_bytes()[self._starts[indices]] & _LOW_BYTE_MASKS[length]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in eight-byte blocks."""
        blocks = self._eight_bytes()
        starts = self._starts
        lengths = self._lengths
        heads = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_counts(tail_counts)
        word_idx = long_words[word_idx]
        offsets = 8 * (block_idx + 1)
        tails = (
            blocks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        tails = mix64(tails ^ mix64(offsets.view(np.uint64)))
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tails, counts_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def _eight_bytes(self) -> np.ndarray:
        """Return a sliding view of the eight bytes at each offset as a little-endian uint64."""
        return np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
    combined = hashes.copy()
    for step in range(1, width):
        shifted = np.zeros_like(hashes)
        shifted[:-step] = hashes[step:]
        near_end = (offsets[1:, None] - np.arange(1, step + 1)).ravel()
        shifted[near_end[near_end >= 0]] = 0
        combined *= GOLDEN_GAMMA
        combined += shifted
    return mix64(combined)
