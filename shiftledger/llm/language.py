"""Identify a text's language from the rank order of its character n-grams.

Implements Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994). Letters are lowercased,
and each run of other characters is collapsed to one space. N-grams are stored as 32-bit hashes,
and frequency ties are broken by hash.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    make_valid_utf8,
    row_number,
    sort_array,
    struct,
)

from shiftledger.llm.arrays import (
    GOLDEN_GAMMA,
    expand_counts,
    search_sorted_keys,
    counts_to_offsets,
    find_runs,
    mix64,
    to_struct,
)
from shiftledger.llm.text import (
    CharacterTable,
    chunks,
    code_points,
    text_column,
    encode_utf8,
)

UNDETERMINED = "und"

# Profiles are sent to every task, so a label column with more distinct values is rejected.
MAX_LANGUAGES = 1000

_CHUNK_BYTES = 1 << 16
_GRAM_BITS = 32
_GRAM_MASK = (1 << _GRAM_BITS) - 1
_RANKS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or ``size`` if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def predict(self, text: Column | str, text_profile_size: int = 300) -> Column:
        """Predict the full text's language as a struct of ``lang_pred``, ``score`` and ``margin``.

        The out-of-place distance to a language is the sum of rank differences over the text's most
        frequent n-grams, with the profile size as the penalty for a missing n-gram. The nearest
        language is chosen, with ties broken by name. ``score`` is 1 minus the distance divided by
        its maximum, and ``margin`` is the gap to the second-best score. Returns ``und`` with score
        0 if the text is null or has no letters, or if there are no profiles.
        """
        char_table = CharacterTable(_encode_character, np.int32)
        labels = pa.array([*self.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> pa.Array:
            keys, has_letter = _gram_keys(texts, char_table, self.longest_gram)
            scores = self._closeness(
                *_rank_top_grams(keys, len(texts), text_profile_size), len(texts)
            )
            best_idx = np.where(has_letter, scores.argmax(axis=1), len(self.languages))
            second_score, best_score = (
                np.sort(scores, axis=1)[:, -2:] * has_letter[:, None]
            ).T
            return to_struct(
                lang_pred=labels.take(best_idx),
                score=best_score,
                margin=best_score - second_score,
            )

        schema = "struct<lang_pred: string, score: double, margin: double>"
        return text_column(predict_batch, schema, make_valid_utf8(text), _CHUNK_BYTES)

    def _closeness(self, text_idx, grams, ranks, n_texts: int) -> np.ndarray:
        """Return the text-by-language score matrix, padded with two trailing columns of zeros."""
        raw_scores = np.zeros((n_texts, len(self.languages) + 2))
        matched_idx, profile_rows = search_sorted_keys(self.grams, grams)
        batch_size = _RANKS_PER_BATCH // raw_scores.shape[1]
        for start in range(0, len(matched_idx), batch_size):
            batch_idx = matched_idx[start : start + batch_size]
            profile_ranks = self.ranks[profile_rows[start : start + batch_size]].astype(
                np.int32
            )
            out_of_place = np.minimum(
                np.abs(profile_ranks - ranks[batch_idx, None]), self.size
            )
            gram_scores = (self.size - out_of_place) * (profile_ranks < self.size)
            text_starts, _ = find_runs(text_idx[batch_idx])
            raw_scores[text_idx[batch_idx[text_starts]], :-2] += np.add.reduceat(
                gram_scores, text_starts
            )
        return (
            raw_scores
            / (self.size * np.bincount(text_idx, minlength=n_texts).clip(min=1))[
                :, None
            ]
        )


def learn_profiles(
    docs: DataFrame, size: int = 1000, longest_gram: int = 3
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang``, counted over all its texts.

    Rows with no language label or no letters are ignored. Duplicate rows are counted each time.
    """

    def count_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        char_table = CharacterTable(_encode_character, np.int32)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                grams, totals = _count_grams(texts, char_table, longest_gram)
                labels = pa.repeat(language, len(grams))
                yield pa.record_batch({"lang": labels, "gram": grams, "n": totals})

    frequency_window = Window.partitionBy("lang").orderBy(desc("n"), "gram")
    profiles = (
        docs.filter(col("lang").isNotNull())
        .select(col("lang").cast("string"), make_valid_utf8("text").alias("text"))
        .mapInArrow(count_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", "gram", row_number().over(frequency_window).alias("rank"))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"].alias("grams"))
        .orderBy("lang")
        .head(MAX_LANGUAGES + 1)
    )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    grams = np.unique(
        np.array([gram for row in profiles for gram in row.grams], np.uint64)
    )
    ranks = np.full((len(grams), len(profiles)), size, np.min_scalar_type(size))
    for lang_idx, row in enumerate(profiles):
        ranks[grams.searchsorted(np.array(row.grams, np.uint64)), lang_idx] = range(
            len(row.grams)
        )
    return LanguageProfiles(
        [row.lang for row in profiles], grams, ranks, size, longest_gram
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``margin`` for each row, using only its text.

    Empty input produces empty output. A task needs about 100 bytes of memory per character of its
    longest text.
    """
    return docs.select("doc_id", profiles.predict("text").alias("p")).select(
        "doc_id", "p.*"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: list[str] | None = None,
    min_score: float = 0.2,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) that score at least ``min_score``.

    If there are no profiles, no prediction is possible and all rows are kept.
    """
    if not profiles.languages:
        return docs
    predictions = docs.select(
        struct("*").alias("row"), profiles.predict("text").alias("p")
    )
    is_target_language = col("p.lang_pred").isin(languages or profiles.languages)
    return predictions.filter(
        is_target_language & (col("p.score") >= min_score)
    ).select("row.*")


def _encode_character(character: str) -> int:
    """Return 0 for a separator, else twice the lowercase code point, plus 1 if it is not a mark."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


def _gram_keys(texts: pa.Array, char_table: CharacterTable, longest_gram: int):
    """Return n-gram keys (text index in the high bits, hash in the low) and a has-letter mask."""
    padded = pc.binary_join_element_wise(" ", texts.cast(pa.string()).fill_null(""), "")
    char_codes = char_table[code_points(encode_utf8(padded, " ")[0])]
    offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy() + 1)
    has_letter = np.bitwise_or.reduceat(char_codes, offsets[:-1]) & 1 == 1

    keep_mask = char_codes != 0
    keep_mask[1:] |= char_codes[:-1] != 0
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    char_hashes = mix64(char_codes[keep_mask].astype(np.uint64) + GOLDEN_GAMMA)
    text_bits = np.repeat(np.arange(len(texts), dtype=np.uint64) << _GRAM_BITS, lengths)

    keys, hashes = [], char_hashes
    for end_offset in range(longest_gram):
        key_prefixes = text_bits[: len(hashes)]
        keys.append(
            (key_prefixes | hashes >> _GRAM_BITS)[
                key_prefixes == text_bits[end_offset:]
            ]
        )
        hashes = hashes[:-1] * GOLDEN_GAMMA + char_hashes[end_offset + 1 :]
    return np.concatenate(keys), has_letter


def _count_grams(texts: pa.Array, char_table: CharacterTable, longest_gram: int):
    """Return the distinct n-grams across all texts and their total counts."""
    grams, counts = [], []
    for chunk in chunks(texts, _CHUNK_BYTES):
        hashes = np.sort(
            _gram_keys(texts[chunk], char_table, longest_gram)[0].astype(np.uint32)
        )
        starts, lengths = find_runs(hashes)
        grams.append(hashes[starts])
        counts.append(lengths)
    unique_grams, group_idx = np.unique(np.concatenate(grams), return_inverse=True)
    return unique_grams.astype(np.int64), np.bincount(
        group_idx, np.concatenate(counts)
    ).astype(np.int64)


def _rank_top_grams(keys: np.ndarray, n_texts: int, size: int):
    """Return the text index, hash and rank of each text's ``size`` most frequent n-grams."""
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts]
    # Sort by text, descending count and hash. Only a single-text chunk can need all 32 count bits.
    count_bits = 32 - (n_texts - 1).bit_length()
    inverted_counts = ((1 << count_bits) - 1 - counts).view(np.uint64)
    ranked = np.sort(
        (keys >> _GRAM_BITS << count_bits | inverted_counts) << _GRAM_BITS
        | keys & _GRAM_MASK
    )
    offsets = keys.searchsorted(np.arange(n_texts + 1, dtype=np.uint64) << _GRAM_BITS)
    text_idx, rank = expand_counts(np.minimum(np.diff(offsets), size))
    return (
        text_idx,
        ranked[offsets[text_idx] + rank] & _GRAM_MASK,
        rank.astype(np.int32),
    )
