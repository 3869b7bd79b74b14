"""Prune the document-shingle incidence matrix to the candidates for a similarity join.

A column with a single entry contributes to no overlap, and a row with too few remaining entries
cannot reach the minimum overlap for its size. Both are dropped before the matrix multiplication.
Each row is a distinct text. Texts and shingles are both identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from shiftledger.llm.arrays import (
    expand_counts,
    search_sorted_keys,
    find_runs,
    mix64,
    to_lists,
    to_struct,
)
from shiftledger.llm.documents import keep_documents
from shiftledger.llm.packets import (
    PacketLayout,
    Records,
    bucket_bits,
    coalesce_records,
    take,
)
from shiftledger.llm.text import (
    WHITESPACE_TABLE,
    Words,
    chunks,
    shingle_hashes,
    text_column,
)
from shiftledger.sources.workspace import materialize

# A shingle is hot if its row count, estimated from a sample, is at least HOT_ROWS and at least
# 1 / MAX_HOT_SHINGLES of all entries, which limits the number of hot shingles to MAX_HOT_SHINGLES.
# Sampling only affects how entries are partitioned, never which ones are kept.
SAMPLE_EVERY = 1024
HOT_ROWS = 8 * SAMPLE_EVERY
MAX_HOT_SHINGLES = 1 << 20


@dataclass(frozen=True)
class SimilarityRule:
    """Two sets of ``words``-word shingles match if their Jaccard index is at least ``percent``%."""

    words: int = 5
    percent: int = 80

    def min_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, which is also the smallest matching set size."""
        return (sizes.astype(np.int64) * self.percent + 99) // 100

    def links(
        self, overlaps: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 + self.percent) * overlaps >= self.percent * (
            sizes[:, None] + other_sizes
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and the concatenated sets, each sorted by hash."""
        words = Words(texts, WHITESPACE_TABLE)
        shingles = shingle_hashes(words.hashes(), words.offsets, self.words)
        counts = np.maximum(words.counts - self.words + 1, words.counts > 0)
        shingles = np.concatenate(
            [
                np.sort(shingles[start : start + n])
                for start, n in zip(words.offsets, counts)
            ]
        )
        text_idx = np.repeat(np.arange(len(texts)), counts)
        unique_idx, _ = find_runs(text_idx, shingles)
        return (
            np.bincount(text_idx[unique_idx], minlength=len(texts)),
            shingles[unique_idx],
        )


def profile_shingles(rule: SimilarityRule) -> Column:
    """Return each text's shingle set ``size`` and a small ``sample`` for detecting hot shingles."""

    def profile_texts(texts: pa.Array) -> pa.Array:
        sizes, shingles = rule.sets(texts)
        text_idx = np.repeat(np.arange(len(texts)), sizes)
        set_hashes = np.zeros(len(texts), np.uint64)
        np.add.at(set_hashes, text_idx, shingles)
        is_sampled = mix64(shingles + set_hashes[text_idx]) % SAMPLE_EVERY == 0
        sample_sizes = np.bincount(text_idx[is_sampled], minlength=len(texts))
        return to_struct(
            size=sizes,
            sample=to_lists(sample_sizes, shingles[is_sampled].view(np.int64)),
        )

    return text_column(profile_texts, "struct<size: long, sample: array<long>>", "text")


def find_candidate_rows(
    texts: DataFrame,
    profiles: DataFrame,
    representatives: DataFrame,
    rule: SimilarityRule,
    scratch: str,
) -> DataFrame:
    """Return ``text_key``, ``size`` and the shared ``columns`` of each row that may have a match.

    Columns are sorted rarest first, and matching rows always have a common column within their
    first ``prefix`` columns. Most rows are pruned on a subset of their entries before the rest is
    shuffled. The remaining rows are read from ``representatives``, which has one document per
    distinct text, so exact duplicates are never compared.
    """
    entries = profiles.agg(F.sum("size")).first()[0] or 0
    hot = _broadcast_hot_shingles(profiles, entries)
    candidates = materialize(_apply_prefix_filter(texts, rule, hot, entries), scratch)
    entries = candidates.agg(F.sum("size")).first()[0] or 0
    candidate_docs = materialize(
        representatives.join(candidates, "text_key", "semi"), scratch
    )
    return _rows(keep_documents(texts, candidate_docs), rule, hot, entries)


def _broadcast_hot_shingles(profiles: DataFrame, entries: int) -> Broadcast:
    """Broadcast the hot shingles, sorted by hash, with their estimated row counts."""
    hot = (
        profiles.select(explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg((F.count("*") * SAMPLE_EVERY).alias("rows"))
        .filter(col("rows") >= max(HOT_ROWS, entries // MAX_HOT_SHINGLES))
        .toArrow()
    )
    shingles = hot["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return profiles.sparkSession.sparkContext.broadcast(
        (shingles[order], hot["rows"].to_numpy()[order])
    )


def _apply_prefix_filter(
    texts: DataFrame, rule: SimilarityRule, hot: Broadcast, entries: int
) -> DataFrame:
    """Keep rows whose prefix, the first entries in hash order, has enough shared shingles to match.

    The prefix length is the maximum number of a row's shingles that a matching row can lack, plus
    an extension of a quarter of the minimum overlap. The prefixes of two matching rows therefore
    share at least as many shingles as the smaller of their extensions.
    """

    def prefix_extension(sizes: np.ndarray) -> np.ndarray:
        return (rule.min_overlap(sizes) + 3) // 4

    def prefix_length(sizes: np.ndarray) -> np.ndarray:
        return sizes - rule.min_overlap(sizes) + prefix_extension(sizes)

    def count_per_row(shared: Records) -> pa.Table:
        starts, counts = find_runs(shared["text_key"])
        keys = shared["text_key"][starts]
        sizes = shared["size"][starts]
        min_shared = prefix_extension(rule.min_overlap(sizes))
        return pa.table(
            {"text_key": keys, "size": sizes, "needed": min_shared, "shared": counts}
        )

    schema = "text_key long, size int, needed long, shared long"
    return (
        _map_shared_entries(
            texts,
            rule,
            prefix_length,
            hot,
            int(prefix_length(np.array(entries))),
            count_per_row,
            schema,
        )
        .groupBy("text_key", "size", "needed")
        .agg(F.sum("shared").alias("shared"))
        .filter(col("shared") >= col("needed"))
        .select("text_key", "size")
    )


def _rows(
    texts: DataFrame, rule: SimilarityRule, hot: Broadcast, entries: int
) -> DataFrame:
    fields = {
        "text_key": np.int64,
        "size": np.int32,
        "shingle": np.uint64,
        "height": np.float32,
    }
    row_layout = PacketLayout(fields, bucket_bits(entries))

    def pack_by_row(shared: Records) -> pa.Table:
        return pa.table(row_layout.pack(shared, shared["text_key"]))

    def assemble_rows(packets: pa.Table) -> pa.Table:
        shared = row_layout.unpack(packets)
        order = np.argsort(shared["text_key"], kind="stable")
        starts, counts = find_runs(shared["text_key"][order])
        sizes = shared["size"][order[starts]]
        prefix_lengths = counts - rule.min_overlap(sizes) + 1
        is_candidate = prefix_lengths > 0
        columns = [np.empty(0, np.uint64)]
        for start, count in zip(starts[is_candidate], counts[is_candidate]):
            row = take(shared, order[start : start + count])
            columns.append(row["shingle"][np.lexsort((row["shingle"], row["height"]))])
        return pa.table(
            {
                "text_key": shared["text_key"][order[starts[is_candidate]]],
                "size": sizes[is_candidate].astype(np.int64),
                "prefix": prefix_lengths[is_candidate].astype(np.int32),
                "columns": to_lists(
                    counts[is_candidate], np.concatenate(columns).view(np.int64)
                ),
            }
        )

    return (
        _map_shared_entries(
            texts,
            rule,
            lambda sizes: sizes,
            hot,
            entries,
            pack_by_row,
            row_layout.schema,
        )
        .groupBy("bucket")
        .applyInArrow(
            assemble_rows, "text_key long, size long, prefix int, columns array<long>"
        )
    )


def _map_shared_entries(
    texts: DataFrame,
    rule: SimilarityRule,
    prefix_length: Callable[[np.ndarray], np.ndarray],
    hot: Broadcast,
    entries: int,
    map_fn: Callable[[Records], pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle each row's prefix entries by column and apply ``map_fn`` to the shared ones.

    A row's prefix is its first ``prefix_length(size)`` entries. ``map_fn`` receives the entries
    sorted by row, each with its column's document frequency in ``height``. Hot columns are already
    known to be shared, so their entries are partitioned by row key to avoid skew.
    """
    fields = {"shingle": np.uint64, "text_key": np.int64, "size": np.int32}
    column_layout = PacketLayout(fields, bucket_bits(entries))

    def iter_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for keys, texts in _iter_distinct_texts(batches):
            sizes, shingles = rule.sets(texts)
            text_idx, positions = expand_counts(prefix_length(sizes))
            starts = np.cumsum(sizes) - sizes
            yield {
                "shingle": shingles[starts[text_idx] + positions],
                "text_key": keys[text_idx],
                "size": sizes.astype(np.int32)[text_idx],
            }

    def pack_by_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in coalesce_records(iter_prefixes(batches)):
            # Prefixes contain only low hash values, so rehash them to spread over all buckets.
            partition_keys = mix64(records["shingle"])
            hot_entries, _ = search_sorted_keys(hot.value[0], records["shingle"])
            partition_keys[hot_entries] = records["text_key"][hot_entries].view(
                np.uint64
            )
            yield column_layout.pack(records, partition_keys)

    def process_bucket(packets: pa.Table) -> pa.Table:
        return map_fn(_filter_shared_entries(column_layout.unpack(packets), *hot.value))

    packets_df = texts.select("text_key", "text").mapInArrow(
        pack_by_column, column_layout.schema
    )
    return packets_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def _iter_distinct_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield chunks of keys and texts, deduplicated by ``text_key`` within the task."""
    seen: set[int] = set()
    for batch in batches:
        for chunk in chunks(batch["text"]):
            keys = batch["text_key"][chunk].to_pylist()
            unseen = {key: index for index, key in enumerate(keys) if key not in seen}
            seen.update(unseen)
            if unseen:
                yield np.array(list(unseen)), batch["text"][chunk].take(
                    list(unseen.values())
                )


def _filter_shared_entries(
    entries: Records, hot: np.ndarray, hot_doc_freqs: np.ndarray
) -> Records:
    shingles = np.sort(entries["shingle"])
    repeated = np.sort(np.append(shingles[1:][shingles[1:] == shingles[:-1]], hot))
    entries = take(
        entries,
        search_sorted_keys(repeated[find_runs(repeated)[0]], entries["shingle"])[0],
    )

    # Deduplicate, since copies of a text in different tasks emit the same entries.
    entry_keys = mix64(entries["shingle"]) + entries["text_key"].view(np.uint64)
    order = np.argsort(entry_keys)
    entries = take(entries, order[find_runs(entry_keys[order])[0]])

    _, column_idx, doc_freqs = np.unique(
        entries["shingle"], return_inverse=True, return_counts=True
    )
    entries["height"] = doc_freqs[column_idx]
    hot_entries, hot_idx = search_sorted_keys(hot, entries["shingle"])
    entries["height"][hot_entries] = hot_doc_freqs[hot_idx]
    entries = take(entries, entries["height"] > 1)
    return take(entries, np.argsort(entries["text_key"]))
