"""Detect benchmark contamination in documents with a prefix-filtered set join.

A *window* is a sequence of consecutive words from a benchmark item, treated as a set of short
shingles. A document that contains the window contains all of its shingles, so with shingles sorted
by ascending corpus frequency, the join prefix is just the rarest one. The scan emits only positions
where that shingle occurs. Full texts are never shuffled, and the benchmark is never collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shiftledger.llm.arrays import expand_counts, find_runs, to_lists, to_struct
from shiftledger.llm.bloom import BloomFilter, build_bloom_filter
from shiftledger.llm.documents import text_key, exclude_documents
from shiftledger.llm.text import (
    PUNCTUATION_TABLE,
    Words,
    chunks,
    shingle_hashes,
    text_column,
)
from shiftledger.operators.skew import broadcast_or_salted_lookup
from shiftledger.sources.workspace import materialize, scratch_folder

# Candidate positions in each block of this many words are emitted together with one shared context.
_PASSAGE_WORDS = 64
_PASSAGES_PER_BATCH = 1024

_PASSAGE_SCHEMA = (
    "struct<context_start: long, context: array<string>, "
    "probes: array<struct<shingle: long, place: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 4,
) -> DataFrame:
    """Find all document spans that match ``window_words`` consecutive words of a benchmark item.

    Shorter items must match in full. Text is tokenized on ASCII punctuation and whitespace, with
    A-Z lowercased. Returns one row per input row: ``doc_id``, ``text_key``, ``n_words``, the merged
    ``spans`` of matched words (0-based, end-exclusive), their total length ``n_hit``, and the
    distinct matching ``item_ids`` as sorted strings.

    Null texts have no words, and items without words match nothing. An item with a null
    ``item_id`` contributes to the spans but is not listed. Other columns are ignored, and empty
    input gives empty output. A task needs up to about 200 bytes per word of its longest text.
    """
    shingle_words = min(shingle_words, window_words)
    with scratch_folder(docs.sparkSession) as scratch:
        windows = materialize(
            _build_windows(benchmark, window_words, shingle_words), scratch
        )
        n_windows, widths = windows.agg(
            count("*"), collect_set(least("length", lit(shingle_words)))
        ).first()
        shingles = windows.select(
            "window", "length", posexplode("shingles").alias("offset", "shingle")
        )
        item_bloom = build_bloom_filter(shingles.select("shingle"), n_windows)
        prefixes = materialize(
            _select_prefix_shingles(
                shingles, _count_shingles(docs, item_bloom, widths)
            ),
            scratch,
        )

        prefix_bloom = build_bloom_filter(prefixes.select("shingle"), n_windows)
        margins = {w: window_words - w if w == shingle_words else 0 for w in widths}
        scanned = materialize(_scan_passages(docs, prefix_bloom, margins), scratch)
        hits = materialize(
            _verify_candidates(_probes(scanned, window_words), prefixes, scratch),
            scratch,
        )

        item_ids = windows.select("window", "item_id")
        matched_items = (
            broadcast_or_salted_lookup(
                hits, item_ids, ["window"], ["row", "start"], scratch=scratch
            )
            .groupBy("row")
            .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        )
        word_counts = scanned.filter(col("n_words").isNotNull())
        contamination = word_counts.join(
            _merge_spans(hits).join(matched_items, "row"), "row", "left"
        )
        return materialize(
            contamination.select(
                "doc_id",
                "text_key",
                "n_words",
                coalesce("n_hit", lit(0)).alias("n_hit"),
                coalesce("spans", array()).alias("spans"),
                coalesce("item_ids", array()).alias("item_ids"),
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any benchmark window, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window_words)
    return exclude_documents(docs, contamination.filter(col("n_hit") > 0))


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per sliding window of each item, with its text, word count and shingles."""

    def tokenize_and_shingle(texts: pa.Array) -> pa.Array:
        words = Words(texts, PUNCTUATION_TABLE)
        hashes = words.hashes()
        shingles = shingle_hashes(hashes, words.offsets, shingle_words)
        for width in range(1, shingle_words):
            item_starts = words.offsets[:-1][words.counts == width]
            shingles[item_starts] = shingle_hashes(hashes, words.offsets, width)[
                item_starts
            ]
        return to_struct(
            words=to_lists(words.counts, words.strings()),
            shingles=to_lists(words.counts, shingles.view(np.int64)),
        )

    item = text_column(
        tokenize_and_shingle,
        "struct<words: array<string>, shingles: array<long>>",
        "text",
    )
    length = least(size("item.words"), lit(window_words))
    n_shingles = greatest(length - shingle_words + 1, lit(1))
    return (
        benchmark.select(col("item_id").cast("string"), item.alias("item"))
        .filter(length > 0)
        .withColumn("first", explode(sequence(lit(1), size("item.words") - length + 1)))
        .select(
            "item_id",
            array_join(F.slice("item.words", "first", length), " ").alias("window"),
            length.alias("length"),
            F.slice("item.shingles", "first", n_shingles).alias("shingles"),
        )
    )


def _filter_shingles(
    words: Words, bloom: BloomFilter, widths
) -> tuple[np.ndarray, ...]:
    """Return the positions, hashes and widths of shingles passing ``bloom``, sorted by position."""
    hashes = words.hashes()
    matches = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingles = shingle_hashes(hashes, words.offsets, width)
        positions = bloom.hits(shingles)
        matches.append(
            [
                positions,
                shingles[positions].view(np.int64),
                np.full(len(positions), width),
            ]
        )
    matches = np.concatenate(matches, axis=1)
    return tuple(matches[:, np.argsort(matches[0], kind="stable")])


def _count_shingles(
    docs: DataFrame, bloom: BloomFilter, widths: list[int]
) -> DataFrame:
    """Compute the corpus frequency of each shingle that passes the Bloom filter."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words = Words(batch["text"][chunk], PUNCTUATION_TABLE)
                shingles, n = np.unique(
                    _filter_shingles(words, bloom, widths)[1], return_counts=True
                )
                yield pa.record_batch({"shingle": shingles, "n": n})

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "shingle long, n long"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("n").alias("frequency"))


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select the rarest shingle of each distinct window.

    Windows with a shingle that is absent from the corpus cannot match and are dropped.
    """
    return (
        shingles.join(frequencies, "shingle", "left")
        .fillna(0, "frequency")
        .groupBy("window", "length")
        .agg(F.min(struct("frequency", "shingle", "offset")).alias("rarest"))
        .filter(col("rarest.frequency") > 0)
        .select("window", "length", "rarest.shingle", "rarest.offset")
    )


def _scan_passages(
    docs: DataFrame, bloom: BloomFilter, margins: dict[int, int]
) -> DataFrame:
    """Emit one ``n_words`` record per document and one per candidate ``passage``, keyed by ``row``.

    A passage holds the shingles in one block that pass the Bloom filter, plus all words their
    windows could cover. Row and batch sizes stay bounded regardless of the matches per text.
    """
    margin_by_width = np.array(
        [margins.get(width, 0) for width in range(max(margins, default=0) + 1)]
    )

    def scan_chunk(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = Words(rows["text"], PUNCTUATION_TABLE)
        doc_keys = rows.drop_columns("text")
        positions, shingles, widths = _filter_shingles(words, bloom, margins)
        doc_idx = words.text_of(positions)
        local_positions = positions - words.offsets[doc_idx]
        run_starts, counts = find_runs(doc_idx, local_positions // _PASSAGE_WORDS)
        passage_doc_idx = doc_idx[run_starts]
        bounds = words.offsets[passage_doc_idx], words.offsets[passage_doc_idx + 1]
        starts = np.minimum.reduceat(
            positions - margin_by_width[widths], run_starts
        ).clip(*bounds)
        ends = np.maximum.reduceat(
            positions + widths + margin_by_width[widths], run_starts
        ).clip(*bounds)
        passage_idx, word_offsets = expand_counts(ends - starts)
        passages = to_struct(
            context_start=starts - bounds[0],
            context=to_lists(
                ends - starts, words.strings(starts[passage_idx] + word_offsets)
            ),
            probes=to_lists(counts, to_struct(shingle=shingles, place=local_positions)),
        )

        def build_batch(
            keys: pa.RecordBatch, n_words: pa.Array, passage: pa.Array
        ) -> pa.RecordBatch:
            return keys.append_column("n_words", n_words).append_column(
                "passage", passage
            )

        yield build_batch(
            doc_keys, pa.array(words.counts), pa.nulls(len(rows), passages.type)
        )
        candidates = build_batch(
            doc_keys.take(passage_doc_idx),
            pa.nulls(len(passage_doc_idx), pa.int64()),
            passages,
        )
        for start in range(0, len(candidates), _PASSAGES_PER_BATCH):
            yield candidates.slice(start, _PASSAGES_PER_BATCH)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield from scan_chunk(batch[chunk])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, text_key long, n_words long, passage {_PASSAGE_SCHEMA}"
    row_id = monotonically_increasing_id().alias("row")
    return docs.select(row_id, "doc_id", text_key(), "text").mapInArrow(
        scan_partition, schema
    )


def _probes(scanned: DataFrame, window_words: int) -> DataFrame:
    """Explode materialized passages into one row per candidate shingle, trimming its context."""
    trim_offset = greatest(col("place") - col("context_start") - window_words, lit(0))
    probes = (
        scanned.select("row", "passage.*").select("*", inline("probes")).drop("probes")
    )
    return probes.withColumns(
        {
            "context": F.slice(
                "context", trim_offset.cast("int") + 1, 2 * window_words
            ),
            "context_start": col("context_start") + trim_offset,
        }
    )


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, scratch: str
) -> DataFrame:
    """Join on the prefix shingle, drop out-of-bounds windows, and keep exact word matches."""
    start = col("place") - col("offset")
    context_offset = (start - col("context_start")).cast("int")
    in_bounds = (context_offset >= 0) & (
        context_offset + col("length") <= size("context")
    )
    words = array_join(F.slice("context", context_offset + 1, "length"), " ")
    return (
        broadcast_or_salted_lookup(
            probes, prefixes, ["shingle"], ["row", "place"], scratch=scratch
        )
        .filter(when(in_bounds, words == col("window")))
        .select(
            "row", "window", start.alias("start"), (start + col("length")).alias("end")
        )
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent hits within each document."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hits.withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            F.sum(col("end") - col("start")).alias("n_hit"),
        )
    )
