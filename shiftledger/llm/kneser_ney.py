"""An interpolated modified Kneser-Ney language model, trained in Spark and memory-mapped by tasks.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Orders are counted from highest to lowest, each with one pass and one shuffle on the n-gram hash.
No n-grams are pruned. The statistics Kneser-Ney needs about *distinct* longer n-grams come from the
next higher order's table: each of the c occurrences of a longer n-gram contributes 1/c. Nothing
is grouped by context, so even a word that precedes a third of all others is not a hot key.
A table too large for one machine is memory-mapped shard by shard after a shuffle; see ``lookups``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from shiftledger.llm.arrays import distinct, expand_counts, counts_to_offsets
from shiftledger.llm.hash_arrays import group_by_shard, encode_shard
from shiftledger.llm.lookups import (
    Chunks,
    Lookup,
    StoredTable,
    map_with_lookups,
    store_table,
)
from shiftledger.llm.packets import PacketLayout, Records, bucket_bits, coalesce_records
from shiftledger.llm.text import WHITESPACE_TABLE, Words, shingle_hashes
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.workspace import (
    new_folder_path,
    eager_shuffle_cleanup,
    scratch_folder,
    unique_name,
)

# Discounts for counts of 1, 2 and 3+, used when the counts of counts give no usable estimate.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Values stored per n-gram: its raw count, its Kneser-Ney count and, as a context, the sum of its
# continuations' Kneser-Ney counts and the mass that discounting removes from that sum.
_VALUE_FIELDS = ("seen", "count", "total", "freed")

_BEGIN, _END = np.uint64(1), np.uint64(2)
_BYTES_PER_NGRAM = 10


@dataclass(frozen=True)
class Order:
    """The n-gram table for one order, with its discounts for counts 0 to 3 and overall totals."""

    table: StoredTable | None
    discounts: np.ndarray
    n_grams: int
    seen: int
    total: int
    freed: float

    def discount(self, counts: np.ndarray) -> np.ndarray:
        return self.discounts[np.minimum(counts, 3).astype(np.intp)]

    def for_tasks(self) -> "Order":
        """Return a copy without the table, which tasks access through a lookup instead."""
        return replace(self, table=None)


class _Tokens:
    """A batch of tokenized texts, each wrapped in begin and end tokens."""

    def __init__(self, texts: pa.Array):
        words = Words(texts, WHITESPACE_TABLE)
        lengths = words.counts + 2
        self.offsets = counts_to_offsets(lengths)
        self.place = expand_counts(lengths)[1].astype(np.int32)
        self.left = np.repeat(lengths.astype(np.int32), lengths) - self.place
        self._hashes = np.where(self.place == 0, _BEGIN, _END)
        self._hashes[(self.place > 0) & (self.left > 1)] = words.hashes()

    def from_each(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each token, truncated at the end of its text."""
        return shingle_hashes(self._hashes, self.offsets, length)


def train_language_model(
    docs: DataFrame, order: int = 3, folder: str | None = None
) -> list[Order]:
    """Count all n-grams of up to ``order`` words and return the orders, unigrams first.

    Words are split on ASCII whitespace, with A-Z lowercased. A null text is treated as empty and
    has only an end token. Duplicate rows are counted each time. Tables are written to new
    subfolders of ``folder`` or, by default, kept in the shared work folder until the application
    exits.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    if folder is None:
        folder = new_folder_path(spark, "language-model")
        fs = FileSystem(spark, folder)
        fs.make_folder(folder)
        fs.remove(folder, at_exit=True)
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    bits = bucket_bits(text_bytes // _BYTES_PER_NGRAM)
    orders: list[Order] = []
    with eager_shuffle_cleanup(spark):
        for length in range(order, 0, -1):
            path = f"{folder}/{unique_name(f'order-{length}')}"
            with scratch_folder(spark) as scratch:
                shards = _count_ngrams(
                    texts, length, orders[0] if orders else None, bits, scratch
                )
                orders.insert(
                    0,
                    _summarize_order(
                        store_table(shards, path, bits, len(_VALUE_FIELDS))
                    ),
                )
    return orders


def score_documents(
    docs: DataFrame, model: list[Order], smoothing: float = 0.1
) -> DataFrame:
    """Score the full text of each row, without a shuffle if workers can memory-map the model.

    Returns ``doc_id``, ``n_tokens`` (including the end token), ``n_known`` (tokens seen in
    training), the model's ``log10_probability`` and ``perplexity``, and
    ``unigram_log10_probability`` from raw word counts with additive ``smoothing``. All
    out-of-vocabulary words are treated as one unknown word. A null text is treated as empty, and
    other columns are ignored. A model trained on no texts assigns probability 1 to everything.
    """
    orders = [order.for_tasks() for order in model]

    def get_lookup_keys(texts: pa.Array) -> Iterator[np.ndarray]:
        return map(_Tokens(texts).from_each, range(1, len(orders) + 1))

    def score_chunks(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        for chunk, lookups in chunks:
            columns = _score_tokens(_Tokens(chunk["text"]), orders, lookups, smoothing)
            yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, n_known long, "
        "log10_probability double, unigram_log10_probability double"
    )
    perplexity = F.pow(10.0, -col("log10_probability") / col("n_tokens"))
    tables = [order.table for order in model]
    scored = map_with_lookups(
        docs.select("doc_id", "text"), tables, get_lookup_keys, score_chunks, schema
    )
    return scored.withColumn("perplexity", perplexity)


def _score_tokens(
    tokens: _Tokens, model: list[Order], lookups: list[Lookup], smoothing: float
) -> dict[str, np.ndarray]:
    """Score each text, interpolating token probabilities order by order from a uniform base."""

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[tokens.offsets[:-1]] = 0
        return np.add.reduceat(values, tokens.offsets[:-1])

    unigrams = model[0]
    uniform = 1 / (unigrams.n_grams + 1)
    raw_count, count, total, discount_mass = lookups[0](tokens.from_each(1))
    unigram_log_probs = sum_per_text(
        np.log10((raw_count + smoothing) / (unigrams.seen + smoothing / uniform))
    )
    n_known = sum_per_text(raw_count > 0)
    probs = np.full(len(raw_count), uniform)
    if unigrams.total:
        probs = (
            count - unigrams.discount(count) + unigrams.freed * uniform
        ) / unigrams.total

    for context_len, order in enumerate(model[1:], 1):
        # An n-gram that would run past the end of its text has no context in the next lower order.
        _, count, *context_stats = lookups[context_len](
            tokens.from_each(context_len + 1)
        )
        numerator = (count - order.discount(count))[:-context_len] + discount_mass[
            :-context_len
        ] * probs[context_len:]
        np.divide(
            numerator,
            total[:-context_len],
            out=probs[context_len:],
            where=total[:-context_len] > 0,
        )
        total, discount_mass = context_stats
    return {
        "n_tokens": np.diff(tokens.offsets) - 1,
        "n_known": n_known,
        "log10_probability": sum_per_text(np.log10(probs)),
        "unigram_log10_probability": unigram_log_probs,
    }


def _count_ngrams(
    texts: DataFrame, length: int, higher_order: Order | None, bits: int, scratch: str
) -> DataFrame:
    """Count one order's n-grams into shards, each with partial sums for the order's statistics."""
    fields = _VALUE_FIELDS if higher_order else _VALUE_FIELDS[:1]
    # The same combinations of values tend to repeat, so they compress best stored as one record.
    values_dtype = np.dtype([(name, np.float32) for name in fields])
    packet_layout = PacketLayout({"hash": np.uint64, "values": values_dtype}, bits)
    tables, higher_order_stats = (
        ([higher_order.table], higher_order.for_tasks()) if higher_order else ([], None)
    )

    def get_lookup_keys(texts: pa.Array) -> list[np.ndarray]:
        return [_Tokens(texts).from_each(length + 1)]

    def iter_contributions(chunks: Chunks) -> Iterator[Records]:
        for chunk, lookups in chunks:
            yield _ngram_contributions(
                _Tokens(chunk["text"]), length, higher_order_stats, lookups
            )

    def pack_sums(sums: Records) -> pa.RecordBatch:
        values = np.rec.fromarrays([sums.pop(name) for name in fields], values_dtype)
        return packet_layout.pack(
            {"hash": sums["hash"], "values": values}, sums["hash"]
        )

    def unpack_sums(packets: pa.Table) -> Records:
        records = packet_layout.unpack(packets)
        return {
            "hash": records["hash"],
            **{name: records["values"][name] for name in fields},
        }

    def pre_aggregate(chunks: Chunks) -> Iterator[pa.RecordBatch]:
        return map(
            pack_sums, map(_sum_by_hash, coalesce_records(iter_contributions(chunks)))
        )

    def build_shard(packets: pa.Table) -> pa.Table:
        ngrams = _sum_by_hash(unpack_sums(packets))
        ngrams.setdefault("count", ngrams["seen"])
        values = np.zeros((len(_VALUE_FIELDS), len(ngrams["hash"])))
        for value, name in zip(values, _VALUE_FIELDS):
            value[:] = np.round(ngrams.pop(name, 0), 6 if name == "freed" else 0)
        raw_count, count = values[:2]
        counts_of_counts = np.bincount(
            np.minimum(count, 5).astype(np.intp), minlength=6
        )[1:]
        return pa.table(
            {
                "shelf": packets["shelf"][:1],
                "bucket": packets["bucket"][:1],
                "data": [encode_shard(ngrams["hash"], values, bits)],
                "sums": [[int(raw_count.sum()), int(count.sum()), *counts_of_counts]],
            }
        )

    packets_df = map_with_lookups(
        texts, tables, get_lookup_keys, pre_aggregate, packet_layout.schema, scratch
    )
    schema = "shelf long, bucket long, data binary, sums array<long>"
    return group_by_shard(packets_df, bits).applyInArrow(build_shard, schema)


def _ngram_contributions(
    tokens: _Tokens, length: int, higher_order: Order | None, lookups: list[Lookup]
) -> Records:
    """Return each n-gram occurrence's contribution to that n-gram's stored values."""
    # On its own, the begin token is only used as a context.
    contributions = {"seen": tokens.place + length > 1}
    if higher_order:
        higher_raw_count, higher_count = lookups[0](tokens.from_each(length + 1))[:2]
        weight = 1 / np.maximum(higher_raw_count, 1)
        # An n-gram at the start of a text has no left extension, so it keeps its raw count.
        contributions["count"] = np.where(
            tokens.place == 0, contributions["seen"], np.roll(weight, 1)
        )
        contributions["total"] = higher_count * weight
        contributions["freed"] = higher_order.discount(higher_count) * weight
    is_complete = tokens.left >= length
    values = {
        name: value.astype(np.float32)[is_complete]
        for name, value in contributions.items()
    }
    return {"hash": tokens.from_each(length)[is_complete], **values}


def _sum_by_hash(records: Records) -> Records:
    """Sum the value fields by hash, returning one record per hash in sorted order."""
    hashes, group_idx = distinct(records["hash"])
    sums = {
        name: np.bincount(group_idx, records[name])
        for name in _VALUE_FIELDS
        if name in records
    }
    return {"hash": hashes, **sums}


def _summarize_order(table: StoredTable) -> Order:
    sums = table.shards.agg(*(F.sum(col("sums")[index]) for index in range(7))).first()
    raw_count, total, *counts_of_counts = (value or 0 for value in sums)
    discounts = np.array([0, *_discounts(counts_of_counts)])
    discount_mass = float(discounts[[1, 2, 3, 3, 3]] @ counts_of_counts)
    return Order(
        table, discounts, sum(counts_of_counts), raw_count, total, discount_mass
    )


def _discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts[:4]):
        return FALLBACK_DISCOUNTS
    base = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * base * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS
