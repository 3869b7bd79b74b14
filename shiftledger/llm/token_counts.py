"""Count a corpus's tokens while running BPE only once for each distinct pre-token."""

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from shiftledger.llm.arrays import to_lists, to_struct
from shiftledger.llm.frequent import most_frequent
from shiftledger.llm.pre_tokens import PreTokenizer
from shiftledger.llm.text import chunks, text_column
from shiftledger.operators.skew import salted_by_counts
from shiftledger.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    scratch_folder,
)

# Only pre-tokens up to this length are broadcast, so their count bounds the broadcast size.
MAX_COMMON_BYTES = 64

_MAX_BUFFERED_PRE_TOKENS = 1 << 20
_CHUNK_BYTES = 1 << 21
_COUNTS_SCHEMA = "struct<n_bytes: long, n_common: long, rare: array<struct<pre_token: string, frequency: long>>>"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_common: int = 1 << 18
) -> DataFrame:
    """Count the tokens in each full text using a byte-level BPE tokenizer.

    Each distinct pre-token's BPE token count is joined to the documents' pre-token frequencies,
    and the products are summed. The ``max_common`` most frequent pre-tokens would be hot keys in
    that join, so they are broadcast and joined map-side; all others go through a salted shuffle.

    Returns ``doc_id``, ``n_bytes`` and ``n_tokens`` for every input row. Null text is treated as
    empty. No special tokens are added, and one that appears literally in a text counts as one
    token. Only the driver reads ``tokenizer_file``. Other columns are ignored, and empty input
    gives empty output. A task needs about 50 bytes of memory per byte of its longest text.
    """
    spark = docs.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = PreTokenizer(tokenizer)
    docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    with scratch_folder(spark) as scratch, eager_shuffle_cleanup(spark):
        piece_count = _count_pieces(spark.sparkContext.broadcast(tokenizer))
        vocabulary = materialize(
            _vocabulary(docs, pre_tokenizer).withColumn("pieces", piece_count), scratch
        )
        is_short = octet_length("pre_token") <= MAX_COMMON_BYTES
        common = most_frequent(vocabulary.filter(is_short), "n", max_common).toArrow()

        counts_col = _count_pre_tokens(
            pre_tokenizer, spark.sparkContext.broadcast(common.combine_chunks())
        )
        doc_counts = docs.select("doc_id", counts_col.alias("tally")).select(
            "doc_id", "tally.*"
        )
        doc_counts = materialize(
            doc_counts.withColumn("row", monotonically_increasing_id()), scratch
        )
        rare_pre_tokens = doc_counts.select("row", inline("rare"))
        is_common = is_short & (col("n") >= (pc.min(common["n"]).as_py() or math.inf))
        key_counts = vocabulary.filter(~is_common).withColumnRenamed("n", "key_rows")
        rare_counts = (
            salted_by_counts(
                rare_pre_tokens, vocabulary, ["pre_token"], ["row"], key_counts, scratch
            )
            .groupBy("row")
            .agg(F.sum(col("frequency") * col("pieces")).alias("n_rare"))
        )
        n_tokens = (col("n_common") + coalesce("n_rare", lit(0))).alias("n_tokens")
        return materialize(
            doc_counts.join(rare_counts, "row", "left").select(
                "doc_id", "n_bytes", n_tokens
            )
        )


def _vocabulary(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return every distinct pre-token with its occurrence count ``n``."""

    def merge_counts(parts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(parts).group_by("pre_token", use_threads=False)
        return grouped.aggregate([("n", "sum")]).rename_columns(["pre_token", "n"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in chunks(batch["text"]):
                chunk_counts = pre_tokenizer.split(batch["text"][chunk])[
                    0
                ].value_counts()
                buffer.append(pa.table(chunk_counts.flatten(), ["pre_token", "n"]))
                if sum(map(len, buffer)) > _MAX_BUFFERED_PRE_TOKENS:
                    yield from merge_counts(buffer).to_batches()
                    buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_partition, "pre_token string, n long"
    )
    return partial_counts.groupBy("pre_token").agg(F.sum("n").alias("n"))


def _count_pieces(tokenizer_bc: Broadcast) -> Column:
    def encoded_lengths(pre_tokens: pa.Array) -> pa.Array:
        # A task has one core, but the library would start a thread per core, each using memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encodings = tokenizer_bc.value.encode_batch_fast(
            pre_tokens.to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int64())

    return text_column(encoded_lengths, "long", "pre_token")


def _count_pre_tokens(pre_tokenizer: PreTokenizer, common_bc: Broadcast) -> Column:
    """Count each text's bytes, BPE tokens from common pre-tokens and rare pre-token frequencies."""

    def count_chunk(texts: pa.Array) -> pa.Array:
        pre_tokens, counts = pre_tokenizer.split(texts)
        text_idx = np.repeat(np.arange(len(texts)), counts)
        common_idx = pc.index_in(pre_tokens, common_bc.value["pre_token"])
        piece_counts = (
            common_bc.value["pieces"].take(common_idx).fill_null(0).to_numpy()
        )

        is_rare = common_idx.is_null()
        rare = pre_tokens.filter(is_rare).dictionary_encode()
        pairs = (
            text_idx[is_rare.to_numpy(zero_copy_only=False)] << 32
            | rare.indices.to_numpy()
        )
        pairs, frequencies = np.unique(pairs, return_counts=True)
        rare_entries = to_struct(
            pre_token=rare.dictionary.take(pairs % (1 << 32)), frequency=frequencies
        )
        return to_struct(
            n_bytes=pc.binary_length(texts).fill_null(0).cast(pa.int64()),
            n_common=np.bincount(text_idx, piece_counts, len(texts)).astype(np.int64),
            rare=to_lists(np.bincount(pairs >> 32, minlength=len(texts)), rare_entries),
        )

    return text_column(count_chunk, _COUNTS_SCHEMA, "text", _CHUNK_BYTES)
