"""Compute digests of lists that may be too large to fit in a single row."""

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, expr, sort_array

IDS_PER_PIECE = 1 << 12

_DIGESTS_PER_BATCH = 1 << 12


def list_digests(rows: DataFrame, key: str, member_col: str) -> DataFrame:
    """Return the hex SHA-256 ``digest`` of each binary ``key``'s sorted, comma-separated members.

    Members are integers in ascending order; nulls are skipped. Chunks are sorted and serialized in
    parallel. Hashing is sequential, so each key's chunks are then streamed to one hasher in order.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, str]]:
        chunks = chain.from_iterable(
            zip(b[key].to_pylist(), b["ids"].to_pylist()) for b in batches
        )
        for key_value, key_chunks in groupby(chunks, itemgetter(0)):
            hasher = hashlib.sha256(next(key_chunks)[1].encode())
            for _, ids in key_chunks:
                hasher.update(f",{ids}".encode())
            yield key_value, hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digest_rows in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(column) for column in zip(*digest_rows)], [key, "digest"]
            )

    return (
        rows.filter(col(member_col).isNotNull())
        .groupBy(key, expr(f"`{member_col}` div {IDS_PER_PIECE}").alias("piece"))
        .agg(sort_array(collect_list(member_col)).cast("array<string>").alias("ids"))
        .withColumn("ids", array_join("ids", ","))
        .repartition(key)
        .sortWithinPartitions(key, "piece")
        .mapInArrow(hash_partition, f"`{key}` binary, digest string")
    )
