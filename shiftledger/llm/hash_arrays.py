"""Lookup tables from 64-bit hashes to short numeric rows, stored as memory-mapped sorted arrays.

A table is sharded by the leading bits of the hash. Each shard stores, contiguously:

- its distinct value rows;
- a directory of start offsets, indexed by the next bits of the hash;
- the following 32 bits of each hash as a fingerprint, in hash order, each paired with the index of
  its value row. The false positive rate is therefore about one in a billion lookups;
- a footer with the number of hashes, rows and values per row.

Spark writes each shard as one uncompressed Parquet value in its own row group. Spark thus handles
storage backends and retries, while the bytes can still be read in place without decoding. Shards of
a large table share files, partitioned by ``shelf``, and a worker memory-maps each file in full.
"""

import mmap
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from shiftledger.llm.arrays import distinct, find_runs, mix64
from shiftledger.sources.filesystem import FileSystem

# One task writes each shelf partition, so shards share one only if enough parallelism remains.
FEWEST_SHARED_SHELVES = 1 << 10
SHARDS_PER_SHELF = 1 << 9

# Parquet options for multi-megabyte rows. Writers and readers would otherwise buffer hundreds.
SHARD_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "PARQUET_1_0",
    "parquet.column.statistics.enabled": "false",
    "parquet.block.row.count.limit": "1",
}


def encode_shard(hashes: np.ndarray, values: np.ndarray, shard_bits: int) -> bytes:
    """Serialize a shard from sorted, distinct ``hashes``; ``values`` has one column per hash."""
    digests = np.zeros(len(hashes), np.uint64)
    for value in values:
        digests = mix64(digests + value.view(np.uint64)) if value.any() else digests
    unique_digests, codes = distinct(digests)
    unique_indices = np.empty(len(unique_digests), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    rows = values[:, unique_indices].T.copy()

    slots, fingerprints = _slots_and_checks(hashes, shard_bits, len(hashes))
    directory = np.cumsum(
        np.bincount(slots + 1, minlength=(1 << _slot_bits(len(hashes))) + 1)
    )
    entries = np.rec.fromarrays([fingerprints, codes], _entry_dtype(len(rows)))
    footer = np.array([len(hashes), *rows.shape], np.int64)
    return b"".join([rows, directory.astype(np.int32), entries, footer])


def group_by_shard(rows: DataFrame, shard_bits: int) -> GroupedData:
    """Group rows by ``shelf`` and ``bucket``, using a single shuffle partitioned by ``shelf``."""
    keyed_rows = rows.withColumn("shelf", col("bucket") % _shelves(shard_bits))
    return keyed_rows.repartition("shelf").groupBy("shelf", "bucket")


def write_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Write shards (``shelf``, ``bucket``, ``data`` and any extra columns) and read them back."""
    shards.write.options(**SHARD_WRITE_OPTIONS).partitionBy("shelf").parquet(folder)
    return shards.sparkSession.read.schema(shards.schema).parquet(folder)


def publish(
    spark: SparkSession, folder: str, shard_bits: int, width: int
) -> "HashArrays":
    """Make written shards available to tasks: in place if mounted, else copied to each executor."""
    fs = FileSystem(spark, folder)
    sc = spark.sparkContext
    if not fs.is_mounted:
        sc.addFile(fs.uri(folder), recursive=True)
    path = fs.plain_path(folder) if fs.is_mounted else folder.rpartition("/")[2]
    return HashArrays(path, shard_bits, width, sc.broadcast({}))


class HashArrays:
    """An on-disk table with lazily memory-mapped shards. Workers on one machine share its pages.

    ``folder`` is a path on a shared mount, or the name of a directory distributed via SparkFiles.
    ``mmap_cache`` is a broadcast empty dict in which each worker caches its mappings across tasks.
    """

    def __init__(self, folder: str, shard_bits: int, width: int, mmap_cache: Broadcast):
        self._folder = folder
        self._shard_bits = shard_bits
        self._width = width
        self._shelves = _shelves(shard_bits)
        self._opened = mmap_cache

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return one column of values per hash, with zeros for missing hashes.

        Each distinct hash is looked up once, in sorted order, so memory is accessed sequentially.
        """
        bits = self._shard_bits
        unique_hashes, inverse = distinct(hashes)
        buckets = unique_hashes >> (64 - bits)
        rows = np.zeros((len(unique_hashes), self._width))
        for start, count in zip(*find_runs(buckets)):
            if shard := self.shard(int(buckets[start])):
                rows[start : start + count] = shard.get(
                    unique_hashes[start : start + count], bits
                )
        return rows.take(inverse, axis=0).T

    def shard(self, bucket: int) -> "Shard | None":
        mmap_cache = self._opened.value
        partition_id = bucket % self._shelves
        if partition_id not in mmap_cache:
            folder = Path(SparkFiles.getRootDirectory(), self._folder)
            if not folder.is_dir():
                raise FileNotFoundError(f"this executor cannot reach {folder}")
            files = folder.glob(f"shelf={partition_id}/part-*.parquet")
            mmap_cache[partition_id] = dict(
                entry for file in files for entry in _mmap_shards(file)
            )
        data = mmap_cache[partition_id].get(bucket)
        return data and Shard(data)


class Shard:
    """A zero-copy view of a shard's arrays. The buffer must end exactly where the shard ends."""

    def __init__(self, data: memoryview | bytes):
        offset = len(data)

        def read_backward(item_bytes: int, count: int) -> np.ndarray:
            # Use a void dtype, which needs no alignment, because Parquet values are not aligned.
            nonlocal offset
            offset -= item_bytes * count
            return np.frombuffer(data, f"V{item_bytes}", count, offset)

        self._size, n_rows, width = read_backward(8, 3).view(np.int64).tolist()
        self._entry = _entry_dtype(n_rows)
        self._entries = read_backward(self._entry.itemsize, self._size)
        self._directory = read_backward(4, (1 << _slot_bits(self._size)) + 1)
        self._rows = read_backward(8 * width, n_rows)

    def get(self, hashes: np.ndarray, shard_bits: int) -> np.ndarray:
        """Return one value row per hash."""
        return self.rows(self.row_numbers(hashes, shard_bits))

    def rows(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the value rows for 1-based ``row_numbers``, with zeros for row number 0."""
        rows = (
            self._rows.take(row_numbers - 1)
            .view(np.float64)
            .reshape(len(row_numbers), -1)
        )
        rows[np.flatnonzero(row_numbers == 0)] = 0
        return rows

    def row_numbers(self, hashes: np.ndarray, shard_bits: int) -> np.ndarray:
        """Return the 1-based value row number for each hash, or 0 if the hash is missing."""
        slots, fingerprints = _slots_and_checks(hashes, shard_bits, self._size)
        positions, ends = (
            self._directory.take(idx).view(np.int32) for idx in (slots, slots + 1)
        )
        # Vectorized binary search for the last fingerprint in each slot that is <= the target.
        remaining = ends - positions
        for _ in range(int(remaining.max() - 1).bit_length()):
            half = remaining >> 1
            positions += half * (self._at(positions + half)["check"] <= fingerprints)
            remaining -= half
        entries = self._at(positions)
        return (entries["row"].astype(np.intp) + 1) * (
            (remaining > 0) & (entries["check"] == fingerprints)
        )

    def _at(self, positions: np.ndarray) -> np.ndarray:
        return self._entries.take(positions, mode="clip").view(self._entry)


def _shelves(shard_bits: int) -> int:
    return max(FEWEST_SHARED_SHELVES, (1 << shard_bits) // SHARDS_PER_SHELF)


def _mmap_shards(file: Path) -> Iterator[tuple[int, memoryview]]:
    """Yield each bucket in ``file`` with a memory-mapped view that ends where its shard ends."""
    with file.open("rb") as handle:
        mapped = memoryview(
            mmap.mmap(handle.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
        )
    reader = pq.ParquetFile(pa.BufferReader(mapped))
    buckets = reader.read(["bucket"], use_threads=False)["bucket"].to_pylist()
    for bucket, row_group in zip(buckets, range(reader.num_row_groups), strict=True):
        column_chunk = reader.metadata.row_group(row_group).column(
            reader.schema.names.index("data")
        )
        yield bucket, mapped[
            : column_chunk.data_page_offset + column_chunk.total_compressed_size
        ]


def _entry_dtype(n_rows: int) -> np.dtype:
    return np.dtype([("check", np.uint32), ("row", np.min_scalar_type(n_rows))])


def _slot_bits(size: int) -> int:
    """Return the number of directory bits that gives an average of four to eight hashes per slot."""
    return max(size.bit_length() - 3, 1)


def _slots_and_checks(hashes: np.ndarray, shard_bits: int, size: int):
    suffixes = hashes << shard_bits
    slots = (suffixes >> (64 - _slot_bits(size))).view(np.int64)
    return slots, (suffixes >> (32 - _slot_bits(size))).astype(np.uint32)
