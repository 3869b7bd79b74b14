"""Look up text hashes in stored hash arrays of any size.

A table that fits on one machine is memory-mapped by every worker and needs no shuffle. For a larger
table, each chunk of texts sends its distinct hashes as lookup requests, and a shard is mapped only
by the workers that receive its requests. The strategy is chosen per table, and chunk processing
sees the same values either way.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from shiftledger.llm.arrays import (
    distinct,
    from_lists,
    counts_to_offsets,
    find_runs,
    to_lists,
)
from shiftledger.llm.hash_arrays import (
    SHARD_WRITE_OPTIONS,
    HashArrays,
    Shard,
    publish,
    write_shards,
)
from shiftledger.llm.text import chunks
from shiftledger.operators.frames import union_all
from shiftledger.sources.buckets import read_buckets, write_buckets
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.workspace import (
    materialize,
    eager_shuffle_cleanup,
    shared_folder,
    unique_name,
)

# Maximum size of a table that is memory-mapped in full on every machine.
MAX_MAPPED_BYTES = 4 << 30

CHUNK_BYTES = 7 << 19

_RESPONSE_SCHEMA = (
    "chunk long, table long, bucket long, choices array<int>, values array<double>"
)

# Returns a column of values for each hash, or zeros if the hash is not in the table.
Lookup = Callable[[np.ndarray], np.ndarray]

# Chunks of rows, each paired with one lookup function per table.
Chunks = Iterable[tuple[pa.RecordBatch, list[Lookup]]]


@dataclass(frozen=True)
class StoredTable:
    """A sharded lookup table. ``fits`` is true if every machine can memory-map it in full.

    ``arrays`` is None if the table is too large and is not on a mounted filesystem. Spark then
    shuffles each shard to the partition that holds its requests.
    """

    shards: DataFrame
    shard_bits: int
    width: int
    fits: bool
    arrays: HashArrays | None


def store_table(
    shards: DataFrame, folder: str, shard_bits: int, width: int
) -> StoredTable:
    """Write shards with ``width`` values per hash to a new folder; see ``write_shards``."""
    stored = write_shards(shards.withColumn("n_bytes", octet_length("data")), folder)
    fits = (stored.agg(F.sum("n_bytes")).first()[0] or 0) <= MAX_MAPPED_BYTES
    can_map = fits or FileSystem(stored.sparkSession, folder).is_mounted
    arrays = (
        publish(stored.sparkSession, folder, shard_bits, width) if can_map else None
    )
    return StoredTable(stored, shard_bits, width, fits, arrays)


def map_with_lookups(
    rows: DataFrame,
    tables: Sequence[StoredTable],
    extract_hashes: Callable[[pa.Array], Iterable[np.ndarray]],
    work: Callable[[Chunks], Iterator[pa.RecordBatch]],
    schema: str,
    scratch: str | None = None,
) -> DataFrame:
    """Apply ``work`` to chunks of ``rows``, which must have a ``text`` column.

    Given a chunk's texts, ``extract_hashes`` returns the hashes that ``work`` will look up in each
    table. ``work`` must look them up in a single call per table. Tables too large to map in full
    are queried eagerly, and their responses are materialized in ``scratch``.
    """
    if not all(table.fits for table in tables):
        return _map_with_shuffled_lookups(
            rows, tables, extract_hashes, work, schema, scratch
        )
    lookups = [table.arrays.get for table in tables]

    def map_with_local_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return work((chunk, lookups) for chunk in _iter_chunks(batches))

    return rows.mapInArrow(map_with_local_lookups, schema)


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch["text"], CHUNK_BYTES)
    )


def _map_with_shuffled_lookups(
    rows: DataFrame,
    tables: Sequence[StoredTable],
    extract_hashes: Callable,
    work: Callable,
    schema: str,
    scratch: str | None,
) -> DataFrame:
    """Store the rows as chunks, cogroup each with its lookup responses, and apply ``work``."""
    shard_bits = [table.shard_bits for table in tables]
    widths = [table.width for table in tables]
    local_lookups = {
        table_id: table.arrays.get
        for table_id, table in enumerate(tables)
        if table.fits
    }

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, payload in zip(batch["chunk"], batch["rows"]):
                for table, hashes in enumerate(
                    extract_hashes(_deserialize_chunk(payload)["text"])
                ):
                    if table not in local_lookups:
                        yield _build_requests(
                            chunk, table, distinct(hashes)[0], shard_bits[table]
                        )

    def process_chunk(stored_chunk: pa.Table, responses: pa.Table) -> pa.Table:
        lookups = [
            local_lookups.get(n) or _lookup_from_responses(responses, n, width)
            for n, width in enumerate(widths)
        ]
        results = list(work([(_deserialize_chunk(stored_chunk["rows"][0]), lookups)]))
        return pa.Table.from_batches(results) if results else pa.table({})

    stored_chunks = _store_chunks(rows, scratch)
    requests = stored_chunks.mapInArrow(
        generate_requests, "chunk long, table long, bucket long, hashes array<long>"
    )
    # Requests are several times larger than responses, so free their shuffle files before processing.
    with eager_shuffle_cleanup(rows.sparkSession):
        responses = materialize(_serve_requests(requests, tables), scratch)
    return (
        stored_chunks.groupBy("chunk")
        .cogroup(responses.groupBy("chunk"))
        .applyInArrow(process_chunk, schema)
    )


def _store_chunks(rows: DataFrame, scratch: str | None) -> DataFrame:
    """Store each chunk as a compressed ``rows`` value, bucketed by ``chunk`` to avoid a shuffle."""

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for chunk in _iter_chunks(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, chunk.schema, options=options) as stream:
                stream.write_batch(chunk)
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})

    spark = rows.sparkSession
    name = unique_name("chunks")
    parent = scratch or shared_folder(spark)
    fs = FileSystem(spark, parent)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root = fs.uri(parent)
    serialized = rows.mapInArrow(serialize_chunks, "rows binary")
    writer = serialized.withColumn("chunk", monotonically_increasing_id()).write
    write_buckets(
        spark,
        writer.options(**SHARD_WRITE_OPTIONS),
        n_buckets,
        f"{root}/{name}",
        ["chunk"],
    )
    if scratch is None:
        fs.remove(f"{root}/{name}", at_exit=True)
    return read_buckets(
        spark, "`rows` binary, chunk long", n_buckets, root, [name], ["chunk"]
    )


def _deserialize_chunk(payload: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()


def _build_requests(
    chunk: pa.Scalar, table: int, hashes: np.ndarray, shard_bits: int
) -> pa.RecordBatch:
    """Group the sorted ``hashes`` into one request row per shard."""
    buckets = (hashes >> (64 - shard_bits)).view(np.int64)
    starts, counts = find_runs(buckets)
    return pa.record_batch(
        {
            "chunk": pa.repeat(chunk, len(starts)),
            "table": np.full(len(starts), table),
            "bucket": buckets[starts],
            "hashes": to_lists(counts, hashes.view(np.int64)),
        }
    )


def _serve_requests(requests: DataFrame, tables: Sequence[StoredTable]) -> DataFrame:
    """Return a response for each lookup request; see ``_build_response``.

    Requests are streamed against one shard at a time. A shard that cannot be memory-mapped is
    shuffled with its requests and sorted ahead of them.
    """
    shard_bits = [table.shard_bits for table in tables]
    arrays = [table.arrays for table in tables]
    widths = [table.width for table in tables]

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            table = batch["table"].to_numpy()
            bucket = batch["bucket"].to_numpy()
            for start, count in zip(*find_runs(table, bucket)):
                key = (table[start], bucket[start])
                shard_requests = batch.slice(start, count)
                if mapped := arrays[table[start]]:
                    shard_cache = {key: mapped.shard(int(bucket[start]))}
                elif data := shard_requests["data"][0].as_py():
                    shard_cache = {key: Shard(data)}
                    shard_requests = shard_requests.slice(1)
                if len(shard_requests):
                    yield _build_response(
                        shard_requests,
                        shard_cache.get(key),
                        shard_bits[table[start]],
                        widths[table[start]],
                    )

    shards = (
        table.shards.select(lit(table_id).alias("table"), "bucket", "data")
        for table_id, table in enumerate(tables)
        if table.arrays is None
    )
    return (
        union_all([requests, *shards])
        .repartition("table", "bucket")
        .sortWithinPartitions("table", "bucket", asc_nulls_first("chunk"))
        .mapInArrow(serve_partition, _RESPONSE_SCHEMA)
    )


def _build_response(
    requests: pa.RecordBatch, shard: Shard | None, shard_bits: int, width: int
) -> pa.RecordBatch:
    """Dictionary-encode each response as distinct ``values`` rows and a ``choices`` index per hash.

    This is compact because most hashes share their values with many others. The hashes are omitted
    because the requesting chunk already knows them.
    """
    counts, hashes = from_lists(requests["hashes"])
    request_ids = np.repeat(np.arange(len(counts)), counts)
    row_numbers = shard.row_numbers(hashes.view(np.uint64), shard_bits) if shard else 0
    pairs, inverse = np.unique(request_ids << 32 | row_numbers, return_inverse=True)
    starts, n_rows = find_runs(pairs >> 32)
    rows = shard.rows(pairs % (1 << 32)) if shard else np.zeros((len(pairs), width))
    return (
        requests.select(["chunk", "table", "bucket"])
        .append_column(
            "choices",
            to_lists(counts, (inverse - starts[request_ids]).astype(np.int32)),
        )
        .append_column("values", to_lists(n_rows * width, rows.ravel()))
    )


def _lookup_from_responses(responses: pa.Table, table: int, width: int) -> Lookup:
    """Build a lookup function from one table's responses for a chunk."""

    def get(hashes: np.ndarray) -> np.ndarray:
        table_responses = responses.filter(pc.equal(responses["table"], table)).sort_by(
            "bucket"
        )
        (counts, choices), (lengths, values) = from_lists(
            table_responses["choices"]
        ), from_lists(table_responses["values"])
        unique_hashes, inverse = distinct(hashes)
        if len(unique_hashes) != len(choices):
            raise ValueError(
                "a chunk must look up exactly the hashes that it asked for"
            )
        row_indices = choices + np.repeat(
            counts_to_offsets(lengths // width)[:-1], counts
        )
        return values.reshape(-1, width).take(row_indices[inverse], axis=0).T

    return get
