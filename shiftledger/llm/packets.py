"""Shuffle billions of small hashed records by packing them into a few wide rows.

One Spark row per n-gram costs several times the n-gram's eight bytes. Each task therefore buffers
its records, buckets them by the leading bits of a hash, and emits one row per bucket, with each
field's values stored contiguously in a binary column.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shiftledger.llm.arrays import find_runs

Records = dict[str, np.ndarray]

# Records a task holds in memory at once, both when writing the shuffle and when reading a bucket.
RECORDS_IN_MEMORY = 1 << 20


def bucket_bits(num_records: int) -> int:
    """Return the number of leading hash bits needed for each bucket to fit in a task's memory."""
    return max(1, (num_records // RECORDS_IN_MEMORY).bit_length())


def coalesce_records(parts: Iterable[Records]) -> Iterator[Records]:
    """Concatenate consecutive parts, flushing whenever they reach ``RECORDS_IN_MEMORY`` records."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(next(iter(part.values())))
        if size >= RECORDS_IN_MEMORY:
            size = 0
            yield _concat_and_release(buffer)
    if size:
        yield _concat_and_release(buffer)


def take(records: Records, selection: np.ndarray) -> Records:
    return {name: values[selection] for name, values in records.items()}


@dataclass(frozen=True)
class PacketLayout:
    """The field types of a record, and the number of leading hash bits used as its bucket ID."""

    fields: Mapping[str, type]
    bits: int

    @property
    def schema(self) -> str:
        return ", ".join(["bucket long", *(f"{name} binary" for name in self.fields)])

    def pack(self, records: Records, hashes: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket of ``hashes``, preserving order within a bucket."""
        buckets = hashes.view(np.uint64) >> (64 - self.bits)
        buckets = buckets.astype(np.min_scalar_type((1 << self.bits) - 1))
        order = np.argsort(buckets, kind="stable")
        starts, _ = find_runs(buckets[order])
        columns = {"bucket": pa.array(buckets[order[starts]], pa.int64())}
        for name, dtype in self.fields.items():
            values = records[name].astype(dtype, copy=False)[order]
            offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
            columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
        return pa.record_batch(columns)

    def unpack(self, packets: pa.Table) -> Records:
        return {
            name: np.frombuffer(b"".join(packets[name].to_pylist()), dtype)
            for name, dtype in self.fields.items()
        }


def _concat_and_release(parts: list[Records]) -> Records:
    """Concatenate parts field by field, emptying the inputs as they are copied to free memory."""
    merged = {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
    parts.clear()
    return merged
