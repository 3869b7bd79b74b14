"""Small numpy and Arrow helpers for work inside a task."""

import ctypes

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def release_memory() -> None:
    """Hand freed memory back to the machine.

    Arrow and the C library each keep what they once needed, and a worker serves task after task.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map unsigned 64-bit values one to one to values that look random."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of the given sizes start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each member of groups of the given sizes: its group, and its place in the group."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of rows that are equal in all columns."""
    size = len(columns[0])
    begins = np.zeros(size, bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(begins)
    return starts, np.diff(starts, append=size)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and for each given hash its place among them."""
    # Sorting values is several times faster than sorting places, so a hash carries its place in
    # its low bits. The few pairs that differ only there are put right afterwards.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64)) & low
    ).view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        order = order.take(np.argsort(ordered, kind="stable"))
        ordered = hashes.take(order)
    is_first = np.ones(len(order), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty_like(order)
    places[order] = np.cumsum(is_first) - 1
    return ordered.compress(is_first), places


def search_sorted_keys(
    sorted_keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of the ``wanted`` hashes are among ``sorted_keys``, and where they stand there."""
    # Most hashes that are absent already differ from every key in their low bits.
    mask = (1 << min(len(sorted_keys).bit_length() + 6, 24)) - 1
    seen = np.zeros(mask + 1, bool)
    seen[(sorted_keys & mask).astype(np.intp)] = True
    likely = np.flatnonzero(seen[(wanted & mask).astype(np.intp)])
    places = np.searchsorted(sorted_keys, wanted[likely]).clip(max=len(sorted_keys) - 1)
    present = sorted_keys[places] == wanted[likely]
    return likely[present], places[present]


def to_lists(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values)
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The lengths of a column's lists, and their values laid end to end."""
    lengths = pc.list_value_length(column)
    values = pc.list_flatten(column)
    return lengths.to_numpy(zero_copy_only=False), values.to_numpy(zero_copy_only=False)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(v) for v in fields.values()], list(fields)
    )
