"""A priority queue that holds a bounded number of entries in memory."""

import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count

# Merge fan-in: this many runs of one generation are merged into a single run of the next.
RUNS_PER_MERGE = 16

_ENTRIES_PER_BLOCK = 512


class SpillingQueue:
    """A heap of tuples that spills to disk as a sorted run whenever it reaches ``capacity``.

    Only the first block of each run is in memory. Like Spark's own spills, runs go to the
    executor's local disk. They are anonymous temporary files that do not outlive the task attempt,
    so a retry rebuilds them.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._fresh: list[tuple] = []
        # A heap of (head entry, sequence number, generation, remaining entries), one per run.
        self._runs: list[tuple[tuple, int, int, Iterator[tuple]]] = []
        self._serials = count()

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            entries, self._fresh = sorted(self._fresh), []
            self._spill(entries, generation=0)

    def pop_due(self, max_key) -> Iterator[tuple]:
        """Pop and yield all entries whose first field is at most ``max_key``."""
        while self._fresh and self._fresh[0][0] <= max_key:
            yield heapq.heappop(self._fresh)
        while self._runs and self._runs[0][0][0] <= max_key:
            entry, _, generation, rest = heapq.heappop(self._runs)
            self._enter(rest, generation)
            yield entry

    def _enter(self, run: Iterator[tuple], generation: int) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, next(self._serials), generation, run))

    def _spill(self, entries: Iterable[tuple], generation: int) -> None:
        self._enter(_spill_to_disk(entries), generation)
        merge_inputs = [
            chain([head], rest)
            for head, _, gen, rest in self._runs
            if gen == generation
        ]
        if len(merge_inputs) >= RUNS_PER_MERGE:
            self._runs = sorted(run for run in self._runs if run[2] != generation)
            self._spill(heapq.merge(*merge_inputs), generation + 1)


def _spill_to_disk(entries: Iterable[tuple]) -> Iterator[tuple]:
    """Write all entries to disk on first iteration, then read them back one block at a time."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
    with tempfile.TemporaryFile(dir=spill_dir or None) as file:
        for block in batched(entries, _ENTRIES_PER_BLOCK):
            pickle.dump(block, file)
        del entries
        end = file.tell()
        file.seek(0)
        while file.tell() < end:
            yield from pickle.load(file)
