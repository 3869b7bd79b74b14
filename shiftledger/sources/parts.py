"""Partitioning of warehouse tables, which limits how many rows an update rewrites."""

import json
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, from_json, lit, pmod, xxhash64

from shiftledger.functions.dates import merge_consecutive_months, month_start
from shiftledger.functions.values import any_of
from shiftledger.schemas import Table

# Placeholder month for tables that are not partitioned by date.
UNDATED = "all"


@dataclass(frozen=True)
class PartitionScheme:
    """Partitions a table by month, then into ``shards`` by a hash of the employee ID.

    A partition (``part``) is named ``2024-05-01``, or ``2024-05-01_3`` with multiple shards.
    """

    table: Table
    shards: int

    @property
    def is_single(self) -> bool:
        return self.table.month_of is None and self.shards == 1

    def part(self) -> Column:
        """Return an expression for each row's partition name."""
        return (
            self._month()
            if self.shards == 1
            else concat_ws("_", self._month(), self._shard())
        )

    def looked_up(self, lookup: Mapping[str, int]) -> Column:
        """Look up the value for each row's partition, or null if there is none.

        Only months are scanned, in ``lookup`` order; shards are accessed by index.
        """
        months = dict.fromkeys(map(month_of_part, lookup))
        shard_values = {
            month: [*map(lookup.get, self.split(month, 1))] for month in months
        }
        by_month = from_json(lit(json.dumps(shard_values)), "map<string, array<int>>")
        return by_month[self._month()][self._shard()]

    def within(self, parts: Collection[str]) -> Column:
        """Return a predicate matching rows in the given partitions."""
        months = set(map(month_of_part, parts))
        in_month = (
            in_months(self.table, months) if self.table.month_of else lit(bool(parts))
        )
        return (
            in_month if self.shards == 1 else in_month & self.part().isin(list(parts))
        )

    def of_months(self, months: Iterable[date]) -> list[str]:
        return [part for month in months for part in self.split(month.isoformat(), 1)]

    def split(self, part: str, old_shards: int) -> list[str]:
        """Return the partitions that ``part`` splits into when resharding from ``old_shards``."""
        if self.shards == 1:
            return [part]
        month, _, shard = part.partition("_")
        return [f"{month}_{n}" for n in range(int(shard or 0), self.shards, old_shards)]

    def _month(self) -> Column:
        date_column = self.table.month_of
        return month_start(date_column).cast("string") if date_column else lit(UNDATED)

    def _shard(self) -> Column:
        return (
            lit(0) if self.shards == 1 else pmod(xxhash64("employee_id"), self.shards)
        )


def month_of_part(part: str) -> str:
    return part.partition("_")[0]


def in_months(table: Table, months: Collection[str]) -> Column:
    """Return a predicate for the given months, using date ranges to allow row group pruning."""
    periods = merge_consecutive_months(map(date.fromisoformat, months))
    return any_of(period.covers(col(table.month_of)) for period in periods)
