"""Update warehouse tables incrementally, so cost scales with the change rather than the table.

Only affected partitions are read and rewritten. A change set that passes the size check is
broadcast, so existing rows are written to the new files without a shuffle.
"""

from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set

from shiftledger.operators.broadcast import is_small, estimate_total_bytes
from shiftledger.operators.merge import merge_deduplicated, deduplicate_lines
from shiftledger.schemas import Table
from shiftledger.sources.measures import MetricValues, MetricExprs
from shiftledger.sources.parts import PartitionScheme, month_of_part
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import materialize_with_metrics

# Above this line count, the deduplicated result is not worth a broadcast size check.
MAX_MEASURED_LINES = 1 << 22

# Inserts add files to a partition. At this many per partition, a rewrite shuffles to compact them.
FILES_PER_PART = 16

# Above this many lines per key, partial aggregation saves more than the extra shuffle costs.
LINES_PER_KEY = 8

_DAYS_PER_MONTH = 31


class ChangeSet(NamedTuple):
    """Staged rows, the table partitions they affect, and whether they can be broadcast."""

    rows: DataFrame
    parts: list[str]
    is_small: bool

    def named_in(self, df: DataFrame, how: str = "semi") -> DataFrame:
        """Semi- or anti-join ``df`` to the change set, using all its columns as the join key."""
        keys = broadcast(self.rows) if self.is_small else self.rows
        return df.join(keys, keys.columns, how)


class LineDistribution(NamedTuple):
    """Line counts per partition, approximate key count, and the hottest key's line count."""

    lines: Counter
    keys: int
    hottest: int


class UpsertBounds(NamedTuple):
    """Bounds known before an upsert: the maximum accepted line count and affected partitions."""

    lines: int
    parts: list[str]
    spread: LineDistribution | None = None

    def outnumbers(self, existing_count: int) -> bool:
        """Return whether there are enough lines to skip staging and use a shuffle join."""
        return self.lines >= min(existing_count, MAX_MEASURED_LINES)


def stage_changes(
    df: DataFrame, scheme: PartitionScheme, scratch: str | None = None
) -> ChangeSet:
    """Materialize ``df``, collecting its affected partitions and size during the write."""
    metric_exprs = {
        "parts": collect_set(scheme.part()),
        "bytes": estimate_total_bytes(df),
    }
    staged, metrics = materialize_with_metrics(df, metric_exprs, scratch)
    return ChangeSet(staged, sorted(metrics["parts"]), is_small(metrics["bytes"]))


def upsert(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    scratch: str,
    bounds: UpsertBounds | None = None,
    metric_exprs: MetricExprs | None = None,
) -> MetricValues | None:
    """Merge accepted lines into a table; see ``merge_lines``.

    Returns ``metric_exprs`` evaluated over the rewritten partitions, or None if there are none.
    Skips staging if ``bounds`` has a line distribution and enough lines to favour a shuffle join.
    """
    if (
        bounds
        and bounds.spread
        and bounds.outnumbers(warehouse.most_rows(table, bounds.parts))
    ):
        return _merge_in_parts(warehouse, table, lines, bounds.spread, metric_exprs)
    changes = stage_changes(
        deduplicate_lines(table, lines), warehouse.filing(table), scratch
    )

    def merge_changes(existing: DataFrame) -> DataFrame:
        return merge_deduplicated(table, existing, changes.rows, changes.is_small)

    return _rewrite_parts(warehouse, table.traced, changes, merge_changes, metric_exprs)


def update_matching_rows(
    warehouse: Warehouse,
    table: Table,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    scratch: str,
) -> None:
    """Replace the rows matching ``keys`` with the result of applying ``transform`` to them."""
    changes = stage_changes(keys.distinct(), warehouse.filing(table), scratch)

    def apply_updates(existing: DataFrame) -> DataFrame:
        updated = transform(changes.named_in(existing)).select(*table.columns)
        return changes.named_in(existing, "anti").unionByName(updated)

    _rewrite_parts(warehouse, table, changes, apply_updates)


def _merge_in_parts(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    distribution: LineDistribution,
    metric_exprs: MetricExprs | None,
) -> MetricValues | None:
    """Co-partition lines and existing rows, then merge them in the tasks that write them.

    Under ``reuse_partitioning`` this is the only shuffle. Lines with heavily duplicated keys or a
    ``load_rank`` are deduplicated before it.
    """
    if not distribution.lines:
        return None
    sizes = _ensure_shards(warehouse, table.traced, distribution)
    existing = warehouse.dealt(table, warehouse.read(table.traced, sizes), sizes)
    partition_cols = [
        name for name in existing.columns if name not in table.traced.columns
    ]
    if (
        "load_rank" in lines.columns
        or distribution.lines.total() > LINES_PER_KEY * distribution.keys
    ):
        deduplicated = warehouse.dealt(table, deduplicate_lines(table, lines), sizes)
    else:
        deduplicated = deduplicate_lines(
            table, warehouse.dealt(table, lines, sizes), partition_cols
        )
    merged = merge_deduplicated(table, existing, deduplicated, dealt_by=partition_cols)
    return warehouse.replace(table.traced, merged, sizes, metric_exprs, shuffle=False)


def _ensure_shards(
    warehouse: Warehouse, table: Table, distribution: LineDistribution
) -> dict[str, int]:
    """Shard a table for the incoming keys. Return estimated lines plus rows per partition."""
    previous_shards = warehouse.filing(table).shards
    lines_by_month = Counter()
    sizes = {}
    for part, line_count in distribution.lines.items():
        lines_by_month[month_of_part(part)] += line_count
    warehouse.make_room(
        table,
        max(lines_by_month.values()) * distribution.keys // lines_by_month.total(),
    )
    for part, line_count in distribution.lines.items():
        new_parts = warehouse.filing(table).split(part, previous_shards)
        # All days of a hot employee go to one new partition, so allow for that skew in each.
        estimated_lines = min(
            line_count,
            line_count // len(new_parts) + _DAYS_PER_MONTH * distribution.hottest,
        )
        sizes |= {
            new_part: estimated_lines + warehouse.most_rows(table, [new_part])
            for new_part in new_parts
        }
    return sizes


def _rewrite_parts(
    warehouse: Warehouse,
    table: Table,
    changes: ChangeSet,
    transform: Callable[[DataFrame], DataFrame],
    metric_exprs: MetricExprs | None = None,
) -> MetricValues | None:
    if not changes.parts:
        return None
    existing = warehouse.read(table, changes.parts)
    compaction_threshold = (
        FILES_PER_PART * len(changes.parts) * (warehouse.buckets(table) or 1)
    )
    shuffle = not changes.is_small or len(existing.inputFiles()) >= compaction_threshold
    return warehouse.replace(
        table, transform(existing), changes.parts, metric_exprs, shuffle
    )
