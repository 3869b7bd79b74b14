"""A folder of Parquet tables with atomic multi-table commits.

Data files are immutable. Changes are written to new folders, and each commit is a small JSON
manifest listing the folders of every table. Readers use the latest manifest, so they never see a
partial commit, and unchanged partitions keep their files. Use one writer at a time; on HDFS and
local mounts, a conflicting writer fails at commit.
"""

import json
import math
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shiftledger.functions.dates import Period, month_start
from shiftledger.functions.values import or_zero
from shiftledger.operators.frames import create_empty_dataframe, union_all
from shiftledger.schemas import DAILY_TABLES, Table
from shiftledger.sources.buckets import BUCKET_KEYS, read_buckets, write_buckets
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.measures import (
    MetricValues,
    MetricExprs,
    to_counter,
    write_with_metrics,
    tally,
)
from shiftledger.sources.parts import UNDATED, PartitionScheme, month_of_part
from shiftledger.sources.workspace import (
    new_folder_path,
    table_path,
    unique_name,
    write_partitioned,
)

# A table is resharded when its largest month averages more rows per partition than this. At
# MAX_SHARDS the partitions grow instead, which keeps the commit manifest small.
ROWS_PER_PART = 1 << 20
MAX_SHARDS = 1 << 10

# Once a partition has this many folders, the next append compacts the smaller half of them.
FOLDERS_PER_PART = 16

_MONTH_COLUMN = "month"
_TASK_COLUMN = "task"


class Warehouse:
    """A snapshot at ``version`` (default: latest), plus this instance's uncommitted changes.

    ``state`` is a small dictionary that tracks job progress and is committed with the tables.

    Three layout options apply only to a new warehouse. ``shards`` is the initial shard count for
    employee and daily tables, and increases as they grow; see ``PartitionScheme``. With
    ``buckets``, the three daily tables are instead bucketed identically in every month, so they
    join without a shuffle in every version. ``whole_months`` disables sharding within a month, so
    growth in one month never rewrites another month's files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        shards: int = 1,
        buckets: int | None = None,
        whole_months: bool = False,
    ):
        self.spark = spark
        self.root = root
        self._files = FileSystem(spark, root)
        self.version = self._last_version() if version is None else version
        manifest = {"shards": shards, "buckets": buckets, "whole_months": whole_months}
        if self.version:
            manifest = json.loads(self._files.read(self._commit_path(self.version)))
        self.state: dict = manifest.get("state", {})
        self.row_counts: dict[str, int] = manifest.get("row_counts", {})
        self._first_shards: int = manifest.get("shards", 1)
        self._shards: dict[str, int] = manifest.get("table_shards", {})
        self._buckets: int | None = manifest.get("buckets")
        self._whole_months: bool = manifest.get("whole_months", False)
        self._adopted: dict[str, str] = manifest.get("adopted", {})
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._folder_rows = Counter(manifest.get("folder_rows", {}))

    def holds(self, table: Table) -> bool:
        return table.name in self._adopted or table.name in self._folders

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the folders written for a table, keyed by partition and relative to the root."""
        return dict(self._folders.get(table.name, {}))

    def buckets(self, table: Table) -> int | None:
        return (
            self._buckets
            if table.name in (daily.name for daily in DAILY_TABLES)
            else None
        )

    def filing(self, table: Table) -> PartitionScheme:
        starts_unsharded = not self._can_shard(table) or UNDATED in self.folders(table)
        initial_shards = 1 if starts_unsharded else self._first_shards
        return PartitionScheme(table, self._shards.get(table.name, initial_shards))

    def parts_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Collect the distinct partitions in ``rows``, at most one per month and shard."""
        parts_df = rows.select(self.filing(table).part()).distinct()
        return sorted(part for (part,) in parts_df.collect())

    def read(self, table: Table, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table or selected partitions. A table that was never written is empty."""
        folders = self._folders_of(table, parts)
        dfs = [self._read_folders(table, folders)] if folders else []
        if table.name in self._adopted:
            adopted_df = self.spark.read.schema(table.ddl).parquet(
                self._adopted[table.name]
            )
            scheme = self.filing(table)
            written = set(self.folders(table))
            predicate = (
                ~scheme.within(written)
                if parts is None
                else scheme.within({*parts} - written)
            )
            dfs.append(adopted_df.filter(predicate))
        return union_all(dfs or [create_empty_dataframe(self.spark, table)])

    def read_period(self, table: Table, period: Period) -> DataFrame:
        """Read the rows in a period, pruning other months' folders before file listing."""
        parts = self.filing(table).of_months(period.months())
        return self.read(table, parts).filter(period.covers(col(table.month_of)))

    def count(self, table: Table) -> int:
        """Return a table's row count. Writes track it, so only adopted tables need a scan."""
        if table.name not in self.row_counts:
            self.row_counts[table.name] = (
                self.read(table).count() if self.holds(table) else 0
            )
        return self.row_counts[table.name]

    def most_rows(self, table: Table, parts: Collection[str]) -> int:
        """Return the row count of ``parts``, or of the whole table if any is still adopted."""
        if table.name in self._adopted and set(parts) - set(self.folders(table)):
            return self.count(table)
        return self._rows_in(self._folders_of(table, parts))

    def publish(self, table: Table, folder: str) -> None:
        """Export a table as a new plain Parquet table in ``folder``, partitioned by month."""
        df = self.read(table)
        path = table_path(folder, table.name)
        if table.month_of is None or df.isEmpty():
            df.write.parquet(path)
        else:
            write_partitioned(
                df.withColumn(_MONTH_COLUMN, month_start(table.month_of)),
                path,
                _MONTH_COLUMN,
            )

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files in place. Partitions written later take precedence."""
        self.row_counts.pop(table.name, None)
        self._adopted[table.name] = FileSystem(self.spark, path).uri(path)
        self._folders.pop(table.name, None)

    def fill(self, table: Table, source_df: DataFrame) -> None:
        """Initialize a table with a copy of ``source_df``, choosing the shard count up front."""
        month_counts = dict(
            source_df.groupBy(PartitionScheme(table, shards=1).part()).count().collect()
        )
        self.make_room(table, max(month_counts.values(), default=0))
        scheme, sizes = self.filing(table), {}
        for month in filter(None, month_counts):
            sizes |= dict.fromkeys(
                scheme.split(month, 1), month_counts[month] // scheme.shards
            )
        df = source_df if scheme.is_single else self.dealt(table, source_df, sizes)
        self.replace(table, df, shuffle=False)

    def make_room(self, table: Table, max_month_rows: int) -> None:
        """Increase the shard count if a month of ``max_month_rows`` rows would exceed capacity.

        Resharding rewrites the table's existing rows, so it is cheapest before writing that month.
        """
        shards = new_shards = self.filing(table).shards
        if (
            not self._can_shard(table)
            or max_month_rows <= ROWS_PER_PART * shards
            or shards >= MAX_SHARDS
        ):
            return
        # New partitions start at most half full, so the amortized rewrite cost per row is constant.
        while (
            2 * max_month_rows > ROWS_PER_PART * new_shards and new_shards < MAX_SHARDS
        ):
            new_shards *= 2
        self._shards[table.name] = new_shards
        if parts := self.folders(table):
            new_scheme = self.filing(table)
            folders = self._folders_of(table)
            empty_parts = {
                child: [] for part in parts for child in new_scheme.split(part, shards)
            }
            resharded = (
                self._write(table, self._read_folders(table, folders))[0]
                if folders
                else {}
            )
            self._folders[table.name] = empty_parts | resharded

    def dealt(
        self, table: Table, rows: DataFrame, sizes: Mapping[str, int]
    ) -> DataFrame:
        """Repartition rows for writing without another shuffle, colocating rows with the same key.

        Adds a task ID column unless the table is bucketed. A partition is split across tasks if its
        row count in ``sizes`` is too large for one. DataFrames repartitioned with the same
        ``sizes`` are co-partitioned.
        """
        if buckets := self.buckets(table):
            return rows.repartition(buckets, *BUCKET_KEYS)
        offsets, task_counts, num_tasks = _allocate_tasks(
            sizes, self.spark.sparkContext.defaultParallelism
        )
        scheme = self.filing(table)
        key_hash = xxhash64(lit(_TASK_COLUMN), *table.keys)
        task_id = scheme.looked_up(offsets) + pmod(
            key_hash, scheme.looked_up(task_counts)
        )
        return rows.withColumn(
            _TASK_COLUMN, or_zero(task_id).cast("int")
        ).repartitionById(num_tasks, _TASK_COLUMN)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        parts: Collection[str] | None = None,
        measures: MetricExprs | None = None,
        shuffle: bool = True,
    ) -> MetricValues:
        """Overwrite the whole table, or only the given partitions, with ``rows``.

        Returns the values of ``measures``, which may reference any column of ``rows``. ``shuffle``
        can be disabled if the rows were read directly from those partitions.
        """
        written, metrics = self._write(table, rows, measures, shuffle)
        if parts is not None and (unexpected := written.keys() - set(parts)):
            raise ValueError(
                f"rows for {table.name} lie in other parts: {sorted(unexpected)}"
            )
        retained = (
            {} if parts is None else self.folders(table) | {part: [] for part in parts}
        )
        if parts is None or (
            table.month_of is None and len(retained) == self.filing(table).shards
        ):
            self._adopted.pop(table.name, None)
        self._file(table, retained | written)
        return metrics

    def append(
        self, table: Table, rows: DataFrame, measures: MetricExprs | None = None
    ) -> MetricValues:
        """Append rows, rewriting existing ones only to compact partitions with too many folders.

        Returns the values of ``measures``, which may reference any column of ``rows``. The metrics
        also include compacted rows, with nulls for columns that are not in the table schema.
        """
        if table.name in self._adopted:
            raise ValueError(f"cannot append to the adopted table {table.name}")
        folders, to_compact = self.folders(table), []
        for part, group in folders.items():
            if len(group) >= FOLDERS_PER_PART:
                by_size = sorted(group, key=self._folder_rows.__getitem__)
                half = len(group) // 2
                to_compact, folders[part] = to_compact + by_size[:half], by_size[half:]
        if to_compact:
            rows = union_all([rows, self._read_folders(table, to_compact)])
        written, metrics = self._write(table, rows, measures)
        for part, new_folders in written.items():
            folders[part] = folders.get(part, []) + new_folders
        self._file(table, folders)
        return metrics

    def commit(self) -> None:
        """Commit all changes atomically. Raises FileExistsError on a concurrent commit conflict."""
        manifest = {
            "state": self.state,
            "shards": self._first_shards,
            "table_shards": self._shards,
            "buckets": self._buckets,
            "whole_months": self._whole_months,
            "row_counts": self.row_counts,
            "adopted": self._adopted,
            "folders": self._folders,
            "folder_rows": {
                f: self._folder_rows[f] for f in self._used() & {*self._folder_rows}
            },
        }
        temp_path = f"{self.root}/_commits/{unique_name('.draft')}"
        self._files.write(
            temp_path, json.dumps(manifest, indent=1, sort_keys=True).encode()
        )
        self._files.claim(temp_path, self._commit_path(self.version + 1))
        self.version += 1

    def obsolete_folders(self) -> list[str]:
        """List folders this version does not reference: superseded, or orphaned by an aborted run.

        Nothing is deleted. Remove them only when no writer or reader of an older version is active.
        """
        referenced = self._used()
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

        def find_unreferenced(parent: str) -> Iterator[str]:
            for name in self._files.names(f"{self.root}/{parent}"):
                folder = f"{parent}/{name}"
                if folder in referenced_parents:
                    yield from find_unreferenced(folder)
                elif folder not in referenced and not name.startswith(("_", ".")):
                    yield f"{self.root}/{folder}"

        return [
            folder for table in self._folders for folder in find_unreferenced(table)
        ]

    def _can_shard(self, table: Table) -> bool:
        if table.month_of is None:
            return [*table.keys] == ["employee_id"]
        return not (self._whole_months or self.buckets(table))

    def _used(self) -> set[str]:
        return {
            f
            for parts in self._folders.values()
            for group in parts.values()
            for f in group
        }

    def _folders_of(
        self, table: Table, parts: Collection[str] | None = None
    ) -> list[str]:
        written = self.folders(table)
        return [
            f
            for part in (written if parts is None else parts)
            for f in written.get(part, ())
        ]

    def _rows_in(self, folders: Iterable[str]) -> int:
        return sum(self._folder_rows[folder] for folder in folders)

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        if buckets := self.buckets(table):
            return read_buckets(
                self.spark, table.ddl, buckets, self._files.uri(self.root), folders
            )
        return self.spark.read.schema(table.ddl).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        measures: MetricExprs | None = None,
        shuffle: bool = True,
    ) -> tuple[dict[str, list[str]], MetricValues]:
        """Write rows to one new folder per partition and record each folder's row count."""
        scheme = self.filing(table)
        buckets = self.buckets(table)
        folder = f"{table.name}/{unique_name(f'v{self.version + 1}')}"
        path = self._files.uri(f"{self.root}/{folder}")
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        ]
        rows = rows.withColumn(_MONTH_COLUMN, scheme.part())
        if shuffle and not scheme.is_single:
            rows = (
                rows.repartition(buckets, *BUCKET_KEYS)
                if buckets
                else _repartition_by_part(rows)
            )

        def write(observed_df: DataFrame) -> None:
            if scheme.is_single:
                return observed_df.selectExpr(*cast_exprs).write.parquet(path)
            writer = observed_df.selectExpr(
                *cast_exprs, _MONTH_COLUMN
            ).write.partitionBy(_MONTH_COLUMN)
            if buckets:
                return write_buckets(self.spark, writer, buckets, path)
            writer.parquet(path)

        _, metrics = write_with_metrics(
            rows, {**(measures or {}), "_parts": tally(col(_MONTH_COLUMN))}, write
        )
        written = {}
        for part, count in to_counter(metrics.pop("_parts")).items():
            written[part] = [
                folder if scheme.is_single else f"{folder}/{_MONTH_COLUMN}={part}"
            ]
            self._folder_rows[written[part][0]] = count
        return written, metrics

    def _file(self, table: Table, folders: dict[str, list[str]]) -> None:
        """Register the table's folders, refresh its row count and reshard it if needed."""
        self._folders[table.name] = dict(sorted(folders.items()))
        self.row_counts.pop(table.name, None)
        month_counts = Counter()
        for part, group in folders.items():
            month_counts[month_of_part(part)] += self._rows_in(group)
        if table.name not in self._adopted and {*self._folders_of(table)} <= {
            *self._folder_rows
        }:
            self.row_counts[table.name] = month_counts.total()
        self.make_room(table, max(month_counts.values(), default=0))

    def _last_version(self) -> int:
        names = self._files.names(f"{self.root}/_commits")
        return max(
            (int(n.removesuffix(".json")) for n in names if n.endswith(".json")),
            default=0,
        )

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"


def create_warehouse(spark: SparkSession, root: str | None, **layout: int) -> Warehouse:
    """Create an empty warehouse, by default in a new folder. Fails if one already exists."""
    warehouse = Warehouse(spark, root or new_folder_path(spark, "warehouse"), **layout)
    if warehouse.version:
        raise FileExistsError(f"{warehouse.root} already is a warehouse")
    return warehouse


def _allocate_tasks(
    sizes: Mapping[str, int], cores: int
) -> tuple[dict[str, int], dict[str, int], int]:
    """Return each partition's first task ID and task count, largest first, and the total tasks.

    Tasks are sized by row count because the data compresses too well for Spark to size them by
    bytes. Only small partitions share a task, so each task gets at most half of ``ROWS_PER_PART``
    rows and can sort them in memory.
    """
    max_task_rows = max(ROWS_PER_PART // 2, 1)
    target_task_rows = min(max_task_rows, sum(sizes.values()) // cores)
    offsets = {}
    task_counts = {}
    num_tasks = 0
    free_capacity = -1
    for part, num_rows in sorted(sizes.items(), key=lambda item: (-item[1], item[0])):
        task_counts[part] = max(math.ceil(num_rows / max_task_rows), 1)
        if num_rows > free_capacity:
            num_tasks = num_tasks + task_counts[part]
            free_capacity = target_task_rows
        offsets[part], free_capacity = (
            num_tasks - task_counts[part],
            free_capacity - num_rows,
        )
    return offsets, task_counts, max(num_tasks, 1)


def _repartition_by_part(rows: DataFrame) -> DataFrame:
    """Rebalance rows so that a small partition goes to one task and a large one to several."""
    return rows.hint("rebalance", _MONTH_COLUMN)
