"""Shared streaming infrastructure: a landing zone file source and exactly-once output.

No job sets a watermark, because corrections can arrive months late and must not be dropped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftledger.operators.frames import create_empty_dataframe
from shiftledger.operators.headers import data_lines
from shiftledger.operators.parse import parse_lines
from shiftledger.schemas import Feed, Table
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import scratch_folder, unique_name

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SETTING_LOCK = Lock()


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming Parquet files, read recursively from ``<folder>/<table name>``."""

    spark: SparkSession
    folder: str
    max_files_per_batch: int = 10_000

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}"

    def stream(self, table: Table) -> DataFrame:
        FileSystem(self.spark, self.folder).make_folder(self.path(table))
        # Override maxFileAge: by default Spark skips files over a week older than the newest one.
        reader = self.spark.readStream.schema(table.ddl).options(
            maxFilesPerTrigger=self.max_files_per_batch, maxFileAge="36500d"
        )
        return reader.parquet(self.path(table), recursiveFileLookup=True)

    def lines(self, feed: Feed) -> DataFrame:
        return data_lines(self.stream(feed.archive))

    def parsed(self, feed: Feed) -> DataFrame:
        """Stream a feed's data lines, validated and parsed exactly as in the batch import."""
        return parse_lines(self.lines(feed), feed)

    def nudge(self, table: Table) -> None:
        """Write an empty Parquet file to trigger a micro-batch in the table's streams."""
        create_empty_dataframe(self.spark, table).write.parquet(
            f"{self.path(table)}/{unique_name('nudge')}"
        )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the handler that applies each micro-batch to the job's warehouse.

    Each batch's changes are committed together with its batch number. A batch replayed after a
    restart is detected and skipped, so every row is applied exactly once.

    Streaming aggregations set ``state_partitions``. Otherwise Spark would use the session's shuffle
    partition count, sized for the largest batch job, and permanently keep a state store for each.

    Jobs that buffer rows provide a ``reminder`` callback, which implements ``wake``.
    """

    rows: DataFrame
    apply: Callable[[DataFrame, Warehouse], None]
    output_mode: str = "append"
    state_partitions: int | None = None
    reminder: Callable[[Warehouse], bool] | None = None

    def start(self, warehouse_dir: str, **trigger) -> StreamingQuery:
        """Start the query with the given ``trigger``, resuming from any warehouse checkpoint."""
        spark = self.rows.sparkSession

        def commit_batch(batch: DataFrame, batch_no: int) -> None:
            with scratch_folder(spark) as scratch:
                # Write even skipped batches: Spark's state only advances when a batch is consumed.
                batch.write.parquet(scratch)
                warehouse = Warehouse(spark, warehouse_dir)
                if batch_no > warehouse.state.get("batch_no", -1):
                    warehouse.state["batch_no"] = batch_no
                    self.apply(
                        spark.read.schema(batch.schema).parquet(scratch), warehouse
                    )
                    warehouse.commit()

        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse_dir}/_stream")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        if self.state_partitions is None:
            return writer.start()
        with _override_shuffle_partitions(spark, self.state_partitions):
            return writer.start()

    def wake(self, warehouse_dir: str) -> bool:
        """Trigger a micro-batch if held rows can now be released, and return whether any can.

        This only reads the warehouse, so any process may call it while the stream is running.
        """
        warehouse = Warehouse(self.rows.sparkSession, warehouse_dir)
        return self.reminder is not None and self.reminder(warehouse)

    def catch_up(self, warehouse_dir: str) -> Warehouse:
        """Process all available input and releasable held rows, stop, and return the warehouse."""
        initial_version = Warehouse(self.rows.sparkSession, warehouse_dir).version
        warehouse = self._drain(warehouse_dir)
        if warehouse.version == initial_version and self.wake(warehouse_dir):
            return self._drain(warehouse_dir)
        return warehouse

    def _drain(self, warehouse_dir: str) -> Warehouse:
        query = self.start(warehouse_dir, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return Warehouse(self.rows.sparkSession, warehouse_dir)


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily set the shuffle partition count while a starting query clones the session."""
    with _SETTING_LOCK:
        original_count = spark.conf.get(_SHUFFLE_PARTITIONS)
        spark.conf.set(_SHUFFLE_PARTITIONS, count)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS, original_count)
