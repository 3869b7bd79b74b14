"""Backfill a streaming job from historical data."""

from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import month_start
from shiftledger.schemas import Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import new_folder_path, scratch_folder
from shiftledger.streaming.job import LandingZone, StreamJob


class Backfill:
    """Replay stored tables into the landing zone in slices, running the job after each slice.

    Each slice is a separate run that resumes from the previous checkpoint, so a backfill can be
    interrupted and restarted. Afterwards the job can continue with live files in the same
    ``landing``.
    """

    def __init__(
        self, data: Dataset, warehouse_dir: str | None = None, num_slices: int = 2
    ):
        self.warehouse_dir = warehouse_dir or new_folder_path(data.spark, "stream")
        self.landing = LandingZone(data.spark, f"{self.warehouse_dir}/landing")
        self._data = data
        self._slices = num_slices
        self._files = FileSystem(data.spark, self.warehouse_dir)

    def run(self, job: StreamJob, *tables: Table) -> Warehouse:
        run_concurrently(
            self._data.spark, (partial(self._cut, table) for table in tables)
        )
        for slice_id in range(self._slices):
            for table in tables:
                staged_path = f"{self._queue(table)}/slice={slice_id}"
                if self._files.exists(staged_path):
                    self._files.rename(
                        staged_path, f"{self.landing.path(table)}/backfill_{slice_id}"
                    )
            job.catch_up(self.warehouse_dir)
        return Warehouse(self._data.spark, self.warehouse_dir)

    def _cut(self, table: Table) -> None:
        """Hash-partition the table into slices in one pass, never splitting a month or delivery."""
        if self._files.exists(self._queue(table)):
            return
        partition_key = (
            month_start(table.month_of) if table.month_of else col("delivery_id")
        )
        df = self._data.read(table).withColumn(
            "slice", pmod(F.hash(partition_key), self._slices)
        )
        with scratch_folder(self._data.spark, self.warehouse_dir) as scratch:
            df.write.partitionBy("slice").parquet(f"{scratch}/slices")
            self._files.rename(f"{scratch}/slices", self._queue(table))

    def _queue(self, table: Table) -> str:
        return f"{self.warehouse_dir}/_backfill/{table.name}"
