"""Access to a job's input tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import Period
from shiftledger.schemas import (
    ATTENDANCES,
    DAILY_TABLES,
    EMPLOYEES,
    STORED_TABLES,
    TIMECARDS,
    WORK_SCHEDULES,
    Table,
)
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import table_path

CATALOG_PREFIX = "catalog:"


class Dataset:
    """A collection of tables at one location.

    The location is a folder with one ``<table>.parquet`` file or directory per table, a warehouse,
    or ``catalog:<database>`` for a database in Spark's catalog. Opening a table does not trigger
    a Spark job, and all warehouse reads use the same snapshot.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        in_catalog = location.startswith(CATALOG_PREFIX)
        self._warehouse = None if in_catalog else Warehouse(spark, location)

    def read(self, table: Table) -> DataFrame:
        if self._warehouse is None:
            database = self.location.removeprefix(CATALOG_PREFIX)
            return self.spark.table(f"{database}.{table.name}").select(*table.columns)
        if self._is_in_warehouse(table):
            return self._warehouse.read(table)
        return self.spark.read.schema(table.ddl).parquet(
            table_path(self.location, table.name)
        )

    def read_period(self, table: Table, period: Period) -> DataFrame:
        if self._is_in_warehouse(table):
            return self._warehouse.read_period(table, period)
        return self.read(table).filter(period.covers(col(table.month_of)))

    def daily_tables(self, period: Period | None = None) -> list[DataFrame]:
        """Read attendances, schedules and timecards, optionally filtered to a period."""
        return [
            self.read_period(t, period) if period else self.read(t)
            for t in DAILY_TABLES
        ]

    def count(self, table: Table) -> DataFrame:
        """Return a single-row DataFrame with ``row_count``, using commit metadata if available."""
        num_rows = self._warehouse and self._warehouse.row_counts.get(table.name)
        if num_rows is None:
            return self.read(table).agg(F.count("*").alias("row_count"))
        return self.spark.range(num_rows, num_rows + 1, numPartitions=1).toDF(
            "row_count"
        )

    def seed(self, warehouse: Warehouse, *tables: Table, adopt: bool = False) -> None:
        """Initialize any of ``tables`` missing in the warehouse from this dataset, then commit.

        With ``adopt``, plain Parquet tables are registered in place instead of copied. Months that
        have not been rewritten are read from the source files, which must not be moved or
        modified. Tables that the warehouse buckets are always copied.
        """

        def seed_table(table: Table) -> None:
            is_plain_parquet = (
                self._warehouse is not None and not self._is_in_warehouse(table)
            )
            if adopt and is_plain_parquet and not warehouse.buckets(table):
                warehouse.adopt(table, table_path(self.location, table.name))
            else:
                warehouse.fill(table, self.read(table))

        if missing_tables := [table for table in tables if not warehouse.holds(table)]:
            run_concurrently(
                self.spark, (partial(seed_table, table) for table in missing_tables)
            )
            warehouse.commit()

    @property
    def employees(self) -> DataFrame:
        return self.read(EMPLOYEES)

    @property
    def attendances(self) -> DataFrame:
        return self.read(ATTENDANCES)

    @property
    def work_schedules(self) -> DataFrame:
        return self.read(WORK_SCHEDULES)

    @property
    def timecards(self) -> DataFrame:
        return self.read(TIMECARDS)

    def _is_in_warehouse(self, table: Table) -> bool:
        """Check if a warehouse serves the table. It serves all stored tables, even empty ones."""
        if self._warehouse is None or self._warehouse.version == 0:
            return False
        return table in STORED_TABLES or self._warehouse.holds(table)
