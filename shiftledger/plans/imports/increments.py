"""Load deliveries incrementally, as in a daily warehouse load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from shiftledger.functions.dates import Period
from shiftledger.operators.detail import daily_detail
from shiftledger.operators.frames import union_all
from shiftledger.plans.archive import Archive
from shiftledger.plans.imports.from_archive import comes_before
from shiftledger.plans.imports.run import ImportRun
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    DAY_KEY,
    EMPLOYEES,
    STORED_TABLES,
    TIMESTAMPS,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import ROWS_PER_PART, create_warehouse

# Smaller buckets need less memory, but each bucket adds a file to every monthly partition.
PARTS_PER_BUCKET = 3


def import_last_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shards: int = 2
) -> DataFrame:
    """Load the latest valid delivery after all earlier ones, and return the rows it wrote.

    The new warehouse at ``output_dir`` splits the employees and each month into ``shards`` by key,
    so the final commit rewrites only the parts affected by the delivery.
    """
    archive = Archive(spark, data_dir)
    tables = (EMPLOYEES, ATTENDANCES)
    warehouse = create_warehouse(spark, output_dir, shards=shards)
    archive.seed(warehouse, *tables)
    run = ImportRun(spark, warehouse.root)
    latest_delivery_id = lit(_load_latest_separately(run, archive))
    rows = union_all(
        run.warehouse.read(table.traced).withColumn("table_name", lit(table.name))
        for table in tables
    )
    return rows.filter(col("last_delivery_id") == latest_delivery_id).select(
        "table_name",
        *DAY_KEY,
        *EMPLOYEES.values,
        *ATTENDANCES.values,
        *TIMESTAMPS,
        col("last_line_no").alias("line_no"),
        col("inserted_by").eqNullSafe(latest_delivery_id).alias("inserted"),
    )


def import_into_buckets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Import all four tables into a bucketed warehouse and join the daily tables without a shuffle.

    The latest delivery is committed separately and, like any later commit, preserves the bucketing.
    Returns daily records with planned and clocked times for ``period`` (all dates by default).
    If ``buckets`` is omitted, it is estimated from the number of attendance rows and feed lines.
    """
    archive = Archive(spark, data_dir)
    warehouse = create_warehouse(
        spark, output_dir, buckets=buckets or _estimate_bucket_count(archive)
    )
    archive.seed(warehouse, *STORED_TABLES)
    _load_latest_separately(ImportRun(spark, warehouse.root, load_shifts=True), archive)
    return daily_detail(*Dataset(spark, warehouse.root).daily_tables(period))


def _estimate_bucket_count(archive: Archive) -> int:
    """Estimate the bucket count for ``PARTS_PER_BUCKET``, assuming every line inserts a row.

    A single task writes or joins a bucket across all months, so sizing uses the full history.
    """
    max_rows = (
        archive.attendances.count() + archive.read(ATTENDANCE_FEED.archive).count()
    )
    return 2 + max_rows // (PARTS_PER_BUCKET * ROWS_PER_PART)


def _load_latest_separately(run: ImportRun, archive: Archive) -> int | None:
    """Commit the deliveries preceding the latest valid one, then commit the rest.

    Returns the ID of the latest valid delivery, or ``None`` if there is none.
    """
    latest = archive.valid_deliveries.orderBy(
        desc("received_at"), desc("delivery_id")
    ).first()
    if latest:
        run.load(archive.deliveries.filter(comes_before(latest)), archive.raw_lines)
    run.load(archive.deliveries, archive.raw_lines)
    return latest.delivery_id if latest else None
