"""Incremental export of the records changed since the last watermark."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, lit

from shiftledger.functions.dates import time_literal
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.detail import join_days
from shiftledger.operators.export_lines import export_line
from shiftledger.operators.frames import union_all
from shiftledger.plans import defaults
from shiftledger.plans.exports.period import write_feed_files
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    DAILY_TABLES,
    DAY_KEY,
    EMPLOYEE_FEED,
    FEEDS,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import materialize, new_folder_path

_WATERMARK_KEY = "exported_until"


def export_changed_since(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    previous_export: datetime = defaults.PREVIOUS_EXPORT,
    run_time: datetime | None = None,
) -> DataFrame:
    """Export the employees and days that changed since the last export, and return them.

    A day of any age counts as changed if its attendance, schedule or timecard was updated. Once
    both files are written, the latest change timestamp is saved in ``output_dir`` as a watermark,
    which the next run uses instead of ``previous_export``. Files from earlier runs are never
    overwritten, since their changes would be lost.
    """
    data = Dataset(spark, data_dir)
    folder = output_dir or new_folder_path(spark, "export")
    checkpoint = Warehouse(spark, f"{folder}/_progress")
    saved_watermark = checkpoint.state.get(_WATERMARK_KEY)
    watermark = time_literal(
        datetime.fromisoformat(saved_watermark) if saved_watermark else previous_export
    )

    candidates = {
        EMPLOYEE_FEED: data.employees.withColumnRenamed(
            "last_update_date", "changed_at"
        ),
        ATTENDANCE_FEED: _candidate_days(data, watermark),
    }
    records = union_all(
        df.select("*", lit(feed.name).alias("feed"), export_line(feed))
        for feed, df in candidates.items()
    )
    changed = materialize(
        records.filter(col("changed_at") > watermark).select(
            "feed", *DAY_KEY, "changed_at", "line_text"
        )
    )
    lines = {feed: changed.filter(col("feed") == feed.name) for feed in FEEDS}
    write_feed_files(spark, lines, folder, run_time or datetime.now(), replace=False)

    if new_watermark := changed.agg(F.max("changed_at").cast("string")).first()[0]:
        checkpoint.state[_WATERMARK_KEY] = new_watermark
        checkpoint.commit()
    return changed


def _candidate_days(data: Dataset, watermark: Column) -> DataFrame:
    """Return the detail and ``changed_at`` for a superset of the days changed after ``watermark``.

    A semi join prunes unchanged history before the shuffle. It uses the changed keys if they are
    small enough to broadcast, and otherwise the changed dates, which have low cardinality.
    """
    changed_keys = union_all(
        df.filter(col("last_update_date") > watermark).select(*DAY_KEY)
        for df in data.daily_tables()
    )
    changed_dates = broadcast(changed_keys.select("attendance_date").distinct())
    filter_keys = broadcast_if_small(changed_keys, otherwise=changed_dates)
    timestamp_columns = [f"{table.name}_changed_at" for table in DAILY_TABLES]
    filtered_tables = (
        df.join(filter_keys, filter_keys.columns, "left_semi").withColumnRenamed(
            "last_update_date", name
        )
        for df, name in zip(data.daily_tables(), timestamp_columns)
    )
    return join_days(*filtered_tables).withColumn(
        "changed_at", greatest(*timestamp_columns)
    )
