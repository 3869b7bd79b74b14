"""Raise streaming alerts when an employee's monthly overtime exceeds 60 hours."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shiftledger.functions.dates import month_start
from shiftledger.functions.values import clamp_non_negative, is_distinct_from
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import latest_line_per_key, pack_values
from shiftledger.operators.parse import accepted
from shiftledger.operators.rewrite import update_matching_rows, stage_changes
from shiftledger.plans.limits import PREMIUM_OVERTIME_THRESHOLD
from shiftledger.schemas import ATTENDANCE_FEED, DAY_KEY, LINE_KEY, MONTH_KEY, Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import materialize
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.holding import feed_job
from shiftledger.streaming.job import LandingZone, StreamJob

DAILY_OVERTIME = Table(
    "daily_overtime",
    DAY_KEY,
    {"over_time_minutes": "int"},
    {"received_at": "timestamp_ntz", **LINE_KEY},
    month_of="attendance_date",
)
OVERTIME_ALERTS = Table(
    "overtime_alerts",
    MONTH_KEY,
    {"over_time_minutes": "bigint", "day_count": "bigint", "crossed_on": "date"},
    month_of="month_start",
)
ALERT_EVENTS = Table(
    "overtime_alert_events",
    {"batch_no": "bigint", **MONTH_KEY},
    {"event": "string", **OVERTIME_ALERTS.values},
)


def stream_overtime_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the attendance feed and return the overtime alerts still active at the end."""
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    job = overtime_alerts_job(backfill.landing, data_dir)
    return backfill.run(job, ATTENDANCE_FEED.archive).read(OVERTIME_ALERTS)


def overtime_alerts_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Maintain ``overtime_alerts`` and log each alert that is raised, updated or withdrawn.

    Corrections overwrite a day's overtime, so a running sum is not enough. The latest value for
    each day is stored in a table, and each batch recomputes only the months it affects.
    """
    lines = accepted(landing.parsed(ATTENDANCE_FEED))
    lines = lines.select(*LINE_KEY, *DAY_KEY, *DAILY_OVERTIME.values)
    return feed_job(landing, ATTENDANCE_FEED, lines, archive_dir, _process_batch)


def _process_batch(lines: DataFrame, warehouse: Warehouse, scratch: str) -> None:
    def merge_new_lines(existing: DataFrame) -> DataFrame:
        return latest_line_per_key(
            union_all([lines, existing]), DAY_KEY, DAILY_OVERTIME.values
        )

    update_matching_rows(
        warehouse, DAILY_OVERTIME, lines.select(*DAY_KEY), merge_new_lines, scratch
    )

    month_keys = lines.select("employee_id", month_start()).distinct()
    daily_partitioning = replace(
        warehouse.filing(DAILY_OVERTIME), table=OVERTIME_ALERTS
    )
    month_keys = stage_changes(month_keys, daily_partitioning, scratch)
    daily_overtime = warehouse.read(DAILY_OVERTIME, month_keys.parts).select(
        "*", month_start()
    )
    alerts = materialize(_compute_alerts(month_keys.named_in(daily_overtime)), scratch)

    def log_and_replace_alerts(previous_alerts: DataFrame) -> DataFrame:
        batch_no = lit(warehouse.state["batch_no"])
        warehouse.append(
            ALERT_EVENTS,
            _alert_change_events(previous_alerts, alerts).withColumn(
                "batch_no", batch_no
            ),
        )
        return alerts

    update_matching_rows(
        warehouse, OVERTIME_ALERTS, month_keys.rows, log_and_replace_alerts, scratch
    )


def _compute_alerts(daily_overtime: DataFrame) -> DataFrame:
    month_window = Window.partitionBy(*MONTH_KEY).orderBy("attendance_date")
    running_total = col("so_far")
    return (
        daily_overtime.withColumn(
            "so_far", F.sum(clamp_non_negative("over_time_minutes")).over(month_window)
        )
        .groupBy(*MONTH_KEY)
        .agg(
            F.max(running_total).alias("over_time_minutes"),
            count("*").alias("day_count"),
            F.min(
                when(running_total > PREMIUM_OVERTIME_THRESHOLD, col("attendance_date"))
            ).alias("crossed_on"),
        )
        .filter(col("crossed_on").isNotNull())
    )


def _alert_change_events(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    event = (
        when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .otherwise("updated")
    )
    return (
        pack_values(OVERTIME_ALERTS, before, "old")
        .join(pack_values(OVERTIME_ALERTS, after, "new"), list(MONTH_KEY), "full")
        .filter(is_distinct_from(old, new))
        .select(*MONTH_KEY, event.alias("event"), "new.*")
    )
