"""Reconcile the schedule and timecard streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftledger.functions.clock import clock_minutes
from shiftledger.operators.frames import union_all
from shiftledger.operators.rewrite import update_matching_rows
from shiftledger.schemas import DAY_KEY, TIMECARDS, WORK_SCHEDULES, Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import scratch_folder
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.job import LandingZone, StreamJob

SHIFT_FINDINGS = Table(
    "shift_findings",
    DAY_KEY,
    {
        "finding": "string",
        "scheduled_start_time": "string",
        "start_time": "string",
        "late_minutes": "int",
    },
    month_of="attendance_date",
)

_STATE_COLUMNS = ("is_planned", "is_clocked", "scheduled_start_time", "start_time")


def stream_unmatched_shifts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream schedules and timecards, and return the missed, unscheduled and late shifts."""
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    job = unmatched_shifts_job(backfill.landing)
    return backfill.run(job, WORK_SCHEDULES, TIMECARDS).read(SHIFT_FINDINGS)


def unmatched_shifts_job(landing: LandingZone) -> StreamJob:
    """Maintain ``shift_findings``. Each schedule and each timecard must arrive exactly once.

    A stream-stream outer join emits an unmatched row only after the watermark passes it, and then
    drops any late match. This job reports unmatched rows immediately. The findings are its only
    state: an unmatched row stays in the table until its match arrives, with no timeout.
    """
    streams = [
        landing.stream(WORK_SCHEDULES).withColumn("is_planned", lit(True)),
        landing.stream(TIMECARDS).withColumn("is_clocked", lit(True)),
    ]
    return StreamJob(
        union_all(streams).select(*DAY_KEY, *_STATE_COLUMNS), _process_batch
    )


def _process_batch(arrived: DataFrame, warehouse: Warehouse) -> None:
    with scratch_folder(warehouse.spark) as scratch:
        day_keys = arrived.select(*DAY_KEY)
        update_matching_rows(
            warehouse,
            SHIFT_FINDINGS,
            day_keys,
            partial(_merge_findings, arrived),
            scratch,
        )


def _merge_findings(arrived: DataFrame, earlier: DataFrame) -> DataFrame:
    previous_state = earlier.withColumns(
        {
            "is_planned": col("finding") != "no_schedule",
            "is_clocked": col("finding") != "no_timecard",
        }
    )
    late_minutes = clock_minutes(col("start_time")) - clock_minutes(
        col("scheduled_start_time")
    )
    finding = (
        when(~col("is_clocked"), "no_timecard")
        .when(~col("is_planned"), "no_schedule")
        .when(col("late_minutes") > 0, "late_start")
    )
    return (
        union_all([arrived.fillna(False), previous_state])
        .groupBy(*DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in _STATE_COLUMNS))
        .withColumn("late_minutes", late_minutes)
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )
