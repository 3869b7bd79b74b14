"""Reports on the timing of planned and clocked shifts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    ceil,
    col,
    count,
    count_if,
    date_add,
    explode,
    floor,
    getbit,
    least,
    lit,
    median,
    sequence,
    unix_date,
)

from shiftledger.functions import bits
from shiftledger.functions.clock import MINUTES_PER_DAY, timestamp_at_minute
from shiftledger.functions.dates import month_start
from shiftledger.functions.values import clamp_non_negative, or_zero
from shiftledger.operators.detail import join_days, spans
from shiftledger.operators.frames import union_all
from shiftledger.plans.limits import MIN_REST_MINUTES
from shiftledger.schemas import CLOCKED_TIMES, DAY_KEY, PLANNED_TIMES
from shiftledger.sources.dataset import Dataset

_SLOT_MINUTES = 30
_SLOTS_PER_DAY = MINUTES_PER_DAY // _SLOT_MINUTES
_BLOCK_MINUTES = 64 * MINUTES_PER_DAY


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and actual times: late arrivals and early departures per employee-month."""
    dataset = Dataset(spark, data_dir)
    planned = spans(dataset.work_schedules, PLANNED_TIMES, "planned_")
    late_minutes = col("start") - col("planned_start")
    early_minutes = col("planned_end") - col("end")
    return (
        join_days(planned, spans(dataset.timecards, CLOCKED_TIMES), how="inner")
        .groupBy("employee_id", month_start())
        .agg(
            count("*").alias("compared_days"),
            count_if(late_minutes > 0).alias("late_days"),
            count_if(early_minutes > 0).alias("early_days"),
            F.sum(clamp_non_negative(late_minutes)).alias("late_minutes"),
            F.sum(clamp_non_negative(early_minutes)).alias("early_minutes"),
            median(late_minutes).alias("median_start_offset"),
        )
    )


def short_rest_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shifts that start less than eleven hours after an earlier shift ends, or overlap it.

    Each employee's timeline is partitioned into time blocks. A shift is replicated to the next
    block if its rest period extends into it, so each block can be processed independently.
    """
    midnight = unix_date("attendance_date").cast("bigint") * MINUTES_PER_DAY
    shift_start = midnight + col("start")
    shift_end = midnight + col("end")
    start_block = floor(shift_start / _BLOCK_MINUTES)
    blocks = sequence(
        start_block, floor((shift_end + MIN_REST_MINUTES) / _BLOCK_MINUTES)
    )
    preceding_window = (
        Window.partitionBy("employee_id", "block")
        .orderBy(shift_start, "attendance_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day = col("attendance_date")
    previous_end = col("previous_end")
    rest_minutes = col("start") - previous_end
    return (
        spans(Dataset(spark, data_dir).timecards, CLOCKED_TIMES)
        .withColumn("block", explode(blocks))
        .withColumn("previous_end", F.max(shift_end).over(preceding_window) - midnight)
        .filter((col("block") == start_block) & (rest_minutes < MIN_REST_MINUTES))
        .select(
            *DAY_KEY,
            timestamp_at_minute(day, col("start")).alias("shift_start"),
            timestamp_at_minute(day, previous_end.cast("int")).alias("previous_end"),
            rest_minutes.cast("int").alias("rest_minutes"),
        )
    )


def staffing_by_half_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the employees planned, present and both at every half hour, including night shifts.

    Each employee-day is a bitmask with one bit per half hour, so overlapping shifts count once
    without a distinct. Identical bitmasks are aggregated per day before the slots are exploded.
    """
    dataset = Dataset(spark, data_dir)
    slot_masks = union_all(
        [
            _covered_slots(spans(dataset.work_schedules, PLANNED_TIMES), "planned"),
            _covered_slots(spans(dataset.timecards, CLOCKED_TIMES), "present"),
        ]
    )
    planned = col("planned")
    present = col("present")
    slot = col("slot")
    measures = {
        "planned": getbit(planned, slot),
        "present": getbit(present, slot),
        "planned_and_present": getbit(planned.bitwiseAND(present), slot),
    }
    return (
        slot_masks.groupBy("employee_id", "day")
        .agg(*(or_zero(bit_or(name)).alias(name) for name in ("planned", "present")))
        .groupBy("day", planned, present)
        .count()
        .withColumn("slot", explode(sequence(lit(0), lit(_SLOTS_PER_DAY - 1))))
        .filter(getbit(planned.bitwiseOR(present), slot) == 1)
        .groupBy("day", slot)
        .agg(*(F.sum(bit * col("count")).alias(name) for name, bit in measures.items()))
        .select(
            timestamp_at_minute(col("day"), slot * _SLOT_MINUTES).alias("slot_time"),
            *measures,
        )
    )


def _covered_slots(shifts: DataFrame, output_column: str) -> DataFrame:
    """Return one row per shift and calendar ``day`` it spans, with a bitmask of covered slots."""
    first_day_offset, last_day_offset = (
        (m / MINUTES_PER_DAY).cast("int") for m in (col("start"), col("end") - 1)
    )

    def slot_mask_before(minute_column: str) -> Column:
        slot_count = (
            ceil(col(minute_column) / _SLOT_MINUTES)
            - col("days_later") * _SLOTS_PER_DAY
        )
        return bits.below(least(clamp_non_negative(slot_count), lit(_SLOTS_PER_DAY)))

    return shifts.withColumn(
        "days_later", explode(sequence(first_day_offset, last_day_offset))
    ).select(
        "employee_id",
        date_add("attendance_date", "days_later").alias("day"),
        bits.without(slot_mask_before("end"), slot_mask_before("start")).alias(
            output_column
        ),
    )
