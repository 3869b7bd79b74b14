"""Recompute the minute totals that the import loads as is, and report mismatches by day."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from shiftledger.functions.clock import MINUTES_PER_DAY, span_minutes
from shiftledger.functions.dates import month_start
from shiftledger.functions.values import clamp_non_negative, or_zero
from shiftledger.operators.detail import join_days, spans, with_minutes
from shiftledger.plans.limits import (
    LONG_BREAK,
    LONG_BREAK_AFTER,
    MAX_SHIFT_MINUTES,
    NIGHT_END_MINUTE,
    NIGHT_START_MINUTE,
    PREMIUM_OVERTIME_THRESHOLD,
    SHORT_BREAK,
    SHORT_BREAK_AFTER,
)
from shiftledger.schemas import CLOCKED_TIMES, DAY_KEY
from shiftledger.sources.dataset import Dataset


def timecard_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the timecards to correct before payroll, each with its first failed check."""
    data = Dataset(spark, data_dir)
    start, end = col("start"), col("end")
    problem = (
        when(col("start_time").isNull(), "missing_start")
        .when(col("end_time").isNull(), "missing_end")
        .when(start.isNull() | end.isNull(), "unreadable")
        .when(end <= start, "not_after_start")
        .when(end - start > MAX_SHIFT_MINUTES, "too_long")
        .when(or_zero("working_minutes") <= 0, "no_work_recorded")
    )
    return (
        join_days(with_minutes(data.timecards, CLOCKED_TIMES), data.attendances)
        .filter(problem.isNotNull())
        .select(
            *DAY_KEY,
            problem.alias("problem"),
            *CLOCKED_TIMES,
            span_minutes(start, end).alias("span_minutes"),
            "working_minutes",
        )
    )


def break_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days whose scheduled break is too short for the time worked."""
    data = Dataset(spark, data_dir)
    working_minutes = col("working_minutes")
    break_minutes = col("breaking_minutes")
    required = when(working_minutes > LONG_BREAK_AFTER, LONG_BREAK).otherwise(
        SHORT_BREAK
    )
    problem = (
        when(col("is_planned").isNull(), "no_schedule")
        .when(break_minutes.isNull(), "no_break")
        .otherwise("too_short")
    )
    schedules = data.work_schedules.withColumn("is_planned", lit(True))
    return (
        join_days(
            data.attendances.filter(working_minutes > SHORT_BREAK_AFTER), schedules
        )
        .select(
            *DAY_KEY,
            working_minutes,
            break_minutes,
            required.alias("required_minutes"),
            (required.cast("bigint") - or_zero(break_minutes)).alias(
                "shortfall_minutes"
            ),
            problem.alias("problem"),
        )
        .filter(col("shortfall_minutes") > 0)
    )


def working_minutes_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days whose working minutes differ from clocked time minus the scheduled break."""
    data = Dataset(spark, data_dir)
    schedules = data.work_schedules.filter(col("breaking_minutes").isNotNull())
    span = col("end") - col("start")
    expected = clamp_non_negative(span.cast("bigint") - col("breaking_minutes"))
    return (
        join_days(
            data.attendances,
            spans(data.timecards, CLOCKED_TIMES),
            schedules,
            how="inner",
        )
        .select(
            *DAY_KEY,
            span.alias("span_minutes"),
            "breaking_minutes",
            expected.alias("expected_minutes"),
            col("working_minutes").alias("recorded_minutes"),
            (or_zero("working_minutes") - expected).alias("difference"),
        )
        .filter(col("difference") != 0)
    )


def late_night_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days whose late-night minutes do not match the time clocked from 22:00 to 05:00.

    The break may have been taken at night, so a shortfall of up to its length is tolerated.
    """
    data = Dataset(spark, data_dir)
    night_minutes = _night_minutes_until(col("end")) - _night_minutes_until(
        col("start")
    )
    clocked = spans(data.timecards, CLOCKED_TIMES).select(
        *DAY_KEY, night_minutes.alias("night_minutes")
    )
    lower_bound = clamp_non_negative(
        col("night_minutes") - clamp_non_negative("breaking_minutes")
    )
    recorded = or_zero("midnight_working_minutes")
    finding = when(recorded < lower_bound, "too_low").when(
        recorded > col("night_minutes"), "too_high"
    )
    return (
        join_days(
            join_days(data.attendances, clocked, how="inner"), data.work_schedules
        )
        .filter(finding.isNotNull())
        .select(
            *DAY_KEY,
            "night_minutes",
            lower_bound.alias("lowest_minutes"),
            recorded.alias("recorded_minutes"),
            finding.alias("finding"),
        )
    )


def over_60_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days whose overtime beyond 60 hours a month disagrees with the running total."""
    overtime = clamp_non_negative("over_time_minutes")
    month_to_date_window = Window.partitionBy("employee_id", month_start()).orderBy(
        "attendance_date"
    )
    expected = least(
        clamp_non_negative(col("month_to_date") - PREMIUM_OVERTIME_THRESHOLD), overtime
    )
    recorded = or_zero("over_60_over_time_minutes")
    return (
        Dataset(spark, data_dir)
        .attendances.filter((overtime > 0) | (recorded != 0))
        .withColumn("month_to_date", F.sum(overtime).over(month_to_date_window))
        .filter(expected != recorded)
        .select(
            *DAY_KEY,
            "month_to_date",
            expected.cast("int").alias("expected_minutes"),
            recorded.alias("recorded_minutes"),
        )
    )


def _night_minutes_until(minute: Column) -> Column:
    """Count the night minutes from 00:00 up to the offset ``minute``, which may exceed one day."""
    per_day = NIGHT_END_MINUTE + MINUTES_PER_DAY - NIGHT_START_MINUTE
    whole_days = (minute / MINUTES_PER_DAY).cast("int")
    remainder = minute % MINUTES_PER_DAY
    morning = least(remainder, lit(NIGHT_END_MINUTE))
    evening = clamp_non_negative(remainder - NIGHT_START_MINUTE)
    return whole_days * per_day + morning + evening
