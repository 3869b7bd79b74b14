"""Impute missing or invalid clock-out times on timecards."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, greatest, lit, when

from shiftledger.functions.clock import MINUTES_PER_DAY, span_minutes
from shiftledger.functions.dates import date_literal
from shiftledger.functions.values import or_zero
from shiftledger.models.features import round_to_step
from shiftledger.operators.detail import join_days, with_minutes
from shiftledger.schemas import CLOCKED_TIMES, DAY_KEY, PLANNED_TIMES
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

# Minimum number of comparable shifts required to use an employee's own median.
MIN_EMPLOYEE_SHIFTS = 3

# Default duration of an unplanned shift with no comparable training data.
STANDARD_SHIFT_MINUTES = 540


def impute_clock_out(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 5, 1)
) -> DataFrame:
    """Predict the duration of shifts with a missing clock-out, and of holdout shifts for validation.

    The prediction is the time to the planned end plus the median overrun, or the median duration
    for unplanned shifts. Medians come from complete timecards before ``holdout_from`` with the same
    start hour: per employee if there are enough, otherwise company-wide.
    """
    shifts = materialize(_extract_shifts(Dataset(spark, data_dir)))
    is_complete = col("actual_minutes").isNotNull()
    is_training = is_complete & (col("attendance_date") < date_literal(holdout_from))
    training = shifts.filter(is_training)

    planned_minutes = or_zero("planned_minutes")
    # An exact median is cheap here: it counts distinct values, and there are only a few thousand.
    median = F.median(col("actual_minutes") - planned_minutes)
    group_keys = ["is_planned", "start_hour"]
    employee_medians = training.groupBy("employee_id", *group_keys).agg(
        when(count("*") >= MIN_EMPLOYEE_SHIFTS, median).alias("own_median")
    )
    # Safe to broadcast: at most two rows for each of about 100 possible start hours.
    company_medians = broadcast(
        training.groupBy(*group_keys).agg(median.alias("common_median"))
    )
    default_minutes = when(col("is_planned"), 0).otherwise(STANDARD_SHIFT_MINUTES)
    prediction = greatest(
        planned_minutes + coalesce("own_median", "common_median", default_minutes),
        lit(1),
    )
    return (
        shifts.filter(~is_training)
        .join(employee_medians, ["employee_id", *group_keys], "left")
        .join(company_medians, group_keys, "left")
        .select(
            *DAY_KEY,
            when(is_complete, "holdout").otherwise("proposal").alias("row_kind"),
            "actual_minutes",
            prediction.cast("double").alias("predicted_minutes"),
        )
    )


def _extract_shifts(dataset: Dataset) -> DataFrame:
    """Return timecards with a valid start, with their duration and minutes to the planned end."""
    start = col("start")
    planned_end = col("planned_end")
    timecards = with_minutes(dataset.timecards, CLOCKED_TIMES).filter(start.isNotNull())
    crosses_midnight = planned_end < col("planned_start")
    adjusted_end = when(crosses_midnight, planned_end + MINUTES_PER_DAY).otherwise(
        planned_end
    )
    planned_minutes = span_minutes(start, adjusted_end)
    return join_days(
        timecards, with_minutes(dataset.work_schedules, PLANNED_TIMES, "planned_")
    ).select(
        *DAY_KEY,
        round_to_step(start, 60).alias("start_hour"),
        planned_minutes.isNotNull().alias("is_planned"),
        planned_minutes.alias("planned_minutes"),
        span_minutes(start, col("end")).alias("actual_minutes"),
    )
