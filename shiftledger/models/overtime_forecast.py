"""Forecast a month's overtime from its first half."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    dayofmonth,
    greatest,
    lit,
    sequence,
    size,
    stddev_pop,
    when,
)

from shiftledger.functions.dates import date_literal, month_number, month_start
from shiftledger.functions.values import clamp_non_negative, or_zero, total, worked
from shiftledger.models.features import feature_vector, is_weekday, clamp_to_day
from shiftledger.schemas import MONTH_KEY
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

MID_MONTH = 15
HISTORY_MONTHS = 6


def month_end_overtime_forecast(
    spark: SparkSession, data_dir: str, forecast_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Forecast each employee's month-end overtime as of the 15th.

    A linear model, fitted on the months before ``forecast_from``, combines three run-rate estimates
    of the second half: this month's rate per calendar day, its rate per weekday, and the employee's
    rate over the last six months. ``actual_minutes`` is the actual month-end total.
    """
    samples = materialize(_cases(Dataset(spark, data_dir).attendances))
    estimates = [col(name) for name in ("by_days", "by_weekdays", "by_habit")]
    # Errors grow with the amount of overtime. Inverse weighting prevents a few outlier
    # employees from dominating the fit.
    samples = samples.withColumns(
        {"features": feature_vector(estimates), "weight": 1 / (col("by_habit") + 60)}
    )
    is_past = col("month_start") < date_literal(forecast_from)
    training = samples.filter(is_past & (col("by_habit") > 0))
    scoring = samples.filter(~is_past)

    if training.agg(stddev_pop("second_half")).first()[0]:
        estimator = LinearRegression(
            labelCol="second_half", weightCol="weight", fitIntercept=False, regParam=1.0
        )
        scoring = estimator.fit(training).transform(scoring)
    else:
        scoring = scoring.withColumn("prediction", col("by_days"))
    return scoring.select(
        *MONTH_KEY,
        "first_half_minutes",
        "actual_minutes",
        (col("first_half_minutes") + clamp_non_negative("prediction")).alias(
            "predicted_minutes"
        ),
    )


def _cases(attendances: DataFrame) -> DataFrame:
    """Build the label and three estimates for each employee-month with a record by the 15th."""
    day = dayofmonth("attendance_date")
    is_first_half = day <= MID_MONTH
    overtime = clamp_non_negative("over_time_minutes")
    capped_overtime = clamp_to_day("over_time_minutes")
    monthly_totals = attendances.groupBy("employee_id", month_start()).agg(
        total(when(is_first_half, overtime)).alias("first_half_minutes"),
        total(overtime).alias("actual_minutes"),
        total(when(is_first_half, capped_overtime)).alias("first_half"),
        total(when(~is_first_half, capped_overtime)).alias("second_half"),
        count_if(is_first_half & worked()).alias("early_days"),
        count_if(worked()).alias("days"),
        F.max(when(is_first_half, day)).alias("last_seen"),
    )
    history_window = (
        Window.partitionBy("employee_id")
        .orderBy(month_number("month_start"))
        .rangeBetween(-HISTORY_MONTHS, -1)
    )
    first_half = col("first_half")
    last_day = dayofmonth(F.last_day("month_start"))
    observed_minutes = first_half + or_zero(
        F.sum(first_half + col("second_half")).over(history_window)
    )
    observed_days = col("early_days") + or_zero(F.sum("days").over(history_window))
    weekdays_left = _count_weekdays(lit(MID_MONTH + 1), last_day)
    estimates = {
        "by_days": first_half * (last_day - MID_MONTH) / MID_MONTH,
        "by_weekdays": first_half
        * weekdays_left
        / _count_weekdays(lit(1), lit(MID_MONTH)),
        "by_habit": observed_minutes * weekdays_left / greatest(observed_days, lit(1)),
    }
    # Employees with no record in the week up to mid-month are assumed inactive until month end.
    is_active = (col("last_seen") > MID_MONTH - 7).cast("int")
    return monthly_totals.withColumns(
        {name: estimate * is_active for name, estimate in estimates.items()}
    ).filter(col("last_seen").isNotNull())


def _count_weekdays(first_day: Column, last_day: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two days of the row's month, inclusive."""
    offsets = sequence(first_day - 1, last_day - 1)
    return size(
        F.filter(offsets, lambda offset: is_weekday(date_add("month_start", offset)))
    )
