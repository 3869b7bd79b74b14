"""Reports on overtime and consecutive working days."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    greatest,
    last_day,
    lit,
    row_number,
    unix_date,
)

from shiftledger.functions.dates import month_number, month_start
from shiftledger.functions.values import clamp_non_negative, sum_columns, worked
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.plans.limits import AVERAGE_OVERTIME_LIMIT, MONTHLY_OVERTIME_LIMIT
from shiftledger.schemas import MONTH_KEY, NAME_FIELDS
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize


def overtime_limit_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months above 45 hours of overtime, or above 80 on average over two to six months."""
    minutes = col("over_time_minutes")
    exceeds_limit = minutes > MONTHLY_OVERTIME_LIMIT
    employee_window = Window.partitionBy("employee_id").orderBy("month_number")

    def rolling_sum(months: int, value: Column = minutes) -> Column:
        return F.sum(value).over(employee_window.rangeBetween(1 - months, 0))

    return (
        _monthly_overtime(Dataset(spark, data_dir).attendances)
        .withColumn("month_number", month_number("month_start"))
        .select(
            *MONTH_KEY,
            minutes,
            greatest(*(rolling_sum(n) / n for n in range(2, 7))).alias("peak_average"),
            rolling_sum(12).alias("year_minutes"),
            rolling_sum(12, exceeds_limit.cast("int"))
            .cast("int")
            .alias("months_over_45"),
        )
        .filter(exceeds_limit | (col("peak_average") > AVERAGE_OVERTIME_LIMIT))
    )


def top_overtime_employees(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank the employees with the most overtime in each month; ties share a rank.

    Ranking runs over distinct totals rather than employees, so no single task processes all of
    a month's rows, regardless of the number of ties.
    """
    dataset = Dataset(spark, data_dir)
    minutes = col("over_time_minutes")
    totals = materialize(_monthly_overtime(dataset.attendances.filter(minutes > 0)))
    rank_window = Window.partitionBy("month_start").orderBy(minutes.desc())
    rank = F.sum("count").over(rank_window) - col("count") + 1
    top_totals = (
        totals.groupBy("month_start", minutes)
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("overtime_rank", rank)
        .filter(col("overtime_rank") <= top_n)
        .join(
            totals.groupBy("month_start").agg(F.sum(minutes).alias("month_total")),
            "month_start",
        )
    )
    return (
        totals.join(
            broadcast_if_small(top_totals), ["month_start", "over_time_minutes"]
        )
        .join(dataset.employees, "employee_id", "left")
        .select(
            "month_start",
            "employee_id",
            col("overtime_rank").cast("int"),
            minutes,
            (minutes / col("month_total")).alias("month_share"),
            *NAME_FIELDS,
        )
    )


def long_work_streaks(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive working days.

    Runs are found within each month first. Only those that already reach ``min_days`` or touch
    a month boundary are then merged across months.
    """
    day = col("attendance_date")
    single_day_runs = (
        Dataset(spark, data_dir)
        .attendances.filter(worked())
        .withColumns(
            {
                "month_start": month_start(),
                "first_date": day,
                "last_date": day,
                "day_count": lit(1),
            }
        )
    )
    is_long = col("day_count") >= min_days
    at_month_boundary = (dayofmonth("first_date") == 1) | (
        col("last_date") == last_day("last_date")
    )
    monthly_runs = _merge_adjacent_runs(single_day_runs, list(MONTH_KEY)).filter(
        is_long | at_month_boundary
    )
    return _merge_adjacent_runs(monthly_runs, ["employee_id"]).filter(is_long)


def _merge_adjacent_runs(runs: DataFrame, partition_by: list[str]) -> DataFrame:
    """Merge contiguous runs of days (gaps and islands).

    Across contiguous runs, the last date and the cumulative day count increase by the same
    amount, so their difference is constant and serves as the group key.
    """
    cumulative_days = F.sum("day_count").over(
        Window.partitionBy(*partition_by).orderBy("first_date")
    )
    return (
        runs.withColumn("chain", unix_date("last_date") - cumulative_days)
        .groupBy(*partition_by, "chain")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("day_count").cast("int").alias("day_count"),
            *sum_columns(["working_minutes", "over_time_minutes"]),
        )
        .drop("chain")
    )


def _monthly_overtime(attendances: DataFrame) -> DataFrame:
    minutes = F.sum(clamp_non_negative("over_time_minutes")).alias("over_time_minutes")
    return attendances.groupBy("employee_id", month_start()).agg(minutes)
