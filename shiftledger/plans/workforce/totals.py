"""Company-wide attendance and headcount aggregates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    months_between,
    percentile_approx,
    sequence,
    struct,
    when,
    xxhash64,
)

from shiftledger.functions.dates import month_start
from shiftledger.functions.values import or_zero, sum_columns, worked
from shiftledger.operators.frames import union_all
from shiftledger.schemas import DURATIONS
from shiftledger.sources.dataset import Dataset

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_ACTIVE_WINDOWS = (7, 30)

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total days, employees and minutes by month and type code, with subtotals and a grand total.

    Rows are pre-aggregated per employee, so the cube's four grouping sets expand far fewer rows.
    The grand total is returned even if the table is empty.
    """
    dimensions = ("month_start", "attendance_type_code")
    grains = lit(["month_type", "month", "type", "total"])
    per_employee = (
        Dataset(spark, data_dir)
        .attendances.groupBy(month_start(), "attendance_type_code", "employee_id")
        .agg(count("*").alias("day_count"), *sum_columns(DURATIONS))
    )
    placeholder_row = spark.range(1, numPartitions=1).toDF("day_count")
    return (
        union_all([per_employee, placeholder_row])
        .cube(*dimensions)
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            count_distinct("employee_id").alias("employee_count"),
            *sum_columns(["day_count", *DURATIONS]),
        )
        .filter((col("day_count") > 0) | (col("grain") == "total"))
        .select("grain", *dimensions, "day_count", "employee_count", *DURATIONS)
    )


def headcount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active employees per month, and how many started, returned or stopped working."""
    month = col("month_start")
    last_active = lag(month).over(Window.partitionBy("employee_id").orderBy(month))
    active_months = (
        Dataset(spark, data_dir)
        .attendances.filter(worked())
        .select("employee_id", month_start())
        .distinct()
        .withColumn("last_active", last_active)
        .groupBy(month)
        .agg(
            count("*").alias("active"),
            count_if(col("last_active").isNull()).alias("started"),
            count_if(col("last_active") < add_months(month, -1)).alias("returned"),
        )
    )
    # Only one row per month remains. Each is exploded to fill in the inactive months after it.
    month_window = Window.orderBy(month)
    fill_until = coalesce(add_months(lead(month).over(month_window), -1), month)
    count_columns = ("active", "started", "returned")
    retained = col("active") - col("started") - col("returned")
    return (
        active_months.withColumn(
            "idle_months", months_between(fill_until, month).cast("int")
        )
        .withColumn("later", explode(sequence(lit(0), "idle_months")))
        .select(
            add_months(month, "later").alias("month_start"),
            *(
                when(col("later") == 0, col(name)).otherwise(0).alias(name)
                for name in count_columns
            ),
        )
        .withColumn("stopped", or_zero(lag("active").over(month_window)) - retained)
    )


def approx_active_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct employees active in the trailing 7 and 30 days, per working day.

    The table is reduced to one HyperLogLog sketch per day, and only the sketches are merged.
    """
    daily_sketches = (
        Dataset(spark, data_dir)
        .attendances.filter(worked())
        .groupBy("attendance_date")
        .agg(
            count("*").alias("workers"),
            hll_sketch_agg(xxhash64("employee_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    age_days = col("age")
    estimates = (
        hll_sketch_estimate(
            hll_union_agg(when(age_days < window_days, col("sketch")))
        ).alias(f"active_{window_days}_days")
        for window_days in _ACTIVE_WINDOWS
    )
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(_ACTIVE_WINDOWS) - 1)))
        )
        .groupBy(date_add("attendance_date", age_days).alias("attendance_date"))
        .agg(
            F.max(when(age_days == 0, col("workers"))).alias("worked_today"), *estimates
        )
        .filter(col("worked_today").isNotNull())
    )


def approx_minutes_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly min, max and approximate percentiles of each duration on working days."""
    measures = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("value_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            percentile_approx(
                name, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("at"),
        )
        for name in DURATIONS
    )
    return (
        Dataset(spark, data_dir)
        .attendances.filter(worked())
        .groupBy(month_start())
        .agg(array(*measures).alias("measures"))
        .select("month_start", inline("measures"))
        .filter(col("value_count") > 0)
        .withColumns({name: get("at", index) for index, name in enumerate(_QUANTILES)})
        .drop("at")
    )
