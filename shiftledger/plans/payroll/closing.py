"""Month-end payroll close and retroactive adjustments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count_if,
    date_add,
    dayofmonth,
    last_day,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import month_start
from shiftledger.functions.values import any_of, or_zero, total, sum_columns, worked
from shiftledger.operators.day_sets import day_bitmask
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import (
    select_struct_fields,
    latest_line_agg,
    latest_line_per_key,
    pack_values,
)
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    CLOCKED_TIMES,
    DAY_KEY,
    DURATIONS,
    EMPLOYEES,
    MONTH_KEY,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import save_result

_AMOUNT_COLUMNS = ("worked_days", *DURATIONS)


def monthly_payroll_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum each employee's imported days and minutes, and write the totals partitioned by month.

    Inactive and unknown employees are included so the totals reconcile with the attendance table.
    """
    archive = Archive(spark, data_dir)
    (lines, employees), merge_candidates = run_concurrently(
        spark,
        [
            lambda: (archive.accepted(ATTENDANCE_FEED), archive.imported(EMPLOYEES)),
            lambda: archive.within_reach(ATTENDANCES),
        ],
    )
    totals = month_totals(
        archive.attendances, archive.work_schedules, lines, merge_candidates
    )
    enriched = totals.join(employees, "employee_id", "left").select(
        *MONTH_KEY,
        col("merge_result").isNotNull().alias("known_employee"),
        *EMPLOYEES.values,
        *totals.drop(*MONTH_KEY).columns,
    )
    return save_result(
        enriched, "payroll_totals", output_dir, folder_column="month_start"
    )


def month_totals(
    attendances: DataFrame,
    schedules: DataFrame,
    lines: DataFrame,
    merge_candidates: DataFrame,
) -> DataFrame:
    """Compute each employee's monthly days and minutes with the accepted ``lines`` applied.

    Stored rows are pre-aggregated map-side, and each day's latest line contributes a delta. Of the
    stored attendances, only ``merge_candidates`` (those the lines may update) are shuffled row by
    row. Schedules are aggregated into a day bitmask per break length, and a break counts only on
    days with an attendance record.
    """
    old_amounts = _daily_amounts(merge_candidates).select(
        *DAY_KEY, struct(*_AMOUNT_COLUMNS).alias("old")
    )
    deltas = (
        _daily_amounts(latest_line_per_key(lines, DAY_KEY, DURATIONS))
        .join(old_amounts, list(DAY_KEY), "left")
        .select(
            *DAY_KEY,
            *((col(c) - or_zero(f"old.{c}")).alias(c) for c in _AMOUNT_COLUMNS),
        )
    )
    amounts = union_all([_daily_amounts(attendances), deltas]).withColumn(
        "recorded", day_bitmask()
    )
    breaks = schedules.select(
        *DAY_KEY, "breaking_minutes", day_bitmask().alias("scheduled")
    )
    recorded_mask = bit_or("recorded").over(Window.partitionBy(*MONTH_KEY))
    return (
        union_all([amounts, breaks.filter(col("breaking_minutes") != 0)])
        .groupBy("employee_id", month_start(), "breaking_minutes")
        .agg(
            *(bit_or(name).alias(name) for name in ("recorded", "scheduled")),
            *sum_columns(_AMOUNT_COLUMNS),
        )
        .repartition("employee_id")
        .withColumn(
            "breaks",
            bit_count(col("scheduled").bitwiseAND(recorded_mask)).cast("bigint"),
        )
        .groupBy(*MONTH_KEY)
        .agg(
            bit_count(bit_or("recorded")).cast("bigint").alias("recorded_days"),
            *sum_columns(_AMOUNT_COLUMNS),
            total(col("breaks") * col("breaking_minutes")).alias("breaking_minutes"),
        )
        .filter(col("recorded_days") > 0)
    )


def payroll_back_adjustments(
    spark: SparkSession, data_dir: str, closing_day: int = 5
) -> DataFrame:
    """Compute retroactive payroll adjustments for attendance changes received after a month closed.

    A month closes at the start of ``closing_day`` of the next month.
    """
    archive = Archive(spark, data_dir)
    value_columns = tuple(ATTENDANCES.values)
    closes_at = date_add(last_day("attendance_date"), closing_day).cast("timestamp_ntz")
    late_updates = (
        archive.accepted(ATTENDANCE_FEED)
        .groupBy(*DAY_KEY)
        .agg(
            latest_line_agg(value_columns).alias("final"),
            latest_line_agg(value_columns, among=col("received_at") < closes_at).alias(
                "in_time"
            ),
        )
        .filter(col("final.received_at") >= closes_at)
    )
    has_on_time_line = col("in_time").isNotNull()
    values_at_close = when(
        has_on_time_line, select_struct_fields("in_time", value_columns)
    ).otherwise(col("stored"))
    deltas = (
        F.sum(col(f"final.{name}").cast("bigint") - or_zero(f"closed.{name}")).alias(
            name
        )
        for name in DURATIONS
    )
    stored = pack_values(ATTENDANCES, archive.within_reach(ATTENDANCES))
    return (
        late_updates.join(stored, list(DAY_KEY), "left")
        .withColumn("closed", values_at_close)
        .groupBy("employee_id", month_start())
        .agg(count_if(col("closed").isNull()).alias("days_added"), *deltas)
        .filter(any_of(col(name) != 0 for name in ("days_added", *DURATIONS)))
    )


def monthly_timesheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per employee and month, with arrays holding one element per calendar day.

    Both tables are grouped by employee and month (at most 31 rows per group), so the join needs no
    additional shuffle.
    """
    dataset = Dataset(spark, data_dir)
    attendance_maps = _collect_day_map(
        dataset.attendances, "recorded", "attendance_type_code", "working_minutes"
    )
    timecard_maps = _collect_day_map(dataset.timecards, "clocked", *CLOCKED_TIMES)
    calendar_days = sequence(lit(1), dayofmonth(last_day("month_start")))
    daily_attendances = transform(calendar_days, lambda day: col("recorded")[day])
    daily_timecards = zip_with(
        "days",
        calendar_days,
        lambda row, day: when(row.isNotNull(), col("clocked")[day]),
    )
    return (
        attendance_maps.join(timecard_maps, list(MONTH_KEY), "left")
        .withColumn("days", daily_attendances)
        .withColumn("cards", daily_timecards)
        .select(
            *MONTH_KEY,
            size("recorded").cast("bigint").alias("recorded_days"),
            col("days.attendance_type_code").alias("type_codes"),
            col("days.working_minutes"),
            col("cards.start_time").alias("start_times"),
            col("cards.end_time").alias("end_times"),
        )
    )


def _collect_day_map(df: DataFrame, alias: str, *columns: str) -> DataFrame:
    """Collect a map from day of month to a struct of ``columns`` for each employee and month."""
    entry = struct(dayofmonth("attendance_date"), struct(*columns))
    return df.groupBy("employee_id", month_start()).agg(
        map_from_entries(collect_list(entry)).alias(alias)
    )


def _daily_amounts(df: DataFrame) -> DataFrame:
    """Select each day's contribution to the monthly totals, as bigint so deltas cannot overflow."""
    amounts = zip(_AMOUNT_COLUMNS, (worked(), *map(col, DURATIONS)))
    return df.select(
        *DAY_KEY, *(value.cast("bigint").alias(name) for name, value in amounts)
    )
