"""Check referential integrity across the four tables, which the import does not enforce."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    getbit,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    struct,
    when,
)

from shiftledger.functions import bits
from shiftledger.functions.values import or_zero, worked
from shiftledger.operators.day_sets import bit_position_to_date, monthly_day_bitmasks
from shiftledger.operators.frames import with_columns_evaluated_once
from shiftledger.schemas import NAME_FIELDS
from shiftledger.sources.dataset import Dataset


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per employee, the rows with no matching employee or attendance row."""
    data = Dataset(spark, data_dir)
    monthly_masks = monthly_day_bitmasks(
        attendance=data.attendances,
        schedule=data.work_schedules,
        timecard=data.timecards,
    )
    attendance_mask = col("attendance")
    shift_kinds = ("schedule", "timecard")
    without_employee = {
        f"{kind}_without_employee": col(kind) for kind in ("attendance", *shift_kinds)
    }
    without_attendance = {
        f"{kind}_without_attendance": bits.without(col(kind), attendance_mask)
        for kind in shift_kinds
    }
    summaries = monthly_masks.groupBy("employee_id").agg(
        bool_or(attendance_mask != 0).alias("has_attendance"),
        *(
            _summarise_days(name, mask).alias(name)
            for name, mask in (without_employee | without_attendance).items()
        ),
    )

    known_employees = data.employees.select("employee_id", lit(True).alias("is_known"))
    null_date = lit(None).cast("date")
    no_attendance_finding = _finding_struct(
        "employee_without_attendance", lit(1).cast("bigint"), null_date, null_date
    )
    findings = array(
        *(when(~col("is_known"), col(name)) for name in without_employee),
        *without_attendance,
        when(col("is_known") & ~col("has_attendance"), no_attendance_finding),
    )
    return (
        summaries.join(known_employees, "employee_id", "full")
        .fillna(False, ["is_known", "has_attendance"])
        .select("employee_id", inline(array_compact(findings)))
        .filter(col("row_count") > 0)
        .select("finding", "employee_id", "row_count", "first_date", "last_date")
    )


def attendance_gaps(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find attendance gaps that last at least ``min_days`` or contain a schedule or timecard.

    Operates on one row of day bitmasks per employee and month. Each attendance day bordering a gap
    gets a boundary struct: its date and the running counts of earlier scheduled and clocked days
    without attendance. A gap's metrics are the difference between its two boundaries.
    """
    data = Dataset(spark, data_dir)
    monthly_masks = monthly_day_bitmasks(
        recorded=data.attendances, scheduled=data.work_schedules, clocked=data.timecards
    )
    attendance_mask = col("recorded")
    day = col("day")
    orphan_masks = {
        name: bits.without(col(name), attendance_mask)
        for name in ("scheduled", "clocked")
    }
    employee_window = Window.partitionBy("employee_id").orderBy("month_start")
    prior_months_window = employee_window.rowsBetween(Window.unboundedPreceding, -1)

    def build_boundary(position: Column) -> Column:
        prior_days_mask = bits.below(position)
        counts = (
            (
                col(f"earlier_{name}") + bit_count(mask.bitwiseAND(prior_days_mask))
            ).alias(name)
            for name, mask in orphan_masks.items()
        )
        return when(
            position.isNotNull(),
            struct(bit_position_to_date(position).alias("date"), *counts),
        )

    streak_starts = bits.without(attendance_mask, shiftleft(attendance_mask, 1))
    gap_ends = (
        monthly_masks.withColumns(
            {
                f"earlier_{name}": or_zero(
                    F.sum(bit_count(mask)).over(prior_months_window)
                )
                for name, mask in orphan_masks.items()
            }
        )
        .withColumn(
            "earlier_mark",
            F.max(build_boundary(bits.highest(attendance_mask))).over(
                prior_months_window
            ),
        )
        .withColumn("day", explode(sequence(lit(0), lit(30))))
        .filter(getbit(streak_starts, day) == 1)
    )
    boundary_columns = {
        "previous_day": bits.highest(attendance_mask.bitwiseAND(bits.below(day))),
        "before": coalesce(build_boundary(col("previous_day")), "earlier_mark"),
        "after": build_boundary(day),
    }
    return (
        with_columns_evaluated_once(gap_ends, boundary_columns)
        .select(
            "employee_id",
            date_add("before.date", 1).alias("gap_start"),
            date_sub("after.date", 1).alias("gap_end"),
            (datediff("after.date", "before.date") - 1).alias("gap_days"),
            *(
                (col(f"after.{n}") - col(f"before.{n}")).alias(f"{n}_days")
                for n in orphan_masks
            ),
        )
        .filter(
            (col("gap_days") >= min_days)
            | (greatest("scheduled_days", "clocked_days") > 0)
        )
    )


def work_after_deactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inactive employees with work recorded after the day their record last changed."""
    data = Dataset(spark, data_dir)
    inactive = data.employees.filter(col("is_valid") == 0).select(
        "employee_id",
        *NAME_FIELDS,
        col("last_update_date").cast("date").alias("deactivated_on"),
    )
    deactivated_on = col("deactivated_on")
    return (
        data.attendances.filter(worked())
        .join(inactive, "employee_id")
        .filter(deactivated_on.isNull() | (col("attendance_date") > deactivated_on))
        .groupBy("employee_id", *NAME_FIELDS)
        .agg(
            count("*").alias("suspect_days"),
            F.min("attendance_date").alias("first_date"),
            F.max("attendance_date").alias("last_date"),
            F.sum("working_minutes").alias("working_minutes"),
        )
    )


def _summarise_days(name: str, mask: Column) -> Column:
    """Aggregate monthly day bitmasks into a finding struct."""
    first_date = bit_position_to_date(bits.lowest(mask))
    last_date = bit_position_to_date(bits.highest(mask))
    return _finding_struct(
        name, F.sum(bit_count(mask)), F.min(first_date), F.max(last_date)
    )


def _finding_struct(
    name: str, row_count: Column, first_date: Column, last_date: Column
) -> Column:
    return struct(
        lit(name).alias("finding"),
        row_count.alias("row_count"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
    )
