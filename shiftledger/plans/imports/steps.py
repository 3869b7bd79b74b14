"""Individual import steps, for loading a single table or inspecting a step's output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import month_start
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import (
    applies_to_table,
    latest_line_agg,
    latest_line_per_key,
)
from shiftledger.operators.parse import with_clock_times
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    ATTENDANCES,
    DAILY_TABLES,
    DAY_KEY,
    EMPLOYEE_FEED,
    EMPLOYEES,
    LINE_KEY,
    TIMECARDS,
    TIMESTAMPS,
    WORK_SCHEDULES,
    Table,
)
from shiftledger.sources.workspace import (
    materialize,
    new_folder_path,
    save_result,
    scratch_folder,
)


def upsert_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the employee feed into the employee master, with a ``merge_result`` per row."""
    return _write_merged(Archive(spark, data_dir), EMPLOYEES, output_dir)


def upsert_attendances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert type codes and durations into the attendances, with a ``merge_result`` per row."""
    return _write_merged(Archive(spark, data_dir), ATTENDANCES, output_dir)


def upsert_work_schedules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert planned times and breaks into the schedules, with a ``merge_result`` per row."""
    return _write_merged(Archive(spark, data_dir), WORK_SCHEDULES, output_dir)


def upsert_timecards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert clock-in and clock-out times into the timecards, with a ``merge_result`` per row."""
    return _write_merged(Archive(spark, data_dir), TIMECARDS, output_dir)


def split_attendance_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the wide attendance feed once and split it into one staging table per daily table."""
    lines = with_clock_times(Archive(spark, data_dir).accepted(ATTENDANCE_FEED))
    value_columns = [name for table in DAILY_TABLES for name in table.values]
    staging_dir = output_dir or new_folder_path(spark, "staging")
    with scratch_folder(spark) as scratch:
        wide_df = materialize(
            lines.select(*LINE_KEY, *DAY_KEY, *value_columns), scratch
        )

        def stage(table: Table) -> DataFrame:
            rows = wide_df.filter(applies_to_table(table)).select(
                *LINE_KEY, *DAY_KEY, *table.values
            )
            staged = save_result(rows, f"staged_{table.name}", staging_dir)
            return staged.select(lit(table.name).alias("target_table"), "*")

        return union_all(
            run_concurrently(spark, (partial(stage, table) for table in DAILY_TABLES))
        )


def last_row_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the latest applicable feed line for each key in each of the four tables."""
    archive = Archive(spark, data_dir)
    employee_lines = latest_line_per_key(
        archive.accepted(EMPLOYEE_FEED), EMPLOYEES.keys, ()
    )
    daily_lines = (
        with_clock_times(archive.accepted(ATTENDANCE_FEED))
        .groupBy(*DAY_KEY)
        .agg(
            *(
                latest_line_agg(among=applies_to_table(table)).alias(table.name)
                for table in DAILY_TABLES
            )
        )
        .unpivot(
            list(DAY_KEY), [table.name for table in DAILY_TABLES], "table_name", "line"
        )
        .filter(col("line").isNotNull())
        .select("table_name", *DAY_KEY, "line.*")
    )
    latest_lines = union_all(
        [daily_lines, employee_lines.withColumn("table_name", lit(EMPLOYEES.name))]
    )
    return latest_lines.select("table_name", *DAY_KEY, *LINE_KEY)


def stamp_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose audit timestamps the import sets, with the new timestamps.

    Rows whose ``merge_result`` is ``unchanged`` also get a new timestamp, so an incremental export
    includes them again.
    """
    archive = Archive(spark, data_dir)
    merged = union_all(
        archive.imported(table).withColumn("table_name", lit(table.name))
        for table in (EMPLOYEES, ATTENDANCES)
    )
    return merged.filter(col("merge_result") != "untouched").select(
        "table_name", *DAY_KEY, *TIMESTAMPS, "merge_result"
    )


def _write_merged(archive: Archive, table: Table, output_dir: str | None) -> DataFrame:
    merged = archive.imported(table, by_month=True).select(
        *table.columns, "merge_result"
    )
    if table.month_of is None:
        return save_result(merged, table.name, output_dir)
    with_month = merged.withColumn("month", month_start())
    return save_result(with_month, table.name, output_dir, "month", shuffle=False).drop(
        "month"
    )
