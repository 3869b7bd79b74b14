"""Track changes to the employee master across deliveries."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shiftledger.functions.dates import month_number
from shiftledger.functions.values import is_distinct_from, or_zero
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.history import distinct_states, state_window
from shiftledger.operators.merge import latest_line_per_key
from shiftledger.plans.archive import Archive
from shiftledger.schemas import ATTENDANCES, EMPLOYEE_FEED, EMPLOYEES
from shiftledger.sources.workspace import materialize, save_result


def employee_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each employee's names and active flag."""
    archive = Archive(spark, data_dir)
    version_window = state_window(EMPLOYEES)
    valid_to = lead("received_at").over(version_window)
    states = distinct_states(
        EMPLOYEES, archive.employees, archive.accepted(EMPLOYEE_FEED)
    )
    versions = states.select(
        "employee_id",
        row_number().over(version_window).alias("version_no"),
        *EMPLOYEES.values,
        col("received_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )
    return save_result(versions, "employee_history", output_dir)


def employee_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive employee snapshots to find added, changed and dropped employees.

    The import never deletes, so only this diff reveals employees who disappear from the feed.
    """
    key = ["delivery_id", "employee_id"]
    lines = Archive(spark, data_dir).accepted(EMPLOYEE_FEED)
    snapshots = materialize(latest_line_per_key(lines, key, EMPLOYEES.values))
    delivery_window = Window.orderBy("received_at", "delivery_id")
    adjacent_deliveries = broadcast_if_small(
        snapshots.groupBy("received_at", "delivery_id").agg(
            lag("delivery_id").over(delivery_window).alias("previous_delivery_id"),
            lead("delivery_id").over(delivery_window).alias("next_delivery_id"),
        )
    )
    linked_snapshots = snapshots.join(adjacent_deliveries, "delivery_id")
    values = struct(*EMPLOYEES.values)
    newer = linked_snapshots.select(*key, "previous_delivery_id", values.alias("newer"))
    older = linked_snapshots.select(
        col("next_delivery_id").alias("delivery_id"),
        "employee_id",
        col("delivery_id").alias("previous_delivery_id"),
        values.alias("older"),
    )
    change_type = (
        when(col("older").isNull(), "added")
        .when(col("newer").isNull(), "dropped")
        .otherwise("changed")
    )
    return (
        newer.dropna()
        .join(older.dropna(), [*key, "previous_delivery_id"], "full")
        .filter(is_distinct_from(col("newer"), col("older")))
        .withColumns({"difference": change_type, "shown": coalesce("newer", "older")})
        .select(*key, "previous_delivery_id", "difference", "shown.*")
    )


def attendance_with_employee_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each imported attendance row to the employee's names and active flag as of that date.

    The as-of join runs as an equi-join on employee and month: each version is exploded into the
    months it spans, so a row is compared only with versions from its own month. Months are clamped
    to the range between the first and last delivery.
    """
    archive = Archive(spark, data_dir)
    delivery_month = month_number(col("received_at").cast("date"))
    bounds = archive.valid_deliveries.agg(
        or_zero(F.min(delivery_month)), or_zero(F.max(delivery_month))
    )
    first_month, last_month = map(lit, bounds.first())

    months = sequence(
        coalesce(month_number("from_day"), first_month),
        coalesce(month_number("until_day"), last_month),
    )
    versions = (
        _daily_versions(archive).withColumn("month", explode(months)).alias("version")
    )
    day = col("attendance_date")
    attendances = archive.imported(ATTENDANCES).alias("day")
    join_conditions = [
        col("day.employee_id") == col("version.employee_id"),
        least(greatest(month_number(day), first_month), last_month) == col("month"),
        col("from_day").isNull() | (col("from_day") <= day),
        col("until_day").isNull() | (day < col("until_day")),
    ]
    return attendances.join(versions, join_conditions, "left").select(
        "day.employee_id",
        "attendance_date",
        "working_minutes",
        *EMPLOYEES.values,
        coalesce("origin", lit("unknown")).alias("origin"),
        "delivery_id",
    )


def _daily_versions(archive: Archive) -> DataFrame:
    """Build employee versions from the stored row followed by the latest feed line of each day.

    Each version is valid from ``from_day`` (inclusive) to ``until_day`` (exclusive).
    """
    lines = archive.accepted(EMPLOYEE_FEED).withColumn(
        "from_day", col("received_at").cast("date")
    )
    latest_lines = latest_line_per_key(
        lines, ["employee_id", "from_day"], EMPLOYEES.values
    )
    versions = union_all(
        [
            archive.employees.withColumn("origin", lit("stored")),
            latest_lines.withColumn("origin", lit("feed")),
        ]
    )
    return versions.withColumn(
        "until_day", lead("from_day").over(state_window(EMPLOYEES))
    )
