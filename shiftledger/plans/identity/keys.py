"""Audit the conversion between sender IDs and stored keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, trim, when

from shiftledger.functions import fields, ids
from shiftledger.functions.clock import is_valid_time
from shiftledger.functions.values import is_distinct_from, or_zero, total, sum_columns
from shiftledger.operators.detail import join_days
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.parse import key_columns, raw_field
from shiftledger.operators.skew import salted_lookup, with_group_size
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    CLOCKED_TIMES,
    DAY_KEY,
    FEEDS,
    NAME_FIELDS,
    PLANNED_TIMES,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize


def convert_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from each sender ID to its stored key and exported ID.

    Lines are counted first, so each distinct ID is converted once.
    """
    archive = Archive(spark, data_dir)
    raw_id = fields.first_field(fields.line_text(col("line_text"))).alias(
        "employee_id_a"
    )
    counts = union_all(archive.admitted(feed) for feed in FEEDS).groupBy(raw_id).count()
    id_a = col("employee_id_a")
    return with_columns_evaluated_once(counts, key_columns(id_a)).select(
        id_a,
        ids.id_form(id_a).alias("id_form"),
        "employee_id",
        fields.null_if_empty(ids.exported_id(col("employee_id"))).alias("exported_id"),
        col("count").alias("line_count"),
    )


def id_truncation_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric sender IDs that truncate to the same six digits and overwrite each other."""
    archive = Archive(spark, data_dir)
    count_columns = ("employee_lines", "attendance_lines")
    lines = union_all(
        archive.accepted(feed)
        .filter(col("id_number").isNotNull())
        .select(
            "employee_id",
            ids.normalize_digits(trim(raw_field(feed, "employee_id_a"))).alias(
                "source_number"
            ),
            lit(1).alias(count_column),
        )
        for feed, count_column in zip(FEEDS, count_columns)
    )
    id_counts = materialize(
        lines.groupBy("employee_id", "source_number").agg(*sum_columns(count_columns))
    )
    return (
        with_group_size(id_counts, ["employee_id"], "source_number")
        .filter(col("group_size") > 1)
        .select(*id_counts.columns, col("group_size").alias("number_count"))
    )


def employee_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored keys with an invalid format or check digit, and count the rows that use them."""
    dataset = Dataset(spark, data_dir)
    tables = {
        "master_rows": dataset.employees,
        "attendance_rows": dataset.attendances,
        "schedule_rows": dataset.work_schedules,
        "timecard_rows": dataset.timecards,
    }
    rows = union_all(
        df.select("employee_id", lit(1).alias(name)) for name, df in tables.items()
    )
    key_counts = rows.groupBy("employee_id").agg(*sum_columns(tables))
    key = col("employee_id")
    corrected_id = col("corrected_id")
    problem = (
        when(key == ids.KEY_PREFIX, "blank")
        .when(corrected_id.isNotNull(), "wrong_check_digit")
        .otherwise("other_form")
    )
    return (
        with_columns_evaluated_once(
            key_counts, {"corrected_id": ids.fix_check_digit(key)}
        )
        .filter(is_distinct_from(key, corrected_id))
        .select(
            key,
            problem.alias("problem"),
            corrected_id,
            (col("master_rows") > 0).alias("in_master"),
            "attendance_rows",
            "schedule_rows",
            "timecard_rows",
        )
    )


def export_reimport_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's key changes and data loss if a plain export were re-imported."""
    dataset = Dataset(spark, data_dir)
    daily_records = join_days(
        dataset.attendances,
        _count_parsable_times(dataset.work_schedules, PLANNED_TIMES, "planned"),
        _count_parsable_times(dataset.timecards, CLOCKED_TIMES, "clocked"),
    )
    loss_counts = daily_records.groupBy("employee_id").agg(
        F.count("*").alias("attendance_rows"),
        (total("planned") + total("clocked")).alias("times_lost"),
    )
    reimported_id = col("reimported_id")
    outcome = (
        when(reimported_id.isNull(), "rejected")
        .when(reimported_id == col("employee_id"), "same")
        .when(col("is_taken"), "overwrites_other")
        .otherwise("creates_duplicate")
    )
    return (
        with_reimported_id(dataset.employees)
        .join(loss_counts, "employee_id", "left")
        .select(
            "employee_id",
            fields.null_if_empty(col("exported_id")).alias("exported_id"),
            reimported_id,
            outcome.alias("outcome"),
            concat_ws("", *NAME_FIELDS).contains("\t").alias("names_altered"),
            *(or_zero(name).alias(name) for name in ("attendance_rows", "times_lost")),
        )
    )


def with_reimported_id(employees: DataFrame) -> DataFrame:
    """Add ``exported_id``, its key ``reimported_id``, and ``is_taken`` to flag existing keys."""
    converted = with_columns_evaluated_once(
        employees,
        {
            "exported_id": ids.exported_id(col("employee_id")),
            **key_columns(col("exported_id"), "reimported_id"),
        },
    )
    existing_keys = employees.select(
        col("employee_id").alias("reimported_id"), lit(True).alias("is_taken")
    )
    return salted_lookup(converted, existing_keys, ["reimported_id"], ["employee_id"])


def _count_parsable_times(
    shifts: DataFrame, time_columns: tuple[str, str], alias: str
) -> DataFrame:
    count = sum(or_zero(is_valid_time(col(name)).cast("int")) for name in time_columns)
    return shifts.select(*DAY_KEY, count.alias(alias))
