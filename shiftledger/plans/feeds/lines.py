"""Line-level parsing, validation and deduplication of the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    lit,
    size,
    struct,
    when,
)

from shiftledger.functions import fields
from shiftledger.functions.clock import CLOCK_LIMIT, format_minutes
from shiftledger.operators.detail import DETAIL_COLUMNS
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.merge import latest_line_agg
from shiftledger.operators.parse import raw_field, rejected, with_clock_times
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    CLOCK_FIELDS,
    DAY_KEY,
    EMPLOYEE_FEED,
    EMPLOYEES,
    FEEDS,
    LINE_KEY,
    MINUTE_FIELDS,
)
from shiftledger.sources.workspace import save_result


def parse_employee_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted employee line into a typed row with its stored key."""
    id_a = fields.null_if_empty(raw_field(EMPLOYEE_FEED, "employee_id_a")).alias(
        "employee_id_a"
    )
    lines = Archive(spark, data_dir).accepted(EMPLOYEE_FEED)
    return lines.select(*LINE_KEY, id_a, *EMPLOYEES.keys, *EMPLOYEES.values)


def parse_attendance_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each accepted attendance line into a typed row with ``HH:MM`` times."""
    lines = with_clock_times(Archive(spark, data_dir).accepted(ATTENDANCE_FEED))
    return lines.select(*LINE_KEY, *DETAIL_COLUMNS)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each rejected line with its source location and first validation error."""
    archive = Archive(spark, data_dir)
    rejects = union_all(
        rejected(archive.parsed(feed)).select(
            lit(feed.name).alias("feed"), *LINE_KEY, "line_text", "reason"
        )
        for feed in FEEDS
    )
    return save_result(rejects.hint("rebalance"), "rejects", output_dir)


def latest_attendance_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the attendance feed to the latest accepted line per employee and day."""
    return (
        Archive(spark, data_dir)
        .accepted(ATTENDANCE_FEED)
        .groupBy(*DAY_KEY)
        .agg(
            latest_line_agg(["line_text"]).alias("last"),
            count("*").alias("line_count"),
            # Avoid count_distinct's second shuffle. The set holds only one ID per delivery.
            size(collect_set("delivery_id")).cast("bigint").alias("delivery_count"),
        )
        .select(*DAY_KEY, "last.*", "line_count", "delivery_count")
        .drop("received_at")
    )


def drop_keyless_attendances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop attendance lines with an empty sender ID. IDs containing only spaces are kept."""
    text = fields.line_text(col("line_text"))
    lines = Archive(spark, data_dir).admitted(ATTENDANCE_FEED)
    return lines.select(
        *LINE_KEY,
        fields.first_field(text).alias("employee_id_a"),
        text.alias("line_text")
    ).filter(col("employee_id_a") != "")


def default_missing_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted line's durations and the number that were empty and defaulted."""
    empty_count = sum(
        (raw_field(ATTENDANCE_FEED, name) == "").cast("int") for name in MINUTE_FIELDS
    )
    lines = Archive(spark, data_dir).accepted(ATTENDANCE_FEED)
    return lines.select(
        *LINE_KEY, *MINUTE_FIELDS, empty_count.alias("defaulted_fields")
    )


def convert_shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crosswalk from raw clock values on accepted lines to their stored strings."""
    values = _clock_values(Archive(spark, data_dir))
    counts = values.groupBy("field_name", "raw_value").agg(
        count("*").alias("line_count")
    )
    return _with_converted_times(counts).select(
        "field_name", "raw_value", "converted", "line_count"
    )


def clock_time_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clock values on accepted lines that the import silently drops or corrupts."""
    minutes = col("minutes")
    problem = (
        when(minutes.isNull(), "not_a_number")
        .when(minutes < 0, "negative")
        .when(minutes >= CLOCK_LIMIT, "too_large")
    )
    return (
        _with_converted_times(_clock_values(Archive(spark, data_dir)))
        .select(
            *LINE_KEY,
            "field_name",
            *DAY_KEY,
            "raw_value",
            "converted",
            problem.alias("problem")
        )
        .filter(col("problem").isNotNull())
    )


def _clock_values(archive: Archive) -> DataFrame:
    """Unpivot accepted lines' non-empty clock fields into ``field_name`` and ``raw_value``."""
    values = (
        struct(
            lit(name).alias("field_name"),
            raw_field(ATTENDANCE_FEED, name).alias("raw_value"),
        )
        for name in CLOCK_FIELDS
    )
    lines = archive.accepted(ATTENDANCE_FEED)
    return lines.select(*LINE_KEY, *DAY_KEY, inline(array(*values))).filter(
        col("raw_value") != ""
    )


def _with_converted_times(values: DataFrame) -> DataFrame:
    parsed = with_columns_evaluated_once(
        values, {"minutes": fields.to_number(col("raw_value"))}
    )
    return parsed.withColumn("converted", format_minutes(col("minutes")))
