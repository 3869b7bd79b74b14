"""Profile the raw field values in the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
)

from shiftledger.functions import fields
from shiftledger.functions.values import total
from shiftledger.operators.frames import union_all, with_columns_evaluated_once
from shiftledger.operators.headers import data_lines
from shiftledger.operators.parse import raw_field, split_lines
from shiftledger.plans.archive import Archive
from shiftledger.schemas import ATTENDANCE_FEED, FEEDS, Feed
from shiftledger.sources.dataset import Dataset


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field of both feeds: missing values, cardinality, length, range and mode.

    Values are counted first, so each distinct value is measured and parsed only once.
    """
    archive = Archive(spark, data_dir)
    counts = union_all(_value_counts(archive, feed) for feed in FEEDS)
    value = col("value")
    line_count = col("lines")
    number = col("number")
    non_empty_value = fields.null_if_empty(value)
    frequency_sort_key = when(value != "", struct((-line_count).alias("rank"), value))
    return (
        with_columns_evaluated_once(counts, {"number": fields.to_number(value)})
        .groupBy("feed", (col("position") + 1).alias("field_no"))
        .agg(
            total(when(value.isNull(), line_count)).alias("missing_count"),
            total(when(value == "", line_count)).alias("empty_count"),
            count(non_empty_value).alias("distinct_count"),
            F.max(octet_length(non_empty_value)).alias("max_bytes"),
            total(when(number.isNotNull(), line_count)).alias("number_count"),
            F.min(number).alias("min_number"),
            F.max(number).alias("max_number"),
            F.min(frequency_sort_key)["value"].alias("top_value"),
        )
    )


def heavy_feed_ids(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find heavy hitters, such as shared IDs, among the sender IDs of the raw attendance lines.

    Map-side partial aggregation makes exact counts as cheap as an approximate sketch.
    """
    lines = data_lines(Dataset(spark, data_dir).read(ATTENDANCE_FEED.archive))
    line_count = lines.count()
    id_a = fields.first_field(fields.line_text(col("line_text")))
    return (
        lines.groupBy(id_a.alias("employee_id_a"))
        .agg(count("*").alias("estimated_lines"))
        .filter(col("estimated_lines") * 100 >= line_count * min_percent)
        .withColumn("total_lines", lit(line_count).cast("bigint"))
    )


def _value_counts(archive: Archive, feed: Feed) -> DataFrame:
    """Count lines per field position and value (null if missing). Every position has a row."""
    raw_fields = array(*(raw_field(feed, name) for name in feed.fields))
    counts = (
        split_lines(archive.admitted(feed), feed)
        .select(posexplode(raw_fields).alias("position", "value"))
        .groupBy("position", "value")
        .agg(count("*").alias("lines"))
    )
    field_indices = archive.spark.range(0, len(feed.fields), 1, 1)
    positions = field_indices.select(col("id").cast("int").alias("position"))
    return union_all([counts, positions]).withColumn("feed", lit(feed.name))
