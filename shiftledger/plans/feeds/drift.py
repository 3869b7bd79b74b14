"""Detect distribution drift between each delivery's accepted records and the stored history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shiftledger.functions.values import or_zero, total, sum_columns
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import latest_line_per_key
from shiftledger.operators.ranking import with_running_aggregates
from shiftledger.plans.archive import Archive
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES, DAY_KEY, DURATIONS
from shiftledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)

_TYPE_CODE_COLUMN = "attendance_type_code"


def delivery_value_drift(
    spark: SparkSession, data_dir: str, max_percent: int = 10, min_records: int = 100
) -> DataFrame:
    """Measure drift in each delivery's type codes and durations against the stored history.

    Each delivery is deduplicated to its latest accepted line per employee and day. For durations,
    ``distance`` is the Kolmogorov-Smirnov statistic, with nulls treated as 0. For the type code it
    is the total variation distance. It is null if either side is empty. ``drifted`` is true if the
    delivery has at least ``min_records`` records and the exact distance exceeds ``max_percent``.
    """
    archive = Archive(spark, data_dir)
    is_type_code = col("measure") == _TYPE_CODE_COLUMN
    lines = archive.accepted(ATTENDANCE_FEED)
    records = latest_line_per_key(lines, ["delivery_id", *DAY_KEY], ATTENDANCES.values)
    with scratch_folder(spark) as scratch:
        delivery_hist = materialize(_histogram(records, "sent", "delivery_id"), scratch)
        combined_hist = union_all(
            [_histogram(archive.attendances, "stored"), delivery_hist]
        )
        baseline_hist = combined_hist.groupBy("measure", "value").agg(
            *sum_columns(["stored"])
        )
        metrics = {"rows": total(when(is_type_code, col("stored")))}
        baseline_hist, baseline = materialize_with_metrics(
            baseline_hist, metrics, scratch
        )
        distances = materialize(
            _scaled_distances(delivery_hist, baseline_hist, baseline["rows"], scratch)
        )

    measures = explode(lit([_TYPE_CODE_COLUMN, *DURATIONS])).alias("measure")
    record_count = or_zero("record_count")
    scaled_distance = col("gap")
    scale = _to_decimal(record_count) * baseline["rows"]
    drifted = (scaled_distance * 100 > scale * max_percent) & (
        record_count >= min_records
    )
    return (
        archive.valid_deliveries.select("delivery_id", measures)
        .join(distances, ["delivery_id", "measure"], "left")
        .select(
            "delivery_id",
            "measure",
            record_count.alias("record_count"),
            lit(baseline["rows"]).cast("long").alias("baseline_count"),
            try_divide(scaled_distance.cast("double"), scale.cast("double")).alias(
                "distance"
            ),
            or_zero("unseen_count").alias("unseen_count"),
            drifted.eqNullSafe(True).alias("drifted"),
        )
    )


def _histogram(df: DataFrame, count_column: str, *group_keys: str) -> DataFrame:
    """Count rows per group, ``measure`` and ``value``."""

    def build_entry(measure: str, minutes: Column, code: Column) -> Column:
        value = struct(minutes.alias("minutes"), code.cast("string").alias("code"))
        return struct(lit(measure).alias("measure"), value.alias("value"))

    durations = (
        build_entry(measure, or_zero(measure), lit(None)) for measure in DURATIONS
    )
    code = build_entry(_TYPE_CODE_COLUMN, lit(0), col(_TYPE_CODE_COLUMN))
    values = df.select(*group_keys, inline(array(code, *durations)))
    return values.groupBy(*group_keys, "measure", "value").agg(
        F.count("*").alias(count_column)
    )


def _scaled_distances(
    delivery_hist: DataFrame,
    baseline_hist: DataFrame,
    baseline_count: int,
    scratch: str,
) -> DataFrame:
    """Compute ``gap``, the distance multiplied by both sample sizes to make it an exact integer.

    The largest CDF difference occurs at or just below a value in the delivery, so the two
    distributions only need to be compared at the delivery's values.
    """

    def with_cumulative_count(
        counts: DataFrame, count_column: str, *group_keys: str
    ) -> DataFrame:
        running_sums = {f"{count_column}_so_far": col(count_column)}
        return with_running_aggregates(
            counts, [*group_keys, "measure"], ["value"], running_sums, scratch=scratch
        )

    def scaled_diff(delivery_column: str, baseline_column: str) -> Column:
        return _to_decimal(col(delivery_column)) * baseline_count - _to_decimal(
            col(baseline_column)
        ) * col("record_count")

    is_type_code = col("measure") == _TYPE_CODE_COLUMN
    record_counts = (
        delivery_hist.filter(is_type_code)
        .groupBy("delivery_id")
        .agg(F.sum("sent").alias("record_count"))
    )
    pmf_diff = scaled_diff("sent", "stored")
    cdf_diff = scaled_diff("sent_so_far", "stored_so_far")
    max_cdf_diff = F.max(greatest(F.abs(cdf_diff), F.abs(cdf_diff - pmf_diff)))
    return (
        with_cumulative_count(delivery_hist, "sent", "delivery_id")
        .join(with_cumulative_count(baseline_hist, "stored"), ["measure", "value"])
        .join(broadcast_if_small(record_counts, scratch), "delivery_id")
        .groupBy("delivery_id", "measure", "record_count")
        .agg(
            when(is_type_code, F.sum(greatest(pmf_diff, lit(0))))
            .otherwise(max_cdf_diff)
            .alias("gap"),
            total(when(col("stored") == 0, col("sent"))).alias("unseen_count"),
        )
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since the product of two counts can overflow a long."""
    return count.cast("decimal(17, 0)")
