"""Stratified sampling for manual audits."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat_ws, count, row_number, sha2, struct

from shiftledger.functions.dates import month_start
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.detail import join_days
from shiftledger.schemas import CLOCKED_TIMES, DAY_KEY
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize


def audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20
) -> DataFrame:
    """Return a deterministic sample of days per month and type code, with their timecards.

    The days with the smallest SHA-256 of ``employee|date`` are selected, so the sample can be
    verified independently. Each task emits only its local top ``sample_size`` rows per stratum, so
    a large stratum costs no more to shuffle than a small one.
    """
    data = Dataset(spark, data_dir)
    stratum = struct(month_start(), "attendance_type_code")
    days = data.attendances.select(
        *DAY_KEY, "working_minutes", stratum.alias("stratum")
    )
    key_hash = sha2(
        concat_ws("|", "employee_id", col("attendance_date").cast("string")), 256
    )
    rank = row_number().over(Window.partitionBy("stratum").orderBy(key_hash))
    sample = materialize(
        days.withColumn("draw_no", rank).filter(col("draw_no") <= sample_size)
    )

    stratum_sizes = (
        data.attendances.groupBy(month_start(), "attendance_type_code")
        .agg(count("*").alias("stratum_rows"))
        .select(
            struct("month_start", "attendance_type_code").alias("stratum"),
            "stratum_rows",
        )
    )
    sample_keys = broadcast_if_small(sample.select(*DAY_KEY))
    timecards = data.timecards.join(sample_keys, list(DAY_KEY), "left_semi")
    return join_days(sample.join(stratum_sizes, "stratum"), timecards).select(
        *DAY_KEY,
        "stratum.*",
        "draw_no",
        "stratum_rows",
        "working_minutes",
        *CLOCKED_TIMES
    )
