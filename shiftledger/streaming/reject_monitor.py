"""Monitor each feed's reject rate and alert when it exceeds the threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, window

from shiftledger.functions.values import sum_columns
from shiftledger.operators.frames import union_all
from shiftledger.plans.archive import Archive
from shiftledger.schemas import FEEDS, Table
from shiftledger.sources.warehouse import Warehouse
from shiftledger.sources.workspace import scratch_folder
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.job import LandingZone, StreamJob

# Alert when the reject rate exceeds one in this many lines.
LINES_PER_TOLERATED_REJECT = 50

REJECT_RATES = Table(
    "reject_rates",
    {"feed": "string", "window_start": "timestamp_ntz"},
    {
        "line_count": "bigint",
        "rejected_count": "bigint",
        "reject_rate": "double",
        "alert": "boolean",
    },
)


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both feeds and return their reject rates over sliding two-week windows."""
    backfill = Backfill(Archive(spark, data_dir), output_dir)
    job = reject_monitor_job(backfill.landing, data_dir)
    return backfill.run(job, *(feed.archive for feed in FEEDS)).read(REJECT_RATES)


def reject_monitor_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Maintain the ``reject_rates`` table.

    The state is two counts per file. Each batch reloads the deliveries from ``archive_dir``, so
    lines that arrived before their delivery are included as soon as it is valid.
    """

    def process_batch(file_counts: DataFrame, warehouse: Warehouse) -> None:
        with scratch_folder(warehouse.spark) as scratch:
            deliveries = Archive(warehouse.spark, archive_dir).valid_among(
                lit(True), scratch
            )
            warehouse.replace(
                REJECT_RATES,
                _compute_reject_rates(file_counts.join(deliveries, "delivery_id")),
            )

    lines = union_all(
        landing.parsed(feed).select(
            lit(feed.name).alias("feed"), "delivery_id", "reason"
        )
        for feed in FEEDS
    )
    counts = lines.groupBy("feed", "delivery_id").agg(
        count("*").alias("line_count"), count("reason").alias("rejected_count")
    )
    return StreamJob(counts, process_batch, "complete", state_partitions=4)


def _compute_reject_rates(file_counts: DataFrame) -> DataFrame:
    # Windows align to the Unix epoch, a Thursday. Offset by four days to start them on Monday.
    sliding_window = window("received_at", "14 days", "7 days", startTime="4 days")
    line_count = col("line_count")
    rejected_count = col("rejected_count")
    return (
        file_counts.groupBy("feed", sliding_window)
        .agg(*sum_columns(["line_count", "rejected_count"]))
        .withColumns(
            {
                "window_start": col("window.start"),
                "reject_rate": rejected_count / line_count,
                "alert": rejected_count * LINES_PER_TOLERATED_REJECT > line_count,
            }
        )
    )
