"""Incrementally maintain the attendance table and a deduplicated archive of its lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shiftledger.concurrency import run_concurrently
from shiftledger.operators.parse import accepted, rejected
from shiftledger.operators.quarantine import file_rejects
from shiftledger.operators.rewrite import stage_changes, upsert
from shiftledger.plans.imports.run import parsed_for
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES, DAY_KEY, LINE_KEY, Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.holding import feed_job
from shiftledger.streaming.job import LandingZone, StreamJob

DISTINCT_RECORDS = Table(
    "distinct_records",
    {"line_text": "string"},
    DAY_KEY | LINE_KEY,
    month_of="attendance_date",
)


def stream_import_attendances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the attendance feed into the stored attendances, and return the final table."""
    dataset = Dataset(spark, data_dir)
    backfill = Backfill(dataset, output_dir)
    dataset.seed(Warehouse(spark, backfill.warehouse_dir), ATTENDANCES)
    job = import_job(backfill.landing, data_dir)
    return backfill.run(job, ATTENDANCE_FEED.archive).read(ATTENDANCES)


def stream_distinct_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the attendance feed into an archive deduplicated by line text, and return it."""
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    job = distinct_records_job(backfill.landing, data_dir)
    return backfill.run(job, ATTENDANCE_FEED.archive).read(DISTINCT_RECORDS)


def import_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Upsert valid incoming lines into ``attendances`` and append invalid ones to ``rejects``.

    The target table doubles as state: each row records its source line, so a late-arriving line
    never overwrites a newer one. Lines that are not valid UTF-8 also go to ``damaged_lines``.
    """
    feed = ATTENDANCE_FEED

    def process_batch(lines: DataFrame, warehouse: Warehouse, scratch: str) -> None:
        accepted_lines = accepted(lines)
        rejected_lines = rejected(lines).withColumn("file_name", col(feed.file_column))
        writes = [
            lambda: upsert(warehouse, ATTENDANCES, accepted_lines, scratch),
            lambda: file_rejects(warehouse, rejected_lines),
        ]
        run_concurrently(warehouse.spark, writes)

    parsed_lines = parsed_for(feed, [ATTENDANCES], landing.lines(feed))
    return feed_job(landing, feed, parsed_lines, archive_dir, process_batch)


def distinct_records_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Append accepted lines with previously unseen text to ``distinct_records``.

    Spark's streaming deduplication would keep every text in executor state indefinitely and send
    all of its duplicates to a single task. Instead, duplicates are combined before the shuffle,
    then anti-joined against only the archived lines for the same employees and days.
    """

    def process_batch(lines: DataFrame, warehouse: Warehouse, scratch: str) -> None:
        day_keys = lines.select(*DAY_KEY).distinct()
        day_keys = stage_changes(day_keys, warehouse.filing(DISTINCT_RECORDS), scratch)
        archived_lines = day_keys.named_in(
            warehouse.read(DISTINCT_RECORDS, day_keys.parts)
        )
        first_occurrences = lines.groupBy("line_text").agg(
            F.min(struct(*LINE_KEY, *DAY_KEY)).alias("first")
        )
        new_lines = first_occurrences.join(
            archived_lines, "line_text", "left_anti"
        ).select("line_text", "first.*")
        warehouse.append(DISTINCT_RECORDS, new_lines)

    lines = accepted(landing.parsed(ATTENDANCE_FEED)).select(*DISTINCT_RECORDS.columns)
    return feed_job(landing, ATTENDANCE_FEED, lines, archive_dir, process_batch)
