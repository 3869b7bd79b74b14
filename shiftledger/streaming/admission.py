"""Validate deliveries whose registration, headers and data lines can arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from shiftledger.concurrency import run_concurrently
from shiftledger.operators.frames import union_all
from shiftledger.operators.headers import data_lines
from shiftledger.operators.parse import accepted, parse_lines, rejected
from shiftledger.schemas import ATTENDANCE_FEED, DELIVERIES, FEEDS, LINE_KEY, Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.holding import (
    DELIVERY_STATUS,
    feed_job,
    header_updates,
    merge_delivery_updates,
    held_table,
    refused_table,
    resolve_deliveries,
)
from shiftledger.streaming.job import LandingZone, StreamJob

REFUSED_REASON = "DELIVERY_REFUSED"

_FEED_LINE_KEY = {"feed": "string", **LINE_KEY}

ADMITTED_LINES = Table(
    "admitted_lines", LINE_KEY, {"line_text": "string", "received_at": "timestamp_ntz"}
)
ACCEPTED_LINES = Table(
    "accepted_lines",
    _FEED_LINE_KEY,
    {"line_text": "string", "received_at": "timestamp_ntz"},
)
QUARANTINE = Table(
    "quarantine", _FEED_LINE_KEY, {"line_text": "string", "reason": "string"}
)


def stream_admit_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream deliveries and both feeds, and return each file's line counts by outcome."""
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    tables = (DELIVERIES, *(feed.archive for feed in FEEDS))
    return admission_report(backfill.run(admission_job(backfill.landing), *tables))


def stream_delivery_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the attendance feed through delivery validation and return each delivery's status.

    ``line_count`` comes from the status table. The other three counts come from the rows
    actually written to the admitted, refused and held tables.
    """
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    raw_table = ATTENDANCE_FEED.archive
    warehouse = backfill.run(
        attendance_admission_job(backfill.landing, data_dir), raw_table
    )
    counts_by_table = {
        table.name: warehouse.read(table)
        .groupBy("delivery_id")
        .agg(count("*").alias(table.name))
        for table in (
            ADMITTED_LINES,
            refused_table(raw_table.columns),
            held_table(raw_table.columns),
        )
    }
    report = warehouse.read(DELIVERY_STATUS).select(
        "delivery_id", "status", "line_count"
    )
    for line_counts in counts_by_table.values():
        report = report.join(line_counts, "delivery_id", "left")
    return report.fillna(0, list(counts_by_table))


def attendance_admission_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Copy the raw attendance lines of valid deliveries to ``admitted_lines``."""

    def append_admitted_lines(
        lines: DataFrame, warehouse: Warehouse, scratch: str
    ) -> None:
        warehouse.append(ADMITTED_LINES, lines)

    return feed_job(
        landing,
        ATTENDANCE_FEED,
        landing.lines(ATTENDANCE_FEED),
        archive_dir,
        append_admitted_lines,
    )


def admission_job(landing: LandingZone) -> StreamJob:
    """Route each data line to ``accepted_lines`` or ``quarantine`` exactly once.

    A delivery is refused if either header is invalid, and admitted once it is registered and
    both headers are valid. Until then its lines are held, with no timeout.
    """
    feed_streams = (
        parse_lines(landing.stream(feed.archive), feed)
        .withColumn("feed", lit(feed.name))
        .select(*QUARANTINE.columns)
        for feed in FEEDS
    )
    registrations = landing.stream(DELIVERIES).select("delivery_id", "received_at")
    return StreamJob(union_all([*feed_streams, registrations]), _process_batch)


def admission_report(warehouse: Warehouse) -> DataFrame:
    """Return one row per known delivery and feed, with its status and line counts by outcome."""
    feed_col = explode(lit([feed.name for feed in FEEDS])).alias("feed")
    files = warehouse.read(DELIVERY_STATUS).select("delivery_id", "status", feed_col)
    quarantine = warehouse.read(QUARANTINE)
    lines_by_outcome = {
        "accepted_lines": warehouse.read(ACCEPTED_LINES),
        "rejected_lines": quarantine.filter(col("reason") != REFUSED_REASON),
        "refused_lines": quarantine.filter(col("reason") == REFUSED_REASON),
        "held_lines": warehouse.read(held_table(QUARANTINE.columns)),
    }
    flagged_lines = (
        df.withColumn(outcome, lit(True)) for outcome, df in lines_by_outcome.items()
    )
    return (
        union_all([files, *flagged_lines])
        .groupBy("delivery_id", "feed")
        .agg(
            F.max("status").alias("status"),
            *(count(outcome).alias(outcome) for outcome in lines_by_outcome)
        )
    )


def _process_batch(arrived: DataFrame, warehouse: Warehouse) -> None:
    lines = data_lines(arrived).select(*QUARANTINE.columns)
    registrations = arrived.select("delivery_id", "received_at").dropna()
    headers = (
        header_updates(feed, arrived.filter(col("feed") == feed.name)) for feed in FEEDS
    )
    admitted, refused = resolve_deliveries(
        warehouse,
        lines,
        merge_delivery_updates(warehouse, lines, registrations, *headers),
    )

    outputs = {ACCEPTED_LINES: [], QUARANTINE: []}
    if admitted is not None:
        outputs = {
            ACCEPTED_LINES: [accepted(admitted)],
            QUARANTINE: [rejected(admitted)],
        }
    if refused is not None:
        outputs[QUARANTINE].append(refused.withColumn("reason", lit(REFUSED_REASON)))
    writes = ((table, union_all(dfs)) for table, dfs in outputs.items() if dfs)
    run_concurrently(
        warehouse.spark, (partial(warehouse.append, *args) for args in writes)
    )
