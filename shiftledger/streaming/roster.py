"""Maintain a live roster of every employee seen in the employee feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftledger.operators.frames import union_all
from shiftledger.operators.merge import latest_line_agg
from shiftledger.operators.parse import accepted
from shiftledger.operators.rewrite import update_matching_rows
from shiftledger.schemas import EMPLOYEE_FEED, EMPLOYEES, LINE_KEY, Table
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from shiftledger.streaming.backfill import Backfill
from shiftledger.streaming.holding import feed_job
from shiftledger.streaming.job import LandingZone, StreamJob

ROSTER = Table(
    "roster",
    EMPLOYEES.keys,
    {
        **EMPLOYEES.values,
        "first_seen": "timestamp_ntz",
        "last_seen": "timestamp_ntz",
        "last_active_at": "timestamp_ntz",
        "line_count": "bigint",
    },
)
_TRACED_ROSTER = replace(ROSTER, audit=LINE_KEY)


def stream_employee_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the employee feed into a roster of latest attributes and first and last seen times."""
    backfill = Backfill(Dataset(spark, data_dir), output_dir)
    job = roster_job(backfill.landing, data_dir)
    return backfill.run(job, EMPLOYEE_FEED.archive).read(ROSTER)


def roster_job(landing: LandingZone, archive_dir: str) -> StreamJob:
    """Maintain ``roster``. The state is one row per employee, regardless of arrival order."""
    lines = accepted(landing.parsed(EMPLOYEE_FEED))
    lines = lines.select(*LINE_KEY, "employee_id", *EMPLOYEES.values)
    return feed_job(landing, EMPLOYEE_FEED, lines, archive_dir, _process_batch)


def _process_batch(lines: DataFrame, warehouse: Warehouse, scratch: str) -> None:
    received_at = col("received_at")
    updates = lines.withColumns(
        {
            "first_seen": received_at,
            "last_active_at": when(col("is_valid") == 1, received_at),
            "line_count": lit(1),
        }
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        return (
            union_all([existing.withColumnRenamed("last_seen", "received_at"), updates])
            .groupBy("employee_id")
            .agg(
                latest_line_agg(EMPLOYEES.values).alias("last"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_active_at").alias("last_active_at"),
                F.sum("line_count").alias("line_count"),
            )
            .select("*", "last.*", col("last.received_at").alias("last_seen"))
        )

    update_matching_rows(
        warehouse, _TRACED_ROSTER, lines.select("employee_id"), merge_updates, scratch
    )
