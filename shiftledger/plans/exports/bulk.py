"""Bulk exports that write many files in one run."""

from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, split, try_mod, when

from shiftledger.concurrency import run_concurrently
from shiftledger.functions.dates import Period, month_number, month_start
from shiftledger.functions.values import any_of
from shiftledger.operators.detail import daily_detail
from shiftledger.operators.export_lines import export_line
from shiftledger.operators.frames import iter_batches, union_all
from shiftledger.plans.exports.period import file_name, file_stamp
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    EMPLOYEE_FEED,
    EXPORT_REQUESTS,
    FEEDS,
    Feed,
)
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.filesystem import FileSystem
from shiftledger.sources.text_reader import read_monthly_folders
from shiftledger.sources.text_writer import publishing, write_monthly_folders
from shiftledger.sources.workspace import new_folder_path

# About 130 MB of attendance lines.
LINES_PER_FILE = 2_000_000

# Requests in the same batch share a single scan and join of the tables.
REQUESTS_PER_BATCH = 50

_MANIFEST_SCHEMA = pa.schema(
    {
        "request_id": "int64",
        "feed": "string",
        "file_stamp": "string",
        "data_lines": "int64",
        "file_bytes": "int64",
    }
)


def export_monthly_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lines_per_file: int = LINES_PER_FILE,
) -> DataFrame:
    """Export the full history as monthly folders of self-contained files; return their lines.

    The file count for each month scales with its row count. The export is published all at once to
    ``months`` under ``output_dir`` and contains no lines from earlier runs. The previous export is
    retained under ``_superseded``, which table readers skip; ``superseded_folders`` lists the
    retained folders.
    """
    data = Dataset(spark, data_dir)
    folder = f"{output_dir or new_folder_path(spark, 'export')}/months"

    file_no, file_count = _assign_file_numbers(data.attendances, lines_per_file)
    detail = daily_detail(*data.daily_tables())
    lines = detail.select(
        month_start(), file_no.alias("file_no"), export_line(ATTENDANCE_FEED)
    )
    lines = lines.repartitionById(max(file_count, 1), "file_no")
    write_monthly_folders(lines, ATTENDANCE_FEED.header, folder)
    return read_monthly_folders(spark, folder, ATTENDANCE_FEED.header)


def export_requested_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each queued request to ``request_<id>`` and return a manifest.

    Each line is joined and formatted once per batch, regardless of how many requests include it.
    """
    data = Dataset(spark, data_dir)
    folder = output_dir or new_folder_path(spark, "export")
    batches = iter_batches(data.read(EXPORT_REQUESTS), REQUESTS_PER_BATCH)
    manifests = [_export_batch(data, requests, folder) for requests in batches]
    return union_all(
        map(spark.createDataFrame, manifests or [_MANIFEST_SCHEMA.empty_table()])
    )


def _assign_file_numbers(
    attendances: DataFrame, lines_per_file: int
) -> tuple[Column, int]:
    """Return an expression for each row's output file number, and the total file count.

    The number of months is bounded, so their starting file offsets fit in a constant lookup array.
    """
    month = month_number("attendance_date")
    counts = dict(attendances.groupBy(month).count().collect())
    months = range(min(counts, default=0), max(counts, default=0) + 1)
    offsets = [
        0,
        *accumulate(
            -(-counts.get(month_no, 0) // lines_per_file) for month_no in months
        ),
    ]
    offset_array = split(lit(",".join(map(str, offsets))), ",").cast("array<int>")
    start, end = (get(offset_array, month - months.start + delta) for delta in (0, 1))
    return start + F.abs(try_mod(F.hash("employee_id"), end - start)), offsets[-1]


def _export_batch(data: Dataset, requests: Sequence[Row], folder: str) -> pa.Table:
    day = col("attendance_date")
    predicates = {
        r.request_id: Period(r.date_from, r.date_to).covers(day) for r in requests
    }
    filtered_tables = [
        df.filter(any_of(predicates.values())) for df in data.daily_tables()
    ]
    employee_lines = data.employees.select(export_line(EMPLOYEE_FEED))
    attendance_lines = daily_detail(*filtered_tables).select(
        day, export_line(ATTENDANCE_FEED)
    )
    lines = {
        EMPLOYEE_FEED: _explode_by_request(
            employee_lines, dict.fromkeys(predicates, lit(True))
        ),
        ATTENDANCE_FEED: _explode_by_request(attendance_lines, predicates),
    }

    def build_paths(feed: Feed) -> dict[int, str]:
        return {
            r.request_id: f"request_{r.request_id}/{file_name(feed, r.requested_at)}"
            for r in requests
        }

    with publishing(data.spark, folder) as batch:
        writes = (
            partial(batch.write_each, lines[f], "request_id", build_paths(f), f.header)
            for f in FEEDS
        )
        counts_by_request = (
            _explode_by_request(filtered_tables[0].groupBy(day).count(), predicates)
            .groupBy("request_id")
            .sum("count")
        )
        employee_count, attendance_counts, *_ = run_concurrently(
            data.spark, [data.employees.count, counts_by_request.collect, *writes]
        )

    line_counts = {
        EMPLOYEE_FEED: dict.fromkeys(predicates, employee_count),
        ATTENDANCE_FEED: dict(attendance_counts),
    }
    file_stamps = {r.request_id: file_stamp(r.requested_at) for r in requests}
    fs = FileSystem(data.spark, folder)
    entries = [
        {
            "request_id": request_id,
            "feed": feed.name,
            "file_stamp": file_stamps[request_id],
            "data_lines": line_counts[feed].get(request_id, 0),
            "file_bytes": fs.size(f"{folder}/{path}"),
        }
        for feed in FEEDS
        for request_id, path in build_paths(feed).items()
    ]
    return pa.Table.from_pylist(entries, _MANIFEST_SCHEMA)


def _explode_by_request(rows: DataFrame, predicates: dict[int, Column]) -> DataFrame:
    """Explode each row into one copy per matching request predicate, adding ``request_id``."""
    request_ids = array(
        *(when(predicate, request_id) for request_id, predicate in predicates.items())
    )
    return rows.withColumn("request_id", explode(request_ids)).filter(
        col("request_id").isNotNull()
    )
