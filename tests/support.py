"""Test helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from threading import Event, Thread

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    DELIVERIES,
    EMPLOYEE_FEED,
    EXPORT_REQUESTS,
    FEEDS,
    STORED_TABLES,
    Table,
)
from shiftledger.sources.workspace import unique_name
from shiftledger.sql import get_job_sql

INPUT_TABLES = (
    DELIVERIES,
    *(feed.archive for feed in FEEDS),
    *STORED_TABLES,
    EXPORT_REQUESTS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Omitted trailing columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables not in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table, rows.get(table.name, ())),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def read_table(folder: str, table: Table) -> pa.Table:
    return pq.read_table(f"{folder}/{table.name}.parquet")


def make_archive_rows(
    *deliveries: tuple[datetime, list[str], list[str]]
) -> dict[str, list[tuple]]:
    """Build archive rows, keyed by table name, for valid deliveries numbered from 1.

    Each delivery is a ``(received_at, employee_lines, attendance_lines)`` tuple.
    """
    tables = {DELIVERIES.name: [], **{feed.archive.name: [] for feed in FEEDS}}
    for delivery_id, (received_at, *files) in enumerate(deliveries, start=1):
        tables[DELIVERIES.name].append(
            (delivery_id, received_at, received_at, "e.csv", "a.csv")
        )
        for feed, lines in zip((EMPLOYEE_FEED, ATTENDANCE_FEED), files):
            tables[feed.archive.name] += [
                (delivery_id, *line) for line in enumerate([feed.header, *lines])
            ]
    return tables


def attendance_line(
    id_a: str, day: str, worked: object = 480, overtime: object = 0
) -> str:
    return f"{id_a},,{day},01,540,1080,540,1080,{worked},60,0,{overtime},0,0"


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a folder's input tables."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, job: Callable, folder: str) -> None:
    assert_same_rows(df.toArrow(), query(folder, get_job_sql(job)))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert _type_names(actual) == _type_names(expected)
    actual_rows = _row_counts(actual)
    expected_rows = _row_counts(expected)
    assert (
        list(actual_rows - expected_rows)[:5]
        == list(expected_rows - actual_rows)[:5]
        == []
    )


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@dataclass
class SparkJobMetrics:
    """Counts of Spark jobs and of the rows they read, shuffled and wrote."""

    jobs: int = 0
    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[SparkJobMetrics]:
    """Collect metrics for the Spark jobs run in the block. Values are populated on exit."""
    context = spark.sparkContext
    job_group = unique_name("counted")
    metrics = SparkJobMetrics()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    metrics.jobs = len(jobs)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        try:
            stage = store.lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In a long session the status store evicts skipped stages before any that ran.
            # Skipped stages did no work, so they are safe to ignore.
            if (
                error.java_exception.getClass().getSimpleName()
                == "NoSuchElementException"
            ):
                continue
            raise
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate worker loss by dropping all shuffle output once per job that reads a shuffle.

    Stages get more tasks than there are cores, so that some tasks start after the loss. The block
    fails unless Spark actually retried at least one stage.
    """
    context = spark.sparkContext
    stop_event = Event()
    final_stage_by_job = {}
    tracker = context.statusTracker()
    scheduler = context._jsc.sc().dagScheduler()
    host = context._jsc.sc().env().blockManager().blockManagerId().host()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            for job in map(
                tracker.getJobInfo,
                set(tracker.getActiveJobsIds()) - final_stage_by_job.keys(),
            ):
                final_stage_by_job[job.jobId] = max(job.stageIds)
                if len(job.stageIds) > 1:
                    scheduler.workerRemoved("worker", host, "made-up loss")

    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(2 * context.defaultParallelism),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    fault_injector = Thread(target=inject_worker_loss)
    with session_settings(spark, shuffle_settings):
        fault_injector.start()
        try:
            yield
        finally:
            stop_event.set()
            fault_injector.join()
    stages = filter(None, map(tracker.getStageInfo, final_stage_by_job.values()))
    assert any(stage.currentAttemptId for stage in stages), "no stage met the loss"


def write_feed_files(
    folder: Path, employee_lines: Iterable[str], attendance_lines: Iterable[str]
) -> list[str]:
    """Write the employee and attendance feed files with headers, and return the file names."""
    for feed, lines in zip(FEEDS, (employee_lines, attendance_lines)):
        content = "\n".join([feed.header, *lines])
        (folder / feed.name).write_text(content, "utf-8", "surrogateescape")
    return [feed.name for feed in FEEDS]


def _type_names(table: pa.Table) -> list[str]:
    return [
        f"{t.value_type}[]" if pa.types.is_list(t) else str(t)
        for t in table.schema.types
    ]


def _row_counts(table: pa.Table) -> Counter:
    return Counter(zip(*map(_comparable_values, table.columns)))


def _comparable_values(column: pa.ChunkedArray) -> list:
    if pa.types.is_temporal(column.type):
        return column.cast("string").to_pylist()
    if pa.types.is_floating(column.type):
        return [value and f"{value:.12g}" for value in column.to_pylist()]
    return [
        tuple(value) if isinstance(value, list) else value
        for value in column.to_pylist()
    ]
