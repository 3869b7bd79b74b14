"""Tests for imports where a month exceeds the partition row limit, which is lowered here."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from shiftledger.schemas import ATTENDANCES, DAILY_TABLES
from shiftledger.sources import warehouse as warehouses
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from tests.support import (
    make_archive_rows,
    attendance_line,
    counting_work,
    collect_sorted,
    session_settings,
    write_tables,
)

EMPLOYEE_IDS = [f"H{number}" for number in range(40)]
ATTENDANCE_KEYS = [
    (key, date(2024, month, day))
    for key in EMPLOYEE_IDS
    for month in (3, 4, 5)
    for day in (1, 2, 3)
]
LINES = [
    attendance_line(key, f"2024/5/{day}", day)
    for key in EMPLOYEE_IDS
    for day in range(2, 22)
]


@pytest.fixture(autouse=True)
def small_parts(spark, monkeypatch):
    monkeypatch.setattr(warehouses, "ROWS_PER_PART", 100)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("history"),
        **{table.name: ATTENDANCE_KEYS for table in DAILY_TABLES},
        **make_archive_rows((datetime(2024, 6, 1), [], LINES)),
    )


def test_seed_shards_large_table_in_a_single_pass(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with counting_work(spark) as job_metrics:
        Dataset(spark, data_dir).seed(warehouse, ATTENDANCES)

    assert job_metrics.written == len(
        ATTENDANCE_KEYS
    ) and job_metrics.shuffled < 1.1 * len(ATTENDANCE_KEYS)
    assert warehouse.filing(ATTENDANCES).shards == 4
    assert collect_sorted(warehouse.read(ATTENDANCES), *ATTENDANCES.keys) == sorted(
        ATTENDANCE_KEYS
    )


def test_full_partitions_get_dedicated_tasks_and_small_ones_are_not_split(
    spark, tmp_path
):
    row_counts = {
        f"{year}-05-01": 50 if year < 2000 else 3 for year in range(1960, 2020)
    }
    keys = [
        (f"H{n}", date.fromisoformat(month))
        for month in row_counts
        for n in range(row_counts[month])
    ]
    attendances_df = Dataset(
        spark, write_tables(tmp_path, attendances=keys)
    ).attendances
    repartitioned_df = Warehouse(spark, str(tmp_path / "warehouse")).dealt(
        ATTENDANCES, attendances_df, row_counts
    )

    rows_by_task = repartitioned_df.select("attendance_date").rdd.glom().collect()
    assert max(map(len, rows_by_task)) == 50 and len(rows_by_task) == 42
    assert sum(len(set(rows)) for rows in rows_by_task) == len(row_counts)


def test_seed_limits_rows_per_task_for_large_months(spark, data_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), whole_months=True)
    Dataset(spark, data_dir).seed(warehouse, ATTENDANCES)

    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        < 60
    )
    assert collect_sorted(warehouse.read(ATTENDANCES), *ATTENDANCES.keys) == sorted(
        ATTENDANCE_KEYS
    )
