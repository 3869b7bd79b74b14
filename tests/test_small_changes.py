"""Tests for incremental load cost in a large warehouse and the storage layouts that limit it."""

import re
from datetime import date, datetime

import pytest

from shiftledger.operators import broadcast
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCES,
    DAILY_TABLES,
    EMPLOYEES,
    REJECTS,
    STORED_TABLES,
    TIMECARDS,
)
from shiftledger.sources import warehouse as warehouses
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.warehouse import Warehouse
from tests.support import (
    make_archive_rows,
    arrow_table,
    attendance_line,
    counting_work,
    collect_sorted,
    session_settings,
    write_tables,
)

EMPLOYEE_IDS = [f"H{number}" for number in range(200)]
ATTENDANCE_KEYS = [
    (key, date(2024, 5, day)) for key in EMPLOYEE_IDS for day in range(1, 21)
]
CORRECTION_AND_NEW_DAY = [
    attendance_line("H7", "2024/5/1", 1),
    attendance_line("H7", "2024/5/31", 2),
]


@pytest.fixture(autouse=True)
def nothing_is_small_by_itself(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("staff"),
        employees=[(employee_id, "a", "b", 1) for employee_id in EMPLOYEE_IDS],
        **{table.name: ATTENDANCE_KEYS for table in DAILY_TABLES},
        **make_archive_rows((datetime(2024, 6, 1), [], CORRECTION_AND_NEW_DAY)),
    )


@pytest.fixture
def seeded(spark, data_dir, tmp_path):
    def seed_warehouse(folder=tmp_path, adopt=False, **layout):
        warehouse = Warehouse(spark, str(folder / "warehouse"), **layout)
        Dataset(spark, data_dir).seed(warehouse, *STORED_TABLES, adopt=adopt)
        return warehouse

    return seed_warehouse


def create_dataframe(spark, table, rows):
    return spark.createDataFrame(arrow_table(table, rows), table.ddl)


@pytest.mark.parametrize("table", DAILY_TABLES, ids=lambda table: table.name)
def test_small_merge_does_not_shuffle_target_table(spark, data_dir, capsys, table):
    Archive(spark, data_dir).imported(table, by_month=True).explain("formatted")
    plan = capsys.readouterr().out

    assert ") Exchange" not in plan
    joins = set(re.findall(r"(\w+Join) (\w+) Build", plan))
    assert joins == {
        ("BroadcastHashJoin", join_type)
        for join_type in ("LeftOuter", "LeftSemi", "LeftAnti")
    }


def test_latest_records_of_large_feed_are_shuffled_once_without_staging(
    spark, tmp_path, capsys
):
    lines = [
        attendance_line(employee_id, "2024/5/1", 1) for employee_id in EMPLOYEE_IDS
    ]
    input_dir = write_tables(
        tmp_path,
        attendances=[("H7", date(2024, month, 1), "01", 480) for month in (4, 5)],
        **make_archive_rows((datetime(2024, 6, 1), [], lines)),
    )
    with counting_work(spark) as metrics:
        merged_df = Archive(spark, input_dir).imported(ATTENDANCES)
    merged_df.explain("formatted")

    assert metrics.written == 1
    assert capsys.readouterr().out.count(") Exchange") == 2
    assert collect_sorted(
        merged_df.groupBy("merge_result", "working_minutes").count()
    ) == [
        ("changed", 1, 1),
        ("inserted", 1, len(EMPLOYEE_IDS) - 1),
        ("untouched", 480, 1),
    ]


def test_shard_count_grows_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouses, "ROWS_PER_PART", 50)
    for employee_count, expected_shards in ((50, 1), (100, 4), (200, 4), (201, 16)):
        warehouse = Warehouse(spark, str(tmp_path))
        new_rows = [
            (f"H{number}",)
            for number in range(warehouse.count(EMPLOYEES), employee_count)
        ]
        warehouse.append(EMPLOYEES, create_dataframe(spark, EMPLOYEES, new_rows))
        warehouse.commit()
        assert warehouse.filing(EMPLOYEES).shards == expected_shards

    reopened = Warehouse(spark, str(tmp_path))
    first_partition_df = reopened.read(EMPLOYEES, ["all_0"])
    assert reopened.parts_of(EMPLOYEES, first_partition_df) == ["all_0"]
    assert (
        reopened.read(EMPLOYEES).distinct().count() == reopened.count(EMPLOYEES) == 201
    )


def test_resharding_still_excludes_replaced_adopted_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouses, "ROWS_PER_PART", 2)
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    stored_rows = [
        (employee_id, day) for employee_id in "abcdefgh" for day in (april, may)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    Dataset(spark, write_tables(tmp_path, timecards=stored_rows)).seed(
        warehouse, TIMECARDS, adopt=True
    )
    new_may_rows = [("z", date(2024, 5, day)) for day in (1, 2, 3)]
    warehouse.replace(
        TIMECARDS, create_dataframe(spark, TIMECARDS, new_may_rows), ["2024-05-01"]
    )

    assert warehouse.filing(TIMECARDS).shards == 4
    assert (
        collect_sorted(warehouse.read(TIMECARDS), *TIMECARDS.keys)
        == stored_rows[::2] + new_may_rows
    )


def test_repeated_appends_keep_directory_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouses, "FOLDERS_PER_PART", 4)
    warehouse = Warehouse(spark, str(tmp_path))
    for delivery_id in range(9):
        warehouse.append(
            REJECTS, create_dataframe(spark, REJECTS, [("employees", delivery_id, 1)])
        )

    assert len(warehouse.folders(REJECTS)["all"]) <= 4
    assert collect_sorted(warehouse.read(REJECTS), "delivery_id") == [
        (delivery_id,) for delivery_id in range(9)
    ]
    assert warehouse.row_counts == {"rejects": 9}
