"""Tests for the side effects of archive imports, such as the tables they write."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shiftledger.operators.merge import merge_lines
from shiftledger.plans import changes, imports, payroll
from shiftledger.plans.archive import Archive
from shiftledger.plans.payroll.control_totals import ImbalanceError, balance
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES
from shiftledger.sources.dataset import Dataset
from tests.support import (
    make_archive_rows,
    attendance_line,
    collect_sorted,
    write_tables,
)


@pytest.fixture
def three_deliveries(tmp_path):
    # Each delivery includes one synthetic malformed line.
    return write_tables(
        tmp_path / "data",
        attendances=[
            ("H1", date(2024, 4, 30), "01", 1),
            ("H1", date(2024, 5, 1), "01", 2),
        ],
        **make_archive_rows(
            (
                datetime(2024, 6, 1),
                ["H1,,a,b,1"],
                [attendance_line("H1", "2024/5/1", 10), "?"],
            ),
            (
                datetime(2024, 6, 2),
                ["H2,,c,d,1"],
                [
                    attendance_line("H1", "2024/5/1", 20),
                    attendance_line("H2", "2024/6/1", 21),
                    "?",
                ],
            ),
            (datetime(2024, 6, 3), ["?"], [attendance_line("H3", "2024/6/1", 30)]),
        ),
    )


def test_revert_writes_table_without_reverted_delivery(
    spark, three_deliveries, tmp_path
):
    repairs_df = changes.revert_delivery(spark, three_deliveries, str(tmp_path))

    assert collect_sorted(repairs_df, "employee_id", "repair") == [
        ("H1", "restore"),
        ("H2", "delete"),
    ]
    attendances_df = Dataset(spark, str(tmp_path)).attendances
    assert collect_sorted(attendances_df, "working_minutes") == [(1,), (10,), (30,)]


def test_control_totals_detect_row_dropped_by_merge(spark, three_deliveries):
    archive = Archive(spark, three_deliveries)
    lines_df = archive.accepted(ATTENDANCE_FEED)
    incomplete_df = merge_lines(ATTENDANCES, archive.attendances, lines_df).filter(
        col("employee_id") != "H3"
    )

    with pytest.raises(ImbalanceError, match="working_minutes"):
        balance(archive.attendances, lines_df, incomplete_df)


def test_payroll_totals_are_partitioned_by_month(spark, three_deliveries, tmp_path):
    payroll.monthly_payroll_totals(spark, three_deliveries, str(tmp_path))

    partitions = sorted(
        path.name for path in tmp_path.glob("payroll_totals.parquet/month_start=*")
    )
    assert partitions == [f"month_start=2024-0{month}-01" for month in (4, 5, 6)]
