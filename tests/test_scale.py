"""Tests for skew handling and query plan efficiency on large datasets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    greatest,
    lit,
    repeat,
    spark_partition_id,
)

from shiftledger.catalog import JOBS
from shiftledger.operators import broadcast, parse, skew
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.parts import in_months
from tests.support import collect_sorted, session_settings

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="formatted"):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skewed_key_is_distributed_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 100)
    df = spark.range(30_000).withColumn("key", greatest("id", lit(9_999)))
    with session_settings(spark, LARGE_SCALE_CONF):
        sized_df = skew.with_group_size(df, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        task_stats = (
            sized_df.groupBy("task").agg(count("*"), F.max("group_size")).collect()
        )

    assert max(row_count for _, row_count, _ in task_stats) < 30_000 / 6
    assert {max_group_size for _, _, max_group_size in task_stats} == {10_000}


def test_all_hot_keys_are_salted_with_bounded_key_list(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(skew, "MAX_SLICES", 400)
    df = spark.range(12_000).selectExpr("id", "if(id < 8000, id % 20, id div 2) AS key")
    with session_settings(spark, LARGE_SCALE_CONF):
        sized_df = skew.with_group_size(df, ["key"], "id").withColumn(
            "task", spark_partition_id()
        )
        task_counts_df = sized_df.groupBy("key").agg(
            count_distinct("task").alias("tasks")
        )
        assert collect_sorted(task_counts_df.filter("tasks > 1"), "key") == [
            (key,) for key in range(20)
        ]


def test_broadcast_depends_on_byte_size_not_row_count(spark, plan_of, monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 10_000)
    for width, should_broadcast in ((10, True), (5000, False)):
        lookup_df = spark.range(3).withColumn("text", repeat(lit("x"), width))
        with session_settings(spark, LARGE_SCALE_CONF):
            plan = plan_of(
                spark.range(9).join(broadcast.broadcast_if_small(lookup_df), "id")
            )
        assert ("BroadcastHashJoin" in plan) == should_broadcast


def test_non_contiguous_month_filter_is_pushed_down(spark, sample_dir, plan_of):
    stored_df = Dataset(spark, sample_dir).attendances
    may_filter = in_months(ATTENDANCES, [f"{year}-05-01" for year in range(1500, 2500)])

    assert re.search(
        r"PushedFilters: .*attendance_date,1500-05-01",
        plan_of(stored_df.filter(may_filter)),
    )
    assert (
        stored_df.filter(may_filter).count()
        == stored_df.filter("month(attendance_date) = 5").count()
    )


def test_attendance_detail_pushes_down_date_filter_and_shuffles_each_table_once(
    spark, sample_dir, plan_of
):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(JOBS["attendance_detail"](spark, sample_dir))

    assert plan.count("GreaterThanOrEqual(attendance_date,2024-05-01)") == 3
    assert plan.count(") Exchange") == 3
    assert "creation_date" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_attendance_feed", 0),
        ("latest_attendance_lines", 1),
        ("stale_overwrites", 1),
        ("attendance_import_preview", 2),
        ("monthly_timesheet", 2),
        ("over_60_audit", 1),
        ("short_rest_intervals", 1),
    ],
)
def test_jobs_have_expected_shuffle_count(spark, sample_dir, plan_of, name, shuffles):
    with session_settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(JOBS[name](spark, sample_dir))

    assert plan.count(") Exchange") == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_parser_splits_once_and_stays_under_jit_method_size_limit(
    spark, sample_dir, plan_of
):
    raw_df = Dataset(spark, sample_dir).read(ATTENDANCE_FEED.archive)
    parsed_df = parse.with_clock_times(
        parse.accepted(parse.parse_lines(raw_df, ATTENDANCE_FEED))
    )

    assert plan_of(parsed_df).count("split(") == 1
    (method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(parsed_df, "codegen")
    )
    assert int(method_bytes) < 8000
