"""Tests that payroll totals are pre-aggregated before the shuffle and match the merged rows."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shiftledger.plans import payroll
from shiftledger.plans.archive import Archive
from shiftledger.plans.payroll.closing import month_totals
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES, DURATIONS, MONTH_KEY
from tests.support import (
    make_archive_rows,
    attendance_line,
    counting_work,
    collect_sorted,
    session_settings,
    write_tables,
)

METRIC_COLUMNS = ("recorded_days", "worked_days", *DURATIONS, "breaking_minutes")
INT32_MAX = (1 << 31) - 1


def make_attendance_keys(staff: int, days: int) -> list[tuple[str, date]]:
    start_date = date(2024, 1, 1)
    return [
        (f"H{n}", start_date + timedelta(day))
        for n in range(staff)
        for day in range(days)
    ]


def test_monthly_totals_match_sequential_upserts(spark, tmp_path):
    rng = random.Random(1)
    keys = make_attendance_keys(staff=4, days=91)

    def random_minutes(count):
        return rng.choices([None, 0, 45, 60, -1, INT32_MAX, -INT32_MAX], k=count)

    attendances = {key: random_minutes(len(DURATIONS)) for key in rng.sample(keys, 200)}
    breaks = {
        key: random_minutes(1)[0]
        for key in rng.sample(make_attendance_keys(staff=5, days=121), 500)
    }
    stored_rows = [(*key, "01", *durations) for key, durations in attendances.items()]
    lines = []
    for employee_id, day in rng.choices(keys, k=250):
        attendances[employee_id, day] = working_minutes, *other_minutes = [
            value or 0 for value in random_minutes(len(DURATIONS))
        ]
        lines.append(
            ",".join(
                map(
                    str,
                    [
                        employee_id,
                        "",
                        day,
                        "01",
                        *[""] * 4,
                        working_minutes,
                        7,
                        *other_minutes,
                    ],
                )
            )
        )
    input_dir = write_tables(
        tmp_path,
        attendances=stored_rows,
        work_schedules=[(*key, None, None, minutes) for key, minutes in breaks.items()],
        **make_archive_rows((datetime(2024, 6, 1), [], lines)),
    )

    metrics_by_month = defaultdict(list)
    for (employee_id, day), durations in attendances.items():
        metrics = [value or 0 for value in (*durations, breaks.get((employee_id, day)))]
        metrics_by_month[employee_id, day.replace(day=1)].append(
            (1, metrics[0] > 0, *metrics)
        )
    expected = sorted(
        (*key, *map(sum, zip(*rows))) for key, rows in metrics_by_month.items()
    )
    assert (
        collect_sorted(
            payroll.monthly_payroll_totals(spark, input_dir),
            *MONTH_KEY,
            *METRIC_COLUMNS,
        )
        == expected
    )


def test_rows_absent_from_feed_are_not_shuffled(spark, tmp_path):
    keys = make_attendance_keys(staff=100, days=366)
    input_dir = write_tables(
        tmp_path,
        attendances=[(*key, "01", 480) for key in keys],
        work_schedules=[(*key, None, None, 60) for key in keys],
        **make_archive_rows(
            (datetime(2024, 6, 1), [], [attendance_line("H1", "2024/5/31", 500)])
        ),
    )
    archive = Archive(spark, input_dir)
    accepted_df = archive.accepted(ATTENDANCE_FEED)
    merge_scope = archive.within_reach(ATTENDANCES)
    totals_df = month_totals(
        archive.attendances, archive.work_schedules, accepted_df, merge_scope
    )

    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), counting_work(spark) as metrics:
        sums = totals_df.agg(
            F.sum("working_minutes"), F.sum("breaking_minutes")
        ).first()
    assert sums == (480 * len(keys) + 20, 60 * len(keys))
    assert metrics.shuffled < 2 * len(keys) / 10
