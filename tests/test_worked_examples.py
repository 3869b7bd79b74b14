"""Tests for report jobs using small inputs and manually calculated expected results.

All names and intentionally malformed lines are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from shiftledger.catalog import JOBS
from shiftledger.schemas import ATTENDANCE_HEADER, EMPLOYEE_HEADER
from tests.support import make_archive_rows, collect_sorted, write_tables
from tests.support import attendance_line as line


def may(day: int) -> date:
    return date(2024, 5, day)


def june(day: int, *time: int) -> datetime:
    return datetime(2024, 6, day, *time)


JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2024, month, 1) for month in range(1, 7)
)

# Delivery 1 is valid, 2 has swapped files, 3 has a missing and a wrong header, 4 is unregistered.
FILES = {
    "deliveries": [(n, None, june(n), f"e{n}", f"a{n}") for n in (1, 2, 3)],
    "employee_feed": [
        *(
            (1, 0, f"{EMPLOYEE_HEADER}\r"),
            (1, 5, "7,,b,,1.5"),
            (1, 6, "7,,a"),
            (1, 9, None),
        ),
        *((2, 0, ATTENDANCE_HEADER), (2, 1, "7,,b,,1.5\r"), (2, 2, "7,,a"), (2, 3, "")),
        *((3, 1, "7,,a"), (3, 2, "7,,b,,1.5"), (3, 3, "")),
    ],
    "attendance_feed": [
        *((1, 0, ATTENDANCE_HEADER), (1, 1, ",x"), (1, 2, " ,y\r")),
        *((2, 0, EMPLOYEE_HEADER), (3, 0, f" {ATTENDANCE_HEADER}"), (4, 1, " ,z")),
    ],
}

# Maps each job name to its input tables and sorted expected rows.
EXAMPLES = {
    "check_feed_headers": (
        FILES,
        [
            (1, "attendances", "a1", "ok", 2, True),
            (1, "employees", "e1", "ok", 3, True),
            (2, "attendances", "a2", "other_layout", 0, False),
            (2, "employees", "e2", "other_layout", 3, False),
            (3, "attendances", "a3", "wrong_header", 0, False),
            (3, "employees", "e3", "missing", 3, False),
        ],
    ),
    "feed_line_counts": (FILES, [("attendances", 2), ("employees", 3)]),
    "drop_keyless_attendances": (FILES, [(1, 2, " ", " ,y")]),
    "heavy_feed_ids": (FILES, [("", 1, 3), (" ", 2, 3)]),
    "repeated_files": (
        FILES,
        [
            ("attendances", 1, 2, 1, 1),
            ("attendances", 4, 1, 4, 1),
            ("employees", 1, 3, 1, 2),
            ("employees", 2, 3, 1, 2),
            ("employees", 3, 3, 3, 1),
        ],
    ),
    "feed_field_profile": (
        FILES,
        [
            ("attendances", 1, 0, 1, 1, 1, 0, None, None, " "),
            ("attendances", 2, 0, 0, 2, 1, 0, None, None, "x"),
            *(
                ("attendances", field, 2, 0, 0, None, 0, None, None, None)
                for field in range(3, 15)
            ),
            ("employees", 1, 0, 1, 1, 1, 2, 7, 7, "7"),
            ("employees", 2, 1, 2, 0, None, 0, None, None, None),
            ("employees", 3, 1, 0, 2, 1, 0, None, None, "a"),
            ("employees", 4, 2, 1, 0, None, 0, None, None, None),
            ("employees", 5, 2, 0, 1, 3, 1, 2, 2, "1.5"),
        ],
    ),
    "stream_admit_deliveries": (
        FILES,
        [
            (1, "attendances", "admitted", 0, 2, 0, 0),
            (1, "employees", "admitted", 1, 2, 0, 0),
            (2, "attendances", "refused", 0, 0, 0, 0),
            (2, "employees", "refused", 0, 0, 3, 0),
            (3, "attendances", "refused", 0, 0, 0, 0),
            (3, "employees", "refused", 0, 0, 3, 0),
            (4, "attendances", "waiting", 0, 0, 0, 1),
            (4, "employees", "waiting", 0, 0, 0, 0),
        ],
    ),
    "clock_time_warnings": (
        make_archive_rows(
            (june(1), [], ["H1,,2024/5/1,01,09:00,-30,5999,5999.5,,,,,,"])
        ),
        [
            (1, 1, "end_time", "H1", MAY, "5999.5", "10:00", "too_large"),
            (1, 1, "scheduled_end_time", "H1", MAY, "-30", "-1:-3", "negative"),
            (1, 1, "scheduled_start_time", "H1", MAY, "09:00", None, "not_a_number"),
        ],
    ),
    "latest_attendance_lines": (
        make_archive_rows(
            (
                june(2),
                [],
                [line("123", "20240501"), line("0123", "2024-5-1"), "123,,2024/5/1"],
            ),
            (june(1), [], [line("H0001232", "2024/05/01")]),
        ),
        [("H0001232", MAY, 1, 2, line("0123", "2024-5-1"), 3, 2)],
    ),
    "attendance_gaps": (
        {
            "attendances": [("a", may(day)) for day in (1, 9, 16, 18)],
            "work_schedules": [("a", may(17)), ("a", may(19))],
            "timecards": [("a", may(8)), ("b", may(12))],
        },
        [("a", may(2), may(8), 7, 0, 1), ("a", may(17), may(17), 1, 1, 0)],
    ),
    # The sampling hashes for employees a and b start with bafd and f0c2, respectively.
    "audit_sample": (
        {
            "attendances": [
                ("a", MAY, "01", 1),
                ("b", MAY, "01", 2),
                ("c", MAY, None, 3),
            ],
            "timecards": [("a", MAY, "09:00", None)],
        },
        [
            ("a", MAY, MAY, "01", 1, 2, 1, "09:00", None),
            ("b", MAY, MAY, "01", 2, 2, 2, None, None),
            ("c", MAY, MAY, None, 1, 1, 3, None, None),
        ],
    ),
    "break_rule_audit": (
        {
            "attendances": [
                ("a", may(day), "01", minutes)
                for day, minutes in enumerate([360, 361, 480, 481, 481], 1)
            ],
            "work_schedules": [
                ("a", may(day), None, None, minutes)
                for day, minutes in ((3, 45), (4, 45), (5, None))
            ],
        },
        [
            ("a", may(2), 361, None, 45, 45, "no_schedule"),
            ("a", may(4), 481, 45, 60, 15, "too_short"),
            ("a", may(5), 481, None, 60, 60, "no_break"),
        ],
    ),
    "late_night_audit": (
        {
            "attendances": [
                ("a", may(day), "01", 0, 0, 0, minutes)
                for day, minutes in enumerate([419, 420, 481], 1)
            ],
            "work_schedules": [("a", may(day), None, None, 60) for day in (1, 2)],
            "timecards": [("a", may(day), "04:00", "30:00") for day in (1, 2, 3)],
        },
        [
            ("a", may(1), 480, 420, 419, "too_low"),
            ("a", may(3), 480, 480, 481, "too_high"),
        ],
    ),
    "orphan_rows": (
        {
            "employees": [("a",), ("b",)],
            "attendances": [("a", MAY), ("c", MAY)],
            "work_schedules": [("a", MAY), ("a", may(2))],
            "timecards": [("c", MAY), ("c", may(3))],
        },
        [
            ("attendance_without_employee", "c", 1, MAY, MAY),
            ("employee_without_attendance", "b", 1, None, None),
            ("schedule_without_attendance", "a", 1, may(2), may(2)),
            ("timecard_without_attendance", "c", 1, may(3), may(3)),
            ("timecard_without_employee", "c", 2, MAY, may(3)),
        ],
    ),
    "over_60_audit": (
        {
            "attendances": [
                ("a", day, "01", 0, 0, overtime, 0, recorded_over_60)
                for day, overtime, recorded_over_60 in [
                    (may(1), 3600, None),
                    (may(2), -5, 0),
                    (may(3), 10, 0),
                    (may(4), 20, 20),
                    (JUNE, 10, 10),
                ]
            ]
        },
        [("a", may(3), 3610, 10, 0), ("a", JUNE, 10, 0, 10)],
    ),
    "timecard_exceptions": (
        {
            "attendances": [("a", may(day), "01", 900) for day in (5, 6)],
            "timecards": [
                ("a", may(1), None, None),
                ("a", may(2), "9:00", None),
                ("a", may(3), "9:00", "18:00"),
                ("a", may(4), "09:00", "09:00"),
                ("a", may(5), "08:00", "24:00"),
                ("a", may(6), "08:00", "24:01"),
                ("a", may(7), "08:00", "09:00"),
            ],
        },
        [
            ("a", may(1), "missing_start", None, None, None, None),
            ("a", may(2), "missing_end", "9:00", None, None, None),
            ("a", may(3), "unreadable", "9:00", "18:00", None, None),
            ("a", may(4), "not_after_start", "09:00", "09:00", None, None),
            ("a", may(6), "too_long", "08:00", "24:01", 961, 900),
            ("a", may(7), "no_work_recorded", "08:00", "09:00", 60, None),
        ],
    ),
    "work_after_deactivation": (
        {
            "employees": [
                ("a", "A", None, 0, None, datetime(2024, 5, 1, 0, 1)),
                ("b", "B", "b", 0),
                ("c", "C", "c", None),
            ],
            "attendances": [
                (key, may(day), "01", 30 - 10 * day)
                for key in "abc"
                for day in (1, 2, 3)
            ],
        },
        [
            ("a", "A", None, 1, may(2), may(2), 10),
            ("b", "B", "b", 2, may(1), may(2), 30),
        ],
    ),
    "working_minutes_audit": (
        {
            "attendances": [
                ("a", may(day), "01", minutes)
                for day, minutes in enumerate([480, None, 5, 1], 1)
            ],
            "work_schedules": [
                ("a", may(day), None, None, minutes)
                for day, minutes in enumerate([60, 60, 600, None], 1)
            ],
            "timecards": [("a", may(day), "09:00", "18:00") for day in (1, 2, 3, 4)],
        },
        [("a", may(2), 540, 60, 480, None, -480), ("a", may(3), 540, 600, 0, 5, 5)],
    ),
    "attendance_rollup": (
        {
            "attendances": [
                ("a", MAY, "01", 5, 1),
                ("a", may(2), None, -2),
                ("b", MAY, "01", None),
            ]
        },
        [
            ("month", MAY, None, 3, 2, 3, 1, 0, 0, 0),
            ("month_type", MAY, None, 1, 1, -2, 0, 0, 0, 0),
            ("month_type", MAY, "01", 2, 2, 5, 1, 0, 0, 0),
            ("total", None, None, 3, 2, 3, 1, 0, 0, 0),
            ("type", None, None, 1, 1, -2, 0, 0, 0, 0),
            ("type", None, "01", 2, 2, 5, 1, 0, 0, 0),
        ],
    ),
    "headcount_movements": (
        {
            "attendances": [
                *(
                    ("a", JANUARY, "01", 1),
                    ("a", FEBRUARY, "01", 0),
                    ("a", MARCH, "01", 1),
                ),
                *(("b", MARCH, "01", 1), ("b", APRIL, "01", 1)),
            ]
        },
        [
            (JANUARY, 1, 1, 0, 0),
            (FEBRUARY, 0, 0, 0, 1),
            (MARCH, 2, 1, 1, 0),
            (APRIL, 1, 0, 0, 1),
        ],
    ),
    "long_work_streaks": (
        {
            "attendances": [
                (
                    "a",
                    date(2023, 12, 28) + timedelta(n),
                    "01",
                    0 if n == 7 else 10,
                    0,
                    -1,
                )
                for n in range(14)
            ]
        },
        [("a", date(2023, 12, 28), date(2024, 1, 3), 7, 70, -7)],
    ),
    "overtime_limit_watch": (
        {
            "attendances": [
                ("a", month, "01", 0, 0, minutes)
                for month, minutes in [
                    (JANUARY, 9000),
                    (FEBRUARY, 602),
                    (APRIL, 2700),
                    (MAY, 2701),
                ]
            ]
        },
        [
            ("a", JANUARY, 9000, 4500.0, 9000, 1),
            ("a", FEBRUARY, 602, 4801.0, 9602, 1),
            ("a", MAY, 2701, 3000.6, 15003, 2),
        ],
    ),
    "schedule_adherence": (
        {
            "work_schedules": [("a", may(day), "09:00", "18:00") for day in (1, 2, 3)],
            "timecards": [
                ("a", may(1), "09:01", "17:30"),
                ("a", may(2), "08:50", "18:00"),
                ("a", may(3), "10:00", None),
            ],
        },
        [("a", MAY, 2, 1, 1, 1, 30, -4.5)],
    ),
    "short_rest_intervals": (
        {
            "timecards": [
                ("a", may(1), "09:00", "22:00"),
                ("a", may(2), "09:00", "22:01"),
                ("a", may(3), "09:00", "34:00"),
                ("a", may(4), "09:00", "09:30"),
            ]
        },
        [
            ("a", may(3), datetime(2024, 5, 3, 9), datetime(2024, 5, 2, 22, 1), 659),
            ("a", may(4), datetime(2024, 5, 4, 9), datetime(2024, 5, 4, 10), -60),
        ],
    ),
    "staffing_by_half_hour": (
        {
            "work_schedules": [("a", may(31), "23:30", "24:30")],
            "timecards": [
                ("a", JUNE, "00:00", "00:31"),
                ("a", may(31), "23:31", "24:10"),
            ],
        },
        [
            (datetime(2024, 5, 31, 23, 30), 1, 0, 0),
            (june(1), 1, 1, 1),
            (june(1, 0, 30), 0, 1, 0),
        ],
    ),
    "top_overtime_employees": (
        {
            "employees": [("k", "K", None)],
            "attendances": [
                (key, MAY, "01", 0, 0, minutes)
                for key, minutes in zip("abcdefghijklm", [10] * 9 + [4, 4, 2, -7])
            ],
        },
        [
            *((MAY, key, 1, 10, 0.1, None, None) for key in "abcdefghi"),
            (MAY, "j", 10, 4, 0.04, None, None),
            (MAY, "k", 10, 4, 0.04, "K", None),
        ],
    ),
    "employee_history": (
        {"employees": [("H1", "a", None, 1)]}
        | make_archive_rows(
            (june(1), ["H1,,x,,1", "H1,,a,,1"], []),
            (june(2), ["H1,,b,,1"], []),
            (june(2), ["H1,,a,,1"], []),
        ),
        [
            ("H1", 1, "a", None, 1, None, june(2), False),
            ("H1", 2, "b", None, 1, june(2), june(2), False),
            ("H1", 3, "a", None, 1, june(2), None, True),
        ],
    ),
    "employee_snapshot_diff": (
        make_archive_rows(
            (june(1), ["H1,,a,,1", "H2,,b,,1", "H4,,d,,"], []),
            (june(2), ["?"], []),
            (june(3), ["H1,,a,,0", "H2,,b,,x", "H3,,c,,1", "H4,,d,,"], []),
        ),
        [
            (3, "H1", 1, "changed", "a", None, 0),
            (3, "H2", 1, "dropped", "b", None, 1),
            (3, "H3", 1, "added", "c", None, 1),
        ],
    ),
    "attendance_with_employee_as_of": (
        {
            "employees": [("H1", "old", "o", 1)],
            "attendances": [("H1", may(31), "01", 1), ("H2", MAY, "01", 2)],
        }
        | make_archive_rows(
            (june(1, 23, 59), ["H1,,new,,0"], [line("H1", "2024/6/1", 3)])
        ),
        [
            ("H1", may(31), 1, "old", "o", 1, "stored", None),
            ("H1", JUNE, 3, "new", None, 0, "feed", 1),
            ("H2", MAY, 2, None, None, None, "unknown", None),
        ],
    ),
    "correction_lag": (
        {"attendances": [("H3", may(31), "01", 480, 0, 0, 0, 0)]}
        | make_archive_rows(
            (june(1), [], [line(key, "2024/5/31") for key in ("H1", "H2", "H3")]),
            (june(9), [], [line("H1", "2024/5/31"), line("H2", "2024/5/31", 1)]),
        ),
        [(MAY, 1, 1, 1, 0.5), (MAY, 9, 1, 2, 1.0)],
    ),
    "stale_overwrites": (
        make_archive_rows(
            (None, [], [line("H1", "2024/5/1", 1), line("H2", "2024/5/1")]),
            (None, [], [line("H2", "2024/5/1"), line("H1", "2024/5/1", 2)]),
        )
        | {"deliveries": [(1, june(2), june(2)), (2, june(1), june(3))]},
        [("H1", MAY, 2, 2, 2, 1, 1, 1)],
    ),
    "unresolved_rejects": (
        make_archive_rows(
            (
                june(1),
                [],
                ["H1,,2024/5/1", "H2,,2024/5/1", line("H1", "2024/5/1"), ",,2024/5/1"],
            ),
            (
                june(2),
                [],
                [line("H3", "2024/5/1"), "H3,,2024/5/1", line("H2", "2024/5/1", "x")],
            ),
        ),
        [
            ("H2", MAY, 2, 2, 3, "BAD_NUMBER", "missing"),
            ("H3", MAY, 1, 2, 2, "SHORT_ROW", "stale"),
        ],
    ),
    "monthly_payroll_totals": (
        {
            "attendances": [
                ("H1", MAY, "01", 9),
                ("H1", may(2), "01", -1, 5),
                ("H2", MAY),
            ],
            "work_schedules": [("H1", may(day), None, None, 45) for day in (1, 3)],
        }
        | make_archive_rows(
            (june(1), ["H1,,a,b,0"], [line("H1", "2024/5/1", 400, 30)])
        ),
        [
            ("H1", MAY, True, "a", "b", 0, 2, 1, 399, 5, 30, 0, 0, 45),
            ("H2", MAY, False, None, None, None, 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "monthly_timesheet": (
        {
            "attendances": [("a", date(2024, 2, 29), "01", 5)],
            "timecards": [
                ("a", FEBRUARY, "08:00", "09:00"),
                ("a", date(2024, 2, 29), "9", "10"),
            ],
        },
        [
            (
                "a",
                FEBRUARY,
                1,
                *([None] * 28 + [value] for value in ("01", 5, "9", "10")),
            )
        ],
    ),
    "payroll_back_adjustments": (
        make_archive_rows(
            (
                june(4, 23, 59, 59),
                [],
                [line("H1", "2024/5/1", 100), line("H2", "2024/5/1")],
            ),
            (june(5), [], [line("H1", "2024/5/1", 90, 7), line("H1", "2024/5/2", 30)]),
        ),
        [("H1", MAY, 1, 20, 0, 7, 0, 0)],
    ),
    "employee_key_audit": (
        {
            "employees": [("H0001232",), ("H0001233",)],
            "attendances": [("H0001233", MAY), ("H0001233", may(2))],
            "work_schedules": [("H", MAY)],
            "timecards": [("H0001232 ", MAY)],
        },
        [
            ("H", "blank", None, False, 0, 1, 0),
            ("H0001232 ", "other_form", None, False, 0, 0, 1),
            ("H0001233", "wrong_check_digit", "H0001232", True, 2, 0, 0),
        ],
    ),
    "export_reimport_drift": (
        {
            "employees": [("H",), ("H0001232", "a\tb"), ("H0012328", "a,b"), ("Hx",)],
            "attendances": [("Hx", MAY)],
            "work_schedules": [("Hx", MAY, "09:00", "-1:-3")],
            "timecards": [("Hx", day, "09:00", "31:00") for day in (MAY, JUNE)],
        },
        [
            ("H", None, "H", "same", False, 0, 0),
            ("H0001232", "1232", "H0012328", "overwrites_other", True, 0, 0),
            ("H0012328", "12328", "H0123280", "creates_duplicate", False, 0, 0),
            ("Hx", "x", None, "rejected", False, 1, 3),
        ],
    ),
    "id_truncation_collisions": (
        make_archive_rows(
            (
                june(1),
                ["123,,,,", "0123,,,,", "456,,,,"],
                [line("0001239", "2024/5/1")] * 3,
            )
        ),
        [("H0001232", "123", 2, 0, 2), ("H0001232", "1239", 0, 3, 2)],
    ),
    "export_round_trip": (
        {
            "employees": [
                ("H0001232", "a\tb", "c,d", 1),
                ("7", "e", "f", 1),
                ("x", "g", "h", 1),
            ],
            "attendances": [("H0001232", MAY, "01", 480, None, 0, 0, 0)],
            "work_schedules": [("H0001232", MAY, "22:00", "-1:-3", 60)],
            "timecards": [("H0001232", JUNE, "09:00", "18:00")],
        },
        [
            (
                "attendances",
                "H0001232",
                MAY,
                "value_changed",
                "absence_minutes",
                None,
                "0",
            ),
            ("employees", "7", None, "row_lost", None, None, None),
            ("employees", "H0000073", None, "row_added", None, None, None),
            (
                "employees",
                "H0001232",
                None,
                "value_changed",
                "family_name",
                "a\tb",
                "a,b",
            ),
            ("employees", "x", None, "row_lost", None, None, None),
            ("timecards", "H0001232", JUNE, "row_lost", None, None, None),
            (
                *("work_schedules", "H0001232", MAY),
                *("value_changed", "scheduled_end_time", "-1:-3", None),
            ),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected jobs in a thread pool, as one job on tiny tables leaves most cores idle."""
    tests = (test for test in request.session.items if test.module is request.module)
    job_names = [
        test.callspec.params["name"] for test in tests if "results" in test.fixturenames
    ]
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name):
        return collect_sorted(
            JOBS[name](spark, write_tables(base_dir / name, **EXAMPLES[name][0]))
        )

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][1]


def test_rollup_returns_grand_total_for_empty_table(spark, empty_dir):
    assert collect_sorted(JOBS["attendance_rollup"](spark, empty_dir)) == [
        ("total", None, None, *[0] * 7)
    ]
