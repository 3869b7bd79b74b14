"""Tests for reject replay, employee merges and erasure. Names and malformed lines are synthetic."""

from datetime import date, datetime

from shiftledger.plans import upkeep
from shiftledger.plans.upkeep.merging import MERGED_KEYS, conflicts_table
from shiftledger.schemas import ATTENDANCE_FEED, ATTENDANCES, EMPLOYEES, REJECTS
from shiftledger.sources.warehouse import Warehouse
from tests.support import (
    make_archive_rows,
    attendance_line,
    collect_sorted,
    write_tables,
)

MARCH_31 = date(2024, 3, 31)
APRIL_1 = date(2024, 4, 1)
MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))
EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 6, 2)


def test_repaired_reject_is_applied_unless_superseded(spark, tmp_path):
    employee_lines = ['"H1","123456789","a\t１","","１　"', '"H2",,a,b,1']
    attendance_lines = [
        attendance_line("H1", "2024/5/1", "４２"),
        attendance_line("H1", "\t2024/5/2", 1),
    ]
    tables = make_archive_rows(
        (EARLY, employee_lines, attendance_lines),
        (LATE, [], [attendance_line("H1", "2024/5/2", 2)]),
    )
    input_dir = write_tables(tmp_path / "data", **tables)
    warehouse_dir = str(tmp_path / "warehouse")

    log_df = upkeep.replay_repaired_rejects(spark, input_dir, warehouse_dir)
    assert collect_sorted(log_df.drop("delivery_id", "repaired_text")) == [
        ("attendances", 1, "BAD_NUMBER", None, "applied", "H1", MAY_1),
        ("attendances", 2, "BAD_DATE", None, "superseded", "H1", MAY_2),
        ("employees", 1, "FIELD_TOO_LONG", None, "applied", "H1", None),
        ("employees", 2, "BAD_ID", "BAD_ID", "still_rejected", None, None),
    ]
    assert ("H1,,a\t１,,1 ",) in collect_sorted(log_df, "repaired_text")
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted(warehouse.read(EMPLOYEES)) == [
        ("H1", "a,１", None, 1, EARLY, EARLY)
    ]
    columns = ("working_minutes", "creation_date", "last_update_date")
    assert collect_sorted(warehouse.read(ATTENDANCES), *columns) == [
        (2, EARLY, LATE),
        (42, EARLY, EARLY),
    ]
    assert collect_sorted(warehouse.read(REJECTS), "line_text") == [
        (employee_lines[1],)
    ]

    assert collect_sorted(
        upkeep.replay_repaired_rejects(spark, input_dir, warehouse_dir)
    ) == collect_sorted(log_df)
    assert Warehouse(spark, warehouse_dir).version == warehouse.version


def test_transitive_duplicates_merge_into_oldest_employee_id(spark, tmp_path):
    first_id = "H0001232"
    oldest_id = "H0012328"
    alias_id = "Hx"
    input_dir = write_tables(
        tmp_path / "data",
        employees=[
            (first_id, "Ａ b", "c", 1, None),
            (oldest_id, "ab", "C", 1, EARLY),
            (alias_id, "AB", "c", 1, LATE),
            ("Hother", "ab", "d", 1, EARLY),
            ("Hlone", "ab", "c", 1, EARLY),
        ],
        attendances=[
            (employee_id, day, "01", minutes, 0, 0, 0, 0, None, updated_at)
            for employee_id, day, minutes, updated_at in [
                *(
                    (oldest_id, MAY_1, 1, None),
                    (first_id, MAY_1, 1, LATE),
                    (alias_id, MAY_1, 2, LATE),
                ),
                *(
                    (first_id, MAY_2, 3, EARLY),
                    (alias_id, MAY_2, 4, LATE),
                    ("Hother", MAY_3, 5, None),
                ),
            ]
        ],
        timecards=[
            (first_id, MAY_3, None, None, None, None),
            (alias_id, MAY_3, None, None, None, EARLY),
        ],
        **make_archive_rows(
            (EARLY, [f"{first_id}, {alias_id} ,,,1", f"Hother,{first_id},,,1"], [])
        ),
    )
    log_df = upkeep.merge_duplicate_employees(
        spark, input_dir, str(tmp_path / "merged")
    )

    assert collect_sorted(log_df) == [
        ("attendances", first_id, MAY_1, oldest_id, oldest_id, "identical"),
        ("attendances", first_id, MAY_2, oldest_id, alias_id, "clash"),
        ("attendances", alias_id, MAY_1, oldest_id, oldest_id, "clash"),
        ("attendances", alias_id, MAY_2, oldest_id, alias_id, "moved"),
        ("timecards", first_id, MAY_3, oldest_id, alias_id, "identical"),
        ("timecards", alias_id, MAY_3, oldest_id, alias_id, "moved"),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "merged"))
    assert warehouse.version == 1
    assert collect_sorted(warehouse.read(MERGED_KEYS)) == [
        (first_id, oldest_id),
        (alias_id, oldest_id),
    ]
    assert collect_sorted(warehouse.read(EMPLOYEES), "employee_id") == [
        (oldest_id,),
        ("Hlone",),
        ("Hother",),
    ]
    attendances_df = warehouse.read(ATTENDANCES)
    conflicts_df = warehouse.read(conflicts_table(ATTENDANCES))
    assert collect_sorted(attendances_df, "employee_id", "working_minutes") == [
        (oldest_id, 1),
        (oldest_id, 4),
        ("Hother", 5),
    ]
    assert collect_sorted(conflicts_df, "source_id", "working_minutes") == [
        (first_id, 3),
        (alias_id, 2),
    ]


def test_erases_only_inactive_employees_without_recent_records(spark, tmp_path):
    attendance_lines = [
        "Hgone,x",
        ", Hgone ",
        "?,Hgone\r",
        "Hstays,Hgone",
        attendance_line("Hback", "2024/4/1"),
    ]
    input_dir = write_tables(
        tmp_path / "data",
        employees=[
            ("Hgone", "a", "b", 1),
            *((employee_id, "c", "d", 0) for employee_id in ("Hback", "Hplanned")),
        ],
        attendances=[("Hgone", MARCH_31), ("Hback", MARCH_31)],
        work_schedules=[("Hplanned", APRIL_1)],
        **make_archive_rows((EARLY, ["Hgone,,a,b,0"], attendance_lines)),
    )
    log_df = upkeep.erase_former_employees(spark, input_dir, str(tmp_path / "cleaned"))

    assert collect_sorted(log_df) == [
        *(("attendance_feed", None, 3, 3), ("attendance_feed", "Hgone", 3, 0)),
        *(("attendances", None, 1, 1), ("attendances", "Hgone", 1, 0)),
        *(("employee_feed", None, 1, 1), ("employee_feed", "Hgone", 1, 0)),
        *(("employees", None, 2, 2), ("employees", "Hgone", 1, 0)),
        *(("timecards", None, 0, 0), ("work_schedules", None, 1, 1)),
    ]
    warehouse = Warehouse(spark, str(tmp_path / "cleaned"))
    assert warehouse.version == 1
    assert collect_sorted(warehouse.read(ATTENDANCE_FEED.archive), "line_no") == [
        (0,),
        (4,),
        (5,),
    ]
