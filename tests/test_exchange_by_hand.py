"""Check a small data exchange against hand-computed results. All test data is synthetic."""

from datetime import date, datetime

import pytest
from shiftledger.operators import broadcast
from shiftledger.plans import exports, feeds, identity, imports, payroll
from tests.support import make_archive_rows, collect_sorted, write_tables

ANN, BOB = "H0001232", "H0004569"
APRIL_30 = date(2024, 4, 30)
JUNE_1 = date(2024, 6, 1)
MAY_1, MAY_2, MAY_3 = (date(2024, 5, day) for day in (1, 2, 3))
LONG_AGO = datetime(2024, 1, 1)
EARLY = datetime(2024, 6, 2)
LATE = datetime(2024, 6, 9)

# Delivery 2 arrived before delivery 1, and delivery 3 has an invalid header.
LATE_FILES = (
    ["456,,Roe\t Jr.,,"],
    [
        "123,,2024/5/1,02,,,,,500,0,0,20,0,0",
        "456,,20240601,03,1320,1860,,,420,45,0,0,300,0",
        "456,,2024/6/31,01,0,1,0,1,1,1,1,1,1,1",
    ],
)
EARLY_FILES = (
    ["0123,,Doe,Ann,1", "456,,Roe,Bob,1", "4x6,,No,Body,1"],
    [
        "123,,2024/5/1,01,600,1140,605,,470,30,10,0,0,0",
        "H0001232,,2024-05-02,01,540,1080,540,1080,480,60,,,,",
        "456,,2024/6/1,01,,,-30,09:00,400,15,0,0,0,0",
    ],
)


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    rejected_delivery = (
        LATE,
        ["789,,Not,Loaded,1"],
        ["123,,2024/4/30,09,1,2,3,4,5,6,7,8,9,10"],
    )
    archive = make_archive_rows(
        (LATE, *LATE_FILES), (EARLY, *EARLY_FILES), rejected_delivery
    )
    archive["employee_feed"][-2] = (3, 0, "id,name")
    keys = [(ANN, day) for day in (APRIL_30, MAY_1, MAY_2, MAY_3)]
    timestamps = (LONG_AGO, LONG_AGO)
    return write_tables(
        tmp_path_factory.mktemp("exchange"),
        employees=[(ANN, "Doe, Dr.", "A\tB", 1, *timestamps)],
        attendances=[(*key, "01", 480, 0, 0, 0, 0, *timestamps) for key in keys],
        work_schedules=[(*key, "09:00", "18:00", 60, *timestamps) for key in keys],
        timecards=[(*key, "09:00", "18:00", *timestamps) for key in keys],
        **archive,
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)


def test_upsert_attendances(spark, data, either_join, tmp_path):
    assert collect_sorted(imports.upsert_attendances(spark, data, str(tmp_path))) == [
        (ANN, APRIL_30, "01", 480, 0, 0, 0, 0, LONG_AGO, LONG_AGO, "untouched"),
        (ANN, MAY_1, "02", 500, 0, 20, 0, 0, LONG_AGO, LATE, "changed"),
        (ANN, MAY_2, "01", 480, 0, 0, 0, 0, LONG_AGO, EARLY, "unchanged"),
        (ANN, MAY_3, "01", 480, 0, 0, 0, 0, LONG_AGO, LONG_AGO, "untouched"),
        (BOB, JUNE_1, "03", 420, 0, 0, 300, 0, EARLY, LATE, "inserted"),
    ]
    partitions = sorted(
        path.name for path in tmp_path.glob("attendances.parquet/month=*")
    )
    assert partitions == ["month=2024-04-01", "month=2024-05-01", "month=2024-06-01"]


def test_upsert_work_schedules(spark, data, either_join):
    assert collect_sorted(imports.upsert_work_schedules(spark, data)) == [
        (ANN, APRIL_30, "09:00", "18:00", 60, LONG_AGO, LONG_AGO, "untouched"),
        (ANN, MAY_1, "10:00", "19:00", 30, LONG_AGO, EARLY, "changed"),
        (ANN, MAY_2, "09:00", "18:00", 60, LONG_AGO, EARLY, "unchanged"),
        (ANN, MAY_3, "09:00", "18:00", 60, LONG_AGO, LONG_AGO, "untouched"),
        (BOB, JUNE_1, "22:00", "31:00", 45, LATE, LATE, "inserted"),
    ]


def test_upsert_timecards(spark, data, either_join):
    assert collect_sorted(imports.upsert_timecards(spark, data)) == [
        (ANN, APRIL_30, "09:00", "18:00", LONG_AGO, LONG_AGO, "untouched"),
        (ANN, MAY_1, "10:05", None, LONG_AGO, EARLY, "changed"),
        (ANN, MAY_2, "09:00", "18:00", LONG_AGO, EARLY, "unchanged"),
        (ANN, MAY_3, "09:00", "18:00", LONG_AGO, LONG_AGO, "untouched"),
        (BOB, JUNE_1, "-1:-3", None, EARLY, EARLY, "inserted"),
    ]


def test_upsert_employees(spark, data):
    assert collect_sorted(imports.upsert_employees(spark, data)) == [
        (ANN, "Doe", "Ann", 1, LONG_AGO, EARLY, "changed"),
        (BOB, "Roe, Jr.", None, None, EARLY, LATE, "inserted"),
    ]


def test_split_attendance_feed(spark, data, tmp_path):
    result_df = imports.split_attendance_feed(spark, data, str(tmp_path))
    expected = {
        "attendances": [
            (1, 1, ANN, MAY_1, "02", 500, 0, 20, 0, 0),
            (1, 2, BOB, JUNE_1, "03", 420, 0, 0, 300, 0),
            (2, 1, ANN, MAY_1, "01", 470, 10, 0, 0, 0),
            (2, 2, ANN, MAY_2, "01", 480, 0, 0, 0, 0),
            (2, 3, BOB, JUNE_1, "01", 400, 0, 0, 0, 0),
        ],
        "work_schedules": [
            (1, 2, BOB, JUNE_1, "22:00", "31:00", 45),
            (2, 1, ANN, MAY_1, "10:00", "19:00", 30),
            (2, 2, ANN, MAY_2, "09:00", "18:00", 60),
        ],
        "timecards": [
            (2, 1, ANN, MAY_1, "10:05", None),
            (2, 2, ANN, MAY_2, "09:00", "18:00"),
            (2, 3, BOB, JUNE_1, "-1:-3", None),
        ],
    }
    for name, rows in expected.items():
        staged_df = spark.read.parquet(str(tmp_path / f"staged_{name}.parquet"))
        assert collect_sorted(staged_df) == rows
        assert (
            collect_sorted(
                result_df.filter(result_df.target_table == name), *staged_df.columns
            )
            == rows
        )


def test_last_row_wins(spark, data):
    assert collect_sorted(imports.last_row_wins(spark, data)) == [
        ("attendances", ANN, MAY_1, 1, 1),
        ("attendances", ANN, MAY_2, 2, 2),
        ("attendances", BOB, JUNE_1, 1, 2),
        ("employees", ANN, None, 2, 1),
        ("employees", BOB, None, 1, 1),
        ("timecards", ANN, MAY_1, 2, 1),
        ("timecards", ANN, MAY_2, 2, 2),
        ("timecards", BOB, JUNE_1, 2, 3),
        ("work_schedules", ANN, MAY_1, 2, 1),
        ("work_schedules", ANN, MAY_2, 2, 2),
        ("work_schedules", BOB, JUNE_1, 1, 2),
    ]


def test_stamp_audit_columns(spark, data):
    assert collect_sorted(imports.stamp_audit_columns(spark, data)) == [
        ("attendances", ANN, MAY_1, LONG_AGO, LATE, "changed"),
        ("attendances", ANN, MAY_2, LONG_AGO, EARLY, "unchanged"),
        ("attendances", BOB, JUNE_1, EARLY, LATE, "inserted"),
        ("employees", ANN, None, LONG_AGO, EARLY, "changed"),
        ("employees", BOB, None, EARLY, LATE, "inserted"),
    ]


def test_export_id_and_name_delimiter_conversions(spark, data):
    assert collect_sorted(exports.derive_export_ids(spark, data)) == [
        (ANN, "1232", "123")
    ]
    assert collect_sorted(exports.recode_name_delimiters(spark, data)) == [
        (ANN, "Doe\t Dr.", "A\tB", "Doe, Dr.", "A,B")
    ]


def test_join_schedules_keeps_all_attendances_and_drops_unmatched_schedules(
    spark, tmp_path
):
    schedules = [(ANN, MAY_2, "22:00", "31:00", 45), (BOB, MAY_1, "09:00", "18:00", 60)]
    data_dir = write_tables(
        tmp_path, attendances=[(ANN, MAY_1), (ANN, MAY_2)], work_schedules=schedules
    )
    joined = [
        (*row[:2], *row[-3:])
        for row in collect_sorted(exports.join_schedules(spark, data_dir))
    ]
    assert joined == [(ANN, MAY_1, None, None, None), schedules[0]]


def test_feed_parsing_and_field_conversions(spark, data):
    parsed_df = feeds.parse_employee_feed(spark, data)
    assert collect_sorted(
        parsed_df, "delivery_id", "employee_id", "family_name", "is_valid"
    ) == [
        (1, BOB, "Roe, Jr.", None),
        (2, ANN, "Doe", 1),
        (2, BOB, "Roe", 1),
    ]
    assert collect_sorted(identity.convert_employee_ids(spark, data)) == [
        ("0123", "padded", ANN, "1232", 1),
        ("123", "padded", ANN, "1232", 2),
        ("456", "padded", BOB, "4569", 5),
        ("4x6", "invalid", None, None, 1),
        (ANN, "passed", ANN, "1232", 1),
    ]
    assert collect_sorted(
        feeds.convert_shift_times(spark, data).filter("field_name NOT LIKE 'sch%'")
    ) == [
        ("end_time", "09:00", None, 1),
        ("end_time", "1080", "18:00", 1),
        ("start_time", "-30", "-1:-3", 1),
        ("start_time", "540", "09:00", 1),
        ("start_time", "605", "10:05", 1),
    ]
    defaulted_df = feeds.default_missing_minutes(spark, data).filter(
        "defaulted_fields > 0"
    )
    assert collect_sorted(defaulted_df) == [(2, 2, 480, 60, 0, 0, 0, 0, 4)]


def test_monthly_control_totals(spark, data):
    totals_df = payroll.monthly_control_totals(spark, data).filter(
        "measure = 'working_minutes'"
    )
    assert collect_sorted(totals_df.drop("measure")) == [
        (date(2024, 4, 1), 480, 0, 0, 0, 480),
        (MAY_1, 1440, 1450, 470, 960, 1460),
        (JUNE_1, 0, 820, 400, 0, 420),
    ]
