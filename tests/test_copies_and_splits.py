"""Tests for data masking, key collision repair and value drift. All test data is synthetic."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pytest

from shiftledger.plans import feeds, upkeep
from shiftledger.plans.upkeep import masking, splitting
from shiftledger.schemas import ATTENDANCES
from shiftledger.sources.warehouse import Warehouse
from tests.support import (
    make_archive_rows,
    attendance_line,
    collect_sorted,
    write_tables,
)

RECEIVED = datetime(2024, 6, 1)
MAY_1 = date(2024, 5, 1)
MAY_2 = date(2024, 5, 2)
SHARED_EMPLOYEE_ID = "H1234569"


def digest(text: str) -> str:
    return hashlib.sha256(f"s|{text}".encode()).hexdigest()


def test_masking_writes_nothing_when_keys_exceed_alias_space(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(masking, "ALIAS_DIGITS", 1)
    data_dir = write_tables(
        tmp_path / "data", employees=[(f"H{n}",) for n in range(16)]
    )
    with pytest.raises(masking.TooManyKeysError):
        upkeep.masked_test_copy(spark, data_dir, str(tmp_path / "copy"))
    assert list(tmp_path.iterdir()) == [Path(data_dir)]


def test_splitting_collided_keys_recovers_names_and_attendances(
    spark, tmp_path, monkeypatch
):
    # Only numbers 1 to 3 are allowed and 1 is in use, so a third new key cannot be allocated.
    monkeypatch.setattr(splitting, "HIGHEST_NUMBER", 3)
    names_by_id = {
        "123456": "Ann",
        " 1234567 ": "Bob",
        "12345600": "Cy",
        "1234569": "Ann again",
    }
    employee_lines = [
        f"{source_id},,,{name},1" for source_id, name in names_by_id.items()
    ]
    days = [
        ("1234567", "2024/5/1", 2),
        ("1234567", "2024/5/2", 3),
        ("123456000", "2024/5/2", 4),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        attendances=[(SHARED_EMPLOYEE_ID, MAY_1, "01", 1), ("H7", MAY_1, "01", 7)],
        timecards=[("H0000019", MAY_1)],
        **make_archive_rows(
            (RECEIVED, employee_lines, [attendance_line(*day) for day in days])
        ),
    )
    result_df = upkeep.split_collided_employees(
        spark, data_dir, str(tmp_path / "repaired")
    )

    bob_id, cy_id = "H0000028", "H0000037"
    columns = (
        "employee_id",
        "attendance_date",
        "given_name",
        "working_minutes",
        "recovered",
    )
    assert collect_sorted(result_df, *columns) == [
        (bob_id, None, "Bob", None, True),
        (bob_id, MAY_1, None, 2, False),
        (bob_id, MAY_2, None, 3, True),
        (cy_id, None, "Cy", None, True),
        (SHARED_EMPLOYEE_ID, None, "Ann again", None, False),
        (SHARED_EMPLOYEE_ID, MAY_1, None, 1, True),
        (SHARED_EMPLOYEE_ID, MAY_2, None, 4, False),
    ]
    repaired = Warehouse(spark, str(tmp_path / "repaired"))
    new_keys = collect_sorted(repaired.read(splitting.NEW_KEYS))
    assert new_keys == [
        (SHARED_EMPLOYEE_ID, "12345600", cy_id),
        (SHARED_EMPLOYEE_ID, "1234567", bob_id),
    ]
    assert (repaired.version, repaired.count(ATTENDANCES)) == (1, 5)


def test_drift_requires_distance_above_threshold_and_minimum_sample_size(
    spark, tmp_path
):
    def make_delivery(*minutes):
        lines = [
            attendance_line(f"H{n}", "2024/6/1", worked)
            for n, worked in enumerate(minutes)
        ]
        return RECEIVED, [], lines

    baseline = [
        (f"H{n}", MAY_1, code, 480) for n, code in enumerate(["01", "01", "01", None])
    ]
    mixed_unit_deliveries = [
        make_delivery(*[8] * count, *[480] * (100 - count)) for count in (10, 11)
    ]
    tables = make_archive_rows(
        *mixed_unit_deliveries, make_delivery(999), make_delivery()
    )
    drift_df = feeds.delivery_value_drift(
        spark, write_tables(tmp_path, attendances=baseline, **tables)
    )

    assert collect_sorted(
        drift_df.filter("measure = 'working_minutes'").drop("measure")
    ) == [
        (1, 100, 4, 0.1, 10, False),
        (2, 100, 4, 0.11, 11, True),
        (3, 1, 4, 1.0, 1, False),
        (4, 0, 4, None, 0, False),
    ]
    assert collect_sorted(
        drift_df.filter("delivery_id = 1 AND distance > 0"), "measure", "distance"
    ) == [
        ("attendance_type_code", 0.25),
        ("working_minutes", 0.1),
    ]
