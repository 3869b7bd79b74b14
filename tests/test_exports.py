"""Tests for the files written by export jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from shiftledger.plans import exports
from shiftledger.schemas import ATTENDANCE_HEADER, EMPLOYEE_HEADER
from shiftledger.sources.filesystem import FileSystem
from tests.support import collect_sorted, write_tables

MAY_1 = date(2024, 5, 1)
MAY_31 = date(2024, 5, 31)
OLD = datetime(2024, 1, 1)
NEW = datetime(2024, 6, 1)
NEWER = datetime(2024, 6, 1, 0, 0, 0, 1)


def write_sample_tables(data_dir, timecard_updated_at=OLD):
    return write_tables(
        data_dir,
        employees=[
            ("H0001232", 'A, "B"', " c,", 1, OLD, NEW),
            ("Hxyz", None, None, None, OLD, OLD),
        ],
        attendances=[("H0001232", MAY_1, "01 ", 480, 0, 5, 0, 0, OLD, OLD)],
        work_schedules=[("H0001232", MAY_1, "22:00", "31:00", 60, OLD, OLD)],
        timecards=[("H0001232", MAY_1, "21:55", None, OLD, timecard_updated_at)],
    )


class UnmountedStore(FileSystem):
    """Test double for storage that executors cannot access as a mounted filesystem."""

    def __init__(self, *place):
        super().__init__(*place)
        self.is_mounted = False


def read_file_contents(directory: Path) -> dict[str, str]:
    return {path.name: path.read_bytes().decode() for path in directory.iterdir()}


def test_incremental_export_emits_each_change_once(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    before_dir = write_sample_tables(tmp_path / "before")
    after_dir = write_sample_tables(tmp_path / "after", NEWER)

    def run_export(data_dir, minute):
        run_time = datetime(2024, 6, 2, 0, minute)
        exported_df = exports.export_changed_since(
            spark, data_dir, output_dir, run_time=run_time
        )
        return collect_sorted(exported_df, "feed", "changed_at")

    assert run_export(before_dir, 1) == [("employees", NEW)]
    assert run_export(before_dir, 2) == []
    with pytest.raises(FileExistsError):
        run_export(after_dir, 2)
    assert run_export(after_dir, 3) == [("attendances", NEWER)]
    assert run_export(after_dir, 4) == []
    line_counts = [
        path.read_bytes().count(b"\n")
        for path in sorted(Path(output_dir).glob("*.csv"))
    ]
    assert line_counts == [1, 1, 2, 1, 2, 1, 1, 1]


def test_bulk_export_writes_both_feeds_to_each_request_directory(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(exports.bulk, "REQUESTS_PER_BATCH", 2)
    manifest = exports.export_requested_periods(spark, odd_dir, str(tmp_path)).collect()

    assert len(manifest) == len(list(tmp_path.glob("*/*"))) == 10
    for entry in manifest:
        relative_path = (
            f"request_{entry.request_id}/export_{entry.feed}_{entry.file_stamp}.csv"
        )
        header, *lines, _ = (tmp_path / relative_path).read_bytes().decode().split("\n")
        assert header == (
            EMPLOYEE_HEADER if entry.feed == "employees" else ATTENDANCE_HEADER
        )
        assert len(lines) == entry.data_lines
