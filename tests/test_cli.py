import hashlib
import json
from datetime import date
from pathlib import Path

import pytest

from shiftledger import cli
from shiftledger.catalog import JOBS
from shiftledger.schemas import ATTENDANCE_HEADER, EMPLOYEE_HEADER
from tests.support import attendance_line, write_tables

FILE_ARGS = "--employees e.csv --attendances a.csv"


def write_delivery(folder):
    line = attendance_line("123", "20240501")
    (folder / "e.csv").write_text(f"{EMPLOYEE_HEADER}\n123,,a,b,1\n", "utf-8")
    (folder / "a.csv").write_text(f"{ATTENDANCE_HEADER}\n{line}", "utf-8")


@pytest.fixture
def call(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: (cli.main(command.split()), *capsys.readouterr())


def test_sync_imports_exports_and_reports_row_counts(call, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", timecards=[("H0001232", date(2024, 5, 1), "08:55")]
    )
    write_delivery(tmp_path)
    path_args = f"--warehouse {tmp_path}/warehouse --folder {tmp_path}"

    assert call(f"init --data {data_dir} --warehouse {tmp_path}/warehouse")[0] == 0
    exit_code, _, stderr = call(
        f"import {path_args} --employees a.csv --attendances e.csv"
    )
    assert exit_code == 1 and "BAD_EMPLOYEE_HEADER: a.csv" in stderr

    exit_code, stdout, _ = call(
        f"sync {path_args} {FILE_ARGS} --from 2024-05-01 --to 2024-05-31"
    )
    entry, paths, counts = map(json.loads, stdout.splitlines())
    assert (exit_code, entry["status"], entry["attendance_lines"]) == (
        0,
        "COMMITTED",
        1,
    )
    assert (
        Path(paths["attendances"])
        .read_text("utf-8")
        .endswith(",01,,,08:55,,480,0,0,0,0,0\n")
    )
    assert counts == {
        "employees": 1,
        "attendances": 1,
        "work_schedules": 0,
        "timecards": 1,
    }

    call(f"publish --warehouse {tmp_path}/warehouse --output {tmp_path}/plain")
    assert "08:55" in call(f"run attendance_detail --data {tmp_path}/plain")[1]


def test_archived_delivery_can_be_previewed_then_loaded(call, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", attendances=[("H0001232", date(2024, 5, 1), "old")]
    )
    warehouse = tmp_path / "warehouse"
    write_delivery(tmp_path)

    call(f"init --adopt --data {data_dir} --warehouse {warehouse}")
    call(f"archive --warehouse {warehouse} --folder {tmp_path} {FILE_ARGS}")
    assert (
        "attendance_type_code"
        in call(f"run attendance_import_preview --data {warehouse}")[1]
    )
    assert (
        "COMMITTED"
        in call(f"run import_run_report --data {warehouse} --output {warehouse}")[1]
    )
    assert (
        "H0001232" not in call(f"run attendance_import_preview --data {warehouse}")[1]
    )
    assert call(f"obsolete --warehouse {warehouse}")[1] == ""


def test_run_prints_or_writes_result(spark, call, sample_dir, tmp_path):
    assert "work_schedules" in call(f"run table_counts --data {sample_dir}")[1]

    call(f"run table_counts --data {sample_dir} --output {tmp_path}/counts")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == 4

    call(
        f"run export_employees --data {sample_dir} --output {tmp_path} --set run_time=2025-01-02"
    )
    assert (tmp_path / "export_employees_202501020000.csv").exists()


def test_run_forwards_settings_and_rejects_invalid_ones(call, sample_dir):
    command = f"run filter_period --data {sample_dir} --set"
    assert "2023-12-24" in call(f"{command} period=2023-12-24/2023-12-24")[1]
    for invalid_setting in ("period=2023-12-24", "places=3"):
        with pytest.raises(SystemExit):
            call(f"{command} {invalid_setting}")


def test_list_prints_all_jobs(call):
    assert set(JOBS) <= set(call("list")[1].split())


def test_sift_counts_corrupt_lines_per_file(call, tmp_path):
    write_delivery(tmp_path)
    # Inject an invalid UTF-8 byte to simulate corruption.
    (tmp_path / "bad.csv").write_bytes(b"fine\n\xff\n")
    stdout = call(f"sift --folder {tmp_path} --output {tmp_path}/sifted e.csv bad.csv")[
        1
    ]
    assert json.loads(stdout) == {"e.csv": 0, "bad.csv": 1}


def test_mask_reads_secret_from_file(call, tmp_path):
    data_dir = write_tables(tmp_path / "data", employees=[("H0001232", "a")])
    # Dummy secret for testing only.
    (tmp_path / "secret").write_text("open sesame\n")
    call(
        f"mask --data {data_dir} --output {tmp_path}/copy --secret-file {tmp_path}/secret"
    )
    masked = f"HZ000001|{hashlib.sha256(b'open sesame|a').hexdigest()[:12]}"
    assert masked in call(f"run scan_employees --data {tmp_path}/copy")[1]


def test_superseded_lists_all_monthly_exports_except_latest(call, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", attendances=[("H0001232", date(2024, 5, 1))]
    )
    output_dir, listings = tmp_path / "out", []
    for _ in range(3):
        call(f"run export_monthly_folders --data {data_dir} --output {output_dir}")
        listings.append(call(f"superseded --folder {output_dir}")[1].split())

    first, second = (f"{output_dir}/_superseded/00000{version}" for version in (1, 2))
    assert listings == [[], [first], [first, second]]
