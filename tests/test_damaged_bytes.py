"""Tests for handling lines with invalid UTF-8. All corrupt data is synthetic."""

import random

import pytest
from shiftledger.plans.exports import scan_employees
from shiftledger.plans.feeds import quarantine_rejects
from shiftledger.plans.feeds.damage import split_by_encoding_validity
from shiftledger.schemas import ATTENDANCES, DAMAGED_LINES, REJECTS
from tests.support import attendance_line, collect_sorted, session_settings

# Pairs of (raw line, byte offset of the first decoding error or None if valid).
UTF8_CASES = [
    (b"\xef\xbb\xbfmarked \xff", 10),
    ("社員 � \U0010ffff\r".encode(), None),
    (b"", None),
    (b"overlong \xc0\xaf", 9),
    (b"\xe0\x9f\xbf", 0),
    (b"surrogate \xed\xa0\x80", 10),
    (b"\xf4\x90\x80\x80", 0),
    ("社員".encode()[:-1] + b"\r\r", 3),
    ("社a".encode() * 20_000 + b"\x80", 80_000),
    (b"cut at the end \xe7", 15),
]

# The second line is valid except for its type code, which is the byte 0xFF.
BAD_CODE_LINE = attendance_line("2", "2024/5/1").replace(",01,", ",\udcff,")
ATTENDANCE_LINES = [attendance_line("1", "2024/5/1"), BAD_CODE_LINE, "3"]


def assert_bad_code_is_quarantined(warehouse):
    assert collect_sorted(warehouse.read(ATTENDANCES), "employee_id") == [("H0000019",)]
    reasons = collect_sorted(warehouse.read(REJECTS), "line_no", "reason")
    assert reasons == [(2, "DAMAGED_BYTES"), (3, "SHORT_ROW")]
    assert collect_sorted(warehouse.read(DAMAGED_LINES)) == [
        (
            "attendances",
            1,
            2,
            "attendances",
            12,
            BAD_CODE_LINE.encode(errors="surrogateescape"),
        )
    ]


def first_fault(line: bytes) -> int | None:
    try:
        line.decode()
    except UnicodeDecodeError as exc:
        return exc.start


@pytest.mark.parametrize("split_bytes", ["4k", "128m"])
def test_encoding_split_preserves_line_content_and_position(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    boundary_bytes = bytes.fromhex(
        "00 0d 41 7f 80 8f 90 9f a0 bf c0 c1 c2 df e0 e1 ed ee ef f0 f1 f4 f5 ff"
    )
    random_lines = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(1, 5))) for _ in range(5000)
    ]
    files = {
        "_cases.csv": UTF8_CASES,
        "drawn": [*zip(random_lines, map(first_fault, random_lines))],
        "none": [],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(line for line, _ in lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        invalid_df, valid_df = split_by_encoding_validity(
            spark, str(tmp_path), list(files)
        )

    lines = [
        (name, n, *case)
        for name, cases in files.items()
        for n, case in enumerate(cases)
    ]
    expected_invalid = [
        (*key, offset, line) for *key, line, offset in lines if offset is not None
    ]
    assert collect_sorted(invalid_df) == expected_invalid
    assert collect_sorted(valid_df) == [
        (*key, line.decode()) for *key, line, offset in lines if offset is None
    ]


def test_missing_file_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        split_by_encoding_validity(spark, str(tmp_path), ["absent.csv"])
