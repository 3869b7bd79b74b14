"""Check field conversions against known values and pure-Python reference implementations."""

import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, substring, translate

from shiftledger.functions import clock, fields, ids
from shiftledger.functions.names import name_key
from shiftledger.sources.workspace import materialize

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def apply(spark, function, texts) -> dict:
    df = spark.createDataFrame(
        pa.table({"text": pa.array(list(texts), "string")})
    ).repartition(1)
    return dict(df.select("text", function(col("text"))).collect())


def to_key(id_a):
    return ids.employee_key(id_a, ids.six_digit_number(id_a))


def to_clock(text):
    return clock.format_minutes(fields.to_number(text))


KNOWN_VALUES = {
    to_key: {
        **{"1": "H0000019", "50": "H0000509", "123": "H0001232", " 0123 ": "H0001232"},
        **{
            "1232": "H0012328",
            "0": "H0000000",
            "123456": "H1234569",
            "1234567": "H1234569",
        },
        **{
            "999999": "H9999996",
            "0000123": "H0000126",
            "Hxyz": "Hxyz",
            " ": "H",
            "": "H",
        },
        **dict.fromkeys(
            ["h123", "12A", "-5", "H12345678", "H社員名", "１", "1\r", "\t1", "1" * 21]
        ),
    },
    ids.exported_id: {
        "H0001232": "1232",
        "H0000000": "",
        "H": "",
        "HH01": "H01",
        "0H1": "H1",
    },
    ids.reimportable_id: {
        "H0001232": "123",
        "H0000000": "0",
        "H0001233": "H0001233",
        "H": "H",
    },
    ids.id_form: {
        " ": "blank",
        "Hx": "passed",
        "000123": "padded",
        "0000123": "cut",
        "x": "invalid",
    },
    to_clock: {
        **{
            "0": "00:00",
            "5": "00:05",
            "1439": "23:59",
            "1500": "25:00",
            "5999": "99:59",
        },
        **{"6000": "10:00", "-30": "-1:-3", "-60": "-1:00", "09:00": None, "": None},
    },
    clock.clock_minutes: {
        "31:05": 1865,
        **dict.fromkeys(["9:00", "09:60", "-1:-3", "09:00\n"]),
    },
    fields.to_number: {
        **{"5.": 5, ".5": 1, "-.5": -1, " +4.8E2 ": 480, "2147483647.4": 2**31 - 1},
        **{
            "0.4" + "9" * 60: 0,
            "0e99999999999": 0,
            "1e-99999999999": 0,
            "0" * 900 + "7": 7,
        },
        **{
            "0e39": 0,
            "-.00E+9999": 0,
            "9e-9999": 0,
            "9e-10000": 0,
            "5e+0000001": 50,
            "1e37": None,
        },
        **{
            "50e-0000001": 5,
            "7" + "0" * 900 + "e-900": 7,
            "." + "0" * 900 + "7e901": 7,
        },
        **dict.fromkeys(
            ["2147483647.5", "1e99999999999", ".", "1e", "NaN", "1d", "1\n", "\t1", " "]
        ),
    },
    fields.to_date: {
        **{
            "2024.2/29": date(2024, 2, 29),
            " 00010101 ": date.min,
            "1582-10-10": date(1582, 10, 10),
        },
        **dict.fromkeys(
            ["00000101", "2023/02/29", "2024/5", "2024/05/01 09:00", "12024/1/1", ""]
        ),
    },
    name_key: {
        " ﾔﾏﾀﾞ　": "ヤマダ",
        "Ａ\tÉ": "aé",
        "é": "é",
        "やまだ": "やまだ",
        None: "",
    },
}


@pytest.mark.parametrize(
    "function", KNOWN_VALUES, ids=lambda function: function.__name__
)
def test_known_values(spark, function):
    assert apply(spark, function, KNOWN_VALUES[function]) == KNOWN_VALUES[function]


def test_employee_keys_have_valid_check_digits_and_round_trip(spark):
    keys_df = spark.range(1_000_000).select(
        "id", ids.key_from_number(col("id")).alias("key")
    )
    digits = [substring("key", position, 1) for position in range(2, 9)]
    weighted_digits = [
        translate(digit, "0123456789", "0246813579") if index in (0, 2, 4) else digit
        for index, digit in enumerate(digits)
    ]
    invalid_checksum = sum(digit.cast("int") for digit in weighted_digits) % 10 != 0
    round_trip_mismatch = ids.reimportable_id(col("key")) != col("id").cast("string")
    assert (
        materialize(keys_df).filter(invalid_checksum | round_trip_mismatch).count() == 0
    )


def test_valid_clock_times_round_trip(spark):
    minute = col("id")
    parsed = clock.clock_minutes(clock.format_minutes(minute))
    assert (
        spark.range(clock.CLOCK_LIMIT).filter(parsed == minute).count()
        == clock.CLOCK_LIMIT
    )


@property_test_settings
@given(st.sets(st.text("0123456789+-.eE 45", max_size=7), min_size=150, max_size=150))
def test_to_number_matches_python_decimal(spark, texts):
    def parse_number(text):
        if not re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip(), re.IGNORECASE
        ):
            return None
        rounded = Decimal(text).to_integral_value(ROUND_HALF_UP)
        return int(rounded) if -(2**31) <= rounded < 2**31 else None

    assert apply(spark, fields.to_number, texts) == {
        text: parse_number(text) for text in texts
    }


def test_to_date_matches_python_date(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except ValueError:
            return None

    expected = {
        template.format(year, month, day): try_make_date(year, month, day)
        for template in ("{:04}/{}/{}", "{:04}-{:02}.{:02}", "{:04}{:02}{:02}")
        for year in (0, 1, 1500, 1900, 2000, 2023, 9999)
        for month in range(14)
        for day in range(33)
    }
    assert apply(spark, fields.to_date, expected) == expected
