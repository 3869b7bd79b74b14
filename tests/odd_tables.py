"""Generate small input tables of edge cases. All names and corrupted text are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from shiftledger.schemas import ATTENDANCE_FEED, EMPLOYEE_FEED
from tests.support import write_tables

INT_MAX = 2**31 - 1

KEYS = [
    *("H0001232", "H0012328", "H0123281", "H1232812"),
    *("H0000019", "H0004569", "H1234569", "H9999996", "H0001233"),
    *(
        "H",
        "H0000000",
        "Hxyz",
        "H123",
        "HH123",
        "123",
        "",
        " H1",
        "H0001232 ",
        "H12345678901",
    ),
]
SENDER_IDS = [
    *(
        "123",
        "0123",
        " 123 ",
        "H0001232",
        "1",
        "456",
        "123456",
        "1234567",
        "0000123",
        "0",
        "000",
    ),
    *(
        "",
        " ",
        "Hxyz",
        " H1 ",
        "H",
        "H社員",
        "H社員名",
        "h123",
        "12A",
        "-5",
        "１２３",
        "\t123",
    ),
    *("1" * 20, "1" * 21, "H12345678"),
]
LINKED_IDS = [
    "H0004569",
    "H0000019",
    " Hxyz",
    "H",
    "H0000000",
    "H7",
    "h1",
    "123456789",
    "未登録",
]
NAMES = [
    "山田",
    " 山田　",
    "ﾔﾏﾀﾞ",
    "ヤマダ",
    "やまだ",
    "Smith, Jr.",
    "A\tB",
    '"Al"',
    "ＡＢ",
    "𠮷",
    "",
    " ",
    None,
]
CODES = ["1", "01 ", "a1", "A1", "特", '"x"', "#", "x\ry", "", None]
NUMBERS = [
    *(
        "",
        " ",
        "+5",
        "-5",
        "5.",
        ".5",
        "-.5",
        "2.5",
        "4.8E2",
        "1e-1",
        " 60 ",
        "007",
        "3601",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "1e99",
        "n/a",
        "NaN",
        "1d",
        "0x10",
        "６０",
        "\t6",
    ),
]
CLOCK_VALUES = [
    "",
    "",
    " ",
    "09:00",
    "-30",
    "-60",
    "5999",
    "6000",
    "1500",
    "539.5",
    "-2147483648",
]
DATE_TEXTS = [
    *(
        "2024-2-29",
        "2024.03.01",
        "20240310",
        " 2024/5/1 ",
        "2024/05-31",
        "0001/01/01",
        "9999/12/31",
    ),
    *(
        "1582/10/10",
        "0000/01/01",
        "2023/02/29",
        "2024/13/01",
        "24/05/01",
        "2024/05/01 09:00",
        "",
    ),
]
TIMES = [
    None,
    "",
    "-1:-3",
    "9:00",
    "09:60",
    "00:00",
    "02:30",
    "04:00",
    "30:00",
    "99:59",
    "０９:00",
]
MINUTES = [None, 0, -15, 1, 3601, INT_MAX, -INT_MAX - 1]
TIMESTAMP_VALUES = [
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 20),
    datetime(2024, 5, 20, 0, 0, 0, 1),
]
DAYS = [
    *(date(2023, 12, 20) + timedelta(days) for days in range(22)),
    *(date(2024, 2, 24) + timedelta(days) for days in range(18)),
    *(date(2024, 4, 26) + timedelta(days) for days in range(40)),
]
RARE_DAYS = [date(1, 1, 1), date(1582, 10, 10), date(1969, 12, 31), date(1970, 1, 1)]


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    gen = _DataGenerator(seed)
    tables = dict(
        deliveries=gen.deliveries(),
        employee_feed=gen.feed(
            EMPLOYEE_FEED.header, gen.employee_fields, 25, broken=(0, 1, 2)
        ),
        attendance_feed=gen.feed(
            ATTENDANCE_FEED.header, gen.day_fields, 150, broken=(3, 4, 2)
        ),
        employees=[gen.employee(key) for key in KEYS if key != "H9999996"],
        attendances=[gen.attendance(*key) for key in gen.day_keys(KEYS[:12])],
        work_schedules=[gen.schedule(*key) for key in gen.day_keys(KEYS[2:14])],
        timecards=[gen.timecard(*key) for key in gen.day_keys(KEYS[1:13])],
        export_requests=[
            (1, datetime(2024, 3, 10, 2, 30), date(2024, 5, 1), date(2024, 5, 31)),
            (2, datetime(2024, 3, 10, 2, 30, 20), date(2024, 5, 31), date(2024, 5, 31)),
            (3, datetime(2024, 6, 1), date(2024, 5, 31), date(2024, 5, 1)),
            (-4, datetime(2024, 6, 1), None, date(2024, 5, 1)),
            (2**40, datetime(2024, 6, 1), date.min, date.max),
        ],
    )
    for rows in tables.values():
        gen.random.shuffle(rows)
    return write_tables(folder, **tables)


class _DataGenerator:
    """Generate mostly typical values, so that join keys match, with edge cases mixed in."""

    DELIVERY_IDS = (11, 12, 13, 14, 15, -3, 2**40, 7, 8, 9, 10, 20, 21)

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(
        self, default: object, edge_cases: list, edge_case_rate: float = 0.15
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def stamps(self) -> list:
        return self.random.choices(TIMESTAMP_VALUES, k=2)

    def day_keys(self, keys: list[str]) -> list[tuple]:
        density = {key: self.random.choice([0.1, 0.7, 0.97]) for key in keys}
        return [
            (k, day)
            for k in keys
            for day in DAYS + RARE_DAYS
            if self.random.random() < density[k]
        ]

    def employee(self, key: str) -> tuple:
        names = self.random.choice(NAMES), self.mostly("太郎", NAMES, 0.4)
        return (key, *names, self.random.choice([0, 0, 1, 2, None]), *self.stamps())

    def attendance(self, key: str, day: date) -> tuple:
        defaults = (480, 0, self.random.choice([0, 60, 300]), 0, 0)
        minutes = (self.mostly(value, MINUTES, 0.08) for value in defaults)
        return (key, day, self.mostly("01", CODES), *minutes, *self.stamps())

    def schedule(self, key: str, day: date) -> tuple:
        times = self.random.choice([("09:00", "18:00"), ("22:00", "31:00")])
        sampled_times = (self.mostly(time, TIMES) for time in times)
        return (key, day, *sampled_times, self.mostly(60, MINUTES), *self.stamps())

    def timecard(self, key: str, day: date) -> tuple:
        times = self.random.choice(
            [("09:00", "18:00"), ("09:01", "22:01"), ("21:45", "31:30")]
        )
        return (key, day, *(self.mostly(time, TIMES) for time in times), *self.stamps())

    def deliveries(self) -> list[tuple]:
        timestamps = [
            *TIMESTAMP_VALUES[1:],
            datetime(2024, 6, 4, 23, 59),
            datetime(2024, 6, 5),
            datetime(2024, 7, 1),
        ]
        return [
            (
                delivery_id,
                self.random.choice([None, *timestamps]),
                self.random.choice(timestamps),
                "e",
                None,
            )
            for delivery_id in self.DELIVERY_IDS
        ]

    def feed(
        self, header: str, make_fields, num_lines: int, broken: tuple[int, ...]
    ) -> list[tuple]:
        """Generate feed rows for every delivery and one orphan ID, including some resent files.

        ``broken`` indexes the three deliveries whose header is missing, swapped or BOM-prefixed.
        """
        files = {
            delivery_id: [
                header,
                *(self.line(make_fields()) for _ in range(num_lines)),
                header,
            ]
            for delivery_id in (*self.DELIVERY_IDS, 99)
        }
        files[9] = [f"{line or ''}\r" for line in files[8]]
        files[10] = [header, *reversed(files[8][1:])]
        files[20] = [header]
        missing_header_id, swapped_header_id, bom_header_id = (
            self.DELIVERY_IDS[index] for index in broken
        )
        files[swapped_header_id][0] = (
            {EMPLOYEE_FEED.header, ATTENDANCE_FEED.header} - {header}
        ).pop()
        files[bom_header_id][0] = f"\ufeff{header}"
        return [
            (delivery_id, position * (30_001 if delivery_id == 9 else 1), line)
            for delivery_id, lines in files.items()
            for position, line in enumerate(lines)
            if position or delivery_id != missing_header_id
        ]

    def line(self, fields: list[str]) -> str | None:
        text = ",".join(fields)
        too_long = ",".join([*fields[:3], "長" * 342, *fields[4:]])
        malformed = [
            None,
            "",
            ",".join(fields[:3]),
            f"{text}\r\r",
            f"{text},{'x' * 2000}",
            too_long,
        ]
        return self.mostly(text, malformed)

    def ids(self) -> list[str]:
        return [
            self.mostly("999999", SENDER_IDS, 0.67),
            self.mostly("", LINKED_IDS, 0.02),
        ]

    def employee_fields(self) -> list[str]:
        names = (
            (self.mostly(default, NAMES) or "").replace(",", "\t")
            for default in ("山田", "太郎")
        )
        return [*self.ids(), *names, self.mostly("1", NUMBERS)]

    def day_fields(self) -> list[str]:
        day = self.mostly(
            self.random.choice(DAYS[-42:]).strftime("%Y/%m/%d"), DATE_TEXTS
        )
        times = (
            self.mostly(default, CLOCK_VALUES, 0.5)
            for default in ("540", "1080", "540", "1080")
        )
        minutes = (
            self.mostly(default, NUMBERS, 0.06)
            for default in ("480", "60", "0", "300", "0", "0")
        )
        return [*self.ids(), day, self.mostly("01", CODES) or "", *times, *minutes]
