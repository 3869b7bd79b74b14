"""Check jobs that have no SQL equivalent against brute-force reference implementations."""

import unicodedata
from collections import defaultdict

import pytest

from shiftledger.plans.identity import duplicate_employee_candidates
from shiftledger.plans.workforce import (
    approx_active_headcount,
    approx_minutes_percentiles,
)
from shiftledger.schemas import ATTENDANCES, DURATIONS, EMPLOYEES, NAME_FIELDS
from tests.support import read_table, collect_sorted


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def worked_days(data_dir):
    return [
        row
        for row in read_table(data_dir, ATTENDANCES).to_pylist()
        if (row["working_minutes"] or 0) > 0
    ]


def test_headcount_estimates_are_within_five_percent(spark, folder):
    ids_by_date = defaultdict(set)
    for row in worked_days(folder):
        ids_by_date[row["attendance_date"]].add(row["employee_id"])
    estimates = collect_sorted(approx_active_headcount(spark, folder))

    assert [row[:2] for row in estimates] == [
        (day, len(ids_by_date[day])) for day in sorted(ids_by_date)
    ]
    for day, _, *active_counts in estimates:
        for window_days, estimate in zip((7, 30), active_counts):
            window_ids = (
                ids
                for work_date, ids in ids_by_date.items()
                if 0 <= (day - work_date).days < window_days
            )
            assert estimate == pytest.approx(
                len(set().union(*window_ids)), rel=0.05, abs=2
            )


def test_percentile_rank_error_is_within_half_a_percent(spark, folder):
    groups = defaultdict(list)
    for row in worked_days(folder):
        for column in DURATIONS:
            if row[column] is not None:
                groups[row["attendance_date"].replace(day=1), column].append(
                    row[column]
                )
    estimates = collect_sorted(approx_minutes_percentiles(spark, folder))

    exact_stats = [
        (*key, len(values), min(values), max(values))
        for key, values in sorted(groups.items())
    ]
    assert [row[:5] for row in estimates] == exact_stats
    for row in estimates:
        values = groups[row[:2]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:]):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.005
            ) * len(values)
            assert sum(value < estimate for value in values) <= (
                quantile + 0.005
            ) * len(values)


def test_duplicate_candidates_are_grouped_by_normalized_name(spark, folder):
    def normalize_name(name):
        return (
            unicodedata.normalize("NFKC", name or "")
            .lower()
            .replace(" ", "")
            .replace("\t", "")
        )

    groups = defaultdict(list)
    for row in read_table(folder, EMPLOYEES).to_pylist():
        groups[tuple(normalize_name(row[column]) for column in NAME_FIELDS)].append(
            row["employee_id"]
        )

    assert collect_sorted(duplicate_employee_candidates(spark, folder)) == sorted(
        (key, *names, min(keys), len(keys))
        for names, keys in groups.items()
        for key in keys
        if all(names) and len(keys) > 1
    )
