"""Check that models beat naive baselines on holdout data, avoid leakage and handle edge cases."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shiftledger import models
from shiftledger.plans.feeds import parse_attendance_feed
from shiftledger.plans.imports import upsert_employees
from tests.support import (
    INPUT_TABLES,
    make_archive_rows,
    attendance_line,
    query,
    collect_sorted,
    write_tables,
)


def run(spark, job, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def query_scalar(data_dir, sql):
    return query(data_dir, sql)[0][0].as_py()


def error(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def test_overtime_forecast_beats_linear_extrapolation(spark, large_sample_dir):
    forecast_df = run(spark, models.month_end_overtime_forecast, large_sample_dir)
    baseline = (
        forecast_df.first_half_minutes
        * pd.to_datetime(forecast_df.month_start).dt.days_in_month
        / 15
    )
    actual = forecast_df.actual_minutes

    assert len(forecast_df) >= 1000
    assert error(forecast_df.predicted_minutes, actual) < error(baseline, actual)


def test_imputed_shift_durations_beat_mean_baseline(spark, large_sample_dir):
    holdout_df = run(spark, models.impute_clock_out, large_sample_dir).query(
        "row_kind == 'holdout'"
    )
    actual = holdout_df.actual_minutes

    assert len(holdout_df) >= 500
    assert error(holdout_df.predicted_minutes, actual) < 0.75 * error(
        actual.mean(), actual
    )


def test_suggested_codes_halve_majority_class_error_rate(spark, large_sample_dir):
    predictions_df = run(spark, models.suggest_type_codes, large_sample_dir)
    holdout_df = predictions_df.query("row_kind == 'holdout'")
    is_correct = holdout_df.predicted_code == holdout_df.actual_code

    assert (
        1 - is_correct.mean()
        < (holdout_df.actual_code != holdout_df.actual_code.mode()[0]).mean() / 2
    )
    assert holdout_df.confidence.mean() == pytest.approx(is_correct.mean(), abs=0.03)


def test_leaver_risk_meets_minimum_auc(spark, large_sample_dir):
    risk_df = run(spark, models.leaver_risk, large_sample_dir)
    pairwise_diffs = (
        risk_df.risk[risk_df.gone].to_numpy()[:, None]
        - risk_df.risk[~risk_df.gone].to_numpy()
    )

    assert min(pairwise_diffs.shape) >= 25
    assert (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2 >= 0.65


@pytest.mark.parametrize("tables", ["large_sample_dir", "odd_dir"])
def test_work_patterns_converge_to_five_clusters(spark, request, tables):
    clusters_df = run(
        spark, models.work_pattern_clusters, request.getfixturevalue(tables)
    )
    features = clusters_df.filter(like="mean_")
    standardized = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = standardized.groupby(clusters_df.cluster_no).mean()
    distances = np.linalg.norm(
        standardized.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.allclose(
        clusters_df.distance, distances[clusters_df.index, clusters_df.cluster_no]
    )
    assert np.isclose(clusters_df.distance, distances.min(axis=1)).mean() >= 0.98
    assert (clusters_df.distance**2).sum() <= 0.6 * (standardized**2).sum().sum()


@pytest.mark.parametrize("minutes", [[], [480, 480], [480] * 40 + [240, 600]])
def test_one_cluster_per_pattern_when_fewer_patterns_than_k(spark, tmp_path, minutes):
    rows = [
        (f"H{n}", date(2024, 5, 1), "01", worked) for n, worked in enumerate(minutes)
    ]
    clusters_df = run(
        spark, models.work_pattern_clusters, write_tables(tmp_path, attendances=rows)
    )

    assert sorted(set(clusters_df.cluster_no)) == list(range(len(set(minutes))))
    assert len(clusters_df) == len(minutes) and np.allclose(clusters_df.distance, 0)


# Per model: reference SQL for the columns before the prediction, and a constraint on every row.
PREDICTORS = {
    models.month_end_overtime_forecast: (
        """SELECT employee_id, date_trunc('month', attendance_date)::DATE,
               sum(greatest(over_time_minutes, 0))
                   FILTER (day(attendance_date) <= 15) AS first_half,
               sum(greatest(over_time_minutes, 0))
           FROM attendances WHERE attendance_date >= '2024-03-01'
           GROUP BY ALL HAVING first_half IS NOT NULL""",
        "predicted_minutes BETWEEN first_half_minutes AND 1e15",
    ),
    models.impute_clock_out: (
        """SELECT employee_id, attendance_date,
               if(end_time ~ '^[0-9]{2}:[0-5][0-9]$' AND end_time > start_time,
                  'holdout', 'proposal') AS kind
           FROM timecards WHERE start_time ~ '^[0-9]{2}:[0-5][0-9]$'
               AND (kind = 'proposal' OR attendance_date >= '2024-05-01')""",
        """predicted_minutes BETWEEN 1 AND 1e5
           AND (actual_minutes IS NULL) = (row_kind = 'proposal')""",
    ),
    models.suggest_type_codes: (
        """SELECT employee_id, attendance_date,
               if(attendance_type_code IS NULL, 'proposal', 'holdout') AS kind, attendance_type_code
           FROM attendances WHERE kind = 'proposal' OR attendance_date >= '2024-05-01'""",
        "predicted_code IS NOT NULL AND confidence BETWEEN 0 AND 1",
    ),
    models.leaver_risk: (
        """SELECT employee_id, NOT bool_or(attendance_date BETWEEN '2024-05-01' AND '2024-05-31')
           FROM attendances GROUP BY employee_id
           HAVING bool_or(attendance_date BETWEEN '2024-02-23' AND '2024-02-29')""",
        "risk BETWEEN 0 AND 1",
    ),
}


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", PREDICTORS, ids=lambda job: job.__name__)
def test_every_eligible_row_has_a_valid_prediction(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    reference_sql, constraint = PREDICTORS[job]
    result_df = job(spark, data_dir)
    expected = query(data_dir, f"{reference_sql} ORDER BY 1, 2")

    reference_columns = result_df.columns[: expected.num_columns]
    assert collect_sorted(result_df, *reference_columns) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert result_df.where(constraint).count() == len(expected)


@pytest.mark.parametrize(
    ("job", "table", "altered", "estimates"),
    [
        (
            models.month_end_overtime_forecast,
            "attendances",
            "if(attendance_date > '2024-05-15', 999, over_time_minutes) AS over_time_minutes",
            "predicted_minutes",
        ),
        (
            models.impute_clock_out,
            "timecards",
            "if(attendance_date >= '2024-05-01', '99:00', end_time) AS end_time",
            "predicted_minutes",
        ),
        (
            models.suggest_type_codes,
            "attendances",
            """if(attendance_date >= '2024-05-01', 'x', attendance_type_code)
               AS attendance_type_code""",
            "confidence",
        ),
        (
            models.leaver_risk,
            "attendances",
            "if(attendance_date >= '2024-03-01', employee_id || '+', employee_id) AS employee_id",
            "risk",
        ),
    ],
    ids=["overtime", "clock-out", "type codes", "leavers"],
)
def test_predictions_have_no_target_leakage(
    spark, sample_dir, tmp_path, job, table, altered, estimates
):
    for input_table in INPUT_TABLES:
        columns = f"* REPLACE ({altered})" if input_table.name == table else "*"
        rows = query(sample_dir, f"SELECT {columns} FROM {input_table.name}")
        pq.write_table(rows, tmp_path / f"{input_table.name}.parquet")

    original, perturbed = (
        run(spark, job, data_dir)[estimates] for data_dir in (sample_dir, str(tmp_path))
    )
    assert np.allclose(sorted(original), sorted(perturbed), rtol=1e-4)


def test_anomalies_rank_first_using_per_employee_baselines(spark, tmp_path):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(60)]
    baseline_overtime = {"Hsteady": 0, "Hbusy": 400}
    lines = [
        attendance_line("Hsteady", "2024/6/3"),
        attendance_line("Hbusy", "2024/6/3", overtime=400),
        attendance_line("Hnew", "2024/6/3"),
        attendance_line("Hsteady", "2024/6/4", overtime=400),
        attendance_line("Hsteady", "2042/6/5"),
        attendance_line("Hnew", "2024/6/4", worked=28_800),
    ]
    data_dir = write_tables(
        tmp_path,
        attendances=[
            (key, day, "01", 480, 0, overtime, 0, 0)
            for key, overtime in baseline_overtime.items()
            for day in days
        ],
        **make_archive_rows((datetime(2024, 6, 10), [], lines)),
    )
    scored_df = models.attendance_anomaly_scores(spark, data_dir)

    assert collect_sorted(scored_df, "review_rank", "line_no", "signal") == [
        (1, 6, "worked"),
        (2, 5, "delay_days"),
        (3, 4, "overtime"),
        *((4, line_no, None) for line_no in (1, 2, 3)),
    ]


def test_record_linkage_requires_evidence_and_ignores_coincidental_matches(
    spark, tmp_path
):
    # All names are synthetic.
    filler_rows = [(f"Hc{n}", f"{n}fam{n}", f"{n}giv{n}") for n in range(600)]
    same_name_rows = [(f"Hn{n}", "Sato", "Yui") for n in range(60)]
    candidate_rows = [
        *(
            ("Htypo1", "Quennell", "Ottoline"),
            ("Htypo2", "ＱＵＥＮＥＬＬ", " Ottoline"),
        ),
        *(("Hwed1", "Marsh", "Ilsabet"), ("Hwed2", "Okonedo", "Ilsabet")),
        *(("H0001232", None, None), ("H0012328", None, None)),
        *(("H0000019", "Brandt", "Corvin"), ("H0000199", "Liesl", "Amaro")),
    ]
    week = [date(2024, 5, day) for day in range(6, 11)]
    data_dir = write_tables(
        tmp_path,
        employees=[*filler_rows, *same_name_rows, *candidate_rows],
        attendances=[
            (key, day, "01", 480 + day.day)
            for key in ("Hn7", "Hn8", "Hc1")
            for day in week
        ],
        **make_archive_rows(
            (
                datetime(2024, 6, 1),
                [
                    "Hwed2,Hwed1,Okonedo,Ilsabet,1",
                    *(f"999999,Hc{n},,,1" for n in range(9)),
                ],
                [],
            )
        ),
    )
    linked_df = models.link_employee_records(spark, data_dir)

    assert (
        linked_df.count()
        == len(filler_rows) + len(same_name_rows) + len(candidate_rows) + 1
    )
    aliases_df = linked_df.where("employee_id <> person_id")
    assert collect_sorted(aliases_df, "person_id", "employee_id", "evidence") == [
        ("H0001232", "H0012328", "reimport"),
        ("Hn7", "Hn8", "name+attendance"),
        ("Htypo1", "Htypo2", "name"),
        ("Hwed1", "Hwed2", "name+id_link"),
    ]


def test_record_linkage_matches_multiple_keys_and_former_names_but_not_shared_ids(
    spark, tmp_path
):
    # All names are synthetic.
    filler_rows = [(f"Hc{n}", f"{n}fam{n}", f"{n}giv{n}") for n in range(600)]
    shared_id_lines = [
        f"999999,{key},{family},{given},1" for key, family, given in filler_rows[:40]
    ]
    alias_lines = [f"Hsix,Hsix{n},,,1" for n in range(5)]
    data_dir = write_tables(
        tmp_path,
        employees=[
            *filler_rows,
            ("Hmid", "Aldous", "Wren"),
            ("Hold", "Bellamy", "Ysolde"),
        ],
        **make_archive_rows(
            (
                datetime(2024, 6, 1),
                [*shared_id_lines, *alias_lines, "Hmid,,Bellamy,Ysolde,1"],
                [],
            ),
            (datetime(2024, 6, 2), ["Hmid,,Corrigan,Tamsin,1"], []),
        ),
    )
    aliases_df = models.link_employee_records(spark, data_dir).where(
        "employee_id <> person_id"
    )

    assert collect_sorted(aliases_df, "person_id", "employee_id") == [
        ("Hmid", "Hold"),
        *(("Hsix", f"Hsix{n}") for n in range(5)),
    ]


@pytest.mark.parametrize("stranger", ["Hx", "Hzz"])
def test_record_linkage_is_independent_of_unrelated_same_name_employee_id(
    spark, tmp_path, stranger
):
    # All names are synthetic.
    filler_rows = [(f"Hc{n}", f"{n}fam{n}", f"{n}giv{n}") for n in range(37)]
    april, may = date(2024, 4, 1), date(2024, 5, 1)
    data_dir = write_tables(
        tmp_path,
        employees=[
            *filler_rows,
            *((key, "Quennell", "Ottoline") for key in ("Hy", "Hz", stranger)),
        ],
        attendances=[
            *(("Hy", april, "01", 1), ("Hz", may, "01", 2)),
            *((stranger, april, "01", 3), (stranger, may, "01", 4)),
        ],
    )
    aliases_df = models.link_employee_records(spark, data_dir).where(
        "employee_id <> person_id"
    )
    assert collect_sorted(aliases_df, "person_id", "employee_id") == [("Hy", "Hz")]


def test_extreme_anomaly_scores_preserve_rank_order(spark, tmp_path):
    lines = [attendance_line("H1", f"{year}/6/1") for year in (3024, 9024, 2024)]
    data_dir = write_tables(
        tmp_path, **make_archive_rows((datetime(2024, 6, 10), [], lines))
    )
    scored_df = models.attendance_anomaly_scores(spark, data_dir)
    assert collect_sorted(
        scored_df.where("score > 1000"), "review_rank", "line_no"
    ) == [(1, 2), (2, 1)]


def test_leaver_risk_learns_from_least_frequent_type_code(spark, tmp_path):
    month_ends = [date(2023, 11, 30), date(2024, 2, 29)]
    regular_rows = [
        (f"H{n}", end - timedelta(code), f"c{code}", 0)
        for n in range(20)
        for end in month_ends[: 1 + (n >= 5)]
        for code in range(12)
    ]
    notice_rows = [
        (f"H{n}", month_ends[n == 5].replace(day=1), "notice", 0) for n in range(6)
    ]
    risk_df = run(
        spark,
        models.leaver_risk,
        write_tables(tmp_path, attendances=regular_rows + notice_rows),
    )

    risk = risk_df.set_index("employee_id").risk
    assert risk["H5"] > 2 * risk.drop("H5").max()


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_anomaly_scores_and_record_linkage_cover_all_lines_and_keys(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    key_columns = ("delivery_id", "line_no")
    scored_df = models.attendance_anomaly_scores(spark, data_dir)
    ranked_df = scored_df.where("score >= 0 AND review_rank >= 1")
    assert collect_sorted(ranked_df, *key_columns) == collect_sorted(
        parse_attendance_feed(spark, data_dir), *key_columns
    )

    keys = collect_sorted(models.link_employee_records(spark, data_dir), "employee_id")
    assert len(keys) == len(set(keys))
    assert set(keys) >= set(
        collect_sorted(upsert_employees(spark, data_dir), "employee_id")
    )
