"""Predict the opaque attendance type codes from historical usage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from shiftledger.functions.clock import span_minutes
from shiftledger.functions.dates import date_literal
from shiftledger.functions.fields import or_empty
from shiftledger.functions.values import or_zero, worked
from shiftledger.models.features import is_weekday, round_to_step, clamp_to_day
from shiftledger.operators.broadcast import broadcast_if_small
from shiftledger.operators.detail import daily_detail, with_minutes
from shiftledger.schemas import CLOCKED_TIMES, DAY_KEY, PLANNED_TIMES
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

# Feature levels from finest to coarsest, with the minimum training days required per group.
_MIN_DAYS = {"shape": 5, "outline": 5, "nature": 1, "any_day": 1}


def suggest_type_codes(
    spark: SparkSession, data_dir: str, holdout_from: date = date(2024, 5, 1)
) -> DataFrame:
    """Suggest a type code for days that are missing one, and for holdout days for validation.

    Each day gets the most frequent code among days before ``holdout_from`` with the same features,
    backing off to a coarser feature level when there are too few. Training is a single
    aggregation, regardless of the number of codes.
    """
    days = materialize(
        _extract_features(daily_detail(*Dataset(spark, data_dir).daily_tables()))
    )
    has_code = col("actual_code").isNotNull()
    is_training = has_code & (col("attendance_date") < date_literal(holdout_from))
    counts = materialize(
        days.filter(is_training).groupBy(*_MIN_DAYS, "actual_code").count()
    )

    scoring = days.filter(~is_training)
    for level, min_days in _MIN_DAYS.items():
        scoring = scoring.join(
            broadcast_if_small(_most_common_codes(counts, level, min_days)),
            level,
            "left",
        )
    prediction = coalesce(*(f"{level}_vote" for level in _MIN_DAYS))
    return scoring.select(
        *DAY_KEY,
        when(has_code, "holdout").otherwise("proposal").alias("row_kind"),
        "actual_code",
        prediction["code"].alias("predicted_code"),
        or_zero(prediction["confidence"]).alias("confidence"),
    )


def _most_common_codes(counts: DataFrame, level: str, min_days: int) -> DataFrame:
    """Return the most frequent code and its confidence for each feature group at ``level``.

    Adding one to the denominator reduces the confidence of small groups.
    """
    day_count = col("days")
    prediction = struct(
        F.min(struct(-day_count, "actual_code"))["actual_code"].alias("code"),
        (F.max(day_count) / (F.sum(day_count) + 1)).alias("confidence"),
    )
    return (
        counts.groupBy(level, "actual_code")
        .agg(F.sum("count").alias("days"))
        .groupBy(level)
        .agg(when(F.sum(day_count) >= min_days, prediction).alias(f"{level}_vote"))
        .dropna()
    )


def _extract_features(detail: DataFrame) -> DataFrame:
    parsed_detail = with_minutes(
        with_minutes(detail, CLOCKED_TIMES), PLANNED_TIMES, "planned_"
    )
    coarse_features = [
        coalesce(worked(), lit(False)) | coalesce(*CLOCKED_TIMES).isNotNull(),
        or_zero("absence_minutes") > clamp_to_day("working_minutes"),
        worked() & (or_zero("over_time_minutes") >= col("working_minutes")),
    ]
    medium_features = [
        *coarse_features,
        round_to_step(coalesce("planned_start", "start"), 30),
        clamp_to_day("working_minutes") >= 7 * 60,
    ]
    fine_features = [
        *medium_features,
        round_to_step(span_minutes(col("planned_start"), col("planned_end")), 60),
        col("breaking_minutes") > 0,
        is_weekday("attendance_date"),
    ]
    feature_keys = (
        concat_ws("|", *map(or_empty, features)).alias(level)
        for level, features in zip(
            _MIN_DAYS, (fine_features, medium_features, coarse_features, [])
        )
    )
    return parsed_detail.select(
        *DAY_KEY, col("attendance_type_code").alias("actual_code"), *feature_keys
    )
